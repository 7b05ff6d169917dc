"""The attribute list that drives extraction, rollup and documentation.

Each :class:`TagSpec` names one typed column read from the header: the tag ID,
the kind of value (text, double, int, date, array) and, for multi-valued
tags, which element.  Adding an attribute to the curated tables means adding
one spec here (or passing ``extra_tags`` to the series build).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions import payload as P

KINDS = ("text", "double", "int", "date", "array")
SPARK_TYPES = {"text": "string", "double": "double", "int": "int", "date": "date", "array": "array<string>"}


@dataclass(frozen=True)
class TagSpec:
    name: str
    tag: str
    kind: str = "text"
    index: int = 0

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown kind {self.kind!r} for {self.name}")
        if len(self.tag) != 8:
            raise ValueError(f"tag ID must have 8 hex digits: {self.tag!r}")

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]

    def read_raw(self, v: Column) -> Column:
        """This attribute's text (for arrays, its texts) in a parsed payload."""
        return P.array_text(v, self.tag) if self.kind == "array" else P.variant_text(v, P.value_path(self.tag, self.index))

    def convert(self, raw: Column, v: Column) -> Column:
        """The typed value of this attribute from what ``read_raw`` returned for ``v``."""
        if self.kind == "text":
            return P.clean_text(raw)
        if self.kind == "double":
            return P.double_from(raw, v, P.value_path(self.tag, self.index))
        if self.kind == "int":
            return P.int_from(raw, v, P.value_path(self.tag, self.index))
        if self.kind == "date":
            return P.to_date(raw)
        return F.transform(raw, P.clean_text)


# The standard instance attributes (DICOM tag IDs from the data dictionary).
INSTANCE_TAGS: tuple[TagSpec, ...] = (
    TagSpec("modality", "00080060"),
    TagSpec("manufacturer", "00080070"),
    TagSpec("manufacturer_model_name", "00081090"),
    TagSpec("station_name", "00081010"),
    TagSpec("body_part_examined", "00180015"),
    TagSpec("protocol_name", "00181030"),
    TagSpec("study_date", "00080020", "date"),
    TagSpec("series_date", "00080021", "date"),
    TagSpec("acquisition_date", "00080022", "date"),
    TagSpec("patient_age", "00101010"),
    TagSpec("patient_sex", "00100040"),
    TagSpec("slice_thickness", "00180050", "double"),
    TagSpec("spacing_between_slices", "00180088", "double"),
    TagSpec("kvp", "00180060", "double"),
    TagSpec("repetition_time", "00180080", "double"),
    TagSpec("echo_time", "00180081", "double"),
    TagSpec("flip_angle", "00181314", "double"),
    TagSpec("magnetic_field_strength", "00180087", "double"),
    TagSpec("pixel_spacing_row", "00280030", "double", 0),
    TagSpec("pixel_spacing_col", "00280030", "double", 1),
    TagSpec("image_position_x", "00200032", "double", 0),
    TagSpec("image_position_y", "00200032", "double", 1),
    TagSpec("image_position_z", "00200032", "double", 2),
    TagSpec("image_type", "00080008", "array"),
    TagSpec("photometric_interpretation", "00280004"),
    TagSpec("rows_px", "00280010", "int"),
    TagSpec("columns_px", "00280011", "int"),
    TagSpec("study_time", "00080030"),
    TagSpec("series_time", "00080031"),
    TagSpec("acquisition_time", "00080032"),
    TagSpec("contrast_bolus_agent", "00180010"),
    TagSpec("ctdi_vol", "00189345", "double"),
    TagSpec("exposure_time", "00181150", "int"),
    TagSpec("xray_tube_current", "00181151", "int"),
    TagSpec("scan_options", "00180022", "array"),
)

# UID tags, used to compare top-level columns with the payload.
STUDY_UID_TAG = "0020000D"
SERIES_UID_TAG = "0020000E"
SOP_UID_TAG = "00080018"
SOP_CLASS_TAG = "00080016"
MODALITY_TAG = "00080060"
MANUFACTURER_TAG = "00080070"

# Direct identifiers: patient name, referring and performing physicians,
# accession number and patient ID.
DIRECT_IDENTIFIER_TAGS = ("00100010", "00080090", "00081070", "00080050", "00100020")
DIRECT_IDENTIFIER_KEYWORDS = ("PatientName", "ReferringPhysicianName", "OperatorsName", "AccessionNumber", "PatientID")
# Free-text value representations.
FREE_TEXT_VRS = ("LT", "ST", "UT")
