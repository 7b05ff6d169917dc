"""Typed attribute extraction from bronze headers.

The payload is parsed once (``with_parsed_payload``) into a VARIANT column and
every attribute is a literal path read from it once, with no shuffle.  Rows
whose payload is not a JSON object without repeated keys are left out of the
typed tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions import payload as P
from scanlake.functions.tags import INSTANCE_TAGS, TagSpec

UID_COLUMNS = ("study_instance_uid", "series_instance_uid", "sop_instance_uid")


def with_parsed_payload(bronze: DataFrame, keep: Sequence[str] = UID_COLUMNS + ("_ingestion_timestamp",)) -> DataFrame:
    """``keep`` columns plus ``_v``, the parsed payload; unparsable rows removed."""
    payload = F.col("dicom_payload")
    # The parse is wrapped in a one-element explode: a filter on generator
    # output stays above the generator, so the optimizer cannot copy the parse
    # into a pushed-down filter and every payload is parsed exactly once.
    if dict(bronze.dtypes)["dicom_payload"] == "variant":
        parsed = bronze.select(*keep, F.explode(F.array(P.parse_variant_payload(payload))).alias("_v"))
        return parsed.filter(F.col("_v").isNotNull())
    # Inside a generator equal expressions are not shared, so the parsed text
    # is checked and taken apart above it.
    text = payload.cast("string")
    marked = F.when(P.is_object_text(text), P.parse_marked(text))
    parsed = bronze.select(*keep, F.explode(F.array(marked)).alias("_marked")).filter(P.is_whole(F.col("_marked")))
    return parsed.select(*keep, P.marked_value(F.col("_marked")).alias("_v"))


def extract_tags(parsed: DataFrame, specs: Sequence[TagSpec], keep: Sequence[str] = ()) -> DataFrame:
    """Adds one typed column per spec to a parsed table (``with_parsed_payload``)."""
    # A conversion uses its text several times; reading all texts in a step
    # before it looks each attribute up in the payload only once.
    v = F.col("_v")
    raw = parsed.select(*keep, "_v", *[s.read_raw(v).alias(f"_raw_{s.name}") for s in specs])
    return raw.select(*keep, *[s.convert(F.col(f"_raw_{s.name}"), v).alias(s.name) for s in specs])


def extract_instances(bronze: DataFrame, specs: Sequence[TagSpec] = INSTANCE_TAGS) -> DataFrame:
    """The typed instance table: UIDs, one column per attribute, load time.

    UIDs and the load time are the bronze top-level columns; repeated rows stay.
    """
    keep = (*UID_COLUMNS, "_ingestion_timestamp")
    typed = extract_tags(with_parsed_payload(bronze, keep), specs, keep)
    return typed.select(*UID_COLUMNS, *[s.name for s in specs], "_ingestion_timestamp")
