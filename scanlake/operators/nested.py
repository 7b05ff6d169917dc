"""Nested, multi-frame, private and report content of bronze headers.

Sequences (``SQ``) hold whole tag objects as items, to any depth.  Enhanced
multi-frame objects keep parameters in the shared (``52009229``) and per-frame
(``52009230``) functional groups; vendor-private elements sit in blocks
reserved by creator strings; dose reports carry a content tree.  All reads are
variant paths or bounded explodes of the parsed payload; nothing leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions import payload as P
from scanlake.functions.tags import MANUFACTURER_TAG, MODALITY_TAG, SOP_CLASS_TAG
from scanlake.operators.extract import with_parsed_payload
from scanlake.sources.tables import BRONZE_COLUMNS


def _v() -> Column:
    """The parsed payload column of a ``with_parsed_payload`` table."""
    return F.col("_v")


# SOP classes of enhanced multi-frame objects (CT, MR, MR spectroscopy...,
# X-ray angiography, PET, US volume), all under 1.2.840.10008.5.1.4.1.
ENHANCED_SOP_CLASSES = (
    "1.2.840.10008.5.1.4.1.1.2.1",
    "1.2.840.10008.5.1.4.1.1.2.2",
    "1.2.840.10008.5.1.4.1.1.4.1",
    "1.2.840.10008.5.1.4.1.1.4.4",
    "1.2.840.10008.5.1.4.1.1.128.1",
    "1.2.840.10008.5.1.4.1.1.6.2",
)
# X-Ray Radiation Dose SR storage.
XRAY_DOSE_SR = "1.2.840.10008.5.1.4.1.1.88.67"

# Content-tree concept codes of a CT dose report: irradiation event, CTDIvol,
# DLP, kVp and phantom type.
EVENT_CODE = "113819"
MEASURE_CODES = {"ctdi_vol": "113830", "dlp": "113838", "kvp": "113733"}
PHANTOM_CODE = "113835"
EVENT_UID_CODE = "113769"
CONTENT_SEQUENCE = "0040A730"


def _text(v: Column, *steps) -> Column:
    return P.variant_text(v, P.tag_path(*steps) + ".Value[0]")


def _number(v: Column, *steps) -> Column:
    return P.double_at(v, P.tag_path(*steps) + ".Value[0]")


def sop_class(v: Column | None = None) -> Column:
    return F.trim(_text(_v() if v is None else v, SOP_CLASS_TAG))


def classify_iod(bronze: DataFrame, enhanced_classes: Sequence[str] = ENHANCED_SOP_CLASSES) -> DataFrame:
    """Each parsed instance labelled 'enhanced' (multi-frame SOP class) or 'classic'."""
    p = with_parsed_payload(bronze)
    cls = sop_class()
    return p.select("sop_instance_uid", cls.alias("sop_class_uid"),
                    F.when(F.coalesce(cls.isin(list(enhanced_classes)), F.lit(False)), "enhanced").otherwise("classic").alias("iod_family"))


def extract_sequence(bronze: DataFrame, outer: str = "00081110", inner: Sequence[str] = ("00081150", "00081155"),
                     names: Sequence[str] = ("referenced_sop_class_uid", "referenced_sop_instance_uid")) -> DataFrame:
    """Values inside the first item of a sequence, for instances having at least one item."""
    p = with_parsed_payload(bronze)
    has_item = F.try_variant_get(_v(), P.tag_path(outer) + ".Value[0]", "variant").isNotNull()
    return p.filter(has_item).select(
        "sop_instance_uid", *[F.trim(_text(_v(), outer, 0, t)).alias(n) for t, n in zip(inner, names)])


def extract_person_name(bronze: DataFrame, tag: str = "00100010", allow_phi: bool = False) -> DataFrame:
    """The Alphabetic part of a person-name tag; refused unless ``allow_phi``."""
    if not allow_phi:
        raise PermissionError("person names are protected health information; pass allow_phi=True to read them")
    p = with_parsed_payload(bronze)
    name = F.try_variant_get(_v(), P.tag_path(tag) + ".Value[0].Alphabetic", "string")
    return p.select("sop_instance_uid", name.alias("person_name"))


def shared_group_params(bronze: DataFrame, enhanced_only: bool = True) -> DataFrame:
    """Thickness, CTDIvol and effective echo time from the shared functional
    group of enhanced objects."""
    p = with_parsed_payload(bronze)
    has_shared = P.has_key(_v(), "52009229")
    cond = has_shared & F.coalesce(sop_class().isin(list(ENHANCED_SOP_CLASSES)), F.lit(False)) if enhanced_only else has_shared
    return p.filter(cond).select(
        "sop_instance_uid", sop_class().alias("sop_class_uid"),
        _number(_v(), "52009229", 0, "00289110", 0, "00180050").alias("slice_thickness"),
        _number(_v(), "52009229", 0, "00189321", 0, "00189345").alias("ctdi_vol"),
        _number(_v(), "52009229", 0, "00189114", 0, "00189082").alias("effective_echo_time"),
    )


def _frame_items() -> Column:
    return F.try_variant_get(_v(), P.tag_path("52009230") + ".Value", "array<variant>")


def _frames(keep_without: bool) -> Column:
    return F.posexplode_outer(_frame_items()) if keep_without else F.posexplode(_frame_items())


def explode_frames(bronze: DataFrame) -> DataFrame:
    """One row per per-frame functional group item, with its 0-based index."""
    p = with_parsed_payload(bronze)
    f = p.select("sop_instance_uid", _frames(False).alias("frame_idx", "_item"))
    item = F.col("_item")
    return f.select(
        "sop_instance_uid", F.col("frame_idx").cast("int"),
        P.double_at(item, "$['00289110'].Value[0]['00180050'].Value[0]").alias("slice_thickness"),
        P.double_at(item, "$['00209113'].Value[0]['00200032'].Value[2]").alias("image_position_z"),
    )


def effective_frame_params(bronze: DataFrame) -> DataFrame:
    """Per frame: the frame's value, else the shared group's, else the
    top-level tag; one row with NULL frame_idx for objects without frames."""
    p = with_parsed_payload(bronze).select(
        "sop_instance_uid",
        _number(_v(), "52009229", 0, "00289110", 0, "00180050").alias("_shared_thk"),
        _number(_v(), "52009229", 0, "00189321", 0, "00189345").alias("_shared_ctdi"),
        _number(_v(), "00180050").alias("_top_thk"),
        _number(_v(), "00189345").alias("_top_ctdi"),
        _frames(True).alias("frame_idx", "_item"),
    )
    item = F.col("_item")
    frame_thk = P.double_at(item, "$['00289110'].Value[0]['00180050'].Value[0]")
    frame_ctdi = P.double_at(item, "$['00189321'].Value[0]['00189345'].Value[0]")
    return p.select(
        "sop_instance_uid", F.col("frame_idx").cast("int"),
        F.coalesce(frame_thk, "_shared_thk", "_top_thk").alias("slice_thickness"),
        F.coalesce(frame_ctdi, "_shared_ctdi", "_top_ctdi").alias("ctdi_vol"),
    )


# Parameters that enhanced objects keep in functional groups: group and tag.
GROUP_PARAMETERS = {"slice_thickness": ("00289110", "00180050"), "ctdi_vol": ("00189321", "00189345")}


def fill_enhanced_parameters(series: DataFrame, bronze: DataFrame) -> DataFrame:
    """The series table's thickness and CTDIvol, completed from functional groups.

    A missing value becomes the first one that a frame of the series has, in
    order of instance UID and frame; a frame without a value of its own has the
    shared group's, then the top-level tag's.  Of each instance only the latest
    loaded version counts (ties: greatest payload).  Adds ``frames`` over these
    instances and ``filled``; the table's own values never change.
    """
    keys = ["study_instance_uid", "series_instance_uid"]
    parsed = with_parsed_payload(bronze, (*keys, "sop_instance_uid", "_ingestion_timestamp", "dicom_payload"))
    grouped = P.has_key(_v(), "52009229") | P.has_key(_v(), "52009230")

    def first_value(group: str, tag: str) -> Column:
        whole = F.coalesce(_number(_v(), "52009229", 0, group, 0, tag), _number(_v(), tag))
        each = F.transform(_frame_items(), lambda item: F.coalesce(P.double_at(item, f"$['{group}'].Value[0]['{tag}'].Value[0]"), whole))
        return F.when(F.size(_frame_items()) > 0, F.get(F.filter(each, lambda x: x.isNotNull()), 0)).otherwise(whole)

    # Only versions of instances that ever had groups are compared, so few payloads are shuffled.
    multi_frame = parsed.filter(grouped).select(*keys, "sop_instance_uid").distinct()
    versions = bronze.join(multi_frame, [*keys, "sop_instance_uid"], "left_semi")
    rows = with_parsed_payload(versions, (*keys, "sop_instance_uid", "_ingestion_timestamp", "dicom_payload")).select(
        *keys, "sop_instance_uid", F.struct(
            F.col("_ingestion_timestamp").alias("t"), F.col("dicom_payload").cast("string").alias("p"),
            F.coalesce(F.size(_frame_items()), F.lit(0)).alias("frames"),
            *[first_value(*where).alias(name) for name, where in GROUP_PARAMETERS.items()]).alias("version"))
    latest = rows.groupBy(*keys, "sop_instance_uid").agg(F.max("version").alias("l"))

    def first(name: str) -> Column:
        value = F.col(f"l.{name}")
        return F.min(F.when(value.isNotNull(), F.struct("sop_instance_uid", value.alias("x"))))["x"]

    found = latest.groupBy(*keys).agg(
        F.sum(F.greatest("l.frames", F.lit(0))).alias("_frames"), *[first(n).alias(f"_{n}") for n in GROUP_PARAMETERS])
    filled = F.lit(False)
    for name in GROUP_PARAMETERS:
        filled = filled | (F.col(name).isNull() & F.col(f"_{name}").isNotNull())
    return series.select(*keys, *GROUP_PARAMETERS).join(found, keys, "left").select(
        *keys, *[F.coalesce(n, f"_{n}").alias(n) for n in GROUP_PARAMETERS],
        F.coalesce("_frames", F.lit(0)).cast("long").alias("frames"), filled.alias("filled"))


# ---------------------------------------------------------------- dose reports

def find_dose_reports(bronze: DataFrame, sop_classes: Sequence[str] = (XRAY_DOSE_SR,), keep_payload: bool = False) -> DataFrame:
    """Dose structured reports: one row per SOP instance UID, from its latest
    loaded row (ties: greatest payload text)."""
    p = with_parsed_payload(bronze, ("study_instance_uid", "series_instance_uid", "sop_instance_uid",
                                     "_ingestion_timestamp", "dicom_payload"))
    reports = p.filter((F.trim(_text(_v(), MODALITY_TAG)) == "SR") & F.trim(_text(_v(), SOP_CLASS_TAG)).isin(list(sop_classes)))
    latest = F.max(F.struct(F.col("_ingestion_timestamp").alias("t"), F.col("dicom_payload").cast("string").alias("p"),
                            "study_instance_uid", "series_instance_uid"))
    out = reports.groupBy("sop_instance_uid").agg(latest.alias("_l")).select(
        "_l.study_instance_uid", "_l.series_instance_uid", "sop_instance_uid", F.col("_l.p").alias("dicom_payload"))
    return out if keep_payload else out.drop("dicom_payload")


def content_nodes(reports: DataFrame, max_depth: int = 8, event_code: str = EVENT_CODE) -> DataFrame:
    """Every content item of each report down to ``max_depth`` levels.

    Columns: ``study_instance_uid, sop_instance_uid, path`` (positions from
    the root; array order is depth-first document order), ``code`` and
    ``owner`` (path of the nearest enclosing-or-self event item, carried down
    level by level), plus the item itself as ``_item``.  Each level puts the
    items' children beside them, so a report is parsed once for all levels.
    """
    report = ("study_instance_uid", "sop_instance_uid")
    children = lambda c: F.try_variant_get(c, f"$['{CONTENT_SEQUENCE}'].Value", "array<variant>")
    code = F.trim(P.variant_text(F.col("_item"), "$['0040A043'].Value[0]['00080100'].Value[0]"))

    def coded(items: DataFrame) -> DataFrame:
        owner = F.when(F.col("code") == event_code, F.col("path")).otherwise(F.col("owner"))
        return items.withColumn("code", code).select(*report, "path", "code", owner.alias("owner"), "_item")

    top = reports.select(*report, F.posexplode(children(P.parse_payload(F.col("dicom_payload")))).alias("_pos", "_item"))
    nodes = coded(top.select(*report, F.array("_pos").alias("path"), F.lit(None).cast("array<int>").alias("owner"), "_item"))
    for depth in range(1, max_depth):
        itself = F.array(F.struct("path", "owner", "_item"))
        below = F.transform(children(F.col("_item")), lambda c, i: F.struct(
            F.concat("path", F.array(i)).alias("path"), F.col("owner").alias("owner"), c.alias("_item")))
        deeper = (F.size("path") == depth) & below.isNotNull()
        nodes = coded(nodes.select(*report, F.explode(F.when(deeper, F.concat(itself, below)).otherwise(itself)).alias("_n")).select(*report, "_n.*"))
    return nodes


def dose_events(reports: DataFrame, max_depth: int = 8, event_code: str = EVENT_CODE,
                measure_codes: dict | None = None, phantom_code: str = PHANTOM_CODE, with_uid: bool = False) -> DataFrame:
    """One row per irradiation event of each report, in document order, with
    the first CTDIvol, DLP, kVp and phantom type inside the event's own
    subtree (items of nested events excluded), and its ``event_uid`` on request."""
    measure_codes = dict(MEASURE_CODES if measure_codes is None else measure_codes)
    read_codes = [event_code, *measure_codes.values(), phantom_code, EVENT_UID_CODE]
    nodes = content_nodes(reports, max_depth, event_code).filter(F.col("owner").isNotNull() & F.col("code").isin(read_codes))
    item = F.col("_item")
    # The one-element explode leaves the items behind, which hold whole subtrees: only these values are put in order.
    read = F.struct(
        P.double_at(item, "$['0040A300'].Value[0]['0040A30A'].Value[0]").alias("number"),
        P.variant_text(item, "$['0040A168'].Value[0]['00080100'].Value[0]").alias("phantom"),
        P.variant_text(item, "$['0040A124'].Value[0]").alias("uid"))
    values = nodes.select("study_instance_uid", "sop_instance_uid", "path", "code", "owner", F.explode(F.array(read)).alias("_read"))

    def first(code: str, name: str) -> Column:
        return F.min(F.when(F.col("code") == code, F.struct(F.col("path").alias("p"), F.col("_read")[name].alias("x")))).getField("x")

    aggs = [F.max(F.col("code") == event_code).alias("_is_event")]
    aggs += [first(code, "number").alias(name) for name, code in measure_codes.items()]
    aggs.append(first(phantom_code, "phantom").alias("phantom_type"))
    if with_uid:
        aggs.append(first(EVENT_UID_CODE, "uid").alias("event_uid"))
    per_event = values.groupBy("study_instance_uid", "sop_instance_uid", "owner").agg(*aggs).filter("_is_event")
    w = Window.partitionBy("sop_instance_uid").orderBy("owner")
    return per_event.select(
        "study_instance_uid", "sop_instance_uid", (F.row_number().over(w) - 1).cast("int").alias("event_idx"),
        *measure_codes.keys(), "phantom_type", *["event_uid"] * with_uid)


def latest_versions(bronze: DataFrame) -> DataFrame:
    """Each instance's latest loaded row that parses (ties: greatest payload).

    Rows are dealt out by instance first, so the tasks that read the files do
    not put whole payloads in order.
    """
    rest = [c for c in BRONZE_COLUMNS if c not in ("sop_instance_uid", "_ingestion_timestamp", "dicom_payload")]
    parsed = with_parsed_payload(bronze, BRONZE_COLUMNS)
    newest = F.max(F.struct("_ingestion_timestamp", F.col("dicom_payload").cast("string").alias("dicom_payload"), *rest))
    return parsed.repartition("sop_instance_uid").groupBy("sop_instance_uid").agg(newest.alias("l")).select(
        "l.study_instance_uid", "l.series_instance_uid", "sop_instance_uid", "l.dicom_payload", "l._ingestion_timestamp")


def events_with_protocol(events: DataFrame, images: DataFrame, modality: str = "CT") -> DataFrame:
    """Dose events (with ``event_uid``) and the ``protocol_name`` of the images made by them.

    An image of the same study belongs to an event that it names, one of
    several perhaps; of an event's images the one with the smallest UID that has
    a protocol decides.  Every event stays one row, without images too.
    """
    parsed = with_parsed_payload(images, ("study_instance_uid", "sop_instance_uid"))
    named = parsed.filter(P.read_text(_v(), MODALITY_TAG) == modality).select(
        F.col("study_instance_uid").alias("_study"), "sop_instance_uid", P.read_text(_v(), "00181030").alias("_protocol"),
        F.explode(F.array_distinct(P.read_array(_v(), "00083010"))).alias("_event"))
    made = named.filter(F.col("_protocol").isNotNull()).groupBy("_study", "_event").agg(
        F.min(F.struct("sop_instance_uid", "_protocol"))["_protocol"].alias("protocol_name"))
    same = (events["study_instance_uid"] == made["_study"]) & (events["event_uid"] == made["_event"])
    return events.join(made, same, "left").drop("_study", "_event")


# ---------------------------------------------------------------- private tags

def _hex_value(h: Column) -> Column:
    return F.conv(h, 16, 10).cast("int")


def private_tag(bronze: DataFrame, vendor: str = "SIEMENS", group: str = "0029", creator: str = "XSCAN PRIVATE 2",
                element: str = "01", slots: Sequence[str] = ("10", "11", "12")) -> DataFrame:
    """A vendor field read from the first reserved block (of ``slots``) whose
    creator string equals ``creator``, for instances of the vendor."""
    p = with_parsed_payload(bronze)
    manufacturer = F.upper(F.trim(_text(_v(), MANUFACTURER_TAG)))
    rows = p.filter(F.coalesce(manufacturer.contains(vendor.upper()), F.lit(False)))
    value = None
    for slot in slots:
        cond = _text(_v(), f"{group}00{slot}") == creator
        val = _text(_v(), f"{group}{slot}{element}")
        value = F.when(cond, val) if value is None else value.when(cond, val)
    return rows.select("sop_instance_uid", value.alias("value"))


def resolve_private_tags(bronze: DataFrame) -> DataFrame:
    """Every private element with its group, creator and element, whatever
    reserved block (10-FF) its creator occupies."""
    # The payload as a map of entries, computed once per row behind a
    # one-element explode (it feeds both the creator list and the elements).
    p = with_parsed_payload(bronze).select(
        "sop_instance_uid", F.explode(F.array(F.try_variant_get(_v(), "$", "map<string,variant>"))).alias("_entries"))
    entries = F.col("_entries")
    key_ok = lambda k: k.rlike(r"^[0-9A-Fa-f]{8}$") & (_hex_value(F.substring(k, 1, 4)) % 2 == 1)
    creators = F.transform(
        F.map_entries(F.map_filter(entries, lambda k, v: key_ok(k) & (F.upper(F.substring(k, 5, 2)) == "00")
                                   & (_hex_value(F.substring(k, 7, 2)) >= 16))),
        lambda e: F.named_struct(
            F.lit("k"), F.upper(e["key"]),
            F.lit("c"), F.when(F.schema_of_variant(F.try_variant_get(e["value"], "$.Value[0]", "variant")) == "STRING",
                               F.try_variant_get(e["value"], "$.Value[0]", "string"))),
    )
    elements = F.map_filter(entries, lambda k, v: key_ok(k) & (_hex_value(F.substring(k, 5, 2)) >= 16))
    rows = p.select("sop_instance_uid", creators.alias("_creators"), F.explode(elements).alias("_k", "_e"))
    k = F.upper(F.col("_k"))
    creator_key = F.concat(F.substring(k, 1, 4), F.lit("00"), F.substring(k, 5, 2))
    creator = F.get(F.filter(F.col("_creators"), lambda c: (c["k"] == creator_key) & c["c"].isNotNull()), 0)["c"]
    out = rows.select(
        "sop_instance_uid", F.substring(k, 1, 4).alias("group"), F.trim(creator).alias("creator"),
        F.substring(k, 7, 2).alias("element"),
        P.variant_text(F.col("_e"), "$.Value[0]").alias("value"),
    )
    return out.filter(F.col("creator").isNotNull())


# ---------------------------------------------------------------- flatten

def flatten_nested_tags(bronze: DataFrame) -> DataFrame:
    """Every value of every instance with its full tag path, sequences
    unrolled level by level to any depth.  The items of each level are
    checkpointed in the shared folder, so payloads are parsed for the top level
    only and the walk ends where no instance goes deeper.

    Columns: ``sop_instance_uid, tag_path`` ('/'-joined tag IDs and item
    positions), ``depth`` (1 = top level), ``vr``, ``element`` (0-based
    position in Value) and ``value`` (text; sequence items are walked instead).
    """
    p = with_parsed_payload(bronze)
    as_map = lambda c: F.try_variant_get(c, "$", "map<string,variant>")
    level = p.select("sop_instance_uid", F.lit("").alias("_prefix"), F.explode(as_map(_v())).alias("_tag", "_entry"))
    outs, depth = [], 0
    while depth == 0 or not level.isEmpty():
        depth += 1
        vr = P.variant_text(F.col("_entry"), "$.vr")
        el = level.select(
            "sop_instance_uid", F.concat(F.col("_prefix"), F.col("_tag")).alias("tag_path"), vr.alias("vr"),
            F.posexplode(F.try_variant_get(F.col("_entry"), "$.Value", "array<variant>")).alias("element", "_x"),
        )
        is_item = (F.col("vr") == "SQ")
        outs.append(el.filter(~F.coalesce(is_item, F.lit(False))).select(
            "sop_instance_uid", "tag_path", F.lit(depth).alias("depth"), "vr", F.col("element").cast("int"),
            F.when(F.schema_of_variant(F.col("_x")).startswith("OBJECT"), F.to_json(F.col("_x")))
            .otherwise(F.try_variant_get(F.col("_x"), "$", "string")).alias("value")))
        level = el.filter(F.coalesce(is_item, F.lit(False))).select(
            "sop_instance_uid", F.concat(F.col("tag_path"), F.lit("/"), F.col("element").cast("string"), F.lit("/")).alias("_prefix"),
            F.explode(as_map(F.col("_x"))).alias("_tag", "_entry")).checkpoint()
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


# ---------------------------------------------------------------- bronze counts

def series_with_tag(bronze: DataFrame, tag: str = "00181210") -> DataFrame:
    """Distinct (study, series) having a non-NULL first value of ``tag``."""
    p = with_parsed_payload(bronze)
    return p.filter(_text(_v(), tag).isNotNull()).agg(
        F.count_distinct("study_instance_uid", "series_instance_uid").alias("series_count"))


def bulk_data_count(bronze: DataFrame, tag: str = "7FE00010") -> DataFrame:
    """Instances whose ``tag`` references its content by a BulkDataURI string."""
    p = with_parsed_payload(bronze)
    uri = F.try_variant_get(_v(), P.tag_path(tag) + ".BulkDataURI", "variant")
    return p.agg(F.count_if(F.coalesce(F.schema_of_variant(uri) == "STRING", F.lit(False))).alias("instances"))


def bronze_tag_coverage(bronze: DataFrame, tag: str = "00180050") -> DataFrame:
    """Per payload modality: instances, those carrying the tag key (even
    empty) and their percentage."""
    p = with_parsed_payload(bronze)
    agg = p.groupBy(F.trim(_text(_v(), MODALITY_TAG)).alias("modality")).agg(
        F.count(F.lit(1)).alias("instances"), F.count_if(P.has_key(_v(), tag)).alias("with_tag"))
    return agg.withColumn("pct", F.lit(100.0) * F.col("with_tag") / F.col("instances"))
