"""Tag exploration over the long (entity-attribute-value) view.

The long view has one row per (study, series, tag) with the tag's first value,
so any tag can be explored without curating a column for it.  It multiplies
rows by the tag count, so it is built with one aggregation that combines
map-side (an instance's tags collapse per series before the shuffle), filters
tags before shuffling where a caller names them, and is stored when reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.numbers import pct
from scanlake.functions.ordering import descending_text
from scanlake.functions.payload import parse_payload
from scanlake.functions.tags import DIRECT_IDENTIFIER_KEYWORDS

ENTRY_SCHEMA = "map<string, struct<vr: string, Value: array<string>>>"

# Private-use characters that stand around a number while a payload is read.
BEFORE_NUMBER, AFTER_NUMBER = "\ue000", "\ue001"
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
FRACTION_OR_EXPONENT = r"(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"


def with_marked_numbers(text: Column) -> Column:
    """JSON text whose numbers with a fraction or an exponent have become marked strings.

    The JSON reader would spell them anew ('2.50' as '2.5').  The expression
    steps over strings as wholes, so numbers inside them stay as they are.
    """
    marked = F.regexp_replace(text, f"({JSON_STRING})|(-?\\d++{FRACTION_OR_EXPONENT})", f"$1{BEFORE_NUMBER}$2{AFTER_NUMBER}")
    for old, new in ((BEFORE_NUMBER + AFTER_NUMBER, ""), (BEFORE_NUMBER, f'"{BEFORE_NUMBER}'), (AFTER_NUMBER, '"')):
        marked = F.replace(marked, F.lit(old), F.lit(new))
    return F.when(text.rlike(rf"[\[,:]\s*-?\d++{FRACTION_OR_EXPONENT}"), marked).otherwise(text)


def without_marks(value: Column) -> Column:
    """Marked numbers as they were written, also inside objects."""
    return F.when(value.contains(BEFORE_NUMBER), F.regexp_replace(value, f'"?{BEFORE_NUMBER}([^"]*)"?', "$1")).otherwise(value)


def instance_tags(bronze: DataFrame, tag_ids: Sequence[str] | None = None) -> DataFrame:
    """One row per (instance row, tag) whose Value has a non-NULL first element.

    Columns: the three UIDs, load time, ``tag_id`` (key upper-cased), ``vr``
    and ``value`` (first element as text: strings unquoted, numbers as
    written, objects as compact JSON in their original key order).  When a
    lower-case key and its upper-case form both carry a value, the upper-case
    one is kept.  Only payloads that are JSON objects without repeated keys
    count.
    """
    text = F.col("dicom_payload").cast("string")
    entries = F.when(parse_payload(text).isNotNull(), F.from_json(with_marked_numbers(text), ENTRY_SCHEMA))
    rows = bronze.select(
        "study_instance_uid", "series_instance_uid", "sop_instance_uid", "_ingestion_timestamp",
        F.explode(F.array(entries)).alias("_m"),
    ).filter(F.col("_m").isNotNull())
    wanted = (lambda k: F.lit(True)) if tag_ids is None else (lambda k: F.upper(k).isin(list(tag_ids)))
    with_value = F.map_filter(F.col("_m"), lambda k, v: wanted(k) & F.get(v["Value"], 0).isNotNull())
    # Upper-case forms that a lower-case key shares with an upper-case key of
    # the same payload; computed once per row (usually empty).
    keys = F.map_keys(with_value)
    upper_keys = F.filter(keys, lambda k: k == F.upper(k))
    other_keys = F.filter(keys, lambda k: k != F.upper(k))
    collided = F.array_intersect(F.transform(other_keys, lambda k: F.upper(k)), upper_keys)
    rows = rows.select(
        "study_instance_uid", "series_instance_uid", "sop_instance_uid", "_ingestion_timestamp",
        collided.alias("_collided"), F.explode(with_value).alias("_key", "_entry"),
    )
    key = F.col("_key")
    shadowed = (key != F.upper(key)) & F.array_contains(F.col("_collided"), F.upper(key))
    return rows.filter(~shadowed).select(
        "study_instance_uid", "series_instance_uid", "sop_instance_uid", "_ingestion_timestamp",
        F.upper(key).alias("tag_id"),
        F.col("_entry.vr").alias("vr"),
        without_marks(F.get(F.col("_entry.Value"), 0)).alias("value"),
    )


def label_tags(df: DataFrame, dictionary: DataFrame, vr_col: str = "vr") -> DataFrame:
    """Adds ``tag_keyword`` and ``tag_name`` from the dictionary and replaces
    the payload VR with the dictionary's; unknown tags keep their ID as
    keyword, 'unknown' as name and the payload VR."""
    d = (dictionary.select(
        F.col("tag_id").alias("_d_tag"), F.col("tag_keyword").alias("_d_kw"),
        F.col("tag_name").alias("_d_name"), F.col("vr").alias("_d_vr")))
    j = df.join(d, df["tag_id"] == d["_d_tag"], "left")
    known = F.col("_d_tag").isNotNull()
    return (
        j.withColumn("tag_keyword", F.when(known, F.col("_d_kw")).otherwise(F.col("tag_id")))
        .withColumn("tag_name", F.when(known, F.col("_d_name")).otherwise(F.lit("unknown")))
        .withColumn(vr_col, F.when(known, F.col("_d_vr")).otherwise(F.col(vr_col)))
        .drop("_d_tag", "_d_kw", "_d_name", "_d_vr")
    )


def tags_long(bronze: DataFrame, dictionary: DataFrame, tag_ids: Sequence[str] | None = None) -> DataFrame:
    """The long view: per (study, series, tag) the value of the smallest-UID
    instance having one (ties: latest load, then greatest value)."""
    t = instance_tags(bronze, tag_ids)
    key = F.struct(
        descending_text(F.col("sop_instance_uid")).alias("k"), F.col("_ingestion_timestamp").alias("t"),
        F.col("value").alias("v"), F.col("vr").alias("vr"))
    first = t.groupBy("study_instance_uid", "series_instance_uid", "tag_id").agg(F.max(key).alias("_f"))
    long = first.select(
        F.col("study_instance_uid").alias("study_uid"), F.col("series_instance_uid").alias("series_uid"),
        "tag_id", F.col("_f.vr").alias("vr"), F.col("_f.v").alias("value"))
    return label_tags(long, dictionary).select(
        "study_uid", "series_uid", "tag_id", "tag_keyword", "tag_name", "vr", "value")


def tag_ids_of(dictionary: DataFrame, keywords: Sequence[str]) -> list[str]:
    """IDs of the tags that carry one of ``keywords``; unknown tags go by their ID."""
    return [r["tag_id"] for r in dictionary.filter(F.col("tag_keyword").isin(list(keywords))).select("tag_id").collect()] + list(keywords)


def _series_count_scalar(series: DataFrame) -> Column:
    return series.agg(F.count(F.lit(1))).scalar()


def tag_inventory(long: DataFrame, series: DataFrame) -> DataFrame:
    """Per tag: series with a value and their share of all series (unrounded)."""
    total = _series_count_scalar(series)
    agg = long.groupBy("tag_id").agg(F.max("tag_keyword").alias("tag_keyword"), F.count(F.lit(1)).alias("series_with_value"))
    return agg.withColumn("coverage_pct", F.lit(100.0) * F.col("series_with_value") / total)


def approx_tag_inventory(bronze: DataFrame, dictionary: DataFrame, series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tag, an approximate distinct-series count straight from instance
    tags: HyperLogLog sketches merge map-side, so the per-series long view is
    never shuffled."""
    t = instance_tags(bronze)
    agg = t.groupBy("tag_id").agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "study_instance_uid", "series_instance_uid"), rsd).alias("approx_series"),
        F.max("vr").alias("vr"))
    labelled = label_tags(agg, dictionary)
    total = _series_count_scalar(series)
    return labelled.select("tag_id", "tag_keyword", "approx_series",
                           (F.lit(100.0) * F.col("approx_series") / total).alias("coverage_pct"))


def top_tags(long: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tags present in most series, with VR and percent of the
    distinct series in the view (1 decimal)."""
    long = long.select("study_uid", "series_uid", "tag_id", "tag_keyword", "vr").checkpoint(eager=True)
    total = long.select("study_uid", "series_uid").distinct().agg(F.count(F.lit(1))).scalar()
    agg = long.groupBy("tag_id").agg(
        F.max("tag_keyword").alias("tag_keyword"), F.min("vr").alias("vr"), F.count(F.lit(1)).alias("series_count"))
    return agg.withColumn("pct", pct(F.col("series_count"), total, 1)).orderBy(
        F.col("series_count").desc(), F.col("tag_id")).limit(k)


def refuse_identifiers(keyword: str) -> None:
    if keyword in DIRECT_IDENTIFIER_KEYWORDS:
        raise PermissionError(f"{keyword} is a direct identifier; its values are not shown")


def value_counts(long: DataFrame, keyword: str = "BodyPartExamined", k: int = 10) -> DataFrame:
    """The ``k`` commonest values of a tag across series and its distinct-value count."""
    refuse_identifiers(keyword)
    rows = long.filter(F.col("tag_keyword") == keyword).select("value").checkpoint(eager=True)
    distinct_values = rows.agg(F.count_distinct("value")).scalar()
    counts = rows.groupBy("value").agg(F.count(F.lit(1)).alias("series_count"))
    return counts.orderBy(F.col("series_count").desc(), F.col("value")).limit(k).withColumn(
        "distinct_values", distinct_values)


def with_series_modality(long: DataFrame, series: DataFrame) -> DataFrame:
    s = series.select(F.col("study_instance_uid").alias("study_uid"), F.col("series_instance_uid").alias("series_uid"), "modality")
    return long.join(s, ["study_uid", "series_uid"], "inner")


def tag_values_by_modality(long: DataFrame, series: DataFrame, keyword: str = "ConvolutionKernel") -> DataFrame:
    refuse_identifiers(keyword)
    rows = with_series_modality(long.filter(F.col("tag_keyword") == keyword), series)
    return rows.groupBy("modality", "value").agg(F.count(F.lit(1)).alias("series_count"))


def tag_difference(long: DataFrame, series: DataFrame, a: str = "CT", b: str = "MR") -> DataFrame:
    """Keywords seen on a series of modality ``a`` and never on ``b`` (anti-join)."""
    rows = with_series_modality(long.select("study_uid", "series_uid", "tag_keyword"), series)
    on_a = rows.filter(F.col("modality") == a).select("tag_keyword").distinct()
    on_b = rows.filter(F.col("modality") == b).select("tag_keyword").distinct()
    return on_a.join(on_b, "tag_keyword", "left_anti")


def cross_tag_counts(long: DataFrame, series: DataFrame, keywords: Sequence[str] = ("SliceThickness", "Manufacturer"),
                     modality: str = "CT", k: int = 20, names: Sequence[str] | None = None) -> DataFrame:
    """Counts of value combinations of several tags over series having all of
    them, top ``k``; a pivot replaces one self-join per tag."""
    for kw in keywords:
        refuse_identifiers(kw)
    names = list(names) if names else [f"{_snake(kw)}_value" for kw in keywords]
    rows = long.filter(F.col("tag_keyword").isin(list(keywords)))
    wide = rows.groupBy("study_uid", "series_uid").pivot("tag_keyword", list(keywords)).agg(F.max("value"))
    wide = with_series_modality(wide, series).filter(F.col("modality") == modality)
    for kw in keywords:
        wide = wide.filter(F.col(kw).isNotNull())
    counts = wide.groupBy(*[F.col(kw).alias(n) for kw, n in zip(keywords, names)]).agg(F.count(F.lit(1)).alias("series_count"))
    return counts.orderBy(F.col("series_count").desc(), *names).limit(k)


def _snake(keyword: str) -> str:
    out = []
    for i, ch in enumerate(keyword):
        if ch.isupper() and i and (not keyword[i - 1].isupper() or (i + 1 < len(keyword) and keyword[i + 1].islower())):
            out.append("_")
        out.append(ch.lower())
    return "".join(out)
