"""Curation: instances rolled up to series, classified by rules, checked.

The series table (silver) is one aggregation grouped by (study UID, series
UID).  Each attribute is the first non-NULL value in instance order (see
:mod:`scanlake.functions.ordering`), so the whole rollup is a single
partial/final hash-or-sort aggregate: one shuffle, combined map-side, safe for
a series that holds a large share of all rows.  Classification reads the
rule table as one array value and takes the first rule that matches, so it
adds no join and no shuffle, however many rules there are.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.ordering import descending_text, first_by_instance
from scanlake.functions import payload as P
from scanlake.functions.tags import INSTANCE_TAGS, SERIES_UID_TAG, SOP_UID_TAG, STUDY_UID_TAG, TagSpec
from scanlake.operators.extract import extract_instances

log = logging.getLogger(__name__)

SERIES_KEYS = ("study_instance_uid", "series_instance_uid")


def attribute_columns(inst: DataFrame) -> list[str]:
    skip = set(SERIES_KEYS) | {"sop_instance_uid", "_ingestion_timestamp"}
    return [c for c in inst.columns if c not in skip]


def rollup_series(inst: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (study, series): first non-NULL value of each attribute,
    ``instance_count`` (repeats counted) and the latest load time."""
    cols = list(columns) if columns is not None else attribute_columns(inst)
    keyed = inst.withColumn("_sop_desc", descending_text(F.col("sop_instance_uid")))
    ts = F.col("_ingestion_timestamp")
    aggs = [first_by_instance(F.col(c), F.col("_sop_desc"), ts).alias(c) for c in cols]
    return keyed.groupBy(*SERIES_KEYS).agg(
        *aggs,
        F.count(F.lit(1)).alias("instance_count"),
        F.max(ts).alias("_last_ingestion_timestamp"),
    )


# ---------------------------------------------------------------- rules

def image_type_class(image_type: Column) -> Column:
    """Upper-cased third element of the image type; NULL with fewer than three."""
    return F.upper(F.try_element_at(image_type, F.lit(3)))


def rule_list(rules: DataFrame) -> Column:
    """The rule table as one array value in order of precedence (priority, then rule_id)."""
    limits = F.split("match_value", r"\|")
    pair = F.size(limits) == 2
    rule = F.struct(
        "priority", "rule_id", "series_type",
        F.concat_ws("/", "signal_source", "match_operator").alias("kind"), "match_value",
        F.split("match_value", ",").alias("listed"),
        F.when(pair, P.to_int(F.get(limits, 0))).alias("most_images"),
        F.when(pair, P.to_double(F.get(limits, 1))).alias("thinnest"))
    return rules.agg(F.sort_array(F.collect_list(rule))).scalar()


def rule_matches(rule: Column) -> Column:
    """Whether a series matches a rule of :func:`rule_list`.

    A NULL signal never matches (also under ``not_in``), nor does an
    unsupported kind of rule or a value that does not parse.
    """
    kind, listed = rule["kind"], rule["listed"]
    image_class, modality = image_type_class(F.col("image_type")), F.col("modality")
    matched = (
        F.when(kind == "image_type_class/equals", image_class == rule["match_value"])
        .when(kind == "image_type_class/in", F.array_contains(listed, image_class))
        .when(kind == "series_description/like", F.like(F.upper("protocol_name"), rule["match_value"]))
        .when(kind == "modality/in", F.array_contains(listed, modality))
        .when(kind == "modality/not_in", ~F.array_contains(listed, modality))
        .when(kind == "image_count_thickness/lt_and",
              (F.col("instance_count") <= rule["most_images"]) & (F.col("slice_thickness") > rule["thinnest"])))
    return F.coalesce(matched, F.lit(False))


def classify_series(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds (or replaces) ``series_type``: that of the first matching rule, else 'other'."""
    first = F.get(F.filter("_rules", rule_matches), 0)
    ruled = series.withColumn("_rules", rule_list(rules))
    return ruled.withColumn("series_type", F.coalesce(first["series_type"], F.lit("other"))).drop("_rules")


def rule_effect(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: series that it matches, series whose type it decides, and
    whether it is active, shadowed by earlier rules, or dead."""
    hits = series.withColumn("_rules", rule_list(rules)).select(F.posexplode(F.filter("_rules", rule_matches)).alias("place", "rule"))
    counts = hits.groupBy("rule.rule_id").agg(F.count("*").alias("matched"), F.count_if(F.col("place") == 0).alias("decided"))
    out = rules.select("rule_id", "series_type", "priority").join(counts, "rule_id", "left").fillna(0, ["matched", "decided"])
    return out.withColumn("status", F.when(F.col("matched") == 0, "dead").when(F.col("decided") == 0, "shadowed").otherwise("active"))


def build_series(bronze: DataFrame, rules: DataFrame, extra_tags: Sequence[TagSpec] = ()) -> DataFrame:
    """The series table end to end: extract, roll up, classify.

    ``extra_tags`` adds uncurated attributes as further columns.
    """
    inst = extract_instances(bronze, tuple(INSTANCE_TAGS) + tuple(extra_tags))
    return classify_series(rollup_series(inst), rules)


def write_series(series: DataFrame, path: str, partitions: int | None = None) -> None:
    """Full refresh of the series table, range-partitioned and sorted by
    (modality, study UID) so scans filtering on modality skip files."""
    out = series.repartitionByRange(partitions, "modality", "study_instance_uid") if partitions else \
        series.repartitionByRange("modality", "study_instance_uid")
    out.sortWithinPartitions("modality", "study_instance_uid").write.parquet(path)


# ---------------------------------------------------------------- quality

CONSTANCY_CHECKS = (
    ("modality_is_series_constant", "modality_distinct_count"),
    ("manufacturer_is_series_constant", "manufacturer_distinct_count"),
    ("slice_thickness_is_series_constant_or_null", "slice_thickness_distinct_count"),
)


def constancy_counts(inst: DataFrame) -> DataFrame:
    """Per series, distinct non-NULL modality, manufacturer and thickness values."""
    return inst.groupBy(*SERIES_KEYS).agg(
        F.count_distinct(F.trim("modality")).alias("modality_distinct_count"),
        F.count_distinct(F.trim("manufacturer")).alias("manufacturer_distinct_count"),
        F.count_distinct("slice_thickness").alias("slice_thickness_distinct_count"),
    )


def constancy_violations(inst: DataFrame) -> DataFrame:
    """Series whose modality, manufacturer or thickness takes several values."""
    counts = constancy_counts(inst)
    return counts.filter(
        (F.col("modality_distinct_count") > 1)
        | (F.col("manufacturer_distinct_count") > 1)
        | (F.col("slice_thickness_distinct_count") > 1)
    )


def expectation_report(counts: DataFrame, checks=CONSTANCY_CHECKS, max_distinct: int = 1) -> DataFrame:
    """Passed and failed series per named check, over all series.

    Nothing is dropped: the report is the warning.
    """
    aggs = []
    for name, col in checks:
        aggs.append(F.count_if(F.col(col) <= max_distinct).alias(f"{name}__passed"))
        aggs.append(F.count_if(~(F.col(col) <= max_distinct)).alias(f"{name}__failed"))
    wide = counts.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.col(f"{name}__passed").alias("passed"), F.col(f"{name}__failed").alias("failed"))
        for name, _ in checks
    ]
    return wide.select(F.inline(F.array(*rows)))


def warn_on_failures(report: DataFrame) -> DataFrame:
    """Logs a warning per failing check; returns the report unchanged."""
    for row in report.filter(F.col("failed") > 0).collect():
        log.warning("expectation %s failed for %d series", row["check_name"], row["failed"])
    return report


def uid_divergence(bronze: DataFrame) -> DataFrame:
    """Per UID kind: all rows, and rows whose top-level UID differs from the
    payload's first Value element (unparsable payloads or NULLs count only
    in the total)."""
    text = F.col("dicom_payload").cast("string")
    rows = bronze.select("study_instance_uid", "series_instance_uid", "sop_instance_uid",
                         F.explode(F.array(P.parse_payload(text))).alias("_v"))
    kinds = (("study", "study_instance_uid", STUDY_UID_TAG), ("series", "series_instance_uid", SERIES_UID_TAG),
             ("sop", "sop_instance_uid", SOP_UID_TAG))
    aggs = [F.count(F.lit(1)).alias("total")]
    for kind, col, tag in kinds:
        inner = P.variant_text(F.col("_v"), P.value_path(tag))
        aggs.append(F.count_if(F.coalesce(F.col(col) != inner, F.lit(False))).alias(f"d_{kind}"))
    wide = rows.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(k).alias("uid_kind"), F.col("total").alias("total"), F.col(f"d_{k}").alias("divergent"))
                      for k, _, _ in kinds])
    return wide.select(F.inline(cells))


def attach_tags(series: DataFrame, bronze: DataFrame, specs: Sequence[TagSpec]) -> DataFrame:
    """Adds uncurated tags at series grain (same first-value rule as the
    series table); series without the tag get NULL, row count unchanged."""
    inst = extract_instances(bronze, specs)
    extra = rollup_series(inst, [s.name for s in specs]).drop("instance_count", "_last_ingestion_timestamp")
    return series.join(extra, list(SERIES_KEYS), "left")
