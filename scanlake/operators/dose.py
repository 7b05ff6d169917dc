"""Radiation-dose analyses of CT series: outliers, distributions, compliance
against reference levels, and reconciliation with dose-report events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.numbers import pct
from scanlake.operators.ranks import exact_percentiles
from scanlake.operators.scope import volumetric_scope, with_body_region


def volumetric_ct(series: DataFrame) -> DataFrame:
    return volumetric_scope(series).filter(F.col("modality") == "CT")


def dose_outliers(series: DataFrame, region: str = "CHEST", threshold: float = 14.0, metric: str = "ctdi_vol") -> DataFrame:
    """Volumetric CT series of one region whose dose metric is strictly above
    ``threshold``, highest first."""
    s = with_body_region(volumetric_ct(series))
    m = F.col(metric)
    return (
        s.filter((F.col("body_part_normalized") == region) & m.isNotNull() & (m > F.lit(float(threshold))))
        .select("study_instance_uid", "series_instance_uid", "manufacturer", "station_name", "body_part_normalized", m.alias(metric))
        .orderBy(m.desc(), F.col("series_instance_uid"))
    )


def dose_distribution(series: DataFrame, metric: str = "ctdi_vol", levels=(0.5, 0.75, 0.95)) -> DataFrame:
    """Count and exact percentiles of the dose metric per body region,
    highest median first."""
    s = with_body_region(volumetric_ct(series)).filter(F.col(metric).isNotNull())
    names = [f"p{round(p * 100):d}" for p in levels]
    return exact_percentiles(s, metric, ["body_part_normalized"], dict(zip(names, levels))).orderBy(
        F.col(names[0]).desc(), F.col("body_part_normalized").asc_nulls_first())


def dose_compliance(series: DataFrame, levels: DataFrame, metric: str = "ctdi_vol") -> DataFrame:
    """For each region with a reference level: matched series, how many are
    above the level and their percentage."""
    s = with_body_region(volumetric_ct(series)).filter(F.col(metric).isNotNull())
    lv = (levels.select("body_part", F.col("level_mgy").cast("double").alias("level_mgy")))
    joined = s.join(lv, s["body_part_normalized"] == lv["body_part"], "inner")
    agg = joined.groupBy("body_part", "level_mgy").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.count_if(F.col(metric) > F.col("level_mgy")).alias("above"),
    )
    return agg.withColumn("pct_above", pct(F.col("above"), F.col("series_count")))


def dose_report_vs_header(events: DataFrame, series: DataFrame) -> DataFrame:
    """Per study with dose-report events and volumetric CT series: event
    count, report maximum CTDIvol and total DLP, header maximum CTDIvol."""
    ev = events.groupBy("study_instance_uid").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("ctdi_vol").alias("report_max_ctdi"),
        F.sum("dlp").alias("report_total_dlp"),
    )
    hdr = volumetric_ct(series).groupBy("study_instance_uid").agg(F.max("ctdi_vol").alias("header_max_ctdi"))
    return ev.join(hdr, "study_instance_uid", "inner").select(
        "study_instance_uid", "events", "report_max_ctdi", "report_total_dlp", "header_max_ctdi")


def dose_by_protocol(events: DataFrame, metrics: dict[str, str] | None = None, levels=(0.5, 0.75, 0.95)) -> DataFrame:
    """Events per protocol and exact percentiles of their dose; events without a protocol form the NULL row.

    ``metrics`` maps column names to the prefixes of their percentiles.
    """
    metrics = metrics or {"ctdi_vol": "ctdi", "dlp": "dlp"}
    names = {f"p{round(p * 100):d}": float(p) for p in levels}
    values = events.select("protocol_name", F.explode(F.array(*[
        F.struct(F.lit(prefix).alias("metric"), F.col(c).cast("double").alias("value")) for c, prefix in metrics.items()])).alias("_m"))
    ranked = exact_percentiles(values.select("protocol_name", "_m.*"), "value", ["protocol_name", "metric"], names)
    # The events are counted apart from their values, so that a protocol without any dose keeps its row.
    counted = events.groupBy("protocol_name").agg(F.count("*").alias("events"))
    both = counted.unionByName(ranked, allowMissingColumns=True)
    return both.groupBy("protocol_name").agg(F.max("events").alias("events"), *[
        F.max(F.when(F.col("metric") == prefix, F.col(n))).alias(f"{prefix}_{n}") for prefix in metrics.values() for n in names])
