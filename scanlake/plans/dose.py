"""Radiation-dose jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.operators import dose, nested
from scanlake.plans.inputs import bronze, series
from scanlake.sources.archives import with_identifiers
from scanlake.sources.tables import read_table


def dose_outliers(spark: SparkSession, base: str) -> DataFrame:
    return dose.dose_outliers(series(spark, base), "CHEST", 14.0, "ctdi_vol")


def dose_distribution(spark: SparkSession, base: str) -> DataFrame:
    return dose.dose_distribution(series(spark, base))


def dose_compliance(spark: SparkSession, base: str) -> DataFrame:
    out = dose.dose_compliance(series(spark, base), read_table(spark, base, "dose_levels"))
    return out.select("body_part", "level_mgy", "series_count", "above", "pct_above")


def find_dose_reports(spark: SparkSession, base: str) -> DataFrame:
    return nested.find_dose_reports(bronze(spark, base))


def dose_events(spark: SparkSession, base: str) -> DataFrame:
    reports = nested.find_dose_reports(bronze(spark, base), keep_payload=True)
    return nested.dose_events(reports, max_depth=8)


def dose_report_vs_header(spark: SparkSession, base: str) -> DataFrame:
    return dose.dose_report_vs_header(dose_events(spark, base), series(spark, base))


def dose_events_by_protocol(spark: SparkSession, base: str, table: str = "dicom_dose_feed", load_time: str = "received_at") -> DataFrame:
    """Dose percentiles per scan protocol, from another archive's dose reports and the images they tell of."""
    latest = nested.latest_versions(with_identifiers(read_table(spark, base, table), load_time).drop("accepted"))
    events = nested.dose_events(nested.find_dose_reports(latest, keep_payload=True), with_uid=True)
    return dose.dose_by_protocol(nested.events_with_protocol(events, latest))
