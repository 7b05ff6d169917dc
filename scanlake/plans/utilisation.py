"""Scanner-utilisation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.operators import utilisation as u
from scanlake.operators.extract import extract_instances
from scanlake.plans.inputs import instances, series
from scanlake.sources.archives import with_identifiers
from scanlake.sources.tables import read_table

AS_OF = "2025-12-31"


def study_duration(spark: SparkSession, base: str) -> DataFrame:
    return u.study_duration(series(spark, base), "CT", AS_OF, 90)


def interpatient_gaps(spark: SparkSession, base: str) -> DataFrame:
    return u.interpatient_gaps(series(spark, base), "CT", same_day=True)


def station_sites(spark: SparkSession, base: str) -> DataFrame:
    return u.station_sites(series(spark, base), read_table(spark, base, "station_registry"), "CT")


def station_utilisation_report(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base)
    reg = read_table(spark, base, "station_registry")
    return u.station_utilisation_report(
        u.study_duration(s, "CT", AS_OF, 90), u.interpatient_gaps(s, "CT", True), u.station_sites(s, reg, "CT"))


def station_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    return u.hourly_load(instances(spark, base), "CT")


def series_scan_time(spark: SparkSession, base: str, table: str = "dicom_dose_feed", load_time: str = "received_at") -> DataFrame:
    """How long each series of another archive took to acquire."""
    rows = with_identifiers(read_table(spark, base, table), load_time).filter("accepted")
    return u.series_scan_time(extract_instances(rows, u.SCAN_TIME_TAGS))
