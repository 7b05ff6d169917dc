"""Fleet reports over a folder of tables: volumes, distributions, vendor
thresholds, trends and coverage.  Each job takes ``(spark, base)`` where
``base`` holds the bronze and configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.operators import fleet
from scanlake.operators.scope import (
    scout_exclusion_gap as _scout_exclusion_gap,
    slice_category as _slice_category,
    threshold_filter as _threshold_filter,
    vendor_qualification as _vendor_qualification,
    volumetric_scope,
    with_vendor,
)
from scanlake.plans.inputs import instances, series
from scanlake.sources.tables import read_table

COVERAGE_COLUMNS = ("slice_thickness", "kvp", "ctdi_vol", "repetition_time", "body_part_examined", "contrast_bolus_agent")


def thickness_distribution_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    """p50/p90/p99 slice thickness of volumetric CT series per normalised vendor."""
    ct = with_vendor(volumetric_scope(series(spark, base)).filter(F.col("modality") == "CT"), "vendor")
    return fleet.distribution(ct, "slice_thickness", "vendor", (0.5, 0.9, 0.99))


def approx_thickness_distribution(spark: SparkSession, base: str) -> DataFrame:
    """As the thickness distribution, with quantile sketches for very large fleets."""
    ct = with_vendor(volumetric_scope(series(spark, base)).filter(F.col("modality") == "CT"), "vendor")
    return fleet.approx_distribution(ct, "slice_thickness", "vendor", (0.5, 0.9, 0.99))


def volume_counts(spark: SparkSession, base: str) -> DataFrame:
    return fleet.volume_counts(instances(spark, base), ("modality",))


def localizer_count(spark: SparkSession, base: str) -> DataFrame:
    return fleet.localizer_count(instances(spark, base))


def parameter_stats(spark: SparkSession, base: str) -> DataFrame:
    s = with_vendor(volumetric_scope(series(spark, base)), "vendor")
    return fleet.parameter_stats(s, "slice_thickness", ("modality", "vendor"))


def vendor_qualification(spark: SparkSession, base: str) -> DataFrame:
    return _vendor_qualification(series(spark, base), "CT", "slice_thickness", "<=", {"PHILIPS": 0.80}, 0.425)


def qualification_rates(spark: SparkSession, base: str) -> DataFrame:
    return fleet.qualification_rates(vendor_qualification(spark, base))


def thin_slice_summary(spark: SparkSession, base: str) -> DataFrame:
    return fleet.thin_slice_summary(series(spark, base))


def threshold_filter(spark: SparkSession, base: str) -> DataFrame:
    return _threshold_filter(series(spark, base), "CT", "slice_thickness", "<=", 1.0)


def slice_category(spark: SparkSession, base: str) -> DataFrame:
    return _slice_category(series(spark, base), read_table(spark, base, "vendor_config"))


def volume_trend(spark: SparkSession, base: str) -> DataFrame:
    return fleet.volume_trend(series(spark, base), "month", ("CT", "MR"), "2023-01-01", by_vendor=True)


def parameter_trend(spark: SparkSession, base: str) -> DataFrame:
    return fleet.parameter_trend(series(spark, base), "CT", "slice_thickness", "month", 0.9)


def coverage_audit(spark: SparkSession, base: str) -> DataFrame:
    return fleet.coverage(series(spark, base), "slice_thickness", "modality", parameter_scope=False)


def coverage_matrix(spark: SparkSession, base: str) -> DataFrame:
    return fleet.coverage_matrix(series(spark, base), COVERAGE_COLUMNS, "modality")


def period_over_period(spark: SparkSession, base: str) -> DataFrame:
    """Monthly distinct CT and MR studies with the previous month and the change."""
    trend = fleet.volume_trend(series(spark, base), "month", ("CT", "MR"), "2023-01-01", by_vendor=False).select("period", "studies")
    filled = fleet.fill_calendar(trend, ["studies"], fill=0)
    return fleet.period_over_period(filled, "studies", 1, previous="previous_studies").select(
        "period", "studies", "previous_studies", "change")


def monthly_p90_thickness_yoy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly p90 thickness of volumetric CT against the same month a year earlier."""
    trend = fleet.parameter_trend(series(spark, base), "CT", "slice_thickness", "month", 0.9).select("period", "value")
    filled = fleet.fill_calendar(trend, ["value"], fill=None)
    return fleet.period_over_period(filled, "value", 12, previous="previous_value").select(
        "period", "value", "previous_value", "change")


def parameter_outliers(spark: SparkSession, base: str) -> DataFrame:
    s = with_vendor(volumetric_scope(series(spark, base)), "vendor")
    return fleet.parameter_outliers(s, "slice_thickness", ("modality", "vendor"), 1.5)


def protocol_compliance(spark: SparkSession, base: str) -> DataFrame:
    return fleet.protocol_compliance(volumetric_scope(series(spark, base)), read_table(spark, base, "protocol_targets"))


def series_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return fleet.series_type_counts(series(spark, base))


def thickness_raw_vs_curated(spark: SparkSession, base: str) -> DataFrame:
    return fleet.thickness_raw_vs_curated(instances(spark, base), series(spark, base), "CT")


def station_weekly_change(spark: SparkSession, base: str) -> DataFrame:
    return fleet.study_changes(series(spark, base), "station_name", "week")


def scout_exclusion_gap(spark: SparkSession, base: str) -> DataFrame:
    return _scout_exclusion_gap(series(spark, base))
