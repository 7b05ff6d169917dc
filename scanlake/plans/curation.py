"""Curation jobs: the instance extract, the series table and its checks,
labels and normalisations per series.  Each takes ``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.normalize import body_region
from scanlake.functions.tags import TagSpec
from scanlake.operators import curate
from scanlake.operators.nested import fill_enhanced_parameters as _fill_enhanced
from scanlake.operators.privacy import with_ages as _with_ages
from scanlake.operators.profile import value_profile
from scanlake.operators.scope import (
    exclude_derived as _exclude_derived,
    normalize_manufacturer_by_config as _by_config,
    volumetric_scope,
    with_vendor,
)
from scanlake.operators.utilisation import with_acquisition_ts
from scanlake.plans.inputs import bronze, instances, series, unclassified_series
from scanlake.session import run_folder
from scanlake.sources.tables import read_table

KEYS = ["study_instance_uid", "series_instance_uid"]
# Default uncurated tags attached to the series table on request.
ADDED_TAGS = (TagSpec("convolution_kernel", "00181210", "text"), TagSpec("number_of_frames", "00280008", "int"))


def extract_instances(spark: SparkSession, base: str) -> DataFrame:
    return instances(spark, base)


def build_silver_series(spark: SparkSession, base: str) -> DataFrame:
    """Builds the series table, stores it ordered by (modality, study UID) in
    the shared folder, warns on failed constancy expectations (over all
    series) and returns the stored table."""
    b = bronze(spark, base)
    s = series(spark, base)
    path = run_folder(spark, "series")
    curate.write_series(s, path)
    curate.warn_on_failures(curate.expectation_report(curate.constancy_counts(curate.extract_instances(b))))
    return spark.read.parquet(path)


def reclassify_series(spark: SparkSession, base: str) -> DataFrame:
    s = curate.classify_series(unclassified_series(spark, base), read_table(spark, base, "series_type_rules"))
    return s.select(*KEYS, "series_type")


def series_constancy_violations(spark: SparkSession, base: str) -> DataFrame:
    return curate.constancy_violations(instances(spark, base))


def expectation_report(spark: SparkSession, base: str) -> DataFrame:
    report = curate.expectation_report(curate.constancy_counts(instances(spark, base)))
    return curate.warn_on_failures(report)


def silver_add_tag(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base).select(*KEYS)
    return curate.attach_tags(s, bronze(spark, base), ADDED_TAGS)


def uid_divergence(spark: SparkSession, base: str) -> DataFrame:
    return curate.uid_divergence(bronze(spark, base))


def volumetric_series(spark: SparkSession, base: str) -> DataFrame:
    return volumetric_scope(series(spark, base)).select(*KEYS, "modality", "series_type")


def exclude_derived(spark: SparkSession, base: str) -> DataFrame:
    return _exclude_derived(volumetric_scope(series(spark, base))).select(*KEYS, "image_type")


def normalize_manufacturer(spark: SparkSession, base: str) -> DataFrame:
    return with_vendor(series(spark, base)).select(*KEYS, "manufacturer", "manufacturer_normalized")


def normalize_manufacturer_by_config(spark: SparkSession, base: str) -> DataFrame:
    s = _by_config(series(spark, base), read_table(spark, base, "vendor_config"))
    return s.select(*KEYS, "manufacturer", "manufacturer_group")


def normalize_body_part(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base)
    return s.select(*KEYS, "body_part_examined", body_region(F.col("body_part_examined")).alias("body_part_normalized"))


def with_ages(spark: SparkSession, base: str) -> DataFrame:
    return _with_ages(series(spark, base)).select(*KEYS, "patient_age", "age_years", "age_days")


def acquisition_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return with_acquisition_ts(series(spark, base)).select(*KEYS, "acquisition_ts")


def rule_effect(spark: SparkSession, base: str) -> DataFrame:
    return curate.rule_effect(unclassified_series(spark, base), read_table(spark, base, "series_type_rules"))


def series_value_profile(spark: SparkSession, base: str) -> DataFrame:
    return value_profile(series(spark, base))


def fill_enhanced_parameters(spark: SparkSession, base: str) -> DataFrame:
    return _fill_enhanced(series(spark, base), bronze(spark, base))
