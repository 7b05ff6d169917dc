"""Jobs that read bronze headers directly: profiling, nested, multi-frame and
private content, and bronze-level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.operators import nested, profile
from scanlake.plans.inputs import bronze
from scanlake.sources.tables import read_table


def profile_payload_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_payload_columns(read_table(spark, base, "dicom_raw"))


def validate_payloads(spark: SparkSession, base: str) -> DataFrame:
    return profile.validate_payloads(bronze(spark, base))


def payload_schema(spark: SparkSession, base: str) -> DataFrame:
    return profile.payload_schema(bronze(spark, base))


def tag_richness(spark: SparkSession, base: str) -> DataFrame:
    return profile.tag_richness(bronze(spark, base))


def series_with_tag(spark: SparkSession, base: str) -> DataFrame:
    return nested.series_with_tag(bronze(spark, base), "00181210")


def bulk_data_count(spark: SparkSession, base: str) -> DataFrame:
    return nested.bulk_data_count(bronze(spark, base), "7FE00010")


def bronze_tag_coverage(spark: SparkSession, base: str) -> DataFrame:
    return nested.bronze_tag_coverage(bronze(spark, base), "00180050")


def classify_iod(spark: SparkSession, base: str) -> DataFrame:
    return nested.classify_iod(bronze(spark, base))


def extract_sequence_values(spark: SparkSession, base: str) -> DataFrame:
    return nested.extract_sequence(bronze(spark, base))


def extract_person_name(spark: SparkSession, base: str, allow_phi: bool = False) -> DataFrame:
    """Refuses unless ``allow_phi`` is passed explicitly."""
    return nested.extract_person_name(bronze(spark, base), "00100010", allow_phi)


def shared_group_params(spark: SparkSession, base: str) -> DataFrame:
    return nested.shared_group_params(bronze(spark, base))


def explode_frames(spark: SparkSession, base: str) -> DataFrame:
    return nested.explode_frames(bronze(spark, base))


def effective_frame_params(spark: SparkSession, base: str) -> DataFrame:
    return nested.effective_frame_params(bronze(spark, base))


def private_tag_value(spark: SparkSession, base: str) -> DataFrame:
    return nested.private_tag(bronze(spark, base), "SIEMENS", "0029", "XSCAN PRIVATE 2", "01")


def resolve_private_tags(spark: SparkSession, base: str) -> DataFrame:
    return nested.resolve_private_tags(bronze(spark, base))


def flatten_nested_tags(spark: SparkSession, base: str) -> DataFrame:
    return nested.flatten_nested_tags(bronze(spark, base))
