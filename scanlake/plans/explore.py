"""Tag-exploration jobs over the long view and the dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scanlake.operators import explore
from scanlake.operators.profile import map_columns_to_tags as _map_columns, schema_columns
from scanlake.plans.inputs import bronze, series
from scanlake.session import run_folder
from scanlake.sources.dictionary import build_tag_dictionary as _build_dictionary, lookup_keywords as _lookup, write_dictionary
from scanlake.sources.tables import read_table

LOOKUP_KEYWORDS = ("SliceThickness", "Modality", "Manufacturer", "CTDIvol", "PatientAge")
CROSSED = ("SliceThickness", "Manufacturer")


def dictionary(spark: SparkSession, base: str) -> DataFrame:
    return _build_dictionary(read_table(spark, base, "tag_dictionary"))


def build_tag_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Builds the dictionary, writes it to the shared folder and returns it."""
    path = run_folder(spark, "tag_dictionary")
    write_dictionary(dictionary(spark, base), path)
    return spark.read.parquet(path)


def lookup_keywords(spark: SparkSession, base: str) -> DataFrame:
    return _lookup(dictionary(spark, base), LOOKUP_KEYWORDS)


def long_view(spark: SparkSession, base: str, keywords: Sequence[str] | None = None) -> DataFrame:
    """The long view, or only the tags with one of ``keywords``."""
    known = dictionary(spark, base)
    return explore.tags_long(bronze(spark, base), known, keywords and explore.tag_ids_of(known, keywords))


def build_tags_long(spark: SparkSession, base: str) -> DataFrame:
    """Builds the long view and stores it in the shared folder for reuse."""
    path = run_folder(spark, "tags_long")
    long_view(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def tag_inventory(spark: SparkSession, base: str) -> DataFrame:
    return explore.tag_inventory(long_view(spark, base), series(spark, base))


def approx_tag_inventory(spark: SparkSession, base: str) -> DataFrame:
    return explore.approx_tag_inventory(bronze(spark, base), dictionary(spark, base), series(spark, base))


def top_tags(spark: SparkSession, base: str) -> DataFrame:
    return explore.top_tags(long_view(spark, base), 20)


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return explore.value_counts(long_view(spark, base, ["BodyPartExamined"]), "BodyPartExamined", 10)


def tag_values_by_modality(spark: SparkSession, base: str) -> DataFrame:
    return explore.tag_values_by_modality(long_view(spark, base, ["ConvolutionKernel"]), series(spark, base), "ConvolutionKernel")


def tag_difference(spark: SparkSession, base: str) -> DataFrame:
    return explore.tag_difference(long_view(spark, base), series(spark, base), "CT", "MR")


def cross_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return explore.cross_tag_counts(long_view(spark, base, CROSSED), series(spark, base), CROSSED,
                                    "CT", 20, ("slice_thickness_value", "manufacturer_value"))


def map_columns_to_tags(spark: SparkSession, base: str) -> DataFrame:
    """Maps the series table's columns to dictionary tags."""
    cols = schema_columns(spark, series(spark, base), "dicom_series")
    return _map_columns(cols, dictionary(spark, base))
