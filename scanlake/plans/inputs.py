"""Shared inputs of the jobs: bronze, the instance extract and the series table,
all derived from one folder of tables.

Each job re-derives what it needs lazily, so one Spark plan covers the whole
path from the bronze scan to the report and Catalyst prunes every column the
report does not use.  Deployments that refresh the series table on a schedule
pass it in directly to the operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.operators.curate import build_series, rollup_series
from scanlake.operators.extract import extract_instances
from scanlake.sources.tables import read_bronze, read_table


def bronze(spark: SparkSession, base: str) -> DataFrame:
    return read_bronze(spark, base)


def instances(spark: SparkSession, base: str) -> DataFrame:
    return extract_instances(bronze(spark, base))


def series(spark: SparkSession, base: str) -> DataFrame:
    """The classified series table built from the folder's bronze and rules."""
    return build_series(bronze(spark, base), read_table(spark, base, "series_type_rules"))


def unclassified_series(spark: SparkSession, base: str) -> DataFrame:
    return rollup_series(instances(spark, base))
