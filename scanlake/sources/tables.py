"""Reading the input tables and small configuration tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` each.  The
configuration tables are joined plainly, so Spark picks the join by their size; rules and
patterns are read as one array value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

BRONZE_COLUMNS = ("study_instance_uid", "series_instance_uid", "sop_instance_uid", "dicom_payload", "_ingestion_timestamp")
PAYLOAD_NAMES = ("dicom_payload", "payload", "metadata", "dicom_json", "dicom_metadata")
# Other names of the UID columns, compared without case.
UID_NAMES = {
    "study_instance_uid": ("study_uid", "studyinstanceuid", "studyuid"),
    "series_instance_uid": ("series_uid", "seriesinstanceuid", "seriesuid"),
    "sop_instance_uid": ("sop_uid", "instance_uid", "sopinstanceuid"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_bronze(spark: SparkSession, base: str, name: str = "dicom_raw", payload_col: str = "dicom_payload") -> DataFrame:
    """The bronze table with its payload column named ``dicom_payload``.

    Fails when the payload column is missing, before any job runs.
    """
    df = read_table(spark, base, name)
    return require_payload(df, payload_col)


def require_payload(df: DataFrame, payload_col: str = "dicom_payload") -> DataFrame:
    if payload_col not in df.columns:
        raise ValueError(f"payload column {payload_col!r} not found; columns are {df.columns}")
    if payload_col != "dicom_payload":
        df = df.withColumnRenamed(payload_col, "dicom_payload")
    return df


def payload_column(df: DataFrame) -> str | None:
    """The payload: a VARIANT column first, else the first present of the usual names."""
    variants = [f.name for f in df.schema if isinstance(f.dataType, VariantType)]
    return next((n for n in (*variants, *PAYLOAD_NAMES) if n in df.columns), None)


def uid_column(df: DataFrame, name: str) -> str | None:
    """The column that holds the UID ``name``, under that name or a usual variant."""
    if name in df.columns:
        return name
    present = {c.lower(): c for c in reversed(df.columns)}
    return next((present[n] for n in UID_NAMES[name] if n in present), None)
