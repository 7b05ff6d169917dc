"""Ingest jobs: landing lines to bronze, merging re-sends, payload migration."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.payload import parse_value
from scanlake.operators import versions
from scanlake.session import run_folder
from scanlake.sources import landing
from scanlake.sources.archives import with_identifiers
from scanlake.sources.dictionary import build_tag_dictionary
from scanlake.sources.tables import read_bronze, read_table

log = logging.getLogger(__name__)


def ingest_landing_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Validates the landing lines, writes a bronze table in the shared
    folder, quarantines rejected lines and logs read/accepted/rejected counts."""
    out = run_folder(spark, "bronze_ingest")
    bronze, report = landing.ingest(spark, read_table(spark, base, "dicom_landing"), f"{out}/bronze", f"{out}/quarantine")
    log.info("landing ingest: read %d, accepted %d, rejected %d, bronze rows %d",
             report.read, report.accepted, report.rejected, report.bronze_rows)
    return bronze


def bronze_merge_landing(spark: SparkSession, base: str) -> DataFrame:
    """Upserts accepted landing lines into bronze by SOP instance UID (newest
    version wins) and writes the merged table and the quarantine."""
    out = run_folder(spark, "bronze_merge")
    checked = landing.validate_lines(read_table(spark, base, "dicom_landing"))
    landing.quarantine(checked).write.parquet(f"{out}/quarantine")
    accepted = checked.filter("accepted").select(
        "study_instance_uid", "series_instance_uid", "sop_instance_uid", F.col("value").alias("dicom_payload"),
        F.current_timestamp().alias("_ingestion_timestamp"), "file_path", "line_no")
    merged = landing.merge_landing(read_bronze(spark, base), accepted)
    merged.write.parquet(f"{out}/bronze")
    return spark.read.parquet(f"{out}/bronze")


def migrate_payload_to_variant(spark: SparkSession, base: str) -> DataFrame:
    """Rewrites bronze with the payload parsed to VARIANT (NULL where the text
    is not valid JSON or repeats a key), keeping every row."""
    out = run_folder(spark, "bronze_variant")
    b = read_bronze(spark, base)
    migrated = b.withColumn("dicom_payload", parse_value(F.col("dicom_payload").cast("string")))
    obs = Observation("migrate")
    migrated.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("dicom_payload").isNull()).alias("unparsed")) \
        .write.parquet(out)
    log.info("payload migration: %d rows, %d did not parse", obs.get["rows"], obs.get["unparsed"])
    return spark.read.parquet(out)


def onboard_archive(spark: SparkSession, base: str, table: str = "dicom_dose_feed", load_time: str = "received_at") -> DataFrame:
    """Stores another archive's accepted rows in the canonical bronze layout and logs how many were rejected."""
    out = run_folder(spark, "bronze_onboarded")
    obs = Observation("onboard")
    checked = with_identifiers(read_table(spark, base, table), load_time).observe(
        obs, F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    checked.filter("accepted").drop("accepted").write.parquet(out)
    log.info("archive %s: accepted %d, rejected %d rows", table, obs.get["accepted"], obs.get["rejected"])
    return spark.read.parquet(out)


def resend_changes(spark: SparkSession, base: str) -> DataFrame:
    """What re-sent instances changed per tag, those waiting in landing included."""
    dictionary = build_tag_dictionary(read_table(spark, base, "tag_dictionary"))
    return versions.resend_changes(read_bronze(spark, base), landing.validate_lines(read_table(spark, base, "dicom_landing")), dictionary)
