"""Landing JSONL files to bronze: read, validate, quarantine, merge.

A landing line is accepted when, trimmed of white space, it is one JSON object
without repeated keys whose study (0020000D), series (0020000E) and instance
(00080018) UIDs each have a non-empty string as first Value element.  Rejected
lines keep their file path, line number and reason in a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.functions import payload as P
from scanlake.functions.tags import SERIES_UID_TAG, SOP_UID_TAG, STUDY_UID_TAG
from scanlake.sources.tables import BRONZE_COLUMNS

UID_TAGS = (("study_instance_uid", STUDY_UID_TAG), ("series_instance_uid", SERIES_UID_TAG), ("sop_instance_uid", SOP_UID_TAG))


def number_lines(lines: DataFrame, keep: Column) -> DataFrame:
    """The rows of ``lines`` that ``keep`` selects, with their 1-based ``line_no`` in the file.

    ``lines`` are text rows as Spark read them, with ``file_path`` and the
    ``file_block_start`` of the part of the file that their task read.  Rows of
    one part stand in file order, so counts per part are all that has to be
    gathered: several tasks share a file and no line moves for its number.
    ``lines`` must be one fixed set of partitions, as a micro-batch is.
    """
    part = ["file_path", "file_block_start"]
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    parts = placed.groupBy(*part).agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return placed.where(keep).join(parts, part).withColumn(
        "line_no", F.col("_before") + F.col("_at") - F.col("_first") + 1).drop("file_block_start", "_at", "_first", "_lines", "_before")


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Adds the three UIDs, ``accepted`` and a rejection ``reason``."""
    text = _trimmed(F.col("value"))
    parsed = lines.select(*lines.columns, F.explode(F.array(P.parse_payload(text))).alias("_v"))
    v = F.col("_v")

    def uid(tag: str) -> Column:
        elem = F.try_variant_get(v, P.tag_path(tag) + ".Value[0]", "variant")
        s = F.try_variant_get(elem, "$", "string")
        return F.when((F.schema_of_variant(elem) == "STRING") & (F.length(s) > 0), s)

    out = parsed.select(*lines.columns, *[uid(t).alias(n) for n, t in UID_TAGS], v.isNotNull().alias("_parsed"))
    uids_ok = F.col("study_instance_uid").isNotNull() & F.col("series_instance_uid").isNotNull() & F.col("sop_instance_uid").isNotNull()
    reason = F.when(~F.col("_parsed"), F.lit("not a JSON object without repeated keys")).when(~uids_ok, F.lit("missing UID"))
    return out.withColumn("accepted", reason.isNull()).withColumn("reason", reason).drop("_parsed")


def to_bronze(valid: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze rows of accepted lines; the payload is the line text unchanged."""
    ts = F.current_timestamp() if ingested_at is None else ingested_at
    return valid.filter("accepted").select(
        "study_instance_uid", "series_instance_uid", "sop_instance_uid",
        F.col("value").alias("dicom_payload"), ts.alias("_ingestion_timestamp"))


def quarantine(valid: DataFrame) -> DataFrame:
    return valid.filter(~F.col("accepted")).select("file_path", "line_no", "value", "reason")


@dataclass
class IngestReport:
    read: int
    accepted: int
    rejected: int
    bronze_rows: int


def ingest(spark: SparkSession, lines: DataFrame, bronze_path: str, quarantine_path: str) -> tuple[DataFrame, IngestReport]:
    """Validates lines, writes a new bronze table and the quarantine, and
    reads the bronze row count back.  Counts come from one observed pass."""
    checked = validate_lines(lines)
    obs = Observation("ingest")
    observed = checked.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if("accepted").alias("accepted"),
                               F.count_if(~F.col("accepted")).alias("rejected"))
    to_bronze(observed).write.parquet(bronze_path)
    quarantine(checked).write.parquet(quarantine_path)
    bronze = spark.read.parquet(bronze_path)
    m = obs.get
    report = IngestReport(m["read"], m["accepted"], m["rejected"], bronze.count())
    return bronze, report


def merge_landing(bronze: DataFrame, landing_bronze: DataFrame) -> DataFrame:
    """One row per SOP instance UID over both inputs: the accepted landing
    line with the greatest (file_path, line_no) when the UID has one, else the
    bronze row with the latest load time (then greatest payload).

    ``landing_bronze`` carries ``file_path`` and ``line_no`` besides the bronze
    columns.  The result is deterministic, so re-running with the same lines
    gives the same rows.  Rows are dealt out by UID before they are compared:
    whole payloads are put in order once, in parts that Spark sizes, and never
    in the tasks that read the files.
    """
    null_s, null_l, null_t = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("timestamp")

    def version(src: int, file_path: Column, line_no: Column, loaded_at: Column) -> Column:
        return F.struct(F.lit(src).alias("src"), file_path.alias("f"), line_no.alias("n"), loaded_at.alias("t"),
                        F.col("dicom_payload").cast("string").alias("dicom_payload"),
                        "study_instance_uid", "series_instance_uid", "_ingestion_timestamp").alias("_b")

    land = landing_bronze.select("sop_instance_uid", version(1, F.col("file_path"), F.col("line_no").cast("long"), null_t))
    old = bronze.select("sop_instance_uid", version(0, null_s, null_l, F.col("_ingestion_timestamp")))
    best = land.unionByName(old).repartition("sop_instance_uid").groupBy("sop_instance_uid").agg(F.max("_b").alias("_b"))
    return best.select(*[F.col(c) if c == "sop_instance_uid" else F.col("_b")[c].alias(c) for c in BRONZE_COLUMNS])
