"""Incremental landing ingest with Structured Streaming.

The landing folder is read as a stream of lines, so several tasks share a large
file.  The rule of the batch ingest decides which lines count.  Two queries
with a checkpoint each take them on: accepted lines go to the bronze folder
through the file sink, whose commit log makes every micro-batch land exactly
once.  Rejected lines are appended with their place in the file; a batch that
is repeated after a stop appends the same places again, and
``read_quarantine`` takes each place once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scanlake.sources.landing import number_lines, quarantine, to_bronze, validate_lines


@dataclass
class LandingStream:
    bronze: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.bronze.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.bronze.stop()
        self.quarantine.stop()


def landing_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of ``(file_path, file_block_start, value)``, one row per line of new files in ``landing_dir``."""
    lines = (
        spark.readStream.format("text").schema("value string")
        .option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )
    return lines.select("_metadata.file_path", "_metadata.file_block_start", F.regexp_replace("value", r"\r$", "").alias("value"))


def start_landing_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True) -> LandingStream:
    """Starts the two sink queries; ``available_now`` processes what is
    there and stops, otherwise the queries keep watching the folder."""
    lines = landing_lines_stream(spark, landing_dir, files_per_batch)

    def append_rejected(batch: DataFrame, batch_id: int) -> None:
        rejected = number_lines(validate_lines(batch), ~F.col("accepted"))
        quarantine(rejected).write.mode("append").parquet(quarantine_dir)

    def start(writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
        return writer.option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(**trigger).start()

    bronze = to_bronze(validate_lines(lines)).writeStream.format("parquet").option("path", bronze_dir)
    return LandingStream(start(bronze, "bronze"), start(lines.writeStream.foreachBatch(append_rejected), "quarantine"))


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every rejected line once, whatever was repeated after a stop."""
    return spark.read.parquet(quarantine_dir).dropDuplicates(["file_path", "line_no"])
