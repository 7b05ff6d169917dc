"""The data-element dictionary: published entries to a table keyed by tag ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_tag_dictionary(entries: DataFrame) -> DataFrame:
    """Dictionary keyed by 8-digit upper-case hex tag ID.

    Accepts entries with ``tag, keyword, name, vr, vm, retired`` (or the
    published JSON layout ``valueRepresentation, valueMultiplicity``).
    '(0008,0060)' becomes '00080060' and '(60xx,0010)' '60XX0010'.  Entries
    with a malformed ID or an empty keyword are dropped; for a repeated ID the
    non-retired entry wins, then the smallest keyword.
    """
    cols = set(entries.columns)
    vr = F.col("vr") if "vr" in cols else F.col("valueRepresentation")
    vm = F.col("vm") if "vm" in cols else F.col("valueMultiplicity")
    retired = F.col("retired").cast("boolean") if "retired" in cols else F.lit(False)
    e = entries.select(
        F.upper(F.regexp_replace(F.col("tag"), r"[(),\s]", "")).alias("tag_id"),
        F.trim(F.col("keyword")).alias("tag_keyword"),
        F.trim(F.col("name")).alias("tag_name"),
        vr.alias("vr"), vm.alias("vm"), retired.alias("is_retired"),
    ).filter((F.length("tag_id") == 8) & F.col("tag_keyword").isNotNull() & (F.col("tag_keyword") != ""))
    best = F.min(F.struct(
        F.coalesce(F.col("is_retired"), F.lit(False)).alias("r"), "tag_keyword", "tag_name", "vr", "vm", "is_retired"))
    return e.groupBy("tag_id").agg(best.alias("b")).select(
        "tag_id", "b.tag_keyword", "b.tag_name", "b.vr", "b.vm", "b.is_retired")


def lookup_keywords(dictionary: DataFrame, keywords) -> DataFrame:
    """Entries whose keyword equals one of ``keywords`` exactly, by tag ID."""
    return dictionary.filter(F.col("tag_keyword").isin(list(keywords))).select(
        "tag_id", "tag_keyword", "tag_name", "vr").orderBy("tag_id")


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    dictionary.coalesce(1).write.parquet(path)
