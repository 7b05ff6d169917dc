"""What changes between versions of an instance that was sent again.

Versions are compared tag by tag through hashes of their JSON content in one
normal form, so no tag value leaves the row it stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions import payload as P
from scanlake.operators.explore import label_tags

# A JSON string, or a whole number written with a zero fraction outside of one.
STRING_OR_ZERO_FRACTION = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)\.0(?=[,\]}]|$)'


def content_hash(value: Column) -> Column:
    """Hash of a VARIANT's content, whatever its key order, white space or zero fractions.

    Numbers of ten million or more written with an exponent differ from the
    same numbers written out.
    """
    text = F.to_json(value)
    return F.xxhash64(F.when(text.contains(".0"), F.regexp_replace(text, STRING_OR_ZERO_FRACTION, "$1$2")).otherwise(text))


def tag_hashes(payload: Column) -> Column:
    """(tag, hash) of every top-level tag; of keys that differ in case only, the upper-case one."""
    entries = F.map_entries(F.try_variant_get(payload, "$", "map<string,variant>"))
    return F.transform(entries, lambda e: F.struct(e["key"].alias("key"), content_hash(e["value"]).alias("hash")))


def without_shadowed(tags: Column) -> Column:
    keys = F.transform(tags, lambda e: e["key"])
    kept = F.filter(tags, lambda e: (e["key"] == F.upper(e["key"])) | ~F.array_contains(keys, F.upper(e["key"])))
    return F.transform(kept, lambda e: F.struct(F.upper(e["key"]).alias("tag"), e["hash"].alias("hash")))


def resend_changes(bronze: DataFrame, landing: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per tag, how often a later version of an instance added, removed or changed it.

    ``landing`` holds validated lines (``accepted``), which follow the bronze
    rows in order of file and line; bronze rows stand in load order.  Only
    instances with several rows are parsed and shuffled.
    """
    old = bronze.select("sop_instance_uid", F.struct(
        F.lit(0).alias("source"), F.col("_ingestion_timestamp").alias("t"), F.lit("").alias("file"), F.lit(0).cast("long").alias("line"),
        F.col("dicom_payload").cast("string").alias("payload")).alias("version"))
    new = landing.filter("accepted").select("sop_instance_uid", F.struct(
        F.lit(1).alias("source"), F.lit(None).cast("timestamp").alias("t"), F.col("file_path").alias("file"), F.col("line_no").cast("long").alias("line"),
        F.trim("value").alias("payload")).alias("version"))
    sent = bronze.select("sop_instance_uid").unionByName(new.select("sop_instance_uid"))
    again = sent.groupBy("sop_instance_uid").agg(F.count("*").alias("n")).filter("n > 1").select("sop_instance_uid")

    # The one-element explodes keep each payload's parse and hashes from being computed again for every use.
    rows = old.unionByName(new).join(again, "sop_instance_uid", "left_semi")
    parsed = rows.select("sop_instance_uid", "version", F.explode(F.array(P.parse_payload(F.col("version.payload")))).alias("_v")).filter("_v is not null")
    hashed = parsed.select("sop_instance_uid", "version", F.explode(F.array(tag_hashes(F.col("_v")))).alias("_tags"))
    hashed = hashed.select("sop_instance_uid", "version", without_shadowed(F.col("_tags")).alias("tags"))
    before = F.lag("tags").over(Window.partitionBy("sop_instance_uid").orderBy("version"))
    pairs = hashed.select("sop_instance_uid", "tags", before.alias("before")).filter("before is not null")

    names = lambda entries: F.transform(entries, lambda e: e["tag"])
    differ = pairs.select("sop_instance_uid", names(F.array_except("tags", "before")).alias("now"), names(F.array_except("before", "tags")).alias("was"))
    kinds = {"added": F.array_except("now", "was"), "removed": F.array_except("was", "now"), "changed": F.array_intersect("now", "was")}
    told = lambda tags, kind: F.transform(tags, lambda t: F.struct(t.alias("tag_id"), F.lit(kind).alias("kind")))
    each = F.flatten(F.array(*[told(tags, kind) for kind, tags in kinds.items()]))
    found = differ.select("sop_instance_uid", F.explode(each).alias("d")).select("sop_instance_uid", "d.*")
    per_instance = found.groupBy("tag_id", "sop_instance_uid").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    counts = per_instance.groupBy("tag_id").agg(*[F.sum(k).alias(k) for k in kinds], F.count("*").alias("instances"))
    return label_tags(counts.withColumn("vr", F.lit(None).cast("string")), dictionary).select("tag_id", "tag_keyword", *kinds, "instances")
