"""Profiling of bronze tables: which column is the payload, whether payloads
are valid headers, their inferred structure and richness, and how a curated
table's columns map to dictionary tags.  Each is one pass over the whole
table (no sampling)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, VariantType

from scanlake.functions import payload as P
from scanlake.functions.tags import INSTANCE_TAGS, MODALITY_TAG, SERIES_UID_TAG, SOP_UID_TAG, STUDY_UID_TAG
from scanlake.operators.extract import UID_COLUMNS
from scanlake.sources.tables import payload_column


def profile_payload_columns(df: DataFrame) -> DataFrame:
    """Per column: share of non-NULL values (as text) starting with '{' or '[',
    and which column is the payload (a VARIANT column first, else the first
    present of the usual payload names)."""
    fields = df.schema.fields
    payload = payload_column(df)
    aggs = []
    for i, f in enumerate(fields):
        text = F.to_json(F.col(f.name)) if isinstance(f.dataType, VariantType) else F.col(f.name).cast("string")
        aggs.append(F.count(text).alias(f"n{i}"))
        aggs.append(F.count_if(text.rlike(r"^\s*[\{\[]")).alias(f"j{i}"))
    wide = df.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.when(F.col(f"n{i}") > 0, F.col(f"j{i}") / F.col(f"n{i}")).alias("json_share"),
                 F.lit(f.name == payload).alias("is_payload"))
        for i, f in enumerate(fields)])
    return wide.select(F.inline(cells))


def _object_keys(text) -> F.Column:
    return F.json_object_keys(text)


def validate_payloads(bronze: DataFrame) -> DataFrame:
    """Valid and invalid row counts.  Valid: a JSON object without repeated
    keys whose keys are all upper-case 8-digit hex and include an instance,
    modality, study or series key."""
    text = F.col("dicom_payload").cast("string")
    parsed = P.parse_payload(text)
    keys = _object_keys(text)
    required = F.array(*[F.lit(t) for t in (SOP_UID_TAG, MODALITY_TAG, STUDY_UID_TAG, SERIES_UID_TAG)])
    valid = parsed.isNotNull() & F.forall(keys, lambda k: k.rlike(P.UPPER_HEX_TAG)) & F.arrays_overlap(keys, required)
    ok = F.coalesce(valid, F.lit(False))
    return bronze.agg(F.count_if(ok).alias("valid_count"), F.count_if(~ok).alias("invalid_count"))


def payload_schema(bronze: DataFrame) -> DataFrame:
    """The payload structure merged over every parsable row (one row)."""
    v = P.parse_payload(F.col("dicom_payload").cast("string"))
    return bronze.agg(F.schema_of_variant_agg(v).alias("payload_schema"), F.count(v).alias("rows_parsed"))


def tag_richness(bronze: DataFrame) -> DataFrame:
    """Minimum, maximum and mean top-level tag count per parsable instance."""
    text = F.col("dicom_payload").cast("string")
    n = F.when(P.parse_payload(text).isNotNull(), F.size(_object_keys(text)))
    return bronze.agg(
        F.min(n).cast("int").alias("min_tags"), F.max(n).cast("int").alias("max_tags"),
        F.avg(n).alias("mean_tags"), F.count(n).alias("rows_counted"))


# ---------------------------------------------------------------- column mapping

COMPUTED_COLUMNS = {
    "instance_count": "rows per series",
    "_last_ingestion_timestamp": "latest load time",
    "series_type": "rule-based classification",
    "age_years": "from PatientAge",
    "age_days": "from PatientAge",
    "manufacturer_normalized": "from Manufacturer",
    "body_part_normalized": "from BodyPartExamined",
    "acquisition_ts": "from AcquisitionDate and AcquisitionTime",
}
# Column-name acronyms that do not follow the keyword's PascalCase.
ACRONYM_ALIASES = {"kvp": "KVP", "ctdi_vol": "CTDIvol", "xray_tube_current": "XRayTubeCurrent",
                   "rows_px": "Rows", "columns_px": "Columns"}
TAG_IN_COMMENT = r"\(?([0-9A-Fa-f]{4}),?\s*([0-9A-Fa-f]{4})\)?"


def schema_columns(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, data_type, comment)`` of a table's schema."""
    rows = [(table, f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, comment string")


def map_columns_to_tags(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Maps columns to dictionary tags with an origin: 'direct' (the column
    holds the tag's value), 'derived' (one element of a multi-valued tag),
    'computed' (calculated from other columns) or 'unknown'.  First hit wins:
    a tag ID in the column comment, the built-in attribute list, a computed
    name, then a keyword equal to the column name without underscores
    (ignoring case)."""
    spec_rows = [(s.name, s.tag, "derived" if s.name.endswith(("_row", "_col", "_x", "_y", "_z")) else "direct")
                 for s in INSTANCE_TAGS]
    spec_rows += [(c, None, "computed") for c in COMPUTED_COLUMNS]
    spark = columns.sparkSession
    shape = F.broadcast(spark.createDataFrame(spec_rows, "_s_col string, _s_tag string, _s_origin string"))
    d = (dictionary.select(
        F.col("tag_id").alias("_d_tag"), F.col("tag_keyword").alias("_d_kw"), F.lower(F.col("tag_keyword")).alias("_d_lkw")))
    comment_tag = F.upper(F.concat(F.regexp_extract("comment", TAG_IN_COMMENT, 1), F.regexp_extract("comment", TAG_IN_COMMENT, 2)))
    base = columns.withColumn("_c_tag", F.when(F.length(comment_tag) == 8, comment_tag)).withColumn(
        "_c_lkw", F.lower(F.regexp_replace("column_name", "_", "")))
    alias_map = F.create_map(*[x for k, v in ACRONYM_ALIASES.items() for x in (F.lit(k), F.lit(v.lower()))])
    base = base.withColumn("_c_lkw", F.coalesce(alias_map[F.col("column_name")], F.col("_c_lkw")))
    j = base.join(shape, base["column_name"] == shape["_s_col"], "left")
    by_kw = d.select(F.col("_d_lkw").alias("_k_lkw"), F.col("_d_tag").alias("_k_tag"))
    j = j.join(F.broadcast(by_kw.groupBy("_k_lkw").agg(F.min("_k_tag").alias("_k_tag"))), j["_c_lkw"] == F.col("_k_lkw"), "left")
    tag_id = F.coalesce(F.col("_c_tag"), F.col("_s_tag"), F.when(F.col("_s_origin").isNull(), F.col("_k_tag")))
    origin = (
        F.when(F.col("_c_tag").isNotNull(), F.lit("direct"))
        .when(F.col("_s_origin").isNotNull(), F.col("_s_origin"))
        .when(F.col("_k_tag").isNotNull(), F.lit("direct"))
        .otherwise(F.lit("unknown"))
    )
    mapped = j.select("table_name", "column_name", "data_type", tag_id.alias("tag_id"), origin.alias("origin"))
    return mapped.join(d, mapped["tag_id"] == d["_d_tag"], "left").select(
        "table_name", "column_name", "data_type", "tag_id", F.col("_d_kw").alias("tag_keyword"), "origin")


def value_profile(series: DataFrame, k: int = 10, skip: Sequence[str] = ("protocol_name",)) -> DataFrame:
    """The ``k`` commonest values of every attribute and how many distinct ones it has.

    UIDs, counts and load times are no attributes; ``skip`` names further
    columns, by default the free-text protocol.  Numbers stand in
    ``value_number``, all other values in ``value`` (arrays joined by a backslash).
    """
    left_out = {*UID_COLUMNS, "instance_count", "_last_ingestion_timestamp", *skip}
    cells = []
    for field in series.schema:
        if field.name in left_out:
            continue
        number = F.col(field.name).cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        if isinstance(field.dataType, NumericType):
            text = F.lit(None).cast("string")
        elif isinstance(field.dataType, ArrayType):
            text = F.array_join(field.name, "\\", "")
        else:
            text = F.col(field.name).cast("string")
        cells.append(F.struct(F.lit(field.name).alias("column_name"), text.alias("value"), number.alias("value_number")))
    values = series.select(F.inline(F.array(*cells))).filter("value is not null or value_number is not null")
    counts = values.groupBy("column_name", "value", "value_number").agg(F.count("*").alias("series_count"))
    distinct = counts.groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    w = Window.partitionBy("column_name").orderBy(F.desc("series_count"), "value_number", "value")
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(distinct, "column_name").select("column_name", "rank", "value", "value_number", "series_count", "distinct_values")
