"""Bringing another archive's bronze table into the canonical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions import payload as P
from scanlake.functions.tags import SERIES_UID_TAG, SOP_UID_TAG, STUDY_UID_TAG
from scanlake.sources.tables import BRONZE_COLUMNS, payload_column, uid_column

UID_TAGS = {"study_instance_uid": STUDY_UID_TAG, "series_instance_uid": SERIES_UID_TAG, "sop_instance_uid": SOP_UID_TAG}


def with_identifiers(df: DataFrame, load_time: str = "_ingestion_timestamp") -> DataFrame:
    """The table with canonical column names, and ``accepted`` per row.

    Each UID comes from its column, under any usual name, or else from the
    payload.  A row is accepted when its payload is one JSON object without
    repeated keys and all three UIDs are non-empty text.  Fails when the table
    has no payload column.
    """
    payload = payload_column(df)
    if payload is None:
        raise ValueError(f"no payload column found; columns are {df.columns}")
    # The one-element explode keeps the parse from being copied into later filters.
    parsed = df.select("*", F.explode(F.array(P.parse_payload(F.col(payload)))).alias("_v"))

    def uid(name: str):
        column = uid_column(df, name)
        if column is not None:
            return F.col(column)
        value = F.try_variant_get("_v", P.value_path(UID_TAGS[name]), "variant")
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    named = parsed.select(*[uid(name).alias(name) for name in UID_TAGS], F.col(payload).alias("dicom_payload"),
                          F.col(load_time).alias("_ingestion_timestamp"), F.col("_v").isNotNull().alias("_parsed"))
    accepted = F.col("_parsed")
    for name in UID_TAGS:
        accepted = accepted & F.coalesce(F.col(name) != "", F.lit(False))
    return named.select(*BRONZE_COLUMNS, accepted.alias("accepted"))
