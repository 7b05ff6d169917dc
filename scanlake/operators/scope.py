"""Scope filters and per-series labels: which series an analysis may use.

Scouts are positioning images whose thickness and dose mislead parameter
statistics, so parameter, dose, technical-cohort and parameter-trend analyses
start from :func:`volumetric_series`.  Everything here is a narrow projection
or filter (no shuffle); vendor patterns are read as one array value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.normalize import body_region, manufacturer_group
from scanlake.functions import payload as P

CROSS_SECTIONAL = ("CT", "MR", "PT")
SCOUT_IMAGE_TYPES = ("LOCALIZER", "SCOUT")
IMAGE_TYPE_TAG = "00080008"
DERIVED_FLAGS = ("DERIVED", "SECONDARY", "PHANTOM")
OPERATORS = ("<", "<=", ">", ">=", "=", "!=", "BETWEEN")


def contains_any(arr: Column, values: Sequence[str]) -> Column:
    """True when the array has one of ``values`` as an element; False for NULL."""
    return F.coalesce(F.arrays_overlap(arr, F.array(*[F.lit(v) for v in values])), F.lit(False))


def names_scout(df: DataFrame) -> Column:
    """True when the image type names a localizer or scout; it is read from the
    payload where the table has no ``image_type``."""
    has_column = "image_type" in df.columns
    image_type = F.col("image_type") if has_column else P.read_array(P.parse_payload(F.col("dicom_payload")), IMAGE_TYPE_TAG)
    return contains_any(image_type, SCOUT_IMAGE_TYPES)


def scout_exclusion_gap(series: DataFrame, modalities: Sequence[str] = CROSS_SECTIONAL) -> DataFrame:
    """Per modality: series that the rule-based scope and the image-type test
    keep, how far the two differ, and the mean slice thickness in each."""
    by_rule, by_image = F.coalesce(F.col("series_type") == "volumetric", F.lit(False)), ~names_scout(series)
    thickness = F.col("slice_thickness")
    return series.filter(F.col("modality").isin(list(modalities))).groupBy("modality").agg(
        F.count("*").alias("series"),
        F.count_if(by_rule).alias("rule_scope"),
        F.count_if(by_image).alias("fallback_scope"),
        F.count_if(by_image & ~by_rule).alias("fallback_only"),
        F.count_if(by_rule & ~by_image).alias("rule_only"),
        F.avg(F.when(by_rule, thickness)).alias("rule_mean_mm"),
        F.avg(F.when(by_image, thickness)).alias("fallback_mean_mm"))


def volumetric_scope(series: DataFrame) -> DataFrame:
    """Series that parameter analyses may use: CT, MR and PT series typed
    'volumetric'; any other modality (NULL included) unless its image type
    names a localizer or scout.  A NULL image type or protocol does not exclude.
    A table without ``series_type`` is judged by image type alone."""
    if "series_type" not in series.columns:
        return series.filter(~names_scout(series))
    modality = F.col("modality")
    cross = F.coalesce(modality.isin(list(CROSS_SECTIONAL)), F.lit(False))
    keep = (cross & (F.col("series_type") == "volumetric")) | (
        ~cross & ~contains_any(F.col("image_type"), SCOUT_IMAGE_TYPES)
    )
    return series.filter(F.coalesce(keep, F.lit(False)))


def exclude_derived(series: DataFrame, flags: Sequence[str] = DERIVED_FLAGS) -> DataFrame:
    """Drops series whose image type has a derived, secondary or phantom flag."""
    return series.filter(~contains_any(F.col("image_type"), flags))


def with_vendor(series: DataFrame, name: str = "manufacturer_normalized") -> DataFrame:
    return series.withColumn(name, manufacturer_group(F.col("manufacturer")))


def with_body_region(series: DataFrame, name: str = "body_part_normalized") -> DataFrame:
    return series.withColumn(name, body_region(F.col("body_part_examined")))


def compare(c: Column, op: str, value, upper=None) -> Column:
    """``c op value``; BETWEEN is inclusive of both bounds."""
    if op == "<":
        return c < value
    if op == "<=":
        return c <= value
    if op == ">":
        return c > value
    if op == ">=":
        return c >= value
    if op == "=":
        return c == value
    if op == "!=":
        return c != value
    if op.upper() == "BETWEEN":
        return c.between(value, upper)
    raise ValueError(f"operator must be one of {OPERATORS}")


def threshold_filter(series: DataFrame, modality: str, column: str, op: str, value, upper=None) -> DataFrame:
    """Volumetric-scope series of ``modality`` whose ``column`` passes ``op``."""
    scoped = volumetric_scope(series).filter(F.col("modality") == modality)
    v = F.col(column)
    return scoped.filter(v.isNotNull() & compare(v, op, value, upper)).select(
        "study_instance_uid", "series_instance_uid", "modality", "manufacturer", v.cast("double").alias("value")
    )


def vendor_qualification(
    series: DataFrame,
    modality: str = "CT",
    column: str = "slice_thickness",
    op: str = "<=",
    thresholds: Mapping[str, float] | None = None,
    default: float | None = 0.425,
) -> DataFrame:
    """Each volumetric-scope series of ``modality`` labelled 'qualifying' when
    its value passes ``op`` against its vendor's threshold (``default`` for
    vendors not listed); NULL values or vendors do not qualify."""
    thresholds = {"PHILIPS": 0.80} if thresholds is None else dict(thresholds)
    scoped = with_vendor(volumetric_scope(series).filter(F.col("modality") == modality), "vendor")
    vendor = F.col("vendor")
    limit = None
    for name, t in thresholds.items():
        limit = F.when(vendor == name, F.lit(float(t))) if limit is None else limit.when(vendor == name, F.lit(float(t)))
    default_col = F.lit(None).cast("double") if default is None else F.lit(float(default))
    limit = default_col if limit is None else limit.otherwise(default_col)
    v = F.col(column).cast("double")
    ok = vendor.isNotNull() & v.isNotNull() & limit.isNotNull() & compare(v, op, limit)
    return scoped.select(
        "study_instance_uid", "series_instance_uid", "vendor", v.alias("value"),
        F.when(F.coalesce(ok, F.lit(False)), "qualifying").otherwise("not qualifying").alias("qualification"),
    )


# ---------------------------------------------------------------- vendor config

def pattern_list(config: DataFrame, *columns: str) -> Column:
    """Configured patterns as one array value, the winner of several first:
    the longest pattern, then alphabetical, then by ``columns``."""
    pattern = F.col("manufacturer_pattern")
    entry = F.struct((-F.length(pattern)).alias("rank"), "manufacturer_pattern", *columns, F.upper(pattern).alias("upper_pattern"))
    return config.agg(F.sort_array(F.collect_set(entry))).scalar()


def normalize_manufacturer_by_config(series: DataFrame, vendor_config: DataFrame) -> DataFrame:
    """Adds ``manufacturer_group``: the configured group whose pattern matches
    the trimmed manufacturer (longest pattern, then alphabetical), else the
    trimmed manufacturer; row count unchanged."""
    m = F.trim(F.col("manufacturer"))
    first = F.get(F.filter("_patterns", lambda p: F.like(F.upper(m), p["upper_pattern"])), 0)
    listed = series.withColumn("_patterns", pattern_list(vendor_config, "manufacturer_group"))
    return listed.withColumn("manufacturer_group", F.coalesce(first["manufacturer_group"], m)).drop("_patterns")


def slice_category(series: DataFrame, vendor_config: DataFrame, parameter: str = "slice_thickness") -> DataFrame:
    """Thin / standard / thick per volumetric-scope series, by the winning
    config row for its modality and manufacturer; series without a row drop."""
    m = F.upper(F.trim(F.col("manufacturer")))
    patterns = pattern_list(
        vendor_config.filter(F.col("parameter") == parameter).withColumnsRenamed({"slice_category_thin": "thin", "slice_category_std": "std"}),
        "manufacturer_group", "threshold_value", "modality", "thin", "std")
    win = F.get(F.filter("_patterns", lambda p: (p["modality"] == F.col("modality")) & F.like(m, p["upper_pattern"])), 0)
    scoped = volumetric_scope(series).withColumn("_patterns", patterns).withColumn("_cfg", win).filter(F.col("_cfg").isNotNull())
    t = F.col(parameter)
    category = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t <= F.col("_cfg.thin"), "thin")
        .when(t <= F.col("_cfg.std"), "standard")
        .otherwise("thick")
    )
    return scoped.select(
        "study_instance_uid", "series_instance_uid", "modality",
        F.col("_cfg.manufacturer_group").alias("manufacturer_group"),
        t.alias("slice_thickness"),
        F.col("_cfg.threshold_value").alias("threshold_value"),
        category.alias("slice_category"),
    )
