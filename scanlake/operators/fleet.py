"""Fleet analytics: volumes, parameter distributions, vendor comparisons,
trends and coverage.

All are grouped aggregates that Spark runs as partial + final aggregation, so
a hot group (one vendor, one modality) is combined map-side.  Percentiles are
exact and linearly interpolated (``percentile``); its buffer holds one count
per distinct value of the group, which for scanner parameters is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.normalize import period_start
from scanlake.functions.numbers import pct, round_half_up
from scanlake.operators.scope import contains_any, volumetric_scope, with_vendor


def volume_counts(inst: DataFrame, by: Sequence[str] = ("modality",)) -> DataFrame:
    """Instances, distinct studies and distinct series per group, largest first."""
    return (
        inst.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("instances"),
            F.count_distinct("study_instance_uid").alias("studies"),
            F.count_distinct("study_instance_uid", "series_instance_uid").alias("series"),
        )
        .orderBy(F.col("instances").desc(), *[F.col(c).asc_nulls_first() for c in by])
    )


def localizer_count(inst: DataFrame) -> DataFrame:
    """Total instances and those whose image type names LOCALIZER or SCOUT."""
    return inst.agg(
        F.count(F.lit(1)).alias("total_instances"),
        F.count_if(contains_any(F.col("image_type"), ("LOCALIZER", "SCOUT"))).alias("localizer_instances"),
    )


def percentiles(col: Column, levels: Sequence[float]) -> Column:
    """Exact percentiles at ``levels`` (an array), interpolated between ranks."""
    return F.percentile(col, [float(p) for p in levels])


def distribution(series: DataFrame, column: str = "slice_thickness", by: str = "vendor",
                 levels: Sequence[float] = (0.5, 0.9, 0.99), names: Sequence[str] | None = None) -> DataFrame:
    """Percentiles and count of the non-NULL values of ``column`` per ``by``;
    groups without a value are left out; largest groups first."""
    names = list(names) if names else [f"p{round(p * 100):d}" for p in levels]
    v = F.col(column).cast("double")
    agg = series.filter(v.isNotNull()).groupBy(by).agg(
        percentiles(v, levels).alias("_p"), F.count(v).alias("series_count"))
    return agg.select(
        by, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], "series_count"
    ).orderBy(F.col("series_count").desc(), F.col(by).asc_nulls_first())


def approx_distribution(series: DataFrame, column: str = "slice_thickness", by: str = "vendor",
                        levels: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000,
                        names: Sequence[str] | None = None) -> DataFrame:
    """As :func:`distribution`, from one quantile sketch of bounded memory per group.

    Each percentile is a value of the group.  Groups of under 400 values give
    the one whose rank is nearest to the exact rank; in larger ones it is within
    ``n / 800 + n / accuracy`` ranks of it.
    """
    names = list(names) if names else [f"p{round(p * 100):d}" for p in levels]
    v = F.col(column).cast("double")
    steps = 400
    agg = series.filter(v.isNotNull()).groupBy(by).agg(
        F.percentile_approx(v, [i / steps for i in range(steps + 1)], accuracy).alias("_p"), F.count(v).alias("series_count"))
    n = F.col("series_count")

    def value_at(level: float) -> Column:
        # The sketch takes fixed shares only, but the share that belongs to a rank depends on n: ask for
        # all steps and take the one nearest to the middle of the wanted value's share.
        share = (F.round(F.lit(float(level)) * (n - 1)) + 0.5) / n
        return F.col("_p")[F.round(share * steps).cast("int")]

    return agg.select(
        by, *[value_at(p).alias(name) for name, p in zip(names, levels)], "series_count"
    ).orderBy(F.col("series_count").desc(), F.col(by).asc_nulls_first())


def parameter_stats(series: DataFrame, column: str = "slice_thickness", by: Sequence[str] = ("modality", "vendor")) -> DataFrame:
    """Mean, min, max, median (2 decimals, half away from zero) and count of
    the non-NULL values per group; every group present gets a row."""
    v = F.col(column).cast("double")
    return series.groupBy(*by).agg(
        round_half_up(F.avg(v)).alias("mean_value"),
        round_half_up(F.min(v)).alias("min_value"),
        round_half_up(F.max(v)).alias("max_value"),
        round_half_up(F.percentile(v, 0.5)).alias("median_value"),
        F.count(v).alias("n"),
    )


def qualification_rates(qualified: DataFrame) -> DataFrame:
    """Per vendor: series, qualifying series and their percentage."""
    agg = qualified.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("qualification") == "qualifying").alias("qualifying"),
    )
    return agg.withColumn("pct_qualifying", pct(F.col("qualifying"), F.col("total"))).orderBy(
        F.col("vendor").asc_nulls_first())


def thin_slice_summary(series: DataFrame, philips_thin: float = 2.0, other_thin: float = 1.25) -> DataFrame:
    """Volumetric CT series by thin-slice label and raw manufacturer, with
    the mean thickness."""
    vol = series.filter((F.col("series_type") == "volumetric") & (F.col("modality") == "CT"))
    is_philips = F.coalesce(F.upper(F.col("manufacturer")).contains("PHILIPS"), F.lit(False))
    t = F.col("slice_thickness")
    label = (
        F.when(is_philips & (t <= philips_thin), "Philips thin")
        .when(~is_philips & (t <= other_thin), "Other thin")
        .otherwise("Standard")
    )
    return vol.groupBy(label.alias("label"), F.col("manufacturer")).agg(
        F.count(F.lit(1)).alias("series_count"), round_half_up(F.avg(t)).alias("avg_mm"))


def volume_trend(series: DataFrame, grain: str = "month", modalities: Sequence[str] = ("CT", "MR"),
                 start: str = "2023-01-01", by_vendor: bool = True) -> DataFrame:
    """Distinct studies and series per calendar period (optionally per vendor)."""
    s = series.filter(F.col("modality").isin(list(modalities)) & F.col("study_date").isNotNull()
                      & (F.col("study_date") >= F.lit(start).cast("date")))
    keys = [period_start(F.col("study_date"), grain).alias("period")]
    if by_vendor:
        s = with_vendor(s, "vendor")
        keys.append(F.col("vendor"))
    out = s.groupBy(*keys).agg(
        F.count_distinct("study_instance_uid").alias("studies"),
        F.count(F.lit(1)).alias("series"),
    )
    order = [F.col("period")] + ([F.col("vendor").asc_nulls_first()] if by_vendor else [])
    return out.orderBy(*order)


def parameter_trend(series: DataFrame, modality: str = "CT", column: str = "slice_thickness",
                    grain: str = "month", level: float = 0.9) -> DataFrame:
    """A parameter's exact percentile per calendar period over volumetric-scope series."""
    s = volumetric_scope(series).filter((F.col("modality") == modality) & F.col("study_date").isNotNull())
    v = F.col(column).cast("double")
    return (
        s.filter(v.isNotNull())
        .groupBy(period_start(F.col("study_date"), grain).alias("period"))
        .agg(F.percentile(v, float(level)).alias("value"), F.count(v).alias("n"))
        .orderBy("period")
    )


def coverage(series: DataFrame, column: str = "slice_thickness", by: str = "modality",
             parameter_scope: bool = False) -> DataFrame:
    """How often ``column`` is populated per group."""
    s = volumetric_scope(series) if parameter_scope else series
    agg = s.groupBy(by).agg(F.count(F.lit(1)).alias("total_series"), F.count(F.col(column)).alias("with_value"))
    null_count = F.col("total_series") - F.col("with_value")
    return agg.select(
        by, "total_series", "with_value", null_count.alias("null_count"),
        pct(null_count, F.col("total_series")).alias("null_pct"),
        pct(F.col("with_value"), F.col("total_series")).alias("pct_populated"),
    )


def coverage_matrix(series: DataFrame, columns: Sequence[str], by: str = "modality") -> DataFrame:
    """Percent populated of many columns per group, in one aggregation pass."""
    agg = series.groupBy(by).agg(F.count(F.lit(1)).alias("total_series"),
                                 *[F.count(F.col(c)).alias(f"_n_{c}") for c in columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("n")) for c in columns])
    return agg.select(by, "total_series", F.inline(cells)).select(
        by, "column_name", "total_series", pct(F.col("n"), F.col("total_series")).alias("pct_populated"))


def fill_calendar(trend: DataFrame, value_cols: Sequence[str], fill=None, period: str = "period") -> DataFrame:
    """Adds the missing months between the first and last period present,
    with ``value_cols`` set to ``fill``.  The calendar is generated from the
    two bounds (one row per month), so it is as small as the date span."""
    bounds = trend.agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    months = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(period))
    out = months.join(trend, period, "left")
    if fill is not None:
        out = out.fillna({c: fill for c in value_cols})
    return out


def period_over_period(trend: DataFrame, metric: str, periods: int = 1, period: str = "period",
                       previous: str | None = None) -> DataFrame:
    """Previous value ``periods`` calendar periods earlier and the change, on a
    gap-filled calendar.  The calendar is short (one row per month), so a
    single ordered window over it is cheap."""
    previous = previous or f"previous_{metric}"
    w = Window.orderBy(period)
    return trend.withColumn(previous, F.lag(metric, periods).over(w)).withColumn(
        "change", F.col(metric) - F.col(previous)).orderBy(period)


STEPS = {"day": "'1' DAY", "week": "'7' DAY", "month": "'1' MONTH", "quarter": "'3' MONTH", "year": "'1' YEAR"}


def study_changes(series: DataFrame, by: str = "station_name", grain: str = "week", periods: int = 1) -> DataFrame:
    """Distinct studies per ``by`` value and period with the change from
    ``periods`` earlier, so that a station or feed that falls silent shows.

    Each value has a row for every period from its first one to the last one of
    the table; ``silent_<grain>s`` counts the periods without studies up to the row.
    """
    dated = series.filter(F.col(by).isNotNull() & F.col("study_date").isNotNull())
    counts = dated.groupBy(by, F.date_trunc(grain, "study_date").cast("date").alias("period")).agg(
        F.count_distinct("study_instance_uid").alias("studies"))
    last = dated.agg(F.date_trunc(grain, F.max("study_date")).cast("date")).scalar()
    calendar = counts.groupBy(by).agg(F.min("period").alias("first")).select(
        by, F.explode(F.sequence("first", last, F.expr(f"INTERVAL {STEPS[grain]}"))).alias("period"))
    w = Window.partitionBy(by).orderBy("period")
    place = F.row_number().over(w)
    numbered = calendar.join(counts, [by, "period"], "left").fillna(0, ["studies"]).withColumn("_place", place)
    seen = F.max(F.when(F.col("studies") > 0, F.col("_place"))).over(w)
    previous = F.lag("studies", periods).over(w)
    return numbered.select(by, "period", "studies", previous.alias("previous_studies"),
                           (F.col("studies") - previous).alias("change"),
                           (F.col("_place") - seen).cast("long").alias(f"silent_{grain}s"))


def parameter_outliers(series: DataFrame, column: str = "slice_thickness", by: Sequence[str] = ("modality", "vendor"),
                       factor: float = 1.5) -> DataFrame:
    """Series whose value lies outside ``factor`` interquartile ranges of its
    group's quartiles (exact, interpolated)."""
    v = F.col(column).cast("double")
    vals = series.filter(v.isNotNull()).withColumn("value", v)
    q = vals.groupBy(*by).agg(F.percentile("value", [0.25, 0.75]).alias("_q")).select(
        *[F.col(c).alias(f"_g_{c}") for c in by], F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    cond = None
    for c in by:
        e = vals[c].eqNullSafe(q[f"_g_{c}"])
        cond = e if cond is None else cond & e
    j = vals.join(q, cond, "inner")
    iqr = F.col("q3") - F.col("q1")
    out = j.filter((F.col("value") < F.col("q1") - factor * iqr) | (F.col("value") > F.col("q3") + factor * iqr))
    return out.select("study_instance_uid", "series_instance_uid", *by, "value", "q1", "q3")


def protocol_compliance(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Per protocol target row: matched series with a value, those within
    tolerance of the target, and their percentage (NULL without series)."""
    t = targets.select("protocol_name", "parameter", F.col("target").cast("double"), F.col("tolerance").cast("double")).distinct()
    named = t.filter(F.col("parameter").isin(series.columns)).select("parameter").distinct()
    params = sorted(r["parameter"] for r in named.collect())  # at most one row per column
    if params:
        long = series.filter(F.col("protocol_name").isNotNull()).unpivot(
            ["protocol_name"], [F.col(p).cast("double").alias(p) for p in params], "parameter", "value").filter(
            F.col("value").isNotNull())
        tb = t
        j = long.join(tb, ["protocol_name", "parameter"], "inner")
        agg = j.groupBy("protocol_name", "parameter").agg(
            F.count(F.lit(1)).alias("series_count"),
            F.count_if(F.abs(F.col("value") - F.col("target")) <= F.col("tolerance")).alias("within"))
        out = t.join(agg, ["protocol_name", "parameter"], "left")
    else:
        out = t.withColumn("series_count", F.lit(None).cast("long")).withColumn("within", F.lit(None).cast("long"))
    out = out.fillna({"series_count": 0, "within": 0})
    return out.select("protocol_name", "parameter", "series_count", "within",
                      pct(F.col("within"), F.col("series_count")).alias("pct_within"))


def series_type_counts(series: DataFrame) -> DataFrame:
    """Series, distinct studies and instances per series type, largest first."""
    return series.groupBy("series_type").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_distinct("study_instance_uid").alias("studies"),
        F.sum("instance_count").alias("instances"),
    ).orderBy(F.col("series").desc(), F.col("series_type").asc_nulls_first())


def thickness_raw_vs_curated(inst: DataFrame, series: DataFrame, modality: str = "CT") -> DataFrame:
    """Per normalised vendor: mean thickness over every instance of the
    modality (scouts included) against the volumetric series mean."""
    raw = with_vendor(inst.filter(F.col("modality") == modality), "vendor").groupBy("vendor").agg(
        F.count("slice_thickness").alias("instances"), round_half_up(F.avg("slice_thickness")).alias("raw_mean_mm"))
    cur = with_vendor(volumetric_scope(series).filter(F.col("modality") == modality), "vendor").groupBy("vendor").agg(
        F.count("slice_thickness").alias("volumetric_series"), round_half_up(F.avg("slice_thickness")).alias("curated_mean_mm"))
    return raw.join(cur, raw["vendor"].eqNullSafe(cur["vendor"]), "full").select(
        F.coalesce(raw["vendor"], cur["vendor"]).alias("vendor"), "instances", "raw_mean_mm", "volumetric_series",
        "curated_mean_mm").orderBy(F.col("vendor").asc_nulls_first())
