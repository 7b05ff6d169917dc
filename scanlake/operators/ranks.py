"""Exact percentiles of groups too large for one task.

Spark's own ``percentile`` keeps every distinct value of a group in one buffer,
which is fine for scanner parameters but not for times or doses of a large fleet.
Here values are counted first; narrow cells of the value range then tell which
few cells hold the wanted ranks, and only their values are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS_PER_FACTOR_E = 1000.0


def _cell(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: about 0.1 % of the value's size, or 0.001 near 0."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * F.lit(CELLS_PER_FACTOR_E))


def exact_percentiles(df: DataFrame, value: str, by: Sequence[str], levels: dict[str, float], count: str = "n") -> DataFrame:
    """Per group, the number of non-NULL values and their percentiles, interpolated between ranks.

    ``levels`` maps new column names to levels from 0 to 1.  Results equal
    those of ``percentile``; groups without a value are left out, and NULL is a
    group of its own.  Values must be finite.
    """
    v = F.col(value).cast("double")
    groups = [f"_g{i}" for i in range(len(by))]
    counts = df.where(v.isNotNull()).groupBy(*[F.col(c).alias(g) for c, g in zip(by, groups)], v.alias("_v")).agg(
        F.count("*").alias("_n")).withColumn("_cell", _cell(F.col("_v")))

    def rank(level: float) -> Column:
        return F.lit(float(level)) * (F.col("_total") - 1)

    def holds(at: Column) -> Column:
        return (F.col("_before") <= at) & (at < F.col("_before") + F.col("_n"))

    ranks = {name: (F.floor(rank(p)), F.ceil(rank(p))) for name, p in levels.items()}
    wanted = F.exists(F.array(*[at for pair in ranks.values() for at in pair]), holds)

    up_to = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = counts.groupBy(*groups, "_cell").agg(F.sum("_n").alias("_n")).select(
        *groups, "_cell", "_n", (F.sum("_n").over(up_to) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"))
    cells = cells.where(wanted).select(*[F.col(g).alias(f"_c{g}") for g in groups], F.col("_cell").alias("_c_cell"),
                                       F.col("_before").alias("_start"), "_total")

    same = F.col("_cell") == F.col("_c_cell")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_c{g}"))
    in_cell = Window.partitionBy(*groups, "_cell").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.join(cells, same).withColumn("_before", F.col("_start") + F.sum("_n").over(in_cell) - F.col("_n"))
    found = placed.where(wanted).groupBy(*groups).agg(F.max("_total").alias("_total"), *[
        F.max(F.when(holds(at), F.col("_v"))).alias(f"_{side}_{name}")
        for name, pair in ranks.items() for side, at in zip(("low", "high"), pair)])

    def between(name: str, level: float) -> Column:
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        exact = (F.ceil(rank(level)) - rank(level)) * low + (rank(level) - F.floor(rank(level))) * high
        return F.when(low == high, low).otherwise(exact)

    return found.select(*[F.col(g).alias(c) for g, c in zip(groups, by)], F.col("_total").alias(count),
                        *[between(name, p).alias(name) for name, p in levels.items()])
