"""Whitening of embeddings: principal components scaled to unit variance.

Sums, the covariance and the check of the result are added up across
partitions.  Only the covariance, whose size is the square of a vector's length,
reaches the driver.  Its eigenvectors are computed in single precision and then
corrected by iterations of matrix products in double precision (Ogita and
Aishima).  Eigenvalues too close for that correction are separated by solving
the small problem of their own subspace.

Entries are taken as whole numbers ``floor(SCALE * c) + SHIFT``, so sums and
deviations are exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.session import run_folder

SCALE, SHIFT = 1_024, 100_000
MAX_ROUNDS = 20
CLOSE = 1e-8  # eigenvalues this close, relative to the matrix, are told apart in their own subspace


def usable(vectors: DataFrame, vec_col: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vec_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vec_col).isNotNull() & (F.size(vec_col) > 0) & F.coalesce(finite, F.lit(False)))


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one Arrow column as a matrix of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(entries * SCALE) + SHIFT).astype(np.int64).reshape(-1, width)


def summed(df: DataFrame, fn: Callable[[np.ndarray], np.ndarray], width: int, kind: type) -> np.ndarray:
    """Add up ``fn`` of all vectors, a matrix with ``width`` columns, across tasks.

    It is added row by row in two steps, so no group grows with the number of tasks.
    """
    schema = "i int, part int, cells binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = fn(whole_numbers(batch.column(0), width))
                total = part if total is None else total + part
        if total is not None:
            number = TaskContext.get().partitionId() % 64
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "part": pa.array([number] * len(total), pa.int32()), "cells": [r.tobytes() for r in total]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, kind) for c in table["cells"].to_pylist())
        return pa.table({"i": table["i"].slice(0, 1), "part": table["part"].slice(0, 1), "cells": pa.array([total.tobytes()], pa.binary())})

    some = df.mapInArrow(run, schema).groupBy("i", "part").applyInArrow(add, schema)
    rows = some.groupBy("i").applyInArrow(add, schema).orderBy("i").collect()
    return np.array([np.frombuffer(r.cells, kind) for r in rows])


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    matrix = np.asarray(matrix, np.float64)
    size = np.linalg.norm(matrix)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.float64)
    last = np.inf
    for _ in range(MAX_ROUNDS):
        rest = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(rest))
        unsure = max(CLOSE, 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(rest)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        step = np.where(apart, (s + values[None, :] * rest) / np.where(apart, gap, 1), rest / 2)
        x = x + x @ step
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > unsure) + 1):
            if len(cluster) > 1:  # too close to tell apart by the step: solve their own subspace
                own = x[:, cluster]
                turn = np.linalg.eigh(own.T @ (a @ own - values[cluster].mean() * own))[1][:, ::-1]
                x[:, cluster] = own @ turn
        change = np.abs(step).max()
        if change < 1e-15 or last <= change < CLOSE:
            break
        last = change
    return np.einsum("ij,ij->j", x, a @ x) * size, x


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Project every vector on the leading components of all, each scaled to variance 1.

    One row per vector and component: the id, ``component`` from 1 by falling
    variance, ``n`` vectors in all, ``deviation`` (squared distance of n times
    the vector from the sum of all, exact), ``whitened``, ``explained`` (share
    of the total variance) and ``identity_error``: how far the covariance of the
    results, measured on them, is from the identity at most.

    Left out are null and empty vectors, those that hold a null or a number that
    is not finite, and those of another length than most.  ``whitened`` is null
    for components without variance, as when all vectors are equal.  Repeated
    rows count as often as they stand there.  An intermediate table goes to the
    shared folder.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vector")), "vector")
    most = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = (most["width"], most["count"]) if most else (1, 0)
    vectors = vectors.where(F.size("vector") == width)
    only = vectors.select("vector")
    sums = summed(only, lambda x: x.sum(axis=0, keepdims=True), width, np.int64)[0] if n else np.zeros(1, np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = summed(only, products, width, np.float64) / n if n else np.zeros((1, 1))
    values, axes = eigenvectors(covariance)
    values, axes, total = values[:components], axes[:, :components], np.trace(covariance)
    varied = values > 1e-12 * total
    scaled = axes[:, varied] / np.sqrt(values[varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off = n * whole_numbers(batch.column("vector"), width) - sums
                if float(np.abs(off).max()) ** 2 * width < 2 ** 62:
                    deviation = pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    deviation = pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in off], pa.decimal128(38, 0))
                out = (off / n) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, lists], ["id", "deviation", "whitened"])

    id_type = vectors.schema["id"].dataType.simpleString()
    path = f"{run_folder(spark, 'whitened')}/vectors"
    vectors.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>").write.parquet(path)
    done = spark.read.parquet(path)
    at = [F.col("whitened")[i] for i in range(int(varied.sum()))]
    pairs = [(i, j) for i in range(len(at)) for j in range(i + 1)]
    found = done.agg(*[F.covar_pop(at[i], at[j]) for i, j in pairs]).first() if n and pairs else []
    error = max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs)), default=0.0)

    each = F.array(*[F.struct(F.lit(i + 1).alias("component"), (at[i] if i < len(at) else F.lit(None).cast("double")).alias("whitened"),
                              F.lit(float(v / total) if total else 0.0).alias("explained")) for i, v in enumerate(values)])
    return done.select("id", "deviation", F.explode(each).alias("c")).select(
        F.col("id").alias(id_col), "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained", F.lit(float(error)).alias("identity_error"))
