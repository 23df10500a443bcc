"""Whiten embeddings: project them on the main axes of their covariance, each with variance one.

Equal vectors are grouped first.  The covariance is fitted on the distinct vectors,
weighted by one or by their number of copies, every distinct vector is whitened
once, and the result is joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import join_counted, stored

# Largest whole number that a double and all sums of a batch hold without rounding or overflow.
SAFE = 2**62


class Axes(NamedTuple):
    """Centre, projection on the components, and what share of the variance each explains."""

    size: int  # total weight of the fitted vectors
    sums: list[int]  # exact weighted sum per dimension
    projection: np.ndarray  # dimensions x components, scaled to variance one
    explained: np.ndarray


def quantised(vector: Column, scale: int) -> Column:
    """The entries as whole numbers ``floor(scale * entry)``; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the partial matrices whose rows are in ``parts`` (``row``, ``cells`` as bytes of doubles).

    Rows are added up on the executors, each in one task; only the final matrix,
    whose size follows the dimension alone, comes to the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column("row").to_pylist(), batch.column("cells")):
                total[row] = total.get(row, 0.0) + np.frombuffer(cells.as_py(), np.float64)
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(list(total), pa.int32()), "cells": pa.array([v.tobytes() for v in total.values()], pa.binary())
        })

    result = np.zeros((size, size))
    for row in parts.repartition("row").mapInArrow(add, "row int, cells binary").toLocalIterator():
        result[row["row"]] = np.frombuffer(row["cells"], np.float64)
    return result


def covariance(rows: DataFrame, column: str, centre: np.ndarray, total: float) -> np.ndarray:
    """Covariance of ``column`` about ``centre``, weighted by the column ``weight``, divisor ``total``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = np.zeros((len(centre), len(centre)))
        for batch in batches:
            centred = matrix(batch.column(column)) - centre
            result += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(range(len(centre)), pa.int32()), "cells": pa.array([r.tobytes() for r in result], pa.binary())
        })

    return summed(rows.select(column, "weight").mapInArrow(products, "row int, cells binary"), len(centre)) / total


def exact_sums(rows: DataFrame, column: str) -> list[int]:
    """Weighted sum of every dimension of an integer vector column, without rounding."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values, weight = matrix(batch.column(column)), batch.column("weight").to_numpy()
            if float(np.abs(values.astype(float)).max(initial=0)) * float(weight.sum()) >= SAFE:
                values = values.astype(object)
            total = total + (values * weight[:, None]).sum(axis=0).astype(object)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "part": pa.array(map(str, total), pa.string())})

    parts = rows.select(column, "weight").mapInArrow(add, "place int, part string")
    sums = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("place")
    return [int(r.total) for r in sums.collect()]


def fit_axes(distinct: DataFrame, components: int) -> Axes:
    """Axes of the largest variance of the column ``x``, weighted by ``weight``.

    Directions without variance are left out.  Each axis points where its largest entry is positive.
    """
    size = int(distinct.agg(F.sum("weight")).first()[0] or 0)
    sums = exact_sums(distinct, "x")
    if not sums:
        return Axes(0, [], np.zeros((0, 0)), np.zeros(0))
    spread = covariance(distinct, "x", np.array([s / size for s in sums]), size)
    values, vectors = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values[-1], 0) * len(sums) * np.finfo(float).eps]
    vectors = vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(order))])
    return Axes(size, sums, vectors / np.sqrt(values[order]), values[order] / np.trace(spread))


def whiten(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    components: int = 4,
    scale: int = 256,
    count_copies: bool = False,
) -> DataFrame:
    """Whitened vectors: their first principal components, each scaled to variance one.

    Entries become whole numbers ``floor(scale * entry)``, so that equal vectors are
    found exactly.  Columns: ``key``, ``whitened`` (a double per component, by falling
    variance), ``explained`` (each component's share of the total variance),
    ``deviation`` (exact squared distance of ``n`` times the vector from the sum of all
    fitted ones), ``n`` (total weight of the fit: distinct vectors, or all if
    ``count_copies``) and ``identity_error`` (largest difference between the covariance
    of the whitened vectors and the identity, the same in every row).

    Vectors that are null or hold a null or an entry that isn't finite are dropped, and so
    are vectors of another length than the most frequent one (of equally frequent
    lengths, the largest).  Repeated rows and null keys stay.  Directions without any
    variance aren't components: equal vectors alone give empty ``whitened`` lists.
    Other columns are ignored.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), quantised(F.col(f"`{vector}`"), scale).alias("x")).filter("x IS NOT NULL")
    groups = stored(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    usual = groups.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    distinct = groups.filter(F.size("x") == (usual.length if usual else 0)).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    axes = fit_axes(distinct, components)
    centre = np.array([s / axes.size for s in axes.sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            white = (x - centre) @ axes.projection
            reach = float(np.abs(x.astype(float)).max(initial=0)) * axes.size + max(map(abs, axes.sums), default=0)
            exact = x if reach * reach * x.shape[1] < SAFE else x.astype(object)
            off = exact * axes.size - np.array(axes.sums, exact.dtype)
            yield pa.RecordBatch.from_pydict({
                "x": batch.column("x"),
                "copies": batch.column("copies"),
                "weight": batch.column("weight"),
                "whitened": pa.array(list(white), pa.list_(pa.float64())),
                "deviation": pa.array(map(str, (off * off).sum(axis=1).tolist()), pa.string()),
            })

    schema = "x array<long>, copies long, weight long, whitened array<double>, deviation string"
    white = stored(distinct.mapInArrow(project, schema), "whitened-vectors")
    width = axes.projection.shape[1]
    error = 0.0
    if width:
        middle = white.agg(*[F.sum(F.col("whitened")[i] * F.col("weight")) / axes.size for i in range(width)]).first()
        error = float(np.abs(covariance(white, "whitened", np.array(middle), axes.size) - np.eye(width)).max())
    return join_counted(rows, white.drop("weight"), "x").select(
        F.col("key").alias(key),
        "whitened",
        F.array(*map(F.lit, axes.explained.tolist())).cast("array<double>").alias("explained"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.lit(axes.size).cast("long").alias("n"),
        F.lit(error).alias("identity_error"),
    )
