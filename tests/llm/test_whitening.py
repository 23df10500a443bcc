"""Whitened embeddings against a direct computation with numpy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from claimforge.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def some_vectors(width=6, count=60):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(count, width)) * np.arange(1, width + 1) / 9).astype(np.float32).tolist()
    return vectors + vectors[:10] * 4 + [[0.0] * width, [-0.0] * width]


def slow_whitening(vectors, components, count_copies=False):
    x = [tuple(math.floor(256 * float(np.float32(c))) for c in v) for v in vectors]
    fit = x if count_copies else sorted(set(x))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    white = (np.array(x, float) - np.array(sums) / n) @ axes / np.sqrt(values)
    deviation = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    return n, deviation, np.abs(white), values / np.trace(centred.T @ centred / n)


def check(spark, vectors, **options):
    odd = [None, [], [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), SCHEMA).withColumn("x", F.lit("clash")).withColumn("copies", F.lit(0))
    rows = whiten(df, **options).orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == list(range(len(vectors)))
    n, deviation, white, explained = slow_whitening(vectors, options.get("components", 4), options.get("count_copies", False))
    assert {r.n for r in rows} == {n} and [int(r.deviation) for r in rows] == deviation
    assert np.allclose(np.abs([r.whitened for r in rows]), white, atol=1e-9)
    assert np.allclose(rows[0].explained, explained, rtol=1e-9) and rows[0].identity_error < 1e-9


def test_matches_direct_computation(spark):
    check(spark, some_vectors())
    check(spark, some_vectors(), count_copies=True, components=6)


def test_large_entries_stay_exact(spark):
    check(spark, [[c * 2.0**40 for c in v] for v in some_vectors()])


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (None, [0.5, 0.25])], SCHEMA)
    rows = whiten(same).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in rows] == [(1, 0, [])] * 2
    assert whiten(same.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [float("nan")])], SCHEMA)).count() == 0
