"""Lookups send only small tables to every executor, and give the same rows either way."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimforge.llm import frames


def test_few_rows_with_huge_arrays_are_not_sent_to_every_executor(spark, monkeypatch):
    small = spark.range(100).select("id", F.array_repeat(F.lit("x" * 100), 5).alias("names"))
    assert frames.fits_broadcast(small) and frames.fits_broadcast(small.limit(0))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 50_000)
    assert not frames.fits_broadcast(small)
    rows = spark.createDataFrame([(i % 120 if i % 50 else None, i) for i in range(400)], "id long, n int")
    spread = {(r.id, r.n, r.names and len(r.names)) for r in frames.lookup(rows, small, ["id"]).collect()}
    assert spread == {(r.id, r.n, 5 if r.id is not None and r.id < 100 else None) for r in rows.collect()}
