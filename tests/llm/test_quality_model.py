"""The quality model on labels it hasn't seen, and its score against the sum over all feature pairs."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import functions as F

from claimforge.llm.quality_model import features, fit_quality_model, score_quality
from claimforge.llm.queries import held_out, quality_training_rows, table
from tests.llm.rows import ODD_TEXTS, prose


def labelled(spark, extra=()):
    good = [(prose(i, 60 + i), 1) for i in range(60)]
    bad = [(" ".join(w + "***" for w in prose(i, 60 + i).split()), 0) for i in range(60)]
    rows = [(t, len(t), q) for t, q in good + bad] + list(extra)
    return spark.createDataFrame(rows, "text string, n_chars long, quality int")


def test_held_out_accuracy(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    model = fit_quality_model(quality_training_rows(spark, small_dir, docs))
    labels = table(spark, small_dir, "labels").filter(held_out(F.col("doc_id")))
    scored = score_quality(docs, model).join(labels, "doc_id").select("quality", "predicted", "score").collect()
    assert len(scored) > 50
    assert sum(r.quality == r.predicted for r in scored) / len(scored) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_score_is_the_sum_over_all_pairs(spark):
    docs = labelled(spark)
    model = fit_quality_model(docs, iterations=10)
    row = docs.limit(1).select(features("text", F.col("n_chars").cast("double")).alias("x")).first()
    x = {i: v for i, v in enumerate(row["x"]) if v}
    factors = model.factors
    total = model.intercept + sum(model.linear[i] * v for i, v in x.items())
    total += sum(float(factors[i] @ factors[j]) * x[i] * x[j] for i, j in combinations(x, 2))
    got = score_quality(docs.limit(1), model).first()["score"]
    assert math.isclose(got, 1 / (1 + math.exp(-total)), rel_tol=1e-6)


def test_odd_rows_and_missing_labels(spark):
    extra = [(None, None, 1), ("", None, None), ("text", 4, 7)]
    docs = labelled(spark, extra)
    odd = spark.createDataFrame([(t, None, "old") for t in ODD_TEXTS], "text string, n_chars long, Score string")
    scored = score_quality(odd, fit_quality_model(docs, iterations=5)).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in scored)
    assert fit_quality_model(docs.limit(0)) is None
    assert {r["score"] for r in score_quality(odd, None).collect()} == {0.5}
