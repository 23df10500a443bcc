"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimforge.llm import collocations
from claimforge.llm.collocations import Summary, mine_phrases, score_phrases
from tests.llm.rows import ODD_TEXTS, prose


def slow_phrases(docs, least, top=2000, longest=5):
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        frequent = [p for p, c in own.items() if len(p) > 1 and c >= least]
        inner = {p[i:j]: 0 for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p in frequent:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], own[p])
        rows = []
        for p in frequent:
            a = own[p]
            if inner.get(p, 0) < a:
                score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right, n))
        rows.sort()
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right, n) in enumerate(rows[:top])]
    return sorted(result)


def some_docs():
    rng = random.Random(4)
    phrases = ["New York City", "of the", "out of the blue", "très bien fait", "tic tac tic tac tic", "ɑ ß"]
    docs = [(lang, t) for t in ODD_TEXTS for lang in ("en", None)]
    for i in range(120):
        words = prose(i, 60).split()
        for _ in range(12):
            words.insert(rng.randrange(len(words)), rng.choice(phrases))
        docs.append((("en", "fr", None, "und")[i % 4], ("\t", " ", "  ")[i % 3].join(words)))
    return docs


def frame(spark, docs):
    return spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit(0)).withColumn("group", F.lit("x"))


def test_matches_counting_everything(spark):
    docs = some_docs()
    for least, top in ((9, 2000), (40, 5)):
        wanted = slow_phrases(docs, least, top)
        assert len({r[0] for r in wanted}) == 3
        assert sorted(tuple(r) for r in mine_phrases(frame(spark, docs), least=least, top=top).collect()) == wanted


def test_small_summaries_lose_no_frequent_phrase(spark, monkeypatch):
    monkeypatch.setattr(collocations, "COUNTERS", 64)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 500)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2_000)
    docs = some_docs()
    assert sorted(tuple(r) for r in mine_phrases(frame(spark, docs), least=12).collect()) == slow_phrases(docs, 12)


def test_summary_keeps_every_frequent_name():
    rng = np.random.default_rng(2)
    names = rng.zipf(1.2, 60_000).astype(np.uint64)
    for counters in (600, 50):  # the second is too small for the mass
        summary = Summary(counters, least=100)
        for part in np.array_split(names, 40):
            summary.merge([part], [np.ones(len(part), np.int64)])
        true = dict(zip(*np.unique(names, return_counts=True)))
        assert {n for n, c in true.items() if c >= 100} <= set(summary.frequent())
        assert counters < 600 or len(summary.names) <= counters


def test_scores_beyond_64_bits_are_exact(spark):
    sizes = {"a": 3 * 10**12 + 7, "b": 2 * 10**12 + 1, "a b": 10**12 + 3}
    phrases = spark.createDataFrame([("g", p, f) for p, f in sizes.items()], "group string, phrase string, f long")
    n = 9 * 10**13 + 11
    row = score_phrases(phrases, spark.createDataFrame([("g", n)], "group string, n long")).first()
    assert row.score == 1000 * sizes["a b"] * n // (sizes["a"] * sizes["b"])


def test_no_documents(spark):
    assert mine_phrases(frame(spark, some_docs()).limit(0)).count() == 0
    assert mine_phrases(frame(spark, [("en", None), (None, "")]), least=1).count() == 0
