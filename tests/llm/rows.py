"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "r", "s", "l") for c in ("a", "e", "io", "u")]

ODD_TEXTS = [None, "", "   \n\t ", "one", "one two", "one two three", "Ünï cödé text\nwith\x0blines", "x" * 5000, "a b c " * 400]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words)) + "."


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
