"""Removal of passages that earlier documents have, against a version that compares all windows."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from claimforge.llm import frames
from claimforge.llm.repeated_passages import remove_repeated_passages
from claimforge.llm.windows import WordNames, running_least, window_names
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow_removal(docs: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    """(key, kept text, words, removed words) of every document; a null key is the largest."""
    order = [(float("inf") if key is None else key) for key, _ in docs]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first: dict[tuple, float] = {}
    for key, own in zip(order, words):
        for i in range(len(own) - window + 1):
            first[tuple(own[i : i + window])] = min(key, first.get(tuple(own[i : i + window]), key))
    result = []
    for (key, _), place, own in zip(docs, order, words):
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < place:
                gone.update(range(i, i + window))
        result.append((key, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)))
    return result


def texts_with_repeats() -> list[str | None]:
    shared, notice = prose(1, 120), " ".join(prose(2, 50).split()[:50])
    return [
        *ODD_TEXTS,
        prose(3, 200) + " " + shared + " " + prose(4, 30),
        prose(5, 10) + "\n" + shared + "\n" + prose(6, 10) + " " + notice,
        notice,
        notice + " " + notice,
        " ".join(notice.split()[:49]),
        "same word " * 300,
        "same word " * 90 + prose(7, 60),
        shared,
        shared.upper(),
        *[prose(8, 90)] * 5,
        *[" ".join(prose(9, 90).split()[i:] + [f"w{i}"]) for i in range(12)],
    ]


def check(spark, rows, window=50):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash")).withColumn("key", F.lit(1))
    got = [tuple(r) for r in remove_repeated_passages(docs, window=window).collect()]
    assert sorted(got, key=str) == sorted(slow_removal(rows, window), key=str)
    return got


def test_matches_comparison_of_all_windows(spark):
    got = check(spark, list(enumerate(texts_with_repeats())))
    assert sum(r[3] > 0 for r in got) > 15
    check(spark, [(-i, t) for i, t in enumerate(texts_with_repeats())], window=7)


def test_null_and_repeated_keys(spark):
    texts = texts_with_repeats()
    check(spark, [(None if i % 3 == 0 else i // 2, t) for i, t in enumerate(texts * 2)])


def test_common_names_are_joined_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 20)
    check(spark, list(enumerate(texts_with_repeats() * 2)))


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0


def test_window_names_tell_windows_apart():
    words = WordNames().of([b"a", b"b", b"a", b"b", b"c", b"a", b"b", b"a"])
    for length in range(1, 9):
        names = window_names(words, length)
        slow = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        assert [names.tolist().index(n) for n in names] == [slow.index(s) for s in slow]
        least = running_least(words, length)
        assert least.tolist() == [min(s) for s in slow]
    assert not len(window_names(words, 9)) and not len(running_least(np.zeros(0, np.uint64), 2))
