"""Find short test items inside long documents.

Comparing whole documents with MinHash can't find a thirty-word item in a
twenty-thousand-word document, whose similarity is close to zero.  Here the items
are partitioned by size, and every item is represented by its smallest shingle
hashes, just enough of them that a document containing the item must hold one.
Documents are searched for those hashes, and every hit is verified by counting
the item's shingles in the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import drop_keys, stored

# Words of test items that are searched for in one pass over the documents.
WORDS_PER_PASS = 500_000

# Word hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalised_words(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return re.findall(r"\w+", (text or "").lower())


class WordHashes(dict):
    """Hash of a word, computed at its first use."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 0)
        return value


def shingle_hashes(words: list[str], hashes: WordHashes, shingle: int) -> np.ndarray:
    """Hash of every run of ``shingle`` words, combined from the words' hashes."""
    count = len(words) - shingle + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    combined = single[:count].copy()
    for i in range(1, shingle):
        combined = (combined ^ (combined >> np.uint64(29))) * MULTIPLIER + single[i : i + count]
    return combined


class ItemSketches(NamedTuple):
    """Smallest shingle hashes of test items, partitioned by the items' sizes.

    Sizes are grouped by powers of two.  If a document holds at least the share
    ``containment`` of an item's n shingles, at most ``(1 - containment) * n`` are
    missing; one more hash than the largest size of the partition allows to be
    missing therefore always meets such a document.
    """

    shingle: int
    containment: float
    lengths: list[int]  # words of the shingles: ``shingle``, and those of the items that are shorter as a whole
    shingles: list[list[str]]  # per item, each with a space on both sides
    numbers: list[int]  # per item, its number in the caller's list
    values: np.ndarray  # hashes of all sketches, sorted
    owners: np.ndarray  # the item each of them belongs to

    @classmethod
    def build(cls, texts: list[str | None], shingle: int, containment: float) -> ItemSketches:
        hashes = WordHashes()
        shingles: list[list[str]] = []
        numbers: list[int] = []
        partitions: dict[int, list[tuple[int, np.ndarray]]] = {}
        lengths: set[int] = set()
        for number, text in enumerate(texts):
            words = normalised_words(text)
            length = min(shingle, len(words))
            own = dict.fromkeys(f" {' '.join(words[i : i + length])} " for i in range(len(words) - length + 1 if words else 0))
            if own:
                lengths.add(length)
                partitions.setdefault(len(own).bit_length(), []).append(
                    (len(shingles), np.unique(shingle_hashes(words, hashes, length)))
                )
                shingles.append(list(own))
                numbers.append(number)
        values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for members in partitions.values():
            largest = max(len(own) for _, own in members)
            length = largest - math.ceil(containment * largest) + 1  # rounded as in the check of ``matches``
            for item, own in members:
                values.append(own[:length])
                owners.append(np.full(len(own[:length]), item))
        every, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(every, kind="stable")
        return cls(shingle, containment, sorted(lengths), shingles, numbers, every[order], owner[order])

    def matches(self, text: str | None, hashes: WordHashes) -> Iterator[tuple[int, int, int]]:
        """(item number, shingles of the item, how many of them are in the text) for every contained item."""
        words = normalised_words(text)
        own = np.concatenate([np.zeros(0, np.uint64), *(shingle_hashes(words, hashes, n) for n in self.lengths)])
        if not len(own) or not len(self.values):
            return
        place = np.minimum(np.searchsorted(self.values, own), len(self.values) - 1)
        hits = np.unique(own[self.values[place] == own])
        if not len(hits):
            return
        candidates = np.unique(self.owners[np.isin(self.values, hits)])
        body = f" {' '.join(words)} "
        for item in candidates.tolist():
            wanted = self.shingles[item]
            found = sum(s in body for s in wanted)
            if found >= self.containment * len(wanted):
                yield self.numbers[item], len(wanted), found


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shingle: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a test item of which it contains at least the given share of word shingles.

    Columns: the two keys, ``item_shingles``, ``found_shingles`` and ``containment``.
    Words are compared in lower case without punctuation.  The items are read in
    passes of about ``WORDS_PER_PASS`` words, each finished before the next begins, and
    repeated texts only once, so any number of them can be searched for with bounded memory.

    An item shorter than a shingle is searched for as a whole, in one piece.  Texts that
    are null or without words contain nothing and are contained in nothing.  Repeated rows on either side give repeated pairs.  Empty tables
    give no rows.
    """
    known = items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").alias("item_text")).filter("item_text IS NOT NULL")
    texts = stored(known.select("item_text").distinct().withColumn("number", F.monotonically_increasing_id()), "item-texts")
    passes = -(-(texts.agg(F.sum(F.size(F.split("item_text", r"\W+")))).first()[0] or 1) // WORDS_PER_PASS)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key_type = docs.schema[key].dataType

    def one_pass(turn: int) -> DataFrame:
        chosen = texts.filter(F.pmod(F.xxhash64("item_text"), F.lit(passes)) == turn).select("number", "item_text").collect()
        sketches = ItemSketches.build([t for _, t in chosen], shingle, containment)
        shared = docs.sparkSession.sparkContext.broadcast((tuple(sketches), [n for n, _ in chosen]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fields, numbers = shared.value
            index = ItemSketches(*fields)
            hashes = WordHashes()
            for batch in batches:
                found = [
                    (row, *match)
                    for row, body in enumerate(batch.column("text"))
                    for match in index.matches(body.as_py(), hashes)
                ]
                row, item, wanted, got = (list(c) for c in zip(*found)) if found else ([], [], [], [])
                keys_found = batch.column("key").take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    "key": keys_found,
                    "number": pa.array([numbers[i] for i in item], pa.int64()),
                    "item_shingles": pa.array(wanted, pa.int32()),
                    "found_shingles": pa.array(got, pa.int32()),
                })

        found = stored(
            rows.mapInArrow(search, f"key {key_type.simpleString()}, number long, item_shingles int, found_shingles int"), "contained-items"
        )
        shared.destroy()
        return found

    pairs = reduce(DataFrame.unionAll, [one_pass(n) for n in range(passes)]).join(known.join(texts, "item_text").drop("item_text"), "number")
    return pairs.select(
        F.col("key").alias(key),
        F.col("item").alias(item_key),
        "item_shingles",
        "found_shingles",
        (F.col("found_shingles") / F.col("item_shingles")).alias("containment"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that contain a test item; rows sharing a key go together."""
    return drop_keys(docs, find_contained_items(docs, items, key, **options).select(f"`{key}`"), key)
