"""Remove passages that an earlier document already has, by comparing windows level by level.

Comparing every window of fifty words across a corpus would move several times the
corpus.  Windows of half that length are compared first, and of them only the ones
that any repeated long window must contain: the one with the smallest name inside
each long window, about one in thirteen.  Half windows that one document alone has
end there.  The others are extended to twice their length, which is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import join_counted, stored
from claimforge.llm.windows import WordNames, running_least, window_names


def split_texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """Words of every text, between ASCII white space; none for null."""
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").split()


def half_windows(names: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest name among the half windows inside it."""
    half = -(-window // 2)
    return running_least(window_names(names, half), window - half + 1)


def text_name(words: list[bytes]) -> tuple[int, int]:
    """Two signed longs that name a whole sequence of words."""
    import xxhash

    digest = xxhash.xxh3_128_digest(b" ".join(words))
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def signed_lists(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def distinct(names: np.ndarray) -> np.ndarray:
    """The names in order without neighbours that are equal."""
    return names[np.r_[True, names[1:] != names[:-1]]] if len(names) else names


def shared_names(windows: DataFrame) -> DataFrame:
    """Rows ``key``, ``name`` whose name occurs under several keys, with ``first``, the smallest of these.

    A null key counts as larger than all others.
    """
    table = windows.groupBy("name").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("copies"), F.count("key").alias("known")
    ).filter("first < last OR known BETWEEN 1 AND copies - 1")
    return join_counted(windows, stored(table.select("name", "first", "copies"), "shared-names"), "name").select("key", "name", "first")


def by_key(windows: DataFrame) -> DataFrame:
    return windows.groupBy("key").agg(F.collect_list("name").alias("names"))


def later(key: str = "key", first: str = "first") -> str:
    return f"{key} > {first} OR {key} IS NULL"


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """What is left of every text without the passages of an earlier document.

    Columns: ``key``, ``text`` (the kept words, joined by single spaces), ``n_words``
    and ``n_removed``.  A word goes if a window of ``window`` consecutive words
    around it also occurs in a document with a smaller key; all windows are judged
    on the input.  Words are runs between ASCII white space, compared unchanged.

    Texts that equal an earlier one as a whole are settled first, so that large
    groups of copies take no part in the comparison of windows.

    A null or empty text has no words; texts shorter than a window stay whole.  Rows
    that share a key count as one document and repeat nothing of each other.  A null
    key counts as the largest.  Other columns are ignored.  An empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    same_key = F.col("key").eqNullSafe(F.col("other"))

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            long, halves, whole = [], [], []
            for row, words in enumerate(split_texts(batch)):
                if len(words) >= window:
                    long.append(row)
                    halves.append(distinct(half_windows(names.of(words), window)))
                    whole.append(text_name(words))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(long, pa.int64())),
                "name": pa.array([w for w, _ in whole], pa.int64()),
                "twin": pa.array([t for _, t in whole], pa.int64()),
                "halves": signed_lists(halves),
            })

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            found = []
            for words, halves in zip(split_texts(batch), batch.column("names")):
                own = names.of(words)
                wanted = np.isin(half_windows(own, window), halves.values.to_numpy().view(np.uint64))
                found.append(np.unique(window_names(own, window)[wanted]))
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owner)), signed_lists(found).flatten()], ["key", "name"]
            )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            texts, total, removed = [], [], []
            for words, repeated in zip(split_texts(batch), batch.column("names")):
                total.append(len(words))
                if repeated.is_valid and len(words) >= window:
                    gone = repeated.values.to_numpy()
                    if text_name(words)[0] in gone:
                        words = []
                    else:
                        start = np.isin(window_names(names.of(words), window), gone.view(np.uint64)).astype(np.int64)
                        change = np.r_[start, np.zeros(window, np.int64)]
                        change[window:] -= start
                        words = list(compress(words, np.cumsum(change[:-1]) == 0))
                texts.append(b" ".join(words))
                removed.append(total[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["key", "text", "n_words", "n_removed"],
            )

    long = stored(rows.mapInArrow(outlines, f"key {kind}, name long, twin long, halves array<long>"), "text-outlines")
    groups = long.groupBy("name", "twin").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    copies = join_counted(
        long.select("key", "name", "twin"), stored(groups.filter("copies > 1"), "equal-texts"), "name", "twin"
    ).filter(later()).select("key", "name")
    copies = stored(copies, "copied-texts")

    originals = long.join(copies.withColumnsRenamed({"key": "other", "name": "copied"}), same_key & F.expr("name = copied"), "left_anti")
    halves = stored(originals.select("key", F.explode("halves").alias("name")), "half-windows")
    candidates = by_key(shared_names(halves)).withColumnRenamed("key", "other")
    windows = stored(rows.join(candidates, same_key).drop("other").mapInArrow(extended, f"key {kind}, name long"), "windows")
    repeated = shared_names(windows).filter(later()).select("key", "name")
    gone = by_key(repeated.union(copies)).withColumnRenamed("key", "other")
    return rows.join(gone, same_key, "left").drop("other").mapInArrow(kept, f"key {kind}, text string, n_words long, n_removed long").withColumnsRenamed({"key": key})
