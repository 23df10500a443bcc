"""Phrases whose words stand together far more often than chance would have it.

Counting every phrase of a corpus exactly would need a counter for nearly every
position.  A first pass therefore keeps Misra-Gries summaries, one per hash
partition of the phrases: a summary with more counters than its share of all
phrases divided by the wanted frequency can't lose a phrase that frequent.  A
second pass counts the survivors exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.frames import stored
from claimforge.llm.windows import WordNames, pair_names

# Characters that end a piece of text; phrases don't cross them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
WORD_RE = r"[^\x20\x09.,;:!?\x0A-\x0D]+"

# Bytes of text split at once, and phrases a task holds before it hands on their counts.
BLOCK_BYTES = 1 << 20
HELD_PHRASES = 1 << 21

# Counters of one summary, and the largest sieve in bits (64 MB).
COUNTERS = 1 << 16
SIEVE_BITS = 29

FOLD = bytearray(range(256))
FOLD[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
FOLD[ord("\t")] = ord(" ")
for mark in PIECE_ENDS.encode():
    FOLD[mark] = ord("\n")


def split_pieces(texts: list[bytes]) -> list[bytes]:
    """Lower-case words of the texts in order, with a line feed where a piece ends."""
    return [w for w in b"\n".join(texts).translate(FOLD).replace(b"\n", b" \n ").split(b" ") if w]


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by group, in runs of about ``BLOCK_BYTES``."""
    runs: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for group, text in zip(batch.column("group").to_pylist(), batch.column("text").cast(pa.binary())):
        runs.setdefault(group, []).append(text.as_py() or b"")
        sizes[group] += len(runs[group][-1])
        if sizes[group] >= BLOCK_BYTES:
            yield group, runs.pop(group)
            del sizes[group]
    yield from runs.items()


class PhraseNames:
    """Names of the phrases of a group: 64-bit hashes of the group and the words."""

    def __init__(self) -> None:
        self.words = WordNames()

    def of(self, group: str, tokens: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every phrase length, the names at all positions and whether a phrase stands there."""
        single = pair_names(self.words.of(tokens), np.array([self.words[b"\n" + group.encode("utf-8", "surrogatepass")]], np.uint64))
        inside = np.fromiter((t != b"\n" for t in tokens), bool, len(tokens))
        names, whole = single, inside
        yield 1, names, whole
        for length in range(2, min(longest, len(tokens)) + 1):
            names = pair_names(names[:-1], single[length - 1 :])
            whole = whole[:-1] & inside[length - 1 :]
            yield length, names, whole


def sieve_of(names: DataFrame) -> np.ndarray:
    """A bit per hash of the long column ``name``, in cells of 64.

    No name of the set is ever turned away by ``passes``, and few others pass.  The
    size follows the set up to ``SIEVE_BITS``; a larger set lets more others pass.
    """
    bits = min(SIEVE_BITS, max(16, math.ceil(math.log2(16 * names.count() + 1))))
    slot = F.shiftrightunsigned("name", 64 - bits)
    flag = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(name, {64 - bits}) & 63 AS int))")
    filled = names.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(flag).alias("flags")).toArrow()
    cells = np.zeros(1 << (bits - 6), np.uint64)
    cells[filled["cell"].to_numpy()] = filled["flags"].to_numpy().view(np.uint64)
    return cells


def passes(sieve: np.ndarray, names: np.ndarray) -> np.ndarray:
    slot = names >> np.uint64(64 - (64 * len(sieve)).bit_length() + 1)
    return (sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def add_up(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry per name with the sum of its counts."""
    if not len(names):
        return names, counts
    order = np.argsort(names)
    names, counts = names[order], counts[order]
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    return names[first], np.add.reduceat(counts, first)


class Summary:
    """Misra-Gries summary: counts of names that are too low by ``cut`` at most.

    Summaries are merged by adding their counts.  If more than ``counters`` names
    are left, the count of the first one too many is taken from all.  Every such cut
    removes that count ``counters + 1`` times, so all cuts together stay below the
    mass divided by ``counters``.  A cut that would reach ``least`` is put off: the
    guarantee then holds even for a partition with more than its share.
    """

    def __init__(self, counters: int, least: int) -> None:
        self.counters, self.least, self.cut = counters, least, 0
        self.names, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, names: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.names, self.counts = add_up(np.concatenate([self.names, *names]), np.concatenate([self.counts, *counts]))
        surplus = len(self.counts) - self.counters
        if surplus > 0:
            cut = int(np.partition(self.counts, surplus - 1)[surplus - 1])
            if self.cut + cut < self.least:
                left = self.counts > cut
                self.names, self.counts = self.names[left], self.counts[left] - cut
                self.cut += cut

    def frequent(self) -> np.ndarray:
        return self.names[self.counts + self.cut >= self.least]


def frequent_names(rows: DataFrame, lengths: range, mass: int, least: int, sieve: np.ndarray | None) -> DataFrame:
    """Names (long column ``name``) of all phrases of the given lengths found ``least`` times or more, and of a few others.

    ``mass`` is the number of such phrases, or more.  With a sieve, only phrases are
    counted of which every pair of neighbours passes it.
    """
    parts = max(1, math.ceil(mass / least / COUNTERS))
    counters = math.ceil(1.25 * mass / parts / least) + 1
    shared = rows.sparkSession.sparkContext.broadcast(sieve)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, held, size = PhraseNames(), [], 0

        def hand_on() -> pa.RecordBatch:
            names, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            part = (names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1))
            filled = np.flatnonzero(np.diff(edges))
            return pa.RecordBatch.from_pydict({
                "part": pa.array(filled, pa.int32()),
                "names": pa.array([names[edges[p] : edges[p + 1]].tobytes() for p in filled], pa.binary()),
                "counts": pa.array([counts[edges[p] : edges[p + 1]].astype(np.int32).tobytes() for p in filled], pa.binary()),
            })

        for batch in batches:
            for group, texts in blocks(batch):
                for length, names, whole in phrases.of(group, split_pieces(texts), lengths[-1]):
                    if shared.value is not None and length > 1:
                        likely = passes(shared.value, names) if length == 2 else likely[:-1] & likely[1:]
                        whole = whole & likely
                    if length in lengths:
                        held.append(names[whole])
                        size += len(held[-1])
                if size >= HELD_PHRASES:
                    yield hand_on()
                    held, size = [], 0
        yield hand_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary, names, counts = None, Summary(counters, least), [], []

        def survivors() -> pa.RecordBatch:
            summary.merge(names, counts)
            return pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], ["name"])

        for batch in batches:
            for number, some, of_them in zip(*(batch.column(c) for c in ("part", "names", "counts"))):
                if number.as_py() != part:
                    yield survivors()
                    part, summary, names, counts = number.as_py(), Summary(counters, least), [], []
                names.append(np.frombuffer(some.as_py(), np.uint64))
                counts.append(np.frombuffer(of_them.as_py(), np.int32).astype(np.int64))
                if sum(map(len, names)) >= max(counters, COUNTERS):
                    summary.merge(names, counts)
                    names, counts = [], []
        yield survivors()

    summaries = rows.mapInArrow(summarise, "part int, names binary, counts binary")
    merged = summaries.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge, "name long")
    found = stored(merged, "frequent-names")
    shared.destroy()
    return found


def count_phrases(rows: DataFrame, longest: int, least: int, sieve: np.ndarray) -> DataFrame:
    """Exact counts of all phrases found ``least`` times or more: ``group``, ``phrase``, ``f``.

    Texts are compared word by word here; the sieve only spares phrases that can't be frequent.
    """
    shared = rows.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = PhraseNames()
        found: dict[str, Counter] = {}

        def hand_on() -> pa.RecordBatch:
            groups = np.repeat(np.array(list(found), object), [len(c) for c in found.values()])
            return pa.RecordBatch.from_pydict({
                "group": pa.array(groups, pa.string()),
                "phrase": pa.array([p for c in found.values() for p in c], pa.binary()).cast(pa.string()),
                "f": pa.array([n for c in found.values() for n in c.values()], pa.int64()),
            })

        for batch in batches:
            for group, texts in blocks(batch):
                tokens = split_pieces(texts)
                counts = found.setdefault(group, Counter())
                for length, names, whole in phrases.of(group, tokens, longest):
                    start = np.flatnonzero(whole & passes(shared.value, names))
                    words = (map(tokens.__getitem__, (start + i).tolist()) for i in range(length))
                    counts.update(map(b" ".join, zip(*words)))
                if sum(map(len, found.values())) >= HELD_PHRASES // 4:
                    yield hand_on()
                    found.clear()
        yield hand_on()

    counts = rows.mapInArrow(count, "group string, phrase string, f long").groupBy("group", "phrase").agg(F.sum("f").alias("f"))
    exact = stored(counts.filter(F.col("f") >= least), "phrase-counts")
    shared.destroy()
    return exact


def _words(phrase: str) -> Column:
    return F.split(phrase, " ")


def _run(words: str, start: str, length: str) -> Column:
    return F.expr(f"concat_ws(' ', slice({words}, {start}, {length}))")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the weakest cut to all phrases of two words or more.

    ``score`` is ``floor(1000 * a * n / (l * r))``, computed in decimals of 38 digits.
    """
    cuts = (
        phrases.withColumn("words", _words("phrase")).filter("size(words) > 1")
        .withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
        .select("group", "phrase", F.col("f").alias("a"), "cut", _run("words", "1", "cut").alias("left"), _run("words", "cut + 1", "size(words) - cut").alias("right"))
    )
    left = phrases.select("group", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("group", F.col("phrase").alias("right"), F.col("f").alias("r"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.expr("cast(1000 * wide_a * wide_n div (wide_l * wide_r) AS long)")
    scored = (
        cuts.join(left, ["group", "left"]).join(right, ["group", "right"]).join(totals, "group")
        .withColumns({f"wide_{c}": v for c, v in wide.items()}).withColumn("score", score)
    )
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return scored.groupBy("group", "phrase", "a", "n").agg(weakest).select("group", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def drop_parts(candidates: DataFrame, phrases: DataFrame, share: int) -> DataFrame:
    """``candidates`` without phrases that mostly occur inside a longer one.

    A phrase goes if a longer phrase around it has at least ``share`` percent of its frequency.
    """
    inner = (
        phrases.withColumn("words", _words("phrase")).filter("size(words) > 2")
        .withColumn("length", F.explode(F.expr("sequence(2, size(words) - 1)")))
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .groupBy("group", _run("words", "start", "length").alias("phrase")).agg(F.max("f").alias("around"))
    )
    return candidates.join(inner, ["group", "phrase"], "left").filter(f"around IS NULL OR 100 * around < {share} * a").drop("around")


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    group: str = "lang",
    longest: int = 5,
    least: int = 100,
    share: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in every group of texts.

    Columns: ``group`` (under its own name), ``rank``, ``phrase``, its frequency ``a``,
    the frequencies ``l`` and ``r`` of its two parts at the weakest cut, the number of
    words ``n`` of the group and ``score``.  Only phrases found ``least`` times or
    more count; overlapping occurrences count, and none crosses a punctuation mark
    or line end.  Ties in score go to the more frequent, then to the first in byte order.

    Frequent pairs are found first; longer phrases are counted only where all pairs
    inside them are frequent.

    Null texts have no words; a null group is ``und``.  Repeated rows count each time.
    Other columns are ignored.  An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("group"), F.col(f"`{text}`").alias("text"))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_RE))
    totals = stored(rows.groupBy("group").agg(F.sum(words).cast("long").alias("n")), "group-sizes")
    mass = totals.agg(F.sum("n")).first()[0] or 0

    short = frequent_names(rows, range(1, 3), 2 * mass, least, None)
    long = frequent_names(rows, range(3, longest + 1), (longest - 2) * mass, least, sieve_of(short)) if longest > 2 else short.limit(0)
    phrases = count_phrases(rows, longest, least, sieve_of(short.union(long)))

    strongest = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = drop_parts(score_phrases(phrases, totals), phrases, share).withColumn("rank", F.row_number().over(strongest))
    return ranked.filter(F.col("rank") <= top).select(
        F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
