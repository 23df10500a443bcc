"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.components import connected_components
from claimforge.llm.frames import drop_keys, lookup, stored

BITS = 64

# Children per index node, and the most (query, node) pairs examined at once.
FANOUT = 8
FRONTIER = 1 << 18

# Fingerprints of one block value that one task indexes; larger groups are cut into cells of pairs of parts.
PART_SIZE = 50_000

# Columns that name a cell: a block of bits, its value, and the two parts of the group that meet in it.
CELL = ["block", "value", "low", "high"]

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if over half of the shingle hashes have it.

    Words are split at ASCII white space after lower-casing A-Z; a text with fewer
    words than a shingle is one shingle, one without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    runs = zip(*(words[i:] for i in range(shingle))) if count > 1 or len(words) == shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray-code sequence, whose neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_index(prints: np.ndarray, group: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Index levels, leaves first, over fingerprints sorted by group and Gray rank.

    A node covers consecutive entries of one group.  It keeps the bits that all of
    them share and that its parent doesn't already account for: ``mask`` says which
    bits, ``bits`` their values.  The top level has one node per group.
    """
    everything = np.uint64(2**64 - 1)
    level = {"group": group, "bits": prints, "shared": np.full(len(prints), everything)}
    levels = [level]
    while True:
        owner = level["group"]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(first) == len(owner) and len(levels) > 1:
            break
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        start = np.flatnonzero(place % FANOUT == 0)
        every = np.bitwise_and.reduceat(level["bits"], start)
        some = np.bitwise_or.reduceat(level["bits"], start)
        shared = np.bitwise_and.reduceat(level["shared"], start) & (every | ~some)
        parent = {"group": owner[start], "bits": every, "shared": shared, "start": start,
                  "end": np.r_[start[1:], len(owner)]}
        level["mask"] = level["shared"] & ~np.repeat(shared, parent["end"] - start)
        levels.append(parent)
        level = parent
    level["mask"] = level["shared"]
    return levels


def search(levels: list[dict[str, np.ndarray]], queries: np.ndarray, roots: np.ndarray, distance: int) -> Iterator:
    """Yield (query numbers, leaf numbers) within ``distance`` bits, each query searching below its root.

    Going down, a pair adds the differences in the node's own bits to those of the
    nodes above, and is dropped with everything below once they exceed the limit.
    """
    top = len(levels) - 1
    pending = [(top, np.arange(len(queries)), roots, np.zeros(len(queries), np.uint8))]
    while pending:
        depth, query, node, found = pending.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            pending += [(depth, query[:half], node[:half], found[:half]), (depth, query[half:], node[half:], found[half:])]
            continue
        level = levels[depth]
        found = found + np.bitwise_count((queries[query] ^ level["bits"][node]) & level["mask"][node])
        near = found <= distance
        query, node, found = query[near], node[near], found[near]
        if depth == 0:
            yield query, node
        elif len(query):
            start, width = level["start"][node], level["end"][node] - level["start"][node]
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            pending.append((depth - 1, np.repeat(query, width), np.repeat(start, width) + step, np.repeat(found, width)))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; ``root`` maps every entry to the smallest one of its set."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root[np.maximum(ra, rb)] = np.minimum(ra, rb)
        while not np.array_equal(root, flat := root[root]):
            root = flat


def near_links(cells: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect all fingerprints of a cell with others within ``distance`` bits.

    Only a spanning forest is returned, at most one link per entry, not every pair.
    """
    prints = cells["print"].to_numpy(np.int64).view(np.uint64)
    group = pd.factorize(pd.MultiIndex.from_frame(cells[CELL]))[0] if len(cells) else np.zeros(0, int)
    order = np.lexsort((gray_rank(prints), group))
    prints, group = prints[order], group[order]
    if not len(prints):
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    levels = build_index(prints, group)
    root = np.arange(len(prints))
    for query, leaf in search(levels, prints, group, distance):
        later = query > leaf
        root = _merge(root, query[later], leaf[later])
    linked = np.flatnonzero(root != np.arange(len(root)))
    signed = prints.view(np.int64)
    return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup rows sorted by cell so that no cell is torn apart.

    Small cells come many at once.  At most about ``PART_SIZE`` rows and one cell are held.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PART_SIZE:
            rows = pd.concat(held, ignore_index=True)
            last = (rows[CELL] == rows[CELL].iloc[-1]).all(axis=1).to_numpy().argmax()
            if last:
                yield rows[:last]
            held = [rows[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (long column ``print``) at most ``distance`` bits apart.

    Two such fingerprints agree in at least one of ``distance + 1`` blocks of bits,
    so they meet in that block's group.  A group larger than ``PART_SIZE`` is cut
    into parts by hash, and every pair of parts becomes a cell of its own, so no
    task holds a whole large group and no pair is missed.  A task indexes its cells
    one after another, so its memory doesn't grow with the number of fingerprints.
    """
    blocks = distance + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = F.array(*[
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(F.shiftleft("print", edges[i]), BITS - edges[i + 1] + edges[i]).alias("value"),
        )
        for i in range(blocks)
    ])
    entries = prints.select("print", F.inline(keys))
    large = (
        entries.groupBy("block", "value").agg(F.count("*").alias("n")).filter(F.col("n") > PART_SIZE)
        .withColumn("parts", F.ceil(F.col("n") / PART_SIZE).cast("int")).drop("n")
    )
    entries = lookup(entries, stored(large, "large-groups"), ["block", "value"]).withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = (
        entries.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("print", "block", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .repartition(*CELL).sortWithinPartitions(*CELL)
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_cells(batches):
            yield near_links(whole, distance)

    return cells.mapInPandas(find, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Fingerprint and component of every document: columns ``key``, ``fingerprint``, ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that can be reached over links.

    A null or empty text has fingerprint zero and is linked like any other.
    Repeated keys give a row each.  A null key is linked too, and never names a
    component unless all its keys are null.  An empty table gives no rows.
    """
    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(values.view(np.int64))], ["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    prints = stored(rows.mapInArrow(prints_of, f"key {kind}, print long"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("key").alias("least"), F.count("*").alias("n")), "distinct-fingerprints")

    members = connected_components(link_fingerprints(distinct.select("print"), distance))
    members = members.withColumnsRenamed({"node": "print", "component": "root"})
    shared = distinct.join(members, "print", "left").filter("n > 1 OR root IS NOT NULL").withColumn("root", F.coalesce("root", "print"))
    least = shared.groupBy("root").agg(F.min("least").alias("component_id"))
    table = stored(shared.select("print", "root").join(least, "root").select("print", "component_id"), "components")
    return lookup(prints, table, ["print"]).select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "key").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of every component: the one whose key names it.

    Rows that share a key stay or go together; they stay if one of them names its component.
    """
    groups = near_duplicates(docs, key, **options)
    names = F.col(f"`{key}`").eqNullSafe(F.col("component_id"))
    dropped = groups.groupBy(f"`{key}`").agg(F.max(names).alias("kept")).filter("NOT kept").drop("kept")
    return drop_keys(docs, dropped, key)
