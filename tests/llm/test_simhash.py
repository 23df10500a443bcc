"""SimHash fingerprints and components against all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash

from claimforge.llm import simhash
from claimforge.llm.components import connected_components
from claimforge.llm.simhash import keep_one_per_group, near_duplicates
from tests.llm.rows import ODD_TEXTS, by_id, documents, prose


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def near_copies():
    base = [prose(i, 300) for i in range(8)]
    changed = [b.replace(b.split()[k * 7], "changed", 1) for b in base for k in range(1, 6)]
    return ODD_TEXTS + base + changed + base[:3] + [b.upper() for b in base[:2]]


def test_components_match_all_pairs(spark):
    texts = near_copies()
    prints = [slow_fingerprint(t) for t in texts]
    wanted = slow_components(prints)
    assert len(set(wanted)) < len(texts) - 20
    got = by_id(near_duplicates(documents(spark, texts)))
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == wanted
    kept = keep_one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted))


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 5)
    texts = near_copies()
    got = by_id(near_duplicates(documents(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == slow_components([slow_fingerprint(t) for t in texts])


def test_index_search_finds_every_close_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 2, replace=False)) for _ in range(600)], np.uint64)
    prints = np.unique(np.concatenate([rng.integers(0, 2**63, 300, dtype=np.uint64), np.repeat(centres, 15) ^ flips]))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    group = np.zeros(len(prints), int)
    found = {(a, b) for q, n in simhash.search(simhash.build_index(prints, group), prints, group, 3) for a, b in zip(q.tolist(), n.tolist())}
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert found == set(zip(*(x.tolist() for x in np.nonzero(close))))


def test_cells_stay_whole_and_few_rows_are_held(monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 10)
    sizes = [3, 1, 25, 2, 9, 1, 1, 12]
    values = np.repeat(np.arange(len(sizes)), sizes)
    rows = pd.DataFrame({"print": np.arange(len(values)), "block": 0, "value": values, "low": 0, "high": 0})
    pieces = list(simhash.whole_cells(rows[i : i + 4] for i in range(0, len(rows), 4)))
    assert pd.concat(pieces)["print"].tolist() == rows["print"].tolist()
    assert sum(p["value"].nunique() for p in pieces) == len(sizes) and max(map(len, pieces)) <= 25 + 10
    assert list(simhash.whole_cells(iter([]))) == []


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 1) for i in range(1, 61)} | {(i, 100) for i in range(100, 140)}


def test_no_documents(spark):
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
