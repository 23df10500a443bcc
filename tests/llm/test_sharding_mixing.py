"""Shards hold every row once in gapless random order; mixes follow their targets."""

from __future__ import annotations

import zlib

from claimforge.llm.mixing import mix, mix_plan, source_targets
from claimforge.llm.sharding import shuffle_into_shards
from tests.llm.rows import ODD_TEXTS, by_id, documents, prose


def test_every_row_gets_one_place(spark):
    texts = ODD_TEXTS + [prose(i, 30) for i in range(400)] + ["copy"] * 200
    docs = documents(spark, texts)
    rows = shuffle_into_shards(docs, shards=7, bucket_bytes=2000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(7):
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        rises = sum(a.doc_id < b.doc_id for a, b in zip(own, own[1:])) / (len(own) - 1)
        assert 0.3 < rises < 0.7
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.text) == (len(data) + 16, zlib.crc32(data), texts[r.doc_id])
        assert r.grown_shard in (r.shard, 7)
    grown = by_id(shuffle_into_shards(docs, shards=8))
    assert all(grown[r.doc_id].shard == r.grown_shard for r in rows)
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def slow_targets(sizes):
    """Share by weight, stop at twice the size, and share the excess again."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, unfilled = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-6 and unfilled:
        total = sum(weights[s] for s in unfilled)
        for s in list(unfilled):
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(unfilled):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2 * sizes[s]
                unfilled.discard(s)
    return target


def test_mix_reaches_its_targets(spark):
    names = ["b", "a", None, "ü", "Z", "aa", "empty"]
    texts = [prose(i, 10 + i % 50) if i % 7 != 6 else "" for i in range(3500)] + ODD_TEXTS[:3]
    docs = documents(spark, texts, names)
    rows = mix_plan(docs).collect()
    sizes = {n: 0 for n in names}
    for i, t in enumerate(texts):
        sizes[names[i % 7]] += len((t or "").split())
    wanted = slow_targets(sizes)
    for n in names:
        own = [r for r in rows if names[r.doc_id % 7] == n]
        assert all(r.source_size == sizes[n] and abs(r.target - wanted[n]) < 1e-3 for r in own)
        assert abs(sum(r.taken for r in own) - wanted[n]) <= 0.06 * wanted[n]
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mix_plan(docs).collect(), key=lambda r: r.doc_id)
    taken = mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in rows)


def test_tables_without_words(spark):
    docs = documents(spark, ["", None])
    assert {(r.target, r.taken) for r in mix_plan(docs).collect()} == {(0.0, 0)}
    assert mix(docs.limit(0)).count() == 0 and source_targets(docs.limit(0)).count() == 0
