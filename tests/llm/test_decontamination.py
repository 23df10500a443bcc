"""Contained test items against a comparison of every document with every item."""

from __future__ import annotations

from claimforge.llm import decontamination
from claimforge.llm.decontamination import (
    ItemSketches, WordHashes, find_contained_items, normalised_words, remove_contaminated, shingle_hashes,
)
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingles(text):
    words = normalised_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def tables(spark):
    items = [prose(1000 + i, 12 + 3 * i) for i in range(14)] + [None, "", "too short", prose(1000, 12)]
    edited = items[9].replace(items[9].split()[3], "other", 1)
    texts = ODD_TEXTS + [prose(i, 700) for i in range(5)] + [
        prose(7, 9000) + " " + items[2].upper() + " " + prose(8, 9000),
        prose(9, 40) + " " + items[5].replace(" ", "\n") + "!! " + items[6],
        prose(10, 40) + " " + edited,
        items[7][: len(items[7]) // 2],
        items[0],
    ]
    return texts, items, documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")


def expected(texts, items):
    own = [(j, shingles(t)) for j, t in enumerate(items)]
    return {
        (i, j): len(s & shingles(t)) / len(s)
        for i, t in enumerate(texts) for j, s in own if s and len(s & shingles(t)) >= 0.8 * len(s)
    }


def test_pairs_match_a_full_comparison(spark, monkeypatch):
    texts, items, docs, bench = tables(spark)
    wanted = expected(texts, items)
    assert len(wanted) >= 6
    for words_per_pass in (decontamination.WORDS_PER_PASS, 60):
        monkeypatch.setattr(decontamination, "WORDS_PER_PASS", words_per_pass)
        got = {(r.doc_id, r.item_id): r.containment for r in find_contained_items(docs, bench).collect()}
        assert got == wanted


def test_contaminated_documents_go(spark):
    texts, items, docs, bench = tables(spark)
    left = {r.doc_id for r in remove_contaminated(docs, bench).collect()}
    assert left == set(range(len(texts))) - {i for i, _ in expected(texts, items)}
    assert remove_contaminated(docs, bench.limit(0)).count() == len(texts)


def test_an_item_without_its_smallest_hashes_is_found():
    for size, missing in ((5, 1), (10, 2), (15, 3)):
        words = [f"word{i}" for i in range(size + 4)]
        order = shingle_hashes(words, WordHashes(), 5).argsort()
        text = " / filler ".join(" ".join(words[i : i + 5]) for i in sorted(order[missing:].tolist()))
        found = ItemSketches.build([" ".join(words)], 5, 0.8).matches(text, WordHashes())
        assert list(found) == [(0, size, size - missing)]


def test_repeated_items_are_collected_once_and_passes_end_one_by_one(spark, monkeypatch):
    held, most, built = set(), [], []
    broadcast, build = type(spark.sparkContext).broadcast, ItemSketches.build

    def counted(context, value):
        shared = broadcast(context, value)
        held.add(id(shared))
        most.append(len(held))
        destroy = shared.destroy
        shared.destroy = lambda: (held.discard(id(shared)), destroy())
        return shared

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", counted)
    monkeypatch.setattr(ItemSketches, "build", lambda texts, *rest: (built.extend(texts), build(texts, *rest))[1])
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 40)
    items = [prose(i, 20) for i in range(6)]
    bench = spark.createDataFrame([(i, items[i % 6]) for i in range(18)], "item_id int, text string")
    got = find_contained_items(documents(spark, items[:2]), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(d, d + 6 * k) for d in range(2) for k in range(3)]
    assert len(most) > 1 and max(most) == 1 and sorted(built) == sorted(items)


def test_items_shorter_than_a_shingle_are_found_as_a_whole(spark):
    items = ["Blue whale song", "blue", "", "!?", prose(3, 20), "whale song sung by"]
    texts = ["The blue whale: song", "a blue, whale song.", "bluewhale song", "Blue whale song", "whale song sung", prose(3, 20), ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in find_contained_items(documents(spark, texts), bench).collect()}
    assert got == {(0, 0), (1, 0), (3, 0), (0, 1), (1, 1), (3, 1), (5, 4)}
