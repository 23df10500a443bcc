"""Every stage of the corpus pipeline on a small made-up corpus with odd rows, and on an empty one."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, predicted string, copies string, shard string, _row string"
PASSAGE = prose(900, 25)
GOOD = [prose(i, 80 + i) for i in range(60)]
JUNK = [" ".join(w + "***" for w in prose(i, 80 + i).split()) for i in range(60)]


def corpus(spark, texts):
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t), f"p{i}", f"c{i}", f"s{i}", f"r{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, GOOD[0] + " end", None, None, None, None, None, None, None), rows[1]], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = GOOD + JUNK + [GOOD[5], GOOD[6], f"{GOOD[7]} {PASSAGE} {GOOD[8]}"] + ODD_TEXTS
    corpus(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < len(GOOD)), 0) for i in range(len(GOOD) + len(JUNK))]
    spark.createDataFrame([*labels, (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("t1", PASSAGE), ("t2", None), ("t3", "")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    copies, leaked, first_odd = {120, 121}, 122, 123
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
        rows = docs.collect()
        kept[name] = {r.doc_id for r in rows}
        if name != "sharding":
            assert docs.columns == columns and all(r == given[r.doc_id] for r in rows)
    good = set(range(60))
    assert good | copies | {leaked} <= kept["quality"] and not kept["quality"] & set(range(60, 120))
    assert kept["near_duplicates"] - set(range(first_odd, 200)) - {None} == good | {leaked}
    assert kept["near_duplicates"] - kept["decontamination"] == {leaked}
    assert kept["mixing"] <= kept["decontamination"] and kept["sharding"] == kept["mixing"]
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_no_documents(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, empty, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
