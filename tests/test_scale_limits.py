"""Long cells, many keys, repeated publishing and unsafe URLs."""

from __future__ import annotations

import urllib.request

from pyspark.sql import functions as F

from claimforge.functions.frames import consecutive_numbers
from claimforge.functions.text import casefold
from claimforge.operators import rules, stores
from claimforge.operators.enrich import http_fetch
from claimforge.operators.responses import with_table_rows
from claimforge.plans import jobs
from claimforge.sources import files


def test_numbers_are_consecutive_when_all_columns_are_read(spark, tmp_path):
    names = spark.range(100_000).select(F.concat(F.lit("company "), F.md5(F.col("id").cast("string"))).alias("name"), F.lit("x" * 20).alias("other"))
    consecutive_numbers(names, "name").write.parquet(str(tmp_path / "numbered"))
    got = spark.read.parquet(str(tmp_path / "numbered"))
    assert got.agg(F.count("*"), F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()[:] == (100_000, 100_000, 1, 100_000)
    assert got.orderBy("seq").limit(1).first()["name"] == names.agg(F.min("name")).first()[0]


def test_long_quoted_cells_are_parsed_whole(spark):
    cell = "a|b\"\"" * 25_000
    reply = f'| ID | Research Output / Data |\n|---|---|\n| 1 |"{cell}"|\n| 2 | plain |'
    rows = with_table_rows(spark.createDataFrame([(reply,)], "text string"), "text").first()["rows"]
    assert [r.id for r in rows] == ["1", "2"]
    assert rows[0].research_output == cell.replace('""', '"')


def test_list_patterns_accept_the_same_lists_at_any_length(spark):
    cases = {
        rules.COUNTRY_LIST_RE: [("France", 1), ("France, Spain,Chad", 1), ("France,", 0), ("a, ", 1), ("a1", 0), ("x, " * 50_000 + "y", 1)],
        rules.PARTNER_LIST_RE: [("A & B, C-1 (x)", 1), ("a,\tb", 1), ("a, ", 1), ("a,\t", 0), ("a,,b", 0), ("x1, " * 50_000 + "y", 1)],
        rules.ASSOCIATION_LIST_RE: [("a;b, c", 1), ("a,,b", 0), (",a", 0), ("x, " * 50_000 + "y", 1)],
    }
    for pattern, texts in cases.items():
        df = spark.createDataFrame([(t, bool(ok)) for t, ok in texts], "t string, ok boolean")
        assert df.filter(F.col("t").rlike(pattern) != F.col("ok")).count() == 0, pattern


def test_case_folding_equals_sharp_s(spark):
    df = spark.createDataFrame([("Straße", "STRASSE")], "a string, b string")
    assert df.select(casefold("a") == casefold("b")).first()[0]


def test_only_web_addresses_are_fetched(tmp_path):
    (tmp_path / "local.txt").write_text("local content")
    got = http_fetch(f"file://{tmp_path}/local.txt")
    assert (got["error"], got["body_head"]) == ("network", None)


def test_certificates_are_loaded_once_for_all_fetches(monkeypatch):
    loads = []

    class CountedHandler(urllib.request.HTTPSHandler):
        def __init__(self):
            loads.append(1)
            super().__init__()

    monkeypatch.setattr(urllib.request, "HTTPSHandler", CountedHandler)
    assert {http_fetch(f"https://company-{i}.invalid/")["error"] for i in range(5)} <= {"network", "timeout"}
    assert len(loads) <= 1


def test_second_publication_updates_and_versions_hold_single_tables(spark, tiny_dir, tmp_path):
    target = str(tmp_path / "stores")
    first = {r.table_name: r for r in jobs.sync_research_store(spark, tiny_dir, target).collect()}
    created = {r.company_id: r.created_at for r in stores.read_published(spark, target, "record_store").collect()}
    second = {r.table_name: r for r in jobs.sync_research_store(spark, tiny_dir, target).collect()}
    assert all(r.rows_inserted == 0 and r.rows_after == first[n].rows_after for n, r in second.items())
    assert {r.company_id: r.created_at for r in stores.read_published(spark, target, "record_store").collect()} == created
    stores.publish(spark, target, {"payload_store": spark.range(3)})
    assert stores.read_published(spark, target, "record_store").count() == len(created)


def test_many_small_documents_are_read_by_few_tasks(spark, tmp_path):
    tasks = files.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    count = 32 * (tasks + 2)  # Spark puts 32 small files into a task
    for i in range(count):
        (tmp_path / f"{i}.json").write_text(f'{{"doc_id": {i}, "company_name": "Acme", "rows": [{{"ID": "1"}}]}}')
    documents = files.read_payload_files(spark, str(tmp_path))
    assert documents.rdd.getNumPartitions() == tasks
    assert sorted(r.doc_id for r in documents.select("doc_id").collect()) == list(range(count))
