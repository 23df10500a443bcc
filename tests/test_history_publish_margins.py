"""Golden history, repeated publishing and margin grades."""

from __future__ import annotations

import datetime as dt

from claimforge.operators.consolidate import golden_history
from claimforge.operators.rules import grade_margins
from claimforge.plans import jobs, outputs
from tests import builders as b


def test_history_follows_arrivals_and_returning_values(spark):
    # Made-up documents: the longest value wins, and a newer document replaces its provider's older one.
    docs = b.payloads(spark, [
        (1, 1, "groq", 0, [b.row(1, "Acme")], None),
        (2, 1, "gemini", 10, [b.row(1, "Acme Holdings")], None),
        (3, 1, "gemini", 20, [b.row(1, "Not Found")], None),
        (4, 1, "gemini", 20, [b.row(1, "Ac")], None),
        (5, 2, "groq", 5, [b.row(2, "Oslo")], None),
    ])
    history = golden_history(docs, b.entities(spark, [1, 2, 3]), b.small_catalog(spark))

    def at(seconds):
        return None if seconds is None else b.T0 + dt.timedelta(seconds=seconds)

    rows = {(r.entity_id, r.field_id, r.valid_from): (r.valid_to, r.value) for r in history.collect()}
    assert {k: v for k, v in rows.items() if k[:2] == (1, 1)} == {
        (1, 1, at(0)): (at(10), "Acme"),
        (1, 1, at(10)): (at(20), "Acme Holdings"),
        (1, 1, at(20)): (None, "Acme"),
    }
    assert rows[(2, 2, at(5))] == (None, "Oslo")
    assert rows[(1, 2, at(0))] == (None, "Not Found")
    assert not [k for k in rows if k[0] == 3]
    assert len(rows) == 9 + 7


def test_open_history_rows_are_the_golden_record(spark, tiny_dir):
    now = jobs.golden_value_history(spark, tiny_dir).filter("valid_to IS NULL")
    cols = ["entity_id", "field_id", "value", "source"]
    golden = jobs.consolidate_payloads(spark, tiny_dir).select(*cols)
    with_documents = spark.read.parquet(f"{tiny_dir}/payloads.parquet").select("entity_id").distinct()
    want = golden.join(with_documents, "entity_id", "left_semi")
    assert sorted(map(tuple, now.select(*cols).collect())) == sorted(map(tuple, want.collect()))


def test_publishing_twice_changes_only_the_update_time(spark, tiny_dir):
    first, second = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 2)
    store = outputs.republished_payload_store(spark, tiny_dir, first_run=first, second_run=second).collect()
    before = {r.id: r for r in spark.read.parquet(f"{tiny_dir}/payload_store.parquet").collect()}
    sent = spark.read.parquet(f"{tiny_dir}/payloads.parquet").count()
    assert {r.batch_rows for r in store} == {sent}
    assert len({r.id for r in store}) == len(store)
    assert set(before) <= {r.id for r in store}
    for r in store:
        if r.id in before:
            assert r.created_at == before[r.id].created_at
            assert r.updated_at in (second, before[r.id].updated_at)
        else:
            assert (r.created_at, r.updated_at) == (first, second)


def test_margin_bands(spark):
    cells = {
        "sales_marketing_spend_pct": {"100%": "WARNING", "120": "ACCEPTABLE", "40": "PASS", " ": "SKIPPED"},
        "operating_margin_pct": {"0": "ACCEPTABLE", "-100": "WARNING", "n.a.": "PASS"},
        "net_margin_pct": {"100": "WARNING", "101": "PASS", None: "SKIPPED"},
        "ebitda_margin_pct": {"100": "PASS", "100.5": "WARNING", "0%": "ACCEPTABLE"},
        "customer_payback_period": {"∞": "FAIL", "Infinite": "FAIL", "12 months": "ACCEPTABLE", "1,200": "WARNING", "6": "PASS"},
    }
    for column, wanted in cells.items():
        df = spark.createDataFrame(list(enumerate(wanted)), f"company_id bigint, {column} string")
        got = grade_margins(df).filter(f"column_name = '{column}'").orderBy("company_id")
        assert [r.status for r in got.collect()] == list(wanted.values()), column
