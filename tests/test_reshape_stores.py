from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimforge.operators import claims as claim_ops
from claimforge.operators import consolidate as cons
from claimforge.operators import reshape, stores

from .builders import entities, payloads, row, small_catalog


def test_pivot_then_unpivot_round_trips(spark):
    catalog = small_catalog(spark)
    docs = [(1, 1, "groq", 0, [row(1, "  "), row(2, " Lima "), row(3, "Not Found")], None)]
    golden = cons.golden_records(
        claim_ops.explode_claims(claim_ops.current_documents(payloads(spark, docs))), entities(spark, [1]), catalog
    )
    wide = reshape.pivot_golden_wide(golden, catalog)
    r = wide.collect()[0]
    assert r.company_id == 1 and r.name == "Company 1"  # blank name falls back to the entity name
    assert r.headquarters_address == "Lima" and r.operating_countries == "Not Found"
    back = reshape.unpivot_profiles(wide, catalog)
    cells = {x.field_id: x.value for x in back.collect()}
    assert cells == {f.field_id: getattr(r, f.export_name) for f in catalog.fields}


def test_flat_profile_cleaning(spark):
    catalog = small_catalog(spark)
    lines = spark.createDataFrame(
        [
            (1, "Acme", "1", "Basics", "Atomic", "Name", "", ""),
            (2, "Acme", "5", "Basics", "Atomic", "Year", "12 May 1998", ""),
            (3, "Acme", "2", "Basics", "Atomic", "HQ", "n/a", ""),
            (4, "Acme", "5", "Basics", "Atomic", "Year", "founded 2001", ""),
            (5, " ", "1", "Basics", "Atomic", "Name", "Ghost", ""),
            (6, "Acme", "x9", "Basics", "Atomic", "Name", "bad id", ""),
        ],
        "line_no bigint, company_name string, id string, category string, a_c string, parameter string, research_output string, source string",
    )
    flat = reshape.flat_profiles(lines, catalog).collect()
    assert len(flat) == 1
    assert flat[0].name == "Acme" and flat[0].incorporation_year == "2001" and flat[0].headquarters_address == ""
    assert flat[0].__fields__[:4] == ["company_name", "name", "category", "incorporation_year"]


def test_upsert_keeps_ids_and_repeats_change_only_updated_at(spark):
    store = spark.createDataFrame(
        [(5, "Acme", "groq", dt.datetime(2025, 1, 1), 1, "f", "{}", None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
        "id bigint, company_name string, provider string, generated_at timestamp, row_count int, source_file string, "
        "payload string, validation string, created_at timestamp, updated_at timestamp",
    )
    docs = payloads(spark, [(1, 1, "groq", 0, [row(1, "a")], None), (2, 2, "gemini", 0, [row(1, "b")], None)])
    docs = docs.withColumn("company_name", F.when(F.col("entity_id") == 1, F.lit(" Acme ")).otherwise(F.col("company_name")))
    t1, t2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    first = stores.upsert_payload_store(store, docs, now=t1).collect()
    by_key = {(r.company_name, r.provider): r for r in first}
    assert by_key[("Acme", "groq")].id == 5 and by_key[("Acme", "groq")].created_at == dt.datetime(2025, 1, 1)
    assert by_key[("Company 2", "gemini")].id > 5 and by_key[("Company 2", "gemini")].created_at == t1
    again_store = spark.createDataFrame(first, store.schema)
    second = stores.upsert_payload_store(again_store, docs, now=t2).collect()
    strip_time = lambda rows: sorted((r.id, r.company_name, r.provider, r.payload, r.created_at) for r in rows)
    assert strip_time(first) == strip_time(second)
    assert all(r.updated_at == t2 for r in second)
