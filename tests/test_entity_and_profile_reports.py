"""Repeated company names, catalog rules on wide rows, changed cells of records and model requests, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from claimforge.operators.reshape import validate_wide
from claimforge.operators.responses import build_requests
from claimforge.operators.stores import diff_records
from tests import builders as b

WIDE = (
    "company_id long, name string, headquarters_address string, operating_countries string, category string, "
    "incorporation_year string, annual_revenue string, focus_sectors string"
)


def test_wide_rows_follow_the_catalog(spark):
    rows = [
        (1, "A", None, None, "SMB", "1999", "1,234.5", None),
        (2, " ", "x", "y", "Other", "about 20", "x1", None),
        (3, None, None, None, "", None, "", ""),
    ]
    found = {r.company_id: r for r in validate_wide(spark.createDataFrame(rows, WIDE), b.small_catalog(spark)).collect()}
    assert (found[1].is_valid, found[1].error_count, found[1].messages) == (True, 0, [])
    assert found[2].messages == [
        "name: required", "category: regex_mismatch", "incorporation_year: not_integer", "incorporation_year: regex_mismatch",
        "annual_revenue: not_decimal",
    ]
    assert found[3].messages == ["name: required", "incorporation_year: required"] and not found[3].is_valid
    few = validate_wide(spark.createDataFrame(rows, WIDE), b.small_catalog(spark), max_messages=2).filter("company_id = 2").first()
    assert (few.error_count, len(few.messages)) == (5, 2)


def test_only_changed_cells_of_stored_records_are_listed(spark):
    wide = spark.createDataFrame([(1, "A", "Oslo", None, "SMB", "1999", None, ""), (2, "new", *[None] * 6)], WIDE)
    record = {"name": "A", "headquarters_address": "Bergen", "category": "SMB", "annual_revenue": "5", "focus_sectors": ""}
    store = spark.createDataFrame([(1, json.dumps(record)), (7, "{}")], "company_id long, ready_record string")
    found = {(r.company_id, r.column_name, r.stored_value, r.new_value) for r in diff_records(wide, store, b.small_catalog(spark)).collect()}
    assert found == {
        (1, "headquarters_address", "Bergen", "Oslo"), (1, "annual_revenue", "5", None), (1, "incorporation_year", None, "1999"),
    }


def test_requests_have_stable_keys_and_name_what_they_ask(spark):
    plan = spark.createDataFrame([(2, "groq", 5, "not_integer")], "entity_id long, provider string, field_id long, issues string")
    claims = spark.createDataFrame(
        [(2, 1, p, 0, "5", "Basics", "Atomic", "Incorporation Year", v, p) for p, v in (("groq", "about 20"), ("gemini", "1999"))],
        "entity_id long, source_rank int, provider string, row_pos int, raw_id string, category string, a_c string, "
        "parameter string, value string, source string",
    )
    first, again = (build_requests(b.entities(spark, [1, 2]), plan, claims, b.small_catalog(spark)).collect() for _ in range(2))
    assert sorted((r.kind, r.entity_id, r.provider) for r in first) == sorted(
        [("generate", e, p) for e in (1, 2) for p in ("groq", "baseten", "gemini")] + [("repair", 2, "groq"), ("reconcile", 2, "groq")]
    )
    assert len({r.request_key for r in first}) == len(first) and {r.request_key for r in first} == {r.request_key for r in again}
    prompts = {r.kind: r.prompt for r in first if r.entity_id == 2}
    assert all("Company 2" in p for p in prompts.values())
    assert "Incorporation Year" in prompts["repair"] and "not_integer" in prompts["repair"]
    assert "about 20" in prompts["reconcile"] and "1999" in prompts["reconcile"]
