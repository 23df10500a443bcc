"""Migrated exports, the counts of roll-ups against their single checks, and the full run, on small tables."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimforge.operators import audits, stores
from claimforge.plans import jobs
from claimforge.sources.tables import SCHEMAS
from tests import builders as b

LATER = b.T0 + dt.timedelta(days=1)


def folder_of(spark, **tables):
    folder = tempfile.mkdtemp(prefix="claimforge-test-")
    for name, df in {"field_catalog": b.raw_catalog(spark), **tables}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def exported(spark, lines):
    rows = [(i, company, field, "c", "Atomic", "p", value, "s") for i, (company, field, value) in enumerate(lines, 1)]
    return spark.createDataFrame(rows, SCHEMAS["golden_exports"])


def test_exports_replace_known_records_and_migrate_once(spark):
    lines = [
        (" Alder ", "3", "old"), ("Alder", "003", ' "Norway"\n'), ("Alder", "2", "Not Found"), ("Birch", "x", "no field"), ("Birch", "99", "none"),
        (" ", "1", "nobody"), ("Cedar", " 1 ", "Cedar Works"),
    ]
    old = json.dumps({"company_id": 4, "name": "Alder", "category": "SMB"})
    kept = json.dumps({"company_id": 7, "name": "Zelkova"})
    folder = folder_of(
        spark, golden_exports=exported(spark, lines),
        record_store=spark.createDataFrame([(4, "Alder", b.T0, old, b.T0, b.T0), (7, None, None, kept, b.T0, b.T0)], SCHEMAS["record_store"]),
    )
    target = tempfile.mkdtemp(prefix="claimforge-test-")

    def migrate(now):
        return {r.company_id: r[1:] for r in jobs.migrate_golden_exports(spark, folder, target, now).collect()}

    first = migrate(LATER)
    assert first == {
        4: ("Alder", True, ["Alder", "Not Found", '"Norway"', "", "", "", ""], b.T0, LATER),
        7: (None, False, None, b.T0, b.T0),
        8: ("Birch", True, ["Birch", *[""] * 6], LATER, LATER),
        9: ("Cedar", True, ["Cedar Works", *[""] * 6], LATER, LATER),
    }
    records = {r.company_id: r.ready_record for r in stores.read_published(spark, target, "record_store").collect()}
    assert records[7] == kept and json.loads(records[4])["company_id"] == 4 and "SMB" not in records[4]

    again = LATER + dt.timedelta(days=1)
    assert migrate(again) == {k: (*v[:-1], again if v[1] else v[-1]) for k, v in first.items()}


def test_an_empty_export_leaves_the_store(spark):
    folder = folder_of(
        spark, golden_exports=exported(spark, [("", "1", "x")]).limit(0),
        record_store=spark.createDataFrame([(7, "Zelkova", None, "{}", b.T0, b.T0)], SCHEMAS["record_store"]),
    )
    assert [tuple(r) for r in jobs.migrate_golden_exports(spark, folder).collect()] == [(7, "Zelkova", False, None, b.T0, b.T0)]


def test_hotspots_count_the_issues_of_all_checks(spark, tiny_dir):
    labels = {r.field_id: r.label for r in jobs.parse_catalog(spark, tiny_dir).collect()}
    found = [(r.doc_id, r.field_id, r.code) for r in jobs.relaxed_claim_issues(spark, tiny_dir).collect() if r.field_id in labels]
    found += [(r.doc_id, r.field_id, r.code) for r in jobs.check_values(spark, tiny_dir).collect()]
    found += [(r.doc_id, r.field_id, "not_in_enum") for r in jobs.check_enums(spark, tiny_dir).collect()]
    docs = defaultdict(set)
    for doc, *issue in found:
        docs[tuple(issue)].add(doc)
    replaced = {r.doc_id for r in jobs.superseded_payloads(spark, tiny_dir).collect()}
    sound = [r for r in spark.read.parquet(f"{tiny_dir}/payloads.parquet").collect() if r.doc_id not in replaced and r.error is None]
    rows = Counter(tuple(issue) for _, *issue in found)
    assert len(rows) > 20 and {code for _, code in rows} > {"not_in_enum"}
    got = {(r.field_id, r.code): r for r in jobs.field_issue_hotspots(spark, tiny_dir).collect()}
    assert {k: (r.label, r.documents, r.issue_rows) for k, r in got.items()} == {k: (labels[k[0]], len(docs[k]), n) for k, n in rows.items()}
    assert all(r.doc_share == pytest.approx(r.documents / len(sound)) for r in got.values())


def test_export_audits_count_the_verdicts_of_every_audit(spark, tiny_dir):
    flat = jobs.export_flat_profiles(spark, tiny_dir)
    cells = flat.select(F.col("company_name").alias("company_id"), *[F.expr(f"nullif(`{c}`, '')").alias(c) for c in flat.columns[1:]])
    wanted = Counter()
    for audit in (
        "audit_private_segment", "audit_signed_values", "audit_bounds", "audit_mix_totals", "audit_dates", "grade_ratios",
        "audit_url_formats", "audit_list_formats", "audit_lengths",
    ):
        verdicts = getattr(audits, audit)(cells)
        rule = F.col("rule") if "rule" in verdicts.columns else F.lit(None)
        column = F.col("column_name") if "column_name" in verdicts.columns else F.lit(None)
        for r in verdicts.groupBy(column.alias("c"), rule.alias("r"), "status").count().collect():
            wanted[audit, r.c, r.r, r.status] = r["count"]
    got = {(r.audit, r.column_name, r.rule, r.status): r.rows for r in jobs.audit_flat_exports(spark, tiny_dir).collect()}
    assert got == wanted


def test_the_full_run_repairs_and_publishes(spark):
    values = ["Alder", "Oslo", "Norway", "SMB", "2001", "1.5", "Energy"]
    docs = b.payloads(spark, [
        (1, 1, "groq", 0, [b.row(i, v) for i, v in enumerate(values, 1)], None),
        (2, 2, "groq", 0, [b.row(i, v) for i, v in enumerate(["", *values[1:]], 1)], None),
    ])
    # Made-up replies: a table for entity 1 that is newer than its stored document, and the name that entity 2 lacks.
    table = "| ID | Category | A/C | Parameter | Research Output / Data | Source |\n|---|---|---|---|---|---|\n" + "".join(
        f"| {i} | Basics | Atomic | P | {v} | web |\n" for i, v in enumerate(["Alder Works", *values[1:]], 1)
    )
    replies = [
        (1, "k1", 1, "Company 1", "groq", "generate", None, 1, "m", LATER, LATER, table, None),
        (2, "k2", 2, "Company 2", "groq", "repair", 1, 1, "m", LATER, LATER, "Birch", None),
    ]
    sound = [(*r[:8], None, *r[9:]) for r in b.SMALL_CATALOG]
    folder = tempfile.mkdtemp(prefix="claimforge-test-")
    for name, df in {
        "field_catalog": b.raw_catalog(spark, sound), "payloads": docs, "entities": b.entities(spark, [1, 2]),
        "responses": spark.createDataFrame(replies, SCHEMAS["responses"]),
        **{name: spark.createDataFrame([], SCHEMAS[name]) for name in ("payload_store", "record_store")},
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    target = tempfile.mkdtemp(prefix="claimforge-test-")
    report = {r.stage: (r.rows, r.passed) for r in jobs.run_research_refresh(spark, folder, target).collect()}
    assert {k: report[k] for k in ("catalog_fields", "collected_documents", "current_documents", "golden_rows", "wide_records", "published_version")} == {
        "catalog_fields": (7, True), "collected_documents": (1, True), "current_documents": (2, True),
        "golden_rows": (14, True), "wide_records": (2, True), "published_version": (1, True),
    }
    assert report["documents_with_remaining_issues"] == report["invalid_entities"] == (0, True)
    records = {r.company_id: json.loads(r.ready_record) for r in stores.read_published(spark, target, "record_store").collect()}
    assert {i: r["name"] for i, r in records.items()} == {1: "Alder Works", 2: "Birch"}
    assert stores.read_published(spark, target, "payload_store").count() == 2
