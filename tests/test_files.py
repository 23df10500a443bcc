from __future__ import annotations

import json
import tempfile
from pathlib import Path

from claimforge.operators.catalog import lint_catalog, parse_catalog
from claimforge.operators.reshape import id_coverage
from claimforge.plans import jobs, outputs
from claimforge.sources import files

from .builders import small_catalog


def test_catalog_from_delimited_text_with_aliases_and_bom(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    path = folder / "catalog.csv"
    # made-up catalog file: semicolon separated, BOM, aliased headers, a blank ID row
    path.write_text(
        "﻿ID; Column_Name ;A/C;Granularity;Min;Max;Data_Type;Regex_Pattern;Nullability;Category;Description\n"
        "1;Name;Atomic;one to one;1;255;TEXT;;Not Null;Basics;d\n"
        ";Ignored;Atomic;one to one;;;TEXT;;;Basics;d\n"
        "2;Sectors;;One to Many;As needed;n/a;TEXT;;Nullable;Business;d\n",
        encoding="utf-8",
    )
    parsed = {r.field_id: r for r in parse_catalog(files.read_catalog_file(spark, str(path))).collect()}
    assert sorted(parsed) == [1, 2]
    assert parsed[1].label == "Name" and parsed[1].required and parsed[1].max_size == 255
    assert parsed[2].cardinality == "Composite" and parsed[2].min_size is None


def test_catalog_from_json_under_parameters(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    path = folder / "catalog.json"
    path.write_text(json.dumps({"parameters": [{"sr_no": 3, "parameter": "Year", "a/c": "atomic", "data_type": "INTEGER"}]}))
    raw = files.read_catalog_file(spark, str(path))
    assert lint_catalog(parse_catalog(raw)).isEmpty()
    assert [r.field_id for r in parse_catalog(raw).collect()] == [3]


def test_entities_and_payload_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    (folder / "entities.json").write_text(json.dumps({"companies": [{"company_name": "Alder Works"}]}))
    entities = files.read_entities_file(spark, str(folder / "entities.json"))
    docs = folder / "docs"
    docs.mkdir()
    (docs / "alder__groq.json").write_text(json.dumps({
        "company_name": " alder works", "provider": "groq", "generated_at": "2026-01-02T03:04:05+00:00", "row_count": 1,
        "rows": [{"ID": "1", "Category": "Basics", "A/C": "Atomic", "Parameter": "Name",
                  "Research Output / Data": "Alder Works Ltd", "Source": "groq_api"}],
    }, indent=2))
    (docs / "notes.txt").write_text("not a document")
    payloads = files.read_payload_files(spark, str(docs), entities).collect()
    assert len(payloads) == 1 and payloads[0].entity_id == 1
    assert payloads[0].rows[0].research_output == "Alder Works Ltd"
    assert payloads[0].source_file.endswith("alder__groq.json")


def test_golden_csv_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    result = outputs.consolidate_job(spark, small_dir, out, retry_with_reconciler=False)
    lines = files.read_golden_csv(spark, f"{result.out_dir}/golden_csv")
    golden = jobs.consolidate_payloads(spark, small_dir)
    assert sorted((r.id, r.research_output) for r in lines.collect()) == sorted(
        (str(r.field_id), r.value or "") for r in golden.collect()
    )
    catalog = small_catalog(spark)
    assert id_coverage(lines, catalog).count() > 0


def test_import_wide_csv_by_position_and_charset(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    # made-up wide files: one UTF-8, one windows-1252 with a curly quote and a euro sign
    (folder / "a.csv").write_text("Company,Short\n Acme ,AC,extra\nBolt,\n", encoding="utf-8")
    (folder / "b.csv").write_bytes("Company,Short\nCaf\xe9 \x93Q\x94,\x80\n".encode("latin-1"))
    out = files.import_wide_csv(spark, str(folder), ["name", "short_name", "category"], start_id=100).collect()
    got = sorted((r.company_id, r.name, r.short_name, r.category) for r in out)
    assert got == [(100, "Acme", "AC", ""), (101, "Bolt", "", ""), (102, "Café “Q”", "€", "")]
