"""Golden outputs written as one set, checked and retried; imports of files made elsewhere."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest

from claimforge.operators import stores
from claimforge.operators.consolidate import golden_records
from claimforge.operators.claims import explode_claims
from claimforge.operators.reshape import pivot_golden_wide
from claimforge.plans import golden_outputs, imports
from claimforge.sources import files
from claimforge.sources.tables import SCHEMAS
from tests import builders as b

# Made-up cell texts that a careless writer or reader would change.
HARD_TEXTS = [
    'a "quoted" part', "back\\slash\\", '\\"', "two\nlines", "carriage\rreturn", "both\r\nof them", "  outer spaces\t", ",;|", "#1", "'",
    '"', "\n", "ünï ©ode 漢字", "null", "-", "",
]


def folder_of(spark, docs, entities, responses=None, catalog=b.SMALL_CATALOG):
    folder = tempfile.mkdtemp(prefix="claimforge-test-")
    tables = {"payloads": docs, "entities": entities, "field_catalog": b.raw_catalog(spark, catalog),
              "responses": responses if responses is not None else spark.createDataFrame([], SCHEMAS["responses"])}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_record_is_read_back_unchanged(spark):
    docs = b.payloads(spark, [
        (i, i, "groq", 0, [b.row(1 + i % 2, text, parameter=text, category=text, source=text), b.row(3, "x;" + text)], None)
        for i, text in enumerate(HARD_TEXTS)
    ])
    entities = spark.createDataFrame(
        [(i, f" {text} " if i % 3 else "Same Name", None, b.T0, "batch") for i, text in enumerate(HARD_TEXTS)], SCHEMAS["entities"]
    )
    rows = golden_outputs.write_golden_outputs(spark, folder_of(spark, docs, entities)).collect()
    catalog = b.small_catalog(spark)
    golden = golden_records(explode_claims(docs), entities, catalog)
    got = {name: sorted(r.cells for r in rows if r.file == name) for name in {r.file for r in rows}}
    assert got["golden_csv"] == sorted(
        [r.company_name, str(r.field_id), *(r[c] or "" for c in ("category", "a_c", "parameter", "value", "source"))] for r in golden.collect()
    )
    wide = sorted([str(c) for c in r] for r in pivot_golden_wide(golden, catalog).collect())
    assert got["wide_csv"] == got["wide_json"] == wide and len(wide) == len(HARD_TEXTS) == len(got["report"])
    for entity, valid, count, fields, _ in got["report"]:
        assert (valid == "true") == (count == "0") and len(fields.split(",")) == max(1, int(count))


def test_an_interrupted_write_leaves_the_last_set(spark, monkeypatch):
    docs, entities = b.payloads(spark, [(1, 1, "groq", 0, [b.row(1, "Acme")], None)]), b.entities(spark, [1])
    catalog, target = b.small_catalog(spark), tempfile.mkdtemp(prefix="claimforge-test-")
    first = golden_records(explode_claims(docs), entities, catalog)
    golden_outputs.write_golden_set(spark, first, catalog, target)
    before = sorted(map(str, golden_outputs.read_golden_set(spark, target, catalog).collect()))

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(golden_outputs.sinks, "write_wide_json", fail)
    with pytest.raises(OSError):
        golden_outputs.write_golden_set(spark, first.limit(0), catalog, target)
    assert sorted(map(str, golden_outputs.read_golden_set(spark, target, catalog).collect())) == before
    assert stores.latest_version(spark, target) == 1


def clean_rows(name):
    values = [name, "Oslo", "Norway", "SMB", "2001", "1.5", "Energy"]
    return [b.row(i, v) for i, v in enumerate(values, 1)]


SOUND_CATALOG = [(*r[:8], None, *r[9:]) for r in b.SMALL_CATALOG]


def report(spark, *args):
    rows = golden_outputs.run_consolidation(spark, folder_of(spark, *args, catalog=SOUND_CATALOG)).collect()
    return [(r.attempt, r.check, r.status, r.failing) for r in rows]


def test_a_clean_run_passes_and_open_issues_stop_it(spark):
    clean = b.payloads(spark, [(1, 1, "groq", 0, clean_rows("Acme"), None)])
    assert report(spark, clean, b.entities(spark, [1])) == [
        (1, "relaxed_issues", "PASS", 0), (1, "numeric_ids", "PASS", 0), (1, "id_coverage", "PASS", 0)
    ]
    assert report(spark, clean, b.entities(spark, [1, 2])) == [
        (1, "relaxed_issues", "FAIL", 1), (1, "numeric_ids", "SKIPPED", None), (1, "id_coverage", "SKIPPED", None)
    ]


def test_failed_checks_are_retried_once(spark):
    docs = b.payloads(spark, [(1, 1, "groq", 0, clean_rows("Acme"), None)])
    assert report(spark, docs, b.entities(spark, [])) == [
        (1, "relaxed_issues", "PASS", 0), (1, "numeric_ids", "FAIL", 0), (1, "id_coverage", "FAIL", 0),
        (2, "numeric_ids", "FAIL", 0), (2, "id_coverage", "FAIL", 0),
    ]


def test_the_retry_takes_the_models_picks(spark):
    docs = b.payloads(spark, [(1, 1, "groq", 0, clean_rows("Acme"), None), (2, 2, "groq", 0, clean_rows("Bolt"), None)])
    picks = [{"ID": str(i), "Category": "C", "A/C": "Atomic", "Parameter": "P", "Research Output / Data": f"model {i}", "Source": "m"} for i in range(1, 8)]
    reply = (1, "k", 1, "Company 1", "groq", "reconcile", None, 1, "m", b.T0, None, json.dumps({"rows": picks}), None)
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    golden = golden_outputs.gated_golden(
        docs, spark.createDataFrame([reply], SCHEMAS["responses"]), b.entities(spark, [1, 2]), b.small_catalog(spark, SOUND_CATALOG), out, reconcile=True
    ).collect()
    assert {r.value for r in golden if r.entity_id == 1} == {f"model {i}" for i in range(1, 8)}
    assert [r.value for r in golden if (r.entity_id, r.field_id) == (2, 1)] == ["Bolt"] and len(golden) == 14


def test_names_of_several_entities_link_no_document(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    (folder / "docs").mkdir()
    names = ["Alder  Works", "Twin Ltd", "Nobody", None]
    for i, name in enumerate(names):
        (folder / "docs" / f"{i}.json").write_text(json.dumps({
            "doc_id": i, "company_name": name, "provider": " groq ", "generated_at": "2026-01-02T03:04:05.000006+00:00",
            "rows": [{"ID": "1", "Research Output / Data": " v "}, {}],
        }))
    (folder / "entities.json").write_text(json.dumps([
        {"entity_id": 7, "company_name": " ALDER works"}, {"entity_id": 8, "company_name": "Twin Ltd"}, {"entity_id": 9, "company_name": "twin ltd"},
    ]))
    args = (spark, str(folder / "docs"), str(folder / "entities.json"))
    rows = imports.import_payload_folder(*args).orderBy("doc_id", "row_pos").collect()
    assert [(r.doc_id, r.row_pos, r.entity_id, r.raw_id, r.value) for r in rows] == [
        (i, pos, 7 if i == 0 else None, "1" if pos == 1 else None, " v " if pos == 1 else None) for i in range(4) for pos in (1, 2)
    ]
    assert {(r.provider, r.row_count, r.generated_at.replace(tzinfo=dt.timezone.utc).microsecond) for r in rows} == {("groq", 0, 6)}
    assert sorted(r.doc_id for r in imports.unlinked_documents(*args).collect()) == [1, 2, 3]

    (folder / "docs" / "broken.json").write_text('{"company_name": "Alder')
    with pytest.raises(Exception, match="(?i)malformed"):
        imports.import_payload_folder(*args).collect()
    (folder / "entities.json").write_text('{"names": ["Alder Works"]}')
    with pytest.raises(ValueError):
        imports.import_payload_folder(*args)


def test_lines_of_several_files_are_numbered_in_order(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    for name, lines in (("b.csv", 3), ("a.csv", 40), ("c.csv", 2)):
        body = "".join(f'"Acme",{i},"{name}\n{i}"\n' for i in range(lines))
        (folder / name).write_text("company_name,ID,Research Output / Data\n" + body)
    rows = files.read_golden_csv(spark, str(folder)).orderBy("line_no").collect()
    assert [r.research_output for r in rows] == [f"{n}\n{i}" for n, count in (("a.csv", 40), ("b.csv", 3), ("c.csv", 2)) for i in range(count)]
    assert [r.line_no for r in rows] == list(range(1, 46))


def test_wide_files_of_different_width_and_encoding(spark):
    folder = Path(tempfile.mkdtemp(prefix="claimforge-test-"))
    # Made-up wide files; the last one holds a byte that windows-1252 doesn't define.
    (folder / "a.csv").write_text("Company\nCafé\n", encoding="utf-8-sig")
    (folder / "b.csv").write_bytes('x,y,z,w\nCaf\xe9,"\x93Q\x94\n,2", \x80 ,surplus\n'.encode("latin-1"))
    (folder / "c.csv").write_bytes("x,y,z\nCaf\xe9,\x81,\x93\n".encode("latin-1"))
    catalog, out = b.small_catalog(spark), tempfile.mkdtemp(prefix="claimforge-test-")
    rows = [tuple(r) for r in imports.import_wide_records(spark, str(folder), catalog, out, start_id=5).orderBy("company_id").collect()]
    assert rows == [(5, "Café", *[""] * 6), (6, "Café", "“Q”\n,2", "€", "surplus", "", "", ""), (7, "Café", "\x81", "\x93", "", "", "", "")]
    assert spark.read.json(f"{out}/wide_json").count() == 3
