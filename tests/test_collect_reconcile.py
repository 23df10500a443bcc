from __future__ import annotations

import datetime as dt
import json

from claimforge.operators import claims as claim_ops
from claimforge.operators import consolidate as cons
from claimforge.operators import responses as R
from claimforge.sources.tables import SCHEMAS

from .builders import entities, payloads, row, small_catalog

T = dt.datetime(2026, 1, 1)


def reply(spark, items):
    """items: (response_id, entity_id, provider, kind, offset_s, text, error); made-up provider replies."""
    data = [(rid, f"k{rid}", e, f"Company {e}", p, kind, None, 1, "m", T + dt.timedelta(seconds=off),
             T + dt.timedelta(seconds=off + 1), text, err) for rid, e, p, kind, off, text, err in items]
    return spark.createDataFrame(data, SCHEMAS["responses"])


TABLE = "\n".join([
    "Sure!", "| ID | Category | A/C | Parameter | Research Output / Data | Source |", "|---|---|---|---|---|---|",
    "| 1 | Basics | Atomic | Name | Acme | web |", "| 99 | X | Atomic | Extra | dropped | web |",
    "| 2 | Basics | Atomic | HQ | Lima | web |", "| 2 | Basics | Atomic | HQ | Lima again | web |",
])


def test_collected_documents(spark):
    catalog = small_catalog(spark)
    r = reply(spark, [
        (1, 1, "groq", "generate", 0, "old reply", None),
        (2, 1, "groq", "generate", 5, TABLE, None),
        (3, 1, "Gemini", "generate", 0, None, "quota exceeded"),
        (4, 1, "baseten", "generate", 0, "no table here", None),
    ])
    docs = {d.provider: d for d in R.collected_documents(r, catalog).collect()}
    groq = docs["groq"]
    assert [x.id for x in groq.rows] == ["1", "2", "2"] and {x.source for x in groq.rows} == {"groq_api"}
    assert groq.row_count == 3 and groq.error is None
    gem = docs["gemini"]
    assert gem.error == "quota exceeded" and len(gem.rows) == 7
    assert {x.research_output for x in gem.rows} == {"Not Found"} and {x.source for x in gem.rows} == {"gemini_api"}
    assert docs["baseten"].row_count == 0
    summary = R.collected_documents(r, catalog)
    issues = {}
    for i in claim_ops.relaxed_issues(summary, catalog).collect():
        issues.setdefault(i.provider, []).append(i.code)
    assert issues["gemini"] == ["provider_error"]
    assert sorted(issues["groq"]) == sorted(["duplicate_row"] + ["missing_row"] * 5)


def test_reconciler_uses_complete_replies_and_falls_back(spark):
    catalog = small_catalog(spark)
    docs = payloads(spark, [(1, e, "groq", 0, [row(i, f"v{i}") for i in range(1, 8)], None) for e in (1, 2, 3)])
    claims = claim_ops.explode_claims(claim_ops.current_documents(docs))
    ents = entities(spark, [1, 2, 3])
    full = {"rows": [{"ID": str(i), "Category": "Basics", "A/C": "Atomic", "Parameter": "P",
                      "Research Output / Data": f"v{i}" if i != 3 else "invented", "Source": "groq_api"}
                     for i in range(1, 8)] + [{"ID": "1", "Research Output / Data": "second copy"}, {"ID": "99"}, "junk"]}
    partial = {"rows": full["rows"][:3]}
    r = reply(spark, [
        (1, 1, "groq", "reconcile", 0, "```json\n" + json.dumps(full) + "\n```", None),
        (2, 2, "groq", "reconcile", 0, json.dumps(partial), None),
        (3, 3, "groq", "reconcile", 0, '{"rows": [', None),
    ])
    picked = R.reconciled_rows(r, ents, catalog)
    assert sorted({x.entity_id for x in picked.collect()}) == [1]
    first = {x.field_id: x for x in picked.collect()}
    assert first[1].value == "v1" and first[3].value == "invented"
    golden = cons.golden_records(claims, ents, catalog)
    fallback = golden.join(picked.select("entity_id").distinct(), "entity_id", "left_anti")
    assert sorted({x.entity_id for x in fallback.collect()}) == [2, 3]
