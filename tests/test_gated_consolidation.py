"""Consolidation from repaired documents, with a verdict per entity."""

from __future__ import annotations

import datetime as dt
import tempfile

from claimforge.operators.consolidate import GOLDEN_COLUMNS
from claimforge.plans import jobs
from claimforge.plans.context import Inputs
from claimforge.plans.gated import gated_golden
from claimforge.sources.tables import SCHEMAS
from tests import builders as b


def replies(spark, rows):
    """Made-up repair replies: (entity_id, field_id, attempt, text, error)."""
    data = [
        (i, f"k{i}", entity, f"Company {entity}", "groq", "repair", field, attempt, "m", b.T0 + dt.timedelta(seconds=i),
         None, text, error)
        for i, (entity, field, attempt, text, error) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMAS["responses"])


def test_both_repair_passes_and_the_gate(spark):
    docs = b.payloads(spark, [
        (1, 1, "groq", 0, [b.row(1, "Acme"), b.row(5, "Not Found")], None),
        (2, 2, "groq", 0, [b.row(1, "Bolt")], None),
    ])
    answers = replies(spark, [
        (1, 5, 1, "```\n1999\n```", None),
        (1, 2, 2, "Oslo", None),
        (1, 3, 2, "Norway", None),
        (1, 3, 3, None, "timeout"),
        (1, 1, 2, "not needed", None),
        *[(2, field, 2, "2001", None) for field in range(2, 8)],
    ])
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    golden = gated_golden(docs, answers, b.entities(spark, [1, 2]), b.small_catalog(spark), out).collect()
    rows = {(r.entity_id, r.field_id): (r.value, r.source, r.repaired) for r in golden}
    assert len(rows) == len(golden) == 14
    assert rows[1, 1] == ("Acme", "groq_api", False)
    assert rows[1, 5] == ("1999", "groq_api", True)
    assert rows[1, 2] == ("Oslo", "groq_api", True)
    assert rows[1, 3] == ("Not Found", "", False)
    assert {(r.entity_id, r.passed) for r in golden} == {(1, False), (2, True)}
    assert spark.read.json(f"{out}/validation").count() == 2


def test_without_repair_replies_the_values_are_those_of_plain_consolidation(spark, tiny_dir):
    inp = Inputs(spark, tiny_dir)
    others = inp.table("responses").filter("kind <> 'repair'")
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    got = gated_golden(inp.current_docs, others, inp.entities, inp.catalog, out)
    want = jobs.consolidate_payloads(spark, tiny_dir)
    assert got.filter("repaired").isEmpty()
    assert got.select(*GOLDEN_COLUMNS).exceptAll(want).isEmpty() and want.exceptAll(got.select(*GOLDEN_COLUMNS)).isEmpty()
