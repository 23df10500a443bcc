from __future__ import annotations

from pyspark.sql import functions as F

from claimforge.operators import claims as claim_ops
from claimforge.operators import consolidate as cons

from .builders import entities, payloads, row, small_catalog


def golden_of(spark, docs, entity_ids=(1,)):
    catalog = small_catalog(spark)
    current = claim_ops.current_documents(payloads(spark, docs))
    g = cons.golden_records(claim_ops.explode_claims(current), entities(spark, list(entity_ids)), catalog)
    return {(r.entity_id, r.field_id): r for r in g.collect()}


def test_score_and_ties(spark):
    docs = [
        (1, 1, "groq", 0, [row(2, "Lima"), row(3, "a;b;c", a_c="Composite"), row(1, "High", source=""),
                           row(4, "unknown")], None),
        (2, 1, "baseten", 0, [row(2, "Lima, Peru"), row(3, "a very long one; two", a_c="Composite"),
                              row(1, "Good", source="baseten_api"), row(4, "Not Found")], None),
        (3, 1, "gemini", 0, [row(2, "N/A"), row(1, "Gold", source="gemini_api")], None),
    ]
    g = golden_of(spark, docs)
    assert g[(1, 2)].value == "Lima, Peru"
    assert g[(1, 3)].value == "a;b;c"  # composite: more parts beat longer text
    assert g[(1, 1)].value == "Good"  # same length, a source beats none; earlier provider wins the tie
    assert g[(1, 4)].value == "unknown" and g[(1, 4)].source == "groq_api"  # all missing: the first one survives
    assert g[(1, 5)].value == "Not Found" and g[(1, 5)].source == ""  # nobody claimed it
    assert g[(1, 5)].parameter == "Incorporation Year" and g[(1, 5)].a_c == "Atomic"


def test_only_current_documents_count(spark):
    docs = [
        (1, 1, "groq", 0, [row(1, "Old but much longer name")], None),
        (2, 1, " Groq ", 10, [row(1, "New")], None),
    ]
    assert golden_of(spark, docs)[(1, 1)].value == "New"


def test_every_entity_gets_every_field(spark):
    docs = [(1, 1, "groq", 0, [row(1, "A"), row("007", "Seven"), row("abc", "x")], None)]
    g = golden_of(spark, docs, entity_ids=(1, 2))
    assert len(g) == 2 * 7
    assert g[(2, 1)].value == "Not Found"


def test_result_does_not_depend_on_partitioning(spark):
    docs = [(i, i % 3, p, i, [row(f, f"v{i}-{f}" * (i % 4 + 1)) for f in range(1, 8)], None)
            for i, p in enumerate(["groq", "baseten", "gemini"] * 5)]
    catalog = small_catalog(spark)
    base = payloads(spark, docs)

    def run(df):
        current = claim_ops.current_documents(df)
        g = cons.golden_records(claim_ops.explode_claims(current), entities(spark, [0, 1, 2]), catalog)
        return sorted(tuple(r) for r in g.select(*cons.GOLDEN_COLUMNS).collect())

    assert run(base) == run(base.repartition(7)) == run(base.coalesce(1))


def test_consolidation_is_idempotent_on_its_output(spark):
    docs = [(1, 1, "groq", 0, [row(1, "A"), row(2, "B")], None)]
    catalog = small_catalog(spark)
    current = claim_ops.current_documents(payloads(spark, docs))
    g = cons.golden_records(claim_ops.explode_claims(current), entities(spark, [1]), catalog)
    again = g.select("entity_id", "provider", "doc_id", F.lit(1).alias("source_rank"), "field_id", "value", "source",
                     F.lit(1).cast("int").alias("row_pos"), "category", "a_c", "parameter").filter("has_candidate")
    g2 = cons.golden_records(again.withColumn("provider", F.lit("groq")), entities(spark, [1]), catalog)
    assert sorted(tuple(r) for r in g.select(*cons.GOLDEN_COLUMNS).collect()) == sorted(
        tuple(r) for r in g2.select(*cons.GOLDEN_COLUMNS).collect()
    )
