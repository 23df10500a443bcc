from __future__ import annotations

from claimforge.operators import claims as claim_ops

from .builders import payloads, row, small_catalog


def issues_of(spark, docs):
    catalog = small_catalog(spark)
    current = claim_ops.current_documents(payloads(spark, docs))
    return sorted(
        (r.field_id if r.field_id is not None else -1, r.row_pos or 0, r.code)
        for r in claim_ops.relaxed_issues(current, catalog).collect()
    )


def test_relaxed_issue_codes(spark):
    rows = [
        row(1, "Acme", source=""),  # blank source: malformed, then missing
        row(2, "x"), row(2, "y"), row(2, "z"),  # two repeats
        row(3, "a;b", a_c="composite"),
        row(4, "Startup"),
        row(5, "Not Found"),  # required and missing
        row(6, "1.5"),
        row(7, "Retail"),
        row(99, "unknown field"),
        row("abc", "dropped without an issue", source=""),
        row(" 6", "repeat via padded id"),
    ]
    got = issues_of(spark, [(1, 1, "groq", 0, rows, None)])
    assert got == sorted([
        (1, 1, "malformed"), (1, 0, "missing_row"),
        (2, 3, "duplicate_row"), (2, 4, "duplicate_row"),
        (5, 7, "required_missing"),
        (99, 10, "unknown_id"),
        (6, 12, "duplicate_row"),
    ])


def test_failed_document_gets_one_issue(spark):
    got = issues_of(spark, [(1, 1, "gemini", 0, [row(1, "Not Found")], "timeout")])
    assert got == [(-1, 0, "provider_error")]


def test_strict_value_and_enum_checks(spark):
    catalog = small_catalog(spark)
    rows = [row(1, "A" * 300), row(4, "startup"), row(5, "abcd"), row(6, "1,000"), row(7, "Retail; Mining; Mining", a_c="Composite")]
    current = claim_ops.current_documents(payloads(spark, [(1, 1, "groq", 0, rows, None)]))
    accepted = claim_ops.accepted_claims(claim_ops.explode_claims(current), catalog)
    values = sorted((r.field_id, r.code) for r in claim_ops.value_issues(accepted, catalog).collect())
    assert values == sorted([
        (1, "too_long"), (4, "regex_mismatch"), (5, "regex_mismatch"), (5, "not_integer"), (7, "regex_mismatch"),
    ])  # '1,000' passes DECIMAL; the revenue pattern does not compile and is ignored
    enums = sorted((r.field_id, r.bad_value) for r in claim_ops.enum_issues(accepted).collect())
    assert enums == [(4, "startup"), (7, "Mining"), (7, "Mining")]


def test_explode_keeps_order_and_ids(spark):
    current = claim_ops.current_documents(payloads(spark, [(1, 1, " Groq", 0, [row("007", "a"), row(" 5", "b"), row("12a", "c")], None)]))
    got = [(r.provider, r.source_rank, r.row_pos, r.raw_id, r.field_id) for r in
           claim_ops.explode_claims(current).orderBy("row_pos").collect()]
    assert got == [("groq", 1, 1, "007", 7), ("groq", 1, 2, " 5", 5), ("groq", 1, 3, "12a", None)]
