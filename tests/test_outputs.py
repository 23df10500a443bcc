from __future__ import annotations

import tempfile

from claimforge.plans import jobs, outputs


def test_consolidate_job_writes_csv_that_reads_back(spark, small_dir):
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    result = outputs.consolidate_job(spark, small_dir, out, retry_with_reconciler=False)
    golden = jobs.consolidate_payloads(spark, small_dir)
    assert result.entities == spark.read.parquet(f"{small_dir}/entities.parquet").count()
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{result.out_dir}/golden_csv")
    assert back.columns == ["company_name", "ID", "Category", "A/C", "Parameter", "Research Output / Data", "Source"]
    got = sorted((r["ID"], r["Research Output / Data"] or "") for r in back.collect())
    want = sorted((str(r.field_id), r.value or "") for r in golden.collect())
    assert got == want
    wide = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{result.out_dir}/wide_csv")
    assert wide.count() == result.entities


def test_collect_job_summary_matches_query(spark, small_dir):
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    got = sorted(tuple(r) for r in outputs.collect_job(spark, small_dir, out).collect())
    want = sorted(tuple(r) for r in jobs.collect_company_payloads(spark, small_dir).collect())
    assert got == want


def test_publishing_twice_changes_only_update_times(spark, tiny_dir):
    import datetime as dt

    from claimforge.operators import stores

    target = tempfile.mkdtemp(prefix="claimforge-test-")
    sent = outputs.publish_payload_store(spark, tiny_dir, target, now=dt.datetime(2026, 5, 1))
    assert sent == spark.read.parquet(f"{tiny_dir}/payloads.parquet").count()
    first = stores.read_published(spark, target, "payload_store")
    first_rows = sorted((r.id, r.company_name, r.provider, r.payload, r.created_at) for r in first.collect())
    outputs.publish_payload_store(spark, tiny_dir, target, now=dt.datetime(2026, 6, 1))
    second = stores.read_published(spark, target, "payload_store")
    assert sorted((r.id, r.company_name, r.provider, r.payload, r.created_at) for r in second.collect()) == first_rows
    assert stores.latest_version(spark, target) == 2


def test_enrich_job_stores_replies_and_replays_them(spark, tiny_dir):
    calls = []

    def factory():
        def client(provider, prompt, temperature):
            calls.append(provider)
            return "| ID | Research Output / Data |\n|---|---|\n| 1 | made-up answer |"
        return client

    reply_dir = tempfile.mkdtemp(prefix="claimforge-test-") + "/replies"
    first = outputs.enrich_job(spark, tiny_dir, reply_dir, factory, partitions=2)
    sent = first.filter("NOT replayed").count()
    assert sent > 0 and first.filter("error IS NOT NULL").count() == 0
    again = outputs.enrich_job(spark, tiny_dir, reply_dir, None, partitions=2)
    assert again.filter("error IS NOT NULL").count() == 0  # everything answered before is replayed


def test_consolidate_job_gate(spark, small_dir):
    out = tempfile.mkdtemp(prefix="claimforge-test-")
    result = outputs.consolidate_job(spark, small_dir, out, method="reconciler")
    assert result.method == "reconciler" and result.entities > 0
    assert result.passed == (result.entities_with_relaxed_issues == 0)
