"""Jobs that write their outputs: the collect job and the consolidate job."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.frames import read_if_exists
from claimforge.functions.text import source_rank
from claimforge.operators import claims as claim_ops
from claimforge.operators import reports, reshape
from claimforge.operators import responses as responses_ops
from claimforge.plans.context import Inputs
from claimforge.session import checkpoint_dir
from claimforge.sources import sinks


def collect_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Turn stored generate replies into payload documents and write them.

    Writes ``<out_dir>/documents`` (one JSON document per entity and provider,
    with its issues) and ``<out_dir>/merged`` (one per entity), then returns the
    per-request summary read back from the written documents.  The catalog is
    linted first.  No repair calls are made here.
    """
    inp = Inputs(spark, folder, check_catalog=True)
    out = out_dir.rstrip("/")
    docs_path = f"{out}/_collected"
    responses_ops.collected_documents(inp.table("responses"), inp.catalog).write.mode("overwrite").parquet(docs_path)
    docs = spark.read.parquet(docs_path)
    issues = claim_ops.relaxed_issues(docs, inp.catalog)
    sinks.write_payload_documents(docs, issues, f"{out}/documents")
    sinks.write_merged_documents(docs.withColumn("source_rank", source_rank("provider")), f"{out}/merged")
    written = spark.read.json(f"{out}/documents")
    return written.select(
        F.col("entity_id").cast("bigint").alias("entity_id"),
        "provider",
        F.col("row_count").cast("int").alias("row_count"),
        F.col("validation.issue_count").cast("int").alias("issue_count"),
        F.col("error").isNotNull().alias("failed"),
    )


@dataclass(frozen=True)
class ConsolidationResult:
    """Outcome of a consolidate job.

    ``passed`` is false while relaxed errors remain in the golden records;
    ``coverage_passed`` tells whether the written golden CSV carries exactly
    the catalog's field IDs per company and the wide export has one row per
    entity; ``method`` is the consolidation that produced the outputs.
    """

    passed: bool
    coverage_passed: bool
    method: str
    entities: int
    invalid_entities: int
    entities_with_relaxed_issues: int
    out_dir: str


def _golden_rows(inp: Inputs, method: str) -> DataFrame:
    if method == "deterministic":
        return inp.golden
    from claimforge.plans.jobs import consolidate_with_reconciler

    picked = consolidate_with_reconciler(inp.spark, inp.folder)
    names = inp.entities.select("entity_id", "company_name")
    return picked.join(names, "entity_id").withColumn("has_candidate", F.col("in_candidates"))


def consolidate_job(
    spark: SparkSession, folder: str, out_dir: str, method: str = "deterministic", retry_with_reconciler: bool = True
) -> ConsolidationResult:
    """Pick golden values, write the golden CSV, the validation report and the wide records, then gate.

    The catalog is linted first and a catalog with issues stops the job.  With
    relaxed errors remaining the job reports failure and stops there (no
    retry).  Otherwise the written outputs are checked (field IDs per company,
    one wide row per entity); when that check fails after the deterministic
    pick, the batch is run once more with the model reconciliation.
    Publishing is left to the caller.
    """
    from claimforge.sources.files import read_golden_csv

    inp = Inputs(spark, folder, check_catalog=True)
    out = f"{out_dir.rstrip('/')}/{method}"
    _golden_rows(inp, method).write.mode("overwrite").parquet(f"{out}/_golden")
    golden = spark.read.parquet(f"{out}/_golden")
    report = reports.validate_golden(golden, inp.catalog)
    sinks.write_golden_csv(golden, f"{out}/golden_csv")
    sinks.write_report(report, f"{out}/validation")
    wide = reshape.pivot_golden_wide(golden, inp.catalog)
    sinks.write_wide(wide, f"{out}/wide_csv", f"{out}/wide_json")
    counts = spark.read.json(f"{out}/validation").agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(F.col("issue_count") > 0).alias("relaxed"),
    ).collect()[0]
    passed = counts.relaxed == 0
    coverage_ok = False
    if passed:
        written = read_golden_csv(spark, f"{out}/golden_csv")
        bad_ids = 0 if reshape.id_coverage(written, inp.catalog).filter("NOT passed").isEmpty() else 1
        wide_rows = spark.read.json(f"{out}/wide_json").count()
        coverage_ok = bad_ids == 0 and wide_rows == counts.n
        if not coverage_ok and method == "deterministic" and retry_with_reconciler:
            return consolidate_job(spark, folder, out_dir, "reconciler", retry_with_reconciler=False)
    return ConsolidationResult(
        passed=passed, coverage_passed=coverage_ok, method=method, entities=counts.n,
        invalid_entities=counts.invalid, entities_with_relaxed_issues=counts.relaxed, out_dir=out,
    )


def publish_payload_store(spark: SparkSession, folder: str, target: str, now=None) -> int:
    """Upsert all payload documents into the payload store and publish it as a new version.

    Returns the batch row count (documents sent, before repeated keys are removed).
    """
    from claimforge.operators import stores

    inp = Inputs(spark, folder)
    payloads = inp.table("payloads")
    current = stores.read_published(spark, target, "payload_store")
    store = current if current is not None else inp.table("payload_store")
    stores.publish(spark, target, {"payload_store": stores.upsert_payload_store(store, payloads, now)})
    return payloads.count()


def republished_payload_store(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_run: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc),
    second_run: dt.datetime = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Publish all payload documents twice and return the store as it is read back.

    A repeated publish, as after a retried job, adds no row and changes only
    ``updated_at``.  ``batch_rows`` is the number of documents sent.  The default
    target is a new folder under the session's checkpoint folder.
    """
    from claimforge.operators import stores

    target = target or f"{checkpoint_dir(spark)}/payload-store-{uuid.uuid4().hex}"
    publish_payload_store(spark, folder, target, first_run)
    sent = publish_payload_store(spark, folder, target, second_run)
    return stores.read_published(spark, target, "payload_store").withColumn("batch_rows", F.lit(sent).cast("bigint"))


def publish_record_store(spark: SparkSession, folder: str, target: str, now=None) -> int:
    """Upsert golden wide records with lineage into the record store and publish it as a new version.

    Returns the batch row count (one record per entity).
    """
    from claimforge.operators import stores

    inp = Inputs(spark, folder)
    wide = reshape.pivot_golden_wide(inp.golden, inp.catalog)
    batch_path = f"{target.rstrip('/')}/_batches/record_store"
    stores.record_batch(inp.golden, wide, inp.current_docs, inp.entities).write.mode("overwrite").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    current = stores.read_published(spark, target, "record_store")
    store = current if current is not None else inp.table("record_store")
    stores.publish(spark, target, {"record_store": stores.upsert_record_store(store, batch, now)})
    return batch.count()


def enrich_job(spark: SparkSession, folder: str, reply_dir: str, client_factory=None, partitions: int = 64) -> DataFrame:
    """Send unanswered requests and store every reply before anything uses it.

    Replies already stored (in the folder's ``responses`` or in ``reply_dir``
    from an earlier, interrupted run) are replayed, so a restart never repeats
    an answered call.  New replies are appended to ``reply_dir``.
    """
    from claimforge.operators import enrich as enrich_ops
    from claimforge.plans.jobs import build_requests

    responses = Inputs(spark, folder).table("responses")
    earlier = read_if_exists(spark, reply_dir)
    if earlier is not None:
        earlier = earlier.select(
            F.lit(None).cast("bigint").alias("response_id"), "request_key", "entity_id",
            F.lit(None).cast("string").alias("company_name"), "provider", "kind",
            F.col("field_id").cast("int").alias("field_id"), F.lit(1).alias("attempt"),
            F.lit(None).cast("string").alias("model"), F.col("stored_at").alias("requested_at"),
            F.col("stored_at").alias("received_at"), "response_text", "error",
        )
        responses = responses.unionByName(earlier)
    replies = enrich_ops.enrich(build_requests(spark, folder), responses, client_factory, partitions)
    fresh = replies.filter(~F.col("replayed")).withColumn("stored_at", F.current_timestamp())
    fresh.write.mode("append").parquet(reply_dir)
    stored = spark.read.parquet(reply_dir).select(*[f.name for f in fresh.schema.fields])
    replayed = enrich_ops.enrich(build_requests(spark, folder), responses, None, partitions).filter("replayed")
    return replayed.withColumn("stored_at", F.lit(None).cast("timestamp")).unionByName(stored)
