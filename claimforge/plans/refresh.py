"""The full research run as one job: lint, collect, gate, repair, consolidate, export, sync."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators import claims as claim_ops
from claimforge.operators import consolidate as cons
from claimforge.operators import repair as repair_ops
from claimforge.operators import reports, reshape, stores
from claimforge.operators import responses as responses_ops
from claimforge.plans.context import Inputs
from claimforge.session import checkpoint_dir
from claimforge.sources.tables import SCHEMAS


def _as_payloads(collected: DataFrame) -> DataFrame:
    """Collected documents in the stored payload shape; ids are negated to stay apart from stored ones."""
    return collected.select(
        (-F.col("doc_id")).alias("doc_id"), "entity_id", "company_name", "provider", "generated_at",
        F.col("row_count").cast("int").alias("row_count"), "error", "source_file", "rows",
        F.lit(None).cast(SCHEMAS["payloads"]["validation"].dataType).alias("validation"),
    )


def run_research_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    max_rounds: int = 1,
    work_dir: str | None = None,
    now=None,
) -> DataFrame:
    """Run every stage over the folder's tables and return one report row per stage.

    Every stage's output is written once under ``work_dir`` (default: a new
    folder under the session's checkpoint folder).  Stored generate replies
    become this run's documents; together with the
    stored payload documents the latest per (entity, provider) is current.  The
    coverage gate and the golden validation are reported, not enforced: the
    caller decides on publishing (and with ``target`` both stores are published
    as one version).
    """
    inp = Inputs(spark, folder, check_catalog=True)
    catalog = inp.catalog
    root = (work_dir or f"{checkpoint_dir(spark)}/refresh-{uuid.uuid4().hex}").rstrip("/")

    def keep(df: DataFrame, name: str) -> DataFrame:
        """Write a stage's output once; later stages and the report read it back."""
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    collected = keep(_as_payloads(responses_ops.collected_documents(inp.table("responses"), catalog)), "collected")
    docs = keep(claim_ops.current_documents(inp.table("payloads").unionByName(collected)), "documents")
    gate = keep(reports.check_source_coverage(docs, inp.entities), "coverage_gate")
    repaired, summary = repair_ops.repair_documents(
        docs.select("doc_id", "entity_id", "provider", "error", "generated_at", "source_file", "rows"),
        inp.table("responses"), catalog, max_rounds, f"{root}/repair",
    )
    repairs = keep(summary, "repair_report")
    docs = keep(
        docs.drop("rows").join(repaired.select("doc_id", "rows"), "doc_id").select(*docs.columns), "repaired_documents"
    )
    golden = keep(cons.golden_records(claim_ops.explode_claims(docs), inp.entities, catalog), "golden")
    report = keep(reports.validate_golden(golden, catalog), "validation")
    wide = keep(reshape.pivot_golden_wide(golden, catalog), "wide")

    stages = [
        ("catalog_fields", spark.range(1).select(F.lit(len(catalog.fields)).cast("bigint").alias("n")), None),
        ("collected_documents", collected.agg(F.count("*").alias("n")), None),
        ("current_documents", docs.agg(F.count("*").alias("n")), None),
        ("coverage_gate", gate.agg(F.count("*").alias("n")), "zero"),
        ("documents_with_remaining_issues", repairs.filter("remaining_issues > 0").agg(F.count("*").alias("n")), "zero"),
        ("golden_rows", golden.agg(F.count("*").alias("n")), None),
        ("invalid_entities", report.filter("NOT is_valid").agg(F.count("*").alias("n")), "zero"),
        ("wide_records", wide.agg(F.count("*").alias("n")), None),
    ]
    if target is not None:
        payload_store = stores.read_published(spark, target, "payload_store") or inp.table("payload_store")
        record_store = stores.read_published(spark, target, "record_store") or inp.table("record_store")
        superseded = inp.table("payloads").unionByName(collected).join(docs, "doc_id", "left_anti")
        payload_after = stores.upsert_payload_store(payload_store, superseded.unionByName(docs), now)
        batch = stores.record_batch(golden, wide, docs, inp.entities)
        record_after = stores.upsert_record_store(record_store, batch, now)
        version = stores.publish(spark, target, {"payload_store": payload_after, "record_store": record_after})
        stages.append(("published_version", spark.range(1).select(F.lit(version).cast("bigint").alias("n")), None))
    out = None
    for name, counted, rule in stages:
        row = counted.select(
            F.lit(name).alias("stage"),
            F.col("n").cast("bigint").alias("rows"),
            (F.col("n") == 0 if rule == "zero" else F.lit(True)).alias("passed"),
        )
        out = row if out is None else out.unionByName(row)
    return out
