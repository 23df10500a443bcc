"""The consolidate job with repairs: golden values from repaired documents, and a verdict per entity."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions.text import provider_label, unfence
from claimforge.operators import consolidate as cons
from claimforge.operators import repair as repair_ops
from claimforge.operators import reports
from claimforge.operators.catalog import Catalog
from claimforge.operators.claims import explode_claims
from claimforge.operators.responses import latest_replies, reconciled_rows
from claimforge.plans.context import Inputs
from claimforge.session import checkpoint_dir
from claimforge.sources import sinks

# The provider that is asked once more for fields of the golden record.
GOLDEN_REPAIR_PROVIDER = "groq"


def repair_golden(golden: DataFrame, responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Golden rows after one repair pass over the fields that still have a relaxed issue.

    Such a field takes the latest repair reply of ``GOLDEN_REPAIR_PROVIDER``; without
    one, or if that call failed, the row stays.  Adds ``passed``: none of the entity's
    final rows has an issue.
    """
    replies = latest_replies(responses, "repair", ["entity_id", "provider", "field_id"]).filter(
        (F.col("provider") == GOLDEN_REPAIR_PROVIDER) & F.col("error").isNull()
    ).select(
        "entity_id", F.col("field_id").cast("bigint").alias("field_id"),
        F.coalesce(F.nullif(unfence(F.coalesce("response_text", F.lit(""))), F.lit("")), F.lit("Not Found")).alias("_reply"),
    )
    issues = reports.golden_relaxed_issues(F.col("required"))
    marked = golden.join(replies, ["entity_id", "field_id"], "left").withColumn(
        "_asked", F.col("_reply").isNotNull() & (issues > 0)
    )
    answers = {
        "category": catalog.lookup("category"),
        "a_c": catalog.lookup("cardinality"),
        "parameter": catalog.lookup("label"),
        "value": F.col("_reply"),
        "source": provider_label(F.lit(GOLDEN_REPAIR_PROVIDER)),
        "repaired": F.lit(True),
    }
    final = marked.withColumns({name: F.when(F.col("_asked"), new).otherwise(F.col(name)) for name, new in answers.items()})
    return final.withColumn("passed", F.max(issues).over(Window.partitionBy("entity_id")) == 0).drop("_reply", "_asked")


def gated_golden(
    docs: DataFrame, responses: DataFrame, entities: DataFrame, catalog: Catalog, out_dir: str, max_rounds: int = 1,
    reconcile: bool = False,
) -> DataFrame:
    """Repair current documents, pick golden values, repair those once and write ``<out_dir>/golden`` and ``validation``.

    With ``reconcile``, an entity takes the picks of its stored reconcile reply where that covers every field.
    """
    columns = ("doc_id", "entity_id", "provider", "error", "generated_at", "source_file", "rows")
    repaired, _ = repair_ops.repair_documents(docs.select(*columns), responses, catalog, max_rounds, f"{out_dir}/repair")
    fields = repaired.select("doc_id", F.explode("repaired_ids").alias("field_id")).distinct().withColumn("_hit", F.lit(True))
    picked = cons.golden_records(explode_claims(repaired), entities, catalog).join(fields, ["doc_id", "field_id"], "left")
    picked = picked.withColumn("repaired", F.col("_hit").isNotNull())
    if reconcile:
        texts = ("category", "a_c", "parameter", "value", "source")
        model = reconciled_rows(responses, entities, catalog).select(
            "entity_id", "field_id", F.struct(*texts, F.lit(False).alias("repaired")).alias("_model")
        )
        picked = picked.join(model, ["entity_id", "field_id"], "left").withColumns({
            c: F.when(F.col("_model").isNotNull(), F.col(f"_model.{c}")).otherwise(F.col(c)) for c in (*texts, "repaired")
        })
    golden = repair_golden(picked, responses, catalog)
    golden.select(*cons.GOLDEN_COLUMNS, "repaired", "passed").write.mode("overwrite").parquet(f"{out_dir}/golden")
    written = docs.sparkSession.read.parquet(f"{out_dir}/golden")
    sinks.write_report(reports.validate_golden(written, catalog), f"{out_dir}/validation")
    return written


def consolidate_with_gate(spark: SparkSession, folder: str, max_rounds: int = 1, out_dir: str | None = None) -> DataFrame:
    """Golden rows from repaired documents; ``passed`` tells which entities are fit to publish.

    The catalog is linted first and a catalog with issues stops the job.  Publishing
    is left to the caller.  The default output is a new folder under the session's
    checkpoint folder.
    """
    inp = Inputs(spark, folder, check_catalog=True)
    out = (out_dir or f"{checkpoint_dir(spark)}/gated-{uuid.uuid4().hex}").rstrip("/")
    return gated_golden(inp.current_docs, inp.table("responses"), inp.entities, inp.catalog, out, max_rounds)
