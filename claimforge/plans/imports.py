"""Jobs that bring files made elsewhere into the shape of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.text import strip
from claimforge.operators.catalog import Catalog
from claimforge.sources import files, sinks


def payload_claims(payloads: DataFrame) -> DataFrame:
    """One row per element of every document's ``rows``, with its place and texts unchanged."""
    return payloads.select("*", F.posexplode("rows").alias("_pos", "_row")).select(
        "doc_id",
        (F.col("_pos") + 1).alias("row_pos"),
        "entity_id",
        strip("company_name").alias("company_name"),
        strip("provider").alias("provider"),
        "generated_at",
        "row_count",
        F.col("_row.id").alias("raw_id"),
        "_row.category", "_row.a_c", "_row.parameter",
        F.col("_row.research_output").alias("value"),
        "_row.source",
    )


def import_payload_folder(spark: SparkSession, documents: str, entity_file: str) -> DataFrame:
    """Claims of all JSON documents in a folder, each linked to the one listed entity with its name."""
    return payload_claims(files.read_payload_files(spark, documents, files.read_entities_file(spark, entity_file)))


def unlinked_documents(spark: SparkSession, documents: str, entity_file: str) -> DataFrame:
    """Documents whose company name belongs to no listed entity, or to several."""
    payloads = files.read_payload_files(spark, documents, files.read_entities_file(spark, entity_file))
    return payloads.filter("entity_id IS NULL").select("doc_id", "company_name", "provider", "source_file")


def import_wide_records(spark: SparkSession, path: str, catalog: Catalog, out_dir: str, start_id: int = 1) -> DataFrame:
    """Import wide CSV files, write them as ``<out_dir>/wide_csv`` and ``wide_json``, and return the written records."""
    out = out_dir.rstrip("/")
    sinks.write_wide_csv(files.import_wide_csv(spark, path, catalog.export_names, start_id), f"{out}/wide_csv")
    records = files.read_written_csv(spark, f"{out}/wide_csv", ["company_id", *catalog.export_names])
    records = records.withColumn("company_id", F.col("company_id").cast("bigint"))
    sinks.write_wide_json(records, f"{out}/wide_json")
    return records
