"""Writers of the exchanged files: payload documents, the long golden CSV, reports and wide records.

Files are written by Spark (one part file per task); records of one entity are
kept together and in field order by partitioning on the entity and sorting
within partitions, never by a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display names of the six claim columns in exchanged documents and files.
CLAIM_HEADERS = ("ID", "Category", "A/C", "Parameter", "Research Output / Data", "Source")
ROW_FIELDS = ("id", "category", "a_c", "parameter", "research_output", "source")

# Columns of golden rows behind the headers after the ID.
GOLDEN_TEXTS = ("category", "a_c", "parameter", "value", "source")

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# CSV keeps cell text exactly: all cells quoted, quotes doubled, no trimming; ``files.read_written_csv`` reads it back.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "emptyValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _display_rows(rows: str = "rows"):
    return F.transform(rows, lambda r: F.struct(*[r[f].alias(h) for f, h in zip(ROW_FIELDS, CLAIM_HEADERS)]))


def write_payload_documents(docs: DataFrame, issues: DataFrame, path: str) -> None:
    """One JSON document per (entity, provider) with rows, timestamp, row count and its issues."""
    messages = issues.groupBy("doc_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.coalesce("field_id", F.lit(-1)).alias("k"), "row_pos", "code"))),
            lambda x: F.when(x["k"] < 0, x["code"]).otherwise(F.concat(F.lit("ID "), x["k"].cast("string"), F.lit(": "), x["code"])),
        ).alias("issues")
    )
    out = docs.join(messages, "doc_id", "left").select(
        "entity_id", "company_name", "provider", "generated_at", "row_count", "error",
        _display_rows().alias("rows"),
        F.struct(
            F.lit("relaxed").alias("phase"),
            F.coalesce(F.size("issues"), F.lit(0)).alias("issue_count"),
            F.coalesce("issues", F.array().cast("array<string>")).alias("issues"),
        ).alias("validation"),
    )
    out.repartition("entity_id").write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_merged_documents(docs: DataFrame, path: str) -> None:
    """One JSON document per entity with every provider's rows, in provider order."""
    per = docs.groupBy("entity_id").agg(
        F.first("company_name").alias("company_name"),
        F.max("generated_at").alias("generated_at"),
        F.array_sort(F.collect_list(F.struct("source_rank", "provider", "rows"))).alias("_docs"),
    )
    out = per.select(
        "entity_id", "company_name", "generated_at",
        F.flatten(F.transform("_docs", lambda d: d["rows"])).alias("_rows"),
    ).select(
        "entity_id", "company_name", "generated_at", F.size("_rows").alias("row_count"), _display_rows("_rows").alias("rows")
    )
    out.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_golden_csv(golden: DataFrame, path: str) -> None:
    """The long golden CSV: company name and the six claim columns, each company's rows in field order."""
    out = golden.repartition("entity_id").sortWithinPartitions("entity_id", "field_id").select(
        F.col("company_name"),
        F.col("field_id").cast("string").alias("ID"),
        *[F.coalesce(F.col(c), F.lit("")).alias(header) for c, header in zip(GOLDEN_TEXTS, CLAIM_HEADERS[1:])],
    )
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_report(report: DataFrame, path: str) -> None:
    report.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def _filled(wide: DataFrame) -> DataFrame:
    """Wide records in the catalog's column order, with ``""`` for absent values."""
    return wide.select("company_id", *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in wide.columns if c != "company_id"])


def write_wide_csv(wide: DataFrame, path: str) -> None:
    _filled(wide).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_wide_json(wide: DataFrame, path: str) -> None:
    _filled(wide).write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_wide(wide: DataFrame, csv_path: str, json_path: str) -> None:
    """Wide records as CSV and as JSON."""
    write_wide_csv(wide, csv_path)
    write_wide_json(wide, json_path)
