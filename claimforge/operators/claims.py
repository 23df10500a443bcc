"""Payload documents to claims, and the relaxed and strict claim checks.

A payload document is one provider's answer table for one entity.  Only the
*current* document of each (entity, provider) counts: the latest
``generated_at``, ties going to the larger ``doc_id``.

All per-row checks are narrow: duplicates are found inside each document's
``rows`` array with higher-order functions before it is exploded, the catalog is
joined as a broadcast local relation, and missing fields come from an
``array_except`` against the literal catalog IDs.  Nothing here shuffles claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.text import (
    ascii_int,
    is_blank,
    is_missing,
    normalize_provider,
    source_rank,
    strip,
)
from claimforge.operators.catalog import Catalog

CLAIM_COLUMNS = [
    "entity_id", "provider", "source_rank", "doc_id", "row_pos", "raw_id", "field_id",
    "category", "a_c", "parameter", "value", "source", "generated_at",
]

ISSUE_COLUMNS = ["entity_id", "provider", "doc_id", "field_id", "row_pos", "code"]


def current_documents(payloads: DataFrame) -> DataFrame:
    """Keep each (entity, provider)'s latest document; provider is stripped and lower case.

    ``row_number() = 1`` plans a partial top-1 before the exchange, so a hot
    entity with many re-runs ships one document per map task, not all of them.
    """
    docs = payloads.withColumn("provider", normalize_provider("provider"))
    w = Window.partitionBy("entity_id", "provider").orderBy(F.desc("generated_at"), F.desc("doc_id"))
    return docs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def superseded_documents(payloads: DataFrame) -> DataFrame:
    """Documents replaced by a newer run of the same entity and provider.

    The latest (generated_at, doc_id) per pair is found with a partial
    aggregate on narrow key columns, then joined back on the pair.
    """
    docs = payloads.select(
        "doc_id", "entity_id", normalize_provider("provider").alias("provider"), "generated_at"
    )
    latest = docs.groupBy("entity_id", "provider").agg(
        F.max(F.struct("generated_at", "doc_id")).alias("cur")
    )
    return (
        docs.join(latest, ["entity_id", "provider"])
        .filter(F.col("doc_id") != F.col("cur.doc_id"))
        .select(
            "doc_id",
            "entity_id",
            "provider",
            "generated_at",
            F.col("cur.doc_id").alias("superseded_by"),
            (F.col("doc_id") > F.col("cur.doc_id")).alias("late"),
            F.floor(
                (F.unix_micros(F.col("cur.generated_at")) - F.unix_micros(F.col("generated_at"))) / 1_000_000
            ).cast("bigint").alias("age_seconds"),
        )
    )


def _well_formed(r: Column) -> Column:
    """Shape rules of one claim row (its ID is checked separately)."""
    return (
        r["category"].isNotNull()
        & F.coalesce(F.lower(strip(r["a_c"])).isin("atomic", "composite"), F.lit(False))
        & ~is_blank(r["parameter"])
        & ~is_blank(r["research_output"])
        & ~is_blank(r["source"])
    )


def annotate_rows(docs: DataFrame) -> DataFrame:
    """Add ``_wf_ids``: per element of ``rows``, its numeric ID when the row is well formed, else null.

    Computed once per document; after the explode, the position of a claim's ID
    in this array tells whether it is the first well-formed row of that field,
    so "first accepted, later ones duplicate" needs no shuffle.
    """
    wf_ids = F.transform(
        "rows", lambda r: F.when(_well_formed(r) & ascii_int(r["id"]).isNotNull(), ascii_int(r["id"]))
    )
    return docs.withColumn("_wf_ids", F.coalesce(wf_ids, F.array().cast("array<bigint>")))


def explode_claims(docs: DataFrame, annotated: DataFrame | None = None) -> DataFrame:
    """Long claims of the given (current) documents, one row per element of ``rows``.

    Keeps the library's extra columns: ``source_file``, ``error``,
    ``well_formed`` and ``first_pos`` (position of the first well-formed row
    with the same numeric ID in the document).
    """
    annotated = annotated if annotated is not None else annotate_rows(docs)
    exploded = annotated.select(
        "entity_id", "provider", "doc_id", "generated_at", "source_file", "error", "_wf_ids",
        F.posexplode("rows").alias("pos", "r"),
    )
    r = F.col("r")
    field_id = ascii_int(r["id"])
    well_formed = _well_formed(r)
    return exploded.select(
        "entity_id",
        "provider",
        source_rank("provider").alias("source_rank"),
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("row_pos"),
        r["id"].alias("raw_id"),
        field_id.alias("field_id"),
        r["category"].alias("category"),
        r["a_c"].alias("a_c"),
        r["parameter"].alias("parameter"),
        r["research_output"].alias("value"),
        r["source"].alias("source"),
        "generated_at",
        "source_file",
        "error",
        well_formed.alias("well_formed"),
        F.when(well_formed & field_id.isNotNull(), F.array_position("_wf_ids", field_id).cast("int")).alias(
            "first_pos"
        ),
    )


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Current documents' claims in the published column order."""
    return explode_claims(current_documents(payloads)).select(*CLAIM_COLUMNS)


def accepted_claims(claims: DataFrame, catalog: Catalog) -> DataFrame:
    """First well-formed row per catalog field in each document without error, with the catalog's columns."""
    fid = F.col("field_id")
    return claims.filter(
        F.col("error").isNull()
        & F.col("well_formed")
        & (F.col("first_pos") == F.col("row_pos"))
        & catalog.known(fid)
    ).select(
        "*",
        *[catalog.lookup(a).alias(a) for a in ("cardinality", "required", "data_type", "min_size", "max_size")],
        catalog.lookup("enum_values").alias("enum_values"),
    )


def relaxed_issues(docs: DataFrame, catalog: Catalog) -> DataFrame:
    """Relaxed-mode issues of the given documents (already reduced to current ones).

    One narrow pass: per document, the catalog fields without an accepted row
    are found with ``array_except`` before the rows are exploded; each output
    row then carries its own issue, and the first row of a document also
    carries the document-level ones (missing rows, provider error).
    """
    annotated = annotate_rows(docs)
    accepted_ids = F.filter(F.array_distinct(F.col("_wf_ids")), lambda x: catalog.known(x))
    per_doc = annotated.select(
        "entity_id", "provider", "doc_id", "error", "_wf_ids", "rows",
        F.when(F.col("error").isNull(), F.array_except(catalog.ids_literal(), accepted_ids))
        .otherwise(F.array().cast("array<bigint>")).alias("_missing"),
    )
    exploded = per_doc.select(
        "entity_id", "provider", "doc_id", "error", "_wf_ids", "_missing",
        F.posexplode_outer("rows").alias("pos", "r"),
    )
    r = F.col("r")
    fid = ascii_int(r["id"])
    row_pos = (F.col("pos") + 1).cast("int")
    first_pos = F.array_position("_wf_ids", fid)
    well_formed = _well_formed(r)
    row_code = (
        F.when(F.col("error").isNotNull() | r.isNull() | fid.isNull(), F.lit(None))
        .when(~well_formed, F.lit("malformed"))
        .when(~catalog.known(fid), F.lit("unknown_id"))
        .when(first_pos < row_pos, F.lit("duplicate_row"))
        .when(F.coalesce(catalog.lookup("required", "_fid"), F.lit(False)) & is_missing(r["research_output"]),
              F.lit("required_missing"))
    )
    first_row = F.coalesce(F.col("pos"), F.lit(0)) == 0
    issue = "struct<field_id:bigint,row_pos:int,code:string>"
    doc_level = F.when(
        first_row,
        F.concat(
            F.when(
                F.col("error").isNotNull(),
                F.array(F.struct(F.lit(None).cast("bigint").alias("field_id"), F.lit(None).cast("int").alias("row_pos"),
                                 F.lit("provider_error").alias("code"))),
            ).otherwise(F.array().cast(f"array<{issue}>")),
            F.transform("_missing", lambda m: F.struct(m.alias("field_id"), F.lit(None).cast("int").alias("row_pos"),
                                                      F.lit("missing_row").alias("code"))),
        ),
    ).otherwise(F.array().cast(f"array<{issue}>"))
    own = F.when(row_code.isNotNull(), F.array(F.struct(F.col("_fid").alias("field_id"), row_pos.alias("row_pos"),
                                                        row_code.alias("code")))).otherwise(F.array().cast(f"array<{issue}>"))
    return exploded.withColumn("_fid", fid).select(
        "entity_id", "provider", "doc_id", F.explode(F.concat(doc_level, own)).alias("i")
    ).select("entity_id", "provider", "doc_id", "i.field_id", "i.row_pos", "i.code")


def _value_codes(catalog: Catalog) -> Column:
    """Strict check codes of one accepted claim: lengths, start-anchored pattern, INTEGER and DECIMAL."""
    s = strip("value")
    dtype = F.upper(F.coalesce(F.col("data_type"), F.lit("")))
    pattern_ok = catalog.pattern_match(F.col("field_id"), s)
    checks = F.array(
        F.when(F.col("min_size").isNotNull() & (F.length(s) < F.col("min_size")), F.lit("too_short")),
        F.when(F.col("max_size").isNotNull() & (F.length(s) > F.col("max_size")), F.lit("too_long")),
        F.when((s != "") & (pattern_ok == F.lit(False)), F.lit("regex_mismatch")),
        F.when(dtype.contains("INTEGER") & ~s.rlike(r"(?U)^-?\d+\z"), F.lit("not_integer")),
        F.when(
            dtype.contains("DECIMAL") & ~F.regexp_replace(s, ",", "").rlike(r"(?U)^-?\d+(\.\d+)?\z"),
            F.lit("not_decimal"),
        ),
    )
    return F.filter(checks, lambda x: x.isNotNull())


def _enum_bad_parts() -> Column:
    """Stripped parts of an accepted enum-field value that are not allowed alternatives (repeats kept)."""
    s = strip("value")
    parts = F.when(
        F.col("cardinality") == "Atomic", F.array(s)
    ).otherwise(F.filter(F.transform(F.split(F.col("value"), ";"), lambda x: strip(x)), lambda x: x != ""))
    bad = F.filter(parts, lambda x: ~F.array_contains(F.col("enum_values"), x))
    return F.when(F.col("enum_values").isNotNull() & ~is_missing("value"), bad).otherwise(F.array().cast("array<string>"))


def value_issues(accepted: DataFrame, catalog: Catalog) -> DataFrame:
    """Strict checks of accepted claims: lengths, start-anchored pattern, INTEGER and DECIMAL."""
    return accepted.select(
        "entity_id", "provider", "doc_id", "field_id", "row_pos", F.explode(_value_codes(catalog)).alias("code"),
    )


def enum_issues(accepted: DataFrame) -> DataFrame:
    """Strict enum check; composite values are checked part by part, repeats kept."""
    return accepted.select(
        "entity_id", "provider", "doc_id", "field_id", "row_pos", F.explode(_enum_bad_parts()).alias("bad_value")
    )


def strict_issues(accepted: DataFrame, catalog: Catalog) -> DataFrame:
    """Value and enum issues in one pass; enum failures carry the code ``not_in_enum``."""
    codes = F.concat(_value_codes(catalog), F.transform(_enum_bad_parts(), lambda x: F.lit("not_in_enum")))
    return accepted.select("entity_id", "provider", "doc_id", "field_id", "row_pos", F.explode(codes).alias("code"))
