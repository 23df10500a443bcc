"""Survivorship: one golden value per entity and catalog field.

Each candidate claim gets a score (element count, stripped length, has a
source); missing tokens score (-1, -1, -1).  The highest score wins and ties go
to the earliest claim in claim order (source rank, provider, row position).
Entities without a candidate for a field get a ``Not Found`` placeholder.

The pick is ``row_number() = 1`` over (entity, field), which Spark plans as a
partial top-1 before the shuffle.  The placeholder grid is generated from the
entity table with ``explode`` over the literal catalog, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.text import is_missing, normalize_provider, semicolon_parts, strip
from claimforge.operators.catalog import Catalog
from claimforge.operators.claims import explode_claims

GOLDEN_COLUMNS = ["entity_id", "field_id", "category", "a_c", "parameter", "value", "source"]


def score_columns(value: Column, source: Column, cardinality: Column) -> list[Column]:
    """The three score components, each -1 for a missing value."""
    missing = is_missing(value)
    count = F.when(cardinality == "Atomic", F.lit(1)).otherwise(F.size(semicolon_parts(value)))
    has_source = F.when(strip(F.coalesce(source, F.lit(""))) != "", F.lit(1)).otherwise(F.lit(0))
    return [
        F.when(missing, F.lit(-1)).otherwise(count).alias("score_count"),
        F.when(missing, F.lit(-1)).otherwise(F.length(strip(value))).alias("score_length"),
        F.when(missing, F.lit(-1)).otherwise(has_source).alias("score_source"),
    ]


def pick_winners(claims: DataFrame, catalog: Catalog) -> DataFrame:
    """Best claim per (entity_id, field_id) among claims of catalog fields."""
    fid = F.col("field_id")
    scored = claims.filter(catalog.known(fid)).select(
        "*", *score_columns(F.col("value"), F.col("source"), catalog.lookup("cardinality"))
    )
    w = Window.partitionBy("entity_id", "field_id").orderBy(
        F.desc("score_count"), F.desc("score_length"), F.desc("score_source"),
        "source_rank", "provider", "row_pos",
    )
    return scored.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def field_grid(entities: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per entity and catalog field, with the catalog's metadata."""
    keep = [c for c in ("company_name",) if c in entities.columns]
    return entities.select("entity_id", *keep, F.explode(catalog.grid()).alias("f")).select(
        "entity_id",
        *keep,
        F.col("f.field_id").alias("field_id"),
        F.col("f.category").alias("cat_category"),
        F.col("f.cardinality").alias("cat_cardinality"),
        F.col("f.label").alias("cat_label"),
        F.col("f.required").alias("required"),
    )


def golden_records(claims: DataFrame, entities: DataFrame, catalog: Catalog) -> DataFrame:
    """Golden rows for every entity and field.

    Extra columns beyond GOLDEN_COLUMNS: ``has_candidate`` (false for
    placeholders), the winner's ``provider``, ``doc_id`` and ``row_pos``, and the
    field's ``required`` flag and catalog ``cardinality``, and the entity's
    ``company_name``.
    """
    winners = pick_winners(claims, catalog).select(
        "entity_id", "field_id", "category", "a_c", "parameter", "value", "source",
        "provider", "doc_id", "row_pos",
    )
    grid = field_grid(entities.select("entity_id", "company_name"), catalog)
    joined = grid.join(winners, ["entity_id", "field_id"], "left")
    found = F.col("doc_id").isNotNull()
    return joined.select(
        "entity_id",
        "field_id",
        F.when(found, F.col("category")).otherwise(F.col("cat_category")).alias("category"),
        F.when(found, F.col("a_c")).otherwise(F.col("cat_cardinality")).alias("a_c"),
        F.when(found, F.col("parameter")).otherwise(F.col("cat_label")).alias("parameter"),
        F.when(found, F.col("value")).otherwise(F.lit("Not Found")).alias("value"),
        F.when(found, F.col("source")).otherwise(F.lit("")).alias("source"),
        found.alias("has_candidate"),
        "provider",
        "doc_id",
        "row_pos",
        "required",
        F.col("cat_cardinality").alias("cardinality"),
        "company_name",
    )


def golden_history(payloads: DataFrame, entities: DataFrame, catalog: Catalog) -> DataFrame:
    """Every value a golden field has had, with the time it held from and to.

    The record of an entity is picked anew for each time at which one of its
    documents arrived, from the documents that were current then.  Such a snapshot
    takes one document per provider, so the claims are repeated at most once per
    provider.  Snapshots are keyed by entity and time, which spreads an entity with
    many documents over many tasks.
    """
    docs = payloads.dropDuplicates(["doc_id"]).withColumn("provider", normalize_provider("provider"))
    arrivals = docs.groupBy("entity_id", "provider", "generated_at").agg(F.max("doc_id").alias("_doc"))
    times = arrivals.select("entity_id", "generated_at").distinct()
    so_far = Window.partitionBy("entity_id", "provider").orderBy("generated_at")
    current = (
        times.join(arrivals.select("entity_id", "provider").distinct(), "entity_id")
        .join(arrivals, ["entity_id", "provider", "generated_at"], "left")
        .select("entity_id", F.col("generated_at").alias("_at"), F.last("_doc", ignorenulls=True).over(so_far).alias("doc_id"))
        .filter("doc_id IS NOT NULL")
    )
    snapshot = F.struct("entity_id", F.col("_at").alias("valid_from"))
    snapshot_docs = docs.drop("entity_id").join(current, "doc_id").withColumn("entity_id", snapshot).drop("_at")
    snapshots = times.withColumnRenamed("generated_at", "_at").join(
        entities.select("entity_id", "company_name"), "entity_id"
    ).select(snapshot.alias("entity_id"), "company_name")
    states = golden_records(explode_claims(snapshot_docs), snapshots, catalog).select(
        "entity_id.entity_id", "field_id", "entity_id.valid_from", "value", "source"
    )
    by_time = Window.partitionBy("entity_id", "field_id").orderBy("valid_from")
    state = F.struct("value", "source")
    changes = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_time))).filter("NOT _same")
    return changes.select(
        "entity_id", "field_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "value", "source"
    )
