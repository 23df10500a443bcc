"""Keyed stores: payload documents by (company, provider), wide records by company_id.

An upsert is a full outer join of the store with the de-duplicated batch on the
key.  Matched rows keep their ``id`` and ``created_at``; new keys get fresh ids
above the store's largest.  The result is written as a new *version* of the
store folder, and a version is published by appending one row to the store's
version log, so readers never see a half-written store and two stores can be
published together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.frames import attach_scalar, read_if_exists
from claimforge.functions.text import strip
from claimforge.operators.catalog import Catalog

PAYLOAD_STORE_COLUMNS = [
    "id", "company_name", "provider", "generated_at", "row_count", "source_file", "payload", "validation",
    "created_at", "updated_at",
]
RECORD_STORE_COLUMNS = [
    "company_id", "source_company_name", "generated_at", "ready_record", "raw_payload", "created_at", "updated_at",
]

# JSON text options: keep null fields and microsecond timestamps so documents round-trip.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _now(now: dt.datetime | None) -> Column:
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def payload_batch(payloads: DataFrame) -> DataFrame:
    """Store-shaped rows of payload documents, before repeated keys are removed."""
    document = F.struct("company_name", "provider", "generated_at", "row_count", "error", "rows", "validation")
    return payloads.select(
        strip("company_name").alias("company_name"),
        strip("provider").alias("provider"),
        "generated_at",
        F.coalesce("row_count", F.lit(0)).cast("int").alias("row_count"),
        "source_file",
        F.to_json(document, JSON_OPTIONS).alias("payload"),
        F.when(F.col("validation").isNotNull(), F.to_json("validation", JSON_OPTIONS)).alias("validation"),
        "doc_id",
    )


def latest_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the last row per key by ``order``, as a partial aggregate (one row per key per map task)."""
    payload_cols = [c for c in batch.columns if c not in keys]
    best = batch.groupBy(*keys).agg(
        F.max_by(F.struct(*payload_cols), F.struct(*order)).alias("_b")
    )
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in payload_cols])


def upsert(
    store: DataFrame,
    batch: DataFrame,
    keys: list[str],
    id_column: str | None,
    columns: list[str],
    now: dt.datetime | None = None,
    all_ids: DataFrame | None = None,
) -> DataFrame:
    """Store after applying a batch with unique keys.

    Unmatched store rows are unchanged; matched rows keep ``id_column`` and
    ``created_at`` and take the batch's other columns with ``updated_at = now``;
    new keys get ``created_at = updated_at = now`` and, when ``id_column`` is
    given, fresh ids above the store's largest (above that of ``all_ids``, if
    ``store`` is only a part of it).
    """
    ts = _now(now)
    data_cols = [c for c in columns if c not in keys and c not in (id_column, "created_at", "updated_at")]
    s = store.select(
        *[F.col(c).alias(f"s_{c}") if c not in keys else F.col(c) for c in store.columns],
        F.lit(True).alias("_stored"),
    )
    b = batch.select(*keys, *[F.col(c).alias(f"b_{c}") for c in data_cols], F.lit(True).alias("_in_batch"))
    j = s.join(b, keys, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_store = F.coalesce(F.col("_stored"), F.lit(False))
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c == id_column:
            out.append(F.col(f"s_{c}").alias(c))
        elif c == "created_at":
            out.append(F.when(in_store, F.col("s_created_at")).otherwise(ts).alias(c))
        elif c == "updated_at":
            out.append(F.when(in_batch, ts).otherwise(F.col("s_updated_at")).alias(c))
        elif c in data_cols:
            stored = F.col(f"s_{c}") if c in store.columns else F.lit(None)
            out.append(F.when(in_batch, F.col(f"b_{c}")).otherwise(stored).alias(c))
    result = j.select(*out, in_store.alias("_in_store"))
    if id_column is None:
        return result.drop("_in_store")
    top = (store if all_ids is None else all_ids).agg(F.coalesce(F.max(id_column), F.lit(0)).alias("_top"))
    fresh = F.col("_top") + 1 + F.monotonically_increasing_id()
    with_ids = attach_scalar(result, top).withColumn(
        id_column, F.when(F.col("_in_store"), F.col(id_column)).otherwise(fresh)
    )
    return with_ids.select(*columns)


def upsert_payload_store(store: DataFrame, payloads: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    batch = latest_per_key(payload_batch(payloads), ["company_name", "provider"], ["generated_at", "doc_id"])
    return upsert(store, batch.drop("doc_id"), ["company_name", "provider"], "id", PAYLOAD_STORE_COLUMNS, now)


def ready_record(columns: list[str]) -> Column:
    """The JSON object that a store keeps of a wide record."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), JSON_OPTIONS).alias("ready_record")


def record_batch(golden: DataFrame, wide: DataFrame, current_docs: DataFrame, entities: DataFrame) -> DataFrame:
    """Wide records with lineage, keyed by ``company_id`` (the entity id, never the name)."""
    ready = wide.select("company_id", ready_record(wide.columns))
    rows = golden.groupBy("entity_id").agg(
        F.array_sort(
            F.collect_list(F.struct("field_id", "category", "a_c", "parameter", "value", "source"))
        ).alias("rows")
    )
    last_doc = current_docs.groupBy("entity_id").agg(F.max("generated_at").alias("generated_at"))
    lineage = (
        entities.select("entity_id", strip("company_name").alias("source_company_name"))
        .join(rows, "entity_id", "left")
        .join(last_doc, "entity_id", "left")
        .select(
            F.col("entity_id").alias("company_id"),
            "source_company_name",
            "generated_at",
            F.to_json(
                F.struct(
                    F.col("source_company_name").alias("company_name"),
                    F.coalesce(
                        F.transform("rows", lambda r: r.dropFields("field_id").withField("id", r["field_id"].cast("string"))),
                        F.array(),
                    ).alias("rows"),
                ),
                JSON_OPTIONS,
            ).alias("raw_payload"),
        )
    )
    return lineage.join(ready, "company_id")


def migrated_batch(records: DataFrame) -> DataFrame:
    """Store-shaped rows of wide records from elsewhere, of which neither the time of research nor the claims are known."""
    return records.select(
        "company_id",
        F.col("company_name").alias("source_company_name"),
        F.lit(None).cast("timestamp").alias("generated_at"),
        ready_record([c for c in records.columns if c != "company_name"]),
        F.lit(None).cast("string").alias("raw_payload"),
    )


def upsert_record_store(store: DataFrame, batch: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    stored = store if "raw_payload" in store.columns else store.withColumn("raw_payload", F.lit(None).cast("string"))
    return upsert(stored, batch, ["company_id"], None, RECORD_STORE_COLUMNS, now)


def diff_records(wide: DataFrame, store: DataFrame, catalog: Catalog) -> DataFrame:
    """Cells whose stored text (from ``ready_record``) differs from the new wide record."""
    stored = store.select(
        F.col("company_id"), F.from_json("ready_record", "map<string,string>").alias("stored")
    )
    j = wide.join(stored, "company_id")
    from claimforge.operators.catalog import _sql_string

    cells = ", ".join(
        f"named_struct('column_name', {_sql_string(n)}, 'stored_value', element_at(`stored`, {_sql_string(n)}), "
        f"'new_value', `{n}`)"
        for n in catalog.export_names
    )
    return (
        j.selectExpr("company_id", f"explode(array({cells})) AS c")
        .select("company_id", "c.column_name", "c.stored_value", "c.new_value")
        .filter(~F.col("stored_value").eqNullSafe(F.col("new_value")))
    )


# -- versioned publication ------------------------------------------------------------------------


def _versions_path(target: str) -> str:
    return f"{target.rstrip('/')}/_versions"


def version_path(target: str, version: int, name: str) -> str:
    return f"{target.rstrip('/')}/v{version}/{name}"


def latest_version(spark: SparkSession, target: str, table: str | None = None) -> int | None:
    """The last published version of a target folder (that holds ``table``), or None."""
    log = read_if_exists(spark, _versions_path(target))
    if log is None:
        return None
    if table is not None:
        log = log.filter(F.array_contains(F.split("tables", ","), table))
    return log.agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """The newest published state of one table; a version need not hold every table."""
    version = latest_version(spark, target, table)
    if version is None:
        return None
    return spark.read.parquet(version_path(target, version, table))


def publish(spark: SparkSession, target: str, tables: dict[str, DataFrame]) -> int:
    """Write all tables as Parquet under a new version folder and publish them together."""
    return publish_files(spark, target, {name: df.write.mode("overwrite").parquet for name, df in tables.items()})


def publish_files(spark: SparkSession, target: str, writers: dict[str, Callable[[str], None]]) -> int:
    """Call every writer with its path in a new version folder, then publish them with one log append.

    Readers use only versions listed in the log, so either every output of the
    version is visible or none is.
    """
    version = (latest_version(spark, target) or 0) + 1
    for name, write in writers.items():
        write(version_path(target, version, name))
    entry = spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"),
        F.current_timestamp().alias("published_at"),
        F.lit(",".join(sorted(writers))).alias("tables"),
    )
    entry.coalesce(1).write.mode("append").parquet(_versions_path(target))
    return version
