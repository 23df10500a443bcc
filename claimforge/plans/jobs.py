"""Jobs over a folder of stored tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
stored tables of ``folder`` (``<folder>/<table>.parquet``), builds one lazy plan
and returns it; the caller decides whether to collect, count or write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators import audits, companies, confidence
from claimforge.operators import catalog as cat_ops
from claimforge.operators import enrich as enrich_ops
from claimforge.operators import claims as claim_ops
from claimforge.operators import consolidate as cons
from claimforge.operators import repair as repair_ops
from claimforge.operators import reports, reshape, stores
from claimforge.operators import responses as responses_ops
from claimforge.functions.frames import attach_scalar
from claimforge.functions.text import ascii_int, strip
from claimforge.plans.context import Inputs
from claimforge.session import checkpoint_dir
from claimforge.sources.tables import read_table, stored_columns
from claimforge.streaming import jobs as streaming_jobs

# -- catalog --------------------------------------------------------------------------------------


def parse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw field catalog normalised into one typed row per field."""
    parsed = cat_ops.parse_catalog(read_table(spark, folder, "field_catalog"))
    return parsed.select(*cat_ops.PARSED_COLUMNS)


def lint_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog problems; any row means a run must stop before reading claims."""
    return cat_ops.lint_catalog(cat_ops.parse_catalog(read_table(spark, folder, "field_catalog")))


# -- claims and checks ----------------------------------------------------------------------------


def explode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Current payload documents as long claims with explicit source and row order."""
    return claim_ops.explode_payloads(read_table(spark, folder, "payloads"))


def relaxed_claim_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Relaxed-mode issues of every current payload document."""
    inp = Inputs(spark, folder)
    return inp.relaxed.select(*claim_ops.ISSUE_COLUMNS)


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    """Strict length, pattern and numeric-type checks of accepted claims."""
    inp = Inputs(spark, folder)
    return claim_ops.value_issues(inp.accepted, inp.catalog)


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Strict enum checks of accepted claims, part by part for list fields."""
    inp = Inputs(spark, folder)
    return claim_ops.enum_issues(inp.accepted)


def superseded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Documents replaced by a newer run of the same entity and provider."""
    return claim_ops.superseded_documents(read_table(spark, folder, "payloads"))


# -- consolidation --------------------------------------------------------------------------------


def consolidate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Golden value per entity and catalog field, with placeholders for fields nobody claimed.

    The catalog is linted first; a catalog with issues raises ``CatalogError``.
    """
    inp = Inputs(spark, folder, check_catalog=True)
    return inp.golden.select(*cons.GOLDEN_COLUMNS)


def validate_golden(spark: SparkSession, folder: str) -> DataFrame:
    """Strict per-entity validation report of the golden records."""
    inp = Inputs(spark, folder)
    return reports.validate_golden(inp.golden, inp.catalog)


def summarize_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Relaxed issues rolled up per document, entity and run."""
    inp = Inputs(spark, folder)
    return reports.summarize_issues(inp.current_docs, inp.relaxed, inp.entities)


def source_win_share(spark: SparkSession, folder: str) -> DataFrame:
    """How many golden values each source wins."""
    return reports.source_win_share(Inputs(spark, folder).golden)


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-provider quality scorecard over current documents."""
    inp = Inputs(spark, folder)
    return reports.provider_scorecard(inp.current_docs, inp.claims, inp.relaxed, inp.golden)


def field_issue_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and issue codes that fail most, across relaxed and strict checks."""
    inp = Inputs(spark, folder)
    strict = claim_ops.strict_issues(inp.accepted, inp.catalog)
    known = inp.relaxed.filter(inp.catalog.known(F.col("field_id")))
    return reports.field_issue_hotspots(known, strict, inp.current_docs, inp.catalog_df)


def source_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and field, how many providers gave a value and how many distinct values."""
    inp = Inputs(spark, folder)
    return reports.source_disagreement(inp.claims, inp.catalog)


def score_golden_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the providers' answers support each golden value."""
    inp = Inputs(spark, folder)
    votes = confidence.value_votes(inp.claims, inp.catalog)
    return confidence.score_confidence(inp.golden, votes, confidence.learn_trust(votes))


def provider_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Learned trust per provider and catalog category."""
    inp = Inputs(spark, folder)
    votes = confidence.value_votes(inp.claims, inp.catalog)
    return confidence.trust_table(votes, confidence.learn_trust(votes))


def merge_duplicate_entities(spark: SparkSession, folder: str) -> DataFrame:
    """One golden record per real company, from the research of all entities submitted for it."""
    inp = Inputs(spark, folder)
    members = companies.company_members(inp.entities)
    firsts = inp.entities.join(members, "entity_id", "left_anti")
    docs = claim_ops.current_documents(companies.pooled(inp.table("payloads"), members))
    golden = cons.golden_records(claim_ops.explode_claims(docs), firsts, inp.catalog)
    ids = members.groupBy("company_id").agg(F.collect_list("entity_id").alias("_others"))
    own = F.array("entity_id")
    return golden.join(ids.withColumnRenamed("company_id", "entity_id"), "entity_id", "left").select(
        F.col("entity_id").alias("company_id"), "field_id",
        F.array_sort(F.concat(own, F.coalesce("_others", F.array().cast("array<bigint>")))).alias("entity_ids"),
        *cons.GOLDEN_COLUMNS[2:],
    )


def benchmark_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Money figures of the company workbook, ranked among peers."""
    return companies.benchmark_profiles(_profiles(spark, folder))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of entities whose golden value is present, per field."""
    inp = Inputs(spark, folder)
    return reports.field_fill_rates(inp.golden, inp.entities)


# -- coverage and planning ------------------------------------------------------------------------


def check_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Gate rows: providers without output and entities without claims."""
    inp = Inputs(spark, folder, check_catalog=False)
    return reports.check_source_coverage(inp.current_docs, inp.entities)


def duplicate_entity_names(spark: SparkSession, folder: str) -> DataFrame:
    """Companies submitted more than once under different entity ids."""
    return reports.duplicate_entity_names(read_table(spark, folder, "entities"))


def entities_needing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Entities with no documents, no stored record, or documents newer than the record."""
    inp = Inputs(spark, folder, check_catalog=False)
    return reports.entities_needing_refresh(inp.entities, inp.current_docs, inp.table("record_store"))


# -- wide-table audits ----------------------------------------------------------------------------


def golden_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each golden field has had, with the time it held from and to."""
    inp = Inputs(spark, folder)
    return cons.golden_history(inp.table("payloads"), inp.entities, inp.catalog)


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profiles")


def audit_private_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Column rules for private-segment companies of the wide workbook."""
    return audits.audit_private_segment(_profiles(spark, folder))


def column_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Largest and smallest stripped number per numeric-looking column."""
    return audits.column_extremes(_profiles(spark, folder))


def audit_signed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Profit, growth, NPS and burn-rate sign checks."""
    return audits.audit_signed_values(_profiles(spark, folder))


def audit_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage, NPS and sentiment range checks."""
    return audits.audit_bounds(_profiles(spark, folder))


def audit_mix_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue mixes must have two or more parts summing to 100."""
    return audits.audit_mix_totals(_profiles(spark, folder))


def audit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Year mentions checked against the as-of year."""
    return audits.audit_dates(_profiles(spark, folder))


def grade_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio and share cells graded PASS, ACCEPTABLE, WARNING or FAIL."""
    return audits.grade_ratios(_profiles(spark, folder))


def audit_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type conformance per column class."""
    return audits.audit_types(_profiles(spark, folder))


def audit_url_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Logo, website and social profile URL shapes."""
    return audits.audit_url_formats(_profiles(spark, folder))


def audit_list_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Separator and item formats of list-valued cells."""
    return audits.audit_list_formats(_profiles(spark, folder))


def audit_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Character limits of narrative cells."""
    return audits.audit_lengths(_profiles(spark, folder))


def audit_record_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Records with fewer than 20 populated fields."""
    return audits.audit_record_fill(_profiles(spark, folder))


def audit_recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Recent leadership, funding, launch and exit events and their record checks."""
    return audits.audit_recent_events(_profiles(spark, folder))


def audit_confusable_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Checks against blended records among similarly named companies."""
    return audits.audit_confusable_entities(_profiles(spark, folder))


def first_matches(spark: SparkSession, folder: str) -> DataFrame:
    """First company satisfying each audit selector."""
    return audits.first_matches(_profiles(spark, folder))


def audit_verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all row-audit verdicts per audit, column, rule and status."""
    return audits.verdict_summary(audits.all_verdicts(_profiles(spark, folder)))


# -- reshaping ------------------------------------------------------------------------------------


def pivot_golden_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Golden records as one wide row per entity (company_id plus one column per catalog field)."""
    inp = Inputs(spark, folder)
    return reshape.pivot_golden_wide(inp.golden, inp.catalog)


def unpivot_profiles(spark: SparkSession, folder: str, source: str = "workbook") -> DataFrame:
    """Wide workbook rows back to claim-shaped rows."""
    inp = Inputs(spark, folder)
    return reshape.unpivot_profiles(inp.table("profiles"), inp.catalog, source)


def export_flat_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exported golden lines as one cleaned wide row per company name."""
    inp = Inputs(spark, folder)
    return reshape.flat_profiles(inp.table("golden_exports"), inp.catalog)


def check_id_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported company must carry exactly the catalog's field IDs."""
    inp = Inputs(spark, folder)
    return reshape.id_coverage(inp.table("golden_exports"), inp.catalog)


def validate_wide_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rules on each wide workbook row, first 50 messages."""
    inp = Inputs(spark, folder)
    return reshape.validate_wide(inp.table("profiles"), inp.catalog)


def assign_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable ids for exported companies, reusing stored ones."""
    return reshape.assign_company_ids(read_table(spark, folder, "golden_exports"), read_table(spark, folder, "record_store"))


PROFILE_REQUIRED = ("name", "short_name", "category", "incorporation_year", "overview_text", "website_url")
EXPORT_REQUIRED = ("company_name", "id", "category", "a_c", "parameter", "research_output", "source")


def check_table_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on exchanged tables: required columns, at least one row, flat export row count."""
    inp = Inputs(spark, folder)
    profiles, exports = inp.table("profiles"), inp.table("golden_exports")

    def has_columns(table: str, required) -> DataFrame:
        absent = sorted(set(required) - stored_columns(spark, folder, table))
        return spark.range(1).select(
            F.lit(table).alias("table_name"), F.lit("has_columns").alias("check"),
            F.lit("FAIL" if absent else "PASS").alias("status"), F.lit(", ".join(absent)).alias("detail"),
        )

    def has_rows(table: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(
            F.lit(table).alias("table_name"), F.lit("has_rows").alias("check"),
            F.when(F.col("n") > 0, "PASS").otherwise("FAIL").alias("status"), F.col("n").cast("string").alias("detail"),
        )

    flat_rows = reshape.flat_profiles(exports, inp.catalog).agg(F.count("*").alias("a"))
    companies = (
        exports.select(strip("company_name").alias("c"), ascii_int("id").alias("fid"))
        .filter((F.col("c") != "") & inp.catalog.known(F.col("fid")))
        .agg(F.count_distinct("c").alias("b"))
    )
    counts = attach_scalar(flat_rows, companies).select(
        F.lit("flat_profiles").alias("table_name"), F.lit("counts_match").alias("check"),
        F.when(F.col("a") == F.col("b"), "PASS").otherwise("FAIL").alias("status"),
        F.concat_ws("=", F.col("a").cast("string"), F.col("b").cast("string")).alias("detail"),
    )
    return (
        has_columns("profiles", PROFILE_REQUIRED)
        .unionByName(has_rows("profiles", profiles))
        .unionByName(has_columns("golden_exports", EXPORT_REQUIRED))
        .unionByName(has_rows("golden_exports", exports))
        .unionByName(counts)
    )


def audit_flat_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The row audits over flat profiles built from exported golden lines, rolled up."""
    flat = export_flat_profiles(spark, folder)
    as_rows = flat.select(
        F.col("company_name").alias("company_id"),
        *[F.when(F.col(f"`{c}`") == "", F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
          for c in flat.columns if c != "company_name"],
    )
    return audits.verdict_summary(audits.all_verdicts(as_rows))


# -- stores ---------------------------------------------------------------------------------------


def upsert_payload_store(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The payload store after upserting every payload document."""
    return stores.upsert_payload_store(read_table(spark, folder, "payload_store"), read_table(spark, folder, "payloads"), now)


def _record_batch(inp: Inputs) -> DataFrame:
    wide = reshape.pivot_golden_wide(inp.golden, inp.catalog)
    return stores.record_batch(inp.golden, wide, inp.current_docs, inp.entities)


def upsert_record_store(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The record store after upserting the golden wide records with lineage."""
    inp = Inputs(spark, folder)
    return stores.upsert_record_store(inp.table("record_store"), _record_batch(inp), now)


def diff_against_record_store(spark: SparkSession, folder: str) -> DataFrame:
    """Wide-record cells a new consolidation would change in the record store."""
    inp = Inputs(spark, folder)
    wide = reshape.pivot_golden_wide(inp.golden, inp.catalog)
    return stores.diff_records(wide, inp.table("record_store"), inp.catalog)


def sync_research_store(spark: SparkSession, folder: str, target: str | None = None, now=None) -> DataFrame:
    """Upsert payload documents and golden records into their stores and publish both as one version.

    Without ``target`` nothing is written: inserted and updated counts are 0 and
    ``rows_after`` is the current store size.  With ``target`` the two new
    stores are written under one new version of that folder, starting from its
    last version where it has one.
    """
    inp = Inputs(spark, folder)
    payloads, payload_store, record_store = inp.table("payloads"), inp.table("payload_store"), inp.table("record_store")
    if target is not None:
        payload_store = stores.read_published(spark, target, "payload_store") or payload_store
        record_store = stores.read_published(spark, target, "record_store") or record_store
    p_batch = stores.payload_batch(payloads)
    r_batch = _record_batch(inp)

    def counts(name: str, batch: DataFrame, keys: list[str], store: DataFrame, after: DataFrame | None) -> DataFrame:
        sent = batch.agg(F.count("*").alias("rows_sent"))
        distinct_keys = batch.select(*keys).distinct()
        stored_keys = store.select(*keys).distinct().withColumn("_s", F.lit(True))
        kinds = distinct_keys.join(stored_keys, keys, "left").agg(
            F.count_if(F.col("_s").isNull()).alias("ins"), F.count_if(F.col("_s").isNotNull()).alias("upd")
        )
        size = (after if after is not None else store).agg(F.count("*").alias("rows_after"))
        row = attach_scalar(attach_scalar(sent, kinds), size)
        written = after is not None
        return row.select(
            F.lit(name).alias("table_name"),
            "rows_sent",
            (F.col("ins") if written else F.lit(0).cast("bigint")).alias("rows_inserted"),
            (F.col("upd") if written else F.lit(0).cast("bigint")).alias("rows_updated"),
            "rows_after",
        )

    p_after = r_after = None
    if target is not None:
        p_after = stores.upsert_payload_store(payload_store, payloads, now)
        r_after = stores.upsert_record_store(record_store, r_batch, now)
        stores.publish(spark, target, {"payload_store": p_after, "record_store": r_after})
        p_after = stores.read_published(spark, target, "payload_store")
        r_after = stores.read_published(spark, target, "record_store")
    return counts("payload_store", p_batch, ["company_name", "provider"], payload_store, p_after).unionByName(
        counts("record_store", r_batch, ["company_id"], record_store, r_after)
    )


def migrate_golden_exports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    now: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Bring the companies of exported golden lines into the record store and return the store as it is read back.

    A company that the store knows by name keeps its id and creation time, and its
    record is replaced as a whole; all other stored records stay as they are.
    Migrating again changes only ``updated_at``.  ``cells`` holds a migrated record's
    values in field order and is null for the others.  The new store is published
    as one version of ``target``, by default a new folder under the session's checkpoint folder.
    """
    inp = Inputs(spark, folder)
    run = f"{checkpoint_dir(spark)}/migration-{uuid.uuid4().hex}"
    target = target or f"{run}/store"
    store = stores.read_published(spark, target, "record_store") or inp.table("record_store")
    records = reshape.exported_records(inp.table("golden_exports"), store, inp.catalog)
    stores.migrated_batch(records).write.parquet(f"{run}/batch")
    batch = spark.read.parquet(f"{run}/batch")
    stores.publish(spark, target, {"record_store": stores.upsert_record_store(store, batch, now)})

    names = F.array(*[F.lit(n) for n in inp.catalog.export_names])
    record = F.from_json("ready_record", "map<string,string>")
    migrated = F.coalesce("migrated", F.lit(False))
    return (
        stores.read_published(spark, target, "record_store")
        .join(batch.select("company_id", F.lit(True).alias("migrated")), "company_id", "left")
        .withColumn("record", F.when(migrated, record))
        .select(
            "company_id", "source_company_name", migrated.alias("migrated"),
            F.when(migrated, F.transform(names, lambda n: F.element_at("record", n))).alias("cells"),
            "created_at", "updated_at",
        )
    )


# -- provider replies -----------------------------------------------------------------------------


def parse_response_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown table replies as claim rows, headers matched by name."""
    return responses_ops.parse_response_tables(read_table(spark, folder, "responses"))


def collect_company_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload documents built from the latest generate replies: counts, relaxed issues, failures.

    The catalog is linted first; a catalog with issues raises ``CatalogError``.
    """
    inp = Inputs(spark, folder, check_catalog=True)
    docs = responses_ops.collected_documents(inp.table("responses"), inp.catalog)
    return collect_summary(docs, inp.catalog)


def collect_summary(docs: DataFrame, catalog) -> DataFrame:
    issues = claim_ops.relaxed_issues(docs, catalog).groupBy("doc_id").agg(F.count("*").alias("n"))
    return docs.join(issues, "doc_id", "left").select(
        "entity_id",
        "provider",
        F.col("row_count").cast("int").alias("row_count"),
        F.coalesce("n", F.lit(0)).cast("int").alias("issue_count"),
        F.col("error").isNotNull().alias("failed"),
    )


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Generate, repair and reconcile requests with stable request keys."""
    inp = Inputs(spark, folder)
    plan = repair_ops.plan_repairs(inp.current_docs, inp.relaxed, inp.catalog).filter(F.col("scope") == "cross")
    return responses_ops.build_requests(inp.entities, plan, inp.claims, inp.catalog)


def resume_pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Generate requests that still lack a successful stored reply."""
    return responses_ops.resume_pending(read_table(spark, folder, "entities"), read_table(spark, folder, "responses"))


def provider_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency quantiles and exact error rates per provider and request kind."""
    return responses_ops.latency_quantiles(read_table(spark, folder, "responses"))


def render_claim_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each current payload document as one Markdown table."""
    return responses_ops.render_tables(claim_ops.current_documents(read_table(spark, folder, "payloads")))


def consolidate_with_reconciler(spark: SparkSession, folder: str) -> DataFrame:
    """Golden rows from stored reconcile replies, falling back per entity to the deterministic pick."""
    inp = Inputs(spark, folder)
    picked = responses_ops.reconciled_rows(inp.table("responses"), inp.entities, inp.catalog)
    golden = inp.golden
    fallback = golden.join(picked.select("entity_id").distinct(), "entity_id", "left_anti").select(
        *cons.GOLDEN_COLUMNS, F.lit(False).alias("reconciled"), F.col("has_candidate").alias("in_candidates")
    )
    candidates = inp.claims.select(
        "entity_id", "field_id", F.col("value").alias("_v"), F.col("source").alias("_s"), F.lit(True).alias("_claimed")
    ).distinct()
    model = picked.join(
        candidates,
        (picked.entity_id == candidates.entity_id)
        & (picked.field_id == candidates.field_id)
        & picked.value.eqNullSafe(candidates._v)
        & picked.source.eqNullSafe(candidates._s),
        "left",
    ).select(
        picked.entity_id, picked.field_id, "category", "a_c", "parameter", "value", "source",
        F.lit(True).alias("reconciled"), F.coalesce("_claimed", F.lit(False)).alias("in_candidates"),
    )
    return fallback.unionByName(model.dropDuplicates(["entity_id", "field_id"]))


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Research progress per submission batch."""
    inp = Inputs(spark, folder)
    docs = inp.current_docs
    per_entity = docs.groupBy("entity_id").agg(
        F.count("*").alias("docs"),
        F.size(
            F.array_intersect(
                F.collect_set(F.when(F.col("error").isNull(), F.col("provider"))),
                F.array(*[F.lit(p) for p in ("groq", "baseten", "gemini")]),
            )
        ).alias("ok_providers"),
    )
    stored = inp.table("record_store").select(F.col("company_id").alias("entity_id")).distinct().withColumn("stored", F.lit(1))
    pending = responses_ops.resume_pending(inp.entities, inp.table("responses")).groupBy("entity_id").agg(
        F.count("*").alias("pending")
    )
    e = inp.entities.select("entity_id", "batch").join(per_entity, "entity_id", "left").join(
        stored, "entity_id", "left"
    ).join(pending, "entity_id", "left")
    return e.groupBy("batch").agg(
        F.count("*").alias("entities"),
        F.count_if(F.col("docs") > 0).alias("with_documents"),
        F.count_if(F.col("ok_providers") == 3).alias("complete"),
        F.count_if(F.col("stored") == 1).alias("stored"),
        F.coalesce(F.sum("pending"), F.lit(0)).cast("bigint").alias("pending_requests"),
    )


# -- repair ---------------------------------------------------------------------------------------


def plan_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cells to request again, per provider and across providers."""
    inp = Inputs(spark, folder)
    return repair_ops.plan_repairs(inp.current_docs, inp.relaxed, inp.catalog)


def apply_repairs(spark: SparkSession, folder: str, attempt: int = 1) -> DataFrame:
    """Current documents after applying stored single-field repair replies."""
    inp = Inputs(spark, folder)
    plan = repair_ops.plan_repairs(inp.current_docs, inp.relaxed, inp.catalog)
    cells = repair_ops.repair_cells(plan, inp.table("responses"), attempt)
    return repair_ops.explode_repaired(repair_ops.apply_repairs(inp.current_docs, cells, inp.catalog))


def repair_until_valid(spark: SparkSession, folder: str, max_rounds: int = 1, work_dir: str | None = None) -> DataFrame:
    """Validate, plan and repair rounds until documents are clean or the round limit is reached."""
    inp = Inputs(spark, folder)
    docs = inp.current_docs.select("doc_id", "entity_id", "provider", "error", "generated_at", "source_file", "rows")
    return repair_ops.repair_rounds(docs, inp.table("responses"), inp.catalog, max_rounds, work_dir)


# -- streaming ------------------------------------------------------------------------------------


def stream_collect_responses(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Collect summary maintained from replies read as a stream."""
    return streaming_jobs.stream_collect_responses(spark, folder, work_dir)


def stream_consolidate_payloads(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Golden rows maintained from payload documents read as a stream."""
    return streaming_jobs.stream_consolidate_payloads(spark, folder, work_dir)


def stream_upsert_payload_store(spark: SparkSession, folder: str, work_dir: str | None = None, now=None) -> DataFrame:
    """Payload store maintained by micro-batch upserts of streamed documents."""
    return streaming_jobs.stream_upsert_payload_store(spark, folder, work_dir, now)


# -- remote calls ---------------------------------------------------------------------------------


def enrich_requests(spark: SparkSession, folder: str, client_factory=None, partitions: int = 64) -> DataFrame:
    """Every request's reply text or error: stored replies are replayed, the rest sent to the client."""
    requests = build_requests(spark, folder)
    return enrich_ops.enrich(requests, read_table(spark, folder, "responses"), client_factory, partitions)


def probe_urls_live(spark: SparkSession, folder: str, fetcher=None, partitions: int = 64) -> DataFrame:
    """Fetch every distinct company URL once (2 s budget, first 4,096 bytes)."""
    urls = enrich_ops.profile_urls(read_table(spark, folder, "profiles"))
    return enrich_ops.probe_urls(urls, fetcher or enrich_ops.http_fetch, partitions)


def audit_url_liveness(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct company URL classified by its latest recorded fetch."""
    urls = enrich_ops.profile_urls(read_table(spark, folder, "profiles"))
    return enrich_ops.url_liveness(urls, read_table(spark, folder, "url_fetches"))


def run_research_refresh(spark: SparkSession, folder: str, target: str | None = None, max_rounds: int = 1) -> DataFrame:
    """The full run over the folder's tables, reported as one row per stage."""
    from claimforge.plans.refresh import run_research_refresh as run

    return run(spark, folder, target=target, max_rounds=max_rounds)
