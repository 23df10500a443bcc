"""Long golden rows to wide records and back, flat profiles from exported golden files.

Wide tables are built from long rows with one aggregation per record (a map of
field to value), then one map lookup per column; the column list comes from the
catalog, so the plan is fixed before it runs.  Work stays in long form until the
final pivot, because whole-stage code generation stops at about 100 columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions.text import ascii_int, is_missing, strip
from claimforge.operators.catalog import Catalog

IDENTITY_COLUMNS = ("name", "short_name", "category", "incorporation_year", "overview_text", "website_url")


def _wide_columns_sql(catalog: Catalog, values: str = "values") -> list[str]:
    """One SQL column per catalog field (field_id order), looked up in a field_id -> value map."""
    return [f"coalesce(element_at(`{values}`, {f.field_id}L), '') AS `{f.export_name}`" for f in catalog.fields]


def pivot_golden_wide(golden: DataFrame, catalog: Catalog) -> DataFrame:
    """One wide record per entity: ``company_id`` plus one stripped text column per catalog field.

    Missing tokens are kept; absent fields are ``""``; an empty ``name`` takes
    the entity's company name.
    """
    per_entity = golden.groupBy("entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field_id", strip("value")))).alias("values"),
        F.first("company_name", ignorenulls=True).alias("company_name"),
    )
    return _wide_records(per_entity.withColumnRenamed("entity_id", "company_id"), catalog).drop("company_name")


def _wide_records(values: DataFrame, catalog: Catalog) -> DataFrame:
    """``company_id``, ``company_name`` and the catalog's columns, from one map of field to value per company."""
    wide = values.selectExpr("company_id", "company_name", *_wide_columns_sql(catalog))
    if "name" not in catalog.export_names:
        return wide
    return wide.withColumn(
        "name", F.when(F.col("name") == "", strip(F.coalesce("company_name", F.lit("")))).otherwise(F.col("name"))
    )


def unpivot_profiles(profiles: DataFrame, catalog: Catalog, source: str = "workbook") -> DataFrame:
    """Wide rows back to claim-shaped rows through the catalog's export names."""
    from claimforge.operators.catalog import _sql_value

    present = [f for f in catalog.fields if f.export_name in profiles.columns]
    items = ", ".join(
        f"named_struct('field_id', {f.field_id}L, 'category', {_sql_value(f.category, 'category')}, "
        f"'a_c', {_sql_value(f.cardinality, 'cardinality')}, 'parameter', {_sql_value(f.label, 'label')}, "
        f"'value', coalesce(`{f.export_name}`, ''))"
        for f in present
    )
    return profiles.selectExpr("company_id", f"explode(array({items})) AS x").select(
        "company_id", "x.field_id", "x.category", "x.a_c", "x.parameter", "x.value", F.lit(source).alias("source")
    )


def clean_value(value: Column, is_url: Column, is_email: Column, is_year: Column, email_placeholder: str = "") -> Column:
    """Flat-profile cell cleaning: missing tokens to "", URL scheme, email placeholder, year digits."""
    s = strip(value)
    digits = F.regexp_replace(s, r"(?U)\D", "")
    cleaned = (
        F.when(is_url & (s != "") & ~(s.startswith("http://") | s.startswith("https://")),
               F.concat(F.lit("https://"), F.regexp_replace(s, "^/+", "")))
        .when(is_email & (s != "") & ~s.contains("@"), F.lit(email_placeholder))
        .when(is_year & (F.length(digits) >= 4), F.substring(digits, 1, 4))
        .otherwise(s)
    )
    return F.when(is_missing(value), F.lit("")).otherwise(cleaned)


def latest_exported_values(golden_exports: DataFrame, catalog: Catalog) -> DataFrame:
    """The value of the last line (by ``line_no``) of each company and catalog field.

    Lines with a blank company or an ID that is not a catalog field are dropped.
    Repeats are collapsed with a partial aggregate, so a company with very many
    repeated blocks costs no more than one block per map task.
    """
    lines = golden_exports.select(
        strip("company_name").alias("company_name"),
        ascii_int("id").alias("field_id"),
        "line_no",
        F.col("research_output").alias("value"),
    ).filter((F.col("company_name") != "") & catalog.known(F.col("field_id")))
    return lines.groupBy("company_name", "field_id").agg(F.max_by("value", "line_no").alias("value"))


def flat_profiles(golden_exports: DataFrame, catalog: Catalog, email_placeholder: str = "") -> DataFrame:
    """Exported long golden lines to one cleaned wide row per company name.

    Cleaning happens in long form, keyed by the field's column name.
    """
    names = catalog.export_names
    by_name = {f.export_name: f.field_id for f in catalog.fields}
    url_ids = [by_name[c] for c in names if c.endswith("_url")]
    email_ids = [by_name[c] for c in names if "email" in c and not c.endswith("_url")]
    year_ids = [by_name[c] for c in names if c == "incorporation_year"]
    latest = latest_exported_values(golden_exports, catalog)
    fid = F.col("field_id")
    cleaned = clean_value(
        F.col("value"), fid.isin(*url_ids) if url_ids else F.lit(False), fid.isin(*email_ids) if email_ids else F.lit(False),
        fid.isin(*year_ids) if year_ids else F.lit(False), email_placeholder,
    )
    per_company = latest.groupBy("company_name").agg(
        F.map_from_entries(F.collect_list(F.struct("field_id", cleaned))).alias("values")
    )
    ordered = [c for c in IDENTITY_COLUMNS if c in names] + sorted(c for c in names if c not in IDENTITY_COLUMNS)
    cols = [f"coalesce(element_at(`values`, {by_name[c]}L), '') AS `{c}`" for c in ordered]
    flat = per_company.selectExpr("company_name", *cols)
    if "name" in names:
        flat = flat.withColumn("name", F.when(strip("name") == "", F.col("company_name")).otherwise(F.col("name")))
    return flat


def id_coverage(golden_exports: DataFrame, catalog: Catalog) -> DataFrame:
    """Per exported company: numeric ID set against the catalog's, with first 10 missing and extra IDs."""
    ids = catalog.ids_literal()
    lines = golden_exports.select(strip("company_name").alias("company_name"), ascii_int("id").alias("fid"))
    per = (
        lines.filter(F.col("company_name") != "")
        .groupBy("company_name")
        .agg(
            F.count_if(F.col("fid").isNull()).cast("int").alias("non_numeric"),
            F.collect_set("fid").alias("ids"),
        )
        .select(
            "company_name",
            F.size("ids").cast("int").alias("distinct_ids"),
            "non_numeric",
            F.slice(F.array_sort(F.array_except(ids, "ids")), 1, 10).alias("missing_ids"),
            F.slice(F.array_sort(F.array_except("ids", ids)), 1, 10).alias("extra_ids"),
        )
        .withColumn(
            "passed", (F.col("non_numeric") == 0) & (F.size("missing_ids") == 0) & (F.size("extra_ids") == 0)
        )
    )
    empty = golden_exports.agg(F.count("*").alias("n")).filter("n = 0").select(
        F.lit(None).cast("string").alias("company_name"),
        F.lit(0).alias("distinct_ids"),
        F.lit(0).alias("non_numeric"),
        F.array().cast("array<bigint>").alias("missing_ids"),
        F.array().cast("array<bigint>").alias("extra_ids"),
        F.lit(False).alias("passed"),
    )
    return per.unionByName(empty)


def validate_wide(profiles: DataFrame, catalog: Catalog, max_messages: int = 50) -> DataFrame:
    """Catalog rules per wide row: required, INTEGER, DECIMAL, start-anchored pattern; first 50 messages.

    Cells are unpivoted (one narrow explode), checked with catalog lookups and
    gathered back per row in field order.
    """
    from claimforge.operators.catalog import _sql_string

    present = [f for f in catalog.fields if f.export_name in profiles.columns]
    items = ", ".join(
        f"named_struct('field_id', {f.field_id}L, 'name', {_sql_string(f.export_name)}, 'v', `{f.export_name}`)"
        for f in present
    )
    cells = profiles.selectExpr("company_id", f"explode(array({items})) AS x").select(
        "company_id", "x.field_id", "x.name", "x.v"
    )
    v, s = F.col("v"), strip("v")
    filled = v.isNotNull() & (s != "")
    dtype = F.upper(F.coalesce(catalog.lookup("data_type"), F.lit("")))
    required = F.coalesce(catalog.lookup("required"), F.lit(False))
    pattern_ok = catalog.pattern_match(F.col("field_id"), s)
    codes = F.when(required & ~filled, F.array(F.lit("required"))).otherwise(
        F.filter(
            F.array(
                F.when(filled & dtype.contains("INTEGER") & ~s.rlike(r"(?U)^-?\d+\z"), F.lit("not_integer")),
                F.when(filled & dtype.contains("DECIMAL") & ~F.regexp_replace(s, ",", "").rlike(r"(?U)^-?\d+(\.\d+)?\z"),
                       F.lit("not_decimal")),
                F.when(filled & (pattern_ok == F.lit(False)), F.lit("regex_mismatch")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    messages = cells.select(
        "company_id", "field_id",
        F.transform(codes, lambda c: F.concat(F.col("name"), F.lit(": "), c)).alias("m"),
    ).filter(F.size("m") > 0)
    per_row = messages.groupBy("company_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("field_id", "m"))), lambda x: x["m"])).alias("_m")
    )
    return profiles.select("company_id").join(per_row, "company_id", "left").select(
        "company_id",
        (F.coalesce(F.size("_m"), F.lit(0)) == 0).alias("is_valid"),
        F.coalesce(F.size("_m"), F.lit(0)).cast("int").alias("error_count"),
        F.coalesce(F.slice("_m", 1, max_messages), F.array().cast("array<string>")).alias("messages"),
    )


def assign_company_ids(golden_exports: DataFrame, record_store: DataFrame) -> DataFrame:
    """Stable integer ids for exported companies: reuse stored ids by name, number new ones after the largest."""
    from claimforge.functions.frames import attach_scalar, consecutive_numbers

    companies = (
        golden_exports.select(strip("company_name").alias("company_name"), "line_no")
        .filter(F.col("company_name") != "")
        .groupBy("company_name")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    stored = (
        record_store.select(strip("source_company_name").alias("company_name"), "company_id")
        .filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.min("company_id").alias("stored_id"))
    )
    j = companies.join(stored, "company_name", "left")
    reused = j.filter(F.col("stored_id").isNotNull()).select(
        "company_name", F.col("stored_id").alias("company_id"), F.lit(True).alias("reused"), "first_line_no"
    )
    top = record_store.agg(F.coalesce(F.max("company_id"), F.lit(0)).alias("_m"))
    fresh = consecutive_numbers(j.filter(F.col("stored_id").isNull()).drop("stored_id"), "first_line_no")
    new = attach_scalar(fresh, top).select(
        "company_name", (F.col("_m") + F.col("seq")).alias("company_id"), F.lit(False).alias("reused"), "first_line_no"
    )
    return reused.unionByName(new)


def exported_records(golden_exports: DataFrame, record_store: DataFrame, catalog: Catalog) -> DataFrame:
    """One wide record per exported company, under the id that the record store has or will have for it.

    Cells are stripped but otherwise as exported, missing tokens included; a field
    without a line is ``""``.  A company whose lines all have unknown IDs still gets a
    record, with its name alone.
    """
    values = latest_exported_values(golden_exports, catalog).groupBy("company_name").agg(
        F.map_from_entries(F.collect_list(F.struct("field_id", strip("value")))).alias("values")
    )
    return _wide_records(assign_company_ids(golden_exports, record_store).join(values, "company_name", "left"), catalog)
