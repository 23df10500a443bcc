"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from claimforge.operators.catalog import Catalog, parse_catalog
from claimforge.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# (sr_no, parameter, category, a_c, granularity, min, max, data_type, pattern, nullability, export_name)
SMALL_CATALOG = [
    (1, "Name", "Basics", "Atomic", "one to one", "1", "255", "VARCHAR(100)", None, "Not Null", "name"),
    (2, "Headquarters", "Basics", "Atomic", "one to one", None, None, "TEXT", None, "Nullable", "headquarters_address"),
    (3, "Countries", "Geography", "Composite", "One to Many", None, None, "TEXT", None, "Nullable", "operating_countries"),
    (4, "Category", "Basics", "Atomic", "one to one", None, None, "VARCHAR(20)", "^(Startup|SMB|Enterprise)$", "Nullable", "category"),
    (5, "Incorporation Year", "Basics", None, "one to one", "As needed", "4", "INTEGER", "^(19|20)", "not null ", "incorporation_year"),
    (6, "Revenue", "Financials", "Atomic", "one to one", "n/a", None, "DECIMAL(3,1)", "^(\\d+(\\.\\d+", "Nullable", "annual_revenue"),
    (7, "Sectors", "Business", None, "One to Many", "1.0", "NA", "TEXT", "`^(Retail|Energy|Health)$`", "Nullable", "focus_sectors"),
]


def raw_catalog(spark, rows=SMALL_CATALOG):
    data = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], "made-up description", "Text", r[10], "High")
        for r in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["field_catalog"])


def small_catalog(spark, rows=SMALL_CATALOG) -> Catalog:
    return Catalog.from_parsed(parse_catalog(raw_catalog(spark, rows)))


def row(i, value, source="groq_api", a_c="Atomic", category="Basics", parameter="P"):
    return (str(i) if not isinstance(i, str) else i, category, a_c, parameter, value, source)


def payloads(spark, docs):
    """docs: list of (doc_id, entity_id, provider, generated_at_offset_s, rows, error)."""
    data = []
    for doc_id, entity_id, provider, offset, rows, error in docs:
        data.append(
            (doc_id, entity_id, f"Company {entity_id}", provider, T0 + dt.timedelta(seconds=offset), len(rows), error,
             f"runs/{entity_id}__{provider}.json", [tuple(r) for r in rows], None)
        )
    return spark.createDataFrame(data, SCHEMAS["payloads"])


def entities(spark, ids):
    data = [(i, f"Company {i}", None, T0, "batch-1") for i in ids]
    return spark.createDataFrame(data, SCHEMAS["entities"])
