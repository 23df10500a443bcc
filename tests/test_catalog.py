from __future__ import annotations

from claimforge.operators.catalog import CatalogError, lint_catalog, parse_catalog

from .builders import SMALL_CATALOG, raw_catalog, small_catalog


def test_parse_rules(spark):
    rows = {r.field_id: r for r in parse_catalog(raw_catalog(spark)).collect()}
    assert rows[5].cardinality == "Atomic"  # null a_c, one to one
    assert rows[7].cardinality == "Composite"  # null a_c, one to many
    assert rows[5].required and not rows[2].required and rows[1].required
    assert rows[5].min_size is None and rows[5].max_size == 4
    assert rows[7].min_size == 1 and rows[7].max_size is None
    assert rows[6].pattern is None  # does not compile
    assert rows[7].pattern == "^(Retail|Energy|Health)$"  # backticks removed
    assert rows[7].enum_values == ["Retail", "Energy", "Health"]
    assert rows[4].enum_values == ["Startup", "SMB", "Enterprise"]
    assert rows[5].enum_values is None  # alternatives without letters are not an enum


def test_lint_reports_first_failure_and_repeats(spark):
    bad = SMALL_CATALOG + [
        (0, "Zero", "X", "Atomic", "one to one", None, None, "TEXT", None, None, "zero"),
        (8, "  ", "X", "Atomic", "one to one", None, None, "TEXT", None, None, "blank"),
        (9, "Odd", "X", "Sometimes", "one to one", None, None, "TEXT", None, None, "odd"),
        (10, "Bounds", "X", "Atomic", "one to one", "9", "2", "TEXT", None, None, "bounds"),
        (1, " name ", "X", "Atomic", "one to one", None, None, "TEXT", None, None, "again"),
    ]
    issues = sorted((r.field_id, r.code) for r in lint_catalog(parse_catalog(raw_catalog(spark, bad))).collect())
    assert issues == sorted([
        (0, "id_not_positive"), (8, "name_blank"), (9, "bad_cardinality"), (10, "min_above_max"),
        (1, "duplicate_id"), (1, "duplicate_name"),
    ])
    try:
        small_catalog(spark, bad)
    except CatalogError:
        pass
    else:
        raise AssertionError("a catalog with lint issues must stop the run")


def test_clean_catalog_has_no_issues(spark):
    assert lint_catalog(parse_catalog(raw_catalog(spark))).isEmpty()
