"""Data-quality audits over wide company tables (one row per company, one text column per field).

Each audit turns every row into verdict rows ``(company_id, column_name, rule,
status, value)``: the per-column checks are built as an array of structs and
exploded, so a whole-table audit is a single narrow pass over the table.
Column-level summaries (extremes, type conformance, name groups) are
aggregations keyed by column or group with map-side partial aggregation.

Cells that are null or blank after stripping give ``SKIPPED``.  A column absent
from the table is treated as all-null.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions.text import first_number, is_blank, is_empty_cell, numbers, strip
from claimforge.operators.rules import (
    PRIVATE_SEGMENT,
    audit_bounds,
    audit_dates,
    audit_list_formats,
    audit_private_segment,
    audit_signed_values,
    audit_url_formats,
    grade_ratios,
)

# A decimal number with optional sign, fraction and exponent, as Python's float() reads it.
FLOAT_RE = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"


_COLUMNS: "weakref.WeakKeyDictionary[DataFrame, frozenset[str]]" = weakref.WeakKeyDictionary()


def has_column(df: DataFrame, name: str) -> bool:
    """Column membership, with each frame's column list fetched from the JVM once."""
    cols = _COLUMNS.get(df)
    if cols is None:
        cols = frozenset(df.columns)
        _COLUMNS[df] = cols
    return name in cols


def cell(df: DataFrame, name: str) -> Column:
    """The column if the table has it, else a null text column."""
    return F.col(f"`{name}`") if has_column(df, name) else F.lit(None).cast("string")


def _pass_fail(ok: Column) -> Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _full(text: Column, pattern: str, unicode: bool = False) -> Column:
    """Full match of ``pattern`` (a Python-style regex) against the text."""
    flags = "(?U)" if unicode else ""
    return F.coalesce(text.rlike(f"{flags}\\A(?:{pattern})\\z"), F.lit(False))


# -- numeric extremes -----------------------------------------------------------------------------

MAX_COLUMNS = (
    "employee_size", "hiring_velocity", "office_count", "website_traffic_rank", "social_media_followers",
    "annual_revenue", "annual_profit", "valuation", "total_capital_raised", "customer_acquisition_cost",
    "customer_lifetime_value", "burn_rate", "runway_months", "burn_multiplier", "r_and_d_investment",
    "training_spend", "intellectual_property", "partnership_ecosystem", "tam", "sam", "som",
)
MIN_COLUMNS = (
    "office_count", "employee_turnover", "social_media_followers", "website_traffic_rank",
    "total_capital_raised", "annual_profit", "market_share_percentage", "churn_rate", "burn_rate",
    "runway_months", "burn_multiplier", "r_and_d_investment", "training_spend", "airport_commute_time",
    "event_participation", "layoff_history",
)


def _as_float(text: Column) -> Column:
    return F.when(text.rlike(FLOAT_RE), text.try_cast("double"))


def column_extremes(profiles: DataFrame, scale_suffixes: bool = False) -> DataFrame:
    """Per listed column, the company with the largest (or smallest) stripped number.

    Magnitude suffixes are removed but not applied unless ``scale_suffixes``.
    """
    pairs = [(n, "max") for n in MAX_COLUMNS] + [(n, "min") for n in MIN_COLUMNS]
    long = profiles.select(
        "company_id",
        cell(profiles, "name").alias("name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.lit(e).alias("extreme"), cell(profiles, n).alias("value"))
                    for n, e in pairs
                ]
            )
        ).alias("x"),
    ).select("company_id", "name", "x.column_name", "x.extreme", "x.value").filter(F.col("value").isNotNull())
    cleaned = F.regexp_replace("value", r"(?U)[\s$,+%<>KkMmBbTt]", "")
    number = _as_float(cleaned)
    if scale_suffixes:
        suffix = F.upper(F.regexp_extract(strip("value"), r"([KkMmBbTt])\W*$", 1))
        scale = (
            F.when(suffix == "K", 1e3).when(suffix == "M", 1e6).when(suffix == "B", 1e9).when(suffix == "T", 1e12)
            .otherwise(1.0)
        )
        number = number * scale
    head = F.regexp_replace(cleaned, r"[A-Za-z]+$", "")
    before_dash = F.regexp_extract(head, r"^([^-]*)", 1)
    non_negative = F.coalesce(_as_float(head) >= 0, F.lit(False)) | F.coalesce(
        _as_float(before_dash) >= 0, F.lit(False)
    )
    scored = long.select(
        "column_name", "extreme", "company_id", "name", "value",
        number.alias("number"),
        (~is_empty_cell("value")).alias("present"),
        non_negative.alias("non_negative"),
    )
    signed = F.when(F.col("extreme") == "max", F.col("number")).otherwise(-F.col("number"))
    rank_key = F.struct(F.col("number").isNotNull(), signed, -F.col("company_id"))
    best = scored.groupBy("column_name", "extreme").agg(
        F.max_by(F.struct("company_id", "name", "value", "number", "present", "non_negative"), rank_key).alias("b")
    )
    return best.select(
        "column_name", "extreme", "b.company_id", "b.name", "b.value", "b.number", "b.present", "b.non_negative"
    )


# -- sign, bounds, mixes, dates and ratio grades ---------------------------------------------------

def mix_verdict(profiles: DataFrame) -> Column:
    raw = cell(profiles, "revenue_mix")
    nums = numbers(strip(raw))
    total = F.when(F.size(nums) > 0, F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x))
    reason = (
        F.when(F.size(nums) < 2, F.lit("too_few_parts"))
        .when(F.abs(total - 100) < 1e-9, F.lit("ok"))
        .when(total > 100, F.lit("over_100"))
        .otherwise(F.lit("under_100"))
    )
    skipped = is_blank(raw)
    return F.struct(
        F.lit("revenue_mix").alias("column_name"),
        F.lit("sum_100").alias("rule"),
        F.when(skipped, F.lit("SKIPPED")).otherwise(_pass_fail(reason == "ok")).alias("status"),
        F.when(~skipped, reason).alias("reason"),
        F.when(~skipped, total).alias("total"),
        strip(raw).alias("value"),
    )


def audit_mix_totals(profiles: DataFrame) -> DataFrame:
    return profiles.select("company_id", mix_verdict(profiles).alias("v")).select("company_id", "v.*")


# -- types, URL shapes, list formats and lengths ---------------------------------------------------

TYPE_CLASSES = {
    "string": (
        "name", "short_name", "category", "employee_size", "focus_sectors", "offerings_description",
        "key_competitors", "technology_partners", "overview_text", "recent_news", "office_locations",
        "employee_turnover", "logo_url",
    ),
    "integer": ("incorporation_year", "office_count"),
    "number": ("annual_revenue", "valuation", "website_rating"),
}


def inferred_type(text: Column) -> Column:
    return (
        F.when(text.rlike(r"^[-+]?\d+$"), F.lit("integer"))
        .when(text.rlike(FLOAT_RE), F.lit("number"))
        .when(F.lower(text).isin("true", "false"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def audit_types(profiles: DataFrame) -> DataFrame:
    pairs = [(c, k) for k, cols in TYPE_CLASSES.items() for c in cols]
    long = profiles.select(
        "company_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("expected_class"), cell(profiles, c).alias("v"))
                    for c, k in pairs
                ]
            )
        ).alias("x"),
    ).select("company_id", "x.*").filter(~is_blank("v"))
    t = inferred_type(strip("v"))
    fits = (
        F.when(F.col("expected_class") == "string", t == "string")
        .when(F.col("expected_class") == "integer", t == "integer")
        .otherwise(t.isin("integer", "number"))
    )
    per = long.select("column_name", "expected_class", "company_id", (~fits).alias("bad")).groupBy(
        "column_name", "expected_class"
    ).agg(
        F.count("*").alias("checked"),
        F.count_if("bad").alias("violations"),
        F.min(F.when(F.col("bad"), F.col("company_id"))).alias("first_bad_company_id"),
    )
    every = profiles.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("expected_class")) for c, k in pairs]))
    )
    out = every.join(per, ["column_name", "expected_class"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "column_name", "expected_class",
        F.coalesce("checked", zero).alias("checked"),
        F.coalesce("violations", zero).alias("violations"),
        "first_bad_company_id",
        F.when(F.coalesce("violations", zero) == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def handle_to_url(text: Column) -> Column:
    """A Twitter handle as an ``x.com`` URL; values starting with ``http`` are kept."""
    s = strip(text)
    return F.when(s.startswith("http"), s).otherwise(
        F.concat(F.lit("https://x.com/"), F.regexp_replace(s, r"^@", ""))
    )


LENGTH_LIMITS = {
    "short_name": (None, 50),
    "overview_text": (200, 500),
    "mission_statement": (None, 500),
    "core_value_proposition": (None, 2000),
    "sustainability_csr": (None, 2000),
    "crisis_behavior": (None, 2000),
}


def length_verdicts(profiles: DataFrame) -> list[Column]:
    rows = []
    for name, (low, high) in LENGTH_LIMITS.items():
        raw = cell(profiles, name)
        n = F.length(raw)
        ok = n <= high if low is None else n.between(low, high)
        skipped = is_blank(raw)
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit("length").alias("rule"),
                F.when(skipped, F.lit("SKIPPED")).otherwise(_pass_fail(ok)).alias("status"),
                F.when(~skipped, n).cast("int").alias("length"),
                raw.alias("value"),
            )
        )
    return rows


def audit_lengths(profiles: DataFrame) -> DataFrame:
    return profiles.select("company_id", F.explode(F.array(*length_verdicts(profiles))).alias("v")).select("company_id", "v.*")


# -- record-level checks --------------------------------------------------------------------------


def populated_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Number of cells that are non-null and not the empty string (one SQL expression)."""
    present = [c for c in columns if has_column(df, c)]
    if not present:
        return F.lit(0)
    return F.expr(" + ".join(f"(CASE WHEN `{c}` IS NOT NULL AND `{c}` <> '' THEN 1 ELSE 0 END)" for c in present))


def export_columns(profiles: DataFrame) -> list[str]:
    return [c for c in profiles.columns if c != "company_id"]


def audit_record_fill(profiles: DataFrame, minimum: int = 20) -> DataFrame:
    n = populated_count(profiles, export_columns(profiles))
    return profiles.select("company_id", n.cast("int").alias("populated")).withColumn(
        "status", _pass_fail(F.col("populated") >= minimum)
    )


CEO_NAME_RE = r"^[A-Za-z\s.\-']+$"
CEO_PROFILE_RE = r"^https?://(www\.)?linkedin\.com/in/[A-Za-z0-9_\-]+/?$"


def audit_recent_events(profiles: DataFrame, target: str = "2025", minimum: int = 20) -> DataFrame:
    c = lambda n: cell(profiles, n)
    has = lambda n: F.coalesce(c(n).contains(target), F.lit(False))
    kinds = [
        ("leadership", has("recent_news") & c("ceo_name").isNotNull() & c("ceo_linkedin_url").isNotNull()),
        ("funding", has("recent_funding_rounds") & c("valuation").isNotNull()),
        ("launch", has("recent_news") & (has("product_pipeline") | has("innovation_roadmap"))),
        ("exit", has("exit_strategy_history") & F.coalesce(c("exit_strategy_history").rlike("(?i)acquir|ipo"), F.lit(False))),
    ]
    found = F.filter(F.array(*[F.when(cond, F.lit(k)) for k, cond in kinds]), lambda x: x.isNotNull())
    populated = populated_count(profiles, export_columns(profiles)).cast("int")
    leader_ok = _full(c("ceo_name"), CEO_NAME_RE) & _full(c("ceo_linkedin_url"), CEO_PROFILE_RE)
    out = profiles.select(
        "company_id", populated.alias("populated"), leader_ok.alias("leader_ok"), F.explode(found).alias("kind")
    )
    ok = (F.col("populated") >= minimum) & ((F.col("kind") != "leadership") | F.col("leader_ok"))
    return out.select("company_id", "kind", "populated", _pass_fail(ok).alias("status"))


# -- confusable names -----------------------------------------------------------------------------

DEFAULT_NAME_GROUPS = tuple(
    (g, g, 2, ("category", "incorporation_year", "focus_sectors", "headquarters_address"))
    for g in ("labs", "systems", "analytics", "capital", "global")
)


def audit_confusable_entities(profiles: DataFrame, groups=DEFAULT_NAME_GROUPS) -> DataFrame:
    """Within each name group: unique names, some listed column varying, distinct whole-row signatures.

    Group membership is a literal pattern test per group (no join); the group
    aggregates are distinct counts with partial aggregation.
    """
    name_text = F.coalesce(cell(profiles, "name"), F.lit("nan"))
    all_listed = sorted({c for _, _, _, cols in groups for c in cols})
    signature = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in profiles.columns])), 256)
    member = F.filter(
        F.array(*[F.when(name_text.rlike(f"(?i){pattern}"), F.lit(gid)) for gid, pattern, _, _ in groups]),
        lambda x: x.isNotNull(),
    )
    rows = profiles.select(
        F.explode(member).alias("group_id"),
        name_text.alias("name_text"),
        signature.alias("signature"),
        *[cell(profiles, c).alias(f"c_{c}") for c in all_listed],
    )
    per = rows.groupBy("group_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("name_text").alias("names"),
        F.count_distinct("signature").alias("signatures"),
        *[F.count_distinct(f"c_{c}").alias(f"d_{c}") for c in all_listed],
    )
    spec = profiles.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(gid).alias("group_id"),
                        F.lit(min_rows).alias("min_rows"),
                        F.array(*[F.lit(c) for c in cols]).alias("columns"),
                    )
                    for gid, _, min_rows, cols in groups
                ]
            )
        )
    )
    j = spec.join(per, "group_id", "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    varies = F.lit(False)
    for c in all_listed:
        varies = varies | (F.array_contains("columns", c) & (F.coalesce(F.col(f"d_{c}"), F.lit(0)) >= 2))
    unique_names = F.col("names") == n
    distinct_rows = F.col("signatures") == n
    enough = n >= F.col("min_rows")
    return j.select(
        "group_id",
        n.alias("rows"),
        F.when(enough, unique_names).alias("unique_names"),
        F.when(enough, varies).alias("varies"),
        F.when(enough, distinct_rows).alias("distinct_rows"),
        F.when(~enough, F.lit("SKIPPED"))
        .when(unique_names & varies & distinct_rows, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
        .alias("status"),
    )


# -- example rows for sampled audits ---------------------------------------------------------------

PCT_COLUMNS = ("market_share_percentage", "churn_rate", "employee_turnover")


def _selectors() -> list[tuple[str, str, object]]:
    sel: list[tuple[str, str, object]] = []
    for col in PCT_COLUMNS:
        sel += [
            (col, "pct_eq_0", lambda s, n, t: n == 0),
            (col, "pct_eq_100", lambda s, n, t: n == 100),
            (col, "pct_gt_100", lambda s, n, t: n > 100),
            (col, "pct_lt_0", lambda s, n, t: n < 0),
            (col, "pct_between_0_100", lambda s, n, t: n.between(0, 100)),
        ]
    sel += [
        ("revenue_mix", "sum_eq_100", lambda s, n, t: (F.size(numbers(s)) > 0) & (F.abs(t - 100) < 1e-9)),
        ("revenue_mix", "sum_gt_100", lambda s, n, t: (F.size(numbers(s)) > 0) & (t > 100)),
        ("revenue_mix", "sum_lt_100", lambda s, n, t: (F.size(numbers(s)) > 0) & (t < 100)),
    ]
    for word in ("positive", "neutral", "negative"):
        sel.append(("brand_sentiment_score", f"enum_{word}", lambda s, n, t, w=word: F.lower(s) == w))
    sel.append(
        ("brand_sentiment_score", "enum_invalid",
         lambda s, n, t: F.lower(s).contains("positive") & (F.lower(s) != "positive"))
    )
    sel += [
        ("net_promoter_score", "nps_eq_-100", lambda s, n, t: n == -100),
        ("net_promoter_score", "nps_eq_100", lambda s, n, t: n == 100),
        ("net_promoter_score", "nps_gt_100", lambda s, n, t: n > 100),
    ]
    return sel


def first_matches(profiles: DataFrame) -> DataFrame:
    """For each (column, selector), the first company (by company_id) whose cell satisfies it."""
    sel = _selectors()
    columns = sorted({c for c, _, _ in sel})
    long = profiles.select(
        "company_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), strip(cell(profiles, c)).alias("s")) for c in columns])).alias("x"),
    ).select("company_id", "x.column_name", "x.s").filter(F.col("s").isNotNull() & (F.col("s") != ""))
    s, n = F.col("s"), first_number(F.col("s"))
    total = F.aggregate(numbers(s), F.lit(0.0), lambda a, x: a + x)
    hits = F.filter(
        F.array(*[F.when((F.col("column_name") == c) & F.coalesce(pred(s, n, total), F.lit(False)), F.lit(name)) for c, name, pred in sel]),
        lambda x: x.isNotNull(),
    )
    matched = long.select("company_id", "column_name", "s", F.explode(hits).alias("selector"))
    firsts = matched.groupBy("column_name", "selector").agg(
        F.min_by(F.struct("company_id", "s"), "company_id").alias("m")
    )
    spec = profiles.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("selector")) for c, name, _ in sel]))
    )
    return spec.join(firsts, ["column_name", "selector"], "left").select(
        "column_name", "selector",
        F.col("m.company_id").alias("company_id"),
        F.col("m.s").alias("value"),
        F.when(F.col("m").isNotNull(), F.lit("FOUND")).otherwise(F.lit("SKIPPED")).alias("status"),
    )


# -- roll-up --------------------------------------------------------------------------------------

# Audits written as SQL rules; the mix totals and the lengths join them in the roll-up.
RULE_AUDITS = {
    "audit_private_segment": audit_private_segment,
    "audit_signed_values": audit_signed_values,
    "audit_bounds": audit_bounds,
    "audit_dates": audit_dates,
    "grade_ratios": grade_ratios,
    "audit_url_formats": audit_url_formats,
    "audit_list_formats": audit_list_formats,
}


def all_verdicts(profiles: DataFrame) -> DataFrame:
    """Every verdict of the row audits, tagged with the audit name.

    All verdicts of a row form one array, so the table is read once.
    """
    def tagged(audit: str, verdict: Column) -> Column:
        fields = (verdict[f].alias(f) for f in ("column_name", "rule", "status"))
        return F.struct(F.lit(audit).alias("audit"), *fields)

    groups = {name: [F.expr(v) for v in fn(profiles, emit=lambda _, verdicts: verdicts)] for name, fn in RULE_AUDITS.items()}
    groups |= {"audit_mix_totals": [mix_verdict(profiles)], "audit_lengths": length_verdicts(profiles)}
    segment = groups.pop("audit_private_segment")
    found = F.array(*[tagged(name, v) for name, verdicts in groups.items() for v in verdicts])
    in_segment = cell(profiles, "nature_of_company").isin(*PRIVATE_SEGMENT)
    found = F.when(in_segment, F.concat(F.array(*[tagged("audit_private_segment", v) for v in segment]), found)).otherwise(found)
    return profiles.select(F.explode(found).alias("v")).select("v.*")


def verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Counts per (audit, column, rule, status) and their share within (audit, column, rule)."""
    per = verdicts.groupBy("audit", "column_name", "rule", "status").agg(F.count("*").alias("rows"))
    totals = per.groupBy("audit", "column_name", "rule").agg(F.sum("rows").alias("all_rows"))
    return per.join(totals, ["audit", "column_name", "rule"]).select(
        "audit", "column_name", "rule", "status", "rows", (F.col("rows") / F.col("all_rows")).alias("share")
    )
