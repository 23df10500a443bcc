"""Row audits of wide company tables, written as SQL rule text.

Every audit is a list of verdicts ``(column, rule, status, value)`` over one
row; the list is turned into one ``explode(array(named_struct(...)))``
projection, so a whole-table audit is one narrow pass built in one call.
Cells that are null or blank after stripping give ``SKIPPED`` unless a rule
says otherwise; a column absent from the table is treated as all-null.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions import sql as S

# A decimal number with optional sign, fraction and exponent, as Python's float() reads it.
FLOAT_RE = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"

PRIVATE_SEGMENT = ("Private", "Privately Held", "Subsidiary", "Partnership")
SEGMENT_REQUIRED = (
    "name", "category", "headquarters_address", "employee_size", "pain_points_addressed", "focus_sectors",
    "offerings_description", "core_value_proposition", "key_competitors", "ceo_name", "key_leaders",
    "sales_motion", "remote_policy_details", "strategic_priorities", "go_to_market_strategy", "board_members",
)
NATURE_VALUES = (
    "Private", "Public", "Subsidiary", "Partnership", "Non-Profit", "Govt", "Privately Held", "Public Limited",
)
PROFITABILITY_VALUES = ("Profitable", "Break-even", "Loss-making")
ACCESS_LEVELS = ("High", "Medium", "Low")
EMAIL_RE = r"[^@\s]+@[^@\s]+\.[^@\s]+"
ZERO_WORDS = ("zero", "break-even", "breakeven")
PCT_BOUNDED = ("market_share_percentage", "churn_rate", "employee_turnover")
PAST_YEAR_COLUMNS = (
    "incorporation_year", "recent_funding_rounds", "event_participation", "emergency_preparedness", "case_studies",
)
RECENT_YEAR_COLUMNS = ("recent_news", "layoff_history")
URL_SHAPES = {
    "logo_url": r"^https?://.*\.(png|jpg|jpeg|svg|webp)(\?.*)?$",
    "website_url": r"^https?://[a-zA-Z0-9\-\.]+\.[a-zA-Z]{2,}(/.*)?$",
    "linkedin_url": r"^https?://(www\.)?linkedin\.com/company/[A-Za-z0-9_\-]+/?$",
    "twitter_handle": r"^https?://(twitter\.com|x\.com)/[A-Za-z0-9_]{1,30}/?$",
    "facebook_url": r"^https?://(www\.)?facebook\.com/[A-Za-z0-9_.\-]+/?$",
    "instagram_url": r"^https?://(www\.)?instagram\.com/[A-Za-z0-9_.\-]+/?$",
    "marketing_video_url": r"^https?://(www\.)?youtube\.com/(c/[^/]+|@[^/]+|channel/[^/]+|user/[^/]+).*$",
}
# The item classes of these two patterns already contain ',' and white space,
# so "items separated by ', '" accepts exactly the strings made of class
# characters; they are written without the nested repeat so that a long
# non-matching cell cannot make the regex backtrack exponentially.
ORG_LIST_RE = r"[\w\s&.,\-/]+"
INVESTOR_LIST_RE = r"[\w\s&.,\-()]+"
# Items separated by ','.  Possessive repeats never step back, so a list of any
# length needs no stack; an item of PARTNER_LIST_RE may consist of spaces only.
COUNTRY_LIST_RE = r"^[A-Za-z\s]++(?:,[A-Za-z\s]++)*+$"
PARTNER_LIST_RE = r"^[A-Za-z0-9 &.\-()]++(?:,\s*+(?:(?<= )|(?=[A-Za-z0-9&.\-()]))[A-Za-z0-9 &.\-()]*+)*+$"
ASSOCIATION_LIST_RE = r"^[^,]++(?:,[^,]++)*+$"
NEWS_ITEM_RE = r"^\d{4}-\d{2}-\d{2}\s-\s.+\s-\shttps?://.+$"
FUNDING_ITEM_RE = r"^[A-Za-z0-9\s]+\s-\s\d{4}-\d{2}-\d{2}\s-\s\$?\d+(\.\d+)?[KMB]?$"


def _in(values) -> str:
    return "(" + ", ".join(S.q(v) for v in values) + ")"


class Row:
    """SQL references to the cells of one table, absent columns as null text."""

    def __init__(self, df: DataFrame):
        self.columns = frozenset(df.columns)

    def raw(self, name: str) -> str:
        return f"`{name}`" if name in self.columns else "CAST(NULL AS STRING)"

    def s(self, name: str) -> str:
        return S.strip(self.raw(name))

    def checked(self, name: str, rule: str, ok: str, value: str | None = None) -> str:
        """PASS/FAIL verdict, SKIPPED for a blank cell; value defaults to the stripped cell."""
        status = S.skip_blank(self.raw(name), S.pass_fail(ok))
        return S.verdict(name, rule, status, value if value is not None else self.s(name))


# How an audit hands over its table and verdicts; the roll-up of all audits takes the bare list.
Emit = Callable[[DataFrame, list[str]], Any]


def explode_verdicts(df: DataFrame, verdicts: list[str]) -> DataFrame:
    return df.selectExpr("company_id", f"explode(array({', '.join(verdicts)})) AS v").select(
        "company_id", "v.column_name", "v.rule", "v.status", "v.value"
    )


def audit_private_segment(profiles: DataFrame, as_of_year: int = 2026, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)

    def empty(n: str) -> str:
        return S.empty_cell(r.raw(n))

    def http(n: str) -> str:
        return f"(startswith({r.s(n)}, 'http://') OR startswith({r.s(n)}, 'https://'))"

    year = r.s("incorporation_year")
    year_int = f"CASE WHEN {year} RLIKE {S.q(FLOAT_RE)} THEN try_cast(try_cast({year} AS DOUBLE) AS BIGINT) END"
    level = S.strip(f"regexp_extract({r.s('decision_maker_access')}, '^([^,;]*)', 1)")
    v = [S.verdict(n, "non_empty", S.pass_fail(f"NOT {empty(n)}"), r.s(n)) for n in SEGMENT_REQUIRED]
    v += [
        S.verdict("incorporation_year", "year_range", S.pass_fail(f"{year_int} BETWEEN 1800 AND {as_of_year}"), year),
        S.verdict("overview_text", "min_length",
                  S.pass_fail(f"NOT {empty('overview_text')} AND length({r.s('overview_text')}) >= 10"), r.s("overview_text")),
        S.verdict("nature_of_company", "enum", S.pass_fail(f"{r.s('nature_of_company')} IN {_in(NATURE_VALUES)}"),
                  r.s("nature_of_company")),
        S.verdict("profitability_status", "enum",
                  S.pass_fail(f"{r.s('profitability_status')} IN {_in(PROFITABILITY_VALUES)}"), r.s("profitability_status")),
        S.verdict("website_url", "http", S.pass_fail(f"NOT {empty('website_url')} AND {http('website_url')}"), r.s("website_url")),
    ]
    v += [S.verdict(n, "optional_http", S.pass_fail(f"{empty(n)} OR coalesce({http(n)}, false)"), r.s(n))
          for n in ("linkedin_url", "ceo_linkedin_url")]
    v += [S.verdict(n, "optional_email", S.pass_fail(f"{empty(n)} OR {S.full(r.s(n), EMAIL_RE)}"), r.s(n))
          for n in ("primary_contact_email", "contact_person_email")]
    v.append(S.verdict(
        "decision_maker_access", "optional_level",
        S.pass_fail(f"{empty('decision_maker_access')} OR coalesce({level} IN {_in(ACCESS_LEVELS)}, false)"),
        r.s("decision_maker_access"),
    ))
    segment = profiles.filter(F.col("nature_of_company").isin(*PRIVATE_SEGMENT)) if "nature_of_company" in r.columns \
        else profiles.limit(0)
    return emit(segment, v)


def audit_signed_values(profiles: DataFrame, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)
    low = f"lower({r.s('annual_profit')})"
    zero_words = " OR ".join(f"contains({low}, {S.q(w)})" for w in ZERO_WORDS)
    def n(c: str) -> str:
        return S.first_number(r.s(c))

    v = [
        r.checked("annual_profit", "annual_profit",
                  f"{low} IN ('0', '0%', '0.0', '0.00') OR {zero_words} OR size({S.numbers(r.s('annual_profit'))}) > 0"),
        r.checked("yoy_growth_rate", "yoy_growth_rate", f"{n('yoy_growth_rate')} IS NOT NULL"),
        r.checked("net_promoter_score", "net_promoter_score",
                  f"try_cast({n('net_promoter_score')} AS BIGINT) BETWEEN -100 AND 100"),
        r.checked("burn_rate", "burn_rate", f"{n('burn_rate')} IS NOT NULL AND {n('burn_rate')} <> 0"),
    ]
    return emit(profiles, v)


def audit_bounds(profiles: DataFrame, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)
    def n(c: str) -> str:
        return S.first_number(r.s(c))

    sentiment = r.s("brand_sentiment_score")
    v = [r.checked(c, c, f"{n(c)} BETWEEN 0 AND 100") for c in PCT_BOUNDED]
    v += [
        r.checked("yoy_growth_rate", "yoy_growth_rate", f"{n('yoy_growth_rate')} IS NOT NULL"),
        r.checked("net_promoter_score", "net_promoter_score", f"{n('net_promoter_score')} BETWEEN -100 AND 100"),
        r.checked("brand_sentiment_score", "brand_sentiment_score",
                  f"lower({sentiment}) IN ('positive', 'neutral', 'negative') "
                  f"OR ({sentiment} RLIKE '^[0-9]{{1,3}}$' AND try_cast({sentiment} AS INT) <= 100)"),
    ]
    return emit(profiles, v)


def audit_dates(profiles: DataFrame, as_of_year: int = 2026, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)
    y = as_of_year
    def ys(c: str) -> str:
        return S.years(r.s(c))

    v = [r.checked(c, c, f"get({ys(c)}, 0) <= {y}") for c in PAST_YEAR_COLUMNS]
    v += [r.checked(c, c, f"get({ys(c)}, 0) BETWEEN 1900 AND {y}") for c in RECENT_YEAR_COLUMNS]
    v += [
        r.checked("innovation_roadmap", "innovation_roadmap",
                  f"size({ys('innovation_roadmap')}) > 0 AND forall({ys('innovation_roadmap')}, lv_x -> lv_x >= {y})"),
        r.checked("future_projections", "future_projections",
                  f"size({ys('future_projections')}) > 0 AND forall({ys('future_projections')}, lv_x -> lv_x > {y})"),
    ]
    t = f"lower({r.s('exit_strategy_history')})"
    exit_years = ys("exit_strategy_history")
    future, past = f"exists({exit_years}, lv_x -> lv_x > {y})", f"exists({exit_years}, lv_x -> lv_x <= {y})"
    exit_ok = (
        f"CASE WHEN contains({t}, 'plan') AND {future} THEN true WHEN contains({t}, 'acquir') AND {past} THEN true "
        f"WHEN {future} THEN false ELSE true END"
    )
    v.append(r.checked("exit_strategy_history", "exit_strategy_history", exit_ok))
    return emit(profiles, v)


def grade_ratios(profiles: DataFrame, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)

    def graded(c: str, status: str) -> str:
        return S.verdict(c, c, S.skip_blank(r.raw(c), status), r.s(c))

    def n(c: str) -> str:
        return S.first_number(r.s(c))

    cac, burn, churn = n("cac_ltv_ratio"), n("burn_multiplier"), n("churn_rate")
    turnover, conc, rnd = n("employee_turnover"), n("customer_concentration_risk"), n("r_and_d_investment")
    churn_text = f"regexp_replace({r.s('churn_rate')}, '[<>]', '')"
    pay = r.s("fixed_vs_variable_pay")
    pay_re = r"^(\d{1,3}):(\d{1,3})$"
    pay_a = f"try_cast(regexp_extract({pay}, {S.q(pay_re)}, 1) AS INT)"
    pay_b = f"try_cast(regexp_extract({pay}, {S.q(pay_re)}, 2) AS INT)"
    v = [
        graded("cac_ltv_ratio", S.grade([
            (f"{cac} IS NULL OR {cac} < 0 OR {cac} > 1", "FAIL"), (f"{cac} = 1", "WARNING"),
            (f"{cac} BETWEEN 0.2 AND 0.5 OR {cac} = 0", "PASS")], "WARNING")),
        graded("burn_multiplier", S.grade([
            (f"{burn} IS NULL OR {burn} < 0", "FAIL"), (f"{burn} = 0", "PASS"), (f"{burn} <= 1.5", "ACCEPTABLE"),
            (f"{burn} < 2", "WARNING")], "FAIL")),
        graded("churn_rate", S.grade([
            (f"NOT {S.full(churn_text, r'-?\d{1,3}(\.\d{1,2})?%?')}", "FAIL"),
            (f"{churn} < 0 OR {churn} >= 100", "FAIL"), (f"{churn} = 5", "WARNING")], "PASS")),
        graded("employee_turnover", S.grade([
            (f"{turnover} IS NULL OR {turnover} < 0 OR {turnover} >= 100", "FAIL"), (f"{turnover} = 20", "WARNING")],
            "PASS")),
        graded("customer_concentration_risk", S.grade([
            (f"{conc} IS NULL OR {conc} < 0 OR {conc} >= 100", "FAIL"), (f"{conc} = 50", "WARNING")], "PASS")),
        graded("fixed_vs_variable_pay", S.grade([
            (f"lower({pay}) = 'fixed only'", "ACCEPTABLE"), (f"NOT {S.full(pay, r'\d{1,3}:\d{1,3}')}", "FAIL"),
            (f"{pay_a} = 0 AND {pay_b} = 100", "WARNING"), (f"{pay_a} = 100 AND {pay_b} = 0", "ACCEPTABLE"),
            (f"{pay_a} + {pay_b} <> 100", "FAIL")], "PASS")),
        graded("r_and_d_investment", S.grade([
            (f"{rnd} < 0", "FAIL"), (f"{rnd} = 0 OR {rnd} = 100", "WARNING"), (f"{rnd} > 100", "ACCEPTABLE")], "PASS")),
    ]
    return emit(profiles, v)


def grade_margins(profiles: DataFrame) -> DataFrame:
    """Grade spending share, margins and payback time; a cell without a number passes."""
    r = Row(profiles)

    def graded(c: str, *branches: tuple[str, str]) -> str:
        n = S.first_number(r.s(c))
        status = S.grade([(cond.format(n=n), name) for cond, name in branches], "PASS")
        return S.verdict(c, c, S.skip_blank(r.raw(c), status), r.s(c))

    margin = (("{n} = 0", "ACCEPTABLE"), ("{n} = -100 OR {n} = 100", "WARNING"))
    payback = r.s("customer_payback_period")
    v = [
        graded("sales_marketing_spend_pct", ("{n} = 0 OR {n} = 100", "WARNING"), ("{n} > 100", "ACCEPTABLE")),
        graded("operating_margin_pct", *margin),
        graded("net_margin_pct", *margin),
        graded("ebitda_margin_pct", ("{n} = 0", "ACCEPTABLE"), ("{n} = -100 OR {n} > 100", "WARNING")),
        graded(
            "customer_payback_period",
            (f"contains({payback}, '∞') OR contains(lower({payback}), 'inf')", "FAIL"),
            ("{n} = 0 OR {n} >= 24", "WARNING"),
            ("{n} = 12", "ACCEPTABLE"),
        ),
    ]
    return explode_verdicts(profiles, v).drop("rule")


def handle_url_sql(raw: str) -> str:
    """A Twitter handle as an ``x.com`` URL; values starting with ``http`` are kept."""
    s = S.strip(raw)
    return f"CASE WHEN startswith({s}, 'http') THEN {s} ELSE concat('https://x.com/', regexp_replace({s}, '^@', '')) END"


def audit_url_formats(profiles: DataFrame, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)
    v = []
    for name, pattern in URL_SHAPES.items():
        url = r.s(name)
        if name == "twitter_handle":
            url = f"CASE WHEN {url} <> '' THEN {handle_url_sql(r.raw(name))} ELSE {url} END"
        v.append(S.verdict(name, "format", S.skip_blank(r.raw(name), S.pass_fail(S.full(url, pattern))), url))
        if name == "linkedin_url":
            v.append(S.verdict(name, "not_person",
                               S.skip_blank(r.raw(name), S.pass_fail(f"NOT coalesce(contains({url}, '/in/'), false)")), url))
    return emit(profiles, v)


def audit_list_formats(profiles: DataFrame, emit: Emit = explode_verdicts) -> DataFrame:
    r = Row(profiles)

    def lst(name: str, ok: str) -> str:
        return r.checked(name, "list_format", ok)

    s = r.s
    v = [
        lst("operating_countries", S.full(s("operating_countries"), COUNTRY_LIST_RE, unicode=True)),
        lst("office_locations",
            f"size({S.items(s('office_locations'), ';')}) > 0 AND "
            f"forall({S.items(s('office_locations'), ';')}, lv_o -> size({S.items('lv_o', ',')}) >= 2)"),
        lst("focus_sectors", f"contains({s('focus_sectors')}, ',')"),
        lst("key_competitors", S.full(s("key_competitors"), ORG_LIST_RE, unicode=True)),
        lst("technology_partners", S.full(s("technology_partners"), ORG_LIST_RE, unicode=True)),
        lst("key_investors", S.full(s("key_investors"), INVESTOR_LIST_RE, unicode=True)),
        lst("recent_news", f"forall({S.items(s('recent_news'), ';')}, lv_o -> {S.full('lv_o', NEWS_ITEM_RE, unicode=True)})"),
        lst("recent_funding_rounds",
            f"forall({S.items(s('recent_funding_rounds'), ',')}, lv_o -> {S.full('lv_o', FUNDING_ITEM_RE, unicode=True)})"),
        lst("tech_stack", f"contains({s('tech_stack')}, ',') AND size({S.items(s('tech_stack'), ',')}) >= 2"),
        lst("partnership_ecosystem", S.full(s("partnership_ecosystem"), PARTNER_LIST_RE, unicode=True)),
        lst("industry_associations",
            f"{S.full(s('industry_associations'), ASSOCIATION_LIST_RE, unicode=True)} "
            f"AND NOT endswith({s('industry_associations')}, ',') AND NOT contains({s('industry_associations')}, '/')"),
    ]
    return emit(profiles, v)
