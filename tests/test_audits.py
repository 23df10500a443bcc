from __future__ import annotations

from claimforge.operators import audits


def profiles(spark, rows: list[dict]):
    cols = sorted({k for r in rows for k in r if k != "company_id"})
    data = [tuple([r["company_id"]] + [r.get(c) for c in cols]) for r in rows]
    schema = "company_id bigint, " + ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame(data, schema)


def status(df, company_id, column, rule=None):
    for r in df.collect():
        if r.company_id == company_id and r.column_name == column and (rule is None or r.rule == rule):
            return r.status
    return None


def test_extremes_do_not_scale_suffixes(spark):
    p = profiles(spark, [{"company_id": 1, "name": "A", "valuation": "$760M"}, {"company_id": 2, "name": "B", "valuation": "$3.4B"}])
    got = {(r.column_name, r.extreme): r for r in audits.column_extremes(p).collect()}
    assert got[("valuation", "max")].value == "$760M"
    assert got[("valuation", "max")].number == 760.0


def test_nps_truncation_differs_between_audits(spark):
    p = profiles(spark, [{"company_id": 1, "net_promoter_score": "-100.5"}])
    assert status(audits.audit_signed_values(p), 1, "net_promoter_score") == "PASS"
    assert status(audits.audit_bounds(p), 1, "net_promoter_score") == "FAIL"


def test_mix_totals(spark):
    p = profiles(spark, [
        {"company_id": 1, "revenue_mix": "70% / 30%"},
        {"company_id": 2, "revenue_mix": "70-30"},
        {"company_id": 3, "revenue_mix": "100%"},
        {"company_id": 4, "revenue_mix": "  "},
    ])
    got = {r.company_id: (r.status, r.reason) for r in audits.audit_mix_totals(p).collect()}
    assert got == {1: ("PASS", "ok"), 2: ("FAIL", "under_100"), 3: ("FAIL", "too_few_parts"), 4: ("SKIPPED", None)}


def test_dates(spark):
    p = profiles(spark, [
        {"company_id": 1, "incorporation_year": "1799", "exit_strategy_history": "IPO 2030"},
        {"company_id": 2, "incorporation_year": "Founded in 1998", "exit_strategy_history": "IPO planned 2030"},
    ])
    d = audits.audit_dates(p, as_of_year=2026)
    assert status(d, 1, "incorporation_year") == "FAIL"
    assert status(d, 2, "incorporation_year") == "PASS"
    assert status(d, 1, "exit_strategy_history") == "FAIL"
    assert status(d, 2, "exit_strategy_history") == "PASS"


def test_ratio_grades(spark):
    p = profiles(spark, [
        {"company_id": 1, "cac_ltv_ratio": "3:1", "fixed_vs_variable_pay": "0:100", "churn_rate": "5%"},
        {"company_id": 2, "cac_ltv_ratio": "0.3", "fixed_vs_variable_pay": "Fixed only", "churn_rate": "<2.5%"},
        {"company_id": 3, "cac_ltv_ratio": "1", "fixed_vs_variable_pay": "60:30", "churn_rate": "about 3"},
    ])
    g = audits.grade_ratios(p)
    assert [status(g, i, "cac_ltv_ratio") for i in (1, 2, 3)] == ["FAIL", "PASS", "WARNING"]
    assert [status(g, i, "fixed_vs_variable_pay") for i in (1, 2, 3)] == ["WARNING", "ACCEPTABLE", "FAIL"]
    assert [status(g, i, "churn_rate") for i in (1, 2, 3)] == ["WARNING", "PASS", "FAIL"]


def test_url_shapes_and_lists(spark):
    p = profiles(spark, [{
        "company_id": 1, "twitter_handle": "@acme_co", "linkedin_url": "https://www.linkedin.com/in/jane",
        "office_locations": "Lima, Peru; Pune, India", "tech_stack": "Python",
    }])
    u = audits.audit_url_formats(p)
    assert status(u, 1, "twitter_handle") == "PASS"
    assert status(u, 1, "linkedin_url", "not_person") == "FAIL"
    lists = audits.audit_list_formats(p)
    assert status(lists, 1, "office_locations") == "PASS"
    assert status(lists, 1, "tech_stack") == "FAIL"


def test_long_list_cell_does_not_backtrack(spark):
    # A long list ending in a character outside the item class must fail quickly.
    cell = ", ".join(["Acme Widgets"] * 2000) + " !"
    p = profiles(spark, [{"company_id": 1, "key_competitors": cell}])
    assert status(audits.audit_list_formats(p), 1, "key_competitors") == "FAIL"


def test_confusable_groups(spark):
    p = profiles(spark, [
        {"company_id": 1, "name": "Nova Labs", "category": "SMB"},
        {"company_id": 2, "name": "nova labs", "category": "SMB"},
        {"company_id": 3, "name": "Orbit Capital", "category": "VC"},
    ])
    got = {r.group_id: r for r in audits.audit_confusable_entities(p).collect()}
    assert got["labs"].status == "FAIL" and got["labs"].varies is False and got["labs"].unique_names is True
    assert got["capital"].status == "SKIPPED"
