"""Plan checks: no Python in the core jobs, filters and pruning reach the scan."""

from __future__ import annotations

from claimforge.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, small_dir):
    for name in ("consolidate_payloads", "relaxed_claim_issues", "check_values", "validate_golden",
                 "audit_private_segment", "audit_dates", "column_extremes", "summarize_issues"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.superseded_payloads(spark, small_dir))
    assert "rows:" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_golden_pick_is_a_partial_top_one(spark, small_dir):
    plan = plan_of(jobs.consolidate_payloads(spark, small_dir))
    assert "WindowGroupLimit" in plan
