"""Table contracts, the roll-up of all audits, changed catalogs and fenced replies."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from claimforge.functions.text import unfence
from claimforge.operators import audits
from claimforge.operators.catalog import load_catalog
from claimforge.plans import jobs
from claimforge.sources.tables import read_table
from tests import builders as b


def test_a_part_file_without_a_column_fails_the_contract(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="claimforge-test-")
    for name in ("profiles", "field_catalog", "golden_exports"):
        read_table(spark, tiny_dir, name).write.parquet(f"{folder}/{name}.parquet")
    verdicts = {(r.table_name, r.check): (r.status, r.detail) for r in jobs.check_table_contract(spark, folder).collect()}
    assert verdicts["golden_exports", "has_columns"] == ("PASS", "")
    read_table(spark, tiny_dir, "golden_exports").limit(3).drop("source", "a_c").write.mode("append").parquet(f"{folder}/golden_exports.parquet")
    verdicts = {(r.table_name, r.check): (r.status, r.detail) for r in jobs.check_table_contract(spark, folder).collect()}
    assert verdicts["golden_exports", "has_columns"] == ("FAIL", "a_c, source")
    assert verdicts["profiles", "has_columns"] == ("PASS", "")


def test_the_roll_up_counts_what_the_audits_say(spark, tiny_dir):
    profiles = read_table(spark, tiny_dir, "profiles")
    singles = {**audits.RULE_AUDITS, "audit_mix_totals": audits.audit_mix_totals, "audit_lengths": audits.audit_lengths}
    wanted = Counter((name, r.column_name, r.rule, r.status) for name, fn in singles.items() for r in fn(profiles).collect())
    rows = jobs.audit_verdict_summary(spark, tiny_dir).collect()
    assert {(r.audit, r.column_name, r.rule, r.status): r.rows for r in rows} == wanted
    totals = Counter()
    for (audit, column, rule, _), n in wanted.items():
        totals[audit, column, rule] += n
    assert all(abs(r.share - r.rows / totals[r.audit, r.column_name, r.rule]) < 1e-12 for r in rows)


def test_a_changed_catalog_is_read_again(spark):
    folder = tempfile.mkdtemp(prefix="claimforge-test-")
    b.raw_catalog(spark).coalesce(1).write.parquet(f"{folder}/field_catalog.parquet")
    assert len(load_catalog(spark, folder).fields) == 7
    b.raw_catalog(spark, b.SMALL_CATALOG[:5]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/field_catalog.parquet")
    assert len(load_catalog(spark, folder).fields) == 5


def test_fences_on_one_line(spark):
    texts = {
        "```1999```": "1999", " ```json {\"a\": 1}``` ": '{"a": 1}', "```text\n5\n```": "5", "```text 7```": "7", "```textile mill```": "textile mill",
        "``` ```": "", "plain": "plain", "```open": "```open", "a ```b```": "a ```b```",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unfence("t").alias("u")).collect()
    assert {r.t: r.u for r in rows} == texts


def test_a_blank_handle_has_no_address(spark):
    df = spark.createDataFrame([(1, " "), (2, None), (3, "@acme")], "company_id long, twitter_handle string")
    rows = audits.audit_url_formats(df).filter(F.col("column_name") == "twitter_handle").collect()
    assert {r.company_id: (r.status, r.value) for r in rows} == {1: ("SKIPPED", ""), 2: ("SKIPPED", None), 3: ("PASS", "https://x.com/acme")}
