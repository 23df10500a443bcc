"""Merged companies, money benchmarks and confidence of golden values against plain Python versions."""

from __future__ import annotations

import re
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from claimforge.functions.text import MISSING_TOKENS
from claimforge.operators import companies
from claimforge.plans import jobs
from claimforge.plans.context import Inputs
from claimforge.sources.tables import SCHEMAS, read_table
from tests import builders as b

UNITS = {"K": 3, "THOUSAND": 3, "M": 6, "MN": 6, "MILLION": 6, "CR": 7, "CRORE": 7, "B": 9, "BN": 9, "BILLION": 9, "T": 12, "TRILLION": 12}


def money(cell):
    text = (cell or "").replace(",", "").replace("`", "").strip().upper()
    found = re.search(r"[0-9]+(\.[0-9]+)?", text)
    currency = "INR" if "INR" in text or "₹" in text else "USD"
    if not found:
        return (Decimal("0.00"), currency) if re.search("ZERO|BREAK-?EVEN", text) else None
    unit = re.match(r"\s*([^\W\d_]*)", text[found.end() :]).group(1)
    amount = Decimal(found.group()) * 10 ** UNITS.get(unit, 0)
    if text.startswith("-") or text[: found.start()].endswith("-"):
        amount = -amount
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP), currency


def test_amounts_written_in_many_ways(spark):
    cells = [
        "$760M", "1,000-5,000", "-3.5 Cr INR", "₹ 12 crore", "USD -7.005", "2.5bn", "5 mnemonic", "4 Kilo", "`9 thousand`", "1.23456789T", "0.125",
        "break-even", "Zero", "n/a", None, "", "loss of 3 million", "10 m2", "- 5", "7k", "۳", "1e5",
    ]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", companies.read_money("c").alias("m")).collect()
    assert {r.c: r.m and tuple(r.m) for r in rows} == {c: money(c) for c in cells}


def test_benchmarks_match_counting_peers(spark, small_dir):
    groups = defaultdict(list)
    for r in read_table(spark, small_dir, "profiles").collect():
        category = (r.category or "").replace(",", "").replace("`", "").strip().lower()
        for metric in companies.MONEY_COLUMNS:
            if category not in MISSING_TOKENS and money(r[metric]):
                amount, currency = money(r[metric])
                groups[metric, currency, category].append((r.company_id, amount))
    wanted = {}
    for (metric, currency, _), members in groups.items():
        for company, amount in members:
            others = len(members) - 1
            smaller = sum(a < amount for _, a in members)
            wanted[company, metric] = (amount, currency, others, pytest.approx(smaller / others) if others else None)
    rows = jobs.benchmark_profiles(spark, small_dir).collect()
    assert len(rows) == len(wanted) > 50
    assert {(r.company_id, r.metric): (r.amount, r.currency, r.peers, r.percentile) for r in rows} == wanted


def test_repeated_submissions_become_one_company(spark):
    people = [(1, "Acme ", "US"), (2, "ACME", " us "), (3, "acme", None), (4, "Bolt", "DE"), (5, "bolt", "FR"), (6, "", None), (7, " ", None), (8, "Solo", None)]
    entities = spark.createDataFrame([(i, n, c, b.T0, "batch") for i, n, c in people], SCHEMAS["entities"])
    docs = b.payloads(spark, [
        (1, 1, "groq", 0, [b.row(1, "old"), b.row(2, "Rome")], None),
        (2, 3, "groq", 9, [b.row(1, "newest")], None),
        (3, 2, "gemini", 5, [b.row(3, "a;b;c")], None),
        (4, 5, "groq", 0, [b.row(1, "Bolt FR")], None),
    ])
    folder = tempfile.mkdtemp(prefix="claimforge-test-")
    for name, df in {"entities": entities, "payloads": docs, "field_catalog": b.raw_catalog(spark)}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    rows = jobs.merge_duplicate_entities(spark, folder).collect()
    assert {(r.company_id, tuple(r.entity_ids)) for r in rows} == {(1, (1, 2, 3)), (4, (4,)), (5, (5,)), (6, (6,)), (7, (7,)), (8, (8,))}
    assert len(rows) == 6 * 7
    values = {(r.company_id, r.field_id): r.value for r in rows}
    assert (values[1, 1], values[1, 2], values[1, 3], values[5, 1], values[4, 1]) == ("newest", "Not Found", "a;b;c", "Bolt FR", "Not Found")
    assert [tuple(r.entity_ids) for r in companies.conflicting_names(entities).collect()] == [(4, 5)]


def slow_confidence(claims, golden, categories):
    def norm(v):
        return " ".join(v.split()).upper()

    def missing(v):
        return v is None or v.strip().lower() in MISSING_TOKENS

    votes = {(c.entity_id, c.field_id, c.provider, norm(c.value)) for c in claims if c.field_id in categories and not missing(c.value)}
    pairs = defaultdict(list)
    for entity, field, provider, value in votes:
        pairs[entity, field].append((provider, value))
    trust = {(p, categories[f]): 0.5 for _, f, p, _ in votes}

    def share(pair, value):
        field = categories[pair[1]]
        return sum(trust[p, field] for p, v in pairs[pair] if v == value) / sum(trust[p, field] for p, _ in pairs[pair])

    while True:
        sums, counts = defaultdict(float), defaultdict(int)
        for pair, given in pairs.items():
            if len({p for p, _ in given}) > 1:
                for p, v in given:
                    sums[p, categories[pair[1]]] += share(pair, v)
                    counts[p, categories[pair[1]]] += 1
        new = {k: (1 + sums[k]) / (2 + counts[k]) for k in trust}
        done = max(abs(new[k] - trust[k]) for k in trust) <= 1e-9
        trust = new
        if done:
            break
    return {
        (g.entity_id, g.field_id): (
            pytest.approx(share((g.entity_id, g.field_id), norm(g.value)), abs=1e-9),
            len({p for p, v in pairs[g.entity_id, g.field_id] if v == norm(g.value)}), len({p for p, _ in pairs[g.entity_id, g.field_id]}),
        )
        for g in golden if not missing(g.value)
    }, trust


def test_confidence_matches_rounds_over_all_votes(spark, tiny_dir):
    inp = Inputs(spark, tiny_dir)
    categories = {f.field_id: f.category for f in inp.catalog.fields}
    wanted, trust = slow_confidence(inp.claims.collect(), inp.golden.collect(), categories)
    rows = jobs.score_golden_confidence(spark, tiny_dir).collect()
    assert {(r.entity_id, r.field_id): (r.confidence, r.supporters, r.providers) for r in rows} == wanted and len(rows) == len(wanted) > 100
    got = {(r.provider, r.category): r.trust for r in jobs.provider_trust(spark, tiny_dir).collect()}
    assert got == {k: pytest.approx(v, abs=1e-8) for k, v in trust.items()}
