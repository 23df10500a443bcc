from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from claimforge.operators import enrich, reshape
from claimforge.operators import responses as R
from claimforge.sources.tables import SCHEMAS


def test_company_ids_reuse_and_number_in_order(spark):
    lines = spark.createDataFrame(
        [(5, " Beta ", "1"), (1, "Gamma", "1"), (3, "Alpha", "1"), (9, "Beta", "2"), (7, " ", "1"), (8, "Delta", "1")],
        "line_no bigint, company_name string, id string",
    )
    store = spark.createDataFrame(
        [(10, "Alpha", None, "{}", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)),
         (4, " Alpha ", None, "{}", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
        SCHEMAS["record_store"],
    )
    got = {r.company_name: (r.company_id, r.reused, r.first_line_no) for r in reshape.assign_company_ids(lines, store).collect()}
    assert got == {"Alpha": (4, True, 3), "Gamma": (11, False, 1), "Beta": (12, False, 5), "Delta": (13, False, 8)}
    stored_again = store.unionByName(
        spark.createDataFrame([(v[0], k, None, "{}", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 1))
                               for k, v in got.items() if not v[1]], SCHEMAS["record_store"])
    )
    again = {r.company_name: (r.company_id, r.reused) for r in reshape.assign_company_ids(lines, stored_again).collect()}
    assert all(again[k] == (v[0], True) for k, v in got.items())


def test_url_liveness_flags(spark):
    urls = spark.createDataFrame([("https://a.test/",), ("https://b.test",), ("ftp://c.test",), ("https://d.test",)], "url string")
    t = dt.datetime(2026, 3, 1)
    fetches = spark.createDataFrame(
        [
            (1, "https://a.test/", t, 404, None, None, None, None, 10),
            (2, "https://a.test/", t + dt.timedelta(days=1), 200, "https://a.test/home", None, "<p>please login</p>", None, 10),
            (3, "https://a.test/feed", t, 200, None, None, None, None, 10),
            (4, "https://b.test", t, None, None, None, None, "network", 10),
        ],
        SCHEMAS["url_fetches"],
    )
    got = {r.url: r for r in enrich.url_liveness(urls, fetches).collect()}
    a = got["https://a.test/"]
    assert (a.ok, a.failed, a.redirected, a.restricted, a.has_feed, a.inactivity) == (True, False, True, True, True, "WARNING")
    b = got["https://b.test"]
    assert (b.ok, b.failed, b.network_error, b.inactivity) == (False, True, True, "FAIL")
    assert got["ftp://c.test"].scheme_ok is False and got["ftp://c.test"].fetched is None
    assert got["https://d.test"].fetched is False and got["https://d.test"].ok is None


def test_latency_quantiles_are_observed_and_close_in_rank(spark):
    t = dt.datetime(2026, 1, 1)
    data = [(i, "k", 1, "c", " Groq ", "generate", None, 1, "m", t, t + dt.timedelta(seconds=(i * 37) % 101 + 0.5), "x", None)
            for i in range(1, 400)]
    data.append((1, "k", 1, "c", " Groq ", "generate", None, 1, "m", t, t + dt.timedelta(seconds=37.5), "x", None))  # a copy
    df = spark.createDataFrame(data, SCHEMAS["responses"])
    row = R.latency_quantiles(df).collect()[0]
    assert row.provider == "groq" and row.requests == 399 and row.errors == 0
    lat = sorted(((i * 37) % 101 + 0.5) for i in range(1, 400))
    n = len(lat)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(lat) if v == got]
        assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)
    assert row.max_latency == max(lat)


def test_resume_lists_only_unanswered_requests(spark):
    t = dt.datetime(2026, 1, 1)
    entities = spark.createDataFrame([(1, "A", None, t, "b"), (2, "B", None, t, "b")], SCHEMAS["entities"])
    responses = spark.createDataFrame(
        [
            (1, "k1", 1, "A", "groq", "generate", None, 1, "m", t, t, "table", None),
            (2, "k2", 1, "A", "gemini", "generate", None, 1, "m", t, None, None, "timeout"),
            (3, "k2", 1, "A", "gemini", "generate", None, 2, "m", t + dt.timedelta(hours=1), None, None, "rate limit"),
            (4, "k3", 1, "A", "Groq", "generate", None, 2, "m", t + dt.timedelta(hours=2), None, None, "late failure"),
        ],
        SCHEMAS["responses"],
    )
    got = sorted(tuple(r) for r in R.resume_pending(entities, responses).collect())
    assert got == sorted([
        (1, "baseten", 0, None), (1, "gemini", 2, "rate limit"),
        (2, "groq", 0, None), (2, "baseten", 0, None), (2, "gemini", 0, None),
    ])
    assert R.resume_pending(entities, responses).filter(F.col("entity_id") == 1).count() == 2
