"""Remote calls: model requests and URL probes, run on executors in Arrow batches.

Both calls are side effects, so each distinct request is sent once: requests
are de-duplicated by key, already-stored answers are reused (an anti-join
against the stored replies), and the partition count caps the concurrency per
provider or host.  Callers supply the client; the library holds no keys.
"""

from __future__ import annotations

import concurrent.futures
import functools
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.text import normalize_provider, strip
from claimforge.operators.audits import cell, handle_to_url

REPLY_SCHEMA = (
    "request_key string, kind string, entity_id bigint, provider string, field_id bigint, "
    "response_text string, error string, replayed boolean"
)

# A model client: (provider, prompt, temperature) -> reply text; raising means the call failed.
ModelClient = Callable[[str, str, float], str]


def _call_batches(client_factory: Callable[[], ModelClient]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            texts, errors = [], []
            for provider, prompt in zip(pdf["provider"], pdf["prompt"]):
                try:
                    texts.append(client(provider, prompt, 0.0))
                    errors.append(None)
                except Exception as exc:  # one failing call must not stop the others
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "request_key": pdf["request_key"], "kind": pdf["kind"], "entity_id": pdf["entity_id"],
                    "provider": pdf["provider"], "field_id": pdf["field_id"], "response_text": texts,
                    "error": errors, "replayed": False,
                }
            )

    return run


def enrich(
    requests: DataFrame,
    stored: DataFrame,
    client_factory: Callable[[], ModelClient] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Reply text or error per request: stored successful replies are replayed, the rest are sent.

    ``stored`` holds earlier replies (kind, entity_id, provider, field_id,
    requested_at, response_id, response_text, error).  Without a client, unsent
    requests get the error ``no model client configured``.  Every provider's calls
    are spread over all tasks; at most ``partitions`` calls run at once.
    """
    keys = ["kind", "entity_id", "provider", "field_id"]
    # Requests without a field (generate, reconcile) match on field -1.
    join_keys = ["kind", "entity_id", "provider", "_field"]
    ok = stored.filter(F.col("error").isNull() & F.col("response_text").isNotNull()).select(
        "kind", "entity_id", normalize_provider("provider").alias("provider"),
        F.coalesce(F.col("field_id").cast("bigint"), F.lit(-1)).alias("_field"),
        "requested_at", "response_id", "response_text",
    )
    latest_ok = ok.groupBy(*join_keys).agg(
        F.max_by("response_text", F.struct("requested_at", "response_id")).alias("response_text")
    )
    reqs = requests.dropDuplicates(["request_key"]).withColumn("_field", F.coalesce(F.col("field_id"), F.lit(-1)))
    replayed = reqs.join(latest_ok, join_keys, "inner").select(
        "request_key", *keys, "response_text", F.lit(None).cast("string").alias("error"), F.lit(True).alias("replayed")
    )
    todo = reqs.join(latest_ok.select(*join_keys), join_keys, "left_anti").drop("_field")
    if client_factory is None:
        sent = todo.select(
            "request_key", *keys, F.lit(None).cast("string").alias("response_text"),
            F.lit("no model client configured").alias("error"), F.lit(False).alias("replayed"),
        )
    else:
        sent = todo.repartition(partitions, "request_key").mapInPandas(_call_batches(client_factory), REPLY_SCHEMA)
    return replayed.unionByName(sent)


# -- URL probes -----------------------------------------------------------------------------------

URL_COLUMNS = (
    "logo_url", "website_url", "linkedin_url", "facebook_url", "instagram_url", "marketing_video_url", "twitter_handle",
)
FETCH_SCHEMA = (
    "url string, status_code int, final_url string, content_type string, body_head string, error string, elapsed_ms int"
)


def profile_urls(profiles: DataFrame) -> DataFrame:
    """Distinct non-blank company URLs of the wide table (handles turned into x.com URLs)."""
    urls = F.array(
        *[
            (handle_to_url(cell(profiles, c)) if c == "twitter_handle" else strip(cell(profiles, c)))
            for c in URL_COLUMNS
        ]
    )
    raw = F.array(*[strip(cell(profiles, c)) for c in URL_COLUMNS])
    pairs = F.arrays_zip(raw.alias("raw"), urls.alias("url"))
    return (
        profiles.select(F.explode(pairs).alias("p"))
        .filter(F.col("p.raw").isNotNull() & (F.col("p.raw") != ""))
        .select(F.col("p.url").alias("url"))
        .distinct()
    )


@functools.cache
def web_opener() -> urllib.request.OpenerDirector:
    """One opener for all fetches of a process: loading the trusted certificates takes far longer than a request."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler(), urllib.request.HTTPHandler(), urllib.request.HTTPSHandler(), urllib.request.UnknownHandler(),
        urllib.request.HTTPRedirectHandler(), urllib.request.HTTPErrorProcessor(), urllib.request.HTTPDefaultErrorHandler(),
    ):
        opener.add_handler(handler)
    return opener


def http_fetch(url: str, timeout: float = 2.0, max_bytes: int = 4096) -> dict:
    """Fetch the first bytes of an HTTP or HTTPS URL; errors are reported, never raised.

    Other schemes, which could name local files, are a ``network`` error, also after a redirect.
    """
    import time

    start = time.monotonic()
    try:
        with web_opener().open(url, timeout=timeout) as resp:
            body = resp.read(max_bytes).decode("utf-8", errors="replace")
            return {
                "status_code": resp.status, "final_url": resp.geturl(), "content_type": resp.headers.get("Content-Type"),
                "body_head": body, "error": None, "elapsed_ms": int((time.monotonic() - start) * 1000),
            }
    except urllib.error.HTTPError as exc:
        return {"status_code": exc.code, "final_url": url, "content_type": None, "body_head": None,
                "error": None, "elapsed_ms": int((time.monotonic() - start) * 1000)}
    except TimeoutError:
        return {"status_code": None, "final_url": None, "content_type": None, "body_head": None,
                "error": "timeout", "elapsed_ms": int((time.monotonic() - start) * 1000)}
    except Exception:
        return {"status_code": None, "final_url": None, "content_type": None, "body_head": None,
                "error": "network", "elapsed_ms": int((time.monotonic() - start) * 1000)}


def probe_urls(urls: DataFrame, fetcher: Callable[[str], dict] = http_fetch, partitions: int = 64,
               threads: int = 8) -> DataFrame:
    """Fetch each distinct URL once; a host's URLs are spread over all tasks.

    At most ``partitions * threads`` fetches run at once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with concurrent.futures.ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                results = list(pool.map(fetcher, pdf["url"]))
                out = pd.DataFrame(results, columns=["status_code", "final_url", "content_type", "body_head", "error", "elapsed_ms"])
                out.insert(0, "url", pdf["url"].values)
                out["status_code"] = out["status_code"].astype("Int32")
                out["elapsed_ms"] = out["elapsed_ms"].astype("Int32")
                yield out

    return (
        urls.select("url").distinct().repartition(partitions, "url").mapInPandas(run, FETCH_SCHEMA)
        .withColumn("fetched_at", F.current_timestamp())
    )


RESTRICTED_WORDS = ("private", "login", "suspended", "terminated")


def url_liveness(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Classify each URL by its latest recorded fetch (and the feed variants of it)."""
    latest = fetches.groupBy("url").agg(
        F.max_by(F.struct("status_code", "final_url", "body_head", "error"), F.struct("fetched_at", "fetch_id")).alias("f")
    )
    base = F.regexp_replace("url", "/$", "")
    with_feeds = urls.select(
        "url", F.concat(base, F.lit("/feed")).alias("feed_url"), F.concat(base, F.lit("/rss")).alias("rss_url")
    )
    feed = latest.select(F.col("url").alias("feed_url"), (F.col("f.status_code") == 200).alias("feed_ok"))
    rss = latest.select(F.col("url").alias("rss_url"), (F.col("f.status_code") == 200).alias("rss_ok"))
    j = with_feeds.join(latest, "url", "left").join(feed, "feed_url", "left").join(rss, "rss_url", "left")
    scheme_ok = F.col("url").startswith("http://") | F.col("url").startswith("https://")
    fetched = F.col("f").isNotNull()
    known = scheme_ok & fetched
    status = F.col("f.status_code")
    ok = F.coalesce(status == 200, F.lit(False))
    body = F.lower(F.coalesce(F.col("f.body_head"), F.lit("")))

    def flag(c):
        return F.when(known, c)

    return j.select(
        "url",
        scheme_ok.alias("scheme_ok"),
        F.when(scheme_ok, fetched).alias("fetched"),
        flag(ok).alias("ok"),
        flag(F.coalesce(status.isin(401, 403, 404), F.lit(False)) | F.col("f.error").isNotNull()).alias("failed"),
        flag(ok & F.coalesce((F.col("f.final_url") != "") & (F.col("f.final_url") != F.col("url")), F.lit(False))).alias("redirected"),
        flag(F.col("f.error").isNotNull()).alias("network_error"),
        flag(F.exists(F.array(*[F.lit(w) for w in RESTRICTED_WORDS]), lambda w: body.contains(w))).alias("restricted"),
        flag(ok & (F.coalesce("feed_ok", F.lit(False)) | F.coalesce("rss_ok", F.lit(False)))).alias("has_feed"),
        F.when(known, F.when(ok, F.lit("WARNING")).otherwise(F.lit("FAIL"))).alias("inactivity"),
    )
