"""Request lists and parallel HTTP fetches.

The request list is a DataFrame (one row per run and period), so it is
built on the executors.  Fetching runs in ``mapInPandas`` over a
repartitioned request list: the number of partitions bounds how many
requests are in flight at once.  Answers are handed on in small batches, so
a task holds a few of them, not all.  A transport is a picklable callable
``(url, headers, timeout) -> (status, body)`` that raises on a lost
connection; the default one uses the standard library.  Every request gets a
timeout, and a failure is recorded as a row instead of stopping the others.
"""

from __future__ import annotations

import datetime
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[str, dict, float], tuple[int, str]]

# Statuses worth a second attempt: throttling and server-side failures.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# A task hands its answers on once they are this many, or hold this many characters.
BATCH_ROWS = 1_000
BATCH_CHARS = 4_000_000

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("year_requested", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def request_manifest(runs: DataFrame, placeholder: str = "{year}") -> DataFrame:
    """One row per run and year y with year_from <= y < year_to.

    The URL is the run's template with every ``placeholder`` replaced by the
    year in decimal digits; the rest of the template is kept byte for byte.
    An empty or inverted range yields no row.
    """
    years = F.when(
        F.col("year_to") > F.col("year_from"),
        F.sequence(F.col("year_from"), F.col("year_to") - F.lit(1)),
    )
    exploded = runs.select("run_id", "snapshot_date", "url_template", F.explode(years).alias("year"))
    return exploded.select(
        "run_id", "snapshot_date", F.col("year").cast("int").alias("year"),
        F.replace(F.col("url_template"), F.lit(placeholder), F.col("year").cast("string")).alias("url"),
    )


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """GET ``url``; HTTP error statuses are returned, connection failures raise."""
    request = urllib.request.Request(url, headers=headers or {})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _attempts(req, transport: Transport, headers: dict, timeout: float, retries: int,
              backoff: float) -> list[tuple]:
    """Every attempt of one request: the first, and retries while it keeps failing.

    Before the n-th retry the thread waits ``backoff * 2 ** (n - 1)`` seconds.
    """
    rows = []
    for attempt in range(1, retries + 2):
        if attempt > 1 and backoff > 0:
            time.sleep(backoff * 2 ** (attempt - 2))
        status, body, error = None, None, None
        try:
            status, body = transport(req.url, headers, timeout)
            if status >= 400:
                error = f"HTTP {status}"
        except Exception as exc:  # a lost connection is data, not a job failure
            error = f"{type(exc).__name__}: {exc}"
        rows.append((req.run_id, req.snapshot_date, req.url, req.year, attempt,
                     datetime.datetime.now(), status, body, error))
        if not (status is None or status in RETRY_STATUSES):
            break
    return rows


Batches = Iterator[pd.DataFrame]


def _in_order(pool: ThreadPoolExecutor, fetch: Callable, requests: Iterable, ahead: int) -> Iterator[list[tuple]]:
    """The attempts of each request, at most ``ahead`` requests being sent or waiting to be taken."""
    sent = deque()
    for request in requests:
        sent.append(pool.submit(fetch, request))
        if len(sent) == ahead:
            yield sent.popleft().result()
    while sent:
        yield sent.popleft().result()


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=FETCHED_SCHEMA.fieldNames()).astype(
        {"run_id": "Int64", "year_requested": "Int32", "attempt": "Int32", "http_status": "Int32"})


def _fetch_partitions(transport: Transport, headers: dict, timeout: float, retries: int,
                      backoff: float, threads: int) -> Callable[[Batches], Batches]:
    def fetch_one(req) -> list[tuple]:
        return _attempts(req, transport, headers, timeout, retries, backoff)

    def run(batches: Batches) -> Batches:
        requests = (req for batch in batches for req in batch.itertuples(index=False))
        with ThreadPoolExecutor(max_workers=threads) as pool:
            rows, chars = [], 0
            for attempts in _in_order(pool, fetch_one, requests, ahead=16 * threads):
                rows += attempts
                chars += sum(len(body or "") for *_, body, _ in attempts)
                if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
                    yield _frame(rows)
                    rows, chars = [], 0
            if rows:
                yield _frame(rows)
    return run


def fetch_responses(manifest: DataFrame, transport: Transport | None = None, timeout: float = 30.0,
                    headers: dict | None = None, partitions: int | None = None,
                    retries: int = 1, backoff: float = 0.5, threads_per_task: int = 4,
                    order_by: Column | None = None) -> DataFrame:
    """Send every request of ``manifest`` and keep status, body and error per attempt.

    A throttled, failed or lost request is tried again up to ``retries``
    times, after an exponential ``backoff`` (seconds); every attempt is a
    row.  Requests are spread over ``partitions`` tasks (default: the
    session's default parallelism), and each task keeps ``threads_per_task``
    requests in flight, so at most partitions x threads requests reach the
    service at once.  With ``order_by``, a column over the manifest, each
    task sends one range of requests in that order, so that a transport can
    keep what neighbours share.  The result is lazy: land it (write it)
    once, because every action would fetch again.
    """
    spark = manifest.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    fn = _fetch_partitions(transport or urllib_transport, dict(headers or {}), timeout, retries,
                           backoff, max(1, threads_per_task))
    dealt = manifest.repartition(n) if order_by is None else (
        manifest.repartitionByRange(n, order_by).sortWithinPartitions(order_by))
    return dealt.mapInPandas(fn, FETCHED_SCHEMA)


def land_responses(fetched: DataFrame, path: str) -> None:
    """Append fetched attempts to the landing folder, partitioned by run date.

    Each attempt gets a 64-bit id hashed from its run, URL, attempt number
    and arrival time.
    """
    ids = F.xxhash64("run_id", "request_url", "attempt", "fetched_at")
    landed = fetched.select(ids.alias("response_id"), *fetched.columns)
    landed.write.mode("append").partitionBy("snapshot_date").parquet(path)
