"""Polling REST endpoints into the responses table.

A poll cycle is a table of requests ``(poll_ts, endpoint, request_key)``:
per-pair calls for the snapshot pairs, whole-market calls with a NULL key.
:func:`fetch` spreads the requests over tasks and calls a transport inside
``mapInPandas``; the result has the responses schema ``(poll_ts, endpoint,
request_key, status_code, body)`` that the scans in
:mod:`tickflow.sources.responses` read.  Spark may retry a task, so the
result should be landed before it is reused.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "poll_ts timestamp, endpoint string, request_key string, status_code int, body string"

# Endpoints called once per snapshot pair, and once per poll for the whole market.
PAIR_ENDPOINTS = ["ticker_24h", "funding_history", "open_interest", "spot_price"]
MARKET_ENDPOINTS = ["ticker_24h", "product_list", "coin_list"]

Transport = Callable[[str, "str | None"], "tuple[int | None, str | None]"]


class HttpTransport:
    """GET ``url_templates[endpoint].format(key=request_key)``; a timeout gives (None, None)."""

    def __init__(self, url_templates: dict[str, str], timeout_s: float = 10.0, retries: int = 3):
        self.url_templates = url_templates
        self.timeout_s = timeout_s
        self.retries = retries

    def __call__(self, endpoint: str, key: str | None) -> tuple[int | None, str | None]:
        url = self.url_templates[endpoint].format(key=key or "")
        for _ in range(self.retries):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, TimeoutError):
                continue
        return None, None


def poll_requests(pairs: DataFrame, poll_ts: datetime) -> DataFrame:
    """The requests of one poll cycle: per-pair endpoints for every snapshot pair,
    plus the whole-market endpoints once."""
    per_pair = pairs.select(F.col("pair").alias("request_key")).distinct().select(
        F.explode(F.array(*[F.lit(e) for e in PAIR_ENDPOINTS])).alias("endpoint"), "request_key")
    market = per_pair.sparkSession.createDataFrame([(e, None) for e in MARKET_ENDPOINTS],
                                                   "endpoint string, request_key string")
    return per_pair.unionByName(market).withColumn("poll_ts", F.lit(poll_ts).cast("timestamp"))


def detail_requests(ids: DataFrame) -> DataFrame:
    """Coin-detail requests for resolved ids ``(poll_ts, id)``."""
    return ids.filter(F.col("id").isNotNull()).select(
        "poll_ts", F.lit("coin_detail").alias("endpoint"), F.col("id").alias("request_key")).distinct()


def fetch(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Call ``transport`` for every request row, in parallel tasks, giving responses."""
    if parallelism:
        requests = requests.repartition(parallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [transport(e, k) for e, k in zip(batch["endpoint"], batch["request_key"])]
            yield pd.DataFrame({
                "poll_ts": batch["poll_ts"], "endpoint": batch["endpoint"],
                "request_key": batch["request_key"],
                "status_code": pd.array([r[0] for r in results], dtype="Int32"),
                "body": [r[1] for r in results],
            })

    return requests.select("poll_ts", "endpoint", "request_key").mapInPandas(call, RESPONSE_SCHEMA)


def canned_transport(bodies: dict[tuple[str, str | None], object]) -> Transport:
    """A transport answering from a dict ``(endpoint, key) -> JSON value``; others get 404."""
    def answer(endpoint: str, key: str | None):
        if (endpoint, key) in bodies:
            return 200, json.dumps(bodies[(endpoint, key)])
        return 404, None
    return answer
