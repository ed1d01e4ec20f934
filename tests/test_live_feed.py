"""The feed chain and the check of the feed against polled tickers, against plain-Python rules."""

import glob
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tickflow.operators import joins
from tickflow.plans import market

import bruteforce as bf


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_price_at_each_ticker(spark, folder, request):
    path = request.getfixturevalue(folder)
    updates = defaultdict(list)
    for r in pq.read_table(f"{path}/kline_messages.parquet").to_pylist():
        w = bf.parse_kline(r["value"]) if r["topic"] == "kline_raw" else {"evt": None}
        price = bf.to_double(w.get("k_close"))
        if w["evt"] == "kline" and w["evt_ms"] is not None and price is not None and math.isfinite(price):
            last = -math.inf if w["k_last_id"] is None else w["k_last_id"]
            updates[w["k_sym"]].append((w["evt_ms"], last, price))
    rows = market.feed_ticker_check(spark, path).collect()
    tickers = market.ticker_scan(spark, path).where(
        "request_key is null and symbol is not null and last_price is not null and close_time is not null").collect()
    closes = {(r["poll_ts"], r["pos"], r["symbol"], r["last_price"]): r["close_time"] for r in tickers}
    assert len(rows) == len(tickers) > 0 and any(r["feed_price"] is not None for r in rows)
    for r in rows:
        close = closes[r["poll_ts"], r["pos"], r["symbol"], r["last_price"]]
        known = [u for u in updates[r["symbol"]] if u[0] <= close]
        if not known:
            assert (r["feed_price"], r["age_seconds"], r["deviation_pct"]) == (None,) * 3
            continue
        time, last, _ = max(known)
        assert r["feed_price"] in {p for t, i, p in known if (t, i) == (time, last)}
        assert bf.same(r["age_seconds"], (close - time) / 1000)
        assert bf.same(r["deviation_pct"], bf.mul(bf.div(r["last_price"] - r["feed_price"], r["feed_price"]), 100))


def test_latest_before_carries_over_spans(spark):
    known = spark.createDataFrame([("a", 5, 1.0), ("a", 12, 2.0), ("a", 47, 3.0), ("b", 1, 9.0)], "k string, t long, v double")
    asked = spark.createDataFrame([("a", t, t) for t in (4, 5, 11, 12, 39, 47, 99)] + [("c", 5, 5)], "k string, t long, n int")
    found = joins.with_latest_before(asked, known, "k", "t", "v", span=10)
    assert {(r["k"], r["n"]): (r["known_time"], r["v"]) for r in found.collect()} == {
        ("a", 4): (None, None), ("a", 5): (5, 1.0), ("a", 11): (5, 1.0), ("a", 12): (12, 2.0), ("a", 39): (12, 2.0),
        ("a", 47): (47, 3.0), ("a", 99): (47, 3.0), ("c", 5): (None, None)}
