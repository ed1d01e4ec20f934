"""Panels and histograms compared with plain-Python bucketing of brute-force enriched rows."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tickflow.operators.histogram import AUTO_WIDTHS, Metric, auto_width, histogram
from tickflow.plans import dashboard

import bruteforce as bf

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def rows(sf001):
    t = pq.read_table(os.path.join(sf001, "kline_messages.parquet"),
                      columns=["topic", "partition", "offset", "value"]).to_pylist()
    seen = {}
    for r in t:
        if r["topic"] == "kline_raw":
            seen[(r["partition"], r["offset"])] = r["value"]
    out = []
    for value in seen.values():
        e = bf.enrich(value)
        if e["event_time"] is None:
            continue
        secs = int((dt.datetime.strptime(e["event_time"], "%Y-%m-%dT%H:%M:%SZ") - EPOCH).total_seconds())
        out.append((secs, e))
    return out


def _last_candidates(items, col):
    """Values acceptable as last(col): those of the rows with the greatest (t, id) among non-NULL."""
    cand = [(t, -1 if e["last_trade_id"] is None else 1, e["last_trade_id"] or 0, e[col])
            for t, e in items if e[col] is not None]
    if not cand:
        return {None}
    best = max((c[0], c[1], c[2]) for c in cand)
    return {c[3] for c in cand if (c[0], c[1], c[2]) == best}


def _epoch(ts):
    return int((ts - EPOCH).total_seconds())


def test_auto_width_ladder():
    assert auto_width(0) == 1 and auto_width(100) == 1 and auto_width(101) == 5
    assert auto_width(60 * 86400) == 86400
    assert auto_width(10 ** 12) == AUTO_WIDTHS[-1]


def test_panel_prices_matches_bucketing(spark, sf001, rows):
    lo = min(t for t, _ in rows)
    hi = max(t for t, _ in rows)
    w = auto_width(hi - lo)
    buckets = defaultdict(list)
    for t, e in rows:
        buckets[t // w].append((t, e))
    got = {_epoch(r["bucket_start"]) // w: r for r in dashboard.panel_prices(spark, sf001).collect()}
    assert sorted(got) == list(range(lo // w, hi // w + 1))
    for b, r in got.items():
        for col in ("average_price", "close_price", "high_price", "low_price", "open_price"):
            assert r[col] in _last_candidates(buckets.get(b, []), col), (b, col)


def test_panel_activity_averages(spark, sf001, rows):
    lo = min(t for t, _ in rows)
    hi = max(t for t, _ in rows)
    w = auto_width(hi - lo)
    buckets = defaultdict(list)
    for t, e in rows:
        buckets[t // w].append((t, e))
    for r in dashboard.panel_activity(spark, sf001).collect():
        items = buckets.get(_epoch(r["bucket_start"]) // w, [])
        vols = [e["volume"] for _, e in items if e["volume"] is not None]
        want = sum(vols) / len(vols) if vols else None
        assert bf.same(r["avg_volume"], want, rel=1e-9)
        assert r["number_of_trades"] in _last_candidates(items, "number_of_trades")


def test_panel_volume_median_and_share(spark, sf001, rows):
    w = 600
    buckets = defaultdict(list)
    for t, e in rows:
        if e["volume"] is not None:
            buckets[t // w].append(e["volume"])
    got = dashboard.panel_volume(spark, sf001).collect()
    lo, hi = min(t for t, _ in rows) // w, max(t for t, _ in rows) // w
    assert len(got) == hi - lo + 1
    medians = {b: statistics.median(v) for b, v in buckets.items()}
    total = sum(medians.values())
    share_sum = 0.0
    for r in got:
        b = _epoch(r["bucket_start"]) // w
        assert bf.same(r["median_volume"], medians.get(b))
        if b in medians:
            assert bf.same(r["share_pct"], medians[b] / total * 100, rel=1e-6)
            share_sum += r["share_pct"]
    assert abs(share_sum - 100) < 1e-6


def test_panel_volume_approx_rank_bound(spark, sf001, rows):
    w = 600
    buckets = defaultdict(list)
    for t, e in rows:
        if e["volume"] is not None:
            buckets[t // w].append(e["volume"])
    for r in dashboard.panel_volume_approx(spark, sf001).collect():
        vals = sorted(buckets.get(_epoch(r["bucket_start"]) // w, []))
        if not vals:
            assert r["median_volume"] is None
            continue
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["median_volume"]]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_date_histogram_counts(spark, sf001, rows):
    groups = defaultdict(list)
    for t, e in rows:
        groups[(e["symbol"], t // 3600)].append((t, e))
    got = dashboard.date_histogram(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        items = groups[(r["symbol"], _epoch(r["bucket_start"]) // 3600)]
        assert r["updates"] == len(items)
        highs = [e["high_price"] for _, e in items if e["high_price"] is not None]
        assert bf.same(r["high_price"], max(highs) if highs else None)
        assert r["close_price"] in _last_candidates(items, "close_price")


def test_prices_by_symbol_covers_every_bucket(spark, sf001, rows):
    got = dashboard.panel_prices_by_symbol(spark, sf001).collect()
    symbols = {e["symbol"] for _, e in rows if e["symbol"] is not None}
    lo = min(t for t, _ in rows)
    hi = max(t for t, _ in rows)
    w = auto_width(hi - lo)
    assert len(got) == len(symbols) * (hi // w - lo // w + 1)


def test_exact_median_of_odd_values(spark):
    groups = [[1.0], [1.0, 2.0], [-5.0, -5.01, 0.0, 3.0], [None], [None, 7.0, 7.0], [0.0, 1e300, float("inf")],
              [-1e-300, 1e-300, 0.0], [1.001 ** i for i in range(1000)], [4.0] * 50 + [9.0] * 50]
    rows = [(dt.datetime(2024, 5, 6, 0, i), 1, x) for i, values in enumerate(groups) for x in values]
    table = spark.createDataFrame(rows, "event_ts timestamp, last_trade_id long, volume double")
    got = histogram(spark, table, [Metric("m", "median", "volume")], 60, include_empty=False).collect()
    want = {dt.datetime(2024, 5, 6, 0, i): statistics.median(known) if (known := [x for x in values if x is not None]) else None
            for i, values in enumerate(groups)}
    assert len(got) == len(want) and all(bf.same(r["m"], want[r["bucket_start"]]) for r in got), (got, want)


def test_whole_dashboard_of_a_range(spark, sf001, rows):
    start, end = "2024-05-25T17:06:00Z", "2024-05-27T22:02:00Z"
    low, high = (int((dt.datetime.fromisoformat(t[:-1]) - EPOCH).total_seconds()) for t in (start, end))
    inside = [(t, e) for t, e in rows if low <= t < high]
    got = {(r["panel"], _epoch(r["bucket_start"]), r["metric"]): r["value"]
           for r in dashboard.dashboard_refresh(spark, sf001, start, end).collect()}
    width = auto_width(high - low)
    shared = len(range(low // width, (high - 1) // width + 1))
    assert len(got) == shared * (5 + 4 + 1 + 3 + 6) + 2 * len(range(low // 600, (high - 1) // 600 + 1))
    volumes = defaultdict(list)
    for t, e in inside:
        if e["volume"] is not None:
            volumes[t // 600].append(e["volume"])
    medians = {b: statistics.median(v) for b, v in volumes.items()}
    for (panel, at, metric), value in got.items():
        if panel == "panel_volume":
            median = medians.get(at // 600)
            share = None if median is None else median / sum(medians.values()) * 100
            assert bf.same(value, median if metric == "median_volume" else share)
        elif not metric.startswith("avg_"):
            assert value in _last_candidates([(t, e) for t, e in inside if t // width == at // width], metric)
