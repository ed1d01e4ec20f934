"""REST scans, snapshots and watchlist reports compared with plain-Python rules."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickflow.functions.numbers import r2
from tickflow.functions.times import ms_to_nearest_second, readable_text
from tickflow.plans import market

import bruteforce as bf


def _responses(folder):
    rows = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["poll_ts"], r["endpoint"], r["request_key"], r["status_code"], r["body"])] = r
    return list(seen.values())


def _prefixes(folder):
    return sorted({r["prefix"] for r in pq.read_table(os.path.join(folder, "watch_prefixes.parquet")).to_pylist()})


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    return bf.to_double(x) if isinstance(x, str) else None


def test_round_to_cents_and_nearest_second(spark):
    df = spark.createDataFrame([(2.675, 1695766020000), (0.125, 1695852463885), (0.008997, 2500), (None, 3500)],
                               "x double, ms long")
    got = df.select(r2(F.col("x")).alias("r"), readable_text(ms_to_nearest_second(F.col("ms"))).alias("t")).collect()
    assert [g["r"] for g in got] == [2.67, 0.12, 0.01, None]
    assert [g["t"] for g in got] == ["2023-09-26 22:07:00", "2023-09-27 22:07:44",
                                     "1970-01-01 00:00:02", "1970-01-01 00:00:04"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_watchlist_price_report(spark, folder, request):
    path = request.getfixturevalue(folder)
    prefixes = _prefixes(path)
    best = {}
    for r in _responses(path):
        if r["endpoint"] != "product_list" or r["status_code"] != 200:
            continue
        ok, body = bf.loads(r["body"])
        if not ok or not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        for pos, e in enumerate(body["data"]):
            s = e.get("s") if isinstance(e, dict) else None
            if not isinstance(s, str):
                continue
            base = e.get("b")
            for p in prefixes:
                if s.startswith(p):
                    key = (r["poll_ts"].replace(tzinfo=None), p, base)
                    if key not in best or best[key][0] < pos:
                        best[key] = (pos, e)
    got = market.watchlist_price_report(spark, path).collect()
    assert len(got) == len(best)
    for g in got:
        pos, e = best[(g["poll_ts"], g["prefix"], g["base"])]
        for col, key in (("high", "h"), ("low", "l"), ("current", "c")):
            v = _num(e.get(key))
            assert bf.same(g[col], None if v is None else round(v, 2)), (g, col)


def test_coin_id_lookup_first_match(spark, sf001):
    prefixes = _prefixes(sf001)
    polls = {}
    for r in _responses(sf001):
        if r["endpoint"] == "coin_list" and r["status_code"] == 200:
            ok, body = bf.loads(r["body"])
            if ok and isinstance(body, list):
                polls.setdefault(r["poll_ts"].replace(tzinfo=None), []).extend([body])
    want = {}
    for ts, bodies in polls.items():
        for p in prefixes:
            hit = None
            for body in bodies:
                for e in body:
                    if isinstance(e, dict) and isinstance(e.get("symbol"), str) and \
                            e["symbol"].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                                "abcdefghijklmnopqrstuvwxyz")) == p.lower():
                        hit = e.get("id")
                        break
                if hit:
                    break
            want[(ts, p)] = hit
    got = {(r["poll_ts"], r["prefix"]): r["id"] for r in market.coin_id_lookup(spark, sf001).collect()}
    assert got == want


def test_market_snapshot_rules(spark, sf001):
    pairs = {r["pair"] for r in pq.read_table(os.path.join(sf001, "snapshot_pairs.parquet")).to_pylist()}
    tick, fund, oi = {}, {}, {}
    for r in _responses(sf001):
        if r["status_code"] != 200:
            continue
        ts = r["poll_ts"].replace(tzinfo=None)
        ok, body = bf.loads(r["body"])
        if not ok:
            continue
        if r["endpoint"] == "ticker_24h" and r["request_key"] in pairs and isinstance(body, dict):
            tick[(ts, r["request_key"])] = body
        elif r["endpoint"] == "funding_history" and isinstance(body, list) and body:
            last = body[-1]
            fund[(ts, r["request_key"])] = last.get("fundingRate") if isinstance(last, dict) else None
        elif r["endpoint"] == "open_interest" and isinstance(body, dict):
            oi[(ts, r["request_key"])] = body.get("openInterest")
    got = market.market_snapshot(spark, sf001).collect()
    assert len(got) == len(tick)
    for g in got:
        body = tick[(g["poll_ts"], g["pair"])]
        wap, vol = _num(body.get("weightedAvgPrice")), _num(body.get("volume"))
        assert bf.same(g["weighted_avg_price"], wap) and bf.same(g["volume"], vol)
        complete = wap is not None and vol is not None
        assert bf.same(g["market_cap"], wap * vol if complete else None)
        assert bf.same(g["nvt_ratio"], (wap * vol / vol if vol else None) if complete else None)
        assert g["last_funding_rate"] == (fund.get((g["poll_ts"], g["pair"])) if complete else None)
        want_oi = oi.get((g["poll_ts"], g["pair"])) if complete else None
        assert g["last_open_interest"] == (None if want_oi is None else str(want_oi))


def test_ticker_scan_counts(spark, sf001):
    want = 0
    for r in _responses(sf001):
        if r["endpoint"] == "ticker_24h" and r["status_code"] == 200:
            ok, body = bf.loads(r["body"])
            if ok and isinstance(body, list):
                want += sum(isinstance(e, dict) for e in body)
            elif ok and isinstance(body, dict):
                want += 1
    assert market.ticker_scan(spark, sf001).count() == want


def test_snapshot_key_values_round_trip(spark, sf0001):
    snap = market.market_snapshot(spark, sf0001).collect()
    kv = defaultdict(dict)
    for r in market.snapshot_key_values(spark, sf0001).collect():
        kv[(r["poll_ts"], r["pair"])][r["key"]] = r["value"]
    for s in snap:
        d = kv[(s["poll_ts"], s["pair"])]
        for k, v in s.asDict().items():
            if k in ("poll_ts", "pair"):
                continue
            if v is None:
                assert k not in d
            elif isinstance(v, float):
                assert float(d[k]) == v
            else:
                assert d[k] == v


