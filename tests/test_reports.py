"""Daily risk, daily market capitalisation and hourly health, against plain-Python rules."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tickflow.operators import candles, market
from tickflow.plans import candles as candle_jobs
from tickflow.plans import health

import bruteforce as bf


def _risk(rows):
    """Row-by-row volatility and drawdown: {(symbol, interval, day): (candles, volatility, drawdown)}."""
    series = defaultdict(list)
    for symbol, interval, start, close in rows:
        if close is not None and 0 < close < math.inf:
            series[symbol, interval].append((start, close))
    found = {}
    for key, points in series.items():
        before, days = None, defaultdict(lambda: [0, [], 0.0, 0.0])
        for start, close in sorted(points):
            day = days[start.date()]
            day[0] += 1
            if before:
                day[1].append(math.log(close / before) ** 2)
            day[2] = max(day[2], close)
            day[3] = max(day[3], (day[2] - close) / day[2] * 100)
            before = close
        for date, (n, squares, _, fall) in days.items():
            found[(*key, date)] = (n, math.sqrt(sum(squares)) if squares else None, fall)
    return found


def _same_risk(got, want):
    assert {(r["symbol"], r["interval"], r["day"]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        n, volatility, fall = want[r["symbol"], r["interval"], r["day"]]
        assert r["candles"] == n and bf.same(r["volatility"], volatility) and bf.same(r["max_drawdown_pct"], fall), r


def test_daily_risk_crosses_midnight_and_skips_bad_closes(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    rows = [("A", "1h", at(6, 1), 10.0), ("A", "1h", at(6, 2), 8.0), ("A", "1h", at(6, 3), 0.0), ("A", "1h", at(6, 4), None),
            ("A", "1h", at(6, 5), math.nan), ("A", "1h", at(6, 6), math.inf), ("A", "1h", at(9, 0), 16.0), ("a", "1h", at(6, 1), 5.0)]
    table = spark.createDataFrame(rows, "symbol string, interval string, start_time timestamp, close double")
    _same_risk(candles.daily_risk(table).collect(), _risk(rows))
    assert candles.daily_risk(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_risk_of_a_feed(spark, folder, request):
    path = request.getfixturevalue(folder)
    final = candle_jobs.closed_candles(spark, path).select("symbol", "interval", "start_time", "close").collect()
    _same_risk(candle_jobs.daily_risk_report(spark, path).collect(), _risk([tuple(r) for r in final]))


def test_market_cap_uses_what_was_known_by_the_end_of_the_day(spark):
    day = lambda n: dt.date(2024, 5, n)
    at = lambda n, hour=12: dt.datetime(2024, 5, n, hour)
    bars = spark.createDataFrame(
        [("ABUSD", "1m", day(n), 2.0, 30.0) for n in (5, 6, 7, 8)] + [("ZZ", "1m", day(7), 1.0, 1.0)],
        "symbol string, interval string, day date, close double, volume double")
    products = spark.createDataFrame(
        [(at(6), 0, "ABUSD", "old"), (at(6), 1, "ABUSD", "AB"), (at(7), 0, "ABUSD", None)],
        "poll_ts timestamp, pos int, symbol string, base string")
    coins = spark.createDataFrame([(at(6), 4, "ab-late", "ab"), (at(6), 2, "ab-coin", "aB")],
                                  "poll_ts timestamp, pos int, id string, symbol string")
    details = spark.createDataFrame([(at(7, 0), "ab-coin", 10.0), (at(7, 23), "ab-coin", None), (at(8, 1), "ab-coin", 0.0)],
                                    "poll_ts timestamp, request_key string, circulating_supply double")
    got = {(r["symbol"], r["day"].day): tuple(r)[5:] for r in market.daily_market_cap(bars, products, coins, details).collect()}
    assert got == {
        ("ABUSD", 5): (None,) * 5,
        ("ABUSD", 6): ("AB", "ab-coin", None, None, None),
        ("ABUSD", 7): ("AB", "ab-coin", 10.0, 20.0, 3.0),
        ("ABUSD", 8): ("AB", "ab-coin", 0.0, 0.0, None),
        ("ZZ", 7): (None,) * 5,
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_health_counts(spark, folder, request):
    path = request.getfixturevalue(folder)
    read = lambda name: pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    want = defaultdict(Counter)
    for r in {(r["partition"], r["offset"]): r for r in read("kline_messages") if r["topic"] == "kline_raw"}.values():
        want[hour(r["timestamp"])].update(frames=1, rejected_frames=not bf.loads(bf.decode(r["value"]))[0])
    for r in {tuple(r.values()): r for r in read("api_responses")}.values():
        usable = r["status_code"] == 200 and r["body"] is not None and r["body"].strip() != "null"
        want[hour(r["poll_ts"])].update(responses=1, failed_responses=not usable)
    for r in read("log_lines"):
        ok, line = bf.loads(r["line"])
        if ok and isinstance(line, dict) and line.get("time"):
            time = dt.datetime.fromisoformat(line["time"][:19])
            want[hour(time)].update(log_lines=1, error_lines=line.get("stream") == "stderr")
    got = {r["hour"]: {c: r[c] for c in health.COUNTS} for r in health.feed_health_hourly(spark, path).collect()}
    assert got == {h: {c: int(n[c]) for c in health.COUNTS} for h, n in want.items()}
