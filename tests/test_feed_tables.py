"""Republished topics, late updates, latest-value panels and poll joins, against plain-Python rules."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tickflow.operators import histogram, panels
from tickflow.plans import candles, dashboard, market, streams

import bruteforce as bf

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def records(path, topic):
    rows = pq.read_table(f"{path}/kline_messages.parquet").to_pylist()
    return {(r["partition"], r["offset"]): r for r in rows if r["topic"] == topic}


def by(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


@FOLDERS
def test_latest_value_panels_and_live_hours(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = []
    for r in records(path, "kline_raw").values():
        row = bf.enrich(r["value"])
        if row["event_time"] is not None:
            time = dt.datetime.fromisoformat(row["event_time"]).timestamp()
            rows.append((int(time), -2 ** 64 if row["last_trade_id"] is None else row["last_trade_id"], row))
    times = [t for t, _, _ in rows]
    width = histogram.auto_width(max(times) - min(times))

    def latest(name, width):
        """Candidates per bucket: several where time and trade id tie."""
        best = {}
        for time, trade, row in rows:
            if row[name] is not None:
                key, found = best.get(time // width, (None, []))
                if key is None or (time, trade) > key:
                    best[time // width] = (time, trade), [row[name]]
                elif (time, trade) == key:
                    found.append(row[name])
        return {b: values for b, (_, values) in best.items()}

    def check(df, names, width):
        got = {int(r["bucket_start"].replace(tzinfo=dt.timezone.utc).timestamp()) // width: r for r in df.collect()}
        for name in names:
            want = latest(name, width)
            assert {b for b, r in got.items() if r[name] is not None} == set(want)
            assert all(any(bf.same(got[b][name], v) for v in values) for b, values in want.items()), name
        return got

    for job, metrics in [(dashboard.panel_liquidity, panels.LIQUIDITY), (dashboard.panel_liquidity_heatmap, panels.HEATMAP),
                         (dashboard.panel_returns, panels.RETURNS)]:
        got = check(job(spark, path), [m.name for m in metrics], width)
        assert sorted(got) == list(range(min(times) // width, max(times) // width + 1))
    hours = check(streams.stream_histogram(spark, path), ["close_price"], 3600)
    for hour, r in hours.items():
        assert r["updates"] == sum(t // 3600 == hour for t in times)


@FOLDERS
def test_daily_bars_and_gaps_follow_from_candles(spark, folder, request):
    path = request.getfixturevalue(folder)
    days, series = defaultdict(list), defaultdict(list)
    for c in candles.closed_candles(spark, path).collect():
        days[c["symbol"], c["interval"], c["start_time"].date()].append(c)
        series[c["symbol"], c["interval"]].append(c["start_time"])
    bars = by(candles.symbol_daily_ohlc(spark, path), "symbol", "interval", "day")
    assert set(bars) == set(days)
    for key, found in days.items():
        found.sort(key=lambda c: c["start_time"])
        volumes = [c["volume"] for c in found if c["volume"] is not None]
        assert bf.same(bars[key]["open"], found[0]["open"]) and bf.same(bars[key]["close"], found[-1]["close"])
        assert bf.same(bars[key]["volume"], sum(volumes) if volumes else None)
        assert (bars[key]["candles"], bars[key]["closed"]) == (len(found), sum(c["closed"] for c in found))
    gaps = by(candles.candle_gap_report(spark, path), "symbol", "interval")
    seconds = {"s": 1, "m": 60, "h": 3600, "d": 86400}
    for (symbol, interval), starts in series.items():
        row = gaps[symbol, interval]
        assert (row["first_start"], row["last_start"], row["candles"]) == (min(starts), max(starts), len(starts))
        if interval[:-1].isdigit() and interval[-1] in seconds:
            span = (max(starts) - min(starts)).total_seconds()
            assert row["missing"] == span // (int(interval[:-1]) * seconds[interval[-1]]) + 1 - len(starts)


@FOLDERS
def test_tickers_get_the_figures_of_their_own_poll(spark, folder, request):
    path = request.getfixturevalue(folder)
    rates, interests = {}, defaultdict(set)
    for r in sorted(market.funding_scan(spark, path).collect(), key=lambda r: r["pos"]):
        rates[r["poll_ts"], r["pair"]] = r["funding_rate"]
    for r in market.open_interest_scan(spark, path).collect():
        interests[r["poll_ts"], r["pair"]].add(r["open_interest"])
    n = market.ticker_scan(spark, path).count()
    funded, opened = market.funding_join(spark, path).collect(), market.open_interest_join(spark, path).collect()
    assert len(funded) == len(opened) == n > 0
    assert all(r["last_funding_rate"] == rates.get((r["poll_ts"], r["symbol"])) for r in funded)
    assert all(r["last_open_interest"] in (interests.get((r["poll_ts"], r["symbol"])) or {None}) for r in opened)


@FOLDERS
def test_watched_coins_are_reported_or_listed_as_unresolved(spark, folder, request):
    path = request.getfixturevalue(folder)
    ids = by(market.coin_id_lookup(spark, path), "poll_ts", "prefix")
    details = {(r["poll_ts"], r["id"]) for r in market.coin_fundamentals(spark, path).collect()}
    reported = {(r["poll_ts"], r["coin"]) for r in market.coin_fundamentals_report(spark, path).collect()}
    missing = by(market.unresolved_symbols(spark, path), "poll_ts", "coin")
    for key, row in ids.items():
        if row["id"] is None:
            assert missing[key]["reason"] == "no_id" and key not in reported
        elif (key[0], row["id"]) in details:
            assert key in reported and key not in missing
        else:
            assert missing[key]["reason"] == "no_detail" and key not in reported
