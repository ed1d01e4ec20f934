"""Turnover, correlations and chart indicators against plain-Python versions of their rules."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tickflow.operators import turnover
from tickflow.plans import candles, market

import bruteforce as bf


def low(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_turnover_per_base(spark, folder, request):
    path = request.getfixturevalue(folder)
    tickers, assets = {}, {}
    for r in market.ticker_scan(spark, path).where("request_key is null and symbol is not null").collect():
        key, order = (r["poll_ts"], r["symbol"]), low(r["pos"], r["quote_volume"], r["last_price"])
        tickers[key] = max(tickers.get(key, (order, r)), (order, r), key=lambda x: x[0])
    for r in market.product_scan(spark, path).where("symbol is not null").collect():
        order = low(r["poll_ts"].timestamp(), r["pos"], r["base"] or "", r["quote"] or "")
        assets[r["symbol"]] = max(assets.get(r["symbol"], (order, r)), (order, r), key=lambda x: x[0])
    bases = defaultdict(list)
    for (poll, symbol), (_, t) in tickers.items():
        product = assets.get(symbol, (0, None))[1]
        if product and product["base"] is not None:
            quote = tickers.get((poll, f"{product['quote']}USDT"), (0, None))[1]
            rate = 1.0 if product["quote"] == "USDT" else quote and quote["last_price"]
            bases[poll, product["base"]].append(bf.mul(t["quote_volume"], rate))
    sums = {k: sum(v for v in some if v is not None) if any(v is not None for v in some) else None for k, some in bases.items()}
    found = market.market_turnover_report(spark, path).collect()
    assert {(r["poll_ts"], r["base"]) for r in found} == bases.keys() and len(found) == len(bases) > 0
    for r in found:
        some, mine = bases[r["poll_ts"], r["base"]], sums[r["poll_ts"], r["base"]]
        poll = [v for (p, _), v in sums.items() if p == r["poll_ts"] and v is not None]
        assert (r["pairs"], r["priced_pairs"]) == (len(some), sum(v is not None for v in some)) and bf.same(r["turnover_usdt"], mine)
        assert bf.same(r["share_pct"], bf.mul(bf.div(mine, sum(poll)), 100))
        assert r["rank"] is None if mine is None else abs(r["rank"] - 1 - sum(v > mine * (1 + 1e-12) for v in poll)) == 0


def test_correlation_of_daily_returns(spark, sf001):
    prices = {}
    for r in market.ticker_scan(spark, sf001).where("request_key is null and symbol is not null").collect():
        if r["last_price"] and 0 < r["last_price"] < math.inf:
            key = r["symbol"], r["poll_ts"].date()
            prices[key] = max(prices.get(key, (r["poll_ts"], 0.0)), (r["poll_ts"], r["last_price"]))
    returns = defaultdict(dict)
    for (symbol, day), (_, price) in prices.items():
        before = prices.get((symbol, day - timedelta(days=1)))
        if before:
            returns[symbol][day] = math.log(price / before[1])
    want = {}
    for a in returns:
        for b in returns:
            days = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(days) >= 3:
                x, y = ([returns[s][d] for d in days] for s in (a, b))
                want[a, b] = len(days), None if np.ptp(x) < 1e-12 or np.ptp(y) < 1e-12 else float(np.corrcoef(x, y)[0, 1])
    found = {(r["symbol_a"], r["symbol_b"]): (r["days"], r["correlation"]) for r in market.return_correlation(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert all(n == want[k][0] and bf.same(c, want[k][1], 1e-6) for k, (n, c) in found.items())


def test_equal_returns_have_no_correlation(spark):
    days = [date(2024, 5, d) for d in range(1, 5)]
    changes = {"flat": [0.0] * 4, "up": [0.1, 0.2, 0.3, 0.4], "down": [0.4, 0.3, 0.2, 0.1], "Short": [0.1, 0.2]}
    rows = [(name, day, change) for name, some in changes.items() for day, change in zip(days, some)]
    found = turnover.return_correlations(spark.createDataFrame(rows, "symbol string, day date, change double")).collect()
    assert {(r["symbol_a"], r["symbol_b"]): (r["days"], r["correlation"] and round(r["correlation"], 9)) for r in found} == {
        ("down", "flat"): (4, None), ("flat", "up"): (4, None), ("down", "up"): (4, -1.0)}


def test_indicators_of_every_candle(spark, sf001):
    series = defaultdict(list)
    for r in candles.closed_candles(spark, sf001).orderBy("start_time").collect():
        if r["close"] is not None and 0 < r["close"] < math.inf:
            series[r["symbol"], r["interval"]].append((r["start_time"], r["close"]))
    found = {(r["symbol"], r["interval"], r["start_time"]): r for r in candles.technical_indicators(spark, sf001).collect()}
    assert len(found) == sum(map(len, series.values())) and any(len(s) >= 20 for s in series.values())
    for key, some in series.items():
        closes = [c for _, c in some]
        ema = dict.fromkeys((12, 26), closes[0])
        gain = loss = 0.0
        for i, (time, close) in enumerate(some):
            r, change = found[*key, time], close - closes[max(i - 1, 0)]
            ema = {n: e + 2 / (n + 1) * (close - e) for n, e in ema.items()}
            gain, loss = gain + (max(change, 0) - gain) / 14, loss + (max(-change, 0) - loss) / 14
            assert bf.same(r["ema_12"], ema[12]) and bf.same(r["ema_26"], ema[26])
            assert bf.same(r["rsi_14"], 100 * gain / (gain + loss) if gain + loss else None)
            last = closes[i - 19:i + 1] if i >= 19 else None
            band = [None] * 3 if last is None else [np.mean(last), np.mean(last) + 2 * np.std(last), np.mean(last) - 2 * np.std(last)]
            assert all(bf.same(r[c], None if v is None else float(v), 1e-7) for c, v in zip(("sma_20", "band_upper", "band_lower"), band))
