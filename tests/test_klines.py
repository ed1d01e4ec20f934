import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickflow.operators import klines
from tickflow.plans import candles

import bruteforce as bf


def _raw_records(folder):
    t = pq.read_table(os.path.join(folder, "kline_messages.parquet"),
                      columns=["topic", "partition", "offset", "value"]).to_pylist()
    out = {}
    for r in t:
        if r["topic"] == "kline_raw":
            out[(r["partition"], r["offset"])] = r["value"]
    return out


def _check_rows(rows, records, fn, columns):
    assert len(rows) == len(records)
    bad = []
    for r in rows:
        want = fn(records[(r["partition"], r["offset"])])
        for c in columns:
            if not bf.same(r[c], want[c]):
                bad.append((r["partition"], r["offset"], c, r[c], want[c]))
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kline_parse_matches_row_rules(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = candles.kline_parse(spark, path).collect()
    _check_rows(rows, _raw_records(path), bf.parse_kline, klines.WIRE_COLUMNS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kline_enrich_matches_row_rules(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = candles.kline_enrich(spark, path).collect()
    _check_rows(rows, _raw_records(path), bf.enrich, klines.ENRICHED_COLUMNS)


def test_kline_flatten_is_enrich_prefix(spark, sf0001):
    flat = candles.kline_flatten(spark, sf0001)
    full = candles.kline_enrich(spark, sf0001).select("partition", "offset", *klines.FLAT_COLUMNS)
    assert flat.columns == ["partition", "offset", *klines.FLAT_COLUMNS]
    assert flat.exceptAll(full).count() == 0 and full.exceptAll(flat).count() == 0


# Golden cases computed by hand from the metric formulas (supply 18,800,000).
GOLDEN = {
    "up": (("43000.00", "43086.00", "43100.50", "42990.25", "12.3456"),
           dict(bid_ask_spread=55.125, liquidity_ratio=0.112, profit_margin=0.002, roi=0.2,
                price_spread_percentage=0.256, market_cap=810016800000.0, nvtratio=0.0, price_change=86.0,
                high_low_range=110.25, average_price=43044.188, price_spread=110.25, price_range=86.0,
                trade_liquidity=0.144)),
    "flat": (("43000", "43000", "43000", "43000", "0.5"),
             dict(bid_ask_spread=0.0, liquidity_ratio=None, profit_margin=0.0, roi=0.0,
                  price_spread_percentage=0.0, market_cap=808400000000.0, nvtratio=0.0, price_change=0.0,
                  high_low_range=0.0, average_price=43000.0, price_spread=0.0, price_range=0.0,
                  trade_liquidity=None)),
    "down": (("200", "150", "210", "140", "9400"),
             dict(bid_ask_spread=35.0, liquidity_ratio=134.286, profit_margin=-0.333, roi=-25.0,
                  price_spread_percentage=35.0, market_cap=2820000000.0, nvtratio=0.001, price_change=-50.0,
                  high_low_range=70.0, average_price=175.0, price_spread=70.0, price_range=-50.0,
                  trade_liquidity=-188.0)),
    "tiny": (("100.0001", "100.0004", "100.0004", "100.0001", "3"),
             dict(bid_ask_spread=0.0, liquidity_ratio=10000.0, profit_margin=0.0, roi=0.0,
                  price_spread_percentage=0.0, market_cap=1880000000.0, nvtratio=0.0, price_change=0.0,
                  high_low_range=0.0, average_price=100.0, price_spread=0.0, price_range=0.0,
                  trade_liquidity=None)),
    "zero": (("0", "2", "2", "0", "0"),
             dict(bid_ask_spread=1.0, liquidity_ratio=0.0, profit_margin=1.0, roi=None,
                  price_spread_percentage=None, market_cap=37600000.0, nvtratio=0.0, price_change=2.0,
                  high_low_range=2.0, average_price=1.0, price_spread=2.0, price_range=2.0,
                  trade_liquidity=0.0)),
}


def _payload(o, c, h, low, v):
    return ('{"e":"kline","E":1706868030750,"s":"BTCUSDT","k":{"t":1706868000000,"T":1706868059999,'
            '"s":"BTCUSDT","i":"1m","f":100,"L":199,"o":"%s","c":"%s","h":"%s","l":"%s","v":"%s",'
            '"n":100,"x":false,"q":"531400.25","V":"6.5","Q":"279800.5","B":"0"}}') % (o, c, h, low, v)


def test_golden_metrics_and_times(spark):
    names = list(GOLDEN)
    df = spark.createDataFrame([(n, _payload(*GOLDEN[n][0])) for n in names], "name string, text string")
    out = {r["name"]: r for r in klines.enrich_payloads(df, "text", ("name",)).collect()}
    for n in names:
        for col, want in GOLDEN[n][1].items():
            assert bf.same(out[n][col], want), (n, col, out[n][col], want)
    up = out["up"]
    assert up["event_time"] == "2024-02-02T10:00:30Z"
    assert up["start_time"] == "2024-02-02T10:00:00Z"
    assert up["end_time"] == "2024-02-02T10:00:59Z"


def test_unparsable_payload_gives_all_nulls(spark):
    # Made-up broken payloads: truncated JSON, an empty object, trailing text.
    df = spark.createDataFrame([("{oops",), ("{}",), ('{"e":"kline"} x',), (None,)], "text string")
    for r in klines.enrich_payloads(df, "text").collect():
        assert all(r[c] is None for c in klines.ENRICHED_COLUMNS)


def test_case_sensitive_keys_and_literal_numbers(spark):
    text = ('{"e":"kline","E":"1706868030750","s":"X","k":{"t":1,"T":2,"s":"X","i":"1m","f":"7","L":8.0,'
            '"o":1e-05,"c":43000.00000000,"h":"1","l":0.00018222,"v":null,"n":3,"x":"true","q":true,'
            '"V":"2","Q":"3","B":"0"}}')
    df = spark.createDataFrame([(text,)], "text string")
    r = klines.parse_klines(df, "text").collect()[0]
    assert r["evt"] == "kline" and r["evt_ms"] == 1706868030750
    assert r["k_start_ms"] == 1 and r["k_end_ms"] == 2
    assert r["k_first_id"] == 7 and r["k_last_id"] is None
    assert r["k_open"] == "1e-05" and r["k_close"] == "43000.00000000" and r["k_low"] == "0.00018222"
    assert r["k_volume"] is None and r["k_closed"] is None and r["k_quote_volume"] is None


def test_enrich_plan_has_no_python_and_never_sorts_payloads(spark, sf0001):
    df = candles.kline_enrich(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # Copies are found in a scan of ids alone; payloads are read once, and at most dealt over the cores.
    reads = [line for line in plan.splitlines() if "FileScan" in line]
    assert sorted("value:binary" in line.split("ReadSchema")[1] for line in reads) == [False, True]
    assert not any("value#" in line for line in plan.splitlines() if "Sort" in line or "Aggregate" in line or "Window" in line)


def test_values_count_by_their_type_not_their_look(spark):
    # Payloads made up for this test.
    texts = ['{"e":"true","s":true,"k":{"x":"true","o":43000.00000000,"c":"[1]","h":[1],"l": "5","f":8.0,"L":"12"}}',
             '{"e":"kline","k":{"x":true,"o":"1"},"k":5}', '{"e":"kline","k":{"x":true']
    rows = klines.parse_klines(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), "text", ("n",)).collect()
    found = {r["n"]: {k: v for k, v in r.asDict().items() if k != "n" and v is not None} for r in rows}
    assert found == {0: {"evt": "true", "k_open": "43000.00000000", "k_close": "[1]", "k_low": "5", "k_last_id": 12}, 1: {"evt": "kline"}, 2: {}}


def test_amounts_read_as_numbers_equal_those_looked_up_by_type(spark):
    # Spellings made up for the test: text, numbers, numbers too large for a double, and values that are no numbers.
    spelled = ['"1.50"', "1.50", "1e400", "-1e400", "123456789012345678901234567890", "1e-05", "true", "null", "[1]", '{"a":1}', '""', '"x"']
    rows = spark.createDataFrame([(i, '{"e":"kline","k":{"o":%s}}' % v) for i, v in enumerate(spelled)], "offset long, text string")
    found = [[r[0] for r in klines.parse_klines(rows, "text", ("offset",), exact_amounts=exact).orderBy("offset")
              .select(F.col("k_open").try_cast("double")).collect()] for exact in (True, False)]
    assert found[0] == found[1] == [1.5, 1.5, float("inf"), float("-inf"), 123456789012345678901234567890.0, 1e-05, *[None] * 6]


def test_wide_projections_are_left_to_code_that_the_jvm_compiles(spark, sf0001):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    candles.kline_enrich(spark, sf0001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
