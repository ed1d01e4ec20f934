"""One extreme or unusual record never stops a job or changes its text. All records here are made up."""

import datetime as dt

from tickflow.operators import candles
from tickflow.sources import responses

NOON = dt.datetime(2024, 5, 6, 12)


def test_long_interval_labels(spark):
    rows = [("A", label, NOON) for label in ("9999999999999999d", "1h", "x")]
    found = {r["interval"]: r["missing"] for r in candles.candle_gaps(spark.createDataFrame(rows, "symbol string, interval string, start_time timestamp")).collect()}
    assert found == {"9999999999999999d": None, "1h": 0, "x": None}


def test_funding_rates_keep_their_text(spark):
    body = '[{"fundingRate": 0.00010000, "markPrice": "7.10"}, {"fundingRate": "0.0001", "markPrice": 1e1}, {}, {"fundingRate":0.0001,"markPrice":null}]'
    table = spark.createDataFrame([(NOON, "funding_history", "A", 200, body)], "poll_ts timestamp, endpoint string, request_key string, status_code int, body string")
    assert [(r["pos"], r["funding_rate"], r["mark_price"]) for r in responses.funding_rates(table).orderBy("pos").collect()] == [
        (0, "0.00010000", "7.10"), (1, "0.0001", "1e1"), (2, None, None), (3, "0.0001", None)]
