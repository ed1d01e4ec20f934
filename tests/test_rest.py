from datetime import datetime

from tickflow.sources import responses as R
from tickflow.sources import rest


def test_fetch_builds_the_responses_table(spark):
    pairs = spark.createDataFrame([("Bitcoin", "BTCUSDT"), ("Ether", "ETHUSDT")], "name string, pair string")
    when = datetime(2024, 5, 6, 12, 0, 0)
    reqs = rest.poll_requests(pairs, when)
    assert reqs.count() == 2 * len(rest.PAIR_ENDPOINTS) + len(rest.MARKET_ENDPOINTS)
    # Made-up answers standing in for the remote services.
    transport = rest.canned_transport({
        ("ticker_24h", "BTCUSDT"): {"symbol": "BTCUSDT", "weightedAvgPrice": "10", "volume": "2"},
        ("open_interest", "BTCUSDT"): {"openInterest": "5.50", "symbol": "BTCUSDT"},
    })
    resp = rest.fetch(reqs, transport, parallelism=3)
    rows = resp.collect()
    assert len(rows) == reqs.count()
    assert sum(r["status_code"] == 200 for r in rows) == 2
    tick = R.tickers(resp).collect()
    assert [(t["symbol"], t["weighted_avg_price"], t["volume"]) for t in tick] == [("BTCUSDT", 10.0, 2.0)]
    oi = R.open_interest(resp).collect()
    assert [(o["pair"], o["open_interest"]) for o in oi] == [("BTCUSDT", "5.50")]
