"""Feed checks compared with plain-Python rules over the landed records."""

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tickflow.plans import candles

import bruteforce as bf


def _records(folder):
    t = pq.read_table(os.path.join(folder, "kline_messages.parquet")).to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): r for r in t}


def test_closed_candles_final_update(spark, sf001):
    recs = _records(sf001)
    cands = defaultdict(list)
    for (topic, p, o), r in recs.items():
        if topic != "kline_raw":
            continue
        w = bf.parse_kline(r["value"])
        if w["evt"] != "kline" or None in (w["k_sym"], w["k_interval"], w["k_start_ms"]):
            continue
        cands[(w["k_sym"], w["k_interval"], w["k_start_ms"])].append((w, p, o, bytes(r["value"])))
    got = candles.closed_candles(spark, sf001).collect()
    assert len(got) == len(cands)

    def order(item):
        w, p, o, _ = item
        return tuple((0, 0) if x is None else (1, x) for x in (w["evt_ms"], w["k_last_id"])) + (p, o)

    for r in got:
        key = (r["symbol"], r["interval"], int(r["start_time"].timestamp() * 1000))
        items = cands[key]
        final = max(items, key=order)[0]
        assert bf.same(r["close"], bf.to_double(final["k_close"]))
        assert r["trades"] == final["k_trades"]
        assert r["updates"] == len({v for *_, v in items})
        assert r["closed"] == any(i[0]["k_closed"] is True for i in items)
