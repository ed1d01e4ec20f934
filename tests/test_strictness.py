"""Strict formats, lossless streams and repeatable merges, on small made-up rows and landed files."""

from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions.times import ms_to_timestamp
from tickflow.operators import klines, market
from tickflow.plans import common, dashboard, streams
from tickflow.sinks import archive
from tickflow.sources.logs import rfc3339_utc


def test_only_single_json_values_are_valid(spark):
    cases = {"1]": False, '{"a":1}] junk': False, "[1,2]": True, '{"a":"]"}': True, "{}": True, "[": False, "1,2": False}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", J.is_valid_json(F.col("t")))
    assert {r[0]: r[1] for r in rows.collect()} == cases


def test_a_kline_followed_by_a_bracket_gives_nulls(spark):
    text = '{"e":"kline","E":1,"s":"X"}'
    rows = spark.createDataFrame([(0, 0, text), (0, 1, text + "]")], "partition int, offset long, text string")
    found = klines.enrich_payloads(rows, "text", ("partition", "offset")).orderBy("offset").collect()
    assert [r["symbol"] for r in found] == ["X", None]


def test_times_in_other_forms_are_null(spark):
    rows = spark.createDataFrame([("2024-05-06T12:30:00.5Z",), ("12:30:00",), ("2024",), (None,)], "t string")
    assert [r[0] is not None for r in rows.select(rfc3339_utc(F.col("t"))).collect()] == [True, False, False, False]
    assert spark.range(1).select(ms_to_timestamp(F.lit(9 * 10**18))).first()[0] is None


def test_csv_archive_keeps_every_byte(spark, tmp_path):
    values = [" outer space ", "line\nbreak\n", 'quote "x", comma', None, "\ttab", "é"]
    batch = spark.createDataFrame([(None if v is None else bytearray(v.encode()),) for v in values], "value binary")
    archive.write_csv_batch(batch.select(archive.archived_value(F.col("value")).alias("value")), 0, str(tmp_path))
    back = archive.read_csv_batches(spark, str(tmp_path), "value string").select(archive.restored_value(F.col("value")))
    assert sorted((r[0] for r in back.collect()), key=str) == sorted(values, key=str)


def test_merging_a_funding_poll_again_changes_nothing(spark, tmp_path):
    schema = "pair string, funding_time timestamp, poll_ts timestamp, funding_rate string, mark_price string, pos int"
    poll = lambda day: spark.sql(f"SELECT 'P' pair, timestamp'2024-05-01' funding_time, timestamp'2024-05-0{day}' poll_ts, "
                                 f"'0.{day}' funding_rate, '1' mark_price, 0 pos").to(spark.createDataFrame([], schema).schema)
    for name, days in {"once": (2, 3), "again": (3, 2, 3)}.items():
        for day in days:
            table = market.merge_funding_history(spark, str(tmp_path / name), poll(day))
        row = table.first()
        assert (row["polls"], row["funding_rate"]) == (2, 0.3)


def test_stream_over_late_files_loses_and_repeats_nothing(spark, odd):
    found = streams.kline_stream_restart_multi(spark, odd)
    landed = spark.read.parquet(f"{odd}/kline_landed_*.parquet").where("topic = 'kline_raw'").select("partition", "offset")
    assert found.count() == landed.distinct().count()
    assert landed.distinct().exceptAll(found.select("partition", "offset")).count() == 0


def test_price_panel_counts_rows_inside_the_range_only(spark, sf0001):
    low, high = "2024-05-25T17:06:00Z", "2024-06-03T22:02:00Z"
    panel = dashboard.panel_prices_range(spark, sf0001, low, high).collect()
    rows = common.enriched_klines(spark, sf0001, event_ts=True).where(f"event_time >= '{low}' AND event_time < '{high}'")
    buckets = {r[0] for r in rows.select(F.window("event_ts", "3 hours").start).distinct().collect()}
    starts = [r["bucket_start"] for r in panel]
    assert starts == sorted(starts) and len(panel) == 75 and buckets <= set(starts)
    assert {r["bucket_start"] for r in panel if r["close_price"] is not None} <= buckets
    assert dashboard.panel_prices_range(spark, sf0001, high, low).count() == 0
