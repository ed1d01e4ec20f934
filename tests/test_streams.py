"""Streams drained to their sinks equal the batch results, with no repeated rows."""

import os

from tickflow import session
from tickflow.operators import klines
from tickflow.plans import candles, streams


def test_restarted_stream_equals_batch(spark, sf0001):
    batch = candles.kline_enrich(spark, sf0001)
    stream = streams.kline_stream_restart(spark, sf0001, stop_after_s=0.5)
    assert stream.count() == stream.select("partition", "offset").distinct().count()
    cols = ["partition", "offset", *klines.ENRICHED_COLUMNS]
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(stream.select(*cols)).count() == 0


def test_document_sink_has_every_record_once(spark, sf0001):
    docs = streams.document_sink(spark, sf0001)
    batch = candles.kline_enrich(spark, sf0001)
    assert docs.count() == batch.count() == docs.select("partition", "offset").distinct().count()


def test_console_reports_every_row(spark, odd):
    batches = streams.console_sink(spark, odd).collect()
    assert sum(r["rows"] for r in batches) == spark.read.parquet(f"{odd}/kline_messages.parquet").count()


def test_document_sink_keeps_no_state_per_record(spark, sf0001, monkeypatch):
    folders, run_dir = [], session.run_dir
    monkeypatch.setattr(session, "run_dir", lambda *a: folders.append(run_dir(*a)) or folders[-1])
    assert streams.document_sink(spark, sf0001).schema["event_date"].dataType.simpleString() == "date"
    assert os.path.isdir(f"{folders[0]}/checkpoint/offsets") and not os.path.exists(f"{folders[0]}/checkpoint/state")
