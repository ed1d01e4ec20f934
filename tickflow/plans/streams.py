"""Streaming jobs over the landed topic and response tables.

Each job reads its table as a stream from the earliest record, drains it
with an ``availableNow`` trigger into checkpointed sinks under the shared
folder (``spark.checkpoint.dir``), and returns the sink's content read back.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session, tables
from ..operators import feed, histogram as H, klines, market, panels, watchlist
from ..sinks import archive, documents, topics as topic_sink
from ..sinks.partitions import PartitionTable
from ..sources import landed, responses as R
from ..sources import topics
from ..streaming import enrichment as E
from ..streaming.landing import once_per_record
from ..streaming.runner import drain, run_batches
from . import common

FINAL_TOPIC = "kline_final"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream: one file, or a folder in which more files may land.

    ``name`` may be a pattern such as ``kline_landed_*``, for files that land side by side.
    A file counts however old its modification time is.
    """
    session.configure(spark)
    path = tables.table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", topics.ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark takes a plain path for a folder; a pattern that matches just this name works for a single file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files of the feed as a stream with about one micro-batch a landing, into however many files each was split.

    Every micro-batch has a fixed cost, so their number must not grow with that of the files.
    """
    files = spark.read.parquet(tables.table_path(tables_dir, tables.KLINE_LANDED)).inputFiles()
    landings = landed.landed_files(spark, tables_dir)
    return stream_table(spark, tables_dir, tables.KLINE_LANDED, max_files=math.ceil(len(files) / len(landings)))


def enrichment_query(source: DataFrame, out: str, servers: str | None = None):
    """Writer of the consumer job: every raw message enriched and published to the final topic as keyless JSON.

    The topic is a folder of message envelopes under ``out``, or a Kafka topic with ``servers``.
    """
    def publish(records: DataFrame, batch_id: int) -> None:
        rows = E.enriched_records(records)
        value = topic_sink.json_encode(rows, klines.ENRICHED_COLUMNS)
        messages = topic_sink.envelope(rows, FINAL_TOPIC, value, headers=topic_sink.position_headers())
        if servers:
            topic_sink.write_topic(messages, servers=servers)
        else:
            topic_sink.write_batch_once(messages, os.path.join(out, "final_topic"), batch_id)

    return once_per_record(source.filter(F.col("topic") == topics.RAW_TOPIC), out, publish)


def _read_enriched(spark: SparkSession, out: str, with_value: bool) -> DataFrame:
    """The published messages as rows again."""
    published = spark.read.parquet(os.path.join(out, "final_topic"))
    value = F.col("value").cast("string")
    back = published.select(topic_sink.header_value("src_partition").cast("int").alias("partition"),
                            topic_sink.header_value("src_offset").cast("long").alias("offset"),
                            F.from_json(value, klines.enriched_schema(spark)).alias("_row"), value.alias("value"))
    return back.select("partition", "offset", "_row.*", *(["value"] if with_value else []))


def kline_stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer job: stream kline_raw from the earliest offset, enrich every
    message and publish its JSON to the final topic; returns the published rows."""
    out = session.run_dir(spark, "kline_stream_enrich")
    drain(enrichment_query(stream_table(spark, tables_dir, tables.KLINE_MESSAGES), out))
    return _read_enriched(spark, out, with_value=True)


def kline_stream_restart(spark: SparkSession, tables_dir: str, stop_after_s: float = 1.0) -> DataFrame:
    """The consumer job stopped part-way (during its first micro-batch) and
    restarted from its checkpoint until drained; returns the file sink's
    final content, which holds every record exactly once."""
    out = session.run_dir(spark, "kline_stream_restart")
    source = stream_table(spark, tables_dir, tables.KLINE_MESSAGES)
    first = enrichment_query(source, out).trigger(processingTime="0 seconds").start()
    time.sleep(stop_after_s)
    first.stop()
    drain(enrichment_query(stream_table(spark, tables_dir, tables.KLINE_MESSAGES), out))
    return _read_enriched(spark, out, with_value=False)


def kline_stream_restart_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer job over files that land one after another, stopped twice on the way.

    It stops once between two micro-batches and once during a later one, each time
    resumes from its checkpoint, and ends with every distinct record exactly once.
    """
    out = session.run_dir(spark, "kline_stream_restart_multi")

    def job():
        return enrichment_query(stream_landings(spark, tables_dir), out)

    run_batches(job(), 1)
    run_batches(job(), 1, into_next=True)
    drain(job())
    return _read_enriched(spark, out, with_value=False)


def document_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the enriched stream as a document table partitioned by event date."""
    out = session.run_dir(spark, "document_sink")
    table = PartitionTable(spark, os.path.join(out, "documents"), "event_date")

    def index(records: DataFrame, batch_id: int) -> None:
        table.append(E.with_event_date(E.enriched_records(records)), batch_id)

    source = stream_table(spark, tables_dir, tables.KLINE_MESSAGES).filter(F.col("topic") == topics.RAW_TOPIC)
    drain(once_per_record(source, out, index))
    return table.read().select("partition", "offset", *klines.ENRICHED_COLUMNS, F.col("event_date").cast("date").alias("event_date"))


def land_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the document table from the landed messages, partitioned by event date.

    Frames that are not valid JSON go to a quarantine table beside it.
    """
    out = session.run_dir(spark, "documents")
    frames = session.land(feed.classify_frames(common.raw_records(spark, tables_dir, ["value"])), "classified")
    frames.filter(~F.col("valid")).select("partition", "offset", "value", "reason") \
        .write.parquet(os.path.join(out, "quarantine"))
    valid = frames.filter("valid").select("partition", "offset", F.col("value").cast("string").alias("text"))
    enriched = E.with_event_date(klines.enrich_payloads(valid, "text", ("partition", "offset")))
    path = os.path.join(out, "documents")
    documents.write_documents(enriched, path)
    return spark.read.parquet(path)


def kline_backfill_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill: quarantine frames that are not valid JSON, enrich the rest
    and append them to the document table partitioned by event date."""
    return land_documents(spark, tables_dir).select("partition", "offset", *klines.ENRICHED_COLUMNS, "event_date")


def _archive_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        archive.write_csv_batch(batch.select("value"), batch_id, path)
    return write


def stream_archive_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message value as text, one headerless CSV directory per micro-batch."""
    out = session.run_dir(spark, "stream_archive_csv")
    source = stream_table(spark, tables_dir, tables.KLINE_MESSAGES)
    values = E.distinct_stream(source, topics.RECORD_ID).select(archive.archived_value(F.col("value")).alias("value"))
    path = os.path.join(out, "archive")
    drain(values.writeStream.foreachBatch(_archive_batches(path))
          .option("checkpointLocation", os.path.join(out, "checkpoint")))
    back = archive.read_csv_batches(spark, path, "value string")
    return back.select(archive.restored_value(F.col("value")).alias("value"))


def fan_out(path: str, show: bool = True):
    """``foreachBatch`` body delivering one micro-batch to the console, the CSV
    archive and the document table.  The batch is read once and cached for the
    three sinks; any sink failure fails the query, and each sink overwrites its
    output for the batch id, so replays do not duplicate."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ids = batch.select("topic", "partition", "offset")
            if show:
                archive.print_rows(ids, batch_id)
            ids.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
                .parquet(f"{path}/console_log/batch_id={batch_id}")
            archive.write_csv_batch(
                batch.select("topic", "partition", "offset", archive.bytes_as_text(F.col("value")).alias("value")),
                batch_id, f"{path}/csv")
            docs = batch.select("topic", "partition", "offset", "timestamp",
                                F.to_date("timestamp").alias("event_date"),
                                F.try_validate_utf8(F.col("value").cast("string")).alias("text"))
            docs.write.mode("overwrite").parquet(f"{path}/documents/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return deliver


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic stream once per micro-batch and deliver it to the console,
    the CSV archive and the document table; returns what each sink holds."""
    out = session.run_dir(spark, "stream_fanout")
    source = stream_table(spark, tables_dir, tables.KLINE_MESSAGES)
    rows = E.distinct_stream(source, topics.RECORD_ID)
    drain(rows.writeStream.foreachBatch(fan_out(out))
          .option("checkpointLocation", os.path.join(out, "checkpoint")))
    console = spark.read.parquet(f"{out}/console_log").select(F.lit("console").alias("sink"), *topics.RECORD_ID)
    csv = archive.read_csv_batches(spark, f"{out}/csv", "topic string, partition int, offset long, value string") \
        .select(F.lit("csv").alias("sink"), *topics.RECORD_ID)
    docs = spark.read.parquet(f"{out}/documents").select(F.lit("documents").alias("sink"), *topics.RECORD_ID)
    return console.unionByName(csv).unionByName(docs)


def console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the first decoded rows of each micro-batch to the console for inspection;
    returns how many rows every micro-batch brought."""
    out = session.run_dir(spark, "console_sink")
    source = stream_table(spark, tables_dir, tables.KLINE_MESSAGES)
    rows = source.select("topic", "partition", "offset", F.try_validate_utf8(F.col("value").cast("string")).alias("text"))

    def show(batch: DataFrame, batch_id: int) -> None:
        archive.show_batch(batch, batch_id)
        batch.agg(F.count("*").alias("rows")).write.mode("overwrite").parquet(f"{out}/printed/batch_id={batch_id}")

    drain(rows.writeStream.foreachBatch(show).option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(f"{out}/printed").select(F.col("batch_id").cast("long").alias("batch_id"), "rows")


def _hourly_stream(spark: SparkSession, tables_dir: str, watermark: str | None) -> DataFrame:
    source = stream_table(spark, tables_dir, tables.KLINE_MESSAGES)
    rows = E.enriched_stream(source, event_ts=True, event_watermark=watermark).filter(F.col("event_ts").isNotNull())
    key = H.order_key(F.col("event_ts"), F.col("last_trade_id"))
    close_key = F.when(F.col("close_price").isNotNull(), key)
    return (rows.groupBy(F.window("event_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("updates"), F.max_by("close_price", close_key).alias("close_price"),
                 F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"))
            .select(F.col("w.start").alias("bucket_start"), "updates", "close_price", "high_price", "low_price"))


def stream_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly panel: a stateful streaming aggregation (no watermark, late
    rows count) whose complete result replaces the panel table each batch."""
    out = session.run_dir(spark, "stream_histogram")
    path = os.path.join(out, "panel")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    drain(_hourly_stream(spark, tables_dir, None).writeStream.outputMode("complete").foreachBatch(publish)
          .option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(path)


def stream_histogram_watermark(spark: SparkSession, tables_dir: str, watermark: str = "1 hour") -> DataFrame:
    """Live hourly panel with a watermark on event time: state is bounded and
    each hour is appended once the watermark passes it; rows later than the
    watermark are dropped."""
    out = session.run_dir(spark, "stream_histogram_watermark")
    path = os.path.join(out, "panel")
    drain(_hourly_stream(spark, tables_dir, watermark).writeStream.outputMode("append").format("parquet")
          .option("path", path).option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(path)


def snapshot_reports(prefixes: DataFrame, pairs: DataFrame, path: str):
    """``foreachBatch`` body computing the market snapshot and the watchlist and
    coin reports for the polls of one micro-batch of responses."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tick, fund, oi = R.tickers(batch), R.funding_rates(batch), R.open_interest(batch)
            outputs = {
                "market_snapshot": market.market_snapshot(tick, fund, oi, pairs),
                "watchlist_prices": watchlist.product_prices(R.products(batch), prefixes),
                "watchlist_tickers": watchlist.ticker_summary(tick, prefixes),
            }
            coin_list = R.coins(batch)
            ids = market.resolve_ids(coin_list, coin_list.select("poll_ts").distinct(), prefixes)
            outputs["coin_fundamentals"] = market.fundamentals_report(ids, R.coin_details(batch))
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return process


def snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the market snapshot and watchlist reports as poll responses land;
    returns the market snapshot table."""
    out = session.run_dir(spark, "snapshot_stream")
    prefixes = tables.load(spark, tables_dir, tables.WATCH_PREFIXES)
    pairs = tables.load(spark, tables_dir, tables.SNAPSHOT_PAIRS)
    source = stream_table(spark, tables_dir, tables.API_RESPONSES)
    drain(source.writeStream.foreachBatch(snapshot_reports(prefixes, pairs, out))
          .option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(f"{out}/market_snapshot").drop("batch_id")
