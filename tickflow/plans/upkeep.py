"""Jobs that keep stored tables right while feed files land, get repeated or come late."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions.json import utf8_text
from ..operators import feed, offsets, rollups
from ..operators.klines import compiled_apart, enrich_payloads
from ..sinks.partitions import PartitionTable
from ..sources import landed, topics
from ..streaming import enrichment as E
from ..streaming.landing import take_in_files

DOCUMENTS_A_FILE = 1_000_000


def landing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offset of the landed stream accounted for: which file brought it, late or not, and what never came."""
    return offsets.file_runs(landed.read_landed(spark, tables_dir).select(*topics.RECORD_ID, "timestamp", "file"))


def _dated_rows(records: DataFrame) -> DataFrame:
    """Enriched rows of raw records with ``event_ts`` and its ``day``."""
    text = records.where(F.col("topic") == topics.RAW_TOPIC).select("partition", "offset", utf8_text(F.col("value")).alias("text"))
    return compiled_apart(enrich_payloads(text, "text", ("partition", "offset"), event_ts=True)).where("event_ts is not null")


def with_day(buckets: DataFrame) -> DataFrame:
    return buckets.withColumn("day", F.to_date("bucket_start"))


def days_of(buckets: DataFrame) -> list[str]:
    """Days that some aggregated rows fall on."""
    return [str(r["day"]) for r in buckets.select("day").distinct().collect()]


def update_rollups(spark: SparkSession, tables_dir: str, folder: str) -> PartitionTable:
    """Take newly landed files into the roll-ups under ``folder``; only the days that a file touches are rewritten."""
    table = PartitionTable(spark, os.path.join(folder, "rollups"), "day")

    def add(records: DataFrame, number: int) -> None:
        if number <= table.applied:
            return
        new = with_day(session.land(rollups.all_widths(rollups.partial_rollups(_dated_rows(records))), "new-rollups"))
        known = table.read(days_of(new))
        merged = new if known is None else with_day(rollups.merged_rollups(new.drop("day").unionByName(known.drop("day"))))
        table.replace(merged.repartition("day"), number)

    take_in_files(spark, tables_dir, folder, add)
    return table


def dashboard_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored buckets of every width, kept current file by file, with the figures of all panels."""
    table = update_rollups(spark, tables_dir, session.run_dir(spark, "dashboard-rollups"))
    return rollups.finished(table.read())


def update_hours(spark: SparkSession, tables_dir: str, folder: str) -> tuple[PartitionTable, PartitionTable]:
    """Take newly landed files into the hourly panel under ``folder``; returns the panel and the log of its revisions."""
    panel = PartitionTable(spark, os.path.join(folder, "panel"), "day")
    log = PartitionTable(spark, os.path.join(folder, "revisions"), "file")

    def revise(records: DataFrame, number: int) -> None:
        if number <= panel.applied:
            return
        changes = with_day(session.land(rollups.hour_states(_dated_rows(records)), "changed-hours"))
        current = panel.read(days_of(changes))
        revised = session.land(rollups.revised_hours(changes.drop("day"), current), "revised-hours")
        # The log comes first: if the job stops here, the panel still tells what the hours were before.
        log.replace(revised.withColumn("file", F.lit(number)), number)
        new = with_day(revised.drop("new_updates"))
        if current is not None:
            new = new.unionByName(current.join(revised, "bucket_start", "left_anti"))
        panel.replace(new.repartition("day"), number)

    take_in_files(spark, tables_dir, folder, revise)
    return panel, log


def panel_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every hour of the live panel, with the landed file that caused it."""
    _, log = update_hours(spark, tables_dir, session.run_dir(spark, "panel-revisions"))
    return log.read().select("file", "bucket_start", "version", "new_updates", "updates", F.col("close.close_price").alias("close_price"),
                             "high_price", "low_price")


def land_file_documents(spark: SparkSession, tables_dir: str, folder: str) -> PartitionTable:
    """Append the documents of newly landed files to the document table under ``folder``, by event date."""
    table = PartitionTable(spark, os.path.join(folder, "documents"), "event_date")

    def append(records: DataFrame, number: int) -> None:
        valid = feed.classify_frames(records.where(F.col("topic") == topics.RAW_TOPIC)).where("valid")
        text = valid.select("partition", "offset", F.col("value").cast("string").alias("text"))
        table.append(E.with_event_date(enrich_payloads(text, "text", ("partition", "offset"))), number)

    take_in_files(spark, tables_dir, folder, append)
    return table


def file_counts(table: PartitionTable) -> DataFrame:
    """``file_path, event_date, documents`` of every data file."""
    return table.files().groupBy("file_path", F.col("event_date").cast("date").alias("event_date")).agg(F.count("*").alias("documents"))


def compact_documents(table: PartitionTable, documents_a_file: int = DOCUMENTS_A_FILE) -> None:
    """Rewrite every date that has more files than it needs, and switch to the new files in one step.

    A document's place follows from its file and row, so nothing is sorted.  Dates
    that have as few files as possible are left alone.
    """
    in_date = Window.partitionBy("event_date")
    wanted = F.ceil(F.sum("documents").over(in_date) / documents_a_file)
    before = F.sum("documents").over(in_date.orderBy("file_path")) - F.col("documents")
    counts = session.land(file_counts(table).withColumn("_wanted", wanted).withColumn("_files", F.count("*").over(in_date))
                          .withColumn("_before", before).where("_files > _wanted").select("file_path", "_before"), "file-counts")
    if counts.isEmpty():
        return
    rows = table.read().select("*", "_metadata.file_path", F.col("_metadata.row_index").alias("_row")).join(counts, "file_path")
    slot = F.floor((F.col("_before") + F.col("_row")) / documents_a_file)
    table.replace(rows.withColumn("_slot", slot).repartition("event_date", "_slot").drop("file_path", "_row", "_before", "_slot"),
                  rows_a_file=documents_a_file)


def document_table_upkeep(spark: SparkSession, tables_dir: str, documents_a_file: int = DOCUMENTS_A_FILE) -> DataFrame:
    """Land the document table file by file, compact it, and report each date's documents and files."""
    table = land_file_documents(spark, tables_dir, session.run_dir(spark, "document-upkeep"))
    files = lambda name: file_counts(table).groupBy("event_date").agg(F.count("*").alias(name))
    before = session.land(files("files_before"), "files-before")
    compact_documents(table, documents_a_file)
    content = table.read().groupBy(F.col("event_date").cast("date").alias("event_date")).agg(
        F.count("*").alias("documents"), F.count_distinct("symbol").alias("symbols"), F.count_if("is_kline_closed").alias("closed"))
    same = lambda other: content["event_date"].eqNullSafe(other["event_date"])
    after = files("files_after")
    return content.join(before, same(before)).join(after, same(after)).select(
        content["event_date"], "documents", "symbols", "closed", "files_before", "files_after")
