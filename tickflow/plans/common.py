"""Inputs shared by the jobs: de-duplicated, decoded and enriched kline records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import klines
from ..sources import topics


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.KLINE_MESSAGES)


def raw_records(spark: SparkSession, tables_dir: str, columns: list[str], dedup: bool = True) -> DataFrame:
    """``kline_raw`` records narrowed to ``columns`` (plus partition, offset)."""
    return topics.topic_records(messages(spark, tables_dir), topics.RAW_TOPIC, columns, dedup)


def raw_text(spark: SparkSession, tables_dir: str, extra: list[str] = (), dedup: bool = True) -> DataFrame:
    """``kline_raw`` records with the payload decoded to ``text``."""
    df = raw_records(spark, tables_dir, ["value", *extra], dedup)
    return df.select("partition", "offset", *extra, F.try_validate_utf8(F.col("value").cast("string")).alias("text"))


def parsed_klines(spark: SparkSession, tables_dir: str, extra: list[str] = (), dedup: bool = True) -> DataFrame:
    """The 20 wire columns of every ``kline_raw`` record."""
    keep = ("partition", "offset", *extra)
    return klines.parse_klines(raw_text(spark, tables_dir, list(extra), dedup), "text", keep)


def enriched_klines(spark: SparkSession, tables_dir: str, dedup: bool = True,
                    supply: float = klines.DEFAULT_SUPPLY, event_ts: bool = False) -> DataFrame:
    """The 33-column enriched row of every ``kline_raw`` record, keyed by partition and offset.

    ``dedup=False`` skips collapsing landed copies; aggregates that are
    insensitive to repeated rows (latest value, max, min) use it to avoid
    a shuffle of the raw payloads.
    """
    keep = ("partition", "offset")
    return klines.enrich_payloads(raw_text(spark, tables_dir, [], dedup), "text", keep, supply, event_ts)
