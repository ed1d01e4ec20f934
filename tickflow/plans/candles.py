"""Jobs over kline updates: parsing, enrichment and candle reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import utf8_text
from ..operators import candles, indicators, klines
from . import common


def kline_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 typed wire fields of each distinct ``kline_raw`` record."""
    return common.parsed_klines(spark, tables_dir)


def kline_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns 1-20 of the enriched row (no metrics) per distinct record."""
    return klines.normalize_klines(common.parsed_klines(spark, tables_dir), ("partition", "offset"))


def kline_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete 33-column enriched row per distinct ``kline_raw`` record."""
    return common.enriched_klines(spark, tables_dir)


def closed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final state per candle (symbol, interval, start) from its updates.

    Landed copies of a record can't change the result, so they are not removed first.
    """
    records = common.raw_records(spark, tables_dir, ["value"], dedup=False)
    payloads = records.select("partition", "offset", F.sha2("value", 256).alias("digest"), utf8_text(F.col("value")).alias("text"))
    return candles.final_candles(klines.parse_klines(payloads, "text", ("partition", "offset", "digest")))


def symbol_daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close and volume per symbol and interval from final candles."""
    return candles.daily_ohlc(closed_candles(spark, tables_dir))


def daily_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realised volatility and deepest fall from a peak per symbol, interval and day."""
    return candles.daily_risk(closed_candles(spark, tables_dir))


def candle_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and interval: candle slots with no update between first and last."""
    return candles.candle_gaps(closed_candles(spark, tables_dir))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages, relative strength and Bollinger bands for every candle."""
    return indicators.technical_indicators(closed_candles(spark, tables_dir))
