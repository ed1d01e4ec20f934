"""Watchlist reports: prefix-matched product prices and 24-hour tickers.

A watched prefix matches every pair that starts with it, case-sensitively,
so ``BTC`` also matches ``BTCDOWNUSDT``; the report takes the last match by
list position.  Prices are rounded to cents with Python's rule (half to
even on the exact binary value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import r2
from ..functions.times import ms_to_nearest_second, readable_text
from .joins import prefix_join


def _t(c: str) -> F.Column:
    return F.col(f"_t.{c}")


def match_watchlist(df: DataFrame, prefixes: DataFrame, col: str = "symbol") -> DataFrame:
    """Every (row, prefix) pair where the row's ``col`` starts with the prefix."""
    return prefix_join(df, col, prefixes.select("prefix").distinct())


def product_prices(products: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per poll, prefix and base asset: rounded high, low and current price of the
    last matching product."""
    matched = match_watchlist(products, prefixes)
    last = F.max_by(F.struct("high", "low", "close"), F.col("pos")).alias("_p")
    return (matched.groupBy("poll_ts", "prefix", "base").agg(last)
            .select("poll_ts", "prefix", "base", r2(F.col("_p.high")).alias("high"),
                    r2(F.col("_p.low")).alias("low"), r2(F.col("_p.close")).alias("current")))


def ticker_summary(tickers: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per poll and prefix: the last matching ticker of the whole-market list."""
    market = tickers.filter(F.col("request_key").isNull())
    matched = match_watchlist(market, prefixes)
    fields = ["symbol", "last_price", "open_time", "close_time", "count", "volume", "high_price", "low_price"]
    last = F.max_by(F.struct(*fields), F.col("pos")).alias("_t")
    return (matched.groupBy("poll_ts", "prefix").agg(last).select(
        "poll_ts", "prefix", _t("symbol").alias("symbol"), r2(_t("last_price")).alias("last"),
        readable_text(ms_to_nearest_second(_t("open_time"))).alias("open_time"),
        readable_text(ms_to_nearest_second(_t("close_time"))).alias("close_time"),
        _t("count").alias("count"), _t("volume").alias("volume"), _t("high_price").alias("high"),
        _t("low_price").alias("low"), _t("last_price").alias("current"), F.lit("200").alias("status")))
