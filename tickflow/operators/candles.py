"""Candle reductions: final candle states, daily bars and gap detection.

A kline row is an update of a candle whose volume, trade count, high and
low are running values, so candle-level figures come from each candle's
final update, never from sums over updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import to_double
from ..functions.times import ms_to_timestamp
from .klines import compiled_apart

# Seconds per unit of an interval label such as 1m, 15m, 1h or 1d.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def final_candles(parsed: DataFrame) -> DataFrame:
    """One row per (symbol, interval, start_time) from kline wire columns.

    The final update is the one with the greatest
    (evt_ms, k_last_id, partition, offset), NULLs lowest; its prices, volume
    and trade count are returned unrounded.  ``closed`` is true when any
    update closed the candle; ``updates`` counts distinct payloads, so a
    re-sent update counts once.  ``parsed`` must carry the payload's ``digest``.

    Updates are first collapsed per (candle, payload digest), which also
    folds re-sends, then per candle; both steps aggregate map-side first.
    """
    rows = compiled_apart(parsed).filter((F.col("evt") == "kline") & F.col("k_sym").isNotNull()
                         & F.col("k_interval").isNotNull() & ms_to_timestamp(F.col("k_start_ms")).isNotNull())
    state = F.struct(
        F.col("evt_ms").alias("o1"), F.col("k_last_id").alias("o2"),
        F.col("partition").alias("o3"), F.col("offset").alias("o4"),
        to_double(F.col("k_open")).alias("open"), to_double(F.col("k_close")).alias("close"),
        to_double(F.col("k_high")).alias("high"), to_double(F.col("k_low")).alias("low"),
        to_double(F.col("k_volume")).alias("volume"), F.col("k_trades").alias("trades"),
    )
    keys = [F.col("k_sym").alias("symbol"), F.col("k_interval").alias("interval"),
            ms_to_timestamp(F.col("k_start_ms")).alias("start_time")]
    per_payload = (rows.groupBy(*keys, "digest")
                   .agg(F.max(state).alias("_last"), F.bool_or(F.col("k_closed")).alias("_closed")))
    per_candle = (per_payload.groupBy("symbol", "interval", "start_time")
                  .agg(F.max("_last").alias("_last"), F.bool_or("_closed").alias("_closed"),
                       F.count(F.lit(1)).alias("updates")))
    return per_candle.select(
        "symbol", "interval", "start_time",
        "_last.open", "_last.close", "_last.high", "_last.low", "_last.volume", "_last.trades",
        F.coalesce(F.col("_closed"), F.lit(False)).alias("closed"), "updates")


def daily_ohlc(candles: DataFrame) -> DataFrame:
    """Daily bars per (symbol, interval, UTC day of start_time) from final candles."""
    return (candles.groupBy("symbol", "interval", F.to_date("start_time").alias("day"))
            .agg(F.min_by("open", "start_time").alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "start_time").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("candles"),
                 F.count_if(F.col("closed")).alias("closed")))


def daily_risk(candles: DataFrame) -> DataFrame:
    """Realised volatility and deepest fall from a peak per (symbol, interval, UTC day).

    A candle's return is the logarithm of its close over the close before it, across
    midnight and gaps too; candles without a positive, finite close count as absent.
    Candles are sorted within a day only.  The return across midnight comes from the
    closes of the days, so that no task sorts all of a symbol's candles.
    """
    key, day = ["symbol", "interval"], ["symbol", "interval", "day"]
    in_day = Window.partitionBy(*day).orderBy("start_time")
    close = F.col("close")
    priced = (candles.filter((close > 0) & (close < float("inf"))).withColumn("day", F.to_date("start_time"))
              .select(*day, "start_time", "close", F.ln(close / F.lag("close").over(in_day)).alias("_return"),
                      F.max("close").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_peak")))
    days = priced.groupBy(*day).agg(
        F.count(F.lit(1)).alias("candles"), F.sum(F.col("_return") * F.col("_return")).alias("_squares"),
        F.max((F.col("_peak") - close) / F.col("_peak") * 100).alias("max_drawdown_pct"),
        F.min_by("close", "start_time").alias("_first"), F.max_by("close", "start_time").alias("_last"))
    overnight = F.ln(F.col("_first") / F.lag("_last").over(Window.partitionBy(*key).orderBy("day")))
    squares = F.col("_squares")
    return days.withColumn("_night", overnight * overnight).select(
        *day, "candles", F.sqrt(F.coalesce(squares + F.col("_night"), squares, F.col("_night"))).alias("volatility"),
        "max_drawdown_pct")


def interval_seconds(label: F.Column) -> F.Column:
    """Width in seconds of a label ``<integer><s|m|h|d>``; NULL for other labels and widths beyond a long."""
    parts = F.regexp_extract(label, r"^([0-9]+)([smhd])$", 1)
    unit = F.regexp_extract(label, r"^([0-9]+)([smhd])$", 2)
    per_unit = F.coalesce(*[F.when(unit == u, F.lit(s)) for u, s in UNIT_SECONDS.items()])
    return F.when(parts != "", F.try_multiply(parts.try_cast("long"), per_unit))


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Per (symbol, interval): first and last candle start, candles seen and
    interval slots between them with no candle."""
    agg = (candles.groupBy("symbol", "interval")
           .agg(F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
                F.count(F.lit(1)).alias("candles")))
    width = interval_seconds(F.col("interval"))
    span = F.unix_seconds("last_start") - F.unix_seconds("first_start")
    missing = F.when(width > 0, F.floor(span / width).cast("long") + 1 - F.col("candles"))
    return agg.select("symbol", "interval", "first_start", "last_start", "candles", missing.alias("missing"))
