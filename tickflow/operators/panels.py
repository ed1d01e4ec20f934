"""The dashboard's panels over enriched kline rows.

Each panel is a time histogram of the enriched rows (all symbols mixed
unless split by symbol) with empty buckets included:

* prices: latest average, close, high, low and open price (auto width);
* volume: median volume per 10-minute bucket and its share of all medians;
* liquidity: latest trade liquidity, price spread %, price range, liquidity ratio;
* liquidity heatmap: latest liquidity ratio;
* activity: average volume, average price spread, latest trade count;
* returns: latest profit margin, NVT ratio, ROI, price spread, price change, bid-ask spread.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import histogram as H
from .histogram import Metric, last

VOLUME_WIDTH = 600  # the volume panel's fixed 10-minute buckets

PRICES = [last("average_price"), last("close_price"), last("high_price"), last("low_price"), last("open_price")]
LIQUIDITY = [last("trade_liquidity"), last("price_spread_percentage"), last("price_range"), last("liquidity_ratio")]
HEATMAP = [last("liquidity_ratio")]
ACTIVITY = [Metric("avg_volume", "avg", "volume"), Metric("avg_price_spread", "avg", "price_spread"),
            last("number_of_trades")]
RETURNS = [last("profit_margin"), last("nvtratio"), last("roi"), last("price_spread"), last("price_change"),
           last("bid_ask_spread")]
MEDIAN_VOLUME = Metric("median_volume", "median", "volume")
HOURLY = [Metric("updates", "count"), Metric("high_price", "max", "high_price"),
          Metric("low_price", "min", "low_price"), last("close_price")]


def needs_distinct_rows(metrics: list[Metric]) -> bool:
    """Whether repeated copies of a row would change the metrics.

    Latest value, max and min ignore repeats, so those panels can skip the
    de-duplication shuffle.
    """
    return any(m.kind in ("count", "avg", "median", "approx_median") for m in metrics)


def panel(spark: SparkSession, enriched: DataFrame, metrics: list[Metric], width: int | str = "auto",
          by: tuple[str, ...] = ()) -> DataFrame:
    """A panel with empty buckets: ``bucket_start`` plus one column per metric."""
    return H.histogram(spark, enriched, metrics, width, by=by, include_empty=True)


def panel_between(spark: SparkSession, documents: DataFrame, metrics: list[Metric], start: str, end: str,
                  width: int | None = None) -> DataFrame:
    """A panel over ``documents`` (with ``event_date``) from ``start`` up to ``end``, RFC 3339 text in UTC.

    Its buckets cover the range, rows or not.  Without a ``width`` the range's length decides it.
    """
    low, high = (int(datetime.fromisoformat(t).timestamp()) for t in (start, end))
    width = width or H.auto_width(max(0, high - low))
    first, last_bucket = low // width, (high - 1) // width
    time = F.to_timestamp("event_time", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = (documents.filter(F.col("event_date").between(start[:10], end[:10])).withColumn("event_ts", time)
            .filter((F.unix_seconds("event_ts") >= low) & (F.unix_seconds("event_ts") < high)))
    found = H.histogram(spark, rows, metrics, width, include_empty=False)
    buckets = spark.range(first, last_bucket + 1 if high > low else first)
    return buckets.select(H.bucket_start(F.col("id"), width).alias("bucket_start")).join(found, "bucket_start", "left")


def prices_between(spark: SparkSession, documents: DataFrame, start: str, end: str) -> DataFrame:
    """The prices panel of a time range, in time order."""
    return panel_between(spark, documents, PRICES, start, end).orderBy("bucket_start")


def _long_form(table: DataFrame, panels: dict[str, list[str]]) -> DataFrame:
    """One row per panel, bucket and metric from a table with a column per metric."""
    cells = [F.struct(F.lit(panel).alias("panel"), F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
             for panel, names in panels.items() for name in names]
    return table.select("bucket_start", F.inline(F.array(*cells))).select("panel", "bucket_start", "metric", "value")


def dashboard_between(spark: SparkSession, documents: DataFrame, start: str, end: str) -> DataFrame:
    """All six panels of a time range: ``panel, bucket_start, metric, value``.

    The panels with an automatic width share it, so one pass over the documents serves them all.
    """
    shared = {"panel_prices": PRICES, "panel_liquidity": LIQUIDITY, "panel_liquidity_heatmap": HEATMAP,
              "panel_activity": ACTIVITY, "panel_returns": RETURNS}
    metrics = list(dict.fromkeys(m for group in shared.values() for m in group))
    table = panel_between(spark, documents, metrics, start, end)
    volume = H.share_of_total(panel_between(spark, documents, [MEDIAN_VOLUME], start, end, VOLUME_WIDTH), MEDIAN_VOLUME.name)
    return _long_form(table, {panel: [m.name for m in group] for panel, group in shared.items()}).unionByName(
        _long_form(volume, {"panel_volume": [MEDIAN_VOLUME.name, "share_pct"]}))


def volume_share(spark: SparkSession, enriched: DataFrame, approximate: bool = False) -> DataFrame:
    """Median volume per 10-minute bucket and each bucket's share of the sum of medians."""
    kind = "approx_median" if approximate else "median"
    buckets = H.histogram(spark, enriched, [Metric("median_volume", kind, "volume")], VOLUME_WIDTH,
                          include_empty=True)
    return H.share_of_total(buckets, "median_volume")


def hourly_histogram(spark: SparkSession, enriched: DataFrame, by: tuple[str, ...] = ("symbol",),
                     width: int = 3600) -> DataFrame:
    """Non-empty fixed-width buckets: update count, highest high, lowest low, latest close."""
    return H.histogram(spark, enriched, HOURLY, width, by=by, include_empty=False)
