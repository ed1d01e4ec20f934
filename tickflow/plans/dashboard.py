"""Dashboard jobs: the panels and the fixed-width histogram over enriched klines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panels
from ..operators.histogram import Metric
from . import common, streams


def _rows(spark: SparkSession, tables_dir: str, metrics: list[Metric], by: tuple[str, ...] = ()) -> DataFrame:
    """Enriched rows with a known event time.

    Landed copies are dropped only when the metrics need it, and after parsing, so that
    the columns of the panel are shuffled and not the payloads.
    """
    rows = common.enriched_klines(spark, tables_dir, dedup=False, event_ts=True).filter(F.col("event_ts").isNotNull())
    if not panels.needs_distinct_rows(metrics):
        return rows
    used = dict.fromkeys(["partition", "offset", "event_ts", "last_trade_id", *by, *[m.source for m in metrics if m.source]])
    return rows.select(*used).dropDuplicates(["partition", "offset"])


def _panel(spark, tables_dir, metrics, by=()):
    return panels.panel(spark, _rows(spark, tables_dir, metrics, by), metrics, "auto", by)


def panel_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest average, close, high, low and open price per auto-width bucket."""
    return _panel(spark, tables_dir, panels.PRICES)


def panel_prices_range(spark: SparkSession, tables_dir: str, start: str = "2024-05-25T17:06:00Z",
                       end: str = "2024-06-03T22:02:00Z") -> DataFrame:
    """The prices panel for a viewer's time range, from the document table.

    Counts rows with ``start <= event_time < end``.  Buckets cover the range whether or
    not it has rows, and come in time order.  Only the range's dates are read.
    """
    documents = streams.land_documents(spark, tables_dir)
    return panels.prices_between(spark, documents, start, end)


def dashboard_refresh(spark: SparkSession, tables_dir: str, start: str = "2024-05-25T17:06:00Z",
                      end: str = "2024-06-03T22:02:00Z") -> DataFrame:
    """The whole dashboard for a viewer's time range: one row per panel, bucket and metric."""
    return panels.dashboard_between(spark, streams.land_documents(spark, tables_dir), start, end)


def panel_prices_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prices panel split by symbol, every symbol over the bucket range of all rows."""
    panel = _panel(spark, tables_dir, panels.PRICES, ("symbol",))
    return panel.filter(F.col("symbol").isNotNull())


def panel_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median volume per 10-minute bucket and its share of all medians (exact median)."""
    metrics = [Metric("median_volume", "median", "volume")]
    return panels.volume_share(spark, _rows(spark, tables_dir, metrics))


def panel_volume_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volume panel with a bounded-memory approximate median."""
    metrics = [Metric("median_volume", "approx_median", "volume")]
    return panels.volume_share(spark, _rows(spark, tables_dir, metrics), approximate=True)


def panel_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trade liquidity, price spread %, price range and liquidity ratio per bucket."""
    return _panel(spark, tables_dir, panels.LIQUIDITY)


def panel_liquidity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest liquidity ratio per auto-width bucket."""
    return _panel(spark, tables_dir, panels.HEATMAP)


def panel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume, average price spread and latest trade count per bucket."""
    return _panel(spark, tables_dir, panels.ACTIVITY)


def panel_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profit margin, NVT ratio, ROI, price spread, price change, bid-ask spread."""
    return _panel(spark, tables_dir, panels.RETURNS)


def date_histogram(spark: SparkSession, tables_dir: str, width_seconds: int = 3600) -> DataFrame:
    """Hourly update count, highest high, lowest low and latest close per symbol."""
    return panels.hourly_histogram(spark, _rows(spark, tables_dir, panels.HOURLY, ("symbol",)), ("symbol",), width_seconds)
