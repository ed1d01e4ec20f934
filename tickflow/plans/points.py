"""Time-series point jobs: storing enriched klines as points and reading points back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session, tables
from ..operators import points as P
from . import common


def points_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store close price, volume and market cap of every enriched update as points
    tagged by symbol and interval, partitioned by measurement and date."""
    enriched = common.enriched_klines(spark, tables_dir, event_ts=True).filter(F.col("event_ts").isNotNull())
    pts = P.to_points(enriched, "kline", "event_ts", ["symbol", "interval"], ["close_price", "volume", "market_cap"])
    path = os.path.join(session.run_dir(spark, "points_write"), "points")
    P.write_points(pts, path)
    return spark.read.parquet(path).select(*P.POINT_COLUMNS)


def points_last_hour(spark: SparkSession, tables_dir: str, measurement: str = "kline_close",
                     now=None) -> DataFrame:
    """Points of one measurement in the hour before ``now`` (default: latest point time)."""
    pts = tables.load(spark, tables_dir, tables.TS_POINTS)
    if now is None:
        now = pts.agg(F.max(F.unix_micros("time"))).first()[0]
    if now is None:
        return pts.limit(0).select(*P.POINT_COLUMNS)
    return P.query_points(pts, measurement, now)


def points_latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-NULL value of every series in the point store."""
    return P.latest_values(tables.load(spark, tables_dir, tables.TS_POINTS))
