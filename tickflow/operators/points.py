"""Tagged time-series points ``(time, measurement, tags, field, value)``.

Points are stored partitioned by measurement and date, so a query for one
measurement over a time range prunes to the partitions it needs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_COLUMNS = ["time", "measurement", "tags", "field", "value"]

# Reference SQL (DuckDB dialect): 'kline_close' points in the hour before the latest point time.
POINTS_LAST_HOUR_SQL = """
SELECT time, measurement, tags, field, value
FROM ts_points
WHERE measurement = 'kline_close'
  AND time >= (SELECT max(time) FROM ts_points) - INTERVAL 1 HOUR
  AND time < (SELECT max(time) FROM ts_points)
"""


def to_points(df: DataFrame, measurement: str, time_col: str, tags: list[str], fields: list[str]) -> DataFrame:
    """One point per (row, field) with a non-NULL value; tags with NULL values left out."""
    tag_map = F.map_filter(
        F.create_map(*[x for t in tags for x in (F.lit(t), F.col(t).cast("string"))]),
        lambda k, v: v.isNotNull())
    base = df.select(F.col(time_col).alias("time"), tag_map.alias("tags"),
                     *[F.col(f).cast("double").alias(f) for f in fields])
    long = base.unpivot(["time", "tags"], fields, "field", "value").filter(F.col("value").isNotNull())
    return long.select("time", F.lit(measurement).alias("measurement"), "tags", "field", "value")


def write_points(points: DataFrame, path: str, mode: str = "append") -> None:
    """Append points to a table partitioned by measurement and UTC date."""
    (points.withColumn("date", F.to_date("time"))
     .write.mode(mode).partitionBy("measurement", "date").parquet(path))


def query_points(points: DataFrame, measurement: str, now: datetime | int, lookback: timedelta = timedelta(hours=1),
                 date_partitioned: bool = False) -> DataFrame:
    """Points of one measurement with ``now - lookback <= time < now``, as stored.

    ``now`` is a timestamp or epoch microseconds; the clock is never read.
    With ``date_partitioned`` the date partitions outside the range are pruned.
    """
    now_us = now if isinstance(now, int) else int(now.timestamp() * 1_000_000)
    start_us = now_us - int(lookback.total_seconds() * 1_000_000)
    start, end = F.timestamp_micros(F.lit(start_us)), F.timestamp_micros(F.lit(now_us))
    cond = (F.col("measurement") == measurement) & (F.col("time") >= start) & (F.col("time") < end)
    if date_partitioned:
        cond = cond & F.col("date").between(F.to_date(start), F.to_date(end))
    return points.filter(cond).select(*POINT_COLUMNS)


def series_key(tags: F.Column) -> F.Column:
    """Tags in a canonical, groupable form (entries sorted by key and value)."""
    return F.array_sort(F.map_entries(tags))


def latest_values(points: DataFrame) -> DataFrame:
    """Per series (measurement, tags, field): greatest time with a non-NULL value and that value."""
    rows = points.filter(F.col("value").isNotNull()).withColumn("_tags", series_key(F.col("tags")))
    return (rows.groupBy("measurement", "_tags", "field")
            .agg(F.max("time").alias("time"), F.max_by("value", "time").alias("value"))
            .select("measurement", F.map_from_entries("_tags").alias("tags"), "field", "time", "value"))
