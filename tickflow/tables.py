"""Loading the landed input tables of a feed.

A tables folder holds one Parquet dataset per table (``<name>.parquet``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import session as _session

KLINE_MESSAGES = "kline_messages"
KLINE_LANDED = "kline_landed_*"
API_RESPONSES = "api_responses"
LOG_LINES = "log_lines"
TS_POINTS = "ts_points"
WATCH_PREFIXES = "watch_prefixes"
SNAPSHOT_PAIRS = "snapshot_pairs"
LOG_HOSTS = "log_hosts"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; the session gets the package's settings first."""
    _session.configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))
