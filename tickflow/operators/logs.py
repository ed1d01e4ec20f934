"""Container log enrichment: host metadata and date-partitioned landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST_COLUMNS = ["os", "cloud_region", "provider"]


def with_host_metadata(records: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left join of log records to the host table; unknown hosts give NULLs."""
    return records.join(hosts.select("host", *HOST_COLUMNS), "host", "left")


def with_event_date(records: DataFrame, time_col: str = "time") -> DataFrame:
    return records.withColumn("event_date", F.to_date(time_col))
