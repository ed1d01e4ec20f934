"""Container log jobs: scan, host metadata and the shipping job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import session, tables
from ..operators import incidents, logs as L
from ..sources import logs as S


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.LOG_LINES)


def container_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed container log records with the container id from the file path."""
    return S.parse_log_lines(_lines(spark, tables_dir))


def log_metadata_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records with host and cloud attributes (NULL for unknown hosts)."""
    hosts = tables.load(spark, tables_dir, tables.LOG_HOSTS)
    return L.with_host_metadata(container_log_scan(spark, tables_dir), hosts)


def container_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping job: parse lines, attach host metadata, append records to a table
    partitioned by event date and unreadable lines to a quarantine; returns the
    landed records."""
    out = session.run_dir(spark, "container_log_ingest")
    records, rejects = S.split_log_lines(_lines(spark, tables_dir))
    hosts = tables.load(spark, tables_dir, tables.LOG_HOSTS)
    landed = L.with_event_date(L.with_host_metadata(records, hosts))
    table = os.path.join(out, "logs")
    landed.write.mode("append").partitionBy("event_date").parquet(table)
    rejects.write.mode("append").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(table).select(
        "host", "container_id", "stream", "time", "log", "os", "cloud_region", "provider", "event_date")


def log_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that follow one another closely as incidents per container, with host metadata.

    Lines that the runtime split are joined first, and the whole messages are kept as a table.
    """
    records, _ = S.split_log_lines(_lines(spark, tables_dir), ("path", "line"))
    messages = session.land(incidents.joined_messages(session.land(records, "log-records")), "log-messages")
    hosts = tables.load(spark, tables_dir, tables.LOG_HOSTS)
    return L.with_host_metadata(incidents.error_incidents(messages), hosts)
