"""Health of the whole system: feed, polls and container logs on one time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators.feed import validation_reason
from ..sources import responses
from ..sources.topics import RAW_TOPIC
from . import common
from .logs import container_log_scan

COUNTS = ["frames", "rejected_frames", "responses", "failed_responses", "log_lines", "error_lines"]


def _per_hour(events: DataFrame, time: str, total: str, bad: str) -> DataFrame:
    """Events, and those flagged ``bad``, per UTC hour."""
    return events.groupBy(F.date_trunc("hour", time).alias("hour")).agg(
        F.count(F.lit(1)).alias(total), F.count_if(F.col("bad")).alias(bad))


def feed_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed frames and rejects, responses and failures, log and error lines per hour with any of them.

    Repeated deliveries of a frame and exact repeats of a response count once.  They are
    told by record id and by a digest, so that no payload or body is shuffled.
    """
    frames = (common.messages(spark, tables_dir).filter(F.col("topic") == RAW_TOPIC)
              .select("partition", "offset", "timestamp", validation_reason(F.col("value")).isNotNull().alias("bad"))
              .dropDuplicates(["partition", "offset"]))
    polls = tables.load(spark, tables_dir, tables.API_RESPONSES).select(
        "poll_ts", "endpoint", "request_key", "status_code", F.sha2("body", 256).alias("digest"),
        (~responses.is_ok()).alias("bad")).distinct()
    lines = container_log_scan(spark, tables_dir).filter(F.col("time").isNotNull()).select(
        "time", (F.col("stream") == "stderr").alias("bad"))
    hours = (_per_hour(frames, "timestamp", "frames", "rejected_frames")
             .unionByName(_per_hour(polls, "poll_ts", "responses", "failed_responses"), allowMissingColumns=True)
             .unionByName(_per_hour(lines, "time", "log_lines", "error_lines"), allowMissingColumns=True))
    return hours.groupBy("hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
