"""Messages and incidents out of container log records.

The container runtime splits long lines into records, of which only the last ends in a
newline.  Records are sorted within an hour only.  What crosses an hour's border is settled
with one row per hour, so no task sorts everything that a busy container wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WRITER = ["host", "container_id", "stream"]
GAP_SECONDS = 30 * 60


def joined_messages(records: DataFrame) -> DataFrame:
    """``host, container_id, stream, time, line, log``: records joined up to the one that ends in a newline.

    ``records`` holds parsed log records with their ``path`` and ``line``.  Rows without time or log are left
    out, and equal lines of a file count once.  Order is by time, then by line.  A
    message has the time and line of its first piece.
    """
    order = ["time", "line", "path"]
    hour = Window.partitionBy(*WRITER, "hour").orderBy(*order)
    rows = records.where("time is not null and log is not null").withColumn("hour", F.date_trunc("hour", "time"))
    repeated = F.lag(F.struct("line", "path")).over(hour) == F.struct("line", "path")
    distinct = rows.withColumn("_repeated", F.coalesce(repeated, F.lit(False))).where("not _repeated").drop("_repeated")
    ended = F.col("log").endswith("\n").cast("int")
    # A message is numbered by the newlines before it: those of earlier hours, and those within the hour.
    before = Window.partitionBy(*WRITER).orderBy("hour")
    hours = distinct.groupBy(*WRITER, "hour").agg(F.sum(ended).alias("_ended"))
    hours = hours.select(*[F.col(c).alias(f"_{c}") for c in [*WRITER, "hour"]], (F.sum("_ended").over(before) - F.col("_ended")).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*WRITER, "hour"]]
    within = F.coalesce(F.sum(ended).over(hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = distinct.withColumn("_within", within).join(hours, same).withColumn("_message", F.col("_before") + F.col("_within"))
    parts = F.array_sort(F.collect_list(F.struct(*order, "log")))
    messages = pieces.groupBy(*WRITER, "_message").agg(parts.alias("_parts"))
    return messages.select(*WRITER, F.col("_parts")[0]["time"].alias("time"), F.col("_parts")[0]["line"].alias("line"),
                           F.array_join(F.col("_parts.log"), "").alias("log"))


def error_incidents(messages: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Errors of a container that follow one another by at most ``gap_seconds``, as one row each time.

    Errors are messages on ``stderr``.  Returns ``host, container_id, start_time, end_time, errors, first_error``.
    """
    container = ["host", "container_id"]
    gap = F.expr(f"interval {int(gap_seconds)} seconds")

    def grouped(rows: DataFrame, within: list[str]) -> DataFrame:
        """Neighbouring rows (``start_time, end_time, errors, first``) made one where the gap is small."""
        order = Window.partitionBy(*within).orderBy("first")
        new = F.when(F.col("start_time") <= F.lag("end_time").over(order) + gap, 0).otherwise(1)
        return (rows.withColumn("_new", new).withColumn("_group", F.sum("_new").over(order)).groupBy(*within, "_group")
                .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("errors").alias("errors"),
                     F.min("first").alias("first")).drop("_group"))

    errors = messages.where(F.col("stream") == "stderr").select(
        *container, F.date_trunc("hour", "time").alias("hour"), F.col("time").alias("start_time"), F.col("time").alias("end_time"),
        F.lit(1).alias("errors"), F.struct("time", "line", "log").alias("first"))
    # An hour holds few groups, so the second pass sorts few rows of even the busiest container.
    whole = grouped(grouped(errors, [*container, "hour"]).drop("hour"), container)
    return whole.select(*container, "start_time", "end_time", "errors", F.col("first.log").alias("first_error"))
