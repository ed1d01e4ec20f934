"""Join helpers: prefix matching as an equi-join, and the latest known value as of a day.

Whether a side is broadcast is left to the planner, which knows its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_join(df: DataFrame, col: str, prefixes: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Rows of ``df`` paired with every prefix their ``col`` starts with (case-sensitive).

    Each row emits its own prefixes, up to the length of the longest watched one, and
    these are equi-joined with the prefix table.  NULL values never match.
    """
    watched = prefixes.select(F.col(prefix_col).alias("_pfx")).distinct()
    longest = watched.agg(F.max(F.length("_pfx"))).first()[0] or 0
    value = F.col(col)
    lengths = F.sequence(F.lit(0), F.least(F.length(value), F.lit(longest)))
    keyed = df.withColumn("_cand", F.explode(F.transform(lengths, lambda n: F.substring(value, F.lit(1), n))))
    return keyed.join(watched, F.col("_cand") == F.col("_pfx")).drop("_cand").withColumnRenamed("_pfx", prefix_col)


def with_latest_by_day(rows: DataFrame, polled: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` plus ``value``: the latest non-NULL one polled for their ``key`` up to the end of their ``day``.

    ``polled`` holds ``key, poll_ts, value``.  It is reduced to one row per key and day
    first, so the window sorts days, not polls.  NULL if no poll gave a value by then.
    """
    known = (polled.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, F.to_date("poll_ts").alias("day")).agg(F.max_by(value, "poll_ts").alias(value)))
    both = rows.withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).filter("_asked").drop("_asked")


def with_latest_before(asked: DataFrame, known: DataFrame, key: str, time: str, value: str,
                       span: int = 3_600_000) -> DataFrame:
    """``asked`` plus ``known_time`` and ``value``: from the row of ``known`` with its ``key`` and the greatest ``time`` up to its own.

    ``known`` holds one row per key and time, a number.  Its rows are sorted within one
    ``span`` only, and one row per key and span carries over into later spans, so no task
    sorts all rows of a frequent key.  Both columns are NULL if nothing was known by then.
    """
    in_span = F.floor(F.col(time) / span).alias("_span")
    found = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    both = (asked.withColumn("_asked", F.lit(True))
            .unionByName(known.select(key, time, found.alias("_found")), allowMissingColumns=True).withColumn("_span", in_span))
    so_far = Window.partitionBy(key, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.withColumn("_found", F.max("_found").over(so_far)).filter("_asked")
    ends = known.groupBy(key, in_span).agg(F.max(time).alias("_end"), F.max_by(value, time).alias("_value"))
    ends = ends.select(key, "_span", F.struct(F.col("_end").alias("time"), F.col("_value").alias("value")).alias("_carried"))
    earlier = Window.partitionBy(key).orderBy("_span").rangeBetween(Window.unboundedPreceding, -1)
    joined = (inside.unionByName(ends, allowMissingColumns=True)
              .withColumn("_found", F.coalesce("_found", F.max("_carried").over(earlier))).filter("_asked"))
    return joined.select(*asked.columns, F.col("_found.time").alias("known_time"), F.col("_found.value").alias(value))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only (other characters unchanged)."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
