"""Time-bucketed aggregation for dashboard panels.

Buckets have a fixed width ``W`` aligned to the Unix epoch.  An *auto*
width is the smallest of a fixed ladder whose bucket count over the data's
span stays at or below 100.  Panels may include empty buckets: one row per
bucket between the first and the last non-empty one, metrics NULL.

Aggregates are declared as :class:`Metric` objects.  Each has a partial
form (per group of rows) and a merge form, so rows are first reduced to one
row per (group, second) and only that reduced table is bucketed.  The
reduction runs before any width is known, which lets an auto width be
derived without parsing the input twice.

``last`` picks the value of the row with the greatest (time, last trade id),
NULL ids lowest, among rows where the value is not NULL.  The ordering key is
packed into one decimal so the aggregate stays a hash aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import land

# Auto-width ladder in seconds: 1s 5s 10s 30s 1m 5m 10m 30m 1h 3h 12h 1d 7d 30d 365d.
AUTO_WIDTHS = [1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000]
# Most buckets an auto width may produce over the data's span.
AUTO_MAX_BUCKETS = 100

# Shift that maps any long trade id to a positive number below 10**20 (NULL -> 0).
_ID_SHIFT = 2 ** 63 + 1


def order_key(t: Column, tie: Column | None = None) -> Column:
    """(epoch seconds of t, tie) packed into one decimal(38,0); NULL tie lowest."""
    scale = F.lit(str(10 ** 20)).cast("decimal(38,0)")
    secs = (F.unix_seconds(t).cast("decimal(38,0)") * scale).cast("decimal(38,0)")
    if tie is None:
        return secs
    shifted = F.coalesce(tie.cast("decimal(38,0)") + F.lit(str(_ID_SHIFT)).cast("decimal(38,0)"),
                         F.lit(0).cast("decimal(38,0)"))
    return (secs + shifted).cast("decimal(38,0)")


def auto_width(span_seconds: int) -> int:
    """Smallest ladder width with span / W <= 100, else 365 days."""
    for w in AUTO_WIDTHS:
        if span_seconds <= AUTO_MAX_BUCKETS * w:
            return w
    return AUTO_WIDTHS[-1]


def bucket_index(t: Column, width: int) -> Column:
    return F.floor(F.unix_seconds(t) / F.lit(width)).cast("long")


def bucket_start(index: Column, width: int) -> Column:
    return F.timestamp_seconds(index * F.lit(width))


@dataclass(frozen=True)
class Metric:
    """One output column of a panel: ``kind`` over input column ``source``."""
    name: str
    kind: str  # last | avg | max | min | count | median | approx_median
    source: str | None = None

    def partial(self) -> list[Column]:
        x = F.col(self.source) if self.source else None
        n = self.name
        if self.kind == "last":
            key = F.when(x.isNotNull(), F.col("_key"))
            return [F.max_by(x, key).alias(f"{n}__v"), F.max(key).alias(f"{n}__k")]
        if self.kind == "avg":
            return [F.sum(x.cast("double")).alias(f"{n}__s"), F.count(x).alias(f"{n}__n")]
        if self.kind == "max":
            return [F.max(x).alias(f"{n}__v")]
        if self.kind == "min":
            return [F.min(x).alias(f"{n}__v")]
        if self.kind == "count":
            return [F.count(F.lit(1)).alias(f"{n}__v")]
        raise ValueError(f"{self.kind} has no partial form")

    def merge(self) -> Column:
        n = self.name
        if self.kind == "last":
            return F.max_by(F.col(f"{n}__v"), F.col(f"{n}__k")).alias(n)
        if self.kind == "avg":
            return F.try_divide(F.sum(f"{n}__s"), F.sum(f"{n}__n")).alias(n)
        if self.kind == "max":
            return F.max(f"{n}__v").alias(n)
        if self.kind == "min":
            return F.min(f"{n}__v").alias(n)
        if self.kind == "count":
            return F.sum(f"{n}__v").cast("long").alias(n)
        raise ValueError(f"{self.kind} has no merge form")

    def direct(self) -> Column:
        x = F.col(self.source) if self.source else None
        if self.kind == "approx_median":
            return F.percentile_approx(x, 0.5, 10000).cast("double").alias(self.name)
        raise ValueError(self.kind)

    @property
    def mergeable(self) -> bool:
        return self.kind in ("last", "avg", "max", "min", "count")


def last(name: str, source: str | None = None) -> Metric:
    return Metric(name, "last", source or name)


def prepare(rows: DataFrame, time_col: str, tie_col: str | None, by: tuple[str, ...],
            metrics: list[Metric]) -> DataFrame:
    """Narrow the rows to time, ordering key, group columns and metric inputs."""
    sources = list(dict.fromkeys(m.source for m in metrics if m.source))
    tie = F.col(tie_col) if tie_col else None
    return rows.filter(F.col(time_col).isNotNull()).select(
        F.col(time_col).alias("_t"), order_key(F.col(time_col), tie).alias("_key"), *by, *sources)


def reduce_per_second(prepared: DataFrame, by: tuple[str, ...], metrics: list[Metric]) -> DataFrame:
    """Partial aggregates per (group, second): the input of every bucketing."""
    partials = [c for m in metrics for c in m.partial()]
    return prepared.groupBy(*by, "_t").agg(*partials)


def bucketize(reduced: DataFrame, width: int, by: tuple[str, ...], metrics: list[Metric]) -> DataFrame:
    """Merge per-second partial aggregates into buckets of ``width`` seconds."""
    return (reduced.withColumn("_b", bucket_index(F.col("_t"), width))
            .groupBy(*by, "_b").agg(*[m.merge() for m in metrics]))


def value_range(x: Column) -> Column:
    """Number of the narrow range (about 1 % wide) that holds a double; greater values never get a lower one."""
    size = F.floor(F.least(F.log2(F.abs(x)) * 64, F.lit(1e6))) + 100_000
    return (F.when(x.isNull(), -10_000_000).when(F.isnan(x), 10_000_000).when(x == 0, 0)
            .when(x > 0, size).otherwise(-size)).cast("long")


def exact_medians(prepared: DataFrame, width: int, by: tuple[str, ...], metric: Metric) -> DataFrame:
    """Exact median of ``metric`` per bucket, without ever holding a bucket in one task.

    Equal values are counted first.  Counts per value range then tell which range holds
    the middle ranks, and only that range's values are sorted.
    """
    bucket = [*by, "_b"]
    x = F.col(metric.source).cast("double")
    counted = land(prepared.select(*by, bucket_index(F.col("_t"), width).alias("_b"), x.alias("_x"))
                   .groupBy(*bucket, "_x").agg(F.count("_x").alias("_n")).withColumn("_r", value_range(F.col("_x"))),
                   "panel_values")
    whole = Window.partitionBy(*bucket)
    ranges = (counted.groupBy(*bucket, "_r").agg(F.sum("_n").alias("_m"))
              .withColumn("_upto", F.sum("_m").over(whole.orderBy("_r"))).withColumn("_total", F.sum("_m").over(whole)))
    # The middle ranks, counted from 1; the same one twice if the number of values is odd.
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = (ranges.withColumn("_low", low).withColumn("_high", high)
              .filter((F.col("_upto") >= F.col("_low")) & (F.col("_upto") - F.col("_m") < F.col("_high"))))
    middle = middle.select(*[F.col(c).alias(f"_m_{c}") for c in [*bucket, "_r"]], "_low", "_high",
                           (F.col("_upto") - F.col("_m")).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in [*bucket, "_r"]]
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(*bucket, "_r").orderBy("_x"))
    found = (counted.join(middle, same).withColumn("_rank", rank)
             .filter((F.col("_rank") >= F.col("_low")) & (F.col("_rank") - F.col("_n") < F.col("_high"))))
    return found.groupBy(*bucket).agg((F.min("_x") * 0.5 + F.max("_x") * 0.5).alias(metric.name))


def time_bounds(reduced: DataFrame) -> tuple:
    """(min, max) epoch seconds of the reduced table's times, as one small action."""
    row = reduced.agg(F.min(F.unix_seconds("_t")).alias("lo"), F.max(F.unix_seconds("_t")).alias("hi")).first()
    return row["lo"], row["hi"]


def span_seconds(lo, hi) -> int:
    return int(hi - lo) if lo is not None and hi is not None else 0


def with_empty_buckets(spark: SparkSession, buckets: DataFrame, width: int, lo_index: int, hi_index: int,
                       by: tuple[str, ...], metric_names: list[str]) -> DataFrame:
    """Left-join the buckets onto a spine holding every bucket from lo to hi.

    With group columns, every group present gets the whole spine; the spine
    rows are generated per group (``explode(sequence)``), not by a join.
    """
    if by:
        groups = buckets.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(by)]).distinct()
        spine = groups.select(*groups.columns,
                              F.explode(F.sequence(F.lit(lo_index), F.lit(hi_index))).alias("_gb"))
        cond = [F.col(f"_g{i}").eqNullSafe(F.col(k)) for i, k in enumerate(by)] + [F.col("_gb") == F.col("_b")]
        joined = spine.join(buckets, cond, "left")
        joined = joined.select(*[F.col(f"_g{i}").alias(k) for i, k in enumerate(by)], F.col("_gb").alias("_b"),
                               *metric_names)
    else:
        spine = spark.range(lo_index, hi_index + 1).withColumnRenamed("id", "_b")
        joined = spine.join(buckets, "_b", "left")
    return joined.select(*by, bucket_start(F.col("_b"), width).alias("bucket_start"), *metric_names)


def finish(buckets: DataFrame, width: int, by: tuple[str, ...], metric_names: list[str]) -> DataFrame:
    return buckets.select(*by, bucket_start(F.col("_b"), width).alias("bucket_start"), *metric_names)


def histogram(spark: SparkSession, rows: DataFrame, metrics: list[Metric], width: int | str = "auto", *,
              time_col: str = "event_ts", tie_col: str | None = "last_trade_id",
              by: tuple[str, ...] = (), include_empty: bool = True, checkpoint: bool = True) -> DataFrame:
    """Bucket rows by time and aggregate ``metrics`` per bucket (and group).

    Mergeable metrics go through the per-second reduction; that small table
    is landed once in the shared folder so the width choice, the spine
    bounds and the buckets read it without recomputing the input.  Medians are taken from the
    rows of each bucket and need a fixed width; an exact one is computed on its own.
    """
    names = [m.name for m in metrics]
    prepared = prepare(rows, time_col, tie_col, by, metrics)
    if all(m.mergeable for m in metrics):
        reduced = reduce_per_second(prepared, by, metrics)
        if checkpoint and (width == "auto" or include_empty):
            reduced = land(reduced, "panel_seconds")
        lo = hi = None
        if width == "auto" or include_empty:
            lo, hi = time_bounds(reduced)
        w = auto_width(span_seconds(lo, hi)) if width == "auto" else int(width)
        buckets = bucketize(reduced, w, by, metrics)
    else:
        if width == "auto":
            raise ValueError("median metrics need a fixed width")
        w = int(width)
        if [m.kind for m in metrics] == ["median"]:
            buckets = exact_medians(prepared, w, by, metrics[0])
        else:
            buckets = prepared.withColumn("_b", bucket_index(F.col("_t"), w)).groupBy(*by, "_b").agg(
                *[m.direct() if not m.mergeable else _direct_mergeable(m) for m in metrics])
        if include_empty:
            buckets = land(buckets, "panel_buckets") if checkpoint else buckets
            row = buckets.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi")).first()
            lo_i, hi_i = row["lo"], row["hi"]
            if lo_i is None:
                return finish(buckets, w, by, names)
            return with_empty_buckets(spark, buckets, w, lo_i, hi_i, by, names)
        return finish(buckets, w, by, names)
    if not include_empty or lo is None:
        return finish(buckets, w, by, names)
    lo_i = lo // w
    hi_i = hi // w
    return with_empty_buckets(spark, buckets, w, lo_i, hi_i, by, names)


def _direct_mergeable(m: Metric) -> Column:
    x = F.col(m.source) if m.source else None
    if m.kind == "avg":
        return F.avg(x).alias(m.name)
    if m.kind == "max":
        return F.max(x).alias(m.name)
    if m.kind == "min":
        return F.min(x).alias(m.name)
    if m.kind == "count":
        return F.count(F.lit(1)).alias(m.name)
    key = F.when(x.isNotNull(), F.col("_key"))
    return F.max_by(x, key).alias(m.name)


def share_of_total(buckets: DataFrame, col: str, out: str = "share_pct") -> DataFrame:
    """Each bucket's value as a percentage of the sum over all buckets.

    The total is one small action over the (already aggregated) buckets.
    """
    total = buckets.agg(F.sum(col).alias("t")).first()["t"]
    share = F.try_divide(F.col(col), F.lit(total)) * 100 if total else F.lit(None).cast("double")
    return buckets.withColumn(out, share.cast("double"))
