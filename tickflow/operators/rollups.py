"""Roll-ups of enriched klines: stored partial aggregates that the dashboard's panels are answered from.

A partial row stands for some of the rows of one bucket.  Partial rows of a bucket merge into
one, and those of narrow buckets into wider ones, so no document is ever read again:

* counts and sums are added;
* quantile sketches are merged, which keeps the median within the sketch's rank error;
* of latest values the one with the greatest time, last trade id, partition and offset stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import histogram as H, panels

# Widths that are stored, in seconds; each is a multiple of the first.
WIDTHS = {"10m": 600, "1h": 3600, "3h": 10800, "1d": 86400}
# Sketch size: a rank error of about 0.4 %.
SKETCH_SIZE = 1000

LATEST = list(dict.fromkeys(m.name for group in (panels.PRICES, panels.LIQUIDITY, panels.ACTIVITY, panels.RETURNS)
                            for m in group if m.kind == "last"))
MEANS = {"avg_volume": "volume", "avg_price_spread": "price_spread"}
BUCKET = ["width", "bucket_start"]
COLUMNS = [*BUCKET, "documents", *MEANS, "median_volume", *LATEST]


def partial_rollups(rows: DataFrame) -> DataFrame:
    """Partial rows of the narrowest buckets from enriched rows with ``event_ts``, ``partition`` and ``offset``."""
    width, seconds = next(iter(WIDTHS.items()))
    order = ["event_ts", "last_trade_id", "partition", "offset"]
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))).alias(c) for c in LATEST]
    sums = [c for name, source in MEANS.items() for c in (F.sum(source).alias(f"{name}_sum"), F.count(source).alias(f"{name}_n"))]
    bucket = H.bucket_start(H.bucket_index(F.col("event_ts"), seconds), seconds)
    return rows.where("event_ts is not null").groupBy(F.lit(width).alias("width"), bucket.alias("bucket_start")).agg(
        F.count("*").alias("documents"), *sums, F.kll_sketch_agg_double(F.col("volume").cast("double"), SKETCH_SIZE).alias("volumes"), *latest)


def merged_rollups(partial: DataFrame) -> DataFrame:
    """One partial row per width and bucket."""
    added = ["documents", *[f"{name}_{part}" for name in MEANS for part in ("sum", "n")]]
    return partial.groupBy(*BUCKET).agg(*[F.sum(c).alias(c) for c in added],
                                        F.kll_merge_agg_double("volumes", SKETCH_SIZE).alias("volumes"),
                                        *[F.max(c).alias(c) for c in LATEST])


def all_widths(partial: DataFrame) -> DataFrame:
    """Partial rows of every stored width from those of the narrowest."""
    wider = F.explode(F.array(*[F.struct(F.lit(name).alias("width"), F.lit(s).cast("long").alias("seconds")) for name, s in WIDTHS.items()]))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("bucket_start") / F.col("_w.seconds")) * F.col("_w.seconds"))
    spread = partial.withColumn("_w", wider).withColumn("width", F.col("_w.width")).withColumn("bucket_start", start).drop("_w")
    return merged_rollups(spread)


def median(sketch: Column, values: Column) -> Column:
    return F.when(values > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def finished(partial: DataFrame) -> DataFrame:
    """The panels' figures from merged partial rows."""
    means = [F.try_divide(f"{name}_sum", f"{name}_n").alias(name) for name in MEANS]
    return partial.select(*BUCKET, "documents", *means, median(F.col("volumes"), F.col("avg_volume_n")).alias("median_volume"),
                          *[F.col(f"{c}.value").alias(c) for c in LATEST])


def hour_states(rows: DataFrame) -> DataFrame:
    """Per UTC hour of ``event_ts``: ``updates``, the latest close with its place in the order, highest high and lowest low."""
    order = ["event_ts", "last_trade_id", "partition", "offset"]
    close = F.when(F.col("close_price").isNotNull(), F.struct(*order, "close_price"))
    return rows.where("event_ts is not null").groupBy(F.date_trunc("hour", "event_ts").alias("bucket_start")).agg(
        F.count("*").alias("updates"), F.max(close).alias("close"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"))


def revised_hours(changes: DataFrame, current: DataFrame | None) -> DataFrame:
    """The new state and version of every hour in ``changes``; ``new_updates`` says how many rows changed it."""
    new = changes.withColumn("new_updates", F.col("updates")).withColumn("version", F.lit(1))
    if current is None:
        return new
    both = new.unionByName(current.join(changes.select("bucket_start"), "bucket_start", "left_semi"), allowMissingColumns=True)
    return both.groupBy("bucket_start").agg(
        F.sum("updates").alias("updates"), F.max("close").alias("close"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.sum("new_updates").alias("new_updates"), F.sum("version").cast("int").alias("version"))
