"""Offset ranges of a topic: what has landed, what came twice, and which file brought what.

A record is known by ``(topic, partition, offset)``.  All sorting happens within blocks of
``BLOCK`` offsets and over ids only, so neither a large partition nor a payload is ever sorted.
What crosses the border between two blocks is settled with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import land

PLACE = ["topic", "partition"]
RANGE = [*PLACE, "block", "first_offset", "last_offset"]
POSITION = ["_file", "_row"]
BLOCK = 1_000_000


def block_of(offset: str | Column, size: int = BLOCK) -> Column:
    return F.floor(F.col(offset) / size if isinstance(offset, str) else offset / size).cast("long")


def with_position(records: DataFrame) -> DataFrame:
    """Records read from Parquet files, with the file and row they stand in."""
    return records.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``topic, partition, block, first_offset, last_offset`` with touching and overlapping ranges made one.

    Ranges end at the border of their block.
    """
    inside = Window.partitionBy(*PLACE, "block").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    pieces = ranges.withColumn("_new", new).withColumn("_piece", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy(*PLACE, "block", "_piece").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).select(*RANGE)


def as_ranges(records: DataFrame) -> DataFrame:
    """Every record's offset as a range of its own."""
    return records.select(*PLACE, block_of("offset").alias("block"), F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))


def surplus_records(records: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Positions of records that repeat another one, or lie in ranges that were ``seen`` before.

    ``records`` need their position.  Of copies the one in the first file and row stays.
    """
    nothing = F.lit(None)
    rows = records.select(*PLACE, "offset", block_of("offset").alias("block"), F.struct(*POSITION).alias("_at"), nothing.cast("long").alias("_upto"))
    if seen is not None:
        rows = rows.unionByName(seen.select(*PLACE, F.col("first_offset").alias("offset"), "block",
                                            nothing.cast(rows.schema["_at"].dataType).alias("_at"), F.col("last_offset").alias("_upto")))
    inside = Window.partitionBy(*PLACE, "block").orderBy("offset", F.col("_at").asc_nulls_first())
    covered = F.max("_upto").over(inside.rowsBetween(Window.unboundedPreceding, 0)) >= F.col("offset")
    repeated = F.lag("offset").over(inside) == F.col("offset")
    marked = rows.withColumn("_surplus", F.coalesce(covered, F.lit(False)) | F.coalesce(repeated, F.lit(False)))
    return marked.where("_surplus and _at is not null").select("_at.*")


def new_records(records: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """``records`` without copies of each other and of those ``seen``; their position is dropped.

    Only ids are shuffled and sorted.  Few records are surplus, and the planner broadcasts
    their positions as long as they are small.
    """
    return records.join(surplus_records(records, seen), POSITION, "left_anti").drop(*POSITION)


def file_runs(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Which file brought each run of consecutive offsets, and which runs never came.

    ``records`` holds ``topic, partition, offset, timestamp`` and ``file``, the number of the
    file.  A record in several files belongs to the lowest.  Returns per run ``first_offset``,
    ``last_offset``, ``offsets``, ``file`` (NULL if it never landed), ``filled_gap`` (whether a lower file holds
    a greater offset), and ``overdue``: its records older than the newest one in any lower file.
    """
    lower = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    newest = records.groupBy("file").agg(F.max("timestamp").alias("_newest")).select("file", F.max("_newest").over(lower).alias("_newest"))
    owned = records.groupBy(*PLACE, "offset").agg(F.min(F.struct("file", "timestamp")).alias("_r")).select(*PLACE, "offset", "_r.*")
    inside = Window.partitionBy(*PLACE, "block").orderBy("offset")
    goes_on = (F.lag("offset").over(inside) == F.col("offset") - 1) & (F.lag("file").over(inside) == F.col("file"))
    # Runs within a block first: far fewer rows than records.
    pieces = land(
        owned.join(newest, "file").withColumn("block", block_of("offset", block))
        .withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_piece", F.sum("_new").over(inside))
        .groupBy(*PLACE, "block", "_piece").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.min("file").alias("file"),
            F.count_if(F.col("timestamp") < F.col("_newest")).alias("overdue")), "offset-runs")
    blocks = Window.partitionBy(*PLACE).orderBy("block")
    ends = pieces.groupBy(*PLACE, "block").agg(
        F.min(F.struct("first_offset", "file")).alias("_head"), F.max(F.struct("last_offset", "file")).alias("_tail"), F.count("*").alias("_pieces"))
    ends = ends.withColumn("_before", F.lag("_tail").over(blocks))
    joined = (F.col("_head.first_offset") == F.col("_before.last_offset") + 1) & (F.col("_head.file") == F.col("_before.file"))
    ends = ends.withColumn("_joined", F.when(joined, 1).otherwise(0))
    started = F.sum(F.col("_pieces") - F.col("_joined")).over(blocks) - F.col("_pieces")  # less by one if the first piece goes on
    placed = pieces.join(ends.select(*PLACE, "block", started.alias("_started"), "_before"), [*PLACE, "block"])
    runs = placed.groupBy(*PLACE, (F.col("_started") + F.col("_piece")).alias("_run")).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.min("file").alias("file"),
        F.sum("overdue").alias("overdue"))
    lower_here = Window.partitionBy(*PLACE).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    reach = pieces.groupBy(*PLACE, "file").agg(F.max("last_offset").alias("_reach")).select(*PLACE, "file", F.max("_reach").over(lower_here).alias("_reach"))
    landed = runs.join(reach, [*PLACE, "file"]).withColumn("filled_gap", F.coalesce(F.col("_reach") > F.col("last_offset"), F.lit(False)))
    in_block = Window.partitionBy(*PLACE, "block").orderBy("_piece")
    after = F.coalesce(F.lag("last_offset").over(in_block), F.col("_before.last_offset")) + 1
    missing = (placed.select(*PLACE, after.alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset"))
               .where("first_offset <= last_offset").withColumn("overdue", F.lit(0).cast("long")))
    both = landed.drop("_run", "_reach").unionByName(missing, allowMissingColumns=True)
    return both.select(*PLACE, "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("offsets"),
                       F.col("file").cast("int").alias("file"), "filled_gap", "overdue")
