"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two close vectors have close projections on nearly every random line.  Vectors
that fall into the same sections of a few lines meet in a cell.  In a cell all
vectors are sorted along many more lines, and each one counts how often every other
lies in the window centred on it.  Pairs that reach the count which links nearly
always reach are verified by their cosine in double precision.

The number of lines per cell grows with the logarithm of the table, so cells stay
small.  Links are counted where they are found: a pair belongs to the first table
of cells in which it meets, so it counts once without being sent anywhere.  Only a
spanning forest of each cell's links leaves it, to join the components.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import land
from ..tables import load
from .components import connected_components
from .grouping import each_group

COSINE = 0.95
MISSED = 0.001
LINES = 24
CELL_ROWS = 256
PART_ROWS = 1024


def cell_plan(rows: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int, float]:
    """Lines per cell, number of tables and section width, so that a pair at ``cosine`` meets nowhere at most ``missed`` of the time."""
    near, far = math.sqrt(2 - 2 * cosine), math.sqrt(2)
    width = 5 * near

    def same_section(spread: float) -> float:
        """Chance that two projections with normal differences fall into one randomly shifted section."""
        reach = NormalDist(0, spread)
        inside = reach.cdf(width) - reach.cdf(-width)
        return inside - 2 * spread ** 2 / width * (reach.pdf(0) - reach.pdf(width))

    lines = max(1, math.ceil(math.log(max(rows, 1) / CELL_ROWS) / -math.log(same_section(far))))
    tables = math.ceil(math.log(missed) / math.log(1 - same_section(near) ** lines))
    return lines, tables, width


def least_collisions(cosine: float = COSINE, missed: float = MISSED) -> tuple[float, int]:
    """Half the window width, and the collision count that all but ``missed`` of the pairs at ``cosine`` reach."""
    near = math.sqrt(2 - 2 * cosine)
    half = 1.5 * near
    p = 2 * NormalDist().cdf(1.5) - 1
    total, count = 0.0, 0
    while total + (chance := math.comb(LINES, count) * p ** count * (1 - p) ** (LINES - count)) <= missed:
        total += chance
        count += 1
    return half, count


def unit_vectors(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Rows of equal ``size`` as double-precision vectors of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def add_cells(vectors: DataFrame, plan: tuple[int, int, float]) -> DataFrame:
    """Add ``cells``: the cell of each vector in every table."""
    lines, tables, width = plan

    def locate(batches):
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(column.offsets.to_numpy())
            cells = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes):
                rng = np.random.default_rng([int(size), 1])
                line, shift = rng.standard_normal((size, tables * lines)), rng.random(tables * lines)
                factors = rng.integers(1, 1 << 62, lines) * 2 + 1
                rows = np.flatnonzero(sizes == size)
                sections = np.floor(unit_vectors(column.take(pa.array(rows)), size) @ line / width + shift).astype(np.int64)
                cells[rows] = (sections.reshape(-1, tables, lines) * factors).sum(axis=2) + size
            flat = pa.array(cells.ravel())
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, flat)], [*batch.schema.names, "cells"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(locate, f"{columns}, cells array<long>")


def collisions(one: np.ndarray, other: np.ndarray, half: float) -> np.ndarray:
    """How many sorted projections hold each of ``other`` in the window centred on each of ``one``."""
    counts = np.zeros((len(one), len(other)), np.uint8)
    for mine, theirs in zip(one.T, other.T):
        order = np.argsort(theirs)
        rank = np.empty(order.size, np.uint16)
        rank[order] = np.arange(order.size)
        low = np.searchsorted(theirs, mine - half, sorter=order).astype(np.uint16)
        size = np.searchsorted(theirs, mine + half, side="right", sorter=order).astype(np.uint16) - low
        counts += rank[None, :] - low[:, None] < size[:, None]  # below the window wraps around to a large number
    return counts


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """A forest with the same connected groups as a square matrix of links."""
    waiting, pairs = linked.any(axis=1), []
    for root in np.flatnonzero(waiting):
        frontier = [root] if waiting[root] else []
        waiting[root] = False
        while frontier:
            row = frontier.pop()
            found = np.flatnonzero(linked[row] & waiting)
            waiting[found] = False
            pairs += [(row, i) for i in found]
            frontier += found.tolist()
    return pairs


def cell_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links among distinct ``vectors`` (``id``, ``n``, ``embedding``, ``cells``).

    Returns rows ``id, other, n``: with ``other`` null, ``n`` more linked vectors of
    ``id``, copies included; else one link of a spanning forest.  Cells over
    ``PART_ROWS`` vectors are compared part by part, every pair of parts in a group of its own.
    """
    half, least = least_collisions(cosine)
    keys = vectors.select("id", F.posexplode("cells").alias("table", "cell"))
    parts = (keys.groupBy("table", "cell").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"), F.count("*").alias("rows"))
             .where("rows > 1").drop("rows"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    blocks = (vectors.select("*", F.posexplode("cells").alias("table", "cell")).join(parts, ["table", "cell"])
              .withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "n", "embedding", "cells", F.col("table").cast("long").alias("table"), "cell", "part",
                      F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    group = ["table", "cell", "low", "high"]

    def compare(block: pa.Table) -> list[tuple]:
        first = block.column("embedding")[0].as_py()
        size = len(first)
        ids, copies, part = (block.column(c).to_numpy() for c in ("id", "n", "part"))
        cells = block.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        vectors = unit_vectors(block.column("embedding"), size)
        line = np.random.default_rng([size, 2]).standard_normal((size, LINES))
        table, low, high = (block.column(c)[0].as_py() for c in ("table", "low", "high"))
        likely = collisions(vectors @ line, vectors @ line, half) >= least
        likely = np.triu(likely | likely.T, 1)
        if low != high:
            likely &= part[:, None] != part
        i, j = np.nonzero(likely)
        linked = np.zeros(likely.shape, bool)
        for start in range(0, i.size, 100_000):
            a, b = i[start:start + 100_000], j[start:start + 100_000]
            met_here = (cells[a] == cells[b]).argmax(axis=1) == table
            linked[a, b] = met_here & (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine)
        linked |= linked.T
        totals = linked @ copies
        return [(ids[r], None, totals[r]) for r in np.flatnonzero(totals)] + \
            [(ids[a], ids[b], 0) for a, b in spanning_links(linked)]

    def link(batches):
        for found in each_group(batches, group, compare):
            ids, others, counts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(counts, pa.int64())], ["id", "other", "n"])

    return blocks.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "id long, other long, n long")


def link_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of ``embeddings`` (integer ``vec_id``, ``embedding``) whose cosine reaches ``cosine``.

    Returns ``vec_id, n_links, component_id, kept`` for every row.  Null, empty and zero
    vectors and those with null or non-finite components link with nothing, and so do
    vectors of different sizes with each other.  Copies count as links of each other.
    A row repeated with the same id is one vector.  Other columns are dropped, and an
    empty table gives an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = land(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vectors")
    found = land(cell_links(add_cells(distinct, cell_plan(distinct.count(), cosine)), cosine), "vector-links")
    counts = found.where("other is null").groupBy("id").agg(F.sum("n").alias("others"))
    components = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = (distinct.join(counts, "id", "left").join(components, "id", "left")
             .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return link_vectors(load(spark, tables_dir, "embeddings"))
