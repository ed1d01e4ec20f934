"""How text filters interact: what each removes, in every order in which they can run.

Spark reduces the documents to counts per part of the corpus and set of failed filters.
Each part's counts become a decision diagram, with one level per filter.  Following the passes
from the root gives what is left after every step, and exchanging two neighbouring
levels gives the next order of the filters, so no order looks at the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import land
from ..tables import load
from .grouping import each_group

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_WORDS = 50  # per cent of the words
MAX_CAPITALS = 3  # per cent of the characters
SYMBOLS = "[#$%&*|]"
WORD = r"[^\x20\x09-\x0D]+"

Weight = tuple[int, int, int]  # documents, good ones and toxic ones
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at the text alone: too short, repetitive, loud, or full of symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_WORDS * F.size(words),
            100 * capitals > MAX_CAPITALS * F.length(text), text.rlike(SYMBOLS)]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents per part and set of failed filters, bit ``i`` for filter ``i``.

    The last filter fails a document whose text a smaller ``doc_id`` has.  Equal texts
    fail the same other filters, so per text only its first document needs to be known.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))), F.lit(0))
    known = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    judged = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                         mask.alias("mask"), F.sha2(text, 256).alias("digest"))
    kinds = ["part", "mask", "good", "toxic"]
    marked = judged.join(known, "doc_id", "left").select(
        "digest", "doc_id", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    per_text = land(marked.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min(rank).alias("first")), "text-failures")
    originals = (per_text.groupBy("digest").agg(F.min(F.struct("first", *kinds)).alias("original"))
                 .select(*[f"original.{c}" for c in kinds], F.lit(1).alias("originals"), F.lit(0).alias("n")))
    counts = (per_text.select(*kinds, F.lit(0).alias("originals"), "n").unionByName(originals)
              .groupBy(*kinds).agg(F.sum("originals").alias("originals"), F.sum("n").alias("n")))
    copy = lambda bit, docs: F.struct(F.lit(bit).alias("copy"), docs.alias("docs"))
    split = counts.select(*kinds, F.inline(F.array(
        copy(0, F.col("originals")), copy(1 << len(FILTERS) - 1, F.col("n") - F.col("originals")))))
    docs_if = lambda flag: F.sum(F.when(F.col(flag), F.col("docs")).otherwise(0)).alias(flag)
    return (split.where("docs > 0").groupBy("part", (F.col("mask") + F.col("copy")).alias("mask"))
            .agg(F.sum("docs").alias("n"), docs_if("good"), docs_if("toxic")))


class Diagram:
    """A decision diagram over sets of failed filters, weighted with the documents below each node.

    A node is a pair of nodes one level down: where to go if the level's filter passes,
    and where if it fails.  Equal parts of the diagram are one node.
    """

    def __init__(self, weights: dict[int, Weight], filters: int = len(FILTERS)):
        self.order = list(range(filters))
        nodes = [weights.get(mask, (0, 0, 0)) for mask in range(1 << filters)]
        self.leaves = list(dict.fromkeys(nodes))
        ids = [self.leaves.index(w) for w in nodes]
        self.levels: list[list[tuple[int, int]]] = []
        # Bit i of a mask is filter i, so the highest bit is the lowest level.
        for _ in range(filters):
            half = len(ids) // 2
            pairs = list(zip(ids[:half], ids[half:]))
            level = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
            self.levels.insert(0, list(level))
            ids = [level[pair] for pair in pairs]
        self.sums: list[list[Weight]] = [[] for _ in range(filters)] + [self.leaves]
        for level in reversed(range(filters)):
            self._weigh(level)

    def _weigh(self, level: int) -> None:
        below = self.sums[level + 1]
        self.sums[level] = [tuple(a + b for a, b in zip(below[passed], below[failed])) for passed, failed in self.levels[level]]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below; all other levels stay as they are."""
        below = self.levels[level + 1]
        nodes: dict[tuple[int, int], int] = {}
        name = lambda pair: nodes.setdefault(pair, len(nodes))
        self.levels[level] = [(name((below[passed][0], below[failed][0])), name((below[passed][1], below[failed][1])))
                              for passed, failed in self.levels[level]]
        self.levels[level + 1] = list(nodes)
        self._weigh(level + 1)
        self._weigh(level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Per level: its filter, what the passes so far leave after it, and what it removes from them."""
        node = 0
        for level, pairs in enumerate(self.levels):
            passed, failed = pairs[node]
            yield self.order[level], self.sums[level + 1][passed], self.sums[level + 1][failed]
            node = passed


def level_swaps(levels: int) -> Iterator[int]:
    """Upper levels of the swaps that lead through all orders, each of them once."""
    places, ways = list(range(levels)), [-1] * levels
    while True:
        for item in reversed(range(levels)):
            at = places.index(item)
            to = at + ways[item]
            if 0 <= to < levels and places[to] < item:
                break
        else:
            return
        places[at], places[to] = places[to], places[at]
        yield min(at, to)
        for larger in range(item + 1, levels):
            ways[larger] = -ways[larger]


def audit_part(weights: dict[int, Weight]) -> list[tuple]:
    """``filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley`` for every order and step."""
    filters = range(len(FILTERS))
    failing = [sum(n for mask, (n, _, _) in weights.items() if mask >> f & 1) for f in filters]
    unique = [weights.get(1 << f, (0, 0, 0))[0] for f in filters]
    diagram, orders = Diagram(weights), []
    orders.append((diagram.order[:], list(diagram.steps())))
    for level in level_swaps(len(FILTERS)):
        diagram.swap(level)
        orders.append((diagram.order[:], list(diagram.steps())))
    shapley = [sum(lost[0] for _, steps in orders for f, _, lost in steps if f == wanted) for wanted in filters]
    return [("".join(FILTERS[f] for f in order), step, kept[0], lost[0], failing[f] - lost[0], unique[f], lost[1], lost[2], shapley[f])
            for order, steps in orders for step, (f, kept, lost) in enumerate(steps, 1)]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every place of every order, for each ``lang`` of ``docs``.

    ``docs`` needs ``doc_id, text, lang``, and ``labels`` needs ``doc_id, quality, toxic``.  Null
    texts count as empty, a null ``lang`` as the empty one.  A document is good or toxic
    if any of its labels says so.  Of repeated rows with equal text the first is the
    original, and so is a document with an id before one without.  Other columns don't matter, and an
    empty table gives an empty result.
    """
    counts = failure_counts(docs, labels).withColumn("key", F.xxhash64("part"))

    def of_parts(rows: pa.Table) -> list[tuple]:
        parts: dict[str, dict[int, Weight]] = {}
        for row in rows.to_pylist():
            parts.setdefault(row["part"], {})[row["mask"]] = (row["n"], row["good"], row["toxic"])
        return [(part, *line) for part, weights in parts.items() for line in audit_part(weights)]

    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]

    def audit(batches):
        for lines in each_group(batches, ["key"], of_parts):
            columns = zip(*lines) if lines else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return counts.repartition("key").sortWithinPartitions("key").mapInArrow(audit, RESULT)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the ``documents`` table with its ``labels``."""
    return audit_filters(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


# The same result with every order applied to every set of failed filters (DuckDB dialect).
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), failed AS (
    SELECT part, [len(w) < 200, 100 * len(list_distinct(w)) < 50 * len(w),
                  100 * len(regexp_replace(body, '[^A-Z]', '', 'g')) > 3 * len(body),
                  regexp_matches(body, '[#$%&*|]'), doc_id > min(doc_id) OVER (PARTITION BY body)] AS fails,
           coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad
    FROM words LEFT JOIN labels USING (doc_id)
), sets AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (bad) AS bad
    FROM failed GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, step, ascii(filter_order[step]) - 64 AS own,
           [ascii(filter_order[i]) - 64 FOR i IN range(1, step)] AS before
    FROM orders, (SELECT unnest(range(1, 6)) AS step)
), judged AS (
    SELECT part, filter_order, step, own, n, good, bad, fails[own] AS hit,
           len(list_filter(before, lambda i: fails[i])) > 0 AS gone,
           len(list_filter(fails, lambda x: x)) = 1 AS only_one
    FROM sets, steps
), counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT gone AND NOT hit), 0) AS kept, coalesce(sum(n) FILTER (NOT gone AND hit), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND hit), 0) AS redundant, coalesce(sum(n) FILTER (hit AND only_one), 0) AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND hit), 0) AS good_lost, coalesce(sum(bad) FILTER (NOT gone AND hit), 0) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley
FROM counted
"""
