"""Exact de-duplication by recipes of content-defined chunks.

Every text is cut where its own content says so, which gives equal passages
equal chunks wherever they stand.  Each distinct chunk crosses the network once,
to prove that its fingerprint stands for one text only.  After that documents are
compared by their recipes, the ordered lists of chunk identifiers, and long texts
do not move again.  All of it is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import land
from ..tables import load

# A chunk ends at the first sentence or line end after 512 characters, after 4096 at the latest.
CHUNK_PATTERN = r"(?s).{512,4096}?[.!?\n]|.{1,4096}"


def normalized(text: Column) -> Column:
    """Text as compared: null is empty, and A-Z are lower case."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, pos, chunk, fingerprint`` per chunk; an empty text has one row without a chunk."""
    text = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    return text.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK_PATTERN), F.lit(0))).alias("pos", "chunk"),
    ).withColumn("fingerprint", F.when(F.col("chunk").isNotNull(), F.xxhash64("chunk")))


def ambiguous_chunks(chunks: DataFrame) -> DataFrame:
    """``fingerprint, chunk, variant`` of different chunks that share a fingerprint; nearly always empty."""
    named = chunks.where("chunk is not null").select("fingerprint", "chunk")
    shared = land(named.distinct().groupBy("fingerprint").count().where("count > 1").select("fingerprint"),
                  "shared-fingerprints")
    among = Window.partitionBy("fingerprint").orderBy("chunk")
    variants = named.join(shared, "fingerprint").distinct().withColumn("variant", F.row_number().over(among))
    return land(variants, "chunk-variants")


def document_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, recipe``: equal recipes mean equal texts, and the other way round.

    Chunks are collected as a set, since their positions tell them apart and a repeated row must not list them twice.
    """
    chunks = text_chunks(docs)
    named = chunks.join(ambiguous_chunks(chunks), ["fingerprint", "chunk"], "left")
    part = F.when(F.col("pos").isNotNull(), F.struct("pos", "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")))
    return named.groupBy("doc_id", "text_sha256").agg(F.array_sort(F.collect_set(part)).alias("recipe"))


def dedup_exact(docs: DataFrame) -> DataFrame:
    """Group equal texts of ``docs`` (``doc_id``, ``text``) and keep the one with the largest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document.
    Texts are equal when identical after lower-casing A-Z only; null counts as empty.
    A row repeated with the same id is one document.  A document without an id stays
    only if no equal text has one.  Other columns are dropped, and an empty table gives
    an empty result.
    """
    recipes = land(document_recipes(docs), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return dedup_exact(load(spark, tables_dir, "documents"))


# The same result by plain grouping of the normalised text.
DOCUMENT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(body) AS text_sha256
FROM t WINDOW g AS (PARTITION BY body)
"""
