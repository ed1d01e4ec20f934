"""Turns raw documents into packed training sequences.

Each stage reads the documents that the one before it left, and writes its own.  All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.llm import exact_dedup, language_id, near_dedup, packing, personal_data
from tickflow.session import land
from tickflow.tables import load


# Least closeness of a text to its nearest language, from 0 to 1.  Prose in a learned language comes to 0.38 and
# more, however short; random letters, encoded data and other scripts stay below 0.28.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that ``lang`` names: those too far from all of them,
    and those without a text or a letter.

    Where no document has a ``lang``, nothing is known to compare with, and every text with a letter stays.
    An empty table stays empty.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The prediction adds columns of its own, so those of the documents step aside.
    aside = {c: c if c == "text" else f"_{c}" for c in docs.columns}
    predicted = language_id.identify_languages(docs.select(*[F.col(c).alias(name) for c, name in aside.items()]), profiles)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return predicted.where(known).select(*[F.col(name).alias(c) for c, name in aside.items()])


def document_key(digest: Column) -> Column:
    """Names a document by its id, if it has one, and the digest of its text."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), digest)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and of repeated rows one; an empty table stays empty."""
    kept = exact_dedup.dedup_exact(docs).where("kept").select(document_key(F.col("text_sha256")).alias("_document"))
    digest = F.sha2(exact_dedup.normalized(F.col("text")), 256)
    return (docs.withColumn("_document", document_key(digest)).join(kept, "_document", "left_semi")
            .dropDuplicates(["_document"]).select(*docs.columns))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_number``, which tells rows apart even if they share an id: their file and the row in it.

    ``docs`` come from Parquet files, or are written to some first.
    """
    docs = docs if docs.inputFiles() else land(docs, "documents")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.select("_file").distinct().select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_place"))
    return placed.join(land(files, "files"), "_file").withColumn("_number", F.shiftleft("_place", 40) + F.col("_row")).drop("_file", "_row", "_place")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicate texts, the one with the smallest id.

    Every row is judged by its own text, whether its id is missing or shared with another.  An empty table stays empty.
    """
    rows = numbered(docs)
    classes = near_dedup.near_classes(rows.select(F.col("_number").alias("doc_id"), "text"))
    copies = land(classes.where("class_size > 1").select(F.col("doc_id").alias("_number"), "class_id"), "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_number")
    kept = rows.select("doc_id", "_number").join(copies, "_number").groupBy("class_id").agg(F.min(order).alias("first")).select("first._number")
    return rows.join(copies.join(kept, "_number", "left_anti"), "_number", "left_anti").select(*docs.columns)


def mask_persons(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts, and bring their lengths up to date; null texts stay null."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_persons),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written as Parquet and read again."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), name)
    return docs
