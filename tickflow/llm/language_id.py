"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a text or a language in
order of frequency.  A document gets the language whose profile is nearest by
out-of-place distance: how far, summed over its n-grams, each one's rank lies
from its rank in the language.  Profiles are counted over all training documents;
only the finished ones, a few hundred n-grams a language, come to the driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from ..tables import load
from .words import LETTER, char_kinds, code_points, text_groups

PROFILE_SIZE = 300
UNDETERMINED = "und"
FOLDS, TEST_FOLD = 4, 2
CODE_BITS = 21  # enough for any code point, so three of them fit one integer


def text_ngrams(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams of one to three characters within words, and their counts, for each text.

    Letters count in lower case; words are padded with one space at either end.
    """
    texts = [t.lower() for t in texts]
    points = code_points(" " + " ".join(texts) + " ")
    letters = np.where(char_kinds()[points] == LETTER, points, 0x20).astype(np.uint64)
    kept = np.ones(letters.size, bool)
    kept[1:] = (letters[1:] != 0x20) | (letters[:-1] != 0x20)
    place = np.cumsum(kept) - 1
    borders = place[np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))]
    letters = letters[kept]
    pairs = letters[:-1] << CODE_BITS | letters[1:]
    triples = np.where(letters[1:-1] == 0x20, 0, pairs[:-1] << CODE_BITS | letters[2:])
    found = []
    for a, b in zip(borders, borders[1:]):
        if b - a < 2:
            found.append((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            continue
        grams, counts = np.unique(
            np.concatenate((letters[a + 1:b], pairs[a:b], triples[a:max(a, b - 1)])), return_counts=True)
        real = (grams != 0) & (grams != 0x20)
        found.append((grams[real], counts[real]))
    return found


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all rows of ``labelled`` (``lang``, ``text``)."""

    def count(batches):
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, group in text_groups(batch.column("text").to_pylist()):
                by_lang = defaultdict(list)
                for lang, found in zip(langs[first:], text_ngrams(group)):
                    by_lang[lang].append(found)
                for lang, found in by_lang.items():
                    grams, places = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                    n = np.bincount(places, np.concatenate([c for _, c in found]), grams.size).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * grams.size, pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    parts = labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Profiles:
    """Language profiles as one table: the rank of every known n-gram in each language."""

    def __init__(self, ranked: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in ranked})
        self.grams = np.unique(np.array([g for _, g, _ in ranked], np.uint64))
        self.ranks = np.full((self.grams.size + 1, len(self.langs)), -1)
        for lang, gram, rank in ranked:
            self.ranks[np.searchsorted(self.grams, np.uint64(gram)), self.langs.index(lang)] = rank

    def predict(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Nearest language and its closeness from 0 to 1; ties go to the first language by name."""
        if not grams.size or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        places = np.searchsorted(self.grams, top)
        known = self.grams[np.minimum(places, self.grams.size - 1)] == top
        ranks = self.ranks[np.where(known, places, self.grams.size)]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(top.size)[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.langs[best], float(1 - away[best] / (self.size * top.size))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of the ``size`` most frequent n-grams of every non-null ``lang``."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (count_ngrams(labelled.where("lang is not null and text is not null"))
           .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size))
    return Profiles([(r["lang"], r["gram"], r["rank"]) for r in top.select("lang", "gram", "rank").collect()], size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, which must have ``text``; its other columns stay.

    The whole text counts.  Null texts and texts without a letter are ``und`` with
    score 0, and so is everything when no language was learned.  Existing columns of
    the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(batches):
        for batch in batches:
            found = [profiles.predict(*grams) for _, group in text_groups(batch.column("text").to_pylist())
                     for grams in text_ngrams(group)]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, *added]))


def held_out() -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == TEST_FOLD


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the rows that are not held out."""
    docs = load(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    predicted = identify_languages(docs.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
