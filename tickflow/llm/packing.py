"""Packs documents into training sequences by fitting repeated length patterns.

Everything that decides the packing depends on the histogram of lengths alone,
which has at most one entry per length however many documents there are:

1. enumerate patterns of a few length classes that fill a sequence;
2. fit how often each pattern repeats by non-negative least squares against the
   histogram, and round down;
3. fill each repeated pattern with real lengths, always the longest that fits,
   and pack what is left over the same way.

The documents then find their places on the executors: the n-th document of a
length takes the n-th place the plan has for that length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import land
from ..tables import load
from .token_counts import byte_symbols
from .words import split_words

# How byte-level vocabularies split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 2048
CLASSES = 64
PATTERN_DOCUMENTS = 4
END_ID = 0


def class_patterns(total: int, parts: int) -> np.ndarray:
    """Count vectors (one row each) of all ways to add up to ``total`` with at most ``parts`` classes."""
    found = []

    def extend(left: int, largest: int, chosen: tuple[int, ...]) -> None:
        if left == 0:
            found.append(np.bincount(chosen, minlength=total + 1)[1:])
        elif len(chosen) < parts:
            for size in range(min(left, largest), 0, -1):
                if size * (parts - len(chosen)) < left:
                    break
                extend(left - size, size, (*chosen, size))

    extend(total, total, ())
    return np.array(found, float)


def fit_repeats(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative least squares (active set): repeats of the patterns whose sum comes closest to ``wanted``."""
    scale = max(wanted.max(), 1.0)
    target, matrix = wanted / scale, patterns.T
    repeats, active = np.zeros(len(patterns)), np.zeros(len(patterns), bool)
    for _ in range(3 * matrix.shape[0]):
        gain = patterns @ (target - matrix @ repeats)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9:
            break
        active[best] = True
        while True:
            trial = np.zeros(len(patterns))
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            if (trial[active] > 1e-12).all():
                break
            low = active & (trial <= 1e-12)
            step = np.min(repeats[low] / np.maximum(repeats[low] - trial[low], 1e-300))
            repeats += step * (trial - repeats)
            active &= repeats > 1e-12
            repeats[~active] = 0
            if not active.any():
                trial = repeats
                break
        repeats = trial
    return repeats * scale


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)`` of sequences that hold every document of ``histogram`` (count by length)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = []

    def fill(chosen: list[int], most: int | None) -> int:
        """Fill up a sequence that has ``chosen`` with the longest lengths that fit; returns its repeats."""
        free = capacity - sum(chosen)
        left_here = left.copy()
        np.subtract.at(left_here, chosen, 1)
        while free > 0:
            fitting = np.flatnonzero(left_here[1:free + 1])
            if not fitting.size:
                break
            length = int(fitting[-1]) + 1
            chosen.append(length)
            left_here[length] -= 1
            free -= length
        lengths, uses = np.unique(chosen, return_counts=True)
        repeats = int((left[lengths] // uses).min())
        repeats = repeats if most is None else min(repeats, most)
        left[lengths] -= uses * repeats
        plan.append((chosen, repeats))
        return repeats

    width = -(-capacity // CLASSES)
    by_class = np.bincount((np.arange(1, capacity + 1) - 1) // width, left[1:], CLASSES)
    patterns = class_patterns(CLASSES, PATTERN_DOCUMENTS)
    repeats = np.floor(fit_repeats(patterns, by_class)).astype(np.int64) if by_class.any() else np.zeros(len(patterns))
    for pattern in np.flatnonzero(repeats):
        classes = np.repeat(np.arange(CLASSES), patterns[pattern].astype(int))[::-1]
        todo = int(repeats[pattern])
        while todo > 0:
            chosen, used = [], left.copy()
            for c in classes[:-1]:  # the last place goes to the longest document that still fits
                there = np.flatnonzero(used[c * width + 1:(c + 1) * width + 1])
                if there.size:
                    chosen.append(int(there[-1]) + c * width + 1)
                    used[chosen[-1]] -= 1
            if len(chosen) < len(classes) - 1 or not chosen and not left[1:].any():
                break
            todo -= fill(chosen, todo)
    while (rest := np.flatnonzero(left)).size:
        fill([int(rest[-1])], None)
    return plan


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """A fast encoder for a byte-level ``tokenizers`` file whose ids follow the order of its merges.

    Special tokens written out in a text count as such, as that library has it.
    """
    import tiktoken

    parts = json.loads(definition)
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in specials}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=specials)


def token_ids(encoder, text: str) -> np.ndarray:
    """Token ids of a whole text."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of white space too long for the encoder's own splitting
        special = re.compile("(" + "|".join(map(re.escape, encoder.special_tokens_set)) + ")")
        ids = []
        for part in special.split(text) if encoder.special_tokens_set else [text]:
            if part in encoder.special_tokens_set:
                ids.append(encoder.encode_single_token(part))
            else:
                words = split_words([part])
                known = [encoder._encode_single_piece(w) for w in words.vocabulary]
                ids += [i for c in words.codes for i in known[c]]
        return np.array(ids, np.uint32)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are those of its text and a closing id 0.  Only longer documents
    are cut; all their pieces are full but for the first, which takes the remainder.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches):
        encoder = _encoder(definition)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(token_ids(encoder, text or ""), END_ID).astype("<u4")
                borders = [0, *range(ids.size % capacity or capacity, ids.size + 1, capacity)]
                found += [(row, piece, a, b - a, zlib.crc32(ids[a:b]))
                          for piece, (a, b) in enumerate(zip(borders, borders[1:]))]
            rows, pieces, *numbers = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), *map(pa.array, numbers)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``nth``, the place of each piece among those of its length, from 0.

    Pieces of one length may be a large share of all, so they are numbered in
    hashed buckets, whose first numbers come from the counts of the buckets before.
    """
    buckets = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_nth")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start")
    return (rows.withColumn("row", F.row_number().over(within)).join(firsts, ["length", "bucket"])
            .withColumn("nth", F.col("first_nth") + F.col("row") - 1).drop("bucket", "row", "first_nth"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null or empty text is one closing token.  Repeated rows
    are packed as often as they occur, other columns are dropped, and an empty table
    gives an empty result.
    """
    pieces = land(cut_pieces(docs, vocabulary, capacity), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    slots, sequence = [], 0
    taken = dict.fromkeys(histogram, 0)
    for lengths, repeats in plan_packing(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    span = sum(histogram.values()) + 1
    keys = slots[:, 0] * span + slots[:, 1]

    def place(batches):
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            slot = slots[np.searchsorted(keys, length * span + nth, side="right") - 1]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(slot[:, 2] + nth - slot[:, 1]), pa.array(slot[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return number_within_length(pieces).mapInArrow(
        place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packing of the ``documents`` table under the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(load(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
