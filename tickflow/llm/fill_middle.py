"""Fill-in-the-middle training texts, made and undone by rotating blocks in place.

A text is cut into prefix, middle and suffix at two unit borders that its ``doc_id``
decides, and a sentinel is put before each part.  The parts are then exchanged inside
the same buffer: reversing two neighbouring blocks and then both together swaps them.
The same rotation the other way round gives the text back exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ..tables import load

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Share of documents that are rearranged, and share of those that start with the suffix, in per cent.
REARRANGED, SUFFIX_FIRST = 90, 20
ADDED = ["n", "form", "prefix_chars", "middle_chars", "output"]


def letters() -> np.ndarray:
    """For every byte, whether it is an ASCII letter."""
    table = np.zeros(256, bool)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1] = True
    return table


IS_LETTER = letters()


def scan_units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which units and characters of a UTF-8 text start.

    A unit is a run of ASCII letters or any other single character.
    """
    data = np.frombuffer(text, np.uint8)
    starts = (data & 0xC0) != 0x80
    chars = np.flatnonzero(starts)
    letter = IS_LETTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts), chars


def draws(seed: int, doc_id: int) -> list[int]:
    """Four numbers that a document's id decides: two cuts, whether to rearrange, and how."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def reverse(buffer: bytearray, start: int, end: int) -> None:
    view = np.frombuffer(buffer, np.uint8)[start:end]
    half = view.size // 2
    left = view[:half].copy()
    view[:half] = view[view.size - half:][::-1]
    view[view.size - half:] = left[::-1]


def rotate(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange the blocks ``start:border`` and ``border:end`` by three reversals."""
    reverse(buffer, start, border)
    reverse(buffer, border, end)
    reverse(buffer, start, end)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with sentinels, cut at two byte positions and put into the order of ``form``."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given; a plain text is its own output.

    Each sentinel occurs once, since texts that hold one are never rearranged.
    """
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    suffix = buffer.index(SUFFIX)
    # Behind the suffix comes the block it was exchanged with.
    behind = buffer.index(MIDDLE if form == PSM else PREFIX)
    rotate(buffer, suffix, behind, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def transform(doc_id: int | None, text: bytes, seed: int) -> tuple:
    """Units, form, characters of prefix and middle, and output of one document."""
    units, chars = scan_units(text)
    n = units.size
    if doc_id is None or not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    one, other, chosen, order = draws(seed, doc_id)
    if chosen % 100 >= REARRANGED:
        return n, PLAIN, None, None, text
    borders = np.append(units, len(text))
    first, second = (int(borders[k]) for k in sorted((one % (n + 1), other % (n + 1))))
    form = SPM if order % 100 < SUFFIX_FIRST else PSM
    before, upto = np.searchsorted(chars, (first, second))
    return n, form, int(before), int(upto - before), bytes(rearrange(text, first, second, form))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``n, form, prefix_chars, middle_chars, output`` to ``docs`` (integer ``doc_id``, ``text``).

    ``n`` counts the units of the whole text.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, whose output is the text
    itself and whose lengths are null.  Null texts count as empty.  Empty texts, texts that
    hold a sentinel and documents without an id are plain.  Equal ids get the same cuts,
    so repeated rows stay equal.  Other columns stay, unless they have one of the new names.
    """
    docs = docs.drop(*ADDED)
    names = docs.columns
    plain = docs.select(*names, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("output"))

    def apply(batches):
        for batch in batches:
            texts = batch.column("output").to_pylist()
            found = [transform(i, text, seed) for i, text in zip(batch.column("doc_id").to_pylist(), texts)]
            n, form, prefix, middle, output = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                [*names, *ADDED])

    types = [LongType(), StringType(), LongType(), LongType(), BinaryType()]
    schema = StructType([*docs.schema.fields, *map(StructField, ADDED, types)])
    return plain.mapInArrow(apply, schema).withColumn("output", F.col("output").cast("string"))


def restored_texts(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the exact text rebuilt from ``output`` and ``form`` alone; other columns stay."""
    rows = rearranged.drop("restored")
    names = rows.columns
    given = rows.withColumn("restored", F.col("output").cast("binary"))

    def apply(batches):
        for batch in batches:
            pairs = zip(batch.column("restored").to_pylist(), batch.column("form").to_pylist())
            texts = pa.array([None if output is None else restore(output, form) for output, form in pairs], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), texts], [*names, "restored"])

    return given.mapInArrow(apply, given.schema).withColumn("restored", F.col("restored").cast("string"))


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` rearranged and restored, as digests."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    rows = restored_texts(fill_in_middle(docs).drop("text"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
