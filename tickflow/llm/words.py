"""Splits whole batches of texts into words without a Python call per word.

The texts of a batch become one array of code points.  Word borders are found
with array operations, and the words are then dictionary-encoded, so callers
work once per distinct word.  The first two styles match the split patterns of
public byte-pair tokenizers:

* ``SPACED``: a space belongs to the word behind it; other white space is a
  piece of its own;
* ``BARE``: white space is dropped and every digit stands alone;
* ``PLAIN``: only runs of letters and of digits are kept.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

SPACED, BARE, PLAIN = "spaced", "bare", "plain"

# Characters handled at once: bounds a task's memory unless one text is longer.
BATCH_CHARS = 1_000_000


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Words:
    """Row ``r`` holds the words ``vocabulary[codes[i]]`` for ``i`` in ``rows[r]:rows[r + 1]``."""

    vocabulary: list[str]
    codes: np.ndarray
    rows: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-vocabulary value over each row's words."""
        total = np.concatenate(([0], np.cumsum(values[self.codes], dtype=np.int64)))
        return total[self.rows[1:]] - total[self.rows[:-1]]


def _mark_contractions(points: np.ndarray, kinds: np.ndarray, starts: np.ndarray, row_starts: np.ndarray) -> None:
    """An apostrophe that starts a piece takes a following s, t, m, d, re, ve or ll with it."""
    quotes = np.flatnonzero((points[:-1] == ord("'")) & starts[:-1] & (kinds[1:] == LETTER))
    if not quotes.size:
        return
    ends = row_starts[np.searchsorted(row_starts, quotes, side="right")] if row_starts[-1] > quotes[-1] else None
    ends = np.minimum(ends, points.size) if ends is not None else np.full(quotes.size, points.size)
    first = points[quotes + 1]
    second = np.where(quotes + 2 < ends, points[np.minimum(quotes + 2, points.size - 1)], 0)
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = np.isin(first.astype(np.uint64) << 32 | second, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    size = np.where(one, 2, np.where(two, 3, 0))
    fits = (size > 0) & (quotes + 1 < ends)
    quotes, after = quotes[fits], (quotes + size)[fits]
    starts[quotes + 1] = False
    starts[after[after < points.size]] = True


def split_words(texts: list[str], style: str = SPACED) -> Words:
    """Words of every text, in order; empty texts have none."""
    data = "".join(texts)
    row_starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    if not data:
        return Words([], np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    points = code_points(data)
    kinds = char_kinds()[points]
    starts = np.empty(points.size, bool)
    starts[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
    new_row = np.zeros(points.size, bool)
    new_row[row_starts[:-1][row_starts[:-1] < points.size]] = True
    starts |= new_row
    if style == SPACED:
        words = np.flatnonzero(starts[1:] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~new_row[1:]) + 1
        starts[words - 1] = True
        starts[words[points[words - 1] == 0x20]] = False
    elif style == BARE:
        starts |= kinds == NUMBER
    if style != PLAIN:
        _mark_contractions(points, kinds, starts, row_starts)
    borders = np.flatnonzero(starts)
    if data.isascii():
        offsets = np.append(borders, points.size)
    else:
        width = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
        before = np.cumsum(width, dtype=np.int64)
        offsets = np.append(before[borders] - width[borders], before[-1])
    pieces = pa.LargeStringArray.from_buffers(
        borders.size, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.encode("utf-8", "surrogatepass")))
    encoded = pieces.dictionary_encode()
    codes = encoded.indices.to_numpy()
    if style != SPACED:
        kept = kinds[borders] != SPACE if style == BARE else np.isin(kinds[borders], (LETTER, NUMBER))
        borders, codes = borders[kept], codes[kept]
    return Words(encoded.dictionary.to_pylist(), codes, np.searchsorted(borders, row_starts))


def text_groups(texts: list[str | None], limit: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``limit`` characters together, with the first one's position; null is empty."""
    start, size, group = 0, 0, []
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= limit:
            yield start, group
            start, size, group = start + len(group), 0, []
    if group:
        yield start, group


class Memo(dict):
    """Results by word; computes missing ones, and starts anew once it holds ``limit`` of them."""

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value
