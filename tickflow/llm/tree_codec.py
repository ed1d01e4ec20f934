"""Byte-pair encoding and decoding as a tree reduction.

A piece of text is cut in half again and again, the halves are encoded, and
neighbours are joined.  Only tokens near the seam can change, so a join
re-encodes a window around it.  The window grows until its first and last
tokens come out as they were.  From there on nothing can change: a sequence of
tokens is the encoding of its bytes exactly when every two neighbours are the
encoding of theirs, and all pairs outside the window are untouched.  Decoding
concatenates token bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..tables import load
from .merging import merge_pairs
from .words import Memo, split_words, text_groups

# Subtrees up to this size are kept, since different words share them.
SHARED_BYTES = 8


class TreeCodec:
    """Encodes and decodes with a table of ranks, one text piece at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.windows = Memo(self._merge)
        self.parts = Memo(self._halves)
        self.encoded = Memo(self._encode_word)

    def _merge(self, window: bytes) -> list[bytes]:
        symbols = [window[i:i + 1] for i in range(len(window))]
        merge_pairs(symbols, lambda a, b: self.ranks.get(a + b))
        return [s for s in symbols if s is not None]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Encoding of two neighbours' bytes together, from their encodings."""
        i = j = 1
        while True:
            window = b"".join(left[-i:] + right[:j])
            middle = self.windows[window] if len(window) <= 32 else self._merge(window)
            left_holds = i >= len(left) or middle[0] == left[-i]
            right_holds = j >= len(right) or middle[-1] == right[j - 1]
            if left_holds and right_holds:
                return left[:-i] + middle + right[j:]
            i, j = (i if left_holds else 2 * i), (j if right_holds else 2 * j)

    def split(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece by tree reduction."""
        return self.parts[piece] if len(piece) <= SHARED_BYTES else self._halves(piece)

    def _halves(self, piece: bytes) -> list[bytes]:
        if len(piece) < 2:
            return [piece] if piece else []
        middle = len(piece) // 2
        return self.join(self.split(piece[:middle]), self.split(piece[middle:]))

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece; a piece that is a token itself stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return [self.ranks[token] for token in self.split(piece)]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) < 2:
            return self.tokens[ids[0]] if ids else b""
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode_word(self, word: str) -> tuple[bytes, bytes, int]:
        ids = self.encode(word.encode("utf-8", "surrogatepass"))
        return b"".join(i.to_bytes(4, "little") for i in ids), self.decode(ids), len(ids)

    def encode_texts(self, texts: list[str]) -> list[tuple[int, bytes, bytes]]:
        """Per text: number of tokens, ids as little-endian 32-bit integers, and the bytes decoded from them.

        Tokens never reach across two words of the split pattern, so above the words the tree only concatenates.
        """
        words = split_words(texts)
        known = [self.encoded[w] for w in words.vocabulary]
        codes, rows = words.codes.tolist(), words.rows.tolist()
        out = []
        for first, last in zip(rows, rows[1:]):
            parts = [known[c] for c in codes[first:last]]
            ids = b"".join([p[0] for p in parts])
            out.append((len(ids) // 4, ids, b"".join([p[1] for p in parts])))
        return out


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> TreeCodec:
    """Codec for the contents of a rank file: lines of a base64 token and its rank."""
    pairs = map(bytes.split, rank_file.splitlines())
    return TreeCodec({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode whole texts, decode the ids again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of
    ``docs`` (``doc_id``, ``text``).  ``ranks`` is the path of a rank file.  Null
    and empty texts have no tokens and the digests of no bytes.  Repeated rows stay
    repeated, other columns are dropped, and an empty table gives an empty result.
    """
    rank_file = read_ranks(ranks)

    def encode(batches):
        coder = codec(rank_file)
        for batch in batches:
            rows = []
            for _, group in text_groups(batch.column("text").to_pylist()):
                rows += [(n, hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest())
                         for n, ids, data in coder.encode_texts(group)]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of the ``documents`` table under the multilingual byte-level ranks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_round_trip(load(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
