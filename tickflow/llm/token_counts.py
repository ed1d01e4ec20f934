"""Token counts of documents by heap-and-linked-list byte-pair merging.

A word's token count is its number of initial symbols minus the merges that
apply to it, so no token identifiers are looked up or stored.  Counting needs no
shuffle: every task splits its texts into words and merges each distinct word once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ..tables import load
from .merging import merge_pairs
from .words import BARE, Memo, split_words, text_groups

CONTEXT_TOKENS = 2048


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens under a byte-level ``tokenizers`` BPE file with word-end symbols."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.symbols = byte_symbols()
        specials = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, specials))) if specials else None
        self.words = Memo(self.count_word)

    def count_word(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.suffix
        return len(symbols) - merge_pairs(symbols, lambda a, b: self.ranks.get((a, b)))

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text.  A special token written out in a text counts as one token."""
        specials = np.zeros(len(texts), np.int64)
        parts, owners = [], []
        for i, text in enumerate(texts):
            split = self.special.split(text) if self.special and "<" in text else [text]
            specials[i] = len(split) - 1
            parts += map(normalize, split)
            owners += [i] * len(split)
        words = split_words(parts, BARE)
        sizes = np.fromiter((self.words[w] for w in words.vocabulary), np.int64, len(words.vocabulary))
        np.add.at(specials, owners, words.row_sums(sizes))
        return specials


def normalize(text: str) -> str:
    """Composed form in lower case; every capital sigma becomes the plain small one."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file with a byte-level BPE
    model.  Whole texts are counted, without added begin or end tokens.  Null and
    empty texts have no bytes and no tokens.  Repeated rows stay repeated, other
    columns are dropped, and an empty table gives an empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def count(batches):
        counter = _counter(definition)
        for batch in batches:
            texts = batch.column("text")
            sizes = [counter.count(group) for _, group in text_groups(texts.to_pylist())]
            tokens = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table under the lower-casing word vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(load(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
