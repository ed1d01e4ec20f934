"""Secrets in texts: keys, tokens and passwords that were left in a corpus.

Strict patterns find the usual notations.  A linear-chain conditional random field, trained on
the secrets that the patterns find in a sample of the corpus and on other ways of writing them,
tags every token of every text as the begin of a secret, its inside or outside of one.  It goes by the
token's shape, the neighbouring words and features of the whole file, and adds what the patterns miss.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import load
from .chain_field import BEGIN, INSIDE, NEIGHBOURS, ChainField, Examples
from .words import WHITE_SPACE, code_points, text_groups

KINDS = ("assign", "access", "hex")
ADDED = "tagged"  # kind of the spans that only the tagger finds
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Runs that are too short can't hold a longer match, so their least length may stand in the pattern.
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
ASSIGNED_CHARS = 12

SAMPLE_DOCUMENTS = 2000  # documents that the tagger learns from, at most: half of them with secrets
EXAMPLES_A_TEXT = 8
AROUND = 160             # characters of context around an example
WINDOW = 32              # tokens of an example
NOTATIONS = 6            # other ways of writing each secret that the tagger learns from
QUOTES = "\"'"
SEPARATORS = "\"'`()[]{}<>:=,;|"
HEAD = 64                # characters that a token's features go by
BUCKET_BITS = 14
SPREAD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x100000001B3], np.uint64)  # odd multipliers that mix bits well
FILE_LEVELS = 4
# Shares of a file's tokens that separate its levels, and numbers of tokens.
SHARES, SIZES = (0.002, 0.02, 0.1), (50, 500, 5000)

has_digit = re.compile("[0-9]").search

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Secrets in the usual notations, by start and kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], (*KINDS, ADDED).index(s[0]), s[2]))


@lru_cache(maxsize=1)
def separator_kinds() -> np.ndarray:
    """For every code point: 0 inside a token, 1 a token by itself, 2 white space."""
    kinds = np.zeros(0x110000, np.uint8)
    kinds[[ord(c) for c in SEPARATORS]] = 1
    kinds[WHITE_SPACE] = 2
    return kinds


@dataclass
class Tokens:
    """Text ``r`` holds the tokens ``row_starts[r]:row_starts[r + 1]``; token ``i`` is ``vocabulary[codes[i]]``
    and stands at the code points ``begins[i]:ends[i]`` of all texts joined."""

    vocabulary: list[str]
    codes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray


def split_tokens(texts: list[str]) -> Tokens:
    data = "".join(texts)
    row_borders = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    if not data:
        none = np.zeros(0, np.int64)
        return Tokens([], none, none, none, np.zeros(len(texts), np.int64))
    points = code_points(data)
    kinds = separator_kinds()[points]
    starts = np.ones(points.size, bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 1)
    starts[row_borders[:-1][row_borders[:-1] < points.size]] = True
    borders = np.flatnonzero(starts)
    width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = np.concatenate(([0], np.cumsum(width)))[np.append(borders, points.size)]
    pieces = pa.LargeStringArray.from_buffers(borders.size, pa.py_buffer(offsets), pa.py_buffer(data.encode("utf-8", "surrogatepass")))
    encoded = pieces.dictionary_encode()
    kept = kinds[borders] != 2
    begins, ends = borders[kept], np.append(borders[1:], points.size)[kept]
    return Tokens(encoded.dictionary.to_pylist(), encoded.indices.to_numpy()[kept], begins, ends, np.searchsorted(begins, row_borders[:-1]))


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point: 0 a symbol, 1 a digit, 2 a capital, 3 any other letter."""
    classes = np.full(0x110000, 3, np.uint8)
    for code in range(0x80):
        c = chr(code)
        classes[code] = 1 if c.isdigit() else 2 if c.isupper() else 3 if c.isalpha() else 0
    return classes


def buckets(feature: int, values: np.ndarray) -> np.ndarray:
    """Spreads the values of one feature over all buckets."""
    mixed = (values.astype(np.uint64) + np.array([feature], np.uint64) * SPREAD[0]) * SPREAD[1]
    return ((mixed ^ (mixed >> np.uint64(29))) * SPREAD[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def looks(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each token: its own, and what its neighbours see of it.

    They go by the first ``HEAD`` characters: short words as they are, the order of digits, capitals
    and other characters, how often these change, the share of digits, and whether all is hexadecimal.
    """
    if not tokens:
        return np.zeros((0, 6), np.int64), np.zeros(0, np.int64)
    heads = [t[:HEAD] for t in tokens]
    size = np.array([len(t) for t in heads])
    starts = np.cumsum(size) - size
    points = code_points("".join(heads))
    classes = char_classes()[points]
    place = np.arange(points.size) - np.repeat(starts, size)
    small = np.where(classes == 2, points + 32, points).astype(np.uint64)
    powers = np.cumprod(np.full(HEAD, SPREAD[2]))
    word = np.add.reduceat(small * powers[place], starts)
    new = (place == 0) | np.append(False, classes[1:] != classes[:-1])
    changes = np.add.reduceat(new.astype(np.int64), starts)
    run = np.cumsum(new) - np.repeat(np.cumsum(new)[starts], size)
    shape = np.add.reduceat(np.where(new & (run < 8), (classes.astype(np.int64) + 1) << (3 * np.minimum(run, 8)), 0), starts)
    kinds = np.bitwise_or.reduceat(np.uint8(1) << classes, starts).astype(np.int64)
    digits = np.add.reduceat((classes == 1).astype(np.int64), starts)
    plain = np.logical_and.reduceat((classes == 1) | (small >= ord("a")) & (small <= ord("f")), starts)
    length = np.minimum(size, 48) // 4
    name = np.where((digits == 0) & (size <= 16), word, shape.astype(np.uint64))
    own = [name, shape, 16 * length + kinds, 16 * np.minimum(changes, 20) + length, 16 * (10 * digits // size) + length,
           32 * length + 2 * kinds + plain]
    return np.stack([buckets(i, values) for i, values in enumerate(own)], axis=1), buckets(len(own), name)


def file_features(tokens: Tokens) -> np.ndarray:
    """Per text, buckets for its share of assignments, its share of tokens with digits, and its length."""
    signs = np.array([t in "=:" for t in tokens.vocabulary], bool)
    digits = np.array([has_digit(t, 0, HEAD) is not None for t in tokens.vocabulary], bool)
    ends = np.append(tokens.row_starts[1:], len(tokens.codes))
    size = ends - tokens.row_starts
    share = []
    for marked in (signs, digits):
        total = np.concatenate(([0], np.cumsum(marked[tokens.codes]))) if len(tokens.codes) else np.zeros(1)
        share.append((total[ends] - total[tokens.row_starts]) / np.maximum(size, 1))
    levels = [np.searchsorted(SHARES, share[0]), np.searchsorted(SHARES, share[1]), np.searchsorted(SIZES, size)]
    return np.stack([FILE_LEVELS * i + level for i, level in enumerate(levels)], axis=1)


def secret_values(text: str) -> list[tuple[int, int]]:
    """Where the patterns' secrets themselves stand, without the name before them; plain numbers are none."""
    spans = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    spans += [m.span() for pattern in (ACCESS, HEX) for m in pattern.finditer(text)]
    spans = sorted(s for s in spans if not text[s[0]:s[1]].isdigit())
    return [s for before, s in zip([(0, 0), *spans], spans) if s[0] >= before[1]]


def sampled_contexts(docs: DataFrame, sample: int) -> list[tuple]:
    """``before, secret, after, files`` of secrets in a bounded sample of ``docs``, and texts without one (``secret`` null)."""
    may_hold = F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"' ]*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}")

    def contexts(batches):
        for batch in batches:
            for _, group in text_groups(batch.column("text").to_pylist()):
                rows = []
                for text, files in zip(group, file_features(split_tokens(group)).tolist()):
                    spans = secret_values(text)[:EXAMPLES_A_TEXT]
                    rows += [(text[max(0, a - AROUND):a], text[a:b], text[b:b + AROUND], files) for a, b in spans]
                    if not spans and text:
                        places = range(0, len(text), max(AROUND, len(text) // EXAMPLES_A_TEXT))
                        rows += [(text[a:a + AROUND], None, text[a + AROUND:a + 2 * AROUND], files) for a in places]
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.list_(pa.int64())])],
                    ["before", "secret", "after", "files"])

    parts = [docs.where(condition).select("text").limit(sample // 2)
             .mapInArrow(contexts, "before string, secret string, after string, files array<long>")
             for condition in (may_hold, ~may_hold)]
    return [tuple(r) for part in parts for r in part.collect()]


def other_notation(secret: str, rng: np.random.Generator) -> tuple[str, str, str]:
    """Another way to write a secret, as people do, with what stands before and behind it."""
    raw = bytes(rng.integers(0, 256, int(rng.integers(12, 33)), dtype=np.uint8))
    letters = np.array(list(string.ascii_letters + string.digits))
    grouped = [raw[i:i + 2].hex() for i in range(0, 16, 2)]
    secret = [secret, secret.upper(), base64.b64encode(raw).decode(), base64.urlsafe_b64encode(raw).decode().rstrip("="),
              "".join(rng.choice(letters, int(rng.integers(12, 41)))), ":".join(grouped), " ".join(grouped[:5])][rng.integers(7)]
    before = ["Authorization: Bearer ", "pwd = ", "passphrase is ", "private_key: '", "credentials: ", "access key ", "auth_key=\"",
              "--password ", "client secret -> ", "PASS="][rng.integers(10)]
    return before, secret, "'" if before[-1] == "'" else '"' if before[-1] == '"' else ""


def other_value(rng: np.random.Generator) -> str:
    """Something with digits or of unusual length that is no secret."""
    number = str(rng.integers(1, 10 ** int(rng.integers(2, 18))))
    word = "".join(rng.choice(list("aeinrstlou"), int(rng.integers(3, 24))))
    return [number, f"{number[:3]}.{number[3:6] or 0}", f"{word}{number[:2]}", f"{word}.{word[:3]}@{word[:6]}.example.com", word.capitalize(),
            f"https://{word}.example.com/{word[:4]}/{number[:4]}", f"2{number[:3]:0>3}-{number[3:5] or 12}-01T0{number[:1]}:{number[1:3] or 30}:59", f"{word}-{word[:5]}",
            f"+{number[:2]} {number[2:6]} {number[6:]}", f"v{number[:1]}.{number[1:2]}.0"][rng.integers(10)]


def training_examples(contexts: list[tuple]) -> Examples:
    """Tagged windows: secrets as found and in other notations, and the same places with other values."""
    rng = np.random.default_rng(9)
    texts, spans, files = [], [], []

    def add(before: str, secret: str | None, after: str, levels: list[int]) -> None:
        texts.append(before + (secret or "") + after)
        spans.append((len(before), len(before) + len(secret or "")))
        files.append(levels)

    for before, secret, after, levels in contexts:
        if secret is None:
            add(before, None, after, levels)
            add(f"{before} {other_value(rng)} ", None, after, levels)
            continue
        add(before, secret, after, levels)
        plain = re.sub(r"""[\w-]*["']?\s*[:=]?\s*["']?\Z""", "", before)
        for _ in range(NOTATIONS):
            lead, other, end = other_notation(secret, rng)
            add(f"{plain} {lead}", other, f"{end} {after.lstrip(QUOTES)}", levels)
        add(before, None, other_value(rng) + after, levels)
    tokens = split_tokens(texts)
    # The last place is for what lies beyond a text.
    own_looks, near_looks = looks([*tokens.vocabulary, "\n"])
    codes = np.append(tokens.codes, len(tokens.vocabulary))
    starts, last = np.append(tokens.row_starts, len(tokens.codes)), np.cumsum([0, *map(len, texts)])
    own, near, tags = [], [], []
    for row, (begin, end) in enumerate(spans):
        here = np.arange(starts[row], starts[row + 1])
        inside = (tokens.begins[here] < end + last[row]) & (tokens.ends[here] > begin + last[row]) & (end > begin)
        centre = int(inside.argmax()) if inside.any() else len(here) // 2
        first = max(0, centre - int(rng.integers(4, WINDOW - 4)))
        some, marked = here[first:first + WINDOW], np.flatnonzero(inside[first:first + WINDOW])
        seen = codes[np.append(some, np.full(WINDOW - len(some), -1))]
        tag = np.zeros(WINDOW, np.int64)
        tag[marked] = INSIDE
        tag[marked[:1]] = BEGIN
        own.append(own_looks[seen])
        near.append(near_looks[seen])
        tags.append(tag)
    return Examples(np.array(own), np.array(near), np.array(files), np.array(tags))


class SecretTagger:
    """Finds secrets in texts by a trained field."""

    def __init__(self, field: ChainField):
        self.field = field

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of the secrets in each text, in code points."""
        tokens = split_tokens(texts)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not len(tokens.codes):
            return found
        own, near = looks(tokens.vocabulary)
        row = np.searchsorted(tokens.row_starts, np.arange(len(tokens.codes)), side="right") - 1
        scores = self.field.own[own].sum(axis=1)[tokens.codes] + self.field.files[file_features(tokens)].sum(axis=1)[row]
        for weights, by in zip(self.field.near, NEIGHBOURS):
            here = np.arange(max(0, -by), len(row) - max(0, by))
            here = here[row[here] == row[here + by]]
            scores[here] += weights[near][tokens.codes[here + by]]
        tags = self.field.decode(scores, tokens.row_starts)
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        inside = np.append(tags == INSIDE, False)
        for begin in np.flatnonzero(tags == BEGIN):
            end = begin + 1
            while inside[end]:
                end += 1
            r = row[begin]
            found[r].append((int(tokens.begins[begin] - offsets[r]), int(tokens.ends[end - 1] - offsets[r])))
        return found


def learn_secret_tagger(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SecretTagger | None:
    """Train a tagger on at most ``sample`` documents; None if these hold no secret."""
    contexts = sampled_contexts(docs, sample)
    if all(secret is None for _, secret, _, _ in contexts):
        return None
    field = ChainField(1 << BUCKET_BITS, 3 * FILE_LEVELS)
    field.train(training_examples(contexts))
    return SecretTagger(field)


def plausible(found: str) -> bool:
    """Whether a tagged span may be a secret: long enough, and not just a word or a number."""
    return len(found) >= ASSIGNED_CHARS and has_digit(found) is not None and re.search("[A-Za-z]", found) is not None and "@" not in found


def find_secrets(texts: list[str], tagger: SecretTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and those together with what the tagger adds beside them."""
    out = []
    for text, tagged in zip(texts, tagger.spans(texts) if tagger else [[] for _ in texts]):
        base = pattern_spans(text)
        starts, ends = np.array([s[1] for s in base], np.int64), np.maximum.accumulate(np.array([s[2] for s in base], np.int64))
        more = []
        for start, end in tagged:
            end = start + len(text[start:end].rstrip(".!?"))
            before = int(np.searchsorted(starts, end))  # pattern spans that start before this one ends
            if plausible(text[start:end]) and (not before or ends[before - 1] <= start):
                more.append((ADDED, start, end))
        out.append((base, in_order(base + more)))
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def report_secrets(docs: DataFrame, tagger: SecretTagger | None) -> DataFrame:
    """Secrets in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of pattern spans of each kind, ``base_sha256`` over the list
    of these, and ``spans``, the list of all spans as ``kind:start:end`` in code points.  Null and
    empty texts have none.  Repeated rows stay repeated, other columns are dropped, and an empty
    table gives an empty result.
    """

    def report(batches):
        for batch in batches:
            found = [f for _, group in text_groups(batch.column("text").to_pylist()) for f in find_secrets(group, tagger)]
            numbers = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(digests, pa.string()), pa.array([listed(s) for _, s in found], pa.string())],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(report, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    docs = load(spark, tables_dir, "documents")
    return report_secrets(docs, learn_secret_tagger(docs))
