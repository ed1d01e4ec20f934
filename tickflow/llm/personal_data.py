"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find the standard notations.  A character tagger, trained on the
spans that the patterns find in a sample of the corpus and on other ways of writing
them, adds what the patterns miss, such as phone numbers without a country code.
It reads overlapping windows around every digit and at sign of a text, since no
span lacks both; the windows' spans are then reconciled over the whole text.  At signs
get wider windows, which hold the longest address whole.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..tables import load
from .tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
EMAIL_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = {
    # A match can only start where its digits do; trying every digit of a long run would take its square.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WINDOW, STEP, CONTEXT = 64, 32, 12
# The longest local part and domain of an address, with room for other notations; at signs this close share a window.
LOCAL, DOMAIN, SHARED = 64 + 8, 253 + 8, 51
SIGN_WINDOW = LOCAL + SHARED + DOMAIN
SAMPLE_DOCUMENTS = 2000  # documents with spans that the tagger learns from, at most
OTHER = 0

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plausible(kind: str, found: str) -> bool:
    """The rule that a written-out span of each kind must meet."""
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in re.findall("[0-9]+", found)]
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else re.search(r"[^\s@].*@.*[^\s@]\.[A-Za-z]", found) is not None


def stands_alone(text: str, span: Span) -> bool:
    """Whether no letter or digit touches a span, as inside a longer code."""
    return not text[max(0, span[1] - 1):span[1]].isalnum() and not text[span[2]:span[2] + 1].isalnum()


def email_spans(text: str) -> list[Span]:
    """Addresses from left to right.  Only the characters around an at sign are looked at."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and EMAIL_LOCAL.match(text[start - 1]):
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return spans


def pattern_spans(text: str) -> list[Span]:
    """Spans in standard notation, by kind and start; matches that break their kind's rule are dropped."""
    spans = email_spans(text)
    for kind, pattern in NUMBERS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


def char_codes(text: str) -> np.ndarray:
    """Characters as the tagger sees them: ASCII as it is, any other letter or sign as one symbol."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127).astype(np.int64)


def other_notations(kind: str, found: str, rng: np.random.Generator) -> str:
    """Another way to write a span, as people do; the patterns miss most of them."""
    if kind == "phone":
        digits = re.sub("[^0-9]", "", found)[-10:]
        area, first, last = digits[:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area} {first} {last}", f"00{digits}"][rng.integers(4)]
    if kind == "card":
        digits = re.sub("[^0-9]", "", found)
        return "./_"[rng.integers(3)].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return found.replace("@", [" @ ", "(@)", "[@]"][rng.integers(3)]) if kind == "email" else found


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the pattern spans of ``texts`` with their tags, in standard and in other notations,
    and as many windows with other numbers, whose tag is ``OTHER``."""
    rng, windows, tags = np.random.default_rng(5), [], []

    def add(left: str, found: str, right: str, kind: str | None) -> None:
        room = int(rng.integers(0, max(1, WINDOW - len(found))))
        left = left[-room:] if room else ""
        chars = char_codes((left + found + right)[:WINDOW].ljust(WINDOW))
        marks = np.zeros(WINDOW, np.int64)
        if kind:
            tag = 1 + 2 * KINDS.index(kind)
            marks[len(left):len(left) + len(found)] = tag + 1
            marks[len(left)] = tag
        windows.append(chars)
        tags.append(marks)

    for text in texts:
        for kind, start, end in pattern_spans(text)[:8]:
            left, right = re.sub("[0-9@]", "x", text[max(0, start - WINDOW):start]), re.sub("[0-9@]", "x", text[end:end + WINDOW])
            add(left, text[start:end], right, kind)
            add(left, other_notations(kind, text[start:end], rng), right, kind)
            size = int(rng.integers(1, 9))
            number = "".join(map(str, rng.integers(0, 10, size)))
            add(left, [number, f"{number[:2]}.{number[2:] or 0}", f"{number}%", f"v{number[:1]}.{number[1:2]}.0",
                       rng.bytes(int(rng.integers(4, 20))).hex()][rng.integers(5)], right, None)
    return np.array(windows).reshape(-1, WINDOW).T, np.array(tags).reshape(-1, WINDOW).T


def learn_tagger(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Tagger | None:
    """Train a tagger on pattern spans of the first ``sample`` documents that may hold some; None if there are no spans."""
    may_hold = F.col("text").rlike(r"[0-9]{3}[ .0-9()-]{6}|@[A-Za-z0-9-]+\.")
    around = F.expr(r"concat_ws('\n', slice(regexp_extract_all(text, '.{0,64}(?:[0-9]{3}[ .0-9()-]{6}|@).{0,64}', 0), 1, 8))")
    some = docs.where(may_hold).select(around).limit(sample).collect()
    chars, tags = training_windows([r[0] for r in some])
    if not chars.size:
        return None
    tagger = Tagger(128, 1 + 2 * len(KINDS))
    tagger.train(chars, tags)
    return tagger


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit and at sign with some context."""
    starts, covered = [], -1
    for m in re.finditer(r"[0-9@](?:[^\n]{0,8}[0-9@])*", text):
        at = max(m.start() - CONTEXT, covered - WINDOW + STEP, 0)
        while covered < min(m.end() + CONTEXT, len(text)):
            starts.append(at)
            covered = at + WINDOW
            at += STEP
    return starts


def sign_window_starts(text: str) -> list[int]:
    """Starts of windows of ``SIGN_WINDOW`` characters that hold the longest address around every at sign."""
    starts, at = [], text.find("@")
    while at >= 0:
        starts.append(max(at - LOCAL, 0))
        at = text.find("@", at + SHARED)
    return starts


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 1024) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    A span cut by a window's edge gives way to the neighbour that holds it whole; of
    overlapping ones the longest stays.
    """
    found: list[set[Span]] = [set() for _ in texts]
    for width, starts in ((WINDOW, window_starts), (SIGN_WINDOW, sign_window_starts)):
        places = [(row, start) for row, text in enumerate(texts) for start in starts(text)]
        size = batch * WINDOW // width
        for first in range(0, len(places), size):
            some = places[first:first + size]
            chars = np.stack([char_codes(texts[row][start:start + width].ljust(width)) for row, start in some], axis=1)
            tags = tagger.decode(chars)
            for column in np.flatnonzero((tags != OTHER).any(axis=0)):
                row, start = some[column]
                marks = tags[:, column]
                begins = [i for i in np.flatnonzero(marks) if marks[i] % 2 or i == 0 or (marks[i - 1] + 1) // 2 != (marks[i] + 1) // 2]
                for i in begins:
                    kind, end = (marks[i] + 1) // 2, i + 1
                    while end < width and marks[end] == 2 * kind:
                        end += 1
                    cut = i == 0 and start > 0 or end == width and start + end < len(texts[row])
                    if not cut:
                        found[row].add((KINDS[kind - 1], start + int(i), min(start + int(end), len(texts[row]))))
    return [apart(sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[0])), []) for spans in found]


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans``, in their order, that overlap neither ``taken`` nor an earlier one."""
    # Occupied stretches, sorted and disjoint, so that only the neighbours of a span need a look.
    starts, ends = [], []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    kept = []
    for span in spans:
        at = bisect_left(starts, span[2])
        if not at or ends[at - 1] <= span[1]:
            starts.insert(at, span[1])
            ends.insert(at, span[2])
            kept.append(span)
    return kept


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and those spans together with what the tagger adds."""
    known = [pattern_spans(text) for text in texts]
    added = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    out = []
    for text, base, more in zip(texts, known, added):
        more = [s for s in apart(more, base) if stands_alone(text, s) and plausible(s[0], text[s[1]:s[2]])]
        out.append((base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def report_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Spans in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of pattern spans of each kind, ``base_sha256`` over the
    list of these, and ``spans``, the list of all spans as ``kind:start:end`` in code points.
    Null and empty texts have none.  Repeated rows stay repeated, other columns are
    dropped, and an empty table gives an empty result.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def report(batches):
        for batch in batches:
            found = find_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
            numbers = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(digests, pa.string()),
                 pa.array([listed(spans) for _, spans in found], pa.string())],
                ["doc_id", *counts, "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in counts)
    return docs.select("doc_id", "text").mapInArrow(report, f"doc_id {id_type}, {columns}, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """Text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all other columns stay, and null texts stay null."""
    names = docs.columns

    def replace(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            masked = [None if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(names.index("text"), "text", pa.array(masked, pa.string()))

    fields = [StructField("text", StringType()) if f.name == "text" else f for f in docs.schema.fields]
    return docs.mapInArrow(replace, StructType(fields))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    docs = load(spark, tables_dir, "documents")
    return report_personal_data(docs, learn_tagger(docs))
