"""Rearranged texts against a plain version of the cuts, and exact restoration."""

import hashlib
import random
import re

from tickflow.llm import fill_middle

SCHEMA = "doc_id long, text string, n string, form int"  # two columns whose names clash with the result's
TEXTS = ["", None, "one", "one two, three", "Été à Köln 日本語 😀!", "has <S> inside", "x" * 5000, "a b c d e f g", "a b c d e f g", "\n\n <P", "7"]


def plain_version(doc_id, text):
    """``n, form, prefix_chars, middle_chars, output`` by slicing."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or doc_id is None or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_and_restored(spark):
    rng = random.Random(5)
    texts = [*TEXTS, *["".join(rng.choices(["ab", " ", "é", "\t", "<", ">", "S", "Zz", "😀"], k=rng.randrange(30))) for _ in range(300)]]
    rows = [(i, t, "kept?", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None), (7, texts[7], "again", 2)]
    found = fill_middle.restored_texts(fill_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_version(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")


def test_empty_table(spark):
    empty = fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))
    assert fill_middle.restored_texts(empty).count() == 0


def test_rotation_exchanges_blocks():
    for a, b, c in [(0, 0, 0), (0, 3, 3), (1, 2, 9), (2, 7, 9), (0, 5, 9)]:
        data = bytearray(b"012345678")
        fill_middle.rotate(data, a, b, c)
        assert data == b"012345678"[:a] + b"012345678"[b:c] + b"012345678"[a:b] + b"012345678"[c:]
