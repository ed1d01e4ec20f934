"""Rows that once broke an operator, and plain versions for comparison. All data here is made up."""

import random
import re
import time

import pytest

from tickflow.llm import embedding_dedup, exact_dedup, personal_data, tagger, warc


def test_repeated_vectors_give_one_row(spark):
    schema = "vec_id long, embedding array<float>, label string"
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "b"), (2, [2.0, 0.0], "a"), (3, [0.0, 1.0], "a"), (4, None, "a"), (4, None, "a"), (5, [0.0, 0.0], None)]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]
    assert embedding_dedup.link_vectors(spark.createDataFrame([], schema)).count() == 0


def literal_spans(text):
    """Spans by the patterns as they read, with each kind's rule."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
        luhn = sum(digits[::-1][::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::-1][1::2])
        if 13 <= len(digits) <= 19 and luhn % 10 == 0:
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def test_personal_data_equals_the_literal_patterns():
    rng = random.Random(7)
    parts = ["1", "25", "255", "0", ".", ".", "-", " ", "+4", "@", "ab", "x.de", "4111111111111111", "4111 1111 1111 1111", "(0)", "é"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert personal_data.pattern_spans(text) == literal_spans(text), text


def test_long_digit_runs_take_linear_time():
    start = time.time()
    assert personal_data.pattern_spans("0" * 5000 + ".0.0.1") == [("ip", 0, 5006)]
    million = "7" * 1_000_000
    assert personal_data.find_spans([million], tagger.Tagger(128, 9))[0][0] == []
    assert time.time() - start < 60


def test_apart_equals_all_comparisons():
    rng = random.Random(2)
    for _ in range(500):
        make = lambda n: [("k", a, a + rng.randrange(1, 9)) for a in (rng.randrange(60) for _ in range(n))]
        spans, taken, kept = make(12), make(4), []
        for s in spans:
            if all(s[2] <= o[1] or o[2] <= s[1] for o in (*taken, *kept)):
                kept.append(s)
        assert personal_data.apart(spans, taken) == kept


def test_small_pages_fill_archives_and_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 100)
    pages = spark.range(1000).selectExpr("id as page_id", "'u' as url", "if(id % 3 = 0, null, cast(id as string)) as html", "1 as records")
    found = warc.archive_pages(pages.coalesce(1), str(tmp_path / "archives"), 1)
    assert len(list((tmp_path / "archives").glob("*.zst"))) == 10 and found.rdd.getNumPartitions() == 10
    rows = {r["page_id"]: r for r in found.collect()}
    assert len(rows) == 1000 and all(r["record_type"] == "response" for r in rows.values())
    empty = warc.archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert empty.count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_copies_of_long_texts_equal_plain_grouping(spark, seed):
    rng = random.Random(seed)
    passages = [" ".join(rng.choices(["alpha", "Beta", "gamma.", "é", "delta!"], k=900)) for _ in range(4)]
    texts = ["".join(rng.choices(passages, k=rng.randrange(1, 4))) for _ in range(60)] + [passages[0].upper(), "", None]
    rows = exact_dedup.dedup_exact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in rows} == {(i, max(g), len(g)) for g in groups.values() for i in g}
