"""Secret scans against the literal patterns and plain Viterbi, and on held-out notations.

All secrets here are made up for these tests.
"""

import random
import re

import numpy as np
import pytest

from tickflow.llm import chain_field, secret_scan

SCHEMA = "doc_id long, text string, n_hex string"
WORDS = "the order of that day was late and she went home with them in spring".split()


def literal_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_pattern_spans_equal_the_literal_patterns():
    rng = random.Random(6)
    parts = ["token", "Secret", "API_KEY", "apikey", "toKen", "=", ": ", "'", '"', " ", "AKIA", "0af3", "deadbeef0123", "ABCDEF12345678", "é", "xyz", "=="]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert secret_scan.pattern_spans(text) == literal_spans(text)


def made_up_texts(seed, write, n):
    rng = random.Random(seed)
    prose = lambda: " ".join(rng.choices(WORDS, k=rng.randrange(5, 60)))
    return [(prose(), write(rng), prose()) for _ in range(n)]


@pytest.fixture(scope="module")
def tagger(spark):
    key = lambda rng: f'token = "{rng.randbytes(20).hex()}"'
    other = lambda rng: rng.choice(["4111 1111 1111 1111", "a.b@example.com", "12.5%", "+49 170 1234567", "Thursday"])
    texts = [" ".join(t) for t in made_up_texts(1, key, 150) + made_up_texts(2, other, 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], SCHEMA)
    return secret_scan.learn_secret_tagger(docs)


def test_tagger_finds_notations_that_the_patterns_miss(tagger):
    code = lambda rng: "".join(rng.choices("ABCDEFGHJKabcdefghjkmnp23456789", k=24))
    held_out = made_up_texts(3, code, 200)
    texts = [f"{before} pass phrase: {secret} {after}" for before, secret, after in held_out]
    assert not any(literal_spans(t) for t in texts)
    found = [[text[a:b] for kind, a, b in spans if kind == secret_scan.ADDED] for text, (_, spans) in zip(texts, secret_scan.find_secrets(texts, tagger))]
    assert sum(secret in spans for (_, secret, _), spans in zip(held_out, found)) >= 0.9 * len(texts)
    clean = [" ".join(t) for t in made_up_texts(4, lambda rng: rng.choice(["room 1234", "in 2024", "Monday", "x@example.org"]), 200)]
    assert sum(len(spans) for _, spans in secret_scan.find_secrets(clean, tagger)) <= 2


def test_report_covers_odd_rows(spark, tagger):
    secret = "0123456789abcdef" * 2
    long = "z " * 400_000 + f"😀 token: {secret} end"
    rows = [(1, None, "x"), (2, "", "x"), (3, f"é {secret}", "x"), (3, f"é {secret}", "x"), (4, long, "x"), (None, "nothing", "x"), (5, "password" * 9 + " " * 90_000, "x")]
    found = secret_scan.report_secrets(spark.createDataFrame(rows, SCHEMA), tagger).collect()
    assert sorted((r["doc_id"] or 0, r["n_assign"], r["n_access"], r["n_hex"]) for r in found) == [
        (0, 0, 0, 0), (1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 1), (3, 0, 0, 1), (4, 1, 0, 1), (5, 0, 0, 0)]
    at = {r["doc_id"]: r["spans"] for r in found}
    assert at[3] == "hex:2:34" and at[4] == "assign:800002:800041,hex:800009:800041"
    empty = spark.createDataFrame([], SCHEMA)
    assert secret_scan.learn_secret_tagger(empty) is None
    assert secret_scan.report_secrets(empty, None).count() == 0


def test_decoding_equals_plain_viterbi():
    rng = np.random.default_rng(1)
    for _ in range(200):
        field = chain_field.ChainField(4, 4)
        field.moves = rng.normal(0, 2, (3, 3))
        field.moves[chain_field.OUTSIDE, chain_field.INSIDE] = chain_field.NEVER
        scores = rng.normal(0, 6, (30, 3)) + [4, 0, 0]
        tags = field.decode(scores, np.array([0, 0, 10, 17]))
        for first, last in ((0, 10), (10, 17), (17, 30)):
            best, came = scores[first] + field.moves[0], []
            for t in range(first + 1, last):
                options = best[:, None] + field.moves
                came.append(options.argmax(axis=0))
                best = options.max(axis=0) + scores[t]
            path = [int((best + field.moves[:, 0]).argmax())]
            for step in reversed(came):
                path.append(int(step[path[-1]]))
            assert path[::-1] == tags[first:last].tolist()


def test_slopes_are_right():
    rng = np.random.default_rng(2)
    field = chain_field.ChainField(5, 3)
    x = chain_field.Examples(rng.integers(0, 5, (3, 6, 2)), rng.integers(0, 5, (3, 6)), rng.integers(0, 3, (3, 2)),
                             np.array([[0, 1, 2, 0, 0, 1], [1, 2, 2, 0, 0, 0], [0] * 6]))
    for weight in (field.own, field.near, field.files):
        weight += rng.normal(0, 0.3, weight.shape)
    field.near[:, -1] = 0
    _, slopes = field.loss(x)
    for weight, slope in zip((field.own, field.near[:, :-1], field.files, field.moves[1:]), (slopes[0], slopes[1][:, :-1], slopes[2], slopes[3][1:])):
        for place in list(np.ndindex(weight.shape))[::3]:
            kept = weight[place]
            weight[place] = kept + 1e-5
            up, _ = field.loss(x)
            weight[place] = kept - 1e-5
            down, _ = field.loss(x)
            weight[place] = kept
            assert abs((up - down) / 2e-5 - slope[place]) < 1e-4
