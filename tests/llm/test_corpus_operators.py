"""Corpus operators on small rows built here, against libraries, brute force and exact round trips.

All names, numbers and addresses are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from tickflow.llm import (
    components, embedding_dedup, exact_dedup, language_id, masked_lm, near_dedup, packing, personal_data, tagger,
    token_counts, tree_codec, warc, words)

SCHEMA = "doc_id long, text string, lang string, pos int, n long, component long"
ODD = ["", None, "   \n\n  ", "it's 12 o'clock, they'll\n\n 'sup", "Été À LA PLAGE ΣΑΣ", "日本語 text 😀", "x" * 3000, "<|endoftext|> end",
       "same text here again and again", "Same text here again and AGAIN", "a b"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 7, 7, 7) for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_words_match_the_split_pattern():
    import regex

    rng = random.Random(3)
    texts = ["".join(rng.choices([*"stmdrevl  ''\n\t1é,.", "'re", "  "], k=rng.randrange(12))) for _ in range(3000)]
    found = words.split_words(texts)
    pattern = regex.compile(packing.SPLIT_PATTERN)
    for i, text in enumerate(texts):
        assert [found.vocabulary[c] for c in found.codes[found.rows[i]:found.rows[i + 1]]] == pattern.findall(text)


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = by_id(token_counts.count_tokens(docs, path, limit=10))
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(rows[i]) == (i, len((text or "").encode()), n, n > 10)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_tree_codec_equals_the_library_and_decodes(docs, empty):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    coder = tree_codec.codec(tree_codec.read_ranks(path))
    library = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    rows = by_id(tree_codec.encode_round_trip(docs, path))
    for i, text in enumerate(ODD):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert tuple(rows[i]) == (i, ids.size, hashlib.sha256(ids.tobytes()).hexdigest(),
                                  hashlib.sha256((text or "").encode()).hexdigest())
    assert tree_codec.encode_round_trip(empty, path).count() == 0
    rng = random.Random(4)
    for _ in range(2000):
        piece = bytes(rng.choices(b"aeinrt \xc3\xa9", k=rng.randrange(1, 60)))
        assert coder.encode(piece) == library._encode_single_piece(piece)


def test_packing_holds_every_token_once(spark, docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, *["word " * n for n in range(1, 90)], "word " * 700]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(table, path, capacity=128).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert own.length.sum() == ids.size and list(own.piece) == list(range(len(own)))
        assert len(own) == -(-ids.size // 128) and (own.length[1:] == 128).all()
        for row in own.itertuples():
            assert zlib.crc32(ids[row.start:row.start + row.length]) == row.ids_crc32
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 128
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / 128 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_exact_copies(docs, empty):
    rows = by_id(exact_dedup.dedup_exact(docs))
    assert len(rows) == len(ODD)
    assert tuple(rows[8])[1:4] == (9, 2, False) and tuple(rows[9])[1:4] == (9, 2, True)
    assert tuple(rows[0])[1:4] == (1, 2, False) and rows[1]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    again = exact_dedup.dedup_exact(docs.union(docs.where("doc_id = 8"))).where("doc_id = 8").collect()
    assert [tuple(r)[1:4] for r in again] == [(9, 2, False)]
    assert exact_dedup.dedup_exact(empty).count() == 0


def test_chunks_with_one_fingerprint_stay_apart(spark):
    chunks = spark.createDataFrame([(5, "one"), (5, "two"), (5, "one"), (6, "one"), (None, None)], "fingerprint long, chunk string")
    found = exact_dedup.ambiguous_chunks(chunks).collect()
    assert {tuple(r) for r in found} == {(5, "one", 1), (5, "two", 2)}


def test_near_copies_against_all_pairs(spark, docs, empty):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for changed in (0, 1, 3, 60):
            copy = list(base)
            for i in rng.sample(range(200), changed):
                copy[i] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(near_dedup.near_classes(table))
    for i in range(0, len(texts), 4):
        assert [rows[i + k]["class_id"] for k in range(4)] == [i, i, i, i + 3]
    odd = by_id(near_dedup.near_classes(docs))
    assert odd[9]["class_id"] == 8 and all(odd[i]["class_size"] == 1 for i in (0, 1, 2))
    assert near_dedup.near_classes(empty).count() == 0


def near_pairs_on_a_template(pairs):
    """Texts alike at 0.75 for a passage that all share; texts 2i and 2i + 1 are alike at 0.84."""
    word = iter(range(10**7))
    own = lambda n: [f"w{next(word)}" for _ in range(n)]
    passage, texts = own(324), []
    for _ in range(pairs):
        common = own(16)
        texts += [" ".join(passage + common + own(24)) for _ in range(2)]
    return list(enumerate(texts))


def test_near_copies_among_texts_with_a_shared_passage(spark):
    table = spark.createDataFrame(near_pairs_on_a_template(200), "doc_id long, text string")
    rows = by_id(near_dedup.near_classes(table))
    assert [rows[i]["class_id"] for i in range(400)] == [i - i % 2 for i in range(400)]


def test_near_copies_in_different_parts_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_ROWS", 8)
    table = spark.createDataFrame(near_pairs_on_a_template(100), "doc_id long, text string")
    rows = by_id(near_dedup.near_classes(table))
    assert [rows[i]["class_id"] for i in range(200)] == [i - i % 2 for i in range(200)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), 3 * base[:5], base[:5]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, [], 1), (905, [1.0], 1)]
    found = by_id(embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long")))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    for i in range(len(vectors)):
        assert found[i]["n_links"] == linked[i].sum() - 1 and found[i]["component_id"] == np.flatnonzero(linked[i])[0]
    assert all(tuple(found[i])[1:] == (0, i, True) for i in range(900, 906))


def test_personal_data_patterns_and_masking(spark, docs):
    text = "Write to jo.doe@mail.example.com or +1 (212) 555-0147 from 10.0.0.1, 999.1.1.1; card 4539 5787 6362 1486."
    spans = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4539 5787 6362 1486"), ("phone", "+1 (212) 555-0147")]
    assert personal_data.mask(text, spans).startswith("Write to [EMAIL] or [PHONE] from [IP], 999.1.1.1; card [CARD]")
    masked = personal_data.mask_personal_data(docs, None)
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ODD and masked.columns == docs.columns
    assert personal_data.learn_tagger(docs) is None


def test_long_addresses_lie_whole_in_a_window():
    class MarksWordsWithAtSign:
        def decode(self, chars):
            tags = np.zeros(chars.shape, np.int8)
            for column, codes in enumerate(chars.T):
                for m in re.finditer(r"\S*@\S*", "".join(map(chr, codes))):
                    tags[m.start():m.end(), column] = 2
                    tags[m.start(), column] = 1
            return tags

    # Made-up addresses.
    for address in ("christopher.johnson[@]example.com", "x" * 64 + "(@)example.com", "ann[@]" + "long-name." * 20 + "example.com"):
        for before in ("word " * 40, "word " * 40 + "room 12 34 56 78 90 12 34 ", ""):
            text = before + address + " and more" * 40
            found = personal_data.find_spans([text], MarksWordsWithAtSign())[0][1]
            assert found == [("email", len(before), len(before) + len(address))]


def test_tagger_learns_other_notations():
    rng = random.Random(8)
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    chars, tags = personal_data.training_windows([f"call me on {phone()} before noon" for _ in range(600)])
    model = tagger.Tagger(128, 9)
    model.train(chars[:, :1500], tags[:, :1500], steps=150)
    assert (model.decode(chars[:, 1500:]) == tags[:, 1500:]).mean() > 0.95


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "<p>two é</p>", None, "", "<p>one</p>", "x" * 200_000]
    table = spark.createDataFrame([(i, None if i == 2 else f"http://example.com/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = by_id(warc.archive_pages(table, str(tmp_path / "archives")))
    assert len(rows) == 6 and rows[0]["record_type"] == "revisit" and rows[0]["refers_to"] == 4 and rows[2]["refers_to"] == 3
    for i, h in enumerate(html):
        assert rows[i]["payload_digest"] == warc.payload_digest((h or "").encode()) and rows[i]["payload_bytes"] == len((h or "").encode())
    record = warc.build_record(1, "http://example.com", b"payload", None, "2024-01-01T00:00:00Z")
    for damaged in (record[:-5], record.replace(b"payload\r", b"pAyload\r")):  # deliberately corrupted
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_languages_held_out(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).where("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found) > 0
    odd = by_id(language_id.identify_languages(docs, language_id.Profiles([("en", ord("t"), 0)], 300)))
    assert [odd[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]


def test_words_outside_the_vocabulary_score_by_their_counts(spark):
    table = spark.createDataFrame([(1, "the " * 50 + "often " * 30 + "never " * 3)], "doc_id long, text string")
    vocabulary = masked_lm.learn_vocabulary(table, 1)
    texts = spark.createDataFrame([(1, "often"), (2, "never"), (3, "other")], "doc_id long, text string")
    rows = by_id(masked_lm.score_documents(
        masked_lm.encode_documents(texts, vocabulary), vocabulary, masked_lm.WindowNetwork(vocabulary)))
    often, never, other = (rows[i]["log_likelihood"] for i in (1, 2, 3))
    assert often - never == pytest.approx(np.log(10)) and other < never


def test_scores_prefer_the_corpus_own_order(spark, sf001, docs, empty):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'")
    vocabulary = masked_lm.learn_vocabulary(table)
    encoded = masked_lm.encode_documents(table, vocabulary)
    network = masked_lm.learn_network(encoded, vocabulary)
    start = masked_lm.WindowNetwork(vocabulary)
    total = lambda net: masked_lm.score_documents(encoded, vocabulary, net).groupBy().sum("log_likelihood").first()[0]
    assert total(network) > total(start)
    odd = by_id(masked_lm.score_documents(masked_lm.encode_documents(docs, vocabulary), vocabulary, network))
    assert tuple(odd[1]) == (1, 0, 0.0, None) and odd[3]["log_likelihood"] < 0
    nothing = masked_lm.learn_vocabulary(empty)
    none = masked_lm.encode_documents(empty, nothing)
    assert masked_lm.score_documents(none, nothing, masked_lm.learn_network(none, nothing)).count() == 0


def test_every_word_is_predicted_from_both_sides(spark):
    """Words of one class and equal frequency differ by their neighbours, and all chances add up to 1."""
    rng = random.Random(5)
    pairs = [(f"left{c}", f"mid{c}", f"right{c}") for c in "abcdefgh"]
    lines = [" ".join(" ".join(p) for p in rng.sample(pairs, 8)) for _ in range(6000)]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").coalesce(1)
    vocabulary = masked_lm.learn_vocabulary(table, 20)
    network = masked_lm.learn_network(masked_lm.encode_documents(table, vocabulary), vocabulary)
    for part in ([2, 3, None, 4, 5], [vocabulary.edge, 2, None, vocabulary.unknown, 1]):
        chances = [np.exp(network.predict(np.array([w if w is not None else code for w in part], masked_lm.CODE))[0])
                   for code in range(vocabulary.size)]
        spelled = network.predict(np.array([w if w is not None else vocabulary.unknown for w in part], masked_lm.CODE))[0]
        assert sum(chances) + np.exp(spelled) == pytest.approx(1, abs=1e-4)
    texts = spark.createDataFrame(
        [(1, "lefta mida righta leftb midb rightb"), (2, "lefta midb righta leftb mida rightb")], "doc_id long, text string")
    vocabulary = masked_lm.learn_vocabulary(table)
    network = masked_lm.learn_network(masked_lm.encode_documents(table, vocabulary), vocabulary)
    rows = by_id(masked_lm.score_documents(masked_lm.encode_documents(texts, vocabulary), vocabulary, network))
    assert rows[1]["log_likelihood"] > rows[2]["log_likelihood"] + 1
