"""The corpus pipeline from raw documents to training sequences."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark):
    # Made-up documents: a copy, a near copy, an address, texts without a letter, a repeated row and a missing id.
    base = " ".join(f"word{i % 37} other{i}" for i in range(150))
    rows = [(1, base, "en"), (2, base.upper(), "en"), (3, base + " more", "en"), (4, "write to a.b@example.com today", "en"),
            (5, None, None), (6, "12 34", "en"),
            (4, "write to a.b@example.com today", "en"), (None, "a text whose id got lost", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.land(stage(spark, docs, ""), name)
        assert docs.columns == columns
        left.append(sorted(r["doc_id"] or 0 for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 4, 4], [0, 2, 3, 4], [0, 2, 4], [0, 2, 4]]
    assert docs.where("doc_id = 4").first()["text"] == "write to [EMAIL] today"
    assert corpus_pipeline.pack_sequences(spark, docs, "").select("sequence_id").distinct().count() == 1


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
TEXTS = ["the order of that day was late and she went home with them", "a river runs through the old town, past mills and gardens"]


def kept_texts(spark, rows, stage):
    docs = corpus_pipeline.land(spark.createDataFrame(rows, SCHEMA), "made-up")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return found


def test_documents_without_labels_stay(spark):
    rows = [(i, t, None, "s", len(t), 0.5) for i, t in enumerate([*TEXTS, "12 34"])]
    found = kept_texts(spark, rows, corpus_pipeline.keep_known_languages).collect()
    assert [r["text"] for r in found] == TEXTS


def test_language_stage_uses_its_prediction_and_keeps_columns(spark):
    words = " ".join(TEXTS * 20).split()
    rows = [(i, " ".join(words[i:i + 40]), "en", "s", 9, i / 10) for i in range(60)] + [(99, "QmFzZTY0U3RyaW5n" * 40, None, "s", 9, 7.5)]
    found = kept_texts(spark, rows, corpus_pipeline.keep_known_languages).collect()
    assert sorted((r["doc_id"], r["score"]) for r in found) == [(i, i / 10) for i in range(60)]


def test_one_id_with_two_texts(spark):
    long = [" ".join(f"{w}{i}" for i in range(80)) for w in "abc"]
    rows = [(1, long[0], "en", "s", 9, 0.0), (1, long[1], "en", "s", 9, 0.0), (2, long[1] + " end", "en", "s", 9, 0.0), (None, long[2], "en", "s", 9, 0.0)]
    found = [r["text"] for r in kept_texts(spark, rows, corpus_pipeline.drop_near_copies).collect()]
    assert len(found) == 3 and long[0] in found and long[2] in found


def test_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus_pipeline.land(spark.createDataFrame([], SCHEMA), "made-up"), "").count() == 0
