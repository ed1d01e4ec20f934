"""The audit of filter orders against SQL that tries every order on every document group."""

import itertools
import random

import duckdb

from tickflow.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, mask int, n int", "doc_id long, quality int, toxic int"


def made_up_documents():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)] + ["LOUD", "$$$", "été", " x"]
    rows = []
    for i in range(160):
        words = rng.choices(vocabulary[:rng.choice((20, 404))], k=rng.choice((3, 150, 250, 420)))
        rows.append((i, rng.choice((" ", "\n", "\t ")).join(words), rng.choice(("en", "de", None)), 1, 1))
    rows += [(200 + i, rng.choice(rows)[1], rng.choice(("en", "fr", "")), 1, 1) for i in range(60)]
    return rows + [(300, None, "en", None, None), (301, "", "de", None, None), (302, "", None, None, None)]


def test_audit_equals_sql(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), DOCS)
    labels = spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(0, 303, 3)] + [(1, None, None), (999, 1, 1)], LABELS)
    db = duckdb.connect()
    for name, table in (("documents", docs), ("labels", labels)):
        table.write.parquet(str(tmp_path / name))
        db.execute(f"create view {name} as select * from '{tmp_path / name}/*.parquet'")
    found = filter_audit.audit_filters(docs, labels)
    want = db.execute(f"select {', '.join(found.columns)} from ({filter_audit.FILTER_AUDIT_SQL})").fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert len(want) == 600 * 4  # four parts: a null language is the empty one


def test_odd_rows_have_defined_results(spark):
    docs = spark.createDataFrame([(5, "same", "en", 0, 0), (5, "same", "en", 0, 0), (None, "same", "en", 0, 0)], DOCS)
    rows = filter_audit.audit_filters(docs, spark.createDataFrame([], LABELS)).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in rows] == [(1, 2)]
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_swaps_lead_through_all_orders():
    order, seen = list(range(5)), {tuple(range(5))}
    for level in filter_audit.level_swaps(5):
        order[level], order[level + 1] = order[level + 1], order[level]
        seen.add(tuple(order))
    assert seen == set(itertools.permutations(range(5))) and len(list(filter_audit.level_swaps(5))) == 119
