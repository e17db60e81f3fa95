"""Each stage of the corpus pipeline on small made-up documents: odd rows, and columns whose names operators use themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kinds string, secrets string, key int, row string, _key int, label int"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("dan", "fer", "gol", "hin", "jup")]


def prose(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def row(doc_id, text):
    return (doc_id, text, "en", "web", None if text is None else len(text), "k", "s", 7, "r", 8, 9)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    raw = [row(i, prose(i) if i % 2 else "BUY NOW !!! " * 12 + prose(i, 3)) for i in range(1, 61)]
    spark.createDataFrame(raw, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 61)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose("item"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


ODD = [row(None, prose("no id")), row(None, None), row(900, None), row(901, ""), row(902, prose("twice")), row(902, prose("twice"))]


def after(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns and stage(spark, docs.where("false"), folder).isEmpty()
    return sorted(map(tuple, left.collect()), key=repr)


def test_poor_documents_go(spark, corpus):
    good, poor = row(101, prose(101)), row(102, "BUY NOW !!! " * 12 + prose(102, 3))
    left = after(pipeline.drop_poor, spark, [good, poor, *ODD], corpus)
    assert good in left and poor not in left and left.count(ODD[-1]) == 2


def test_one_of_each_group_of_near_copies_stays(spark, corpus):
    first, copy = row(201, prose(201)), row(202, prose(201) + " more")
    assert after(pipeline.drop_near_copies, spark, [copy, first, *ODD], corpus) == sorted([first, *ODD[:-1]], key=repr)


def test_documents_with_benchmark_items_go(spark, corpus):
    clean, leak = row(301, prose(301)), row(302, prose(302) + " " + prose("item").upper())
    assert after(pipeline.drop_leaks, spark, [clean, leak, *ODD], corpus) == sorted([clean, *ODD], key=repr)


def test_secrets_are_hidden(spark, corpus):
    # a made-up credential
    found = after(pipeline.hide_secrets, spark, [row(401, "my password: hunter2222 é"), *ODD], corpus)
    assert found == sorted([row(401, "my [secret] é"), *ODD], key=repr)


def test_token_ids_of_every_row(spark, corpus):
    found = pipeline.encode(spark, spark.createDataFrame([row(501, "a b"), *ODD], SCHEMA), corpus).collect()
    assert len(found) == 1 + len(ODD) and [len(r.token_ids) for r in found if r.doc_id in (501, 900, 901)] == [2, 0, 0]


def test_the_whole_pipeline(spark, corpus):
    assert {r.doc_id for r in pipeline.run(spark, corpus).collect()} == set(range(1, 61, 2))
