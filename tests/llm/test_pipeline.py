"""The pipeline's stages on small made-up documents, with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, document string, quality_score string, owner string"


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ka lo mi ten ru vas ing er pol dro".split(), k=rng.randint(1, 3))) for _ in range(words))


ITEM = _text(900, 40)
EDITED = _text(20).replace(" ", " changed ", 1)
ODD = {
    300: _text(5), 301: _text(6).replace(" ", "\n\t"),  # exact copies of 5 and 6
    302: EDITED,  # a near copy of 20
    303: _text(901) + " " + ITEM + " " + _text(902),  # holds a benchmark item
    304: None, 305: "", 306: "one", 307: _text(903, 20_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    good = {i: _text(i) for i in range(200)}
    bad = {i: " ".join(f"{w}#!#" for w in _text(i).split()) for i in range(200, 300)}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", 0, "a", "b", "c") for i, t in {**good, **bad, **ODD}.items()]
    rows += [rows[9], rows[9], (10, _text(950), "en", "s1", 0, "a", "b", "c"), (None, _text(951), None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)] + [(None, 1), (1, None)], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_quality_stage_keeps_good_rows_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.schema == docs.schema
    ids = _ids(kept)
    assert {r.quality_score for r in kept.where("doc_id < 300").collect()} == {"b"}
    assert len({i for i in ids if i is not None and i < 200}) >= 196 and sum(200 <= i < 300 for i in ids if i is not None) <= 4


def test_one_row_of_each_text_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_distinct(spark, docs, folder)
    assert kept.schema == docs.schema
    # 305 is empty like the null text of 304; doc_id 10 has two texts, and both stay
    assert _ids(kept) == sorted([*range(300), 10, 302, 303, 304, 306, 307]) + [None]


def test_near_copies_and_leaks_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = _ids(docs)
    kept = corpus_pipeline.keep_dissimilar(spark, docs, folder)
    assert kept.schema == docs.schema
    assert _ids(kept) == [i for i in every if i not in (300, 301, 302)]
    kept = corpus_pipeline.keep_clean(spark, docs, folder)
    assert kept.schema == docs.schema
    assert _ids(kept) == [i for i in every if i != 303]


def test_a_repeated_or_missing_id_is_judged_for_each_text(spark, folder):
    near, leak = _text(20).replace(" ", " other ", 1), f"{_text(960)} {ITEM}"
    rows = [(1, _text(961)), (1, near), (20, _text(20)), (1, leak), (None, leak + " end"), (None, _text(962)), (None, near + " end")]
    docs = spark.createDataFrame([(i, t, *[None] * 6) for i, t in rows], COLUMNS)
    texts = lambda df: {r.text for r in df.collect()}
    assert texts(corpus_pipeline.keep_clean(spark, docs, folder)) == {t for _, t in rows if ITEM not in t}
    kept = texts(corpus_pipeline.keep_dissimilar(spark, docs, folder))
    assert {_text(961), _text(962)} < kept and len(kept & {near, near + " end", _text(20)}) == 1 and len(kept & {leak, leak + " end"}) == 1


def test_all_stages(spark, folder):
    plan = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in plan.collect()}
    assert not ids & {300, 301, 302, 303} and len(ids & set(range(200))) >= 196


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
