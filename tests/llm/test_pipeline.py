"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import sentence


def test_one_of_each_group_stays_whatever_its_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(None, a), (None, a), (3, a), (2, a), (5, b), (5, b), (None, c), (None, c), (5, d), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        map(str, [(2, a), (5, b), (None, c), (5, d), (None, None), (None, None)]))


def test_benchmark_texts_go_whatever_their_ids(spark, tmp_path):
    rng = random.Random(13)
    item, clean = sentence(rng, 40), sentence(rng, 40)
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"so {item} so"), (None, clean), (1, item), (1, clean), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [(None, clean), (1, clean), (2, None)]))


def tables(spark, folder, docs):
    """The folder's other tables, and its documents. All texts are made up for the test."""
    rng = random.Random(14)
    labels = [(k, int(k % 2 == 0)) for k in range(40)]
    spark.createDataFrame(labels, "doc_id int, quality int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([("q1", sentence(rng, 40))], "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_junk_goes_and_prose_stays(spark, tmp_path):
    rng = random.Random(15)
    rows = [(k, sentence(rng, 80) if k % 2 == 0 else "$$$ ### 12 " * 40, "en", "a") for k in range(40)]
    rows += [(None, sentence(rng, 80), "en", None), (None, "$$$ ### 12 " * 30, "en", "b"), (2, sentence(rng, 80), None, "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    got = corpus_pipeline.good_quality(spark, docs, tables(spark, tmp_path, docs))
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(r) for r in rows if "$" not in r[1])


def test_all_stages_run_on_documents_and_on_none(spark, tmp_path):
    rng = random.Random(16)
    text = sentence(rng, 80)
    rows = [(k, text if k < 4 else sentence(rng, 80), "en", "ab"[k % 2]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    for name, given in (("some", docs), ("none", docs.limit(0))):
        (tmp_path / name).mkdir()
        got = corpus_pipeline.run(spark, tables(spark, tmp_path / name, given)).collect()
        assert bool(got) == (name == "some")
        assert not {r.doc_id for r in got} & {1, 2, 3}
