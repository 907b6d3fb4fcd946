"""Embedding duplicates against brute force, and the corpus pipeline from end to end."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from termgrid.llm.embedding_duplicates import near_duplicate_vectors


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:10] + 0.04 * rng.standard_normal((10, 16)), base[:3]]).tolist()
    labels = [i % 2 for i in range(40)] + [i % 2 for i in range(10)] + [0, 1, None]
    vectors += [None, [0.0] * 16, [float("nan")] * 16]
    labels += [0, 0, 0]
    rows = [(i, v, k, "clash") for i, (v, k) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: r for r in near_duplicate_vectors(df, leaf=8).collect()}
    assert len(got) == len(rows)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, k, _ in rows if k is not None and v and np.isfinite(v).all() and any(v)}
    for i in got:
        near = [j for j in unit if i in unit and j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98]
        assert got[i].n_links == len(near)
        assert all(got[i].component_id == got[j].component_id for j in near)
        assert got[i].kept == (got[i].component_id == i)
    assert not near_duplicate_vectors(df.limit(0)).count()


def test_repeated_ids_are_one_vector(spark):
    rows = [(1, [1.0, 0.0], 0)] * 3 + [(2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0), (3, [0.0, 1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in near_duplicate_vectors(df).collect())
    assert got == [(1, 1, 1, True)] * 3 + [(2, 1, 1, False)] + [(3, 0, 3, True)] * 2


def test_pipeline_keeps_one_row_of_a_repeated_id(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("text IS NOT NULL")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, data_dir)
    again = corpus_pipeline.drop_near_duplicates(spark, docs.unionAll(docs).unionAll(docs.limit(5)), data_dir)
    assert again.columns == docs.columns
    assert sorted(again.collect(), key=str) == sorted(once.collect(), key=str)


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "a river of light", None), (2, "12 !", None), (3, None, None), (4, "日本語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[3]]


def test_language_is_left_open_where_none_knows_the_text(spark, data_dir):
    texts = ["Это простой русский текст о реке и свете", "the river and the other that there in the end"]
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(texts)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionAll(more), "").where("doc_id < 0").collect()
    assert {r.doc_id: r.lang for r in kept} == {-1: None, -2: "en"}


def test_pipeline_decisions_take_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert not docs.where("text RLIKE '[a-z0-9]@[a-z0-9-]+[.][a-z]'").count()
    places = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert places.select("doc_id").distinct().count() == docs.count()
