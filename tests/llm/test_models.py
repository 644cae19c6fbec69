"""Held-out accuracy of the classifiers, their odd rows, and the whole pipeline."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almanac.llm import queries
from almanac.llm.language import languages
from almanac.llm.quality import quality_scores
from almanac.llm.toxicity import toxicity_scores
from almanac.session import ship_package
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def tables(spark, data_root):
    ship_package(spark)
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def labels(spark, tables):
    return spark.read.parquet(f"{tables}/labels.parquet")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(documents(), SCHEMA)


# About one toxic label in twenty stands at a text without any telling word.
@pytest.mark.parametrize("job, label, least", [(queries.toxic_documents, "toxic", (0.98, 0.85)), (queries.document_quality, "quality", (0.9, 0.9))])
def test_held_out_labels_are_predicted(spark, tables, labels, job, label, least):
    held = job(spark, tables).where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id").collect()
    assert len(held) > 100
    for value in (0, 1):
        own = [r.predicted == value for r in held if r[label] == value]
        assert sum(own) / len(own) >= least[value]


def test_held_out_languages_are_predicted(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null and length(text) > 50").select("doc_id", "lang")
    held = queries.document_languages(spark, tables).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) / len(held) >= 0.95


def test_odd_rows_are_scored(spark, odd, labels):
    for scores in (toxicity_scores(odd, labels).select("score"), quality_scores(odd, labels).select("quality_score"), languages(odd).select("score")):
        values = [r[0] for r in scores.collect()]
        assert len(values) == odd.count()
        assert all(0 <= x <= 1 for x in values)
    assert {r.lang_pred for r in languages(odd).where("doc_id is null").collect()} == {"und", "en"}
    assert {r.score for r in toxicity_scores(odd, labels.limit(0)).collect()} == {0.5}
    assert {r.quality_score for r in quality_scores(odd, labels.limit(0)).collect()} == {1.0}
    none = odd.limit(0)
    assert toxicity_scores(none, labels).count() == quality_scores(none, labels).count() == languages(none).count() == 0


def test_each_stage_takes_what_the_last_one_kept(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= rows
        rows = docs.count()
    assert corpus_pipeline.run(spark, tables).count() == rows


def test_near_duplicate_removal_leaves_one_of_repeated_and_nameless_rows(spark):
    text = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["a"]), (None, text["b"]), (None, text["b"]), (None, text["b"] + " more"), (2, text["c"]), (3, text["c"]), (4, text["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(r.doc_id, r.text[0]) for r in corpus_pipeline.unlike_documents(spark, docs, "").collect()]
    assert sorted(left, key=str) == [(1, "a"), (2, "c"), (4, "d"), (None, "b")]


def test_the_pipeline_takes_odd_and_empty_tables(spark, scratch):
    """Missing ids and texts, empty and very long ones, repeated rows and clashing column names, then no rows at all."""
    ship_package(spark)
    docs = spark.createDataFrame(documents(), SCHEMA)
    labels = spark.createDataFrame([(i * 3, i % 2, None, "x") for i in range(60)], "doc_id long, quality int, toxic int, text string")
    items = spark.createDataFrame([("a", None), (None, "w1 w2"), ("b", "no such words " * 9)], "item_id string, text string")
    for name, limit in (("odd", 10_000), ("empty", 0)):
        for table, rows in (("documents", docs), ("labels", labels), ("benchmark", items)):
            rows.limit(limit).write.parquet(f"{scratch}/{name}/{table}.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/odd").collect()
    given = {(r.doc_id, r.text) for r in docs.collect()}
    assert 0 < len(found) < len(given)
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found)
    assert {r.doc_id for r in found} <= {i for i, _ in given}
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
