"""Held-out accuracy of the two text models, and their results for odd rows."""

import pytest
from pyspark.sql import functions as F

from corpus_rows import ODD, SCHEMA, documents, prose
from remitmatch.llm import jobs, language, quality


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).head()
    assert n > 200 and right > 0.98


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(documents() + ODD, SCHEMA).withColumn("score", F.lit("clash"))
    model = language.train_language_model(docs)
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.predicted_language(model, "text").alias("p")).collect()}
    assert len(got) == 205
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (9001, 9002, 9003, 9005))
    assert got[9004]["lang_pred"] == "en" and 0 <= got[9004]["score"] <= 1


def test_digits_of_other_kinds_are_no_letters(spark):
    model = language.train_language_model(spark.createDataFrame(documents(), SCHEMA))
    assert [model.predict(t)[0] for t in ("½ ²", "12 ³", "Ⅷ", "_")] == ["und"] * 4 and model.predict("½ a")[0] != "und"


def test_documents_without_ids_are_learned_from(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("doc_id", F.lit(None).cast("long"))
    assert language.train_language_model(docs).predict(prose("de", 60, 999))[0] == "de"
    assert quality.train_quality_model(docs).score(prose("en", 50, 999)) > 0.5


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert language.train_language_model(none).predict("some text") == ("und", 0.0)
    assert quality.train_quality_model(none).score("some text") == 0.0


def test_one_language_only(spark):
    docs = spark.createDataFrame([r for r in documents(40) if r[2] == "de"], SCHEMA)
    assert language.train_language_model(docs).predict("ein Text")[0] == "de"


def test_quality_agrees_with_human_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    got = jobs.document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id")
    share = {r["quality"]: r["kept"] for r in got.groupBy("quality").agg(F.avg(F.col("keep").cast("double")).alias("kept")).collect()}
    assert share[1] > 0.995 and share[0] < 0.05


def test_posteriors_find_the_unreliable_labeller():
    """Labellers 1 to 6 mostly agree; labeller 0 objects at random, so its lone objection counts for little."""
    weights = [3 ** k for k in range(7)]
    good, bad = sum(weights), 0
    lone = good - weights[0]
    p = quality.posteriors({good: 800, lone: 400, bad: 100, weights[0]: 50})
    assert p[good] > 0.9 and p[lone] > 0.9 and p[bad] < 0.1 and p[weights[0]] < 0.1


@pytest.mark.parametrize("text", [None, "", " \n"])
def test_quality_of_empty_texts(spark, text):
    docs = spark.createDataFrame(documents(), SCHEMA)
    model = quality.train_quality_model(docs)
    assert model.score(text) == 0.0 and model.score(prose("en", 50, 999)) > 0.5
