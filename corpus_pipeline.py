"""Corpus pipeline: from raw documents to a deduplicated, weighted training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
its result is written before the next stage starts. Every stage but the last
keeps the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.llm import decontamination, language, mixing, quality, simhash
from remitmatch.llm.tables import limit_text_batches, without_ids
from remitmatch.session import materialize


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column that tells rows apart, also where ids are missing or repeated, and its name.

    Written once so that every use sees the same numbers.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), spark, "numbered")[0], row


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language.

    Where no document has a language label, there is nothing to recognise: all with a letter stay.
    """
    limit_text_batches(spark)
    model = language.train_language_model(docs)
    if not model.members:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted_language(model, "text")["lang_pred"] != language.UNDETERMINED)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    limit_text_batches(spark)
    return docs.where(quality.quality_score(quality.train_quality_model(docs), "text") >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first with the smallest id, or without any id the first."""
    limit_text_batches(spark)
    rows, row = numbered(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.simhash_groups(rows.select("text", place.alias("place")), shingle=4, distance=4, key="place")
    copies, _ = materialize(groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(row)), spark, "copies")
    return without_ids(rows, copies, row).drop(row)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    limit_text_batches(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows, row = numbered(spark, docs)
    found = decontamination.contaminated(rows, benchmark, key=row).select(F.col("doc_id").alias(row)).distinct()
    leaks, _ = materialize(found, spark, "leaks")
    return without_ids(rows, leaks, row).drop(row)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with the number of ``copies`` each is repeated, in place of a column of that name."""
    mix = mixing.mix_sources(docs, mixing.word_count("text"))
    return mix.where("mix.copies > 0").select(*(c for c in docs.columns if c != "copies"), F.col("mix.copies").alias("copies"))


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
