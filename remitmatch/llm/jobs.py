"""Ready-to-run jobs over a folder of tables: ``documents``, ``pages``,
``embeddings`` and ``benchmark``. Each takes (spark, data_dir) and returns a
DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.llm import (
    class_model, decontamination, embedding_dedup, language, licenses, mixing, quality, simhash, token_counts, url_filter, warc,
)
from remitmatch.llm.tables import limit_text_batches
from remitmatch.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_text_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is worth keeping."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs)
    return docs.select("doc_id", quality.quality_score(model, "text").alias("score")).withColumn("keep", F.col("score") >= 0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    Documents whose id's CRC-32 leaves remainder 1 by 3 are held out of training.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(model, "text").alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document.

    Documents whose id's CRC-32 leaves remainder 1 by 5 are held out of training.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return class_model.score_texts(docs, class_model.train_class_model(docs.where(~held_out)), "doc_id", held_out.alias("held_out"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes.

    Texts of ordinary length are twice as likely to be taken as very short and very long ones.
    """
    docs = _table(spark, data_dir, "documents")
    words = mixing.word_count("text")
    mixed = mixing.mix_sources(docs, words, grade=F.when(words.between(50, 5000), 2).otherwise(1))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back."""
    path = scratch_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path)


#: Rules that overrule the URL model: verdict, host with its subdomains, start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by the trained model."""
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), model, URL_RULES)


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine similarity is at least 0.9."""
    return embedding_dedup.embedding_groups(_table(spark, data_dir, "embeddings"), threshold=0.9)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document by the byte-level tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))
