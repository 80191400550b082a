"""The pipeline's stages on the smallest sample."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from corpus_rows import SCHEMA, documents, prose


def test_stages_keep_the_columns_and_never_add_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns == columns
        n = docs.count()
        assert 0.5 * left < n <= left, name
        left = n
    mix = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert mix.columns == [*columns, "copies"] and 0 < mix.count() <= left


def test_repeated_rows_and_rows_without_an_id_are_removed(spark, tmp_path):
    texts = [prose("en", 80, k) for k in range(4)]
    shard = [(1, texts[0], "en", "a", 1), (None, texts[1], "en", "a", 1), (2, texts[2], "en", "a", 1), (None, texts[2], "en", "a", 1), (2, texts[3], "en", "a", 1)]
    docs = spark.createDataFrame(shard * 2, SCHEMA)
    kept = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.one_of_each(spark, docs, "").collect())
    assert kept == Counter([(1, texts[0]), (None, texts[1]), (2, texts[2]), (2, texts[3])])
    spark.createDataFrame([(7, texts[1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.no_benchmarks(spark, docs, str(tmp_path)).collect())
    assert clean == Counter((r[0], r[1]) for r in shard * 2 if r[1] != texts[1])


def test_documents_without_labels_or_ids_pass(spark, tmp_path):
    """Columns named like those that stages add pass as well."""
    spark.createDataFrame([(7, prose("en", 40, 12345))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(documents(400), SCHEMA).withColumns({"row": F.col("doc_id"), "_row": F.lit(2), "copies": F.lit(7)})
    for missing in ("lang", "doc_id"):
        rows = docs.withColumn(missing, F.lit(None).cast(docs.schema[missing].dataType))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            assert rows.columns == docs.columns and rows.count() > 380, name
        assert all(r["row"] == int(r["row"]) and r["_row"] == 2 for r in rows.collect())
        mix = corpus_pipeline.mixed(spark, rows, str(tmp_path))
        assert sorted(mix.columns) == sorted(docs.columns) and 150 < mix.count() <= 400
