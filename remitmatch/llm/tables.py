"""Joins against row sets whose size is known only at run time, and the size of text batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor may hold (about 50 MB).
BROADCAST_ROWS = 500_000
#: Texts a Python worker gets at a time. Long pages of 100 KB make this 100 MB.
TEXTS_AT_ONCE = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_text_batches(spark: SparkSession) -> None:
    """Have the session send texts to Python workers in batches of at most ``TEXTS_AT_ONCE``.

    Spark's default of 10,000 rows suits numbers; that many whole texts fill an
    executor's memory outside the heap. A lower setting is kept.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))


def sized(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    Beyond that it is returned as it is, and the join shuffles both sides.
    ``small`` should be materialised and narrow, since its rows are counted.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``ids``. Rows with a null key stay."""
    return docs.join(sized(ids.select(key)), key, "left_anti").select(docs.columns)
