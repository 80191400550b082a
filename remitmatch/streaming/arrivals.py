"""The payment stream and exactly-once removal of re-delivered rows.

Each micro-batch is handled in ``foreachBatch``. A row that repeats an
earlier row in every column but ``seq`` is dropped, whether the earlier copy
came in the same batch (the lowest ``seq`` is kept) or in an earlier one. A
repeat carries its original's ``received_at``, so the lookup against earlier
batches reads only kept rows within the batch's ``received_at`` range, which
Parquet row-group statistics skip to; the state needed does not grow with the
age of the stream.

Outputs are written partitioned by ``batch_id`` with dynamic partition
overwrite, and lookups ignore kept rows of the current or later batches, so a
batch replayed after a failure rewrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitmatch.operators.dedup import dedup_rows
from remitmatch.plans.keyed_table import folder_exists, table_exists
from remitmatch.sources.tables import PAYMENT_COLUMNS, PAYMENT_SCHEMA, wall_clock

STREAM_SCHEMA = T.StructType(list(PAYMENT_SCHEMA.fields) + [T.StructField("seq", T.LongType())])


def payment_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Payments read as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batch_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written by :func:`write_batch_output`, none if no batch had any."""
    full = f"{schema}, batch_id long"
    return spark.read.schema(full).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], full)


def new_distinct_rows(spark: SparkSession, batch: DataFrame, batch_id: int, kept_path: str) -> DataFrame:
    """Rows of ``batch`` that repeat no row kept by an earlier batch, one per
    set of repeats within the batch (lowest ``seq``). ``kept_path`` holds the
    rows kept so far with their payment columns and ``batch_id``."""
    rows = dedup_rows(batch.select(*PAYMENT_COLUMNS, "seq"))
    if not table_exists(spark, kept_path):
        return rows
    lo, hi = rows.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return rows
    prior = (
        spark.read.parquet(kept_path)
        .where((F.col("batch_id") < batch_id) & F.col("received_at").between(wall_clock(lo), wall_clock(hi)))
        .select(*PAYMENT_COLUMNS)
    )
    same = [rows[c].eqNullSafe(prior[c]) for c in PAYMENT_COLUMNS]
    return rows.join(prior, same, "left_anti")


def run_to_end(stream: DataFrame, process, checkpoint_dir: str) -> None:
    """Process everything available now, resuming from ``checkpoint_dir``."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
