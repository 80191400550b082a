"""Streaming daily cash totals by value date and currency.

A payment counts for its value date when it is received before midnight at
the start of the day ``grace_days + 1`` after it; later rows go to a late
table instead. Each batch appends its partial totals, and the totals table is
brought up to date by merging, for the days the batch touched, the sum of all
partials so far; the result does not depend on batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.functions.money import MONEY
from remitmatch.plans import keyed_table
from remitmatch.sources.tables import PAYMENT_COLUMNS
from remitmatch.streaming.arrivals import STREAM_SCHEMA, new_distinct_rows, payment_stream, read_batch_output, run_to_end, write_batch_output

TOTAL_COLUMNS = ["day", "currency", "payment_count", "total_amount"]
PARTIAL_SCHEMA = "day date, currency string, payment_count long, total_amount decimal(18,2)"
LATE_SCHEMA = ("seq long, payment_id string, payment_date date, currency string, amount decimal(18,2), "
               "received_at timestamp_ntz, days_late int")


KEPT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STREAM_SCHEMA.fields)


def _day_key() -> F.Column:
    return F.concat(F.col("day").cast("string"), F.lit("|"), F.coalesce(F.col("currency"), F.lit("\u0000")))


def run_daily_receipts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, grace_days: int = 7) -> None:
    """Run the receipts stream over everything available in ``source_dir``.

    Writes ``<out>/kept`` (distinct rows), ``<out>/late`` (rows past the
    grace period), ``<out>/partials`` (per-batch sums) and ``<out>/totals``.
    """
    kept, late, partials, totals = (f"{out_dir}/{n}" for n in ("kept", "late", "partials", "totals"))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_rows(spark, batch, batch_id, kept)
        write_batch_output(new.select(*PAYMENT_COLUMNS, "seq"), kept, batch_id)
        dated = read_batch_output(spark, kept, KEPT_SCHEMA).where(F.col("batch_id") == batch_id).where(F.col("payment_date").isNotNull())
        cutoff = F.date_add("payment_date", grace_days + 1).cast("timestamp_ntz")
        late_rows = dated.where(F.col("received_at") >= cutoff).select(
            "seq", "payment_id", "payment_date", "currency", "amount", "received_at",
            F.datediff(F.to_date("received_at"), F.col("payment_date")).cast("int").alias("days_late"),
        )
        write_batch_output(late_rows, late, batch_id)
        part = (
            dated.where(F.col("received_at") < cutoff)
            .groupBy(F.col("payment_date").alias("day"), "currency")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"))
        )
        write_batch_output(part, partials, batch_id)
        written = read_batch_output(spark, partials, PARTIAL_SCHEMA)
        touched = written.where(F.col("batch_id") == batch_id).select(_day_key().alias("_k"))
        fresh = (
            written.where(F.col("batch_id") <= batch_id)
            .withColumn("_k", _day_key())
            .join(touched.distinct(), "_k", "left_semi")
            .groupBy("day", "currency")
            .agg(F.sum("payment_count").cast("long").alias("payment_count"),
                 F.sum("total_amount").cast(MONEY).alias("total_amount"))
        )
        keyed_table.merge(spark, totals, fresh, _day_key(), buckets=16)

    run_to_end(payment_stream(spark, source_dir, files_per_batch), process, checkpoint_dir)


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals by day and currency; none if no payment has counted yet."""
    path = f"{out_dir}/totals"
    if not keyed_table.table_exists(spark, path):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return keyed_table.read_table(spark, path).select(*TOTAL_COLUMNS)


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Payments too late for their day's total, for manual posting."""
    late = read_batch_output(spark, f"{out_dir}/late", LATE_SCHEMA).drop("batch_id")
    return late.withColumn("received_at", F.col("received_at").cast("timestamp"))
