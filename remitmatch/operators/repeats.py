"""Payments that were probably sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.text import null_safe_true, plain_name


def repeat_payments(links: DataFrame, days: int = 7) -> DataFrame:
    """Pairs of payments with different ids but equal payer, currency and amount, at most ``days`` apart.

    Payments meet in periods of ``days`` days: each is in its own, and its partner is
    looked for there and in the two beside it. So no pair is lost at a border, and none
    is found twice.
    """
    period = F.floor(F.datediff("payment_date", F.lit("1970-01-01").cast("date")) / days)
    rows = links.where("payment_date is not null and currency is not null and amount > 0").select(
        plain_name(F.col("payer_name")).alias("payer"), "currency", "amount", period.alias("period"), F.struct("seq", "payment_id", "payment_date", "invoice_id").alias("first"),
    ).where("payer <> ''")
    partners = rows.withColumn("period", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))).withColumnRenamed("first", "second")
    apart = F.abs(F.datediff("second.payment_date", "first.payment_date"))
    pairs = rows.join(partners, ["payer", "currency", "amount", "period"]).where((F.col("first.seq") < F.col("second.seq")) & (F.col("first.payment_id") != F.col("second.payment_id")) & (apart <= days))
    return pairs.select(
        F.col("first.seq").alias("first_seq"), F.col("second.seq").alias("second_seq"), F.col("first.payment_id").alias("first_payment_id"),
        F.col("second.payment_id").alias("second_payment_id"), apart.alias("days_apart"), null_safe_true(F.col("first.invoice_id") == F.col("second.invoice_id")).alias("same_invoice"))
