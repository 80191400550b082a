"""When invoices will first be paid, learned from the payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PERCENT = 25
#: Paid invoices a group needs before its own habit is trusted, from the narrowest group to the widest.
GROUPS = ((("vendor", "terms"), 50), (("terms",), 20))


def held_out(invoice_id: Column) -> Column:
    """Whether an invoice is set aside for evaluation. The id alone decides."""
    return F.pmod(F.xxhash64(invoice_id), F.lit(100)) < HELD_OUT_PERCENT


def first_paid(invoice_first: DataFrame, linked: DataFrame) -> DataFrame:
    """Distinct invoices with their ``terms`` in days, ``paid_date`` (null if unpaid) and ``held_out``."""
    paid = linked.groupBy("invoice_id").agg(F.min("payment_date").alias("paid_date"))
    return invoice_first.select("invoice_id", "vendor", "invoice_date", F.datediff("due_date", "invoice_date").alias("terms")).join(paid, "invoice_id", "left").withColumn(
        "held_out", held_out(F.col("invoice_id")))


def forecast(invoices: DataFrame) -> DataFrame:
    """Add ``forecast_date`` and ``baseline_date`` to the rows of :func:`first_paid`.

    An invoice is expected after the median number of days that the same vendor took
    under the same terms; with too few such cases, all vendors under these terms,
    and else all invoices. The latter is the baseline.
    """
    known = invoices.where("paid_date is not null and not held_out").withColumn("days", F.datediff("paid_date", "invoice_date"))
    median = F.floor(F.percentile("days", 0.5)).cast("int")
    every = F.coalesce(known.agg(median).scalar(), F.lit(0))
    expected = []
    for columns, least in GROUPS:
        name = "days_by_" + "_".join(columns)
        habits = known.where("terms is not null").groupBy(*columns).agg(median.alias(name), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).drop("n")
        invoices = invoices.join(habits, list(columns), "left")
        expected.append(F.col(name))
    return invoices.withColumns({"forecast_date": F.date_add("invoice_date", F.coalesce(*expected, every)), "baseline_date": F.date_add("invoice_date", every)})


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean error in days over the held-out invoices that were paid, beside the baseline's."""
    error = lambda date: F.avg(F.abs(F.datediff(date, "paid_date")))
    return forecasts.where("held_out and paid_date is not null").agg(
        F.count(F.lit(1)).alias("invoices"), error("forecast_date").alias("error_days"), error("baseline_date").alias("baseline_error_days"))
