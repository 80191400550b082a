"""Which invoices a payment for several of them settles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitmatch.session import materialize

ACCOUNT = ["vendor", "currency"]


def payment_splits(payments: DataFrame, invoices: DataFrame, days: int = 7) -> DataFrame:
    """Every set of two to four invoices that adds up to a payment.

    ``payments`` name a ``vendor``, ``currency``, ``payment_date`` and ``amount``. Only
    their vendor's invoices in that currency count, due at most ``days`` days before or
    after. The search meets in the middle: the two smallest invoices of a set leave a
    rest, which equals one invoice or the sum of two that are no smaller. So no triples or
    quadruples are tried, and each set is found once. Halves are made where the payment's
    invoices lie, and only those whose counterpart exists are shuffled.
    Equal payments count once.
    """
    period = lambda date: F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / days)
    paid, _ = materialize(payments.select(*ACCOUNT, "payment_date", "amount").distinct().withColumn("payment", F.monotonically_increasing_id()), payments.sparkSession, "bulk-payments")
    near = paid.withColumn("period", F.explode(F.sequence(period("payment_date") - 1, period("payment_date") + 1)))
    owed = invoices.where("invoice_id is not null and amount > 0 and due_date is not null").select(*ACCOUNT, "due_date", "invoice_id", F.col("amount").alias("owed"), period("due_date").alias("period"))
    fits = (F.abs(F.datediff("due_date", "payment_date")) <= days) & (F.col("owed") < F.col("amount"))
    single, _ = materialize(near.join(owed, [*ACCOUNT, "period"]).where(fits).select("payment", "amount", "invoice_id", "owed"), payments.sparkSession, "invoices-near-payments")
    # Sorted by amount, then id, so that each set has one order. An invoice beside itself is a half of one invoice.
    place = lambda owed, invoice: F.struct(F.col(owed), F.col(invoice))
    last = single.select("payment", F.col("invoice_id").alias("last_id"), F.col("owed").alias("last_owed"))
    alone = F.col("invoice_id") == F.col("last_id")
    halves = single.join(last, "payment").where(place("owed", "invoice_id") <= place("last_owed", "last_id")).withColumn(
        "total", F.when(alone, F.col("owed")).otherwise(F.col("owed") + F.col("last_owed")).cast("decimal(18,2)")
    ).where("total <= amount").withColumn("rest", (F.col("amount") - F.col("total")).cast("decimal(18,2)"))
    part = lambda name, upper_total: F.struct(F.lit(name).alias("part"), upper_total.alias("upper_total"))
    parts = F.array_compact(F.array(
        F.when(~alone & (F.col("rest") == 0), part("whole", F.col("rest"))),
        F.when(~alone & (F.col("rest") >= F.col("last_owed")), part("lower", F.col("rest"))),
        F.when((F.col("rest") > 0) & (F.col("rest") <= F.col("owed") * 2), part("upper", F.col("total")))))
    meeting = Window.partitionBy("payment", "upper_total")
    met = halves.select("payment", "owed", "invoice_id", "last_owed", "last_id", F.inline(parts)).withColumns(
        {"first_part": F.min("part").over(meeting), "last_part": F.max("part").over(meeting)}).where("part = 'whole' or first_part != last_part")
    met, _ = materialize(met.drop("first_part", "last_part"), payments.sparkSession, "invoice-halves")
    whole = met.where("part = 'whole'").select("payment", F.array("invoice_id", "last_id").alias("invoice_ids"))
    lower = met.where("part = 'lower'").select("payment", "upper_total", F.col("invoice_id").alias("a"), F.col("last_id").alias("b"), F.col("last_owed").alias("b_owed"))
    joined = met.where("part = 'upper'").join(lower, ["payment", "upper_total"]).where(place("b_owed", "b") < place("owed", "invoice_id")).select(
        "payment", F.array_distinct(F.array("a", "b", "invoice_id", "last_id")).alias("invoice_ids"))
    found = whole.unionByName(joined).withColumn("invoice_ids", F.array_sort("invoice_ids"))
    return paid.join(found, "payment").select(*ACCOUNT, "payment_date", "amount", "invoice_ids")
