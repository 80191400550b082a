"""Vendor accounts: statements with running balances, and payments applied on account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.money import MONEY
from remitmatch.functions.text import plain_name
from remitmatch.operators.in_order import in_ranges, next_value, running_total
from remitmatch.session import materialize

STATEMENT_COLUMNS = ["kind", "seq", "vendor", "currency", "posting_date", "invoice_id", "payment_id", "amount", "balance"]


def vendor_statement(invoice_first: DataFrame, linked: DataFrame) -> DataFrame:
    """Invoices and linked payments of each vendor and currency by date, with the balance after each.

    Payments count against their invoice's vendor, in their own currency. One
    without a value date is posted on the day it arrived.
    """
    invoices = invoice_first.select(
        F.lit("invoice").alias("kind"), "seq", "vendor", "currency", F.col("invoice_date").alias("posting_date"), "invoice_id",
        F.lit(None).cast("string").alias("payment_id"), "amount")
    payments = linked.select(
        F.lit("payment").alias("kind"), "seq", "vendor", F.col("paid_currency").alias("currency"),
        F.coalesce("payment_date", F.to_date("received_at")).alias("posting_date"), "invoice_id", "payment_id", (-F.col("paid_amount")).cast(MONEY).alias("amount"))
    account, order = ["vendor", "currency"], ["posting_date", "kind", "seq"]
    postings = in_ranges(invoices.unionByName(payments).where("amount is not null"), account, order)
    balanced = running_total(postings, account, order, "amount", "balance")
    return balanced.withColumn("balance", F.col("balance").cast("decimal(28,2)")).select(*STATEMENT_COLUMNS)


def apply_on_account(orphans: DataFrame, open_invoices: DataFrame) -> DataFrame:
    """Pay the payer's oldest open invoices with payments that name none.

    Of each payer and currency, payments in their order and invoices by age are
    laid end to end as two lines of money. A payment pays into the invoices that
    it lies beside. Every such stretch ends where a payment or an invoice ends, so
    looking ahead from all ends finds each pair once. Money beyond the last invoice
    is returned without an invoice.
    """
    account = ["payer", "currency"]
    orphans, _ = materialize(orphans.where("amount > 0").select("seq", "payment_id", "payer_name", "currency", "amount"), orphans.sparkSession, "orphans")

    def line(rows: DataFrame, order: list[str], name: str) -> DataFrame:
        ranged = in_ranges(rows.where("payer <> '' and currency is not null"), account, order)
        ends = running_total(ranged, account, order, "amount", "end")
        return ends.select(*account, "end", F.struct("id", (F.col("end") - F.col("amount")).alias("start"), "end").alias(name))

    paying = orphans.select(plain_name(F.col("payer_name")).alias("payer"), "currency", "amount", "seq", F.col("seq").alias("id"))
    owed = open_invoices.where("open_amount > 0").select(
        plain_name(F.col("vendor")).alias("payer"), "currency", F.col("open_amount").alias("amount"), "invoice_date", "seq", F.col("invoice_id").alias("id"))
    ends = line(paying, ["seq"], "payment").unionByName(line(owed, ["invoice_date", "seq"], "invoice"), allowMissingColumns=True)
    order = ["end", "of_invoice"]
    ranged = in_ranges(ends.withColumn("of_invoice", F.col("invoice").isNotNull()), account, order)
    beside = next_value(next_value(ranged, account, order, "payment", "from"), account, order, "invoice", "to")
    stop = F.least("from.end", "to.end")
    pairs = beside.select(
        F.col("from.id").alias("seq"), F.col("to.id").alias("invoice_id"), (stop - F.greatest("from.start", "to.start")).cast(MONEY).alias("applied_amount"),
        (F.col("to.end") - stop).cast(MONEY).alias("open_after")).where("`seq` is not null and invoice_id is not null and applied_amount > 0")
    used = pairs.groupBy("seq").agg(F.sum("applied_amount").alias("used"))
    payments = orphans.select("seq", "payment_id", "amount")
    left = payments.join(used, "seq", "left").withColumn("applied_amount", (F.col("amount") - F.coalesce("used", F.lit(0))).cast(MONEY)).where("applied_amount > 0")
    columns = ["seq", "payment_id", "invoice_id", "applied_amount", "open_after"]
    return pairs.join(payments, "seq").select(*columns).unionByName(left.select("seq", "payment_id", "applied_amount"), allowMissingColumns=True)
