"""Reports over linked payments, invoices and records.

Every report aggregates with partial (map-side) aggregation before its
shuffle, so a vendor, currency or payer that holds a large share of the rows
costs one partial row per task rather than a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitmatch.functions.money import MONEY
from remitmatch.functions.text import is_different, null_safe_true


def _sum_money(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _ordered_ids(seq: str = "seq", pid: str = "payment_id") -> F.Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(seq, pid))), lambda x: x[pid])


def payments_per_invoice(linked: DataFrame) -> DataFrame:
    """Per paid invoice: number of linked distinct payments and their ids by seq."""
    return linked.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("payment_count"), _ordered_ids().alias("payment_ids")
    )


def paid_to_date(invoice_first: DataFrame, linked: DataFrame) -> DataFrame:
    """Per distinct invoice: payments linked, same-currency paid total, other
    payments and the open amount. Unpaid invoices appear with zeros."""
    same = null_safe_true(F.col("paid_currency") == F.col("invoice_currency"))
    per_invoice = linked.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(F.when(same, F.col("paid_amount"))).alias("_paid"),
        F.count(F.when(~same | F.col("paid_amount").isNull(), F.lit(1))).alias("other_currency_count"),
    )
    inv = invoice_first.select("invoice_id", "currency", "amount")
    return inv.join(per_invoice, "invoice_id", "left").select(
        "invoice_id",
        "currency",
        "amount",
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
        F.coalesce("_paid", F.lit(0)).cast(MONEY).alias("paid_amount"),
        F.coalesce("other_currency_count", F.lit(0)).cast("long").alias("other_currency_count"),
        (F.col("amount") - F.coalesce("_paid", F.lit(0))).cast(MONEY).alias("open_amount"),
    )


def overpaid_invoices(paid: DataFrame) -> DataFrame:
    """Invoices whose same-currency payments exceed the invoiced amount."""
    return paid.where(F.col("amount").isNotNull() & (F.col("paid_amount") > F.col("amount"))).select(
        "invoice_id", "amount", "paid_amount", (F.col("paid_amount") - F.col("amount")).cast(MONEY).alias("excess")
    )


def late_payment(linked: DataFrame) -> DataFrame:
    """Linked payments with the strict late flag (false when a date is missing)."""
    return linked.select(
        "seq", "payment_id", "invoice_id",
        null_safe_true(F.col("payment_date") > F.col("due_date")).alias("is_late"),
    )


def late_rate_by_vendor(linked: DataFrame) -> DataFrame:
    """Per vendor: linked payments, late ones and their share."""
    late = null_safe_true(F.col("payment_date") > F.col("due_date"))
    return linked.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("linked_payments"),
        F.count(F.when(late, F.lit(1))).alias("late_payments"),
    ).withColumn("late_share", F.col("late_payments") / F.col("linked_payments"))


def currency_mismatch_links(linked: DataFrame) -> DataFrame:
    """Linked payments whose currency is missing or differs from the invoice's."""
    return linked.where(is_different(F.col("invoice_currency"), F.col("paid_currency"))).select(
        "seq", "payment_id", "invoice_id", "invoice_currency", "paid_currency"
    )


def unknown_payer_links(linked: DataFrame, unknown_payer: str) -> DataFrame:
    """Linked payments from the unknown-payer placeholder, with the vendor reached."""
    return linked.where(F.col("payer_name") == F.lit(unknown_payer)).select(
        "seq", "payment_id", "invoice_id", "link_by", "vendor"
    )


def raw_balance(linked: DataFrame) -> DataFrame:
    """Invoiced minus paid per linked payment; not zeroed for matches."""
    return linked.select(
        "seq", "payment_id", "invoice_id", (F.col("invoice_amount") - F.col("paid_amount")).cast(MONEY).alias("balance")
    )


AGE_BANDS = ((0, "not_due"), (30, "1_30"), (60, "31_60"), (90, "61_90"))


def invoice_aging(unpaid: DataFrame, as_of: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """Unpaid invoices by currency and age band of days past due at ``as_of``."""
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    band = None
    for upper, name in AGE_BANDS:
        band = F.when(days <= upper, name) if band is None else band.when(days <= upper, name)
    band = band.otherwise("over_90")
    return (
        unpaid.where(F.col("due_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("currency", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("amount").cast(MONEY).alias("total_amount"))
    )


def monthly_receipts(payments_distinct: DataFrame) -> DataFrame:
    """Cash received per value month and currency."""
    return (
        payments_distinct.where(F.col("payment_date").isNotNull())
        .groupBy(F.trunc("payment_date", "month").alias("month"), "currency")
        .agg(F.count(F.lit(1)).alias("payment_count"), _sum_money("amount").alias("total_amount"))
    )


def receipts_report(links: DataFrame, invoice_first: DataFrame) -> DataFrame:
    """Received amounts by currency, month and vendor, with subtotals that leave out either or both of the latter.

    Payments are added up by invoice before vendors are looked up, so orphans and
    heavily paid invoices are a row for each month.
    """
    by_invoice = links.where("payment_date is not null").groupBy("currency", F.trunc("payment_date", "month").alias("month"), "invoice_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    detail = by_invoice.join(invoice_first.select("invoice_id", "vendor"), "invoice_id", "left").groupBy("currency", "month", "vendor").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    c, m, v = (F.col(x) for x in ("currency", "month", "vendor"))
    level = F.when(F.grouping("month") + F.grouping("vendor") == 2, "total").when(F.grouping("vendor") == 1, "month").when(F.grouping("month") == 1, "vendor").otherwise("detail")
    return detail.groupingSets([[c, m, v], [c, m], [c, v], [c]], c, m, v).agg(
        level.alias("level"), F.sum("n").alias("payment_count"), _sum_money("total").alias("total_amount")).select("level", "currency", "month", "vendor", "payment_count", "total_amount")


def vendor_payment_summary(invoice_first: DataFrame, linked: DataFrame) -> DataFrame:
    """Per vendor and invoice currency: invoices, invoiced total, paid invoices,
    linked payments and their paid total (whatever their currency)."""
    per_invoice = linked.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("paid_amount").alias("_paid")
    )
    return (
        invoice_first.join(per_invoice, "invoice_id", "left")
        .groupBy("vendor", "currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            _sum_money("amount").alias("invoiced_total"),
            F.count("_n").alias("paid_invoice_count"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("payment_count"),
            _sum_money("_paid").alias("paid_total"),
        )
    )


def duplicate_payment_candidates(linked: DataFrame) -> DataFrame:
    """Invoices with two or more payments each equal to the invoiced amount and currency."""
    full = linked.where(
        F.col("paid_amount").isNotNull()
        & null_safe_true(F.col("paid_amount") == F.col("invoice_amount"))
        & null_safe_true(F.col("paid_currency") == F.col("invoice_currency"))
    )
    return (
        full.groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("full_payment_count"), _ordered_ids().alias("payment_ids"))
        .where(F.col("full_payment_count") >= 2)
    )


def top_payers(payments_distinct: DataFrame, k: int = 10, fan_out: int = 64) -> DataFrame:
    """The ``k`` payers with the largest received totals in each currency.

    Totals are aggregated per (currency, payer) first. Ranking then runs in two
    steps so that a currency with millions of payers never lands in one task:
    the top ``k`` within each of ``fan_out`` hash buckets, then the top ``k``
    of those candidates per currency.
    """
    totals = (
        payments_distinct.where(
            F.col("payer_name").isNotNull() & F.col("currency").isNotNull() & F.col("amount").isNotNull()
        )
        .groupBy("currency", "payer_name")
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("total_amount"))
    )
    order = [F.col("total_amount").desc(), F.col("payer_name").asc()]
    bucket = F.pmod(F.xxhash64("payer_name"), F.lit(fan_out))
    local = totals.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("currency", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("currency").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "currency", F.col("rank").cast("int").alias("rank"), "payer_name", "payment_count", "total_amount"
    )


def late_arrivals(payments_distinct: DataFrame, grace_days: int = 7) -> DataFrame:
    """Payments received at or after midnight starting day ``grace_days + 1``
    after their value date."""
    cutoff = F.date_add("payment_date", grace_days + 1).cast("timestamp_ntz")
    return payments_distinct.where(
        F.col("payment_date").isNotNull() & (F.col("received_at") >= cutoff)
    ).select(
        "seq", "payment_id", "payment_date", F.col("received_at").cast("timestamp").alias("received_at"),
        F.datediff(F.to_date("received_at"), F.col("payment_date")).cast("int").alias("days_late"),
    )


def payment_delay_quantiles(linked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of days from invoice to payment per invoice currency.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about ``1/accuracy``) and is exact while a group is small.
    """
    days = F.datediff("payment_date", "invoice_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (
        linked.where(F.col("payment_date").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy(F.col("invoice_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("currency", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_distinct_payers(linked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per vendor: linked payments and an HyperLogLog++ estimate of distinct payer spellings."""
    return (
        linked.where(F.col("payer_name").isNotNull())
        .groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("linked_payments"),
            F.approx_count_distinct("payer_name", rsd).alias("distinct_payers"),
        )
    )


def vendor_exposure(invoice_records: DataFrame) -> DataFrame:
    """Per vendor, currency and status: invoice records and open balance."""
    return (
        invoice_records.groupBy("vendor", "currency", "status")
        .agg(F.count(F.lit(1)).alias("invoice_count"), _sum_money("remaining_balance").alias("open_balance"))
    )


def reference_forms(payments: DataFrame, form_col: F.Column, po_col: F.Column) -> DataFrame:
    """Payments by the spelling their reference uses for an invoice id."""
    ref = F.col("reference")
    form = (
        F.when(ref.isNull() | (ref == ""), "none")
        .when(form_col.isNotNull(), form_col)
        .when(po_col.isNotNull(), "po_only")
        .otherwise("other")
    )
    return payments.groupBy(form.alias("form")).agg(F.count(F.lit(1)).alias("row_count"))
