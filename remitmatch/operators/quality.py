"""Input validation and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVOICE_ID_RULE = r"^INV-[0-9]{8}\z"
PAYMENT_ID_RULE = r"^PAY-[0-9]{10}\z"
CURRENCY_RULE = r"^[A-Z]{3}\z"


def _first_failure(checks: list[tuple[str, F.Column]]) -> F.Column:
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _bad_currency(c: F.Column) -> F.Column:
    return c.isNull() | ~c.rlike(CURRENCY_RULE)


def invoice_check(invoices: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, null for a valid row."""
    return invoices.withColumn(
        "reason",
        _first_failure(
            [
                ("bad_id", F.col("invoice_id").isNull() | ~F.col("invoice_id").rlike(INVOICE_ID_RULE)),
                ("no_amount", F.col("amount").isNull()),
                ("bad_currency", _bad_currency(F.col("currency"))),
                ("bad_due_date", F.col("due_date").isNull() | (F.col("due_date") < F.col("invoice_date"))),
            ]
        ),
    )


def payment_check(payments: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, null for a valid row."""
    return payments.withColumn(
        "reason",
        _first_failure(
            [
                ("bad_id", F.col("payment_id").isNull() | ~F.col("payment_id").rlike(PAYMENT_ID_RULE)),
                ("no_date", F.col("payment_date").isNull()),
                ("no_amount", F.col("amount").isNull()),
                ("bad_currency", _bad_currency(F.col("currency"))),
            ]
        ),
    )


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without ``reason``, failing rows with ``reason``)."""
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def conflicting_invoice_rows(invoices_distinct: DataFrame) -> DataFrame:
    """Invoice ids carried by two or more differing rows, the kept (lowest) seq
    and whether their amounts differ (null counts as a value)."""
    n, n_amt = F.count(F.lit(1)), F.count("amount")
    return (
        invoices_distinct.groupBy("invoice_id")
        .agg(
            n.alias("variant_count"),
            F.min("seq").alias("kept_seq"),
            ((F.min("amount") != F.max("amount")) | ((n_amt > 0) & (n_amt < n))).alias("_d"),
        )
        .where(F.col("variant_count") >= 2)
        .select("invoice_id", "variant_count", "kept_seq", F.coalesce("_d", F.lit(False)).alias("amounts_differ"))
    )


def shared_po_numbers(invoices_distinct: DataFrame) -> DataFrame:
    """PO numbers held by two or more invoice ids and the invoice a PO-only
    payment reaches (highest seq)."""
    return (
        invoices_distinct.where(F.col("po_number").isNotNull())
        .groupBy("po_number")
        .agg(
            F.count_distinct("invoice_id").alias("invoice_count"),
            F.max_by("invoice_id", "seq").alias("winning_invoice_id"),
        )
        .where(F.col("invoice_count") >= 2)
    )


def column_profile(tables: dict[str, DataFrame], skip: tuple = ("seq",)) -> DataFrame:
    """Row count, type and non-null count of every column of every table.

    One aggregation pass per table; the counts are unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        cols = [f for f in df.schema.fields if f.name not in skip]
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(cols)]
        stats = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_nn{i}").alias("non_null_count"),
                )
                for i, f in enumerate(cols)
            ]
        )
        parts.append(
            stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries)).select(
                "table_name", "column_name", "data_type", "row_count", "non_null_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
