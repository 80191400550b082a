"""Output records: one per invoice and one per orphan payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, UNMATCHED, ReconConfig
from remitmatch.functions.money import mean_of_hundredths
from remitmatch.functions.rules import action_for
from remitmatch.operators.explain import NO_PAYMENT, orphan_explanation

RECORD_COLUMNS = [
    "invoice_id",
    "matched_payment_ids",
    "status",
    "confidence",
    "remaining_balance",
    "suggested_action",
    "explanation",
]

def _orphan_seq() -> Column:
    """Position of a payment without an invoice, which is a group of its own; null for the others."""
    return F.when(F.col("invoice_id").isNull(), F.col("payment_seq"))


def is_linked() -> Column:
    """Whether a payment case has an invoice. Unlike a test of the id alone, Spark does not move
    this to the scan of the invoices, which it would then shuffle apart from the other steps."""
    return _orphan_seq().isNull()


def payment_records(cases: DataFrame, config: ReconConfig = DEFAULT_CONFIG, **more: Column) -> DataFrame:
    """Roll classified payment cases up to records in one aggregation.

    Cases of one invoice form one group; every orphan payment is a group of
    its own. Payment ids are listed by ascending payment seq; status, balance
    and explanation come from the first case (never the most severe);
    confidence is the mean of the case confidences rounded half up. The case of
    an invoice without a payment gives a record without payment ids. The
    aggregation is partial-then-final, so a heavily paid invoice is combined
    map-side before its shuffle. Adds ``first_key`` (the first case's rewrite
    key) and ``payment_seq`` (the first case's payment seq). Cases without
    explanations give records without them. ``more`` are further aggregates over a record's cases.
    """
    texts = [c for c in cases.columns if c == "explanation"]
    # The id list tells the first case and the number of cases, so no value is shuffled twice.
    ids = F.array_sort(F.collect_list(F.when(F.col("payment_seq").isNotNull(), F.struct("payment_seq", "payment_id"))))
    grouped = cases.groupBy("invoice_id", _orphan_seq().alias("_orphan")).agg(
        ids.alias("_ids"),
        F.min_by(F.struct("status", "remaining_balance", *texts), F.struct("payment_seq")).alias("_first"),
        F.sum(F.round(F.col("confidence") * 100).cast("long")).alias("_c100"),
        *[value.alias(name) for name, value in more.items()],
    )
    return grouped.select(
        "invoice_id",
        F.transform("_ids", lambda x: x["payment_id"]).alias("matched_payment_ids"),
        F.col("_first.status").alias("status"),
        mean_of_hundredths(F.col("_c100"), F.greatest(F.size("_ids"), F.lit(1))).alias("confidence"),
        F.col("_first.remaining_balance").alias("remaining_balance"),
        action_for(F.col("_first.status"), config.actions).alias("suggested_action"),
        *[F.col("_first")[c].alias(c) for c in texts],
        F.when(F.size("_ids") > 0, F.get("_ids", F.lit(0))["payment_id"]).otherwise(F.col("invoice_id")).alias("first_key"),
        F.get("_ids", F.lit(0))["payment_seq"].alias("payment_seq"),
        *more,
    )


def unpaid_records(invoices: DataFrame, paid_ids: DataFrame, seq_type, config: ReconConfig = DEFAULT_CONFIG
                   ) -> DataFrame:
    """One record per invoice whose id is not among ``paid_ids`` (distinct
    linked invoice ids). ``seq_type`` is the type of the payment position."""
    return records_without_payment(invoices.join(paid_ids, "invoice_id", "left_anti"), seq_type, config)


def records_without_payment(invoices: DataFrame, seq_type, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per given invoice, as unpaid."""
    return invoices.select(
        "invoice_id",
        F.array().cast("array<string>").alias("matched_payment_ids"),
        F.lit(UNMATCHED).alias("status"),
        F.lit(config.unlinked_confidence).cast("double").alias("confidence"),
        F.lit(None).cast("decimal(18,2)").alias("remaining_balance"),
        action_for(F.lit(UNMATCHED), config.actions).alias("suggested_action"),
        F.lit(NO_PAYMENT).alias("explanation"),
        F.col("invoice_id").alias("first_key"),
        F.lit(None).cast(seq_type).alias("payment_seq"),
    )


def apply_rewrites(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Prefer an accepted rewritten explanation for the record's first case key.

    ``accepted`` has one row per ``key``; keys no case has never match.
    """
    rw = accepted.select(F.col("key").alias("first_key"), F.col("explanation").alias("_rw"))
    return records.join(rw, "first_key", "left").withColumn(
        "explanation", F.coalesce(F.col("_rw"), F.col("explanation"))
    ).drop("_rw")


def payment_outcomes(cases: DataFrame, *invoice_columns: str) -> DataFrame:
    """Status, balance and number of payments of each record, without building
    its id list, confidence or explanation. Same groups as :func:`payment_records`.
    ``invoice_columns`` of the cases are kept."""
    first = F.min_by(F.struct("status", "remaining_balance", *invoice_columns), F.col("payment_seq"))
    return cases.groupBy("invoice_id", _orphan_seq().alias("_orphan")).agg(first.alias("_f"), F.count(F.lit(1)).alias("payment_count")).select(
        "invoice_id", "_f.*", "payment_count")


def unpaid_outcomes(invoices: DataFrame, paid_ids: DataFrame) -> DataFrame:
    """:func:`payment_outcomes` of the invoices whose id is not among ``paid_ids``."""
    return invoices.join(paid_ids, "invoice_id", "left_anti").select(
        "invoice_id", F.lit(UNMATCHED).alias("status"), F.lit(None).cast("decimal(18,2)").alias("remaining_balance"),
        *[c for c in invoices.columns if c != "invoice_id"], F.lit(0).cast("long").alias("payment_count"))


def orphan_records(orphans: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per payment that reaches no invoice."""
    cases = orphans.withColumnsRenamed({"seq": "payment_seq", "currency": "paid_currency", "amount": "paid_amount"})
    return cases.select(
        "payment_seq",
        F.lit(None).cast("string").alias("invoice_id"),
        F.array("payment_id").alias("matched_payment_ids"),
        F.lit(UNMATCHED).alias("status"),
        F.lit(config.unlinked_confidence).cast("double").alias("confidence"),
        F.lit(None).cast("decimal(18,2)").alias("remaining_balance"),
        action_for(F.lit(UNMATCHED), config.actions).alias("suggested_action"),
        orphan_explanation().alias("explanation"),
    )


def review_summary(records: DataFrame, total: F.Column) -> DataFrame:
    """Operator view: the record fields without the explanation, plus the
    ``total`` record count on every row."""
    return records.select(*RECORD_COLUMNS[:-1], total.alias("record_count"))


def status_counts(outcomes: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per status: its action, records, listed payments and summed balance."""
    return outcomes.groupBy("status").agg(
        action_for(F.col("status"), config.actions).alias("suggested_action"),
        F.count(F.lit(1)).alias("record_count"),
        F.sum("payment_count").cast("long").alias("payment_count"),
        F.coalesce(F.sum("remaining_balance"), F.lit(0)).cast("decimal(18,2)").alias("balance_total"),
    )
