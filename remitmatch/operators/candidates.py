"""Suggestions for orphan payments: the unpaid invoice a payment most likely
meant, found by exact amount and currency and the most similar vendor name.

Invoices are first reduced to the earliest one for each currency, amount and
vendor, and payments to one for each currency, amount and payer, which loses no
name. All names that meet at an amount are compared, since a missing space or a
misspelling in every word leaves no word in common. Pairs whose letters alone rule
out the wanted similarity are left out before the rest are shuffled and scored, each
distinct pair of names once.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.similarity import name_similarity
from remitmatch.functions.text import WS


def _named(name: Column) -> Column:
    return F.regexp_replace(name, WS + "+", "") != ""


def _letter_counts(name: Column) -> Column:
    """How often each of a-z stands in a name, then the number of other characters."""
    lower = F.lower(name)
    letters = [F.length(lower) - F.length(F.replace(lower, F.lit(c), F.lit(""))) for c in ascii_lowercase]
    return F.array(*letters, F.length(F.regexp_replace(lower, "[a-z]", "")))


def _most_similar(a: Column, b: Column) -> Column:
    """The highest similarity that two names with these letter counts can have."""
    total = lambda counts: F.aggregate(counts, F.lit(0), lambda x, y: x + y)
    return F.lit(2.0) * total(F.zip_with(a, b, lambda x, y: F.least(x, y))) / (total(a) + total(b))


def orphan_candidates(orphans: DataFrame, unpaid: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """One row per orphan payment with its suggested invoice, vendor and their
    similarity; all three are null when no name is close.

    ``orphans``: seq, payment_id, payer_name, currency, amount.
    ``unpaid``: invoice_id, vendor, currency, amount, seq. Of equally similar
    vendors the earliest invoice wins.
    """
    sums = ["currency", "amount"]
    invoices = unpaid.where(F.col("amount").isNotNull() & F.col("currency").isNotNull() & _named(F.col("vendor"))).groupBy(*sums, "vendor").agg(
        F.min(F.struct(F.col("seq").alias("invoice_seq"), "invoice_id")).alias("invoice")).withColumn("vendor_letters", _letter_counts(F.col("vendor")))
    payers = orphans.where(F.col("amount").isNotNull() & F.col("currency").isNotNull() & _named(F.col("payer_name"))).select(*sums, "payer_name").distinct().withColumn(
        "payer_letters", _letter_counts(F.col("payer_name")))
    pairs = payers.join(invoices, sums).where(_most_similar(F.col("vendor_letters"), F.col("payer_letters")) >= min_similarity).drop(
        "vendor_letters", "payer_letters")
    names = pairs.select("vendor", "payer_name").distinct()
    scored = names.withColumn("similarity", name_similarity(F.col("vendor"), F.col("payer_name"))).where(F.col("similarity") >= min_similarity)
    best = pairs.join(scored, ["vendor", "payer_name"]).groupBy(*sums, "payer_name").agg(
        F.min(F.struct((-F.col("similarity")).alias("rank"), "invoice", "vendor")).alias("best"))
    return orphans.join(best, [*sums, "payer_name"], "left").select(
        F.col("seq").alias("payment_seq"), "payment_id", "payer_name", "currency", "amount",
        F.col("best.invoice.invoice_id").alias("invoice_id"), F.col("best.vendor").alias("vendor"),
        (-F.col("best.rank")).alias("similarity"))
