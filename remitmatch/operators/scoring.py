"""Remaining balance and match confidence of a case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, MATCHED, ReconConfig
from remitmatch.functions.money import money, round_half_up_2


def remaining_balance(status: str = "status") -> Column:
    """Invoiced minus paid; 0 when Matched; null for unlinked cases or a
    missing amount. Currencies are ignored."""
    linked = F.col("invoice_id").isNotNull() & F.col("payment_id").isNotNull()
    gap = money(F.col("invoice_amount") - F.col("paid_amount"))
    return F.when(~linked, F.lit(None).cast("decimal(18,2)")).when(
        F.col(status) == MATCHED, F.lit(0).cast("decimal(18,2)")
    ).otherwise(gap)


def match_confidence(similarity: str = "similarity", config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Mean of the available signals, rounded half up to hundredths.

    Signals: name similarity when both names are present; currency (1 when
    both are present and equal, else 0), always counted; amount ratio
    smaller/larger when both amounts are present and the larger is not zero.
    Unlinked cases get the fixed low confidence.
    """
    linked = F.col("invoice_id").isNotNull() & F.col("payment_id").isNotNull()
    has_sim = F.col(similarity).isNotNull()
    cur = F.when(F.coalesce(F.col("invoice_currency") == F.col("paid_currency"), F.lit(False)), 1.0).otherwise(0.0)
    a, b = F.col("invoice_amount"), F.col("paid_amount")
    hi, lo = F.greatest(a, b), F.least(a, b)
    has_amt = a.isNotNull() & b.isNotNull() & (hi != 0)
    ratio = lo.cast("double") / hi.cast("double")
    total = F.when(has_sim, F.col(similarity) + cur).otherwise(cur)
    total = F.when(has_amt, total + ratio).otherwise(total)
    n = F.lit(1) + has_sim.cast("int") + has_amt.cast("int")
    return F.when(~linked, F.lit(config.unlinked_confidence)).otherwise(round_half_up_2(total / n))
