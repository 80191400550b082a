"""Final status of a case: keyword rules over the evidence first, then the
data rules (lateness, currency, payer, amounts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, MATCHED, NEEDS_REVIEW, PARTIAL, UNMATCHED, ReconConfig
from remitmatch.functions.rules import rule_status
from remitmatch.functions.text import is_different, null_safe_true


def case_status(config: ReconConfig = DEFAULT_CONFIG, rules=None, guard_missing_side: bool = True) -> Column:
    """Status column over a case table (see the case columns).

    The first true line wins: an orphan payment or unpaid invoice is
    Unmatched; a keyword hit gives its status; paid late, a currency that is
    missing or differs, or the unknown-payer placeholder need review; paying
    less is a partial match; paying more or a missing amount needs review;
    otherwise the case is matched. ``guard_missing_side=False`` drops the
    first line, so unlinked cases fall through to the other rules.
    """
    by_text = rule_status(F.col("evidence"), rules if rules is not None else config.text_rules)
    inv_amt, paid_amt = F.col("invoice_amount"), F.col("paid_amount")
    by_data = (
        F.when(F.col("is_late"), F.lit(NEEDS_REVIEW))
        .when(is_different(F.col("invoice_currency"), F.col("paid_currency")), F.lit(NEEDS_REVIEW))
        .when(null_safe_true(F.col("payer_name") == F.lit(config.unknown_payer)), F.lit(NEEDS_REVIEW))
        .when(inv_amt.isNotNull() & paid_amt.isNotNull() & (paid_amt < inv_amt), F.lit(PARTIAL))
        .when(inv_amt.isNull() | paid_amt.isNull() | (paid_amt > inv_amt), F.lit(NEEDS_REVIEW))
        .when(F.col("payment_id").isNotNull(), F.lit(MATCHED))
        .otherwise(F.lit(UNMATCHED))
    )
    # Coalescing searches a text once; asking whether a rule hits and then for its status would search it twice.
    status = F.coalesce(by_text, by_data)
    if guard_missing_side:
        return F.when(F.col("invoice_id").isNull() | F.col("payment_id").isNull(), F.lit(UNMATCHED)).otherwise(status)
    return status
