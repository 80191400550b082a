"""Keyword rules and the status-to-action map as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmatch.config import ACTIONS, TEXT_RULES, UNMATCHED

# Case-insensitive (with Unicode case folding) and '.' stops only at '\n'.
RULE_FLAGS = "(?iud)"


def classify_text(text: Column, rules: Iterable = TEXT_RULES) -> Column:
    """Status of the first rule whose pattern occurs in ``text``; Unmatched if none.

    A null text reads as empty. Negation is not understood: "unconfirmed"
    still hits "confirmed".
    """
    return F.coalesce(rule_status(text, rules), F.lit(UNMATCHED))


def rule_status(text: Column, rules: Iterable = TEXT_RULES) -> Column:
    """:func:`classify_text`, but null instead of Unmatched."""
    body = F.coalesce(text, F.lit(""))
    expr = F
    for status, pattern in rules:
        expr = expr.when(body.rlike(RULE_FLAGS + "(?:" + pattern + ")"), F.lit(None if status == UNMATCHED else status))
    return expr.otherwise(F.lit(None).cast("string"))


def action_for(status: Column, actions: dict = ACTIONS) -> Column:
    """Operator action for a status from the fixed map."""
    pairs = []
    for k, v in actions.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[status]


def matches(text: Column, pattern: str) -> Column:
    """Case-insensitive search of ``pattern`` in ``text``; false for null text."""
    return F.coalesce(text.rlike(RULE_FLAGS + "(?:" + pattern + ")"), F.lit(False))
