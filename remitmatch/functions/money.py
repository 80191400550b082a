"""Money and score arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    return c.cast(MONEY)


def round_half_up_2(x: Column) -> Column:
    """``floor(100 * x + 0.5) / 100`` as a double."""
    return (F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)).cast("double")


def mean_of_hundredths(total_hundredths: Column, n: Column) -> Column:
    """Mean of values that are whole hundredths, rounded half up to hundredths.

    ``total_hundredths`` is the exact integer sum of ``round(100 * value)``;
    working in integers keeps ties such as 0.835 exact.
    """
    num = F.lit(2) * total_hundredths + n
    return (F.floor(num.cast("double") / (F.lit(2) * n).cast("double")) / F.lit(100.0)).cast("double")


def money_text(c: Column) -> Column:
    """Decimal money as text with two places; null prints as nothing."""
    return F.coalesce(money(c).cast("string"), F.lit(""))
