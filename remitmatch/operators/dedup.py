"""Removal of repeated input rows and first-row-per-key selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Keep one row of every set of rows equal in all columns but ``order_col``.

    The kept row is the earliest (lowest ``order_col``). Nulls compare equal,
    text compares exactly. Grouping on every data column is a single shuffle
    with map-side partial aggregation; no key can be hot because the payload
    columns themselves are the key. Rows already repartitioned by some of these
    columns are not shuffled again.
    """
    data_cols = [c for c in df.columns if c != order_col]
    return df.groupBy(*data_cols).agg(F.min(order_col).alias(order_col)).select(order_col, *data_cols)


def first_row_per_key(df: DataFrame, key: str, order_col: str = "seq") -> DataFrame:
    """The earliest row (lowest ``order_col``) of every ``key`` value, all columns kept."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])
