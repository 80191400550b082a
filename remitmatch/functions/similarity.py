"""Vendor-to-payer name similarity.

The score is the Ratcliff/Obershelp ratio ``2M / (len(a) + len(b))`` over the
lower-cased names, with the vendor as first string and no junk heuristic. The
standard library implements exactly this matching-block search, so the UDF is
a thin Arrow-batched wrapper around it. Pairs repeat heavily (a popular vendor
is paid under a handful of spellings), so a task remembers the scores of recent
pairs. Joining scores of distinct pairs back instead would shuffle all rows on
the names, where a large vendor is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitmatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Distinct name pairs whose scores a task remembers.
PAIRS_KEPT = 100_000


def ratio(vendor: str, payer: str) -> float:
    """Similarity of two names, vendor first."""
    a, b = vendor.lower(), payer.lower()
    if a == b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def _similarity_udf(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    score = lru_cache(PAIRS_KEPT)(ratio)
    for vendors, payers in batches:
        pairs = zip(vendors.tolist(), payers.tolist())
        yield pd.Series([None if v is None or p is None else score(v, p) for v, p in pairs], dtype="float64")


def name_similarity(vendor: Column, payer: Column) -> Column:
    """Similarity in [0, 1]; null when either name is null.

    Spark evaluates the Python part for every row, whatever the branch, so
    identical names are passed to it as nulls, which cost nothing.
    """
    differ = vendor != payer
    return (
        F.when(vendor.isNull() | payer.isNull(), F.lit(None).cast("double"))
        .when(vendor == payer, F.lit(1.0))
        .otherwise(_similarity_udf(F.when(differ, vendor), F.when(differ, payer)))
    )
