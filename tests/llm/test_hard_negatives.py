"""Hard negatives against a plain search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitmatch.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_search(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
              if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, c in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, d) for j, w, d in usable if len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == c and s[1] != i][:positives]:
            fits = [(n, k) for n, k, d in scored if d != c and low * -p <= 100 * -n <= high * -p]
            out += [(i, j, r, k, -p, -n) for r, (n, k) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_equals_plain_search(spark, at_once):
    rng = np.random.default_rng(1)
    # Few distinct values make many ties; some vectors are zero, so windows of score zero open too.
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 3) / 4], int(rng.integers(0, 3))) for i in range(400)]
    rows += [(i, [0.0, 0.0, 0.0], i % 3) for i in range(400, 440)] + [(-10, [1.0, 1.0, 1.0], 0), (600, [1.0, 2.0], 0), (601, [1.0, 2.0], 0), (602, [1.0, 1.0], 1)]
    rows += [(700, None, 1), (710, [1.0, None, 1.0], 1), (720, [math.nan, 1.0, 1.0], 1), (730, [math.inf, 1.0, 1.0], 1), (740, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("x"), "score": F.lit(1)}).repartition(5)
    got = rows_of(hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, anchors_at_once=at_once))
    expected = plain_search(rows, lambda i: i % 10 == 0)
    assert got == expected and len(expected) > 500


def test_huge_components_keep_exact_scores(spark):
    rows = [(0, [3e6 + 1, 1.0], 0), (1, [3e6, 5.0], 0), (2, [2e6 + 0.5, 1.0], 1), (3, [2e6, 99.0], 1), (4, [1e300, 1.0], 1)]
    got = rows_of(hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0))
    assert got == plain_search(rows, lambda i: i == 0) and len(got) == 2


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (2, [0.5], 1), (2, [0.5], 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(hn.mine_hard_negatives(df, F.col("vec_id") == 0)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert hn.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hn.mine_hard_negatives(df, F.lit(False)).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_keys_sort_as_stated():
    keys = [(a, s, n, i) for a in (-1, 0, 2 ** 62) for s in (-5, 0, 5) for n in (False, True) for i in (-3, 0, 9)]
    assert sorted(keys, key=lambda k: (k[0], -k[1], k[2], k[3])) == [hn.unpack(k) for k in sorted(hn.pack(*k) for k in keys)]
