"""Jobs whose result SQL cannot state exactly, checked against brute force,
an exact recomputation, or held-out accuracy."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from remitmatch.plans import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_learned_confidence_beats_rule_confidence(spark, medium):
    report = jobs.calibration_report(spark, medium).first()
    assert report.holdout_cases > 50
    assert report.model_mse < report.baseline_mse
    scores = jobs.calibrate_confidence(spark, medium)
    assert scores.where((F.col("p_accept") < 0) | (F.col("p_accept") > 1)).count() == 0


def test_alias_clusters_match_union_find(spark, small):
    pairs = [(r.vendor, r.payer_name) for r in jobs.name_similarity(spark, small).where("similarity >= 0.8").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in {x for p in pairs for x in p}:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.name: (r.cluster_id, r.cluster_size) for r in jobs.payer_alias_clusters(spark, small).collect()}
    assert got == want


def test_delay_quantiles_within_rank_error(spark, medium):
    r = jobs.reconciler(spark, medium)
    linked = r.linked_payments.where(F.col("payment_date").isNotNull())
    values = defaultdict(list)
    for x in linked.select("invoice_currency", F.datediff("payment_date", "invoice_date").alias("d")).collect():
        values[x.invoice_currency].append(x.d)
    for row in jobs.payment_delay_quantiles(spark, medium).collect():
        v = sorted(values[row.currency])
        n = len(v)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            if n < 100:
                assert got == v[exact_rank - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(v) if x == got]
                assert any(abs(k - exact_rank) <= 0.01 * n for k in ranks)


def test_distinct_payers_estimate(spark, medium):
    r = jobs.reconciler(spark, medium)
    exact = {
        x.vendor: x.n
        for x in r.linked_payments.where(F.col("payer_name").isNotNull())
        .groupBy("vendor").agg(F.count_distinct("payer_name").alias("n")).collect()
    }
    for row in jobs.approx_distinct_payers(spark, medium).collect():
        n = exact[row.vendor]
        assert abs(row.distinct_payers - n) <= (1 if n < 20 else 0.05 * n)


def test_rewrite_batches_cover_every_case(spark, small):
    replies = jobs.rewrite_batches(spark, small)
    requests = jobs.rewrite_requests(spark, small)
    assert replies.where("batch_status = 'ok'").count() == requests.count()
    assert replies.groupBy("batch_id").count().where("count > 40").count() == 0
