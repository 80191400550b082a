"""Properties of the records on real samples: every distinct payment row
and every invoice id is in exactly one record, partitioning does not change
the result, and rewrites change only explanations."""

import os
from collections import Counter

import pytest

from remitmatch.plans import jobs

from helpers import assert_same_rows, rows_of


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_each_payment_and_invoice_in_exactly_one_record(spark, data_root, sample):
    d = os.path.join(data_root, sample)
    r = jobs.reconciler(spark, d)
    records = r.records().collect()
    listed = Counter(p for rec in records for p in rec.matched_payment_ids)
    distinct_ids = Counter(x.payment_id for x in r.payments_distinct.select("payment_id").collect())
    assert listed == distinct_ids
    invoice_ids = Counter(rec.invoice_id for rec in records if rec.invoice_id is not None)
    assert set(invoice_ids.values()) == {1}
    assert set(invoice_ids) == {x.invoice_id for x in r.tables.invoices.select("invoice_id").distinct().collect()}


def test_partitioning_does_not_change_records(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(jobs.reconciliation_records(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(jobs.reconciliation_records(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_rewrites_change_only_explanations(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    r = jobs.reconciler(spark, d)
    cols = ["invoice_id", "matched_payment_ids", "status", "confidence", "remaining_balance", "suggested_action"]
    plain = r.records(with_rewrites=False)
    rewritten = r.records()
    assert_same_rows(rows_of(plain.select(*cols)), rows_of(rewritten.select(*cols)))
    def by_fields(df):
        out = {}
        for row in df.collect():
            key = tuple(tuple(v) if isinstance(v, list) else v for v in (row[c] for c in cols))
            out.setdefault(key, []).append(row.explanation)
        return {k: sorted(v) for k, v in out.items()}

    a, b = by_fields(plain), by_fields(rewritten)
    assert a.keys() == b.keys()
    assert any(a[k] != b[k] for k in a)
