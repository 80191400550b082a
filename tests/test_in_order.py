"""Running totals and look-ahead over a hot group that spans several ranges. The rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from remitmatch.operators import accounts
from remitmatch.operators.in_order import in_ranges, next_value, running_total
from remitmatch.plans.reconcile import Reconciler

from sample import SAMPLE_CONFIG, invoice, payment, tables


def test_hot_group_spans_ranges(spark):
    rows = [(None if i % 3 == 0 else f"g{i % 50}", i, i if i % 400 == 399 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, at long, mark long").repartition(6)
    split = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = in_ranges(df, ["g"], ["at"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", split)
    assert ranged.where("g is null").select("part").distinct().count() > 1
    got = {r["at"]: r for r in next_value(running_total(ranged, ["g"], ["at"], "at", "total"), ["g"], ["at"], "mark", "next").collect()}
    assert len(got) == 3000
    for group in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == group]
        total = 0
        for k, (_, at, _) in enumerate(own):
            total += at
            assert got[at]["total"] == total
            assert got[at]["next"] == next((m for _, _, m in own[k:] if m is not None), None)


def test_looking_ahead_reads_a_large_group_once(spark):
    """A window up to the end of its group takes a time that grows with the square of the group."""
    ranged = in_ranges(spark.range(2000).selectExpr("'g' AS g", "id AS at", "if(id % 100 = 99, id, null) AS mark"), ["g"], ["at"])
    ahead = next_value(ranged, ["g"], ["at"], "mark", "next")
    assert ahead.where("next = at - at % 100 + 99").count() == 2000
    assert "currentrow$(), unboundedfollowing" not in ahead._jdf.queryExecution().toString().lower()


def test_last_balance_is_invoiced_minus_paid(spark):
    invoices = [invoice(f"INV-{1000 + i}", "Hot Vendor" if i % 3 == 0 else f"V{i}", i, seq=i) for i in range(300)]
    payments = [payment(f"PAY-{i}", "x", i % 7, f"INV-{1000 + i}", seq=i) for i in range(0, 300, 2)]
    r = Reconciler(tables(spark, invoices, payments), SAMPLE_CONFIG)
    hot = accounts.vendor_statement(r.invoice_first, r.linked_payments).where("vendor = 'Hot Vendor'").collect()
    assert len(hot) == 150
    last = max(hot, key=lambda x: (x["posting_date"], x["kind"], x["seq"]))
    assert last["balance"] == sum(Decimal(i) for i in range(0, 300, 3)) - sum(Decimal(i % 7) for i in range(0, 300, 6))


def test_on_account_fills_the_oldest_first(spark):
    orphans = spark.createDataFrame([(1, "P1", " ACME  Tools ", "USD", Decimal(70)), (2, "P2", "acme tools", "USD", Decimal(50)), (3, "P3", " ", "USD", Decimal(9)),
                                     (4, "P4", None, "USD", Decimal(5)), (5, "P5", "acme tools", None, Decimal(5)), (6, "P6", "acme tools", "USD", Decimal(-5))],
                                    "seq long, payment_id string, payer_name string, currency string, amount decimal(18,2)")
    owed = spark.createDataFrame([("B", "Acme Tools", "USD", dt.date(2025, 2, 1), 1, Decimal(40)), ("A", "Acme Tools", "USD", dt.date(2025, 1, 1), 2, Decimal(60)),
                                  ("C", "Acme Tools", "EUR", dt.date(2025, 1, 1), 3, Decimal(60)), ("D", "Acme Tools", "USD", dt.date(2024, 1, 1), 4, Decimal(0))],
                                 "invoice_id string, vendor string, currency string, invoice_date date, seq long, open_amount decimal(18,2)")
    got = {(r["seq"], r["invoice_id"]): (r["applied_amount"], r["open_after"]) for r in accounts.apply_on_account(orphans, owed).collect()}
    assert got == {(1, "A"): (60, 0), (1, "B"): (10, 30), (2, "B"): (30, 0), (2, None): (20, None), (3, None): (9, None), (4, None): (5, None), (5, None): (5, None)}
    assert accounts.apply_on_account(orphans.limit(0), owed).count() == 0
