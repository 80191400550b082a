"""A hot invoice (a third of all payments) and a hot null key (payments that
name nothing) reconcile correctly. The rows are made up for the test."""

from remitmatch.plans.reconcile import Reconciler

from sample import SAMPLE_CONFIG, invoice, payment, tables


def test_hot_invoice_and_null_references(spark):
    invoices = [invoice(f"INV-{1000 + i}", f"Vendor {i}", 100, seq=i) for i in range(30)]
    payments = [payment(f"PAY-{i:04d}", "Vendor 0", 1, "INV-1000", seq=i) for i in range(300)]
    payments += [payment(f"PAY-{300 + i:04d}", f"Vendor {i % 29 + 1}", 100, f"INV-{1001 + i % 29}", seq=300 + i)
                 for i in range(300)]
    payments += [payment(f"PAY-{600 + i:04d}", "Someone", 5, None, seq=600 + i) for i in range(300)]
    r = Reconciler(tables(spark, invoices, payments), SAMPLE_CONFIG)
    recs = {x.invoice_id or x.matched_payment_ids[0]: x for x in r.records().collect()}
    hot = recs["INV-1000"]
    assert len(hot.matched_payment_ids) == 300
    assert hot.matched_payment_ids == [f"PAY-{i:04d}" for i in range(300)]
    assert hot.status == "Partial Match"
    orphans = [x for x in recs.values() if x.invoice_id is None]
    assert len(orphans) == 300
    assert len(recs) == 330
    assert all(recs[f"INV-{1001 + k}"].status == "Matched" for k in range(29))
