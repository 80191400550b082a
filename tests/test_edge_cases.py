"""Edge cases of linking, notes and the rules, on rows built in the test."""

import datetime as dt
from decimal import Decimal

from remitmatch.plans.reconcile import Reconciler

from sample import SAMPLE_CONFIG, invoice, payment, tables


def _records(spark, invoices, payments, notes=()):
    r = Reconciler(tables(spark, invoices, payments, notes), SAMPLE_CONFIG)
    return {(x.invoice_id or x.matched_payment_ids[0]): x for x in r.records().collect()}


def _cases(spark, invoices, payments, notes=()):
    r = Reconciler(tables(spark, invoices, payments, notes), SAMPLE_CONFIG)
    return r.classified.collect()


def test_unpaid_invoice_with_confirming_note_is_unmatched(spark):
    recs = _records(spark, [invoice("INV-2001", "Acme", 100, seq=1)], [],
                    [("ops", "INV-2001 confirmed", 1)])
    r = recs["INV-2001"]
    assert (r.status, r.matched_payment_ids, r.confidence, r.remaining_balance) == ("Unmatched", [], 0.2, None)
    assert r.explanation == "No payment could be matched to this invoice."


def test_paid_on_due_date_is_not_late(spark):
    due = dt.date(2025, 1, 31)
    recs = _records(
        spark,
        [invoice("INV-2001", "Acme", 100, due=due, seq=1), invoice("INV-2002", "Acme", 100, due=due, seq=2)],
        [payment("PAY-1", "Acme", 100, "INV-2001", date=due, seq=1),
         payment("PAY-2", "Acme", 100, "INV-2002", date=due + dt.timedelta(days=1), seq=2)],
    )
    assert recs["INV-2001"].status == "Matched"
    assert recs["INV-2002"].status == "Needs Review"
    assert recs["INV-2002"].explanation.startswith("The money arrived after the due date")


def test_overpayment_keeps_negative_balance(spark):
    r = _records(spark, [invoice("INV-2001", "Acme", 100, seq=1)], [payment("PAY-1", "Acme", 110, "INV-2001", seq=1)])
    assert (r["INV-2001"].status, r["INV-2001"].remaining_balance) == ("Needs Review", Decimal("-10.00"))
    assert r["INV-2001"].explanation.startswith("The payment of 110.00 USD exceeds the invoiced 100.00.")


def test_unknown_id_falls_back_to_po_and_last_invoice_wins(spark):
    recs = _records(
        spark,
        [invoice("INV-2001", "Acme", 100, po="PO-7001", seq=1), invoice("INV-2002", "Acme", 100, po="PO-7001", seq=2)],
        [payment("PAY-1", "Acme", 100, "INV-9999 PO-7001", seq=1)],
    )
    assert recs["INV-2002"].matched_payment_ids == ["PAY-1"]
    assert recs["INV-2001"].matched_payment_ids == []


def test_note_order_rules(spark):
    r = Reconciler(tables(
        spark,
        [invoice("INV-2001", "Acme Corp", 100, seq=1), invoice("INV-2002", "Acme Corp", 100, seq=2)],
        [],
        [("a", "INV-2001 first", 1), ("b", "INV-2001 second", 2),
         ("c", "acme policy one", 3), ("d", "ACME policy two", 4)],
    ), SAMPLE_CONFIG)
    notes = {x.invoice_id: x for x in r.attached_notes.collect()}
    assert notes["INV-2001"].note_text == "INV-2001 second"
    assert notes["INV-2002"].note_text == "acme policy one"


def test_two_halves_stay_partial_with_first_balance(spark):
    recs = _records(spark, [invoice("INV-2001", "Acme", 100, seq=1)],
                    [payment("PAY-1", "Acme", 50, "INV-2001", seq=1), payment("PAY-2", "Acme", 50, "INV-2001", seq=2)])
    r = recs["INV-2001"]
    assert (r.status, r.remaining_balance, r.matched_payment_ids) == ("Partial Match", Decimal("50.00"), ["PAY-1", "PAY-2"])


def test_two_full_payments_without_keyword_are_matched(spark):
    recs = _records(spark, [invoice("INV-2001", "Acme", 100, seq=1)],
                    [payment("PAY-1", "Acme", 100, "INV-2001", seq=1), payment("PAY-2", "Acme", 100, "INV-2001", seq=2)])
    assert recs["INV-2001"].status == "Matched"


def test_repeated_payment_row_counts_once(spark):
    row = payment("PAY-1", "Acme", 100, "INV-2001", seq=1)
    copy = row[:-1] + (7,)
    cases = _cases(spark, [invoice("INV-2001", "Acme", 100, seq=1)], [row, copy])
    assert [c.payment_seq for c in cases] == [1]


def test_missing_currencies_and_zero_amounts(spark):
    cases = {c.invoice_id: c for c in _cases(
        spark,
        [invoice("INV-2001", "Acme", 100, currency=None, seq=1), invoice("INV-2002", "Acme", 0, seq=2)],
        [payment("PAY-1", "Acme", 100, "INV-2001", currency=None, seq=1),
         payment("PAY-2", "Acme", 0, "INV-2002", seq=2)],
    )}
    assert cases["INV-2001"].status == "Needs Review"
    assert cases["INV-2001"].confidence == round((1 + 0 + 1) / 3, 2)
    assert cases["INV-2002"].status == "Matched"
    assert cases["INV-2002"].confidence == 1.0


def test_nulls_and_empty_inputs_do_not_fail(spark):
    cases = _cases(spark, [invoice("INV-2001", None, 100, seq=1)], [payment("PAY-1", None, 100, None, seq=1)])
    assert {c.status for c in cases} == {"Unmatched"}
    assert _records(spark, [], []) == {}


def test_word_boundaries_between_reference_and_note_can_vanish(spark):
    cases = _cases(spark, [invoice("INV-2001", "Acme", 100, seq=1)],
                   [payment("PAY-1", "Acme", 100, "INV-2001 dupli", seq=1)], [("x", "cate INV-2001", 1)])
    assert cases[0].evidence == "INV-2001 duplicate INV-2001"
    assert cases[0].status == "Suspicious"
