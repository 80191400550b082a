"""The rebuilt sample reconciles to the documented statuses, confidences and
balances, and every record has the published shape."""

from decimal import Decimal

import pytest

from remitmatch.config import ACTIONS, STATUSES
from remitmatch.plans.reconcile import Reconciler

from sample import SAMPLE_CONFIG, sample_tables

EXPECTED = {
    "INV-1001": ("Matched", 0.99, Decimal("0.00")),
    "INV-1002": ("Matched", 0.96, Decimal("0.00")),
    "INV-1003": ("Partial Match", 0.90, Decimal("1300.00")),
    "INV-1004": ("Needs Review", 0.72, Decimal("0.00")),
    "INV-1005": ("Matched", 1.00, Decimal("0.00")),
    "INV-1006": ("Matched", 0.99, Decimal("0.00")),
    "INV-1007": ("Suspicious", 1.00, Decimal("0.00")),
    "INV-1008": ("Needs Review", 0.67, Decimal("0.00")),
}


@pytest.fixture(scope="module")
def records(spark):
    return {
        (r.invoice_id or r.matched_payment_ids[0]): r
        for r in Reconciler(sample_tables(spark), SAMPLE_CONFIG).records().collect()
    }


def test_statuses_confidences_balances(records):
    for inv, (status, conf, bal) in EXPECTED.items():
        r = records[inv]
        assert (r.status, r.confidence, r.remaining_balance) == (status, conf, bal), inv


def test_orphan_record(records):
    r = records["PAY-9010"]
    assert r.invoice_id is None and r.status == "Unmatched" and r.confidence == 0.2
    assert r.remaining_balance is None
    assert r.explanation == (
        "Payment PAY-9010 from 'Random Supplier' (300.00 USD) has no matching invoice "
        "(ref: 'No invoice reference')."
    )


def test_record_shape(records):
    assert len(records) == 9
    for r in records.values():
        assert r.status in STATUSES
        assert 0.0 <= r.confidence <= 1.0
        assert r.suggested_action == ACTIONS[r.status]
        assert set(r.asDict()) == {"invoice_id", "matched_payment_ids", "status", "confidence",
                                   "remaining_balance", "suggested_action", "explanation"}
    assert records["INV-1007"].matched_payment_ids == ["PAY-9007", "PAY-9008"]


def test_explanations_carry_the_evidence(records):
    assert "leaving 1300.00 open" in records["INV-1003"].explanation
    assert "discount" in records["INV-1005"].explanation
    assert records["INV-1008"].explanation.startswith("The note on this invoice asks for a check")
    assert "96% like the vendor's" in records["INV-1001"].explanation


def test_vendor_note_is_attached_by_first_word(spark):
    notes = {r.invoice_id: r for r in Reconciler(sample_tables(spark), SAMPLE_CONFIG).attached_notes.collect()}
    assert notes["INV-1008"].note_scope == "vendor"
    assert notes["INV-1001"].note_scope == "invoice"
    assert notes["INV-1002"].note_scope is None
