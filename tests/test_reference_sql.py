"""Every job that has reference SQL returns exactly the rows DuckDB computes
from the same tables, on the small sample and on the sample with odd rows
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from remitmatch.plans import jobs
from remitmatch.plans import reference_sql as ref

from helpers import assert_same_rows, duckdb_rows, rows_of

CASES = {
    "dedup_invoices": ref.DEDUP_INVOICES_SQL,
    "dedup_payments": ref.DEDUP_PAYMENTS_SQL,
    "extract_invoice_id": ref.EXTRACT_INVOICE_ID_SQL,
    "extract_po_number": ref.EXTRACT_PO_NUMBER_SQL,
    "route_notes": ref.ROUTE_NOTES_SQL,
    "match_by_invoice_id": ref.MATCH_BY_INVOICE_ID_SQL,
    "match_by_po_fallback": ref.MATCH_BY_PO_FALLBACK_SQL,
    "orphan_payments": ref.ORPHAN_PAYMENTS_SQL,
    "unpaid_invoices": ref.UNPAID_INVOICES_SQL,
    "payments_per_invoice": ref.PAYMENTS_PER_INVOICE_SQL,
    "late_payment": ref.LATE_PAYMENT_SQL,
    "raw_balance": ref.RAW_BALANCE_SQL,
    "currency_mismatch_links": ref.CURRENCY_MISMATCH_LINKS_SQL,
    "unknown_payer_links": ref.UNKNOWN_PAYER_LINKS_SQL,
    "late_rate_by_vendor": ref.LATE_RATE_BY_VENDOR_SQL,
    "paid_to_date": ref.PAID_TO_DATE_SQL,
    "overpaid_invoices": ref.OVERPAID_INVOICES_SQL,
    "duplicate_payment_candidates": ref.DUPLICATE_PAYMENT_CANDIDATES_SQL,
    "vendor_payment_summary": ref.VENDOR_PAYMENT_SUMMARY_SQL,
    "unknown_invoice_references": ref.UNKNOWN_INVOICE_REFERENCES_SQL,
    "shared_po_numbers": ref.SHARED_PO_NUMBERS_SQL,
    "conflicting_invoice_rows": ref.CONFLICTING_INVOICE_ROWS_SQL,
    "monthly_receipts": ref.MONTHLY_RECEIPTS_SQL,
    "late_arrivals": ref.LATE_ARRIVALS_SQL,
    "top_payers": ref.TOP_PAYERS_SQL,
    "invoice_aging": ref.INVOICE_AGING_SQL,
    "reference_forms": ref.REFERENCE_FORMS_SQL,
    "classify_text": ref.CLASSIFY_TEXT_SQL,
    "suggested_action": ref.SUGGESTED_ACTION_SQL,
    "notes_by_invoice": ref.NOTES_BY_INVOICE_SQL,
    "notes_by_po": ref.NOTES_BY_PO_SQL,
    "notes_by_vendor": ref.NOTES_BY_VENDOR_SQL,
    "attach_notes": ref.ATTACH_NOTES_SQL,
    "dropped_notes": ref.DROPPED_NOTES_SQL,
    "evidence_text": ref.EVIDENCE_TEXT_SQL,
    "build_cases": ref.BUILD_CASES_SQL,
    "classify_cases": ref.CLASSIFY_CASES_SQL,
    "remaining_balance": ref.REMAINING_BALANCE_SQL,
    "status_counts": ref.STATUS_COUNTS_SQL,
    "vendor_exposure": ref.VENDOR_EXPOSURE_SQL,
    "rewrite_reply_check": ref.REWRITE_REPLY_CHECK_SQL,
    "reference_profile": ref.REFERENCE_PROFILE_SQL,
    "extract_ids_lenient": ref.EXTRACT_IDS_LENIENT_SQL,
    "append_orphans": ref.APPEND_ORPHANS_SQL,
    "invoice_centric_match": ref.INVOICE_CENTRIC_MATCH_SQL,
    "notes_fanout_join": ref.NOTES_FANOUT_JOIN_SQL,
    "orphan_records": ref.ORPHAN_RECORDS_SQL,
    "column_profile": ref.COLUMN_PROFILE_SQL,
    "vendor_statement": ref.VENDOR_STATEMENT_SQL,
    "apply_on_account": ref.APPLY_ON_ACCOUNT_SQL,
    "receipts_report": ref.RECEIPTS_REPORT_SQL,
    "repeat_payments": ref.REPEAT_PAYMENTS_SQL,
    "keyword_candidates": ref.KEYWORD_CANDIDATES_SQL,
}
CASES["review_agreement"] = ref.REVIEW_AGREEMENT_SQL


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, sample):
    data_dir = os.path.join(data_root, sample)
    actual = rows_of(getattr(jobs, name)(spark, data_dir))
    expected = duckdb_rows(data_dir, CASES[name])
    assert_same_rows(actual, expected)
