"""Ready-to-run jobs: each takes a Spark session and the folder holding the
input tables (``<data_dir>/<table>.parquet``) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; they wire the
operators to the inputs and select the published columns.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG
from remitmatch.functions.rules import action_for, classify_text as classify_text_col
from remitmatch.functions.similarity import name_similarity as similarity_col
from remitmatch.functions.text import invoice_ref, invoice_ref_form, po_ref, spread_null_key
from remitmatch.operators import accounts, analytics, exploratory, forecast, quality
from remitmatch.operators import notes as note_ops
from remitmatch.operators import records as record_ops
from remitmatch.operators import rewrite as rewrite_ops
from remitmatch.operators.cases import CASE_COLUMNS
from remitmatch.operators.keywords import keyword_candidates as find_keywords
from remitmatch.operators.linking import link_payments
from remitmatch.operators.repeats import repeat_payments as find_repeats
from remitmatch.plans.reconcile import Reconciler
from remitmatch.session import materialize

_cfg = DEFAULT_CONFIG
log = logging.getLogger(__name__)


def reconciler(spark: SparkSession, data_dir: str) -> Reconciler:
    """The pipeline over the tables in ``data_dir``."""
    return Reconciler.from_dir(spark, data_dir)


# -- extraction and routing -------------------------------------------------
def extract_invoice_id(spark: SparkSession, data_dir: str) -> DataFrame:
    p = reconciler(spark, data_dir).tables.payments
    return p.select("seq", "payment_id", invoice_ref(F.col("reference"), _cfg.id_digits).alias("invoice_ref"))


def extract_po_number(spark: SparkSession, data_dir: str) -> DataFrame:
    p = reconciler(spark, data_dir).tables.payments
    return p.select("seq", "payment_id", po_ref(F.col("reference"), _cfg.po_digits).alias("po_ref"))


def route_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).routed_notes.select("seq", "scope", "route_key")


def evidence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row's reference followed by the last note naming the same
    invoice id (known or not)."""
    r = reconciler(spark, data_dir)
    notes = note_ops.last_note_per_key(r.routed_notes, "invoice").select(
        F.col("route_key").alias("_k"), F.col("note.text").alias("_note")
    )
    pay = r.tables.payments.withColumn("_ref", invoice_ref(F.col("reference"), _cfg.id_digits))
    return pay.join(notes, spread_null_key(F.col("_ref"), F.col("seq")) == F.col("_k"), "left").select(
        "seq", "payment_id", F.concat(F.coalesce("reference", F.lit("")), F.coalesce("_note", F.lit(""))).alias("evidence")
    )


def reference_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    ref = F.col("reference")
    return analytics.reference_forms(
        reconciler(spark, data_dir).tables.payments, invoice_ref_form(ref, _cfg.id_digits), po_ref(ref, _cfg.po_digits)
    )


def unknown_invoice_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments naming an invoice id that no invoice has, and whether
    their PO would still link them."""
    r = reconciler(spark, data_dir)
    ids = r.invoice_first.select(F.col("invoice_id").alias("_id"))
    pos = r.tables.invoices.where(F.col("po_number").isNotNull()).select(F.col("po_number").alias("_po")).distinct()
    unknown = r.payment_refs.where(F.col("invoice_ref").isNotNull()).join(
        ids, F.col("invoice_ref") == F.col("_id"), "left_anti"
    )
    return unknown.join(pos, spread_null_key(F.col("po_ref"), F.col("seq")) == F.col("_po"), "left").select(
        "seq", "payment_id", "invoice_ref", "po_ref", F.col("_po").isNotNull().alias("po_links")
    )


# -- deduplication and quality ----------------------------------------------
def dedup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).invoices_distinct


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).payments_distinct.withColumn("received_at", F.col("received_at").cast("timestamp"))


def conflicting_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_invoice_rows(reconciler(spark, data_dir).invoices_distinct)


def shared_po_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_po_numbers(reconciler(spark, data_dir).invoices_distinct)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return quality.column_profile(
        {"invoices": r.invoices_distinct, "payments": dedup_payments(spark, data_dir), "notes": r.tables.notes}
    )


# -- linking ------------------------------------------------------------------
def match_by_invoice_id(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    ids = r.invoice_first.select("invoice_id")
    no_po = ids.select(F.col("invoice_id").alias("po_key"), "invoice_id").where(F.lit(False))
    return link_payments(r.payment_refs, ids, no_po).select("seq", "payment_id", "invoice_id")


def match_by_po_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).links.select("seq", "payment_id", "invoice_id", "link_by")


def unpaid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return r.invoice_first.join(r.linked_invoice_ids, "invoice_id", "left_anti").select(
        "invoice_id", "vendor", "currency", "amount", "due_date"
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).links.where(F.col("invoice_id").isNull()).select(
        "seq", "payment_id", "payer_name", "currency", "amount", "reference"
    )


def payments_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payments_per_invoice(reconciler(spark, data_dir).links.where(F.col("invoice_id").isNotNull()))


# -- notes ----------------------------------------------------------------------
def notes_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    notes = note_ops.last_note_per_key(r.routed_notes, "invoice").withColumnRenamed("route_key", "invoice_id")
    return r.invoice_first.select("invoice_id").join(notes, "invoice_id").select(
        "invoice_id", F.col("note.text").alias("note_text"), F.col("note.source").alias("note_source")
    )


def notes_by_po(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    notes = note_ops.last_note_per_key(r.routed_notes, "po").withColumnRenamed("route_key", "po_number")
    return r.invoice_first.select("invoice_id", "po_number").join(notes, "po_number").select(
        "invoice_id", "po_number", F.col("note.text").alias("note_text"), F.col("note.source").alias("note_source")
    )


def notes_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    c = reconciler(spark, data_dir).note_candidates
    return c.where(F.col("by_vendor").isNotNull()).select(
        "invoice_id", "vendor_token", F.col("by_vendor.text").alias("note_text"),
        F.col("by_vendor.source").alias("note_source"),
    )


def attach_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).attached_notes.where(F.col("note_scope").isNotNull()).select(
        "invoice_id", "note_text", "note_source", "note_scope"
    )


def dropped_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes that reach no invoice, with the reason."""
    r = reconciler(spark, data_dir)
    routed = r.routed_notes
    ids = r.invoice_first.select(F.col("invoice_id").alias("_k"))
    pos = r.tables.invoices.where(F.col("po_number").isNotNull()).select(F.col("po_number").alias("_k")).distinct()
    chosen = note_ops.first_vendor_note(routed, note_ops.vendor_tokens(r.invoice_first)).select("note.seq").distinct()
    inv = routed.where(F.col("scope") == "invoice").join(ids, F.col("route_key") == F.col("_k"), "left_anti")
    po = routed.where(F.col("scope") == "po").join(pos, F.col("route_key") == F.col("_k"), "left_anti")
    ven = routed.where(F.col("scope") == "vendor").join(chosen, "seq", "left_anti")
    return (
        inv.select("seq", F.lit("unknown_invoice").alias("reason"), "text")
        .unionByName(po.select("seq", F.lit("unknown_po").alias("reason"), "text"))
        .unionByName(ven.select("seq", F.lit("no_vendor").alias("reason"), "text"))
    )


# -- cases, classification, scoring -------------------------------------------
def build_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).cases.select(*CASE_COLUMNS)


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    t = reconciler(spark, data_dir).tables
    p = t.payments.select(F.lit("payments").alias("source_table"), "seq", classify_text_col(F.col("reference")).alias("status"))
    n = t.notes.select(F.lit("notes").alias("source_table"), "seq", classify_text_col(F.col("text")).alias("status"))
    return p.unionByName(n)


def suggested_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_text(spark, data_dir).withColumn("action", action_for(F.col("status")))


def classify_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).classified.select("payment_seq", "invoice_id", "status")


def remaining_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).classified.select("payment_seq", "invoice_id", "remaining_balance")


def match_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).confidences


def explain_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).classified.select("payment_seq", "invoice_id", "status", "explanation")


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct linked (vendor, payer) pairs and their similarity."""
    pairs = (
        reconciler(spark, data_dir)
        .linked_payments.where(F.col("vendor").isNotNull() & F.col("payer_name").isNotNull())
        .select("vendor", "payer_name")
        .distinct()
    )
    return pairs.withColumn("similarity", similarity_col(F.col("vendor"), F.col("payer_name")))


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).classified.select(
        *CASE_COLUMNS, "status", "remaining_balance", "confidence", "explanation"
    )


# -- records --------------------------------------------------------------------
def invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).invoice_records.select(*record_ops.RECORD_COLUMNS)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).orphan_records.select("payment_seq", *record_ops.RECORD_COLUMNS)


def reconciliation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).records()


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return record_ops.review_summary(r.summaries, r.record_count)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_ops.status_counts(reconciler(spark, data_dir).outcomes)


def vendor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vendor_exposure(reconciler(spark, data_dir).invoice_outcomes)


# -- rewrite --------------------------------------------------------------------
def rewrite_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciler(spark, data_dir).rewrite_requests


def rewrite_reply_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = reconciler(spark, data_dir).tables
    return rewrite_ops.rewrite_reply_check(t.rewrite_replies, t.payments, t.invoices)


def merge_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return rewrite_ops.merge_rewrites(r.rewrite_requests, r.accepted_replies)


def rewrite_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every case's explanation with the offline template rewriter."""
    return rewrite_ops.rewrite_batches(reconciler(spark, data_dir).rewrite_requests, rewrite_ops.template_rewriter)


# -- reports --------------------------------------------------------------------
def late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_payment(reconciler(spark, data_dir).linked_payments)


def late_rate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_rate_by_vendor(reconciler(spark, data_dir).linked_payments)


def paid_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return analytics.paid_to_date(r.invoice_first, r.linked_payments)


def overpaid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.overpaid_invoices(paid_to_date(spark, data_dir))


def currency_mismatch_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.currency_mismatch_links(reconciler(spark, data_dir).linked_payments)


def unknown_payer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unknown_payer_links(reconciler(spark, data_dir).linked_payments, _cfg.unknown_payer)


def raw_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.raw_balance(reconciler(spark, data_dir).linked_payments)


def invoice_aging(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    return analytics.invoice_aging(unpaid_invoices(spark, data_dir), as_of)


def monthly_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_receipts(reconciler(spark, data_dir).payments_distinct)


def vendor_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return analytics.vendor_payment_summary(r.invoice_first, r.linked_payments)


def duplicate_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_payment_candidates(reconciler(spark, data_dir).linked_payments)


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_payers(reconciler(spark, data_dir).payments_distinct)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrivals(reconciler(spark, data_dir).payments_distinct)


def payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_delay_quantiles(reconciler(spark, data_dir).linked_payments)


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_payers(reconciler(spark, data_dir).linked_payments)


# -- accounts -------------------------------------------------------------------
def vendor_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return accounts.vendor_statement(r.invoice_first, r.linked_payments)


def apply_on_account(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    owed = analytics.paid_to_date(r.invoice_first, r.linked_payments).join(r.invoice_first.select("invoice_id", "vendor", "invoice_date", "seq"), "invoice_id")
    return accounts.apply_on_account(r.links.where("invoice_id is null"), owed)


def receipts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return analytics.receipts_report(r.links, r.invoice_first)


def repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_repeats(reconciler(spark, data_dir).links)


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return find_keywords(r.payment_cases, r.tables.review_decisions)


def payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each invoice will first be paid. The error on held-out invoices is logged beside the baseline's."""
    r = reconciler(spark, data_dir)
    invoices, _ = materialize(forecast.first_paid(r.invoice_first, r.linked_payments), spark, "first-paid")
    forecasts = forecast.forecast(invoices)
    log.info("mean error in days on %s held-out invoices: forecast %s, baseline %s", *forecast.forecast_error(forecasts).first())
    return forecasts.select("invoice_id", "forecast_date", "held_out")


# -- exploratory ------------------------------------------------------------------
def reference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploratory.reference_profile(reconciler(spark, data_dir).tables.payments, _cfg.id_digits)


def extract_ids_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploratory.extract_ids_lenient(reconciler(spark, data_dir).tables.payments, _cfg.id_digits)


def _invoice_centric(r: Reconciler) -> DataFrame:
    return exploratory.invoice_centric_match(r.invoices_distinct, r.payments_distinct, _cfg.id_digits)


def invoice_centric_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _invoice_centric(reconciler(spark, data_dir)).select(
        "invoice_id", "payment_id", "payer_name", "paid_currency", "paid_amount", "payment_date", "is_late"
    )


def _fanout_rows(r: Reconciler) -> DataFrame:
    notes = exploratory.raw_text_ids(r.tables.notes, _cfg.id_digits)
    rows = exploratory.notes_fanout_join(_invoice_centric(r), notes)
    return exploratory.fill_vendor_notes(rows, notes.where(F.col("scope") == "vendor"), r.invoices_distinct)


def notes_fanout_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fanout_rows(reconciler(spark, data_dir)).select(
        "invoice_id", "payment_id", "payer_name", "paid_currency", "paid_amount", "note_text", "note_source", "evidence"
    )


def classify_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = exploratory.classify_exploratory(_fanout_rows(reconciler(spark, data_dir)))
    return rows.select("invoice_id", "payment_id", "evidence", "status")


def append_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reconciler(spark, data_dir)
    return exploratory.append_orphans(r.invoices_distinct, r.payments_distinct)


# -- reviewer verdicts, aliases and suggestions ----------------------------------
def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    from remitmatch.operators.review import review_agreement as agreement

    r = reconciler(spark, data_dir)
    return agreement(r.links, r.tables.review_decisions)


def _link_model(r: Reconciler):
    from remitmatch.operators import review

    linked = r.classified_payment_cases.where(F.col("invoice_id").isNotNull())
    # Fitting, evaluation and scoring all read these, so the cases are built once.
    spark = linked.sparkSession
    features, _ = materialize(review.link_features(linked, _cfg.unknown_payer), spark, "link-features")
    data, _ = materialize(review.labelled(features, r.tables.review_decisions).withColumn("_hold", review.holdout_flag()), spark, "labelled-links")
    model = review.fit_link_model(data.where(~F.col("_hold")))
    return model, features, data


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned probability that each linked payment's link is right.

    The held-out error of the same fit is logged beside that of the rule confidence.
    """
    from remitmatch.operators import review

    model, features, data = _link_model(reconciler(spark, data_dir))
    error = review.calibration_report(review.score(model, data.where(F.col("_hold")))).first()
    log.info("mean squared error on %s held-out cases: learned %s, rules %s", *error)
    return review.score(model, features).select("seq", "payment_id", "invoice_id", "p_accept")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the learned link score beside the rule confidence."""
    from remitmatch.operators import review

    t = reconciler(spark, data_dir).tables
    # A case does not depend on other payments, so only those with a verdict are reconciled.
    judged = t.payments.join(t.review_decisions, "payment_id", "left_semi").select(*t.payments.columns)
    payments, _ = materialize(judged, spark, "judged-payments")
    model, _, data = _link_model(Reconciler(t.with_payments(payments)))
    return review.calibration_report(review.score(model, data.where(F.col("_hold"))))


def payer_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from remitmatch.operators.aliases import alias_clusters

    return alias_clusters(name_similarity(spark, data_dir))


def orphan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    from remitmatch.operators.candidates import orphan_candidates as suggest

    r = reconciler(spark, data_dir)
    orphans = r.links.where(F.col("invoice_id").isNull())
    unpaid = r.invoice_first.join(r.linked_invoice_ids, "invoice_id", "left_anti")
    return suggest(orphans, unpaid)
