"""Exploratory operators: profiling of reference spellings and an
invoice-centric variant of the matching, kept for comparison with the
production pipeline. Their answers differ from production on purpose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.config import EXPLORATORY_RULES, UNMATCHED
from remitmatch.functions.text import AFTER, BEFORE, first_token, null_safe_true
from remitmatch.operators.classify import case_status
from remitmatch.operators.notes import first_vendor_note, vendor_tokens


def _first(text: F.Column, pattern: str, group: int = 0) -> F.Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def reference_profile(payments: DataFrame, digits: int = 8) -> DataFrame:
    """The id-like patterns found in each reference, side by side, as written."""
    ref = F.col("reference")
    return payments.select(
        "seq",
        "reference",
        _first(ref, rf"INV-[0-9]{{{digits}}}").alias("dashed_id"),
        _first(ref, rf"{BEFORE}[0-9]{{{digits}}}{AFTER}").alias("bare_digits"),
        _first(ref, rf"PO-[0-9]{{{digits}}}").alias("po"),
        _first(ref, rf"(?i){BEFORE}invoice{AFTER}").alias("invoice_word"),
        _first(ref, rf"(?i){BEFORE}INV[0-9]{{{digits}}}{AFTER}").alias("undashed_id"),
    )


def lenient_ids(text: F.Column, digits: int = 8) -> dict[str, F.Column]:
    """Lenient id extraction: a letter may follow the id, and an isolated
    number after the word invoice overrides it."""
    inv = _first(text, rf"(?i){BEFORE}INV-?([0-9]{{{digits}}})(?![0-9])", 1)
    isolated = rf"(?<![0-9])([0-9]{{{digits}}})(?![0-9])"
    has_word = F.coalesce(text.rlike(rf"(?i){BEFORE}invoice{AFTER}"), F.lit(False))
    has_digits = F.coalesce(text.rlike(isolated), F.lit(False))
    ref = F.when(has_word & has_digits, F.concat(F.lit("INV-"), _first(text, isolated, 1))).otherwise(
        F.concat(F.lit("INV-"), inv)
    )
    return {
        "invoice_ref": ref,
        "po_ref": _first(text, rf"PO-[0-9]{{{digits}}}"),
        "has_invoice_word": has_word,
        "has_isolated_digits": has_digits,
    }


def extract_ids_lenient(payments: DataFrame, digits: int = 8) -> DataFrame:
    cols = lenient_ids(F.col("reference"), digits)
    return payments.select("seq", *[c.alias(n) for n, c in cols.items()])


PAYMENT_FIELDS = ["payment_id", "payer_name", "paid_currency", "paid_amount", "payment_date", "reference"]


def invoice_centric_match(invoices_distinct: DataFrame, payments_distinct: DataFrame, digits: int = 8) -> DataFrame:
    """Each invoice row left-joined to payments by lenient id and by PO.

    Every pairing of an id match with a PO match is kept (the join fans out),
    each payment field takes the id match's value or else the PO match's.
    Null keys never match.
    """
    ids = lenient_ids(F.col("reference"), digits)
    pay = payments_distinct.select(
        ids["invoice_ref"].alias("_inv"),
        ids["po_ref"].alias("_po"),
        "payment_id",
        "payer_name",
        F.col("currency").alias("paid_currency"),
        F.col("amount").alias("paid_amount"),
        "payment_date",
        "reference",
    )
    a = pay.where(F.col("_inv").isNotNull()).select(
        F.col("_inv").alias("_ka"), F.struct(*PAYMENT_FIELDS).alias("_a")
    )
    b = pay.where(F.col("_po").isNotNull()).select(F.col("_po").alias("_kb"), F.struct(*PAYMENT_FIELDS).alias("_b"))
    inv = invoices_distinct.select("seq", "invoice_id", "vendor", "po_number", "due_date",
                                   F.col("currency").alias("invoice_currency"),
                                   F.col("amount").alias("invoice_amount"))
    joined = inv.join(a, F.col("invoice_id") == F.col("_ka"), "left").join(
        b, F.col("po_number") == F.col("_kb"), "left"
    )
    out = joined.select(
        "seq", "invoice_id", "vendor", "po_number", "due_date", "invoice_currency", "invoice_amount",
        *[F.coalesce(F.col("_a")[f], F.col("_b")[f]).alias(f) for f in PAYMENT_FIELDS],
    )
    return out.withColumn("is_late", null_safe_true(F.col("payment_date") > F.col("due_date")))


def notes_fanout_join(matched: DataFrame, routed_notes: DataFrame) -> DataFrame:
    """Attach every note naming the invoice id and every note naming its PO
    (fanning out), fill rows still without a note by the first id-less note
    containing the vendor's first word, and build the evidence text."""
    by_id = routed_notes.where(F.col("_inv").isNotNull()).select(
        F.col("_inv").alias("_ki"), F.struct("text", "source").alias("_ni")
    )
    by_po = routed_notes.where(F.col("_po").isNotNull()).select(
        F.col("_po").alias("_kp"), F.struct("text", "source").alias("_np")
    )
    j = matched.join(by_id, F.col("invoice_id") == F.col("_ki"), "left").join(
        by_po, F.col("po_number") == F.col("_kp"), "left"
    )
    note = F.coalesce(F.col("_ni"), F.col("_np"))
    return j.select(*matched.columns, note["text"].alias("note_text"), note["source"].alias("note_source"))


def fill_vendor_notes(rows: DataFrame, vendor_notes: DataFrame, invoices: DataFrame) -> DataFrame:
    """For rows without a note, the first vendor-level note (by seq) whose text
    contains the vendor's first word; then the evidence text. ``invoices`` has all vendors."""
    picked = first_vendor_note(vendor_notes, vendor_tokens(invoices)).select(F.col("token").alias("_tok"), F.col("note").alias("_nv"))
    with_tok = rows.withColumn("_t", first_token(F.col("vendor")))
    j = with_tok.join(picked, F.col("_t") == F.col("_tok"), "left")
    missing = F.col("note_text").isNull()
    filled = j.select(
        *[c for c in rows.columns if c not in ("note_text", "note_source")],
        F.when(missing, F.col("_nv.text")).otherwise(F.col("note_text")).alias("note_text"),
        F.when(missing, F.col("_nv.source")).otherwise(F.col("note_source")).alias("note_source"),
    )
    return filled.withColumn(
        "evidence", F.concat(F.coalesce("reference", F.lit("")), F.coalesce("note_text", F.lit("")))
    )


def classify_exploratory(rows: DataFrame) -> DataFrame:
    """Status from the wider keyword lists, without the missing-side guard:
    an invoice nobody paid takes its text status, or falls through the data rules."""
    return rows.withColumn("status", case_status(rules=EXPLORATORY_RULES, guard_missing_side=False))


def append_orphans(invoices_distinct: DataFrame, payments_distinct: DataFrame, digits: int = 8) -> DataFrame:
    """Payments the invoice-centric join never claims, as Unmatched rows.

    Claimed are the payments that name a known invoice, and those that name the
    PO of an invoice which no payment names.
    """
    ids = lenient_ids(F.col("reference"), digits)
    named = payments_distinct.select("payment_id", ids["invoice_ref"].alias("invoice_id"), ids["po_ref"].alias("po_number"))
    invoices = invoices_distinct.select("invoice_id", "po_number")
    by_id = named.where(F.col("invoice_id").isNotNull()).join(invoices, "invoice_id", "left_semi")
    open_pos = invoices.where(F.col("po_number").isNotNull()).join(by_id, "invoice_id", "left_anti")
    by_po = named.where(F.col("po_number").isNotNull()).join(open_pos, "po_number", "left_semi")
    claimed = by_id.select("payment_id").union(by_po.select("payment_id")).distinct()
    return payments_distinct.join(claimed, "payment_id", "left_anti").select(
        "payment_id",
        "payer_name",
        F.col("currency").alias("paid_currency"),
        F.col("amount").alias("paid_amount"),
        "reference",
        F.lit(UNMATCHED).alias("status"),
    )


def raw_text_ids(notes: DataFrame, digits: int = 8) -> DataFrame:
    """Notes with the lenient invoice id (letter may follow) and the PO they name."""
    text = F.col("text")
    inv = F.concat(F.lit("INV-"), _first(text, rf"(?i){BEFORE}INV-?([0-9]{{{digits}}})(?![0-9])", 1))
    return (
        notes.withColumn("_inv", inv)
        .withColumn("_po", _first(text, rf"PO-[0-9]{{{digits}}}"))
        .withColumn("scope", F.when(F.col("_inv").isNull() & F.col("_po").isNull(), "vendor"))
    )

