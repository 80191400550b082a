"""The case table: one row per distinct payment (linked or orphan) and one per
invoice that no payment reaches, with the linked invoice's columns, its chosen
note, the evidence text and the late flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.text import null_safe_true, spread_null_key

# Columns of a case, in output order.
CASE_COLUMNS = [
    "payment_seq",
    "invoice_id",
    "vendor",
    "po_number",
    "due_date",
    "invoice_currency",
    "invoice_amount",
    "payment_id",
    "payment_date",
    "payer_name",
    "reference",
    "paid_currency",
    "paid_amount",
    "note_text",
    "note_source",
    "evidence",
    "is_late",
]

INVOICE_SIDE = ["vendor", "po_number", "invoice_date", "due_date", "invoice_currency", "invoice_amount",
                "note_text", "note_source", "note_scope"]


def annotated_invoices(attached: DataFrame) -> DataFrame:
    """Distinct invoices (lowest-seq row) with their chosen note, from
    :func:`remitmatch.operators.notes.attach_notes`."""
    return attached.select(
        "invoice_id",
        "vendor",
        "po_number",
        "invoice_date",
        "due_date",
        F.col("currency").alias("invoice_currency"),
        F.col("amount").alias("invoice_amount"),
        "note_text",
        "note_source",
        "note_scope",
    )


def evidence(reference: str = "reference", note: str = "note_text"):
    """Reference immediately followed by the note, no separator; nulls as empty."""
    return F.concat(F.coalesce(F.col(reference), F.lit("")), F.coalesce(F.col(note), F.lit("")))


def late_flag(payment_date: str = "payment_date", due_date: str = "due_date"):
    """Paid strictly after the due date; false when either date is missing."""
    return null_safe_true(F.col(payment_date) > F.col(due_date))


PAYMENT_SIDE = ["payment_seq", "payment_id", "payment_date", "payer_name", "reference", "paid_currency",
                "paid_amount", "received_at"]


def payment_cases(links: DataFrame, invoices: DataFrame, *more: str) -> DataFrame:
    """One case per distinct payment, linked or orphan.

    ``links``: distinct payments with their resolved ``invoice_id`` and
    ``link_by`` (see :func:`remitmatch.operators.linking.link_payments`).
    ``invoices``: :func:`annotated_invoices`. Returns :data:`CASE_COLUMNS` plus
    ``link_by``, ``note_scope``, ``invoice_date`` and ``received_at``, and the columns ``more`` of ``links``.
    """
    key = spread_null_key(F.col("invoice_id"), F.col("seq"))
    return _cases(links, key, invoices, F.col("invoice_id"), "link_by", *more)


def cases_by_reference(payments: DataFrame, referenced: DataFrame) -> DataFrame:
    """:func:`payment_cases` of distinct payments that are not linked yet.

    ``payments``: :func:`remitmatch.operators.linking.payments_by_reference`.
    ``referenced``: :func:`referenced_invoices`. Invoices and notes are joined to
    references, which are short, so whole payments are shuffled only once.
    """
    return _cases(payments, F.col("reference_key"), referenced, F.col("reference_key"))


def referenced_invoices(invoices: DataFrame, references: DataFrame) -> DataFrame:
    """Invoices with each ``reference_key`` that links to them
    (:func:`remitmatch.operators.linking.linked_references`), or once with a key that
    no payment has (see :func:`is_referenced`)."""
    unmet = F.concat(F.lit("\u0001"), F.coalesce("invoice_id", F.lit("")))
    return invoices.join(references, "invoice_id", "left").withColumn("reference_key", F.coalesce("reference_key", unmet))


def is_referenced() -> Column:
    return ~F.col("reference_key").startswith("\u0001")


def invoices_by_reference(invoices: DataFrame, po_references: DataFrame) -> DataFrame:
    """Invoices by their own id, which most references name, and once more by each of the
    ``po_references`` (those of :func:`remitmatch.operators.linking.linked_references` that name a PO).

    Invoices that already lie together by id are not shuffled again for the first part, and
    the union keeps the partitions of both. ``has_po_reference`` tells which invoices have payments in the second.
    """
    named = po_references.select(F.col("invoice_id").alias("_named")).distinct()
    # Spark sees that both parts have the same partitions only if no other column repeats the key, so the id is filled in after the join.
    own = invoices.join(named, F.col("invoice_id") == F.col("_named"), "left").select(
        F.col("invoice_id").alias("_inv_key"), F.lit(None).cast("string").alias("_id"), *INVOICE_SIDE, F.lit("id").alias("link_by"),
        F.col("_named").isNotNull().alias("has_po_reference"))
    by_po = referenced_invoices(invoices, po_references).where(is_referenced()).select(
        F.col("reference_key").alias("_inv_key"), F.col("invoice_id").alias("_id"), *INVOICE_SIDE, "link_by", F.lit(True).alias("has_po_reference"))
    return own.unionByName(by_po.repartition("_inv_key"))


def all_cases(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """The whole case table in one join: :func:`cases_by_reference` and a case for each invoice without a payment.

    ``invoices``: :func:`invoices_by_reference`.
    """
    return _cases(payments, F.col("reference_key"), invoices, F.col("_inv_key"), unpaid=~F.col("has_po_reference"))


def _cases(payments: DataFrame, key: Column, invoices: DataFrame, invoice_key: Column, *more: str, unpaid: Column | None = None) -> DataFrame:
    """Payments left-joined to invoices. ``key`` is never null, so that payments without an invoice do not pile up in one partition.
    Invoices that meet no payment are kept where ``unpaid`` is true."""
    pay = payments.select(
        F.col("seq").alias("payment_seq"),
        "payment_id",
        "payment_date",
        "payer_name",
        "reference",
        F.col("currency").alias("paid_currency"),
        F.col("amount").alias("paid_amount"),
        "received_at",
        *more,
        key.alias("_k"),
    )
    joined = pay.join(invoices.withColumn("_inv_key", invoice_key), F.col("_k") == F.col("_inv_key"), "left" if unpaid is None else "full")
    if unpaid is not None:
        is_paid = F.col("_k").isNotNull()
        joined = joined.where(is_paid | unpaid).withColumns({"invoice_id": F.coalesce("_id", "_inv_key"), "link_by": F.when(is_paid, F.col("link_by"))})
    cases = joined.select(*PAYMENT_SIDE, "invoice_id", "link_by", *INVOICE_SIDE, *[c for c in more if c != "link_by"])
    return cases.withColumns({"evidence": evidence(), "is_late": late_flag()})


def unpaid_cases(invoices: DataFrame, paid_ids: DataFrame, payment_schema: DataFrame) -> DataFrame:
    """One case per invoice whose id is not among ``paid_ids``.

    ``paid_ids`` are the distinct linked invoice ids
    (:func:`remitmatch.operators.linking.linked_invoice_ids`), so a heavily
    paid invoice costs one row. ``payment_schema`` supplies the payment
    column types.
    """
    return cases_without_payment(invoices.join(paid_ids, "invoice_id", "left_anti"), payment_schema)


def cases_without_payment(invoices: DataFrame, payment_schema: DataFrame) -> DataFrame:
    """One case per invoice, with the payment columns of ``payment_schema`` null."""
    schema = {f.name: f.dataType for f in payment_schema.schema.fields}
    cases = invoices.select(
        *[F.lit(None).cast(schema[c]).alias(c) for c in PAYMENT_SIDE],
        "invoice_id",
        F.lit(None).cast("string").alias("link_by"),
        *INVOICE_SIDE,
    )
    return cases.withColumns({"evidence": evidence(), "is_late": late_flag()})


def build_cases(links: DataFrame, invoices: DataFrame, paid_ids: DataFrame) -> DataFrame:
    """The whole case table: payment cases and unpaid-invoice cases."""
    paid = payment_cases(links, invoices)
    return paid.unionByName(unpaid_cases(invoices, paid_ids, paid))
