"""Operational notes: routing each note to an invoice, a PO or vendor level, and
choosing one note per invoice.

A note naming an invoice id applies to that invoice (the last such note wins);
otherwise a note naming a PO applies to the invoices carrying that PO (last
wins); a note naming neither is a vendor-level policy and applies to every
invoice whose vendor's first word it contains (first such note wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.functions.text import WS, first_token, invoice_ref, po_ref

NOTE_STRUCT = ("text", "source", "seq")


def route_notes(notes: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``scope`` (invoice, po or vendor) and ``route_key`` to every note."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = notes.withColumns({"_inv": invoice_ref(text, config.id_digits), "_po": po_ref(text, config.po_digits)})
    scope = F.when(F.col("_inv").isNotNull(), "invoice").when(F.col("_po").isNotNull(), "po").otherwise("vendor")
    return found.select(*notes.columns, scope.alias("scope"), F.coalesce("_inv", "_po").alias("route_key"))


def last_note_per_key(routed: DataFrame, scope: str | None = None) -> DataFrame:
    """Per ``(scope, route_key)`` of the invoice and PO scopes, the note with the
    highest seq; only the given scope when one is named."""
    keyed = routed.where(F.col("scope") == scope) if scope else routed.where(F.col("scope") != "vendor")
    return keyed.groupBy("scope", "route_key").agg(F.max_by(F.struct(*NOTE_STRUCT), F.col("seq")).alias("note"))


def first_vendor_note(routed: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per token, the vendor-level note with the lowest seq whose lower-cased
    text contains it.

    A token has no white space, so it lies inside one word of the note. Each
    distinct word is kept with the first note that holds it and cut into all
    pieces of the lengths that tokens have; pieces and tokens then meet in an
    equi join. No pair of notes and vendors is ever enumerated.
    """
    candidates = routed.where((F.col("scope") == "vendor") & F.col("text").isNotNull())
    words = (
        candidates.select("seq", F.explode(F.split(F.lower("text"), WS + "+")).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.min("seq").alias("seq"))
    )
    lengths = tokens.agg(F.collect_set(F.length("token"))).scalar()
    cuts = words.select("seq", "word", F.explode(lengths).alias("n")).where(F.length("word") >= F.col("n"))
    pieces = cuts.select("seq", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - F.col("n") + 1), lambda at: F.substring("word", at, F.col("n")))).alias("token"))
    first_seq = pieces.groupBy("token").agg(F.min("seq").alias("seq")).join(tokens, "token")
    return first_seq.join(candidates.select(*NOTE_STRUCT), "seq").select(
        "token", F.struct(*NOTE_STRUCT).alias("note")
    )


def vendor_tokens(invoices: DataFrame) -> DataFrame:
    """Distinct first words of the vendors' names."""
    return invoices.select(first_token(F.col("vendor")).alias("token")).where(F.col("token").isNotNull()).distinct()


def note_candidates(invoice_first: DataFrame, routed: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every distinct invoice (all its columns) with its three candidate notes.

    Adds ``vendor_token`` and the structs ``by_invoice``, ``by_po`` and
    ``by_vendor`` (text, source, seq), each null when no note of that scope
    applies. ``tokens`` holds at least the first words of these invoices' vendors
    (:func:`vendor_tokens`). The invoice- and PO-scope picks come from one aggregation. PO numbers
    and vendor words meet their notes beside nothing but the invoice id, so whole
    invoices are shuffled by their id only.
    """
    base = invoice_first.withColumn("vendor_token", first_token(F.col("vendor")))
    last = last_note_per_key(routed)
    by_inv = last.where(F.col("scope") == "invoice").select(
        F.col("route_key").alias("invoice_id"), F.col("note").alias("by_invoice")
    )
    by_po = last.where(F.col("scope") == "po").select(F.col("route_key").alias("_po"), F.col("note").alias("by_po"))
    by_vendor = first_vendor_note(routed, tokens).select(F.col("token").alias("_tok"), F.col("note").alias("by_vendor"))
    # A key that is never null: Spark would filter null ids at the scan and shuffle the invoices once more.
    key = F.coalesce("invoice_id", F.lit("\u0000"))
    po_notes = base.select(key.alias("_po_id"), "po_number").join(by_po, F.col("po_number") == F.col("_po")).select("_po_id", "by_po")
    vendor_notes = base.select(key.alias("_tok_id"), "vendor_token").join(by_vendor, F.col("vendor_token") == F.col("_tok")).select("_tok_id", "by_vendor")
    return (
        base.join(by_inv, "invoice_id", "left")
        .join(po_notes, F.col("invoice_id") == F.col("_po_id"), "left")
        .join(vendor_notes, F.col("invoice_id") == F.col("_tok_id"), "left")
        .drop("_po_id", "_tok_id")
    )


def attach_notes(candidates: DataFrame) -> DataFrame:
    """One note per invoice: by invoice id, else by PO, else by vendor word.

    Returns the candidates' invoice columns with ``note_text``,
    ``note_source`` and ``note_scope`` in place of the three candidates; the
    note columns are null when no note applies.
    """
    note = F.coalesce(
        F.col("by_invoice").withField("scope", F.lit("invoice")),
        F.col("by_po").withField("scope", F.lit("po")),
        F.col("by_vendor").withField("scope", F.lit("vendor")),
    )
    keep = [c for c in candidates.columns if c not in ("by_invoice", "by_po", "by_vendor", "vendor_token")]
    return candidates.select(
        *keep,
        note["text"].alias("note_text"),
        note["source"].alias("note_source"),
        note["scope"].alias("note_scope"),
    )
