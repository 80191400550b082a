"""Payment-to-invoice linking: by the invoice id named in the reference, else
by the purchase-order number.

Both lookups are equi joins in one pipeline, so Catalyst plans them as
sort-merge joins, or broadcast joins when AQE measures a small side, and AQE
splits a hot invoice on the payment side. Payments without an id or PO get a
spread join key, so they do not pile up in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.functions.text import invoice_ref, po_ref, spread_null_key
from remitmatch.operators.dedup import dedup_rows


def with_references(payments: DataFrame, text_col: str = "reference", config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``invoice_ref`` and ``po_ref`` extracted from ``text_col``."""
    text = F.col(text_col)
    return payments.withColumns(
        {"invoice_ref": invoice_ref(text, config.id_digits), "po_ref": po_ref(text, config.po_digits)}
    )


def po_winners(invoices_distinct: DataFrame) -> DataFrame:
    """Invoice a PO-only payment reaches: per PO number (``po_key``), the
    invoice id of the row with the highest ``seq`` (input already free of
    repeated rows)."""
    # Invoices without a PO are left out after grouping: a filter before it would reach the scan, and
    # Spark then shuffles the invoices for this step apart from the other steps.
    return (
        invoices_distinct.groupBy(F.coalesce("po_number", F.lit("")).alias("po_key"))
        .agg(F.max_by("invoice_id", F.when(F.col("po_number").isNotNull(), F.col("seq"))).alias("invoice_id"), F.count("po_number").alias("_n"))
        .where("_n > 0")
        .drop("_n")
    )


def link_payments(pay: DataFrame, by_id: DataFrame, by_po: DataFrame, salt: str = "seq") -> DataFrame:
    """Link payments to invoices.

    ``pay`` carries ``invoice_ref``, ``po_ref`` and the ``salt`` column (any
    column that varies between rows, used to spread keyless rows). ``by_id``
    has one row per ``invoice_id``; ``by_po`` one row per ``po_key`` (a PO
    number) with the ``invoice_id`` it reaches and the same other columns as
    ``by_id``. The result is ``pay`` plus ``invoice_id``, ``link_by`` ('id',
    'po' or null) and the other ``by_id`` columns (null when unlinked).

    Both lookups run in one pipeline: the PO join is keyed only for rows the
    id join left unlinked, the rest get a never-matching spread key.
    """
    payload = [c for c in by_id.columns if c != "invoice_id"]
    id_side = by_id.select(F.col("invoice_id").alias("_id_key"), F.struct("invoice_id", *payload).alias("_t_id"))
    po_side = by_po.select(F.col("po_key").alias("_po_key"), F.struct("invoice_id", *payload).alias("_t_po"))
    salt_col = F.col(salt)
    first = pay.withColumn("_k", spread_null_key(F.col("invoice_ref"), salt_col)).join(
        id_side, F.col("_k") == F.col("_id_key"), "left"
    )
    po_key = spread_null_key(F.when(F.col("_t_id").isNull(), F.col("po_ref")), salt_col)
    second = first.withColumn("_k2", po_key).join(po_side, F.col("_k2") == F.col("_po_key"), "left")
    target = F.coalesce("_t_id", "_t_po")
    return second.select(
        *pay.columns,
        target["invoice_id"].alias("invoice_id"),
        F.when(F.col("_t_id").isNotNull(), "id").when(F.col("_t_po").isNotNull(), "po").alias("link_by"),
        *[target[c].alias(c) for c in payload],
    )


def reference_key() -> Column:
    """What a reference names, as one value: an invoice id stands for itself, a PO follows a bar; null if it names neither."""
    po = F.concat(F.lit("|"), F.col("po_ref"))
    return F.when(F.coalesce("invoice_ref", "po_ref").isNotNull(), F.concat(F.coalesce("invoice_ref", F.lit("")), F.coalesce(po, F.lit(""))))


def linked_references(payments: DataFrame, ids: DataFrame, po_targets: DataFrame,
                      config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The distinct ``reference_key`` values that link, with their ``invoice_id`` and ``link_by``.

    Repeated rows link where their original does, so this needs no
    deduplication: it reads only the reference, keeps the distinct
    (invoice_ref, po_ref) pairs (aggregated map-side before any shuffle) and
    links those. Only pairs whose id is missing or unknown go on to the POs.
    """
    refs = with_references(payments.select("reference"), config=config).select("invoice_ref", "po_ref").distinct()
    # Keys are never null: Spark would filter nulls at the scans, and then read and shuffle references and ids once for each way.
    known = ids.select("invoice_id")
    key = spread_null_key(F.col("invoice_ref"), F.col("po_ref"))
    by_id = refs.join(known, key == F.col("invoice_id"))
    other = refs.join(known, key == F.col("invoice_id"), "left_anti")
    po_key = spread_null_key(F.col("po_ref"), F.col("invoice_ref"))
    by_po = other.join(po_targets.select("po_key", "invoice_id"), po_key == F.col("po_key")).where("invoice_id is not null")
    return by_id.select(reference_key().alias("reference_key"), "invoice_id", F.lit("id").alias("link_by")).unionByName(
        by_po.select(reference_key().alias("reference_key"), "invoice_id", F.lit("po").alias("link_by")))


def payments_by_reference(payments: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct payments with their ``reference_key``, ready to be joined on it without another shuffle.

    Payments that name nothing get a key of their own, which never matches and
    spreads them over all partitions; repeated rows share it.
    """
    named = with_references(payments, config=config)
    key = spread_null_key(reference_key(), F.xxhash64(*[c for c in payments.columns if c != "seq"]))
    return dedup_rows(named.select(*payments.columns, key.alias("reference_key")).repartition("reference_key"))
