"""The reconciliation pipeline as one lazily composed plan.

``Reconciler`` holds the inputs and exposes every intermediate as a
DataFrame. Each intermediate is built once per instance, so a job that needs
several of them (cases and records, for instance) shares their subplans and
Spark reuses the shuffles. Nothing here triggers an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.functions.similarity import name_similarity
from remitmatch.functions.text import po_ref
from remitmatch.operators import cases as case_ops
from remitmatch.operators import notes as note_ops
from remitmatch.operators import records as record_ops
from remitmatch.operators import rewrite as rewrite_ops
from remitmatch.operators.classify import case_status
from remitmatch.operators.dedup import dedup_rows, first_row_per_key
from remitmatch.operators.explain import explanation
from remitmatch.operators.linking import linked_references, payments_by_reference, po_winners, with_references
from remitmatch.operators.scoring import match_confidence, remaining_balance
from remitmatch.session import materialize
from remitmatch.sources.tables import Tables, read_tables


def classify_cases(cases: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add status, remaining balance, similarity, confidence and explanation."""
    return (
        cases.withColumns(
            {"status": case_status(config), "similarity": name_similarity(F.col("vendor"), F.col("payer_name"))}
        )
        .withColumns({"remaining_balance": remaining_balance(), "confidence": match_confidence(config=config)})
        .withColumn("explanation", explanation(config=config))
    )


class Reconciler:
    """Reconciliation of one set of inputs."""

    def __init__(self, tables: Tables, config: ReconConfig = DEFAULT_CONFIG):
        self.tables = tables
        self.config = config

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, config: ReconConfig = DEFAULT_CONFIG) -> "Reconciler":
        return cls(read_tables(spark, data_dir), config)

    # -- inputs without repeated rows --------------------------------------
    @cached_property
    def invoices_by_id(self) -> DataFrame:
        """All invoice rows, shuffled once by id for every step that needs them."""
        return self.tables.invoices.repartition("invoice_id")

    @cached_property
    def invoices_distinct(self) -> DataFrame:
        return dedup_rows(self.invoices_by_id)

    @cached_property
    def payments_distinct(self) -> DataFrame:
        return dedup_rows(self.tables.payments)

    @cached_property
    def invoice_first(self) -> DataFrame:
        """Per invoice id, its lowest-seq row (the row reconciliation uses)."""
        return first_row_per_key(self.invoices_by_id, "invoice_id")

    # -- linking -----------------------------------------------------------
    @cached_property
    def payment_refs(self) -> DataFrame:
        return with_references(self.payments_distinct, config=self.config)

    @cached_property
    def po_targets(self) -> DataFrame:
        return po_winners(self.invoices_distinct)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct payments with ``invoice_id`` and ``link_by`` (id, po or null)."""
        return self.payments_by_reference.join(self.linked_references, "reference_key", "left").drop("reference_key")

    @cached_property
    def payments_by_reference(self) -> DataFrame:
        return payments_by_reference(self.tables.payments, self.config)

    @cached_property
    def linked_references(self) -> DataFrame:
        """What references name, where that links to an invoice (a light plan of its own)."""
        ids = self.invoice_first.select("invoice_id")
        return linked_references(self.tables.payments, ids, self.po_targets, self.config)

    @cached_property
    def linked_invoice_ids(self) -> DataFrame:
        """Invoice ids some payment links to, once for each reference that names them."""
        return self.linked_references.select("invoice_id")

    @cached_property
    def linked_payments(self) -> DataFrame:
        """Linked distinct payments (``seq``, payment columns with ``paid_currency``
        and ``paid_amount``) with their invoice's lowest-seq row values."""
        inv = self.invoice_first.select(
            "invoice_id",
            "vendor",
            "po_number",
            "invoice_date",
            "due_date",
            F.col("currency").alias("invoice_currency"),
            F.col("amount").alias("invoice_amount"),
        )
        pay = self.payments_by_reference.withColumnsRenamed({"currency": "paid_currency", "amount": "paid_amount"})
        return pay.join(inv.join(self.linked_references, "invoice_id"), "reference_key").drop("reference_key")

    # -- notes -------------------------------------------------------------
    @cached_property
    def routed_notes(self) -> DataFrame:
        return note_ops.route_notes(self.tables.notes, self.config)

    @cached_property
    def note_candidates(self) -> DataFrame:
        return note_ops.note_candidates(self.invoice_first, self.routed_notes, note_ops.vendor_tokens(self.tables.invoices))

    @cached_property
    def attached_notes(self) -> DataFrame:
        return note_ops.attach_notes(self.note_candidates)

    # -- cases -------------------------------------------------------------
    @cached_property
    def annotated_invoices(self) -> DataFrame:
        return case_ops.annotated_invoices(self.attached_notes)

    @cached_property
    def referenced_invoices(self) -> DataFrame:
        return case_ops.referenced_invoices(self.annotated_invoices, self.linked_references)

    @cached_property
    def payment_cases(self) -> DataFrame:
        return case_ops.cases_by_reference(self.payments_by_reference, self.referenced_invoices.where(case_ops.is_referenced()))

    @cached_property
    def cases(self) -> DataFrame:
        with_po = self.tables.payments.where(po_ref(F.col("reference"), self.config.po_digits).isNotNull())
        po_references = linked_references(with_po, self.invoice_first.select("invoice_id"), self.po_targets, self.config)
        return case_ops.all_cases(self.payments_by_reference, case_ops.invoices_by_reference(self.annotated_invoices, po_references))

    @cached_property
    def classified(self) -> DataFrame:
        """Cases with status, remaining balance, similarity, confidence and explanation."""
        return classify_cases(self.cases, self.config)

    # -- records -----------------------------------------------------------
    @cached_property
    def classified_payment_cases(self) -> DataFrame:
        return classify_cases(self.payment_cases, self.config)

    @cached_property
    def payment_records(self) -> DataFrame:
        """Records of paid invoices and orphan payments."""
        return record_ops.payment_records(self.classified_payment_cases, self.config)

    @cached_property
    def summaries(self) -> DataFrame:
        """All output records without their explanations, which are not built."""
        paid = record_ops.payment_records(self.classified_payment_cases.drop("explanation"), self.config)
        cols = record_ops.RECORD_COLUMNS[:-1]
        return paid.select(*cols).unionByName(self.unpaid_records.select(*cols))

    @cached_property
    def unpaid_records(self) -> DataFrame:
        return record_ops.unpaid_records(
            self.invoice_first.select("invoice_id"), self.linked_invoice_ids,
            self.payment_records.schema["payment_seq"].dataType, self.config,
        )

    @cached_property
    def invoice_records(self) -> DataFrame:
        cols = record_ops.RECORD_COLUMNS + ["first_key"]
        paid = record_ops.payment_records(self.classified_payment_cases.where(record_ops.is_linked()), self.config).select(*cols)
        return paid.unionByName(self.unpaid_records.select(*cols))

    @cached_property
    def orphan_records(self) -> DataFrame:
        return record_ops.orphan_records(self.links.where(F.col("invoice_id").isNull()), self.config)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Status, balance and number of payments of every record, without Python work or texts."""
        unpaid = record_ops.unpaid_outcomes(self.invoice_first.select("invoice_id"), self.linked_invoice_ids)
        return record_ops.payment_outcomes(self.judged_payment_cases).unionByName(unpaid)

    @cached_property
    def invoice_outcomes(self) -> DataFrame:
        """:attr:`outcomes` of the invoices, with their ``vendor`` and ``currency``."""
        paid = record_ops.payment_outcomes(self.judged_payment_cases.where(record_ops.is_linked()), "vendor", "invoice_currency")
        unpaid = record_ops.unpaid_outcomes(self.invoice_first.select("invoice_id", "vendor", "currency"), self.linked_invoice_ids)
        return paid.withColumnRenamed("invoice_currency", "currency").unionByName(unpaid)

    @cached_property
    def judged_payment_cases(self) -> DataFrame:
        """Payment cases with status and balance only."""
        return self.payment_cases.withColumn("status", case_status(self.config)).withColumn("remaining_balance", remaining_balance())

    @cached_property
    def record_count(self) -> Column:
        """Number of records as a scalar: distinct invoices plus orphan payments."""
        orphans = self.links.where(F.col("invoice_id").isNull())
        rows = self.invoice_first.select(F.lit(1).alias("n")).union(orphans.select(F.lit(1)))
        return rows.agg(F.count("n")).scalar()

    @cached_property
    def confidences(self) -> DataFrame:
        """Confidence of every case, from invoices and payments alone."""
        scored = self.linked_payments.withColumn("similarity", name_similarity(F.col("vendor"), F.col("payer_name")))
        linked = scored.select(F.col("seq").alias("payment_seq"), "invoice_id", match_confidence(config=self.config).alias("confidence"))
        low = F.lit(self.config.unlinked_confidence).cast("double").alias("confidence")
        orphans = self.links.where(F.col("invoice_id").isNull()).select(F.col("seq").alias("payment_seq"), "invoice_id", low)
        unpaid = self.invoice_first.join(self.linked_invoice_ids, "invoice_id", "left_anti").select("invoice_id", low)
        return linked.unionByName(orphans).unionByName(unpaid, allowMissingColumns=True)

    @cached_property
    def accepted_replies(self) -> DataFrame | None:
        if self.tables.rewrite_replies is None:
            return None
        return rewrite_ops.accepted_replies(self.tables.rewrite_replies)

    def records(self, with_rewrites: bool = True) -> DataFrame:
        """All output records; the accepted rewrite replaces the explanation."""
        records = record_ops.payment_records(self.classified, self.config)
        if with_rewrites and self.accepted_replies is not None:
            records = record_ops.apply_rewrites(records, self.accepted_replies)
        return records.select(*record_ops.RECORD_COLUMNS)

    def store_cases(self, spark: SparkSession) -> None:
        """Write the classified cases once, so that rewrite requests and records don't each build them anew."""
        needed = ["payment_seq", "payment_id", "invoice_id", "status", "remaining_balance", "confidence", "explanation", "note_text"]
        self.classified, _ = materialize(self.classified.select(*needed), spark, "classified-cases")

    @cached_property
    def rewrite_requests(self) -> DataFrame:
        return rewrite_ops.rewrite_requests(self.classified)
