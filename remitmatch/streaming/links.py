"""Streaming payment links: each newly arrived distinct payment with the
invoice it links to (by id, else by PO), appended to a links table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.operators.dedup import dedup_rows, first_row_per_key
from remitmatch.operators.linking import link_payments, po_winners, with_references
from remitmatch.session import materialize, remove_scratch
from remitmatch.sources.tables import PAYMENT_COLUMNS
from remitmatch.streaming.arrivals import new_distinct_rows, payment_stream, run_to_end, write_batch_output

LINK_COLUMNS = ["seq", "payment_id", "invoice_id", "link_by"]


def run_payment_links(spark: SparkSession, source_dir: str, invoices: DataFrame, out_dir: str,
                      checkpoint_dir: str, files_per_batch: int = 1, config: ReconConfig = DEFAULT_CONFIG) -> None:
    """Run the links stream over everything available in ``source_dir``.

    ``invoices`` is a fixed lookup; its id and PO tables are materialised
    once. ``out_dir`` receives the kept payment rows with their link. Safe to
    call again after a stop: it resumes from ``checkpoint_dir``.
    """
    ids, ids_path = materialize(first_row_per_key(invoices, "invoice_id").select("invoice_id"), spark, "stream-ids")
    pos, pos_path = materialize(po_winners(dedup_rows(invoices)), spark, "stream-pos")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_rows(spark, batch, batch_id, out_dir)
        links = link_payments(with_references(new, config=config), ids, pos)
        write_batch_output(links.select(*PAYMENT_COLUMNS, "seq", "invoice_id", "link_by"), out_dir, batch_id)

    try:
        run_to_end(payment_stream(spark, source_dir, files_per_batch), process, checkpoint_dir)
    finally:
        remove_scratch(spark, ids_path)
        remove_scratch(spark, pos_path)


def read_links(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*LINK_COLUMNS)
