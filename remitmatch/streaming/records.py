"""Streaming reconciliation: the records table kept current as payments arrive.

Invoices, notes and rewrite replies are fixed; their lookups (annotated
invoices, PO targets, accepted rewrites) are materialised once. The records
table starts with every invoice unpaid. Each batch classifies its new
payments, appends their cases, recomputes the records of the invoices (and
orphan payment ids) it touched from all their cases so far, and merges them
into the records table. Once the whole input has arrived the table equals the
batch reconciliation, whatever the batch sizes and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.operators import cases as case_ops
from remitmatch.operators import records as record_ops
from remitmatch.operators.linking import link_payments, with_references
from remitmatch.plans.keyed_table import DEFAULT_BUCKETS, table_exists
from remitmatch.plans.reconcile import Reconciler, classify_cases
from remitmatch.plans.records_table import merge_records, read_records_table, write_records_table
from remitmatch.session import materialize, remove_scratch
from remitmatch.sources.tables import PAYMENT_COLUMNS, Tables
from remitmatch.streaming.arrivals import (
    STREAM_SCHEMA,
    new_distinct_rows,
    payment_stream,
    run_to_end,
    write_batch_output,
)


def _with_rewrites(records: DataFrame, accepted: DataFrame | None) -> DataFrame:
    if accepted is not None:
        records = record_ops.apply_rewrites(records, accepted)
    return records.select(*record_ops.RECORD_COLUMNS)


def run_reconcile_stream(spark: SparkSession, source_dir: str, invoices: DataFrame, notes: DataFrame,
                         replies: DataFrame | None, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, config: ReconConfig = DEFAULT_CONFIG,
                         buckets: int = DEFAULT_BUCKETS) -> None:
    """Run the records stream over everything available in ``source_dir``.

    Writes ``<out>/kept`` (distinct payment rows), ``<out>/cases`` (classified
    payment cases) and ``<out>/records`` (the records table of ``buckets``
    partitions, the same number in every run).
    """
    kept, cases_path, records_path = (f"{out_dir}/{n}" for n in ("kept", "cases", "records"))
    no_payments = spark.createDataFrame([], STREAM_SCHEMA)
    static = Reconciler(Tables(invoices, no_payments, notes, replies), config)
    annotated, annotated_path = materialize(static.annotated_invoices, spark, "stream-invoices")
    ids = annotated.select("invoice_id")
    pos, pos_path = materialize(static.po_targets, spark, "stream-pos")
    scratch = [annotated_path, pos_path]
    accepted = None
    if static.accepted_replies is not None:
        accepted, replies_path = materialize(static.accepted_replies, spark, "stream-rewrites")
        scratch.append(replies_path)

    if not table_exists(spark, records_path):
        none_paid = ids.where(F.lit(False))
        initial = record_ops.unpaid_records(ids, none_paid, STREAM_SCHEMA["seq"].dataType, config)
        write_records_table(_with_rewrites(initial, accepted), records_path, buckets)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_rows(spark, batch, batch_id, kept)
        write_batch_output(new, kept, batch_id)
        fresh = spark.read.parquet(kept).where(F.col("batch_id") == batch_id).select(*PAYMENT_COLUMNS, "seq")
        links = link_payments(with_references(fresh, config=config), ids, pos)
        classified = classify_cases(case_ops.payment_cases(links, annotated), config).drop("similarity")
        write_batch_output(classified, cases_path, batch_id)

        all_cases = spark.read.parquet(cases_path).where(F.col("batch_id") <= batch_id).drop("batch_id")
        mine = spark.read.parquet(cases_path).where(F.col("batch_id") == batch_id)
        hit_invoices = mine.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
        hit_orphans = mine.where(F.col("invoice_id").isNull()).select("payment_id").distinct()
        touched = all_cases.where(F.col("invoice_id").isNotNull()).join(hit_invoices, "invoice_id", "left_semi").unionByName(
            all_cases.where(F.col("invoice_id").isNull()).join(hit_orphans, "payment_id", "left_semi")
        )
        merge_records(spark, records_path, _with_rewrites(record_ops.payment_records(touched, config), accepted), buckets=buckets)

    try:
        run_to_end(payment_stream(spark, source_dir, files_per_batch), process, checkpoint_dir)
    finally:
        for path in scratch:
            remove_scratch(spark, path)


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_records_table(spark, f"{out_dir}/records")
