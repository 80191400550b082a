"""Alerts for invoices that pass their due date without a payment, from the payment stream.

The clock is the day of the latest arrival read so far. A payment that arrives on or
before the due date clears its invoice. When the clock moves on, the invoices that
fell due in between are compared with the cleared ones, and those left are reported.

Payments come in the order of their arrival, so all that could clear an invoice have
been read by then. What a batch clears and where it leaves the clock is kept beside
the checkpoint under the batch's number. A batch that runs again after a stop
replaces its own rows, and each due date is looked at by one batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.operators.dedup import dedup_rows, first_row_per_key
from remitmatch.operators.linking import link_payments, po_winners, with_references
from remitmatch.plans.keyed_table import folder_exists
from remitmatch.session import materialize, remove_scratch
from remitmatch.streaming.arrivals import payment_stream, read_batch_output, run_to_end, write_batch_output

ALERT_COLUMNS = "invoice_id string, vendor string, due_date date, currency string, amount decimal(18,2)"


def run_overdue_alerts(spark: SparkSession, source_dir: str, invoices: DataFrame, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, config: ReconConfig = DEFAULT_CONFIG) -> None:
    """Read the payments available in ``source_dir`` and append alerts to ``out_dir``.

    ``invoices`` is fixed when the stream first starts. Safe to call again after a stop.
    """
    opened, cleared, clocks = (f"{checkpoint_dir}-{n}" for n in ("invoices", "cleared", "clocks"))
    if not folder_exists(spark, f"{opened}/_SUCCESS"):
        first_row_per_key(invoices, "invoice_id").select("invoice_id", "vendor", "due_date", "currency", "amount").write.mode("overwrite").parquet(opened)
    known = spark.read.parquet(opened)
    due = known.select("invoice_id", "due_date")
    pos, pos_path = materialize(po_winners(dedup_rows(invoices)).join(due, "invoice_id"), spark, "stream-pos")

    def process(batch: DataFrame, batch_id: int) -> None:
        today = batch.agg(F.max(F.to_date("received_at"))).first()[0]
        if today is None:
            return
        before = read_batch_output(spark, clocks, "day date").where(F.col("batch_id") < batch_id).agg(F.max("day")).first()[0]
        write_batch_output(spark.range(1).select(F.lit(today).alias("day")), clocks, batch_id)
        unsettled = F.lit(True) if before is None else F.col("due_date") >= F.lit(before)
        links = link_payments(with_references(batch, config=config), due, pos)
        in_time = links.where(unsettled & (F.to_date("received_at") <= F.col("due_date")))
        write_batch_output(in_time.select("invoice_id", "due_date").distinct(), cleared, batch_id)
        fell_due = unsettled & (F.col("due_date") < F.lit(today))
        paid = read_batch_output(spark, cleared, "invoice_id string, due_date date").where(fell_due & (F.col("batch_id") <= batch_id))
        write_batch_output(known.where(fell_due).join(paid, "invoice_id", "left_anti"), out_dir, batch_id)

    try:
        run_to_end(payment_stream(spark, source_dir, files_per_batch), process, checkpoint_dir)
    finally:
        remove_scratch(spark, pos_path)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts with their deadline, ``alert_at``."""
    return read_batch_output(spark, out_dir, ALERT_COLUMNS).drop("batch_id").withColumn("alert_at", F.date_add("due_date", 1).cast("timestamp"))
