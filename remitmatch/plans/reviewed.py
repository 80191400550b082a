"""Reconciliation with the reviewers' verdicts applied.

Two tables carry the review from run to run. The verdicts table holds the latest
verdict on each payment id; new decisions are merged into it, in any order and as
often as they come. The records table holds the records that follow from it; a run
replaces those that changed and leaves the others' files alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitmatch.config import DEFAULT_CONFIG, ReconConfig
from remitmatch.operators.cases import payment_cases
from remitmatch.operators.records import RECORD_COLUMNS, payment_records
from remitmatch.plans.keyed_table import merge, read_table, table_exists
from remitmatch.plans.reconcile import Reconciler
from remitmatch.session import materialize, scratch_dir
from remitmatch.sources.tables import Tables, read_tables

OPEN, APPROVED, REJECTED = "open", "approved", "rejected"
BUCKETS = 16


def state_after(decision: Column) -> Column:
    return F.when(decision == "accept", APPROVED).otherwise(REJECTED)


def _merged(spark: SparkSession, path: str, rows: DataFrame, key: Column, buckets: int, delete_missing: bool = False) -> DataFrame:
    merge(spark, path, rows, key, delete_missing, buckets)
    # A table that never held a row has no files.
    return read_table(spark, path).select(*rows.columns) if table_exists(spark, path) else spark.createDataFrame([], rows.schema)


def update_verdicts(spark: SparkSession, path: str, decisions: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge decisions into the verdicts table at ``path`` and return the table.

    The latest decision on a payment id counts, of equally late ones that with the highest id.
    """
    time = F.struct("decided_at", "decision_id")
    latest = decisions.groupBy("payment_id").agg(F.max_by(F.struct("decision", "invoice_id", "reviewer", "decided_at", "decision_id"), time).alias("v")).select(
        "payment_id", "v.*")
    if table_exists(spark, path):
        known = read_table(spark, path).select("payment_id", time.alias("known"))
        latest = latest.join(known, "payment_id", "left").where(F.col("known").isNull() | (time > F.col("known"))).drop("known")
    return _merged(spark, path, latest, F.col("payment_id"), buckets)


class ReviewedReconciler(Reconciler):
    """The pipeline with ``verdicts``, one for each payment id, in place of the automatic links they judge."""

    def __init__(self, tables: Tables, verdicts: DataFrame, config: ReconConfig = DEFAULT_CONFIG):
        super().__init__(tables, config)
        self.verdicts = verdicts

    @cached_property
    def links(self) -> DataFrame:
        """Distinct payments with their ``invoice_id``, and the ``decision`` on them if there is one.

        Written once, since records, review states and unpaid invoices all start from them.
        """
        known = self.invoice_first.select(F.col("invoice_id").alias("known_id"))
        named = F.when(F.col("decision") == "accept", F.col("invoice_id"))
        judged = self.verdicts.select("payment_id", "decision", named.alias("named_id")).join(known, F.col("named_id") == F.col("known_id"), "left")
        links = super().links.join(judged.drop("named_id"), "payment_id", "left")
        reviewed = F.col("decision").isNotNull()
        resolved = links.withColumns({
            "invoice_id": F.when(reviewed, F.col("known_id")).otherwise(F.col("invoice_id")),
            "link_by": F.when(~reviewed, F.col("link_by")).when(F.col("known_id").isNotNull(), "review"),
        }).drop("known_id")
        return materialize(resolved, links.sparkSession, "reviewed-links")[0]

    @cached_property
    def payment_cases(self) -> DataFrame:
        return payment_cases(self.links, self.annotated_invoices, "decision")

    @cached_property
    def linked_invoice_ids(self) -> DataFrame:
        return self.links.where("invoice_id is not null").select("invoice_id").distinct()

    @cached_property
    def reviewed_records(self) -> DataFrame:
        """One record per invoice and per unlinked payment, with ``payment_seq`` (the latter's) and ``review_state``."""
        state = F.when(F.bool_or(F.col("decision").isNull()), OPEN).when(F.bool_or(F.col("decision") != "accept"), REJECTED).otherwise(APPROVED)
        cols = ["payment_seq", *RECORD_COLUMNS]
        paid = payment_records(self.classified_payment_cases, self.config, review_state=state).withColumn(
            "payment_seq", F.when(F.col("invoice_id").isNull(), F.col("payment_seq")))
        return paid.select(*cols, "review_state").unionByName(self.unpaid_records.select(*cols).withColumn("review_state", F.lit(OPEN)))


def record_key() -> Column:
    return F.when(F.col("invoice_id").isNotNull(), F.concat(F.lit("invoice:"), "invoice_id")).otherwise(F.concat(F.lit("payment:"), F.col("payment_seq").cast("string")))


def reconcile_with_reviews(spark: SparkSession, tables: Tables, state_dir: str, buckets: int = BUCKETS, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Take in ``tables.review_decisions``, bring the records in ``state_dir`` up to date and return them.

    Decisions of earlier runs are kept there and need not be given again.
    """
    verdicts = update_verdicts(spark, f"{state_dir}/verdicts", tables.review_decisions, buckets)
    records = ReviewedReconciler(tables, verdicts, config).reviewed_records
    return _merged(spark, f"{state_dir}/records", records, record_key(), buckets, delete_missing=True)


def reconcile_reviewed(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Records of the tables in ``data_dir`` with all verdicts applied, without explanations."""
    records = reconcile_with_reviews(spark, read_tables(spark, data_dir), state_dir or scratch_dir(spark, "reviews"))
    return records.select("payment_seq", *[c for c in RECORD_COLUMNS if c != "explanation"], "review_state")


def audit_trail(decisions: DataFrame, links: DataFrame, invoice_ids: DataFrame) -> DataFrame:
    """Every decision with the payment's state and invoice before and after it.

    The first decision on a payment id finds the automatic link of its first row
    in ``links``; each later one finds what the decision before it left.
    """
    accepted = F.when(F.col("decision") == "accept", F.col("invoice_id"))
    known = invoice_ids.select(F.col("invoice_id").alias("invoice_after")).distinct()
    judged = decisions.withColumn("named_id", accepted).drop("invoice_id").join(known, F.col("named_id") == F.col("invoice_after"), "left")
    first = links.join(decisions.select("payment_id").distinct(), "payment_id", "left_semi").groupBy("payment_id").agg(
        F.min_by(F.struct("invoice_id"), "seq").alias("automatic"))
    steps = Window.partitionBy("payment_id").orderBy("decided_at", "decision_id")
    before = F.lag(F.struct(state_after(F.col("decision")).alias("state"), F.col("invoice_after").alias("invoice_id"))).over(steps)
    chained = judged.withColumn("before", before).join(first, "payment_id", "left")
    return chained.select(
        "decision_id", "payment_id", "decided_at", "reviewer", "decision", F.coalesce("before.state", F.lit(OPEN)).alias("state_before"),
        state_after(F.col("decision")).alias("state_after"),
        F.when(F.col("before").isNull(), F.col("automatic.invoice_id")).otherwise(F.col("before.invoice_id")).alias("invoice_before"), "invoice_after",
    ).withColumn("link_changed", ~F.col("invoice_before").eqNullSafe(F.col("invoice_after")))


def review_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of all decisions in ``data_dir``."""
    r = Reconciler.from_dir(spark, data_dir)
    return audit_trail(r.tables.review_decisions, r.links, r.invoice_first)
