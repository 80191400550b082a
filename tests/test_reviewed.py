"""Reviewed reconciliation and its audit trail."""

import os

import pytest
from pyspark.sql import functions as F

from remitmatch.operators.records import RECORD_COLUMNS
from remitmatch.plans import jobs, reviewed
from remitmatch.plans import reference_sql as ref
from remitmatch.sources.tables import read_tables

from helpers import assert_same_rows, duckdb_rows, rows_of


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_equal_reference_sql(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    assert_same_rows(rows_of(reviewed.review_audit_trail(spark, folder)), duckdb_rows(folder, ref.REVIEW_AUDIT_TRAIL_SQL))
    records = reviewed.reconcile_reviewed(spark, folder)
    assert_same_rows(rows_of(records.drop("confidence")), duckdb_rows(folder, ref.RECONCILE_REVIEWED_SQL))


def files_of(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_new_verdicts_change_only_the_records_they_touch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    tables = read_tables(spark, folder)
    decisions = tables.review_decisions
    state = str(tmp_path / "state")
    none = rows_of(reviewed.reconcile_with_reviews(spark, with_decisions(tables, decisions.limit(0)), state, buckets=40).select(*RECORD_COLUMNS, "review_state"))
    automatic = rows_of(jobs.reconciler(spark, folder).records(with_rewrites=False).withColumn("review_state", F.lit("open")))
    assert_same_rows(none, automatic)
    before = files_of(f"{state}/records")
    last = decisions.orderBy(F.desc("decision_id")).limit(1)
    reviewed.reconcile_with_reviews(spark, with_decisions(tables, last), state, buckets=40)
    changed = before - files_of(f"{state}/records")
    assert 1 <= len(changed) <= 3
    rest = reviewed.reconcile_with_reviews(spark, with_decisions(tables, decisions.where(F.col("decision_id") < last.first()["decision_id"])), state, buckets=40)
    assert_same_rows(rows_of(rest.drop("explanation").select("payment_seq", *RECORD_COLUMNS[:-1], "review_state")), rows_of(reviewed.reconcile_reviewed(spark, folder)))


def test_review_states_come_with_the_records(spark, data_root, tmp_path):
    """The stored links are read for the cases and for the unpaid invoices, not once more for the states."""
    tables = read_tables(spark, f"{data_root}/sf0.001")
    verdicts = reviewed.update_verdicts(spark, str(tmp_path / "verdicts"), tables.review_decisions)
    records = reviewed.ReviewedReconciler(tables, verdicts).reviewed_records
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line and "link_by#" in line]
    assert len(scans) == 2


def with_decisions(tables, decisions):
    return reviewed.Tables(tables.invoices, tables.payments, tables.notes, None, decisions)
