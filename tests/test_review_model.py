"""The link score learned from verdicts builds its cases once. All rows are made up for the test."""

import datetime as dt
from dataclasses import replace

import pytest

from remitmatch.plans import jobs
from remitmatch.plans.reconcile import Reconciler

from sample import INVOICE_DDL, NOTE_DDL, PAYMENT_DDL, invoice, payment


@pytest.fixture(scope="module")
def reviewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reviewed"))
    ids = range(80)
    verdicts = [(i, f"PAY-{i}", f"INV-{i:08d}", "accept" if i % 3 else "reject", dt.datetime(2025, 2, 1), "r") for i in ids]
    for name, rows, ddl in (
        ("invoices", [invoice(f"INV-{i:08d}", f"Vendor {i}", 100, seq=i) for i in ids], INVOICE_DDL),
        ("payments", [payment(f"PAY-{i}", f"Vendor {i}", 100 if i % 3 else 40, f"INV-{i:08d}", seq=i) for i in ids],
         PAYMENT_DDL.replace("received_at timestamp", "received_at timestamp_ntz")),
        ("notes", [], NOTE_DDL),
        ("review_decisions", verdicts, "decision_id long, payment_id string, invoice_id string, decision string, decided_at timestamp, reviewer string"),
    ):
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_scores_read_stored_features(spark, reviewed):
    scores = jobs.calibrate_confidence(spark, reviewed)
    assert scores.count() == 80
    assert not [file for file in scores.inputFiles() if "payments.parquet" in file]


def test_report_reads_stored_links(spark, reviewed):
    report = jobs.calibration_report(spark, reviewed)
    assert report.first().holdout_cases > 0
    assert not [file for file in report.inputFiles() if "payments.parquet" in file]


def test_report_reconciles_payments_with_verdicts_only(spark, reviewed, monkeypatch):
    tables = jobs.reconciler(spark, reviewed).tables
    some = replace(tables, review_decisions=tables.review_decisions.where("decision_id < 60"))
    monkeypatch.setattr(jobs, "reconciler", lambda *_: Reconciler(some))
    seen, fit = [], jobs._link_model
    monkeypatch.setattr(jobs, "_link_model", lambda r: seen.append(r.tables.payments.count()) or fit(r))
    assert jobs.calibration_report(spark, reviewed).first().holdout_cases > 0
    assert seen == [60]
