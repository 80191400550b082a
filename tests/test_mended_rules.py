"""Candidates, rewriter batches, column binding and plans that do no more than their result needs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from remitmatch.operators.candidates import orphan_candidates
from remitmatch.operators.notes import first_vendor_note
from remitmatch.operators.quality import INVOICE_ID_RULE
from remitmatch.operators.rewrite import rewrite_batches
from remitmatch.plans import jobs


def test_closer_name_on_a_later_invoice_wins(spark):
    orphans = spark.createDataFrame([(1, "P1", "Nova Steel Works", "EUR", 5), (2, "P2", "Quite Other", "EUR", 5), (3, "P3", None, None, None)],
                                    "seq long, payment_id string, payer_name string, currency string, amount int")
    unpaid = spark.createDataFrame([("I1", "Nova Paper", "EUR", 5, 1), ("I2", "Nova Steel Work", "EUR", 5, 2), ("I3", "Nova Steel Works", "USD", 5, 3)],
                                   "invoice_id string, vendor string, currency string, amount int, seq long")
    got = {r["payment_id"]: r["invoice_id"] for r in orphan_candidates(orphans, unpaid).collect()}
    assert got == {"P1": "I2", "P2": None, "P3": None}


def test_names_without_a_common_word_are_compared(spark):
    # The names are misspelt on purpose.
    names = [("ceglolw orks", "ceglol works"), ("mystomfarms", "mystom farms"), ("Nvoa Stel", "Nova Steel"), (" ", " "), ("Quite Other", "Nova Steel")]
    orphans = spark.createDataFrame([(i, f"P{i}", payer, "EUR", i) for i, (payer, _) in enumerate(names)],
                                    "seq long, payment_id string, payer_name string, currency string, amount int")
    unpaid = spark.createDataFrame([(f"I{i}", vendor, "EUR", i, i) for i, (_, vendor) in enumerate(names)],
                                   "invoice_id string, vendor string, currency string, amount int, seq long")
    got = {r["payment_id"]: r["invoice_id"] for r in orphan_candidates(orphans, unpaid).collect()}
    assert got == {"P0": "I0", "P1": "I1", "P2": "I2", "P3": None, "P4": None}


def test_a_failed_call_loses_one_batch_only(spark):
    requests = spark.range(25_000).select(F.format_string("K%05d", "id").alias("key"), F.lit("Matched").alias("flag"), F.lit("r").alias("rule_reason"), F.lit("").alias("note_text")).coalesce(1)

    def rewriter(batch):
        if any(r["key"] == "K12345" for r in batch):
            raise TimeoutError
        return [{"key": r["key"], "explanation": "x"} for r in batch] + [{"key": "unknown", "explanation": "x"}]

    replies = rewrite_batches(requests, rewriter, batch_size=40).cache()
    assert replies.where("batch_status <> 'ok'").count() == 1
    assert 25_000 - 40 <= replies.where("batch_status = 'ok'").count() < 25_000
    assert replies.groupBy("batch_id").count().where("count > 40").count() == 0


def test_first_vendor_note_with_a_one_letter_word(spark):
    routed = spark.createDataFrame([(3, "a", "vendor", "An Axe"), (1, "a", "vendor", "the AXE"), (2, "a", "po", "axe")], "seq long, source string, scope string, text string")
    tokens = spark.createDataFrame([("x",), ("axe",), ("an",), ("zz",)], "token string")
    assert {r["token"]: r["note"]["seq"] for r in first_vendor_note(routed, tokens).collect()} == {"x": 1, "axe": 1, "an": 3}


@pytest.mark.parametrize("job", ["status_counts", "vendor_exposure", "orphan_records"])
def test_no_python_for_counts_and_orphans(spark, data_root, job):
    plan = getattr(jobs, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" not in plan


def test_confidence_reads_no_notes(spark, data_root):
    files = jobs.match_confidence(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("notes" in f for f in files)


def test_summary_counts_its_records(spark, data_root):
    rows = jobs.review_summary(spark, f"{data_root}/sf0.001").collect()
    assert {r["record_count"] for r in rows} == {len(rows)}


def test_exploratory_classification_has_a_status_for_every_row(spark, data_root):
    rows = jobs.classify_exploratory(spark, f"{data_root}/sf0.001")
    joined = jobs.notes_fanout_join(spark, f"{data_root}/sf0.001")
    assert rows.count() == joined.count() > 0 and rows.where("status is null").count() == 0


def test_ids_with_a_trailing_line_break_fail_the_check(spark):
    ids = spark.createDataFrame([("INV-00000001",), ("INV-00000001\n",)], "id string")
    assert [r[0] for r in ids.select(F.col("id").rlike(INVOICE_ID_RULE)).collect()] == [True, False]
