"""Explanation rewrites change wording only, and a bad reply affects only
its own batch."""

from pyspark.sql import functions as F

from remitmatch.operators import rewrite
from remitmatch.plans import reconcile
from remitmatch.plans.reconcile import Reconciler, classify_cases

from sample import SAMPLE_CONFIG, sample_tables


def _requests(spark):
    return Reconciler(sample_tables(spark), SAMPLE_CONFIG).rewrite_requests


def test_requests_have_keys_and_empty_notes(spark):
    rows = {r.key: r for r in _requests(spark).collect()}
    assert rows["PAY-9010"].note_text == ""
    assert rows["PAY-9001"].note_text.startswith("Transfer for INV-1001")
    assert all(r.rule_reason for r in rows.values())


def test_failed_and_malformed_batches_are_discarded(spark):
    def flaky(batch):
        keys = [r["key"] for r in batch]
        if "PAY-9001" in keys:
            raise TimeoutError("no answer")
        if "PAY-9003" in keys:
            return [{"key": "PAY-9003"}]  # malformed: no explanation
        return [{"key": k, "explanation": f"plain {k}"} for k in keys if k != "PAY-9005"]

    replies = rewrite.rewrite_batches(_requests(spark).repartition(1).orderBy("key"), flaky, batch_size=3)
    accepted = {r.key: r.explanation for r in rewrite.accepted_replies(replies).collect()}
    assert "PAY-9001" not in accepted and "PAY-9003" not in accepted and "PAY-9005" not in accepted
    assert accepted["PAY-9010"] == "plain PAY-9010"


def test_merge_falls_back_per_case_and_never_changes_status(spark):
    replies = spark.createDataFrame(
        [(1, 0, "PAY-9001", "friendly text", "ok"), (1, 1, "NOPE", "ignored", "ok"),
         (2, 0, None, None, "error"), (3, 0, "PAY-9002", "first", "ok"), (3, 1, "PAY-9002", "second", "ok"),
         (4, 0, "PAY-9003", "x", "ok"), (4, 1, None, "bad item", "ok")],
        "batch_id bigint, item_no int, key string, explanation string, batch_status string",
    )
    reqs = _requests(spark)
    merged = {r.key: r for r in rewrite.merge_rewrites(reqs, rewrite.accepted_replies(replies)).collect()}
    base = {r.key: r for r in reqs.collect()}
    assert merged["PAY-9001"].explanation == "friendly text" and merged["PAY-9001"].rewritten
    assert merged["PAY-9002"].explanation == "second"
    assert merged["PAY-9003"].explanation == base["PAY-9003"].rule_reason and not merged["PAY-9003"].rewritten
    assert all(merged[k].status == base[k].flag for k in base)


def test_template_rewriter_round_trip(spark):
    replies = rewrite.rewrite_batches(_requests(spark), rewrite.template_rewriter)
    assert replies.where(F.col("batch_status") != "ok").count() == 0
    assert replies.count() == _requests(spark).count()


def test_requests_and_records_share_the_stored_cases(spark, monkeypatch):
    """With a rewriter, cases are classified once for both."""
    expected = sorted(map(str, Reconciler(sample_tables(spark), SAMPLE_CONFIG).records().collect()))
    calls = []
    monkeypatch.setattr(reconcile, "classify_cases", lambda *args: calls.append(1) or classify_cases(*args))
    run = Reconciler(sample_tables(spark), SAMPLE_CONFIG)
    run.store_cases(spark)
    assert run.rewrite_requests.count() >= len(expected)
    assert sorted(map(str, run.records().collect())) == expected
    assert len(calls) == 1
