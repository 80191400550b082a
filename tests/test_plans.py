"""Plan checks: the reconciliation plans contain no nested-loop or cartesian
joins, Python runs only for the similarity score, and filters reach the
Parquet scan."""

import os
import re

from remitmatch.operators.cases import CASE_COLUMNS
from remitmatch.operators.classify import case_status
from remitmatch.plans import jobs
from remitmatch.plans.reconcile import Reconciler

from sample import SAMPLE_CONFIG, SAMPLE_INVOICES, SAMPLE_PAYMENTS, invoice, payment, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_plan_has_no_nested_loops(spark, data_root):
    plan = _plan(jobs.reconciliation_records(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan


def test_note_matching_plan_has_no_nested_loops(spark, data_root):
    plan = _plan(jobs.notes_by_vendor(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scans_prune_columns(spark, data_root):
    plan = _plan(jobs.reference_forms(spark, os.path.join(data_root, "sf0.001")))
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan) == ["reference:string"]


def test_whole_payments_are_shuffled_twice(spark, data_root):
    """Once as read; the same shuffle serves to drop repeated rows and to join them with what their references name.
    The second is that of their finished records, which have other columns."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = jobs.reconciliation_records(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
        text = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert len(inputs) > 10
    assert sum("payer_name#" in columns and "reference#" in columns and "status#" not in columns for columns in inputs) == 1


def test_unpaid_cases_read_no_table_again(spark):
    """They come from the same shuffled invoices and references as the payments' cases."""
    r = Reconciler(tables(spark, SAMPLE_INVOICES, SAMPLE_PAYMENTS[:2]), SAMPLE_CONFIG)

    def scans(df):
        df.collect()
        return len(re.findall(r"(?:Scan ExistingRDD|LocalTableScan)", _plan(df).split("== Initial Plan ==")[0]))

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert scans(r.cases.select(*CASE_COLUMNS)) <= scans(r.payment_cases.select(*CASE_COLUMNS))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_whole_invoices_are_shuffled_by_id_alone(spark, data_root):
    """Until payments are joined to them. POs and vendor words meet their notes beside the id only."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = jobs.build_cases(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
        text = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)", text)
    keys = {re.sub(r"#\d+L?", "", key) for columns, key in exchanges if "vendor#" in columns and "due_date#" in columns}
    assert keys == {"invoice_id", "_inv_key"}


def test_summary_builds_no_explanations(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    whole = Reconciler.from_dir(spark, folder).records(with_rewrites=False).drop("explanation")
    assert "explanation" in _plan(whole)
    assert "explanation" not in _plan(jobs.review_summary(spark, folder))


def test_invoice_rows_are_shuffled_once_for_their_records(spark, data_root):
    """And a vendor's exposure needs no second look at them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.invoice_records, jobs.vendor_exposure):
            query = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
            text = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
            whole = [node for node in text.split("\n\n") if ") Scan parquet" in node and "vendor#" in node and "due_date#" in node]
            assert whole and not any("PushedFilters: [Is" in node for node in whole)
            columns = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
            # The group's own key is enough; no other column repeats it.
            assert not any("_g#" in c or "first_key#" in c for c in columns)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_are_searched_once_for_a_status(spark):
    r = Reconciler(tables(spark, SAMPLE_INVOICES, SAMPLE_PAYMENTS), SAMPLE_CONFIG)
    plan = r.cases.select(case_status(SAMPLE_CONFIG).alias("status"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == len(SAMPLE_CONFIG.text_rules)


def test_joining_payments_adds_no_shuffle_of_whole_rows(spark, data_root):
    """Payments lie together by the invoice id that they name, and invoices by their id."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = jobs.rewrite_requests(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
        text = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    added = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: .*ENSURE_REQUIREMENTS", text)
    assert len(added) > 10
    assert [columns for columns in added if re.search(r"\b(vendor|payer_name)#", columns)] == []


def test_invoices_named_in_several_ways_have_a_case_for_each_payment(spark):
    """And those named only by their PO are not reported as unpaid as well."""
    invoices = [invoice(f"INV-100{i}", f"Vendor {i}", 100, po=f"PO-200{i}", seq=i) for i in range(5)]
    named = ["INV-1000", "INV-1000 PO-2000", "PO-2000", "PO-2001", "INV-9999 PO-2002", "INV-1003 PO-2002", "INV-9999 PO-9999", "INV-9999", None]
    payments = [payment(f"PAY-{i}", "Vendor", 100, text, seq=i) for i, text in enumerate(named)]
    cases = Reconciler(tables(spark, invoices, payments), SAMPLE_CONFIG).cases
    got = {(c.payment_id, c.invoice_id, c.link_by) for c in cases.collect()}
    assert got == {
        ("PAY-0", "INV-1000", "id"), ("PAY-1", "INV-1000", "id"), ("PAY-2", "INV-1000", "po"), ("PAY-3", "INV-1001", "po"), ("PAY-4", "INV-1002", "po"),
        ("PAY-5", "INV-1003", "id"), ("PAY-6", None, None), ("PAY-7", None, None), ("PAY-8", None, None), (None, "INV-1004", None)}
    assert cases.count() == len(got)


def test_records_come_from_the_cases_alone(spark, data_root):
    """Those of unpaid invoices too, so no table is read again for them."""
    r = Reconciler.from_dir(spark, os.path.join(data_root, "sf0.001"))
    scans = [_plan(df).count("FileScan parquet") for df in (r.records(with_rewrites=False), r.classified)]
    assert scans[0] == scans[1]
