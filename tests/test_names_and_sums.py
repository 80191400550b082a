"""Vendor names in texts, bulk payments, payer activity and forecasts, against plain Python."""

import datetime as dt
import logging
import math
import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from remitmatch.operators import bulk_payments, forecast
from remitmatch.operators.bulk_payments import payment_splits
from remitmatch.operators.vendor_names import vendors_named
from remitmatch.plans import jobs
from remitmatch.session import materialize


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_search(texts, vendors):
    names = defaultdict(list)
    for v in vendors:
        if words(v):
            names[words(v)[0]].append((v, set(words(v)[1:])))
    out = set()
    for text in texts:
        said = set(words(text))
        meant = {}
        for w in said:
            for name in [w] if w in names else [n for n in names if min(len(n), len(w)) >= 5 and one_edit(n, w)]:
                meant[name] = min(meant.get(name, 1), int(w != name))
        for name, edits in meant.items():
            most = max(len(further & said) for _, further in names[name])
            out |= {(text, v, edits) for v, further in names[name] if len(further & said) == most}
    return out


def test_vendors_named_equal_plain_search(spark, data_root):
    """The texts are the sample's notes and payer names, and some made up for the test."""
    folder = f"{data_root}/sf0.001"
    vendors = {r[0] for r in spark.read.parquet(f"{folder}/invoices.parquet").select("vendor").collect() if r[0] is not None} | {"Abcde One", "ABCDE two", "Abcde two three", "abc", "!?", ""}
    texts = {r[0] for r in spark.read.parquet(f"{folder}/notes.parquet").select("text").collect() if r[0]}
    texts |= {r[0] for r in spark.read.parquet(f"{folder}/payments.parquet").select("payer_name").collect() if r[0]}
    texts |= {"abdce two", "bcdea", "ABCDE", "abcd three two", "abcdee", "ab", "abcxy", "acbde one and abcde", "", "_abcde_"}
    got = vendors_named(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), spark.createDataFrame([(v,) for v in vendors], "vendor string"))
    expected = plain_search(texts, vendors)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 150
    assert {e for _, _, e in expected} == {0, 1}


def test_splits_equal_all_combinations(spark):
    rnd = random.Random(3)
    day = dt.date(2025, 3, 1)
    invoices = [(rnd.choice("VW"), "USD", day + dt.timedelta(rnd.randint(0, 40)), f"I{i:03d}", Decimal(rnd.randint(1, 30))) for i in range(60)]
    invoices += [("V", "USD", None, "I900", Decimal(5)), ("V", None, day, "I901", Decimal(5)), ("V", "USD", day, "I902", Decimal(-5))]
    payments = [(v, "USD", day + dt.timedelta(rnd.randint(0, 40)), Decimal(rnd.randint(10, 70))) for v in "VW" for _ in range(12)]
    payments += payments[:2] + [(None, "USD", day, Decimal(5))]
    got = payment_splits(spark.createDataFrame(payments, "vendor string, currency string, payment_date date, amount decimal(18,2)"),
                         spark.createDataFrame(invoices, "vendor string, currency string, due_date date, invoice_id string, amount decimal(18,2)"))
    expected = set()
    for v, c, d, amount in payments:
        near = [(i, a) for iv, ic, due, i, a in invoices if v and iv == v and ic == c and due and a > 0 and abs((due - d).days) <= 7]
        expected |= {(v, c, d, amount, tuple(i for i, _ in chosen)) for n in (2, 3, 4) for chosen in combinations(sorted(near), n) if sum(a for _, a in chosen) == amount}
    rows = [(*r[:4], tuple(r[4])) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 100


def test_pairs_without_a_counterpart_are_not_passed_on(spark, monkeypatch):
    """Of 780 pairs of invoices only those are stored that belong to a set."""
    stored = []

    def counted(df, *args):
        table = materialize(df, *args)
        stored.append(table[0].count())
        return table

    monkeypatch.setattr(bulk_payments, "materialize", counted)
    day = dt.date(2024, 5, 1)
    invoices = [("V", "USD", day, f"I{i:02}", Decimal(2 ** i)) for i in range(40)]
    payment = [("V", "USD", day, Decimal(2 ** 39 + 2 ** 38 + 2 ** 5 + 2))]
    got = payment_splits(spark.createDataFrame(payment, "vendor string, currency string, payment_date date, amount decimal(18,2)"),
                         spark.createDataFrame(invoices, "vendor string, currency string, due_date date, invoice_id string, amount decimal(18,2)"))
    assert [r["invoice_ids"] for r in got.collect()] == [["I01", "I05", "I38", "I39"]]
    assert max(stored) <= 40


def test_forecast_beats_the_baseline_and_ignores_held_out_payments(spark, data_root, caplog):
    r = jobs.reconciler(spark, f"{data_root}/sf0.01")
    invoices = forecast.first_paid(r.invoice_first, r.linked_payments)
    report = forecast.forecast_error(forecast.forecast(invoices)).first()
    assert report["invoices"] > 1500 and report["error_days"] < report["baseline_error_days"] - 1
    with caplog.at_level(logging.INFO):
        dates = {x["invoice_id"]: x["forecast_date"] for x in jobs.payment_forecast(spark, f"{data_root}/sf0.01").collect()}
    assert "held-out invoices" in caplog.text and None not in dates.values()
    blind = invoices.withColumn("paid_date", F.when(~F.col("held_out"), F.col("paid_date")))
    assert dates == {x["invoice_id"]: x["forecast_date"] for x in forecast.forecast(blind).collect()}
