"""Column functions: id extraction laws, keyword rules and the similarity
score against the standard library's matcher."""

from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitmatch.functions.rules import classify_text
from remitmatch.functions.similarity import name_similarity
from remitmatch.functions.text import first_token, invoice_ref, po_ref


def _apply(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(col_fn(F.col("t"))).collect()]


def test_invoice_id_spellings(spark):
    got = _apply(spark, invoice_ref, [
        "INV-12345678", "INV12345678", "inv-12345678", "invoice 12345678", "Invoice 12345678",
        "INV-123456789", "INV 12345678", "INV-12345678A", "xINV-12345678", "invoice 12345678 INV-87654321",
        None, "", "éINV-12345678", "INV-12345678_",
    ])
    assert got == [
        "INV-12345678", "INV-12345678", "INV-12345678", "INV-12345678", "INV-12345678",
        None, None, None, None, "INV-87654321",
        None, None, None, None,
    ]


def test_po_numbers(spark):
    got = _apply(spark, po_ref, ["PO-12345678", "PO-123456789", "xPO-12345678", "po-12345678", None])
    assert got == ["PO-12345678", "PO-12345678", "PO-12345678", None, None]


def test_vendor_token(spark):
    got = _apply(spark, first_token, ["  Nova Packaging", "ÉLAN Foods", "", "   ", None, "　Kyō Ltd"])
    assert got == ["nova", "élan", None, None, None, "kyō"]


def test_keyword_rules(spark):
    got = _apply(spark, classify_text, [
        "not a duplicate", "unconfirmed", "paid in EUR", "EURO zone", "invoice was\npaid", "invoice was paid",
        "first installment", "nothing here", None, "please VERIFY",
    ])
    assert got == ["Suspicious", "Matched", "Needs Review", "Unmatched", "Unmatched", "Matched",
                   "Partial Match", "Unmatched", "Unmatched", "Needs Review"]


names = st.text(alphabet=st.sampled_from(list("abcdeABCDE ñÜ-")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(pairs=st.lists(st.tuples(names, names), min_size=1, max_size=20))
def test_similarity_matches_standard_library(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(name_similarity(F.col("a"), F.col("b"))).collect()]
    want = [SequenceMatcher(None, a.lower(), b.lower(), autojunk=False).ratio() for a, b in pairs]
    assert got == want


def test_similarity_is_vendor_first_and_null_aware(spark):
    df = spark.createDataFrame([("tide", "diet"), ("diet", "tide"), (None, "x")], "a string, b string")
    got = [r[0] for r in df.select(name_similarity(F.col("a"), F.col("b"))).collect()]
    assert got == [0.25, 0.5, None]
