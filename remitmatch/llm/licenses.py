"""Licence scan by canonical digests.

A text is brought into a canonical form in which copies of one licence are equal:
lower case, no copyright statements, one spelling for equivalent words, and single
spaces for punctuation and line breaks. A statement is told from a sentence of the
licence that happens to break before the word copyright, so the form doesn't
depend on the width of the lines. Its digest is then joined with those of
known licences. The whole document is looked up as one text, and so is each of
its lines, since notices mostly stand on a line of their own. Everything runs on
DataFrame operations.

Defined results: a null or empty text matches nothing. A document that holds
several licences has a row for each; repeated rows of one id are counted
together. An empty table gives an empty result. Columns other than those named
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmatch.llm.license_texts import NAMES, NOTICES, complete_texts

#: Spellings that mean the same in a licence, and the one compared.
EQUIVALENT = (("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("&", " and "), ("https://", "http://"))


#: Start of the text or an empty line, and what may stand before the first word after it.
PARAGRAPH = r"(\A\s*|\n[ \t\r]*\n)[ \t*#/;]*"
#: The word with a sign or a year, or the sign with a year; a name alone counts only where a paragraph starts.
STATEMENT = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[\[<{(](?:yyyy|year))|\(c\)[ \t]*\d{4}|©|all rights reserved[^\p{L}\p{N}\n]*$)[^\n]*"
NAME_LINE = PARAGRAPH + r"copyright [^\n]*"
#: A whole paragraph that starts with a statement, however its lines break.
STATEMENT_PARAGRAPH = r"(?s)" + PARAGRAPH + r"(?:copyright |\(c\) ?\d{4}|©).*?(?=\n[ \t\r]*\n|\z)"


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text, without those that are empty or a copyright statement."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), NAME_LINE, "$1"), STATEMENT, "")
    for spelling, same in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(same))
    lines = F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def canonical_body(text: Column) -> Column:
    """The canonical text without the paragraphs that start with a copyright statement."""
    return F.array_join(canonical_lines(F.regexp_replace(F.lower(text), STATEMENT_PARAGRAPH, "$1")), " ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(digest, license, length)`` of every known text, in canonical form."""
    notices = [(spdx, n.format(name)) for spdx, names in NAMES.items() for name in (*names, spdx) for n in NOTICES]
    rows = spark.createDataFrame([*notices, *complete_texts()], "license string, text string")
    return rows.select("license", canonical_body(F.col("text")).alias("text")).groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min("license").alias("license"), F.first(F.length("text")).alias("length"))


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, license, whole_text, places)``: what is licensed under which
    licence, whether the document is nothing but that text, and in how many places it stands.
    A title on a line of its own is a place too.

    ``known`` is a reference table of some thousand rows and is broadcast.
    """
    known = known.persist()
    lengths = [r[0] for r in known.select("length").distinct().collect()]
    lines = docs.select(F.col(key).alias("doc_id"), canonical_lines(F.col(text)).alias("lines"), canonical_body(F.col(text)).alias("body"))
    could_be = lambda t: F.length(t).isin(lengths)
    # A statement may end with its line or with its paragraph; mostly both leave the same text.
    wholes = F.filter(F.array_distinct(F.array(F.array_join("lines", " "), F.col("body"))), could_be)
    texts = F.concat(
        F.transform(wholes, lambda t: F.struct(t.alias("text"), F.lit(True).alias("whole"))),
        F.when(F.size("lines") > 1, F.transform(F.filter("lines", could_be), lambda t: F.struct(t.alias("text"), F.lit(False).alias("whole")))).otherwise(F.array()))
    found = lines.select("doc_id", F.explode(texts).alias("t")).select("doc_id", "t.whole", F.sha2("t.text", 256).alias("digest"))
    return found.join(F.broadcast(known), "digest").groupBy("doc_id", "license").agg(
        F.max("whole").alias("whole_text"), F.count(F.lit(1)).alias("places"))
