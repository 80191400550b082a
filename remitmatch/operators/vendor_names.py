"""Vendors that a text names, also with a spelling mistake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmatch.operators.keywords import words_of

#: Shorter words are only taken as written.
SHORTEST = 5


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one character is missing, extra or different, or two neighbours are swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def _with_one_left_out(words: DataFrame, word: str) -> DataFrame:
    """Each word's forms with at most one character left out, as ``form``."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return words.select(word, F.explode(F.array_distinct(F.array_append(cut, F.col(word)))).alias("form"))


def misspelt(words: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of a ``word`` and the ``name`` that is one edit away.

    Two words one edit apart have a form in common when each may leave out one
    character, so they meet in an equi join, and only those are compared.
    """
    long = lambda rows, c: _with_one_left_out(rows.where(F.length(c) >= SHORTEST), c)
    met = long(words, "word").join(long(names, "name"), "form").select("word", "name").distinct()
    return met.where(one_edit_apart(F.col("word"), F.col("name")))


def vendors_named(texts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every ``text`` with each ``vendor`` whose first word it names, and the ``edits`` that takes (0 or 1).

    A word that is no vendor's first word is taken as a misspelling of those one edit
    away. Of vendors with the same first word, only those stay that share the most
    further words with the text.
    """
    letters = r"\p{L}\p{Nd}"
    said = texts.select("text").where("text is not null").distinct().withColumn("words", words_of(F.col("text"), letters))
    known = vendors.select("vendor").where("vendor is not null").distinct().withColumn("parts", F.regexp_extract_all("vendor", F.lit(f"([{letters}]+)"))).where("size(parts) > 0").select(
        "vendor", F.lower(F.col("parts")[0]).alias("name"), F.array_distinct(F.transform(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), F.lower)).alias("further"))
    names = known.select("name").distinct()
    words = said.select(F.explode("words").alias("word")).distinct()
    exact = words.join(names, F.col("word") == F.col("name"), "left_semi")
    meant = exact.select("word", F.col("word").alias("name"), F.lit(0).alias("edits")).unionByName(
        misspelt(words.join(exact, "word", "left_anti"), names).withColumn("edits", F.lit(1)))
    reached = said.withColumn("word", F.explode("words")).join(meant, "word").groupBy("text", "words", "name").agg(F.min("edits").alias("edits"))
    shared = F.size(F.array_intersect("words", "further"))
    rated = reached.join(known, "name").select("text", "vendor", "edits", "name", shared.alias("shared"))
    best = F.max("shared").over(Window.partitionBy("text", "name"))
    return rated.withColumn("best", best).where("shared = best").select("text", "vendor", "edits")
