"""Words that go with rejected links and that no rule reads yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.config import UNMATCHED
from remitmatch.functions.rules import classify_text
from remitmatch.operators.review import latest_verdicts
from remitmatch.session import materialize


def words_of(text: Column, letters: str = r"\p{L}") -> Column:
    """The distinct words of a text in lower case; none if it is null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"([{letters}]+)"))
    return F.array_distinct(F.transform(found, F.lower))


def keyword_candidates(cases: DataFrame, decisions: DataFrame) -> DataFrame:
    """How often links were rejected among the reviewed cases with each word, against all of them.

    Only cases whose evidence hits no keyword rule count.
    """
    judged = cases.where(F.col("invoice_id").isNotNull() & (classify_text(F.col("evidence")) == UNMATCHED)).join(latest_verdicts(decisions), "payment_id")
    kept, _ = materialize(judged.select(
        F.array_union(words_of(F.col("reference")), words_of(F.col("note_text"))).alias("words"), (F.col("decision") == "reject").cast("long").alias("rejected"),
    ), cases.sparkSession, "reviewed-words")
    share = kept.agg(F.nullif(F.avg("rejected"), F.lit(0.0))).scalar()
    counts = kept.select(F.explode("words").alias("word"), "rejected").groupBy("word").agg(F.count(F.lit(1)).alias("cases"), F.sum("rejected").alias("rejected"))
    return counts.withColumn("lift", F.col("rejected") / F.col("cases") / share)
