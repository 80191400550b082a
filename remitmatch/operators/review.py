"""Reviewer verdicts: agreement with the automatic links, and a confidence
score learned from the verdicts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.config import MATCHED, NEEDS_REVIEW, PARTIAL, SUSPICIOUS


def latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Per payment id, the verdict with the latest time (ties: highest id)."""
    pick = F.max_by(F.struct("decision", "invoice_id", "decision_id"), F.struct("decided_at", "decision_id"))
    return decisions.groupBy("payment_id").agg(pick.alias("_v")).select(
        "payment_id",
        F.col("_v.decision").alias("decision"),
        F.col("_v.invoice_id").alias("verdict_invoice_id"),
    )


def review_agreement(links: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per linking path (id, po, none) and decision: verdict count and how many
    name the same invoice as the automatic link (both null counts as same).
    The link of a payment id is that of its lowest-seq distinct payment."""
    first_link = links.groupBy("payment_id").agg(
        F.min_by(F.struct("invoice_id", "link_by"), F.col("seq")).alias("_l")
    )
    joined = latest_verdicts(decisions).join(first_link, "payment_id", "left")
    same = F.col("_l.invoice_id").eqNullSafe(F.col("verdict_invoice_id"))
    return joined.groupBy(F.coalesce(F.col("_l.link_by"), F.lit("none")).alias("link_by"), "decision").agg(
        F.count(F.lit(1)).alias("payments"), F.count(F.when(same, F.lit(1))).alias("same_invoice")
    )


FEATURES = [
    "confidence", "similarity_or_zero", "has_similarity", "same_currency", "amount_ratio", "by_po", "is_late_f",
    "unknown_payer", "has_note", "status_matched", "status_partial", "status_review", "status_suspicious",
    "exact_amount",
]


def link_features(cases: DataFrame, unknown_payer: str) -> DataFrame:
    """Numeric features of linked payment cases (classified, with similarity)."""
    a, b = F.col("invoice_amount"), F.col("paid_amount")
    ratio = F.when(a.isNotNull() & b.isNotNull() & (F.greatest(a, b) != 0),
                   F.least(a, b).cast("double") / F.greatest(a, b).cast("double"))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return cases.select(
        F.col("payment_seq").alias("seq"), "payment_id", "invoice_id",
        F.col("confidence").cast("double").alias("confidence"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity_or_zero"),
        flag(F.col("similarity").isNotNull()).alias("has_similarity"),
        flag(F.col("invoice_currency") == F.col("paid_currency")).alias("same_currency"),
        F.least(F.greatest(F.coalesce(ratio, F.lit(0.0)), F.lit(-1.0)), F.lit(2.0)).alias("amount_ratio"),
        flag(F.col("link_by") == "po").alias("by_po"),
        flag(F.col("is_late")).alias("is_late_f"),
        flag(F.col("payer_name") == F.lit(unknown_payer)).alias("unknown_payer"),
        flag(F.col("note_text").isNotNull()).alias("has_note"),
        flag(F.col("status") == MATCHED).alias("status_matched"),
        flag(F.col("status") == PARTIAL).alias("status_partial"),
        flag(F.col("status") == NEEDS_REVIEW).alias("status_review"),
        flag(F.col("status") == SUSPICIOUS).alias("status_suspicious"),
        flag(a == b).alias("exact_amount"),
    )


def labelled(features: DataFrame, decisions: DataFrame) -> DataFrame:
    """Linked cases whose payment's latest verdict rejects the link or names
    its invoice, with ``label`` (1 accept, 0 reject)."""
    v = latest_verdicts(decisions)
    j = features.join(v, "payment_id")
    usable = (F.col("decision") == "reject") | F.col("verdict_invoice_id").eqNullSafe(F.col("invoice_id"))
    return j.where(usable).withColumn("label", (F.col("decision") == "accept").cast("double"))


def holdout_flag(holdout_percent: int = 25) -> F.Column:
    """Deterministic split on the payment id alone, blind to the labels."""
    return F.pmod(F.xxhash64("payment_id"), F.lit(100)) < holdout_percent


def fit_link_model(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("p_accept", vector_to_array("probability")[1])


def calibration_report(scored_holdout: DataFrame) -> DataFrame:
    """Mean squared error of the learned score and of the rule confidence
    (clipped to [0, 1]) on held-out labelled cases."""
    base = F.least(F.greatest(F.col("confidence"), F.lit(0.0)), F.lit(1.0))
    return scored_holdout.agg(
        F.count(F.lit(1)).alias("holdout_cases"),
        F.avg((F.col("p_accept") - F.col("label")) ** 2).alias("model_mse"),
        F.avg((base - F.col("label")) ** 2).alias("baseline_mse"),
    )
