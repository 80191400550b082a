"""Quality classifier that needs no hand-made labels.

Several heuristic labellers each call a text good or bad, or abstain. They
overlap and err differently; expectation-maximisation estimates how often each
is right, from how the labellers agree over the whole corpus. The resulting
posterior for each pattern of votes labels a sample of documents, on which a
hashed linear scorer is trained. The scorer generalises beyond the labellers'
thresholds and gives every document a score between 0 and 1.

Defined results: a null text, and one without any word, scores 0 and is not
kept. An empty table gives an empty result. Rows are judged one by one, so
repeated rows get equal scores. Columns other than those named are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitmatch.functions.shipping import ship_with_tasks
from remitmatch.llm.linear import fit_logistic, in_sample, ngram_counts, sampling_key, unit_vector, vectors_of
from remitmatch.llm.tables import sized
from remitmatch.session import materialize

ship_with_tasks(__name__)

GOOD, BAD, ABSTAIN = 1, 0, 2
BITS = 11
#: Letters, digits, white space and everyday punctuation, as they appear in a shape.
EVERYDAY = b"Aa0_.,;:!?'\"()-"
#: A word of letters and digits, perhaps joined, quoted or bracketed, with one mark at its end at most.
PLAIN_WORD = re.compile(r"['\"(]?\w+(?:['.,:/@-]\w+)*['\")]?[.,;:!?]?['\")]?")
#: Byte classes for the shape of a text: letters A and a, digits 0, white space _, the rest as is.
SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57
    else ord("_") if b in b" \t\n\r\x0b\x0c" else b
    for b in range(256)
)


def shape_of(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(SHAPE)


def plain(word: str) -> bool:
    return word[:-1].isalnum() or word.isalnum() or PLAIN_WORD.fullmatch(word) is not None


def measures(text: str, shape: bytes) -> np.ndarray:
    """Shares between 0 and 1 that the labellers judge, from the whole text:
    symbols, capitals, words equal to the one before, words seen before (long
    texts repeat more, so the count is tempered), repeated lines, words that end
    a clause, and words that are not plain."""
    words = text.split()
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return np.array([
        len(shape.translate(None, EVERYDAY)) / max(1, len(shape)),
        shape.count(b"A") / max(12, len(shape)),
        sum(map(eq, words, words[1:])) / max(4, n),
        1 - min(1.0, len(set(words)) / max(1.0, min(n, 6 * n ** 0.6))),
        1 - len(set(lines)) / max(1, len(lines)),
        sum(w[-1] in ".,;:!?" for w in words) / (n + 4),
        (n - sum(map(plain, words))) / max(4, n),
    ])


#: For each measure: at most this share is good, at least that share is bad.
LIMITS = np.array([(0.01, 0.03), (0.1, 0.25), (0.03, 0.15), (0.45, 0.65), (0.2, 0.5), (0.35, 0.7), (0.15, 0.4)])


def votes(text: str | None) -> int:
    """The labellers' votes as one number in base 3."""
    if text is None or not text.strip():
        return -1
    m = measures(text, shape_of(text))
    vote = np.where(m <= LIMITS[:, 0], GOOD, np.where(m >= LIMITS[:, 1], BAD, ABSTAIN))
    return int(vote @ 3 ** np.arange(len(vote)))


def posteriors(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability that a document with these votes is good.

    ``patterns`` counts the documents for each vote pattern. Labellers are taken
    as independent given the true class; the estimate starts from a plain rule,
    good if no labeller objects, and alternates between the labellers' rates
    and the class of each pattern.
    """
    code = np.array([p for p in patterns if p >= 0], dtype=np.int64)
    if not len(code):
        return {}
    n = np.array([patterns[int(p)] for p in code], dtype=float)
    vote = code[:, None] // 3 ** np.arange(len(LIMITS)) % 3
    good = np.where((vote == BAD).any(1), 0.1, 0.9)
    shown = vote[:, :, None] == np.arange(3)
    for _ in range(rounds):
        like = []
        for p in (good, 1 - good):
            weight = n * p
            rate = (np.einsum("i,ijk->jk", weight, shown) + 0.5) / (weight.sum() + 1.5)
            like.append(np.log(weight.sum() + 1) + np.einsum("ijk,jk->i", shown, np.log(rate)))
        new = 1 / (1 + np.exp(np.clip(like[1] - like[0], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return {int(c): float(p) for c, p in zip(code, good)}


def features(text: str) -> np.ndarray:
    """Hashed n-grams of the text's shape, followed by graded measures."""
    shape = shape_of(text)
    graded = np.minimum(1, measures(text, shape) / LIMITS[:, 1])
    return np.concatenate([unit_vector(ngram_counts(shape, (1, 2), BITS)), graded])


@F.pandas_udf(T.IntegerType())
def _votes(texts: pd.Series) -> pd.Series:
    return texts.map(votes, na_action=None).astype("int32")


@F.pandas_udf(T.BinaryType())
def _packed_features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: features(t).astype(np.float16).tobytes())


@dataclass
class QualityModel:
    weights: np.ndarray | None
    posteriors: dict[int, float]

    def score(self, text: str | None) -> float:
        if self.weights is None or text is None or not text.strip():
            return 0.0
        z = features(text) @ self.weights[:-1] + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def train_quality_model(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 4000, seed: int = 11) -> QualityModel:
    """Estimate the labellers on all documents, then fit the scorer.

    The scorer learns from about ``sample`` documents, chosen by a hash of
    ``key``, or of the text where that is null, half of them from patterns judged
    good and half from the rest.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).alias("text"), sampling_key(key, text).alias("key"))
    voted, _ = materialize(rows.select("key", _votes("text").alias("votes")), spark, "votes")
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    good = posteriors(patterns)
    accepted = [p for p in good if good[p] >= 0.5]
    total = {side: sum(patterns[p] for p in good if (good[p] >= 0.5) == side) for side in (True, False)}
    share = F.when(F.col("votes").isin(accepted), min(1.0, sample / 2 / max(1, total[True]))).otherwise(min(1.0, sample / 2 / max(1, total[False])))
    chosen, _ = materialize(voted.where("votes >= 0").where(in_sample(F.col("key"), share, seed)), spark, "chosen")
    found = rows.join(sized(chosen), "key").select("votes", _packed_features("text").alias("x")).collect()
    if not found:
        return QualityModel(None, good)
    target = np.array([good[r["votes"]] for r in found])
    return QualityModel(fit_logistic(vectors_of(found, "x"), target), good)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Column with the probability that a text is good."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
