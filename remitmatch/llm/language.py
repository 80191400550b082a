"""Language identification in two steps: first the language family, then
the language within it.

Both steps vote among linear support vector machines that each separate two
classes. A text is a vector of hashed byte n-grams, so every language with
labelled documents can be learned. Languages of one family share most of their
letters and endings; separating them from each other alone keeps those
machines from spending weight on differences to unrelated languages.

Defined results: a text that is null or has no letter is ``und`` with score 0;
so is every text when there is nothing to learn from. Rows are judged one by
one, so repeated rows get equal results. Columns other than those named are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitmatch.functions.shipping import ship_with_tasks
from remitmatch.llm.linear import fit_svm, in_sample, ngram_counts, sampling_key, unit_vector, vectors_of

ship_with_tasks(__name__)

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BITS = 12

#: Languages by family; a language not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sk", "sr", "hr"),
}


@dataclass
class LanguageModel:
    """``members`` holds the learned languages of each family; ``machines``
    the weights that tell a pair of families, or of languages, apart."""

    members: dict[str, list[str]] = field(default_factory=dict)
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def _vote(self, x: np.ndarray, names: list[str]) -> tuple[str, float]:
        """The name that wins most comparisons, and its narrowest margin."""
        if len(names) == 1:
            return names[0], np.inf
        wins = {n: [0, 0.0, np.inf] for n in names}
        for a, b in combinations(names, 2):
            w = self.machines[a, b]
            margin = float(x @ w[:-1] + w[-1])
            for name, m in ((a, margin), (b, -margin)):
                won = wins[name]
                won[0] += m > 0
                won[1] += m
                won[2] = min(won[2], m)
        best = max(names, key=lambda n: (wins[n][0], wins[n][1]))
        return best, wins[best][2]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.members or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = features(text)
        family, first = self._vote(x, list(self.members))
        lang, second = self._vote(x, self.members[family])
        return lang, float(1 / (1 + np.exp(-4 * min(first, second, 10.0))))


def features(text: str) -> np.ndarray:
    return unit_vector(ngram_counts(text.lower().encode("utf-8", "replace"), SIZES, BITS))


@F.pandas_udf(T.BinaryType())
def _packed_features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: features(t).astype(np.float16).tobytes())


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                         sample_per_language: int = 800, seed: int = 7) -> LanguageModel:
    """Learn from rows whose text and language are known.

    About ``sample_per_language`` texts of each language are used, chosen by a
    hash of ``key``, or of the text where that is null; their feature vectors (8 KB
    each) are what reaches the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), sampling_key(key, text).alias("key")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, sample_per_language / n))).otherwise(share)
    chosen = rows.where(in_sample(F.col("key"), share, seed)).select("lang", _packed_features("text").alias("x")).collect()
    x = vectors_of(chosen, "x") if chosen else np.zeros((0, 1 << BITS))
    langs = np.array([r["lang"] for r in chosen])
    families = np.array([family_of(v) for v in langs])
    model = LanguageModel()
    for name in sorted(set(langs.tolist())):
        model.members.setdefault(family_of(name), []).append(name)
    for classes, names in ((families, list(model.members)), *((langs, m) for m in model.members.values())):
        for a, b in combinations(names, 2):
            rows_ab = (classes == a) | (classes == b)
            weight = fit_svm(x[rows_ab], np.where(classes[rows_ab] == a, 1.0, -1.0))
            model.machines[a, b] = weight
    return model


def predicted_language(model: LanguageModel, text: Column | str) -> Column:
    """Column ``struct(lang_pred, score)`` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
