"""URL filter: explicit rules first, then a logistic regression on the hashed
character n-grams of host and path.

The regression learns from a small table of labelled URLs, so unseen hosts are
judged by the parts of their names. Everything runs on DataFrame operations.

Defined results: a null url, or one without ``://``, has an empty host and path;
no rule fits it and it is allowed. Repeated rows get equal verdicts. An empty
table gives an empty result. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table: ``site`` (host and path) and ``label``, 1 to block.

    It is kept in ``labelled_urls.txt``. Each host stands there once, so rows
    left out of the training are hosts the model has not seen.
    """
    lines = files(__package__).joinpath("labelled_urls.txt").read_text(encoding="utf-8").splitlines()
    rows = [line.split(" ", 1) for line in lines if line and not line.startswith("#")]
    return spark.createDataFrame([(site, float(verdict == "block")) for verdict, site in rows], "site string, label double")


#: Ordinary surroundings of a site's name, which say nothing about what it offers.
FRAMES = ("{}.com/en/0", "www.{}.net/fr/0.html", "m.{}.org/es/0/", "blog.{}.com/de/0")


def with_plain_frames(labelled: DataFrame) -> DataFrame:
    """Every labelled site, and its name again in each of ``FRAMES``, so that endings
    like ``.com`` and numbered pages don't decide about names the model hasn't seen."""
    name = F.regexp_extract("site", r"^(?:www\.)?([^/]*?)(?:\.[a-z]{2,4})+(?:/|$)", 1)
    framed = [F.concat(F.lit(before), name, F.lit(after)) for before, after in (frame.split("{}") for frame in FRAMES)]
    return labelled.select("label", F.explode(F.array("site", *framed)).alias("site"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ngrams(site: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Distinct character n-grams of host and path; digits count as one character, 0."""
    text = F.concat(F.lit("^"), F.regexp_replace(site, "[0-9]+", "0"), F.lit("$"))

    def cut(letters: Column) -> Column:
        def of(n: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(letters) - n + 1, F.lit(1)))
            return F.transform(starts, lambda i: F.array_join(F.slice(letters, i, n), ""))
        return F.concat(*(of(n) for n in sizes))

    # As a lambda's argument the letters are split once per url, not once per n-gram.
    return F.array_distinct(F.element_at(F.transform(F.array(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))), cut), 1))


def _hashed(sites: DataFrame, bits: int = 14) -> DataFrame:
    return HashingTF(numFeatures=1 << bits, binary=True, inputCol="grams", outputCol="features").transform(sites)


def train_url_model(labelled: DataFrame, caution: float = 2.0) -> LogisticRegressionModel:
    """Fit on a small table with ``site`` and ``label``.

    A wanted site counts ``caution`` times as much as an unwanted one, since
    wrongly blocked pages are lost while others can still be filtered by their text.
    """
    weight = F.when(F.col("label") == 1.0, 1.0).otherwise(caution)
    rows = _hashed(with_plain_frames(labelled).select("label", weight.alias("weight"), ngrams(F.col("site")).alias("grams")))
    return LogisticRegression(regParam=0.002, maxIter=60, weightCol="weight").fit(rows)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as struct(rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str, str]] = (),
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)``; ``score`` is the model's chance that the url is unwanted."""
    sites = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    sites = sites.withColumn("grams", ngrams(F.concat("host", "path")))
    scored = model.transform(_hashed(sites)).withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    unwanted = (F.col("prediction") == 1.0) & (F.col("host") != "")
    return scored.select(
        "page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        F.element_at(vector_to_array("probability"), 2).alias("score"))
