"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words by its weight. Documents are expected
in the mix a certain number of times: the whole copies are certain, and the rest
is the document's chance of one more. Which documents get that one more is
decided by order sampling: each has random odds, divided by its inclusion odds,
and the smallest are taken while the source's target has room for them. The gap
left, less than one document, is closed by the document that fits it best. So the
size of the sample is fixed, while every document keeps its own chance.

Documents never move: the order's threshold is found for each source from a
histogram and the documents of one bin, then applied in place.

Defined results: a null source is a source of its own. A document of size zero
or null gets no copies. The same rows, ids and seed give the same mix; repeated
rows share their fate. An empty table gives an empty
result. A column named ``mix`` is replaced; others are kept. A document without an id
draws its lot by its whole content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remitmatch.llm.tables import sized
from remitmatch.session import checkpoint_root, materialize


def share_out(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Shares of ``total`` by weight, none above its limit; what exceeds a limit goes to the others by weight."""
    shares = [0.0] * len(weights)
    free = [i for i in range(len(weights)) if weights[i] > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > limits[i]]
        if not full:
            for i in free:
                shares[i] = unit * weights[i]
            break
        for i in full:
            shares[i] = limits[i]
            total -= limits[i]
        free = [i for i in free if i not in set(full)]
    return shares


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3 and again, in the order given."""
    return [1.0 + i % 3 for i in range(len(sources))]


def mix_sources(docs: DataFrame, size: Column, weigh: Callable[[list[str | None]], list[float]] = cyclic_weights,
                total_share: float = 1.0, max_copies: float = 3.0, grade: Column | None = None,
                key: str = "doc_id", source: str = "source", seed: int = 5, bins: int = 4096) -> DataFrame:
    """``docs`` with a column ``mix``: struct(size, source_size, target, copies).

    ``weigh`` gets the sources in code-point order, null last, and returns their
    weights. ``total_share`` is the size of the mix in terms of all documents.
    ``grade`` makes documents of a source more or less likely in proportion; it
    should have few distinct values, since one row for each source and grade is
    used to plan the mix.
    """
    grade = F.lit(1.0) if grade is None else F.greatest(F.coalesce(grade.cast("double"), F.lit(0.0)), F.lit(0.0))
    size = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    spark = docs.sparkSession
    checkpoint_root(spark)
    content = [F.col(c).cast("string") for c in docs.columns if c != "mix"]
    lot = lambda: F.when(F.col(key).isNull(), F.xxhash64(*content)).otherwise(F.xxhash64(key, F.lit(seed)))
    slim, _ = materialize(docs.select(F.col(key).alias("key"), lot().alias("lot"), F.col(source).alias("source"), size.alias("size"), grade.alias("grade")), spark, "mix")
    sizes: dict = {}
    for r in slim.groupBy("source", "grade").agg(F.sum("size").alias("size")).collect():
        sizes.setdefault(r["source"], {})[r["grade"]] = float(r["size"])
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    of_source = [sum(sizes[s].values()) for s in names]
    targets = share_out(total_share * sum(of_source), weigh(names), [max_copies * n for n in of_source])
    plan = []
    for name, all_words, target in zip(names, of_source, targets):
        grades = sorted(sizes[name].items())
        parts = share_out(target, [g * n for g, n in grades], [max_copies * n for _, n in grades])
        chances = [part / n if n else 0.0 for (_, n), part in zip(grades, parts)]
        wanted = sum(n * (c % 1) for (_, n), c in zip(grades, chances))
        plan += [(name, g, int(all_words), target, c, wanted) for (g, _), c in zip(grades, chances)]
    rates = spark.createDataFrame(plan, "m_source string, m_grade double, source_size long, target double, expected double, wanted double")

    def with_odds(rows: DataFrame, hashed: Column, source_col: Column, grade_col: Column) -> DataFrame:
        chance = F.col("expected") - F.floor("expected")
        lot = (F.pmod(hashed, F.lit(1 << 52)) + 0.5) / float(1 << 52)
        ratio = lot * (1 - chance) / ((1 - lot) * chance)
        joined = rows.join(sized(rates), source_col.eqNullSafe(F.col("m_source")) & (grade_col == F.col("m_grade")))
        return joined.withColumn("m_rank", F.when(chance > 0, ratio / (1 + ratio)))

    ranked = with_odds(slim, F.col("lot"), F.col("source"), F.col("grade")).where("m_rank is not null and size > 0").select(
        "key", "source", "size", F.col("m_rank").alias("rank"), F.floor(F.col("m_rank") * bins).alias("bin"), "wanted")
    by_bin = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    crossing = by_bin.select(
        F.col("source").alias("c_source"), F.col("bin").alias("c_bin"), "words",
        F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("before"), "wanted",
    ).where("before <= wanted and before + words > wanted").checkpoint()
    same_source = F.col("source").eqNullSafe(F.col("c_source"))
    in_bin = ranked.drop("wanted").join(sized(crossing), same_source & (F.col("bin") == F.col("c_bin")))
    running = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = in_bin.select("source", "bin", "rank", "before", "wanted", (F.col("before") + F.sum("size").over(running)).alias("taken"))
    fits = F.col("taken") <= F.col("wanted")
    cuts = filled.groupBy(F.col("source").alias("c_source")).agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("bin") / bins).alias("cut"),
        (F.first("wanted") - F.coalesce(F.max(F.when(fits, F.col("taken"))), F.first("before"))).alias("gap"))
    cuts = cuts.checkpoint()
    misfit = F.abs(F.col("size") - F.col("gap"))
    closing = ranked.join(sized(cuts), same_source).where((F.col("rank") > F.col("cut")) & (misfit < F.col("gap"))).groupBy("source").agg(
        F.min(F.struct(misfit.alias("misfit"), "key")).alias("best"))
    closing = {r["source"]: r["best"]["key"] for r in closing.collect()}
    cut_of = {r["c_source"]: r["cut"] for r in cuts.collect()}
    key_type = slim.schema["key"].dataType.simpleString()
    ends = spark.createDataFrame([(s, cut_of.get(s, 1.0), closing.get(s)) for s in names], f"t_source string, cut double, closing {key_type}")
    rates = rates.join(sized(ends), F.col("m_source").eqNullSafe(F.col("t_source"))).drop("t_source")
    kept = [c for c in docs.columns if c != "mix"]
    renamed = docs.select(F.struct(*(F.col(c) for c in kept)).alias("doc"), F.col(key).alias("m_key"), lot().alias("m_lot"), F.col(source).alias("m_src"), grade.alias("m_gr"), size.alias("m_size"))
    mixed = with_odds(renamed, F.col("m_lot"), F.col("m_src"), F.col("m_gr"))
    copies = F.when(F.col("m_size") > 0, F.floor("expected") + F.coalesce(((F.col("m_rank") <= F.col("cut")) | F.coalesce(F.col("m_key") == F.col("closing"), F.lit(False))).cast("long"), F.lit(0))).otherwise(0)
    return mixed.select("doc.*", F.struct(F.col("m_size").alias("size"), "source_size", "target", copies.cast("long").alias("copies")).alias("mix"))
