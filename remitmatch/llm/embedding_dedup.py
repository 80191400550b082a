"""Near-duplicate embeddings by cosine similarity.

Spherical k-means, fitted on a bounded sample, divides the vectors into cells of
one block each; a cell that holds more is split into several blocks. A vector is
compared with every block but those of cells that can't hold a vector as close as
the threshold, so no pair is missed. Each pair of blocks is a task of its own,
which multiplies matrices in double precision. It returns, for each vector, its
number of links and one link into its local group, never the pairs.

Vectors without any structure rule out few cells, and the work then grows with
the square of their number.

Equal vectors are compared once and counted as often as they occur.

Defined results: a vector that is null, all zero, or holds a null or non-finite
component links with nothing and is kept. Vectors are compared with those that have
as many components. Repeated rows of one id count as copies that
link with each other. An empty table gives an empty result. Columns other than
those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.shipping import ship_with_tasks
from remitmatch.llm.linear import in_sample
from remitmatch.operators.aliases import connected_components
from remitmatch.session import materialize

ship_with_tasks(__name__)


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length one; scaled by their largest component first, so none overflows."""
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Unit centres of at most ``cells`` cells."""
    centres = x[np.random.default_rng(seed).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(x, len(x) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def _local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest row number that links ``a``-``b`` reach from each of ``n`` rows."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(rows: pd.DataFrame, threshold: float, at_once: int = 256) -> pd.DataFrame:
    """Links between the two blocks of one task (or within its single block)."""
    x = unit_rows(rows["vector"])
    copies = rows["copies"].to_numpy(dtype=np.float64)
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    left, right = (np.flatnonzero(rows["block"] == block) for block in (low, high))
    links = np.zeros(len(rows))
    group = np.arange(len(rows))
    others = x[right].T
    for start in range(0, len(left), at_once):
        part = left[start:start + at_once]
        near = x[part] @ others >= threshold
        if low == high:
            near[np.arange(len(part)), np.arange(start, start + len(part))] = False
        linked = near.any(1)
        if not linked.any():
            continue
        part, near = part[linked], near[linked]
        links[part] += near @ copies[right]
        if low != high:
            links[right] += copies[part] @ near
        # Only links between groups that are still apart are listed; a dense group has few.
        i, j = np.nonzero(near & (group[part][:, None] != group[right]))
        group = _local_groups(group[part[i]], group[right[j]], len(rows))[group]
    linked = np.flatnonzero(links)
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[group[linked]]})


def distances(centres: np.ndarray) -> np.ndarray:
    """Distance of each unit centre from each other."""
    return np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))


def cells_in_reach(close: np.ndarray, home: np.ndarray, apart: np.ndarray, least: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each cell may hold a vector at least ``threshold`` similar to each row.

    ``close`` has the rows' cosines with the centres, ``apart`` the distances
    between these, ``least`` the smallest
    cosine of each cell's own vectors with its centre. A cell is out of reach if
    the angle to its border, halfway between the two centres, or to the circle
    around its vectors is larger than the threshold's. The relation is symmetric
    for linked vectors: each is in reach of the other's cell.
    """
    angle = np.arccos(np.clip(threshold, -1, 1))
    own = np.take_along_axis(close, home[:, None], axis=1)
    border = own - close <= np.sin(min(angle, np.pi / 2)) * apart[home] + 1e-6
    circle = close >= np.cos(np.minimum(np.arccos(np.clip(least, -1, 1)) + angle, np.pi)) - 1e-6
    return border & circle


def embedding_groups(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                     sample: int = 20_000, block: int | None = None, seed: int = 3) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    ``block`` is about how many vectors a block holds. By default it is an eighth
    of them, but at least 1024 and at most 8 MB.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows, _ = materialize(rows.withColumn("usable", usable & F.col("id").isNotNull()), spark, "vectors")
    every = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for r in rows.where("usable").select(F.size("vector").alias("width")).distinct().orderBy("width").collect():
        same = rows.where(F.col("usable") & (F.size("vector") == r["width"])).select("id", "vector")
        every = every.unionByName(_groups_of_width(same, r["width"], kind, threshold, sample, block, seed))
    return every.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _groups_of_width(rows: DataFrame, width: int, kind: str, threshold: float, sample: int, block: int | None, seed: int) -> DataFrame:
    """``(id, n_links, component_id)`` of usable vectors with ``width`` components each."""
    spark = rows.sparkSession
    distinct, _ = materialize(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), spark, "distinct-vectors")
    total = distinct.count()
    chosen = distinct.where(in_sample(F.col("id"), min(1.0, sample / total), seed)).select("vector").toPandas()["vector"]
    if not len(chosen):
        chosen = [distinct.select("vector").head()[0]]
    block = block or max(1024, min(total // 8, (1 << 20) // width))
    centres = spherical_kmeans(unit_rows(chosen), max(1, total // block))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                close = unit_rows(b["vector"]) @ centres.T
                yield b.assign(home=close.argmax(1).astype(np.int32), close=close.max(1))

    placed, _ = materialize(distinct.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).mapInPandas(
        settle, f"vector {kind}, id long, copies long, spread long, home int, close double"), spark, "placed-vectors")
    blocks, least = np.zeros(len(centres), np.int64), np.ones(len(centres))
    for cell in placed.groupBy("home").agg(F.count(F.lit(1)).alias("n"), F.min("close").alias("least")).collect():
        blocks[cell["home"]], least[cell["home"]] = -(-cell["n"] // block), cell["least"]
    first = np.cumsum(blocks) - blocks
    apart = distances(centres)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                home = b["home"].to_numpy()
                reach = np.repeat(cells_in_reach(unit_rows(b["vector"]) @ centres.T, home, apart, least, threshold), blocks, axis=1)
                yield b[["vector", "id", "copies"]].assign(
                    block=(first[home] + b["spread"].to_numpy() % blocks[home]).astype(np.int32), peers=[np.flatnonzero(r).astype(np.int32) for r in reach])

    tasks = placed.mapInPandas(visit, f"vector {kind}, id long, copies long, block int, peers array<int>").withColumn("peer", F.explode("peers")).select(
        "id", "vector", "copies", "block", F.least("block", "peer").alias("low"), F.greatest("block", "peer").alias("high"))
    found = tasks.groupBy("low", "high").applyInPandas(lambda t: _compare(t, threshold), "id long, links long, root long")
    found, _ = materialize(found, spark, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id <> root").select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct())
    known = distinct.join(links, "id", "left").join(groups, distinct["id"] == groups["node"], "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, "vector").select("id", F.col("n_links").cast("long").alias("n_links"), "component_id")
