"""Hard negatives for contrastive training, by a secondary-sort shuffle.

An anchor's positives are the most similar rows of its own label. Its hard
negatives are rows of other labels that are similar too, but clearly less so than
a positive: their score lies in a window that the positive's score opens.

Every pair that matters travels as one packed key, ordered by anchor, descending
score and id. Spark shuffles the keys by anchor and sorts them on the way, so a
task reads each anchor's pairs as a stream: a positive opens its window, and the
negatives that follow fill it until it is full. No anchor's pairs are ever held
together. Before the shuffle, tasks drop pairs that can't be among the first of
any window, which needs the positives; these come from a pass of their own.

Components are rounded down to multiples of ``1 / levels``, so scores are whole
numbers that every task computes alike.

Anchors are compared with all rows, a bounded number of anchors at a time.

Defined results: rows with a null id, label or vector, or with a null or
non-finite component, take no part. Vectors are compared with those of their own
length. Equal scores are ordered by id. A repeated row counts as often as it
occurs, but a repeated anchor only once. Scores beyond 62 bits are cut to that.
An empty table gives an empty result. Columns other than those named are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remitmatch.functions.shipping import ship_with_tasks
from remitmatch.session import materialize, scratch_dir

ship_with_tasks(__name__)

#: Anchor, score from high to low, positives before negatives, id. Compared as bytes, keys sort in this order.
KEY = ">QQ?Q"
LARGEST = 1 << 62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack(anchor: int, score: int, negative: bool, row: int) -> bytes:
    return struct.pack(KEY, anchor + (1 << 63), LARGEST - score, negative, row + (1 << 63))


def unpack(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = struct.unpack(KEY, key)
    return anchor - (1 << 63), LARGEST - score, negative, row - (1 << 63)


def whole(vectors: np.ndarray, levels: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * levels), -1e300, 1e300)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows, also where doubles would round."""
    with np.errstate(over="ignore", invalid="ignore"):
        size = np.abs(a).max(axis=1, initial=0)[:, None] * np.abs(b).max(axis=1, initial=0)[None, :] * a.shape[1]
        scores = a @ b.T
    rounded = ~(size < 2.0 ** 53)
    scores = np.where(rounded, 0, scores).astype(np.int64)
    for i, j in np.argwhere(rounded):
        scores[i, j] = max(-LARGEST, min(LARGEST, sum(int(x) * int(y) for x, y in zip(a[i], b[j]))))
    return scores


def leading(scores: np.ndarray, wanted: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (anchor, row) among an anchor's first ``k`` by score in any of the masks ``wanted``.

    Rows must be in the order that breaks ties.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    keep = np.zeros(scores.shape, dtype=bool)
    for mask in wanted:
        inside = np.take_along_axis(mask, order, axis=1)
        keep |= inside & (np.cumsum(inside, axis=1) <= k)
    anchor, place = np.nonzero(keep)
    return anchor, order[anchor, place]


def in_blocks(batches: Iterator[pa.RecordBatch], least: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of one length each, in blocks ordered by id."""

    def blocks(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held).combine_chunks().sort_by("id")
        width = table["width"].to_numpy()
        for w in np.unique(width):
            part = table.filter(pa.array(width == w)).combine_chunks()
            flat = part["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False)
            yield part["id"].to_numpy(), part["label"].to_numpy(zero_copy_only=False), flat.reshape(part.num_rows, w)

    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= least:
            yield from blocks(held)
            held, rows = [], 0
    if held:
        yield from blocks(held)


def window_of(score: int, low: int, high: int) -> tuple[int, int]:
    """Whole scores from ``low`` to ``high`` percent of ``score``; empty for negative scores."""
    return -(-low * score // 100), high * score // 100


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        key: str = "vec_id", vector: str = "embedding", label: str = "label", levels: int = 256,
                        anchors_at_once: int = 20_000) -> DataFrame:
    """The first ``negatives`` rows in the window of each of an anchor's first ``positives`` rows.

    ``anchors`` is true for the rows to mine for. A window reaches from ``low`` to
    ``high`` percent of the positive's score. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                         F.coalesce(anchors, F.lit(False)).alias("anchor")).where("id is not null and label is not null and vector is not null").where(finite)
    chosen, _ = materialize(usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")), spark, "anchors")
    groups = -(-chosen.count() // anchors_at_once)
    plain = usable.select("id", "label", F.size("vector").alias("width"), "vector")
    path = scratch_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for group in range(groups):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).select("id", "row.*").collect()
        if part:
            _mine(plain, part, positives, negatives, low, high, levels).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def _mine(rows: DataFrame, anchors: list, positives: int, negatives: int, low: int, high: int, levels: int) -> DataFrame:
    spark = rows.sparkSession
    by_width: dict[int, list] = {}
    for a in anchors:
        by_width.setdefault(len(a["vector"]), []).append(a)
    sides = {w: (np.array([a["id"] for a in group]), np.array([a["label"] for a in group]), whole(np.array([a["vector"] for a in group]).reshape(len(group), w), levels))
             for w, group in by_width.items()}

    def pairs(choose, k: int, at_once: int = 256):
        """Task code that scores rows against all anchors and returns the leading pairs of the masks that ``choose`` gives."""
        shared = spark.sparkContext.broadcast(sides)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, labels, vectors in in_blocks(batches):
                if vectors.shape[1] not in shared.value:
                    continue
                anchor_ids, anchor_labels, anchor_vectors = shared.value[vectors.shape[1]]
                vectors = whole(vectors, levels)
                for start in range(0, len(anchor_ids), at_once):
                    a = slice(start, start + at_once)
                    scores = inner_products(anchor_vectors[a], vectors)
                    same = anchor_labels[a][:, None] == labels[None, :]
                    at, row = leading(scores, choose(anchor_ids[a], ids, same, scores), k)
                    yield pa.RecordBatch.from_pydict({"anchor": anchor_ids[a][at], "score": scores[at, row], "id": ids[row]})

        return rows.mapInArrow(score, "anchor long, score long, id long")

    found = pairs(lambda anchor, ids, same, scores: [same & (anchor[:, None] != ids[None, :])], positives)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    first, _ = materialize(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives), spark, "positives")
    limits: dict[int, list[tuple[int, int]]] = {}
    for p in first.select("anchor", "score").collect():
        limits.setdefault(p["anchor"], []).append(window_of(p["score"], low, high))
    limits = spark.sparkContext.broadcast(limits)

    def in_windows(anchor: np.ndarray, ids: np.ndarray, same: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        closed = [(1, 0)] * positives
        bounds = np.array([(limits.value.get(int(a), []) + closed)[:positives] for a in anchor], dtype=np.int64)
        return [~same & (scores >= bounds[:, j, :1]) & (scores <= bounds[:, j, 1:]) for j in range(positives)]

    keys = first.select("anchor", "score", F.lit(False).alias("negative"), "id").unionByName(
        pairs(in_windows, negatives).withColumn("negative", F.lit(True))).rdd.map(lambda r: (pack(r["anchor"], r["score"], r["negative"], r["id"]), None))

    def fill(stream: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
        current, windows = None, []
        for packed, _ in stream:
            anchor, score, negative, row = unpack(packed)
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([row, score, *window_of(score, low, high), 0])
                continue
            for window in windows:
                positive, opened, least, most, taken = window
                if least <= score <= most and taken < negatives:
                    window[4] = taken + 1
                    yield anchor, positive, taken + 1, row, opened, score

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionAndSortWithinPartitions(tasks, lambda packed: zlib.crc32(packed[:8]))
    return spark.createDataFrame(ordered.mapPartitions(fill), RESULT)
