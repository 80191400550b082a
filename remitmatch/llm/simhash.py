"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set. Documents link when their fingerprints differ in
few bits, and groups are what links reach.

Links are found by hashing balls that meet in the middle: two fingerprints at
most ``2r`` bits apart have a common variant at most ``r`` bits away from each.
Every fingerprint emits all variants within half the distance, rows are shuffled
on the variants, and fingerprints that meet there are linked. As each is at most
``r`` bits from the variant, they are never more than ``2r`` apart. No group
holds more than the ball's few thousand fingerprints, however many documents
look alike, and consecutive members are linked instead of all pairs.

Copies share one fingerprint and are reduced to it first. A fingerprint without
any neighbour is recognised before it emits its ball: if two differ in at most
``d`` bits, then of ``b`` blocks of bits at least ``b - d`` are equal, so one that
shares no such set of blocks with another can't be linked.

Defined results: a text that is null or has no word has fingerprint zero and is
linked like any other. Repeated rows stay and get equal results. A null id is
never a component's id unless no member has one. An empty table gives an empty
result. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from remitmatch.functions.shipping import ship_with_tasks
from remitmatch.operators.aliases import connected_components
from remitmatch.session import materialize

ship_with_tasks(__name__)

SEED = 42
#: Shingles hashed at a time, so a very long text needs no more memory than a short one.
CHUNK = 1 << 16
#: Fingerprints that one task expands; their variants take up to 200 MB.
EXPANDED_AT_ONCE = 5000


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the shingles' XXH64 hashes, as a signed 64-bit number.

    ASCII letters are lower-cased and words split at ASCII white space; fewer
    words than ``shingle`` are hashed as one sequence.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, CHUNK):
        part = words[start:start + CHUNK + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([digest(join(g), SEED) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column | str, shingle: int) -> Column:
    @F.pandas_udf(T.LongType())
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _longs(values: list[int]) -> Column:
    """Constant array of 64-bit numbers."""
    return F.split(F.lit(",".join(str(int(np.uint64(v).astype(np.int64))) for v in values)), ",").cast("array<bigint>")


def _bits(positions) -> int:
    return sum(1 << p for p in positions)


def with_possible_neighbour(prints: DataFrame, distance: int, blocks: int = 8) -> DataFrame:
    """The distinct ``fp`` that agree with another one in ``blocks - distance`` blocks of bits.

    More blocks emit more rows for each fingerprint but let fewer unrelated
    ones through; 8 suit some ten million fingerprints, 10 a hundred times as many.
    """
    block = [_bits(range(64 * i // blocks, 64 * (i + 1) // blocks)) for i in range(blocks)]
    masks = [sum(kept) for kept in combinations(block, blocks - distance)]
    keyed = prints.select("fp", F.posexplode(_longs(masks)).alias("mask_no", "mask")).select(
        "fp", "mask_no", F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
    order = Window.partitionBy("mask_no", "part").orderBy("fp")
    met = keyed.select("fp", F.lag("fp").over(order).isNotNull().alias("before"), F.lead("fp").over(order).isNotNull().alias("after"))
    return met.where("before or after").select("fp").distinct()


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``fp`` at most ``distance`` bits apart."""
    if distance % 2:
        raise ValueError("the distance must be even, so that balls of half the distance meet exactly")
    flips = [_bits(p) for r in range(distance // 2 + 1) for p in combinations(range(64), r)]
    near, _ = materialize(with_possible_neighbour(prints, distance), prints.sparkSession, "near-fingerprints")
    # Each row becomes some two thousand, so they are dealt out by number, not by size. From a single
    # partition Spark would not shuffle the variants either, and one task would compare them all.
    ball = near.repartition(near.count() // EXPANDED_AT_ONCE + 2).select("fp", F.explode(_longs(flips)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
    order = Window.partitionBy("variant").orderBy("fp")
    return ball.select(F.lag("fp").over(order).alias("src"), F.col("fp").alias("dst")).where("src is not null").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 5, distance: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id that links reach, the document's own included.
    """
    rows, _ = materialize(
        docs.select(F.col(key).alias("doc_id"), fingerprint_column(text, shingle).alias("fp")), docs.sparkSession, "simhash")
    copies = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(copies.select("fp"), distance)
    groups = connected_components(links).withColumnRenamed("node", "fp")
    members = copies.join(groups, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
