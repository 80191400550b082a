"""Benchmark decontamination by edit matching.

A document is contaminated if it holds a passage within a few edits of a
benchmark item. With a budget of k edits, an item is split into k + 1 pieces; by
the pigeonhole principle any such passage holds at least one piece unchanged.
An automaton finds all pieces of all items in one pass over a text, and each hit
is verified with Myers' bit-parallel edit distance on the passage around it.

Texts are compared in lower case, with runs of white space and ASCII punctuation
as one space. Edits are counted in UTF-8 bytes. An item starts and ends with a
space too, as texts do, so it isn't found inside a word.

Defined results: null and empty texts and items match nothing. Repeated rows get
equal results. Empty tables give an empty result. Columns other than those named
are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SPACED = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def plain(text: str | None) -> str:
    """The compared form of a text, one character for each of its bytes; empty if it has no word."""
    words = text.lower().encode("utf-8", "replace").translate(SPACED).split() if text else []
    return b" ".join([b"", *words, b""]).decode("latin-1") if words else ""


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length, each with its place in the item."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def closest_passage(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any part of ``text``, and where that part ends (Myers 1999)."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(across | plus))
        fall = plus & across
        distance += bool(up & top) - bool(fall & top)
        up, fall = up << 1, fall << 1
        plus = (fall | ~(down | up)) & full
        minus = up & down & full
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """Finds passages close to any of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int((len(t) - 2) * error_rate)) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, budget) in enumerate(self.items):
            for at, piece in pieces(item, budget):
                places.setdefault(piece, []).append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()
        self.remembered = lru_cache(50_000)(self._closest)

    def _closest(self, n: int, window: str) -> tuple[int, int]:
        return closest_passage(self.items[n][1], window)

    def passage(self, n: int, window: str) -> tuple[int, int]:
        """The closest passage in ``window``. Only short ones are remembered, 100 MB at most."""
        return (self.remembered if len(window) <= 2000 else self._closest)(n, window)

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """``(item, edits)`` for each item with a passage within its budget, at its closest."""
        body = plain(text)
        if not body or not len(self.automaton):
            return []
        best: dict[int, int] = {}
        tried = set()
        for end, (length, found) in self.automaton.iter(body):
            for n, at in found:
                start = end + 1 - length - at
                if best.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                _, item, budget = self.items[n]
                edits, _ = self.passage(n, body[max(0, start - budget):max(0, start + len(item) + budget)])
                if edits <= budget:
                    best[n] = min(edits, best.get(n, edits))
        return [(self.items[n][0], edits) for n, edits in best.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", items_at_once: int = 20_000) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each benchmark item that a document holds.

    ``error_rate`` is the edit budget as a share of an item's length. The
    benchmark is a set of queries; it is matched against all documents in
    blocks of ``items_at_once``, so that workers hold a bounded number of items.
    """
    items = [(r[0], plain(r[1])) for r in benchmark.select(F.col(item_key).cast("long"), F.col(item_text)).toLocalIterator()]
    items = [(i, t) for i, t in items if t]
    id_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    result = None
    for first in range(0, max(1, len(items)), items_at_once):
        shared = docs.sparkSession.sparkContext.broadcast(items[first:first + items_at_once])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, error_rate)
            for b in batches:
                hits = [(d, item, edits) for d, t in zip(b["doc_id"], b["text"]) for item, edits in finder.find(t)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "edits"])

        found = rows.mapInPandas(search, f"doc_id {id_type}, item_id long, edits int")
        result = found if result is None else result.unionByName(found)
    return result
