"""Repair of conversations with missing, repeated, empty or misattributed turns.

A repaired conversation is an optional system turn followed by user and assistant
turns in alternation, or nothing. Every turn is kept (K), given another role (R)
or deleted (D), and turns may be inserted (I). The cheapest sequence of edits, its
audit, is found by dynamic programming over the four places where a conversation
can stand; of equally cheap audits the first in ASCII order wins.

Audits that end at the four places share most of their edits. They are kept as
linked nodes, each with one edit, a rolling hash of all edits up to it and links to
ancestors at distances that are powers of two. Two audits are compared by jumping
to their first difference. Hashes may collide, so the edits before it are compared
until both chains meet in a shared node, which is nearly always the next one.

Spark brings a conversation's turns together in order, and a task reads them as a
stream. Edits that all remaining audits share are passed on at once, so not even a
conversation that fills a partition is held together. Its last step is sequential
by nature: the digest covers the whole transcript.

Defined results: turns follow each other by turn, missing ones first, then by role
and text. A null text is blank, and a null role must be changed. Turns without a
conversation id form one conversation. Repeated rows are duplicates. An empty table
gives an empty result. Columns other than those named are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.shipping import ship_with_tasks
from remitmatch.llm.tables import limit_text_batches

ship_with_tasks(__name__)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: The roles that may follow each place: the start, a system, a user and an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What it costs at most to go on from the second place as one could from the first.
DETOUR = {("", "s"): 10, ("", "u"): 7, ("", "a"): 2, ("s", ""): 0, ("s", "u"): 5, ("s", "a"): 0,
          ("u", ""): 5, ("u", "s"): 5, ("u", "a"): 5, ("a", ""): 0, ("a", "s"): 10, ("a", "u"): 5}
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None
    #: Whether its role can't follow the preceding turn's.
    misplaced: bool


class Edit(NamedTuple):
    conversation: object
    position: int
    edit: str
    cost: int
    turn: int | None
    role: str | None
    #: Role and text in the repaired conversation; null if the turn is deleted.
    new_role: str | None
    new_text: str | None
    fault: str | None
    misplaced: bool


class Node:
    """The last edit of an audit; ``up[k]`` is its ancestor ``2**k`` edits before."""

    __slots__ = ("edit", "role", "turn", "depth", "hash", "up")

    def __init__(self, parent: Node | None = None, edit: str = "", role: str | None = None, turn: Turn | None = None):
        self.edit, self.role, self.turn = edit, role, turn
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * BASE + ord(edit)) % MODULUS if parent else 0
        self.up = [parent] if parent else []
        while parent and self.depth % (1 << len(self.up)) == 0:
            self.up.append(self.up[-1].up[len(self.up) - 1])


def ancestor(node: Node, depth: int) -> Node:
    while node.depth > depth:
        node = next(a for a in reversed(node.up) if a.depth >= depth)
    return node


def precedes(a: Node, b: Node) -> bool:
    """Whether the audit ending in ``a`` comes before that ending in ``b`` in ASCII order."""
    shorter = min(a.depth, b.depth)
    x, y = ancestor(a, shorter), ancestor(b, shorter)
    apart = None
    if x.hash != y.hash:
        while differing := next((pair for pair in zip(reversed(x.up), reversed(y.up)) if pair[0].hash != pair[1].hash), None):
            x, y = differing
        apart = x, y
        x, y = x.up[0], y.up[0]
    while x is not y:
        if x.edit != y.edit:
            apart = x, y
        x, y = x.up[0], y.up[0]
    return apart[0].edit < apart[1].edit if apart else a.depth < b.depth


Places = dict[str, tuple[int, Node]]


def _offer(places: Places, place: str, cost: int, parent: Node, edit: str, role: str | None = None, turn: Turn | None = None) -> None:
    """Let an audit end at ``place`` if it is better than the one that does."""
    best = places.get(place)
    if best is None or cost <= best[0]:
        node = Node(parent, edit, role, turn)
        if best is None or cost < best[0] or precedes(node, best[1]):
            places[place] = cost, node


def _insert(places: Places) -> None:
    for role, before in (("u", ("", "s", "a")), ("a", ("u",))):
        for place in before:
            if place in places:
                cost, node = places[place]
                _offer(places, role, cost + COST[INSERT], node, INSERT, ROLES[role])


def _take(places: Places, turn: Turn) -> Places:
    new: Places = {}
    extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    for place, (cost, node) in places.items():
        _offer(new, place, cost + COST[DELETE], node, DELETE, None, turn)
        if turn.fault in (BLANK, DUPLICATE):
            continue
        for role in FOLLOWS[place]:
            if (turn.role or "").startswith(role):
                _offer(new, role, cost + COST[KEEP] + extra, node, KEEP, turn.role, turn)
            elif role in ROLES:
                _offer(new, role, cost + COST[REROLE] + extra, node, REROLE, ROLES[role], turn)
    return new


def _chain(node: Node) -> list[Node]:
    """The edits of an audit, first to last."""
    found = []
    while node.up:
        found.append(node)
        node = node.up[0]
    return found[::-1]


def _settle(places: Places) -> tuple[list[Node], Places, int]:
    """Edits that all audits share which can still win, and the places without them.

    Also returns how many edits are still open.
    """
    live = {p: v for p, v in places.items() if not any(v[0] > places[q][0] + DETOUR[p, q] for q in places if q != p)}
    chains = {p: _chain(node) for p, (_, node) in live.items()}
    shared = 0
    for step in zip(*chains.values()):
        if any(node is not step[0] for node in step):
            break
        shared += 1
    root, renewed, left = Node(), {}, {}
    for place, chain in chains.items():
        last = root
        for node in chain[shared:]:
            if id(node) not in renewed:
                renewed[id(node)] = Node(last, node.edit, node.role, node.turn)
            last = renewed[id(node)]
        left[place] = live[place][0], last
    return next(iter(chains.values()))[:shared], left, max(len(c) for c in chains.values()) - shared


def cheapest_edits(turns: Iterable[Turn], at_once: int = 64) -> Iterator[Node]:
    """The edits of the cheapest audit, passed on as soon as they are certain."""
    places: Places = {"": (0, Node())}
    taken, due = 0, at_once
    for turn in turns:
        _insert(places)
        places = _take(places, turn)
        taken += 1
        if taken >= due:
            settled, places, still_open = _settle(places)
            yield from settled
            taken, due = 0, max(at_once, still_open)
    _insert(places)
    best = None
    for place in ("", "a"):
        if place in places and (best is None or places[place][0] < best[0] or places[place][0] == best[0] and precedes(places[place][1], best[1])):
            best = places[place]
    yield from _chain(best[1])


def with_faults(rows: Iterable[tuple]) -> Iterator[Turn]:
    """Turns ``(turn, role, text)`` of one conversation with the first fault of each."""
    seen, before = set(), None
    for turn, role, text in rows:
        body = (text or "").strip(WHITE_SPACE)
        digest = hashlib.blake2b(f"{role is None}{len(role or '')}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = BLANK if not body else DUPLICATE if digest in seen else TRUNCATED if body[-1] not in ".!?" else None
        seen.add(digest)
        first = (role or "")[:1]
        yield Turn(turn, role, text, fault, before is not None and before + first not in ("su", "ua", "au"))
        before = first


def edits_of(rows: Iterable[tuple]) -> Iterator[Edit]:
    """Edits of all conversations in ``(conversation, turn, role, text)`` rows that come in order."""
    for conversation, group in groupby(rows, key=itemgetter(0)):
        for position, node in enumerate(cheapest_edits(with_faults(row[1:] for row in group)), 1):
            turn = node.turn or Turn(None, None, "", None, False)
            kept = node.edit != DELETE
            cost = COST[node.edit] + (TRUNCATED_COST if kept and turn.fault == TRUNCATED else 0)
            yield Edit(conversation, position, node.edit, cost, turn.turn, turn.role, node.role, turn.text if kept else None, turn.fault, turn.misplaced)


class Report(NamedTuple):
    conversation: object
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired_sha256: str


def reports_of(edits: Iterable[Edit]) -> Iterator[Report]:
    """What was wrong with each conversation, its audit and a digest of the repaired transcript."""
    for conversation, group in groupby(edits, key=attrgetter("conversation")):
        digest, audit, lines = hashlib.sha256(), [], 0
        faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, None: 0}
        first = last = None
        distinct = illegal = cost = 0
        for e in group:
            audit.append(e.edit)
            faults[e.fault] += 1
            illegal += e.misplaced
            cost += e.cost
            if e.turn is not None and e.turn != last:
                first, last, distinct = e.turn if first is None else first, e.turn, distinct + 1
            if e.new_role is not None:
                digest.update(("\n" * (lines > 0) + f"{e.new_role}:{e.new_text}").encode("utf-8", "replace"))
                lines += 1
        gaps = last - first + 1 - distinct if distinct else 0
        yield Report(conversation, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest())


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    limit_text_batches(turns.sparkSession)
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")


def _streamed(rows: DataFrame, work, kind: type, columns: str, at_once: int = 500) -> DataFrame:
    """``work`` applied to all rows of a partition as one stream, with ``kind`` tuples as result."""
    id_type = rows.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_field = None

        def all_rows():
            nonlocal id_field
            for batch in batches:
                id_field = batch.schema.field("conversation").type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        results = work(all_rows())
        kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
        types = [kinds[c.split()[1]] for c in columns.split(", ")]
        while part := list(islice(results, at_once)):
            yield pa.RecordBatch.from_arrays([pa.array(values, type=t) for values, t in zip(zip(*part), [id_field, *types])], names=list(kind._fields))

    return rows.mapInArrow(run, f"conversation {id_type}, {columns}")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each edit. Those with a ``new_role``, by position, are the repaired conversation."""
    return _streamed(_in_order(turns, conversation, turn, role, text), edits_of, Edit,
                     "position long, edit string, cost long, turn long, role string, new_role string, new_text string, fault string, misplaced boolean",
                     ).withColumnRenamed("conversation", conversation)


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the edits as a string, and a digest of the repaired transcript.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each other.
    """
    return _streamed(_in_order(turns, conversation, turn, role, text), lambda rows: reports_of(edits_of(rows)), Report,
                     "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
                     ).withColumnRenamed("conversation", conversation)
