"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from remitmatch.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT = {"user": "u", "assistant": "a", "system": "s"}


def search(turns):
    """Cost, audit and roles of the best of all edit sequences with at most two insertions in a gap."""
    options = []
    for t in turns:
        extra = 5 if t.fault == "truncated" else 0
        own = [("D", 2, "")]
        if t.fault not in ("blank", "duplicate"):
            own += [("K", extra, (t.role or "?")[0]), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        options.append(own)
    gaps = [("I" * len(x), 5 * len(x), x) for x in ("", "u", "a", "ua", "au")]
    places = [gaps]
    for own in options:
        places += [own, gaps]
    return min((sum(c for _, c, _ in p), "".join(e for e, _, _ in p), roles) for p in product(*places)
               if re.fullmatch("(s?(ua)+)?", roles := "".join(r for _, _, r in p)))


def some_turns(rnd, n):
    return [(i, rnd.choice(["user", "assistant", "system", "user", "assistant", "other", None]), rnd.choice(["Yes.", "No!", "And", " ", f"Text {i}.", None])) for i in range(n)]


@pytest.mark.parametrize("modulus", [cr.MODULUS, 3])
def test_equals_search_over_all_edits(monkeypatch, modulus):
    """A tiny modulus makes most hashes collide."""
    monkeypatch.setattr(cr, "MODULUS", modulus)
    rnd = random.Random(4)
    for _ in range(60):
        turns = list(cr.with_faults(some_turns(rnd, rnd.randint(0, 3))))
        got = list(cr.cheapest_edits(turns))
        cost, audit, roles = search(turns)
        assert "".join(n.edit for n in got) == audit
        assert "".join(n.role[0] for n in got if n.role) == roles


def plain_best(turns):
    """The same dynamic programme on whole strings."""
    def put(best, state, cost, audit):
        best[state] = min(best.get(state, (cost, audit)), (cost, audit))

    best = {"": (0, "")}
    for t in [*turns, None]:
        for to, before in (("u", ["", "s", "a"]), ("a", ["u"])):
            for state in before:
                if state in best:
                    put(best, to, best[state][0] + 5, best[state][1] + "I")
        if t is None:
            break
        new = {}
        for state, (cost, audit) in best.items():
            put(new, state, cost + 2, audit + "D")
            if t.fault not in ("blank", "duplicate"):
                extra = 5 if t.fault == "truncated" else 0
                for to in cr.FOLLOWS[state]:
                    keep = (t.role or "?")[0] == to
                    if keep or to != "s":
                        put(new, to, cost + extra + (not keep), audit + ("K" if keep else "R"))
        best = new
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("modulus", [cr.MODULUS, 5])
@pytest.mark.parametrize("at_once", [1, 7, 10_000])
def test_long_conversations(monkeypatch, modulus, at_once):
    monkeypatch.setattr(cr, "MODULUS", modulus)
    rnd = random.Random(9)
    for roles in (["user", "assistant"], ["system"], ["user"], ["other", "system", "user", "assistant"]):
        rows = [(i, rnd.choice(roles), f"Text {rnd.randint(0, 900)}" + rnd.choice([".", ".", ""])) for i in range(400)]
        turns = list(cr.with_faults(rows))
        edits = list(cr.edits_of((1, *r) for r in rows)) if at_once == 10_000 else None
        audit = "".join(n.edit for n in cr.cheapest_edits(turns, at_once))
        cost, expected = plain_best(turns)
        assert audit == expected
        assert edits is None or sum(e.cost for e in edits) == cost


def test_edits_are_passed_on_before_the_end():
    taken = 0

    def endless():
        nonlocal taken
        while True:
            taken += 1
            yield cr.Turn(taken, ("assistant", "user")[taken % 2], f"{taken}.", None, False)

    edits = cr.cheapest_edits(endless())
    assert [next(edits).edit for _ in range(5000)] == ["K"] * 5000 and taken < 5200


def test_report_and_repaired_turns_agree(spark):
    rnd = random.Random(2)
    rows = [(c, *t) for c in range(80) for t in some_turns(rnd, rnd.randint(1, 9)) if rnd.random() < 0.9]
    rows += [(200, None, "user", "Hi."), (200, 5, "user", "Hi."), (200, 9, "assistant", "x" * 2_000_000 + "."), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"edit": F.lit(1), "conversation": F.lit(2)}).repartition(7)
    report = {r["conv_id"]: r for r in cr.repair_report(turns).collect()}
    edits = sorted(cr.repair_conversations(turns).collect(), key=lambda e: (e["conv_id"] is None, e["conv_id"], e["position"]))
    assert set(report) == {r[0] for r in rows}
    for conv, group in groupby(edits, key=lambda e: e["conv_id"]):
        group, r = list(group), report[conv]
        kept = [e for e in group if e["new_role"]]
        assert re.fullmatch("(s?(ua)+)?", "".join(e["new_role"][0] for e in kept))
        assert r["audit"] == "".join(e["edit"] for e in group) and r["cost"] == sum(e["cost"] for e in group)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{e['new_role']}:{e['new_text']}" for e in kept).encode()).hexdigest()
        assert r["blank"] == sum(e["fault"] == "blank" for e in group)
        turns_of = {x[1] for x in rows if x[0] == conv and x[1] is not None}
        assert r["gaps"] == (max(turns_of) - min(turns_of) + 1 - len(turns_of) if turns_of else 0)
    assert (report[200]["gaps"], report[200]["duplicate"], report[200]["audit"]) == (3, 1, "KDK")
    assert report[None]["audit"] == "KK"


def test_empty_table(spark):
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert cr.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
