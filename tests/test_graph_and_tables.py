"""Connected components against union-find, the keyed-table merge, and
orphan suggestions against a brute-force search."""

import random
from decimal import Decimal

from remitmatch.operators.aliases import connected_components
from remitmatch.functions.similarity import ratio
from remitmatch.operators.candidates import orphan_candidates


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_on_long_chains(spark):
    rnd = random.Random(7)
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    rnd.shuffle(chain)
    extra = [(f"m{rnd.randint(0, 50):03d}", f"m{rnd.randint(0, 50):03d}") for _ in range(80)]
    edges = chain + extra
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: c for n, c in _union_find(edges).items() if any(n in e for e in edges if e[0] != e[1])}
    assert got == want


def test_orphan_candidates_brute_force(spark):
    rnd = random.Random(3)
    vendors = ["Acme Tools", "Acme Foods", "Nova Ltd", "Orion BV"]
    inv = [(f"INV-{i}", rnd.choice(vendors), rnd.choice(["USD", "EUR"]), Decimal(rnd.choice([100, 200, 300])), i)
           for i in range(40)]
    pay = [(i, f"PAY-{i}", rnd.choice(vendors + ["Someone"]), rnd.choice(["USD", "EUR"]),
            Decimal(rnd.choice([100, 200, 300, 400]))) for i in range(30)]
    got = {r.payment_id: r.invoice_id for r in orphan_candidates(
        spark.createDataFrame(pay, "seq long, payment_id string, payer_name string, currency string, amount decimal(18,2)"),
        spark.createDataFrame(inv, "invoice_id string, vendor string, currency string, amount decimal(18,2), seq long"),
    ).collect()}
    for seq, pid, payer, cur, amt in pay:
        same = [i for i in inv if i[2] == cur and i[3] == amt]
        near = [(-ratio(i[1], payer), i[4], i) for i in same if set(i[1].lower().split()) & set(payer.lower().split())]
        near = [n for n in near if n[0] <= -0.6]
        best = min(near)[2] if near else None
        assert got[pid] == (best[0] if best else None)
