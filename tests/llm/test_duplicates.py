"""SimHash and embedding groups against all pairs."""

import math
import random

import numpy as np
import pytest
import xxhash

from corpus_rows import ODD, SCHEMA, documents, prose
from remitmatch.llm import embedding_dedup, simhash


def plain_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[a] > root[b] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_simhash_groups_equal_all_pairs(spark):
    rows = documents(60) + [r for r in ODD if r[0] != 9004]
    base = prose("en", 400, 5)
    for k in range(20):
        words = base.split()
        words[k * 7] = "changed"
        rows.append((500 + k, " ".join(words), "en", "src0", 1))
    rows += [(700, base, "en", "a", 1), (701, base.upper(), "en", "b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS fp", "1 AS component")
    got = {r["doc_id"]: r for r in simhash.simhash_groups(docs, shingle=4, distance=4).collect()}
    prints = {r[0]: plain_fingerprint(r[1], 4) for r in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    expected = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(expected) - 10  # most of the edited copies do link


def test_links_at_exactly_the_distance(spark):
    rnd = random.Random(2)
    values = []
    for _ in range(40):
        x = rnd.getrandbits(64)
        for flips in (4, 5):
            y = x
            for p in rnd.sample(range(64), flips):
                y ^= 1 << p
            values.append((x, y, flips))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    for flips in (4, 5):
        fps = spark.createDataFrame([(signed(v),) for x, y, f in values if f == flips for v in (x, y)], "fp long")
        assert simhash.fingerprint_links(fps, 4).count() == (40 if flips == 4 else 0)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "en", "s", 1)] * 3 + [(None, "a b c d e", "en", "s", 1)], SCHEMA)
    assert [r["component_id"] for r in simhash.simhash_groups(docs).collect()] == [1] * 4
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_embedding_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    x = [c + rng.normal(scale=0.12, size=16) for c in centres for _ in range(8)]
    x += [x[0], x[0], x[0] * 3]
    rows = [(i, [float(v) for v in vec], 0) for i, vec in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [math.nan] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, [math.inf] * 16, 0), (905, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS id", "2 AS links")
    got = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(df, block=64).collect()}
    u = np.stack(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    links = near.sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    expected = components(range(len(x)), lambda a, b: near[a, b])
    assert np.mean([got[i]["component_id"] == expected[i] for i in range(len(x))]) > 0.98
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] and got[i]["component_id"] == i for i in range(900, 906))


def test_near_copies_that_fill_many_cells_are_all_linked(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=16) + rng.normal(scale=0.25, size=(4000, 16)), rng.normal(size=(2000, 16))])
    df = spark.createDataFrame([(i, [float(v) for v in vec]) for i, vec in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(df, block=100).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(x))] == (near.sum(1) - 1).tolist()
    expected = embedding_dedup._local_groups(*np.nonzero(near), len(x))
    assert [got[i]["component_id"] for i in range(len(x))] == expected.tolist()
    centres = embedding_dedup.spherical_kmeans(u, 60)
    assert len(set((u[:4000] @ centres.T).argmax(1))) > 24


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i)]) for i in range(10)] + [(20, [1.0, 2.0, 3.0]), (21, [2.0, 4.0, 6.0]), (22, [1.0]), (23, [2.0]), (24, [-1.0])]
    got = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == 15 and [got[i]["component_id"] for i in (20, 21, 22, 23, 24)] == [20, 20, 22, 22, 24]


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 0.0], 0)]])
def test_few_embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in embedding_dedup.embedding_groups(df).collect()] == [(1, 0, 1, True)] * len(rows)
