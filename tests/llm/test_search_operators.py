"""Clusters, fingerprints and ranked search against plain Python versions."""
import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from cardwatch.llm import fingerprints, ranked_search, vector_clusters

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "den far gim hul jop kat".split()]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def plain_clusters(vectors, k, rounds):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    order = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for v in vectors.values():
            held.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*held[n])] if n in held else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("n, spread", [(300, 1.0), (300, 0.02), (3, 1.0), (1, 1.0)])
def test_clusters_equal_full_search(spark, n, spread):
    rng = np.random.default_rng(n)
    middles = rng.normal(size=(6, 8))
    vectors = {i: (middles[i % 6] + spread * rng.normal(size=8)).tolist() for i in range(n)}
    if n > 10:
        vectors |= {1000 + i: vectors[i % 3] for i in range(30)}  # ties
    odd = [(5000, None), (5001, [1.0]), (5002, [None] * 8), (5003, [math.nan] * 8), (5004, [math.inf] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found, centroids = vector_clusters.cluster_vectors(table, clusters=12, rounds=4, components=8)
    expected, means = plain_clusters(vectors, 12, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == means


def test_no_vectors_no_clusters(spark):
    found, centroids = vector_clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, near string"))
    assert found.count() == 0 and len(centroids) == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    for a in sorted(nodes):
        stack = [a] if root[a] == a else []
        while stack:
            x = stack.pop()
            for b in nodes:
                if root[b] == b and b > a and linked(x, b):
                    root[b] = a
                    stack.append(b)
    return root


@pytest.mark.parametrize("block", [1 << 15, 64])
def test_fingerprint_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints.fingerprint_links, "__defaults__", (fingerprints.RADIUS, block))
    rows, pick = [], random.Random(3)
    for i in range(400):
        words = prose(i % 23, 120).split()
        for _ in range(i % 5):
            words[pick.randrange(len(words))] = pick.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, ""), (502, " \t Ä "), (503, "Word"), (504, "wOrd"), (505, prose(1, 40_000)), (505, "word")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in fingerprints.similar_documents(table).collect()]
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    assert sorted((i, f) for i, f, _ in got) == sorted((i, f"{p:016x}") for i, p in prints)
    nodes = sorted({p for _, p in prints})
    root = components(nodes, lambda a, b: (a ^ b).bit_count() <= 4)
    lowest = {}
    for i, p in prints:
        lowest[root[p]] = min(i, lowest.get(root[p], i))
    assert sorted(got) == sorted((i, f"{p:016x}", lowest[root[p]]) for i, p in prints)
    assert len({c for *_, c in got}) < len(got)


@pytest.mark.parametrize("n_prints", [10, 10**7, 10**10, 10**13])
def test_close_fingerprints_always_meet(n_prints):
    masks, pick = fingerprints.piece_masks(n_prints), random.Random(n_prints)
    for _ in range(300):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_carry_save_counters():
    rng = np.random.default_rng(1)
    near = np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 64, (500, 6)).astype(np.uint64)).cumsum(axis=1)[:, 3]
    prints = np.concatenate((near, rng.integers(0, 1 << 63, 500).astype(np.uint64), near[:20]))
    for radius in (0, 3, 4, 7):
        words = np.repeat(np.arange(-(-len(prints) // 64)), 9)
        asked = np.tile(prints[:9], len(words) // 9)
        left, close = fingerprints.close_lanes(fingerprints.bit_planes(prints), asked, words, radius)
        got = {(int(words[i]) * 64 + lane, int(asked[i])) for i, c in zip(left, close) for lane in range(64) if int(c) >> lane & 1}
        padded = [*prints.tolist(), *[0] * (-len(prints) % 64)]
        assert got == {(j, int(a)) for j, p in enumerate(padded) for a in prints[:9] if (p ^ int(a)).bit_count() <= radius}


def plain_search(docs, items, top=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(split(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, total = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 25 + (75 * n * n_docs) // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                    for t in split(text))
            scores += [(-s, i)] if s > 0 else []
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("batch_rows, block_chars", [(10_000, 4_000_000), (40, 300)])
def test_search_equals_brute_force(spark, monkeypatch, batch_rows, block_chars):
    monkeypatch.setattr(ranked_search.query_blocks, "__defaults__", (block_chars,))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    docs = [(i, prose(i % 290, 5 + i % 60) + (f" rare{i % 40}" if i % 3 else "")) for i in range(600)]
    docs += [(900, None), (901, ""), (902, "... !"), (903, "ÄÖ-bafar 12,5"), (904, prose(7, 30_000))]
    items = [(k, prose(k, 12) + f" RARE{k} {WORDS[k]}") for k in range(20)] + [(50, None), (51, "unseen"), (52, "12 ÄÖ ÄÖ")]
    table = lambda rows, key: spark.createDataFrame([(*r, "x") for r in rows], f"{key} long, text string, score string")
    got = ranked_search.search(table(docs, "doc_id"), table(items + items[:2], "item_id"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    empty = table([], "doc_id")
    assert ranked_search.search(empty, table(items, "item_id")).count() == 0
    assert ranked_search.search(table(docs, "doc_id"), table([], "item_id")).count() == 0
    assert fingerprints.similar_documents(empty).count() == 0
