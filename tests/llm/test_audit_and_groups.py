"""Filter audit, MinHash groups and clustering against brute force on small made-up tables."""

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from basketlens.llm import centroid_clustering, filter_audit, minhash_forest
from tests.llm.test_corpus_operators import smallest_reachable


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def failures_by_hand(docs):
    found = {}
    for i, text, _ in docs:
        t, w = text or "", words(text)
        copy = any((o or "") == t and j is not None and (i is None or j < i) for j, o, _ in docs)
        found[i, text] = {
            f for f, failed in zip("ABCDE", (
                len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                bool(re.search(r"[#$%&*|]", t)), copy,
            )) if failed
        }
    return found


def test_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    long = [" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(120)) for _ in range(4)]
    texts = [None, "", " ", *long, long[0], long[0] + " #", long[1].upper(), "same " * 150, "SAME " * 150, "é" * 9 + "A", "a b"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(150)] + [(None, long[0], "en"), (None, "odd", "en")]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(0, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("part", F.lit("x")).withColumn("n", F.lit(1))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in
             filter_audit.audit_orders(filter_audit.count_failures(table, marks), "ABCDE").collect()}
    failed = failures_by_hand(docs)
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    wanted = {}
    for part in ("en", "de", ""):
        rows = [(i, failed[i, t]) for i, t, p in docs if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                out, left, before = [r for r in left if f in r[1]], [r for r in left if f not in r[1]], len(left)
                shapley[f] += len(out)
                wanted[part, "".join(order), step] = [
                    len(left), before - len(left), sum(f in r[1] for r in rows) - len(out), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in out), sum(r[0] in toxic for r in out), f,
                ]
        for key, row in wanted.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    assert found == {key: tuple(row) for key, row in wanted.items()}
    empty = filter_audit.audit_orders(filter_audit.count_failures(table.where("false"), marks), "ABCDE")
    assert empty.count() == 0


def test_lattice_edges_take_part_in_every_order():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80 and sum(n for _, bit, n in edges if bit == 4) == math.factorial(5)


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    docs = [None, "", " \n", "One two", "one  TWO", "one two three", "ď", "Ď"]
    for n_words, n_copies in ((30, 12), (80, 12), (200, 40), (400, 10), (9, 4), (40_000, 2)):
        base = [f"{rng.choice('abc')}{rng.randint(0, 3000)}" for _ in range(n_words)]
        docs.append(" ".join(base))
        for _ in range(n_copies):
            copy = list(base)
            for _ in range(rng.randint(0, max(n_words // 40, 1))):
                copy[rng.randrange(n_words)] = "edited"
            docs.append(" ".join(copy))
    docs += docs[-60:-50]
    rng.shuffle(docs)
    rows = [(500 - i, t, 7) for i, t in enumerate(docs)]
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(sets, links)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_copies_that_resemble_only_the_original_are_found(spark):
    rng = random.Random(8)
    original = [f"w{i}" for i in range(400)]

    def edited():
        # Five changed words leave 88 % of the shingles that a copy and the original have, but 78 % of those of two copies.
        copy = original.copy()
        for at in rng.sample(range(10, 390, 10), 5):
            copy[at] = f"x{rng.random()}"
        return copy

    texts = [edited() for _ in range(1200)]
    texts.insert(700, original)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = minhash_forest.near_duplicates(docs).collect()
    assert len(found) == 1201 and {r.component_id for r in found} == {0}


def test_groups_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert minhash_forest.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "x"), (None, None)]
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.component_id or 0, r.kept) for r in found) == [(0, True), (0, True), (5, False), (5, True), (5, True)]


def clusters_by_hand(vectors, k, rounds):
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for v in whole.values() if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = {i: nearest(v) for i, v in whole.items()}
    total = sum(d for d, _ in found.values())
    return {
        i: (n, d, sum(e for e, m in found.values() if m == n), total, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in found.items()
    }


def test_clusters_equal_full_search(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 64))
    vectors = {i: (centres[i % 9] + rng.normal(size=64) * 0.4).tolist() for i in range(300)}
    vectors |= {300 + i: [round(x, 1) for x in (rng.normal(size=64) * 0.05).tolist()] for i in range(40)}  # many ties
    vectors |= {400: [0.0] * 64, 401: [0.0] * 64, 402: [-1000.0] * 64}
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [float("nan")] * 64), (905, [float("inf")] * 64)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    found = {r.vec_id: tuple(r)[1:] for r in centroid_clustering.cluster_vectors(table).collect()}
    assert found == clusters_by_hand(vectors, 16, 3)
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (2, [0.1] * 64), (None, [0.2] * 64)], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in centroid_clustering.cluster_vectors(few).collect()) == [0, 0, 0, 0]
    assert centroid_clustering.cluster_vectors(few.where("false")).count() == 0


def test_walk_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(6)
    centroids, vectors = (rng.integers(-40, 40, size=(n, 64)) for n in (200, 500))
    vectors[:100] = centroids[rng.integers(0, 200, 100)] + rng.integers(-1, 2, size=(100, 64))
    full = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = centroid_clustering.nearest(vectors, centroids)
    assert (number == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
