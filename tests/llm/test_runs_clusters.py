"""Periodic runs and clusters against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from faultline.llm import clustering, runs


def runs_by_brute_force(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length, part = i - start + q, words[start:i + q]
            if length >= max(shortest, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[int]:
    n, kinds = rng.randint(0, 200), rng.choice([1, 2, 3, 5, 50])
    words = [rng.randrange(kinds) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n else 0):
        start, period = rng.randrange(n), rng.randint(1, 60)
        for i in range(start + period, min(n, start + period * rng.randint(2, 6) + rng.randint(0, 5))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("shortest", [3, 4, 7, 12, 24, 30])
def test_runs_match_trying_every_period(shortest):
    rng = random.Random(shortest)
    for _ in range(300):
        words = made_up_words(rng)
        found = runs.find_runs(np.array(words, dtype=np.int64), shortest)
        assert list(zip(*[c.tolist() for c in found])) == runs_by_brute_force(words, shortest)


def test_collapsed_texts_keep_the_first_period(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "é " * 100, "a b\x0bc\x1c " * 40, "x " * 30_000 + "end"]
    texts += [rng.choice([" ", "\n ", "\t"]).join(f"w{w}" for w in made_up_words(rng)) for _ in range(150)] * 2
    documents = spark.createDataFrame([(i if i else None, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r["doc_id"] or 0: r for r in runs.collapse_runs(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = runs_by_brute_force(words, 24) if len(words) < 10_000 else [(0, 30_000, 1)]
        assert [tuple(r) for r in found[i]["runs"]] == expected
        gone = {j for start, length, period in expected for j in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert found[i]["n_words"] == len(words)
    assert runs.collapse_runs(documents.limit(0)).count() == 0


def clusters_by_brute_force(vectors: dict[int, list[float]], k: int, rounds: int, scale: int):
    codes = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centroids = [codes[i] for i in sorted(codes, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {n: [v for v in codes.values() if nearest(v)[1] == n] for n in range(len(centroids))}
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in codes.items()}, centroids


def test_clusters_match_plain_arithmetic(spark):
    rng = random.Random(9)
    vectors = {i: [rng.uniform(-1, 1) + (i % 4) for _ in range(6)] for i in range(-20, 200)}
    vectors |= {300 + i: [0.5] * 6 for i in range(100)}  # a third of the rows are equal, so some centroids may lose all their vectors
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.nan] * 6), (905, [math.inf] * 6)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, Cluster string").repartition(4)
    out = clustering.cluster_vectors(rows, k=7, dimensions=6)
    assert out.columns == ["vec_id", "embedding", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    found = out.withColumn("sha", clustering.centroid_sha256("centroid")).collect()
    expected, centroids = clusters_by_brute_force(vectors, 7, 3, 64)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == expected and len(found) == len(vectors)
    for r in found:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["sha"] == hashlib.sha256(",".join(map(str, r["centroid"])).encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for d, c in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for d, _ in expected.values())


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    found = clustering.cluster_vectors(rows, dimensions=2).collect()
    assert len(found) == 3 and {r["distance"] for r in found} == {0}
    assert clustering.cluster_vectors(rows.limit(0), dimensions=2).count() == 0
