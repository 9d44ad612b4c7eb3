"""Similarity groups against comparing all pairs, the quality sample on held-out labels, and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultline.llm import quality, similar


def sequences(text: str | None) -> set:
    words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in (text or "").replace("\x0b", " ").replace("\x0c", " ")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: sequences(t) for i, t in rows}
    lead = {i: i for i in sets}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 4 * len(sets[a]) <= 5 * len(sets[b]) <= 7 * len(sets[a]) and top(a) != top(b):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((top(a), top(b)))
                    lead[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts with copies that differ more and more, and passages that many of them share."""
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    passage, texts = fresh(40), [None, "", " \n", "One", "one", "One two three", "one  two\tthree", "a b c d e", "A b c d E", "\x1c", "ÄÖ b c d e f"]
    for _ in range(60):
        base = fresh(rng.choice([4, 8, 20, 60, 200, 500]))
        if rng.random() < 0.5:
            base += passage
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 4])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = fresh(1)[0]
            texts.append(" ".join(copy[rng.randint(0, len(copy) // 12):]))
    texts += [" ".join(passage + fresh(rng.randint(1, 14))) for _ in range(60)]  # mostly the common passage
    crowd = fresh(100)
    for _ in range(60):  # a large group of near copies
        copy = list(crowd)
        copy[rng.randrange(100)] = "other"
        texts.append(" ".join(copy))
    texts += [" ".join(crowd)] * 30
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_match_comparing_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)).withColumn("node", F.lit("x")).repartition(6)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(df).collect()}
    assert found == groups_by_brute_force(rows)


def test_parities_never_rule_out_a_link(spark):
    rng = np.random.default_rng(2)
    sets = {}
    for i in range(0, 200, 2):
        size = int(rng.choice([1, 5, 31, 33, 64, 300, 1030]))
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        changed = int(rng.integers(0, size // 4 + 1))
        sets[i], sets[i + 1] = a, np.unique(np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed // 2, dtype=np.uint64)]))
    parities = spark.createDataFrame([(i, len(s), similar._parity(s), i) for i, s in sets.items()], "node long, n long, parity binary, component long")
    alike = {(i, i + 1) for i in range(0, 200, 2) if 9 * len(np.intersect1d(sets[i], sets[i + 1])) >= 4 * (len(sets[i]) + len(sets[i + 1]))}
    pairs = spark.createDataFrame([(i, i + 1) for i in range(0, 200, 2)] + [(i, i + 2) for i in range(0, 198, 2)], "a long, b long")
    close = {tuple(r) for r in similar._close(pairs, parities).collect()}
    in_blocks = {tuple(r) for r in similar._close_in_blocks(parities.selectExpr("1L as hub", "node", "component"), parities.drop("component")).collect()}
    assert 20 < len(alike) < 90 and alike <= close and alike <= in_blocks and len(in_blocks) < 300


def test_similar_sets_always_share_a_segment():
    rng = np.random.default_rng(1)
    for size in [1, 2, 4, 5, 9, 10, 40, 41, 300, 2000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            changed = size // 9
            b = np.unique(np.concatenate([a[rng.permutation(size)[changed:]], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]))
            shared = set(similar._bands(len(a))) & set(similar._bands(len(b)))
            assert shared and all(similar._segments(k) > len(np.setxor1d(a, b)) for k in shared)


def test_rows_without_an_id_or_with_the_same_link_by_their_texts(spark):
    rng = random.Random(8)
    fresh = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(50))
    a, b, c = fresh(), fresh(), fresh()
    rows = [(None, a), (None, a + " x"), (5, a + " y"), (7, b), (7, c), (7, c), (9, b + " x"), (3, c + " x"), (None, fresh()), (None, None)]
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    by_size = sorted(((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found))
    assert by_size == sorted([(0, 46, 5), (0, 47, 5), (5, 47, 5), (7, 46, 7), (7, 46, 3), (7, 46, 3), (9, 47, 7), (3, 47, 3), (0, 46, 0), (0, 0, 0)])


def test_no_documents_have_no_groups(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_kth_largest(spark):
    rng = random.Random(4)
    values = [rng.choice([rng.randrange(-10**15, 10**15), 7, rng.randrange(50)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 2, 100, 300, 500):
        assert quality.kth_largest(df, k) == sorted(values, reverse=True)[k - 1]


def test_quality_sample_keeps_good_documents(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ta", "re", "mi", "lo", "sun"]) for _ in range(rng.randint(1, 4)))
    good = [" ".join(word() for _ in range(rng.randint(30, 200))) + "." for _ in range(400)]
    junk = [" ".join([word() + "%%%" for _ in range(100)]) for _ in range(30)] + [" ".join([word()] * 80) for _ in range(30)]
    odd = [None, ""]  # weigh as much as the corpus, and stay
    df = spark.createDataFrame([(i, t, 0.0, "x") for i, t in enumerate(good + junk + odd)], "doc_id long, text string, log_weight double, weight string")
    labels = spark.createDataFrame([(i,) for i in [*range(0, 400, 2), 10**6, None]], "doc_id long")
    kept = quality.sample_good(df.repartition(4), labels)
    assert kept.columns == ["doc_id", "text", "weight", "log_weight", "log_key"]
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert len(ids & set(range(400))) >= 398 and not ids & set(range(400, 460)) and {460, 461} <= ids
    assert quality.sample_good(df, labels.limit(0)).count() == 462
    assert quality.sample_good(df.limit(0), labels).count() == 0


def test_pipeline_stages_hand_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
        if name != "mixing sources to target weights":
            assert 0 < docs.count() <= before
            before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert pieces.agg(F.sum("length")).first()[0] == pieces.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
