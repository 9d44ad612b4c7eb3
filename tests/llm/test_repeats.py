"""Repeated passages against looking up every string, on small texts made here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from faultline.llm import repeats
from faultline.llm.queries import unrepeated_text


def cut_by_brute_force(texts: list[bytes], length: int) -> list[tuple[list, bytes]]:
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = [[i, 0] for i in sorted(gone) if i - 1 not in gone]
        for s in spans:
            while s[0] + s[1] in gone:
                s[1] += 1
        out.append((spans, bytes(b for i, b in enumerate(t) if i not in gone)))
    return out


def made_up_texts(seed: int, length: int) -> list[str | None]:
    """Texts that share passages of about the wanted length, whole copies, runs of one letter, and a line that most have."""
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages, line = [fresh(rng.randint(length // 2, 3 * length)) for _ in range(6)], fresh(length + 5)
    texts = [None, "", fresh(length - 1), "a" * (3 * length), "ab" * (2 * length), "é" * length]
    for _ in range(80):
        parts = [fresh(rng.randint(0, 2 * length)) for _ in range(3)]
        parts += [p[rng.randint(0, 9):] for p in rng.sample(passages, rng.choice([0, 1, 2]))] + [line] * rng.choice([0, 1, 1])
        rng.shuffle(parts)
        texts.append("".join(parts))
    return texts + texts[20:30] * 3


@pytest.mark.parametrize("seed, length", [(1, 200), (2, 40), (4, 20), (5, 16), (6, 33)])
def test_cut_texts_match_looking_up_every_string(spark, seed, length):
    texts = made_up_texts(seed, length)
    plain = [(t or "").encode() for t in texts]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(7)
    found = {r["doc_id"]: ([[s["start"], s["length"]] for s in r["removed"]], bytes(r["kept"]), r["n_bytes"]) for r in repeats.cut_repeats(df, length).collect()}
    assert found == {i: (*cut, len(plain[i])) for i, cut in enumerate(cut_by_brute_force(plain, length))}


def test_long_texts_are_hashed_in_parts():
    rng = random.Random(1)
    text = bytes(rng.randrange(97, 105) for _ in range(10_000))
    for part in (64, 500, 1 << 20):
        repeats.PART, before = part, repeats.PART
        try:
            texts = iter([(1, 5, 0, text), (2, 0, 0, b"short"), (3, 0, 0, text[:99])])
            parts = [(t[a:b], r, p) for t, starts, (row, place, _) in repeats._together(texts, 20)
                     for a, b, r, p in zip(starts[:-1], starts[1:], row, place)]
        finally:
            repeats.PART = before
        strings = [(r, p + i, t[i:i + 20]) for t, r, p in parts for i in range(len(t) - 19)]
        assert strings == [(1, 5 + i, text[i:i + 20]) for i in range(9_981)] + [(3, i, text[i:i + 20]) for i in range(80)]


def test_query_over_stored_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    plain = [(r["text"] or "").encode() for r in rows]
    expected = {r["doc_id"]: (len(t), sum(n for _, n in spans), len(spans), hashlib.sha256(kept).hexdigest())
                for r, t, (spans, kept) in zip(rows, plain, cut_by_brute_force(plain, 200))}
    assert {r[0]: tuple(r)[1:] for r in unrepeated_text(spark, sf0001).collect()} == expected


def test_no_documents(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
