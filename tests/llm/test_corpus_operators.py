"""The corpus operators against brute force, on small rows made here, odd ones included."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.llm import chat, exactdedup, mixing, packing, sharding, tokenfiles, topk, warc
from faultline.llm.frames import lower_ascii
from faultline.llm.tokens import WordTokenizer, ids_crc32
from faultline.session import fresh_dir

LONG = " ".join(f"word{i % 977}," for i in range(30_000))
#: Null, empty and very long texts, repeated rows, other letters and odd white space. Made up for these tests.
TEXTS = ["The cat sat.", "the CAT sat.", None, "", " ", LONG, "ÄÖ straße", "äÖ straße", "a b\x1c c\x0bd", "The cat sat.",
         "<|endoftext|> it's 12,5%... \n\n  done", "x", None]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None if i % 5 == 4 else f"s{i % 3}", -1, "kept") for i, text in enumerate(TEXTS)]
    rows += [(100 + i, f"document {i} has " + "some words " * (i % 7), "s0" if i % 3 else "big", -1, "kept") for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, row string").repartition(5)


def tokenizer(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    return lambda text: plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_change_no_ids(name):
    plain, words = plain_ids(name), WordTokenizer(tokenizer(name), most=50)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from("abcde Z.,'!-\n\t\r  \x85\x1c12é"), st.characters(exclude_categories=["Cs"])), max_size=40))
    def same(text):
        assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == plain(text)

    same()
    for text in TEXTS:
        assert np.frombuffer(words.ids(text or ""), dtype="<u4").tolist() == plain(text)


def test_packing_keeps_every_id_once(documents):
    plain = plain_ids("byte_bpe_50k.json")
    pieces = packing.pack_sequences(documents, tokenizer("byte_bpe_50k.json"), length=64).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], dtype="<u4").tolist()
        assert len(ids) == p["length"] > 0
        found[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for row in documents.collect():
        ids = [x for _, part, _ in sorted(found[row["doc_id"]]) for x in part]
        assert ids == plain(row["text"]) + [0]
        assert {n for _, _, n in found[row["doc_id"]]} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or (number == len(sequences) - 1 and at < 64)


def test_token_files_round_trip(spark, documents):
    import pyarrow.parquet as pq

    plain, path = plain_ids("word_bpe_49k.json"), fresh_dir(spark, "files")
    tokenfiles.write_token_files(documents, path, tokenizer("word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in tokenfiles.read_token_files(spark, path).withColumn("crc", ids_crc32("ids")).collect()}
    before = 0
    for row in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        ids = plain(row["text"]) + [2]
        assert (rows[row["doc_id"]]["start"], rows[row["doc_id"]]["ids"]) == (before, ids)
        assert rows[row["doc_id"]]["crc"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        before += len(ids)
    assert len(rows) == documents.count()
    name = next(f for f in sorted(os.listdir(path.removeprefix("file://"))) if f.endswith(".parquet"))
    group = pq.ParquetFile(os.path.join(path.removeprefix("file://"), name)).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_column_index
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings


def test_archives_give_back_every_page(spark):
    # Made-up pages: shared payloads, an empty one, a null, one that imitates a record, and a repeated row.
    pages = [(1, "http://a", "same"), (2, "http://b\r\nWARC-Type: x", "same"), (3, None, None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\né" * 50_000),
             (6, "u", "same"), (7, "u", "own"), (7, "u", "own")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(df, fresh_dir(spark, "warc"), file_bytes=300)
    assert files.agg(F.sum("records")).first()[0] == len(pages)
    rows = sorted(warc.read_archives(files).collect(), key=lambda r: r["record_id"])
    assert len(rows) == len(pages) and all(r["verified"] for r in rows)
    for row, (number, _, html) in zip(rows, pages):
        assert row["record_id"] == f"urn:page:{number}"
        assert row["payload_bytes"] == len((html or "").encode())
        assert "sha1:" + row["payload_digest"] == warc._digest((html or "").encode())
        largest = max(n for n, _, other in pages if (other or "") == (html or ""))
        assert row["record_type"] == ("response" if largest == number else "revisit")
        assert row["refers_to"] == (None if largest == number else f"urn:page:{largest}")
        assert row["payload"] == ((html or "") if largest == number else None)


def test_damaged_archives_are_noticed():
    record = warc._page_record({"page_id": 1, "url": "u", "html": "text " * 100, "refers_to": None})
    assert [r["verified"] for r in warc.read_records(io.BytesIO(record * 3))] == [True] * 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record + record[:-30])))
    changed = zlib.compress(zlib.decompress(record, 31).replace(b"text text", b"test text", 1), 6, 31)
    assert [r["verified"] for r in warc.read_records(io.BytesIO(changed))] == [False]


def test_exact_copies_match_grouping(documents):
    known, new = exactdedup.split_at_middle(documents)
    assert known.count() and new.count()
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for row in documents.collect():
        groups[lower(row["text"])].append(row["doc_id"])
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    for a, b in ((known, new), (documents.limit(0), documents), (documents, documents.limit(0))):
        rows = exactdedup.find_copies(a, b).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
        assert len(rows) == documents.count() and set(map(tuple, rows)) == expected


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 5000])
def test_filters_never_miss_a_key(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    made = exactdedup.FuseFilter.build(np.concatenate([keys, keys]))
    assert made.holds(keys).all()
    others = np.random.default_rng(n + 1).integers(1 << 63, (1 << 64) - 1, 20_000, dtype=np.uint64)
    assert made.holds(others).mean() < 0.01


def test_lower_case_changes_letters_a_to_z_only(spark):
    text = "AZaz[`{@ ÄÖİΣ\t\u212a"  # the last one is the Kelvin sign, which is no K
    assert spark.createDataFrame([(text,)], "t string").select(lower_ascii(F.col("t"))).first()[0] == "azaz" + text[4:]


def test_best_fit_takes_the_tightest_bin():
    random.seed(5)
    for _ in range(30):
        sizes = [random.randint(1, 40) for _ in range(random.randint(0, 60))]
        where, opened = sharding.best_fit_decreasing(sizes, 50)
        free: list[int] = []
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            fits = [(room, b) for b, room in enumerate(free) if room >= sizes[i]]
            if not fits:
                free.append(50)
            assert free[where[i]] == (min(fits)[0] if fits else 50)
            free[where[i]] -= sizes[i]
        assert opened == len(free)


def test_shards_are_even_and_keep_copies_together(spark, documents):
    copies = spark.createDataFrame([(1000 + i, "copied " * 20, None, 0, "") for i in range(3000)], documents.schema)
    texts = spark.range(3000).select((F.col("id") + 9000).alias("doc_id"), F.concat(F.lit("text "), F.pmod(F.xxhash64("id"), F.lit(1500))).alias("text"),
                                     F.lit("s").alias("source"), F.lit(0).cast("long").alias("size"), F.lit("").alias("row"))
    whole = documents.where(F.length("text") < 1000).unionByName(copies).unionByName(texts)
    rows = sharding.assign_shards(whole, shards=4).collect()
    assert len(rows) == whole.count() and rows[0].__fields__ == ["doc_id", "text", "source", "row", "size", "shard", "slot"]
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text"] or ""].add(r["shard"])
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for text, h in homes.items() if not text.startswith("copied"))


def test_mix_reaches_targets(spark, documents):
    rows = mixing.plan_mix(documents).collect()
    sources = {r["doc_id"]: r["source"] for r in documents.collect()}
    assert len(rows) == len(sources)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = sources[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    # Share out by weight again and again until no source is above three times its size.
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    want, full = {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        want = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and want[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    for s in names:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.plan_mix(documents.repartition(2)).collect()), key=str)

    plan = {r["doc_id"]: r["taken"] for r in rows}
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    words = defaultdict(int)
    for r in mixed.collect():
        assert (texts[r["doc_id"]] or "").startswith(r["text"] or "")
        words[r["doc_id"]] += len((r["text"] or "").encode().split())
    assert {k: v for k, v in words.items() if v} == {k: v for k, v in plan.items() if v}


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(400, 6)).astype("f4")]
    vectors[50:250] = [vectors[0]] * 200  # a very common vector
    rows = list(enumerate(vectors)) + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [float("inf")] * 6), (None, vectors[0])]
    df = spark.createDataFrame(rows, "id long, v array<float>").repartition(7).select("id", topk.whole_codes(F.col("v")).alias("codes"))
    codes = np.floor(256 * np.array(vectors)).astype(int)
    scores = codes @ codes.T
    found = defaultdict(list)
    for r in sorted(topk.top_scores(df.where("id % 50 = 0"), df).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert found == {q: sorted(((i, scores[q, i]) for i in range(400) if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 400, 50)}
    few = df.where("id < 3")
    assert topk.top_scores(few, few).groupBy("query_id").count().where("count = 2").count() == 3
    assert topk.top_scores(df.limit(0), df).count() == 0 == topk.top_scores(few, df.limit(0)).count()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\\n\n", ""]),
                          st.lists(st.sampled_from(["### ", "</turn>", "\\", "\n", "\n</turn>\n", "x", "###", " "])).map("".join)), max_size=5))
def test_formatted_turns_can_be_read_back(turns):
    text, spans = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2])] == [t for role, t in turns if role == "assistant"]


def test_best_branches_of_reply_trees(spark):
    rng, rows = random.Random(2), []
    for tree in range(8):  # made-up threads
        for message in range(rng.randint(1, 40)):
            parent = rng.randrange(message) if message and rng.random() < 0.95 else None
            rows.append((tree, message, parent, rng.choice([None, 0.5, 1.0, 2.0]), rng.choice(["user", "assistant", None]), rng.choice([None, "", f"text {message}"])))
    df = spark.createDataFrame(rows, "tree long, message long, parent long, score double, role string, text string")
    expected = {}
    for tree in range(8):
        own = {m: (p, s or 0, role or "", text or "") for t, m, p, s, role, text in rows if t == tree}
        ranked = []
        for leaf in own.keys() - {p for p, *_ in own.values()}:
            path, at = [], leaf
            while at is not None:
                path.insert(0, at)
                at = own[at][0]
            ranked.append((-sum(own[m][1] for m in path), leaf, [own[m][2:] for m in path]))
        for branch, (_, _, turns) in enumerate(sorted(ranked)[:2], 1):
            expected[tree, branch] = turns
    found = chat.format_conversations(df, branches=2).collect()
    assert {(r["tree"], r["branch"]): chat.parse_turns(r["formatted"]) for r in found} == expected


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    assert packing.pack_sequences(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert exactdedup.find_copies(none, none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert mixing.plan_mix(none).count() == 0 == mixing.mix_documents(none).count()
    assert chat.format_conversations(chat.threads(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "warc"))).count() == 0
    path = fresh_dir(spark, "files")
    tokenfiles.write_token_files(none, path, tokenizer("word_bpe_49k.json"))
    assert tokenfiles.read_token_files(spark, path).count() == 0
