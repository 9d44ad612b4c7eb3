"""Find every pair of documents that share most of their word sequences, and the groups these links form.

Two sets of sizes a and b with a Jaccard similarity of 0.8 or more differ in at most (a + b) / 9 elements. Cut the
space of all hashes into more segments than that, and at least one segment holds the same elements of both sets.
So documents that agree in no segment need no comparison. This is the partition method of Deng, Li, Wen and Feng,
"An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2015), with costs bounded for groups
of any size: see :func:`similar_groups`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import broadcast_up_to, stored
from faultline.operators.graph import connected_components

#: Words in a shingle.
WORDS = 5
#: A size band's largest set is this many times the largest of the band below.
BAND = 1.5
#: Documents that may share a segment and still be compared pair by pair for it.
MOST = 16
#: Sets that a task compares with as many others at once, where links can't be told from rare segments.
BLOCK = 1024

_M = 0x9E3779B97F4A7C15
_POWERS = [pow(0xD6E8FEB86659FD93, i, 1 << 64) for i in range(WORDS)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_M)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word sequences, A to Z in lower case.

    Words end at ASCII white space. A text of fewer words is one sequence; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.array([], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = min(len(words), WORDS)
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total += hashes[i:len(hashes) - n + 1 + i] * np.uint64(_POWERS[i])
    return np.unique(_mixed(total))


def _band_of(size: int) -> int:
    """The number of the smallest band that holds sets of this size."""
    band = 0
    while _largest(band) < size:
        band += 1
    return band


def _largest(band: int) -> int:
    return int(4 * BAND ** band)


def _bands(size: int) -> list[int]:
    """The bands in which a set meets its partners: that of the smaller set of each pair."""
    home = _band_of(size)
    return [home, home - 1] if home and 4 * size <= 5 * _largest(home - 1) else [home]


def _segments(band: int) -> int:
    """One more than the elements in which similar sets of a band differ, and some to spare for segments that don't count."""
    differ = _largest(band) // 4
    return differ + 1 + 8 + differ // 16


def _cut(hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the segments that hold elements, and where each begins. Sorted hashes lie in segment order."""
    where = ((hashes >> np.uint64(32)) * np.uint64(_segments(band))) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
    return where[starts], starts


def _set_id(hashes: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(_mixed(np.array([_mixed(hashes + np.uint64(1)).sum() + np.uint64(len(hashes))], dtype=np.uint64)).view(np.int64)[0])


def _parity(hashes: np.ndarray) -> bytes:
    """One bit for each value of the hashes' low bits: whether an odd number of elements has it.

    An element that only one of two sets has flips one bit, so the sets differ in at least as many elements as bits.
    """
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _described(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (an id of the document's set; null without one), ``n`` (its size), ``filled`` (segments with elements, by band)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            filled = [[len(_cut(s, b)[0]) for b in _bands(len(s))] if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([_band_of(len(s)) for s in sets], pa.int32()),
                 pa.array([(f + [0])[0] for f in filled], pa.int32()), pa.array([(f + [0, 0])[1] for f in filled], pa.int32())],
                names=["doc_id", "text_hash", "node", "n", "band", "filled_home", "filled_below"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(describe, f"doc_id {kind}, text_hash long, node long, n long, band int, filled_home int, filled_below int")


def _signed(documents: DataFrame) -> DataFrame:
    """A hash of each segment's elements (``key``) with the set's ``node``. The last two bits of ``key`` tell the band.

    A task gives each set once, however many copies it meets.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes = [np.array([], dtype=np.uint64)], [np.array([], dtype=np.int64)]
            for text in batch.column(0).to_pylist():
                hashes = shingles(text)
                if not len(hashes) or (node := _set_id(hashes)) in seen:
                    continue
                seen.add(node)
                mixed = _mixed(hashes)
                for band in _bands(len(hashes)):
                    where, starts = _cut(hashes, band)
                    key = _mixed(np.add.reduceat(mixed, starts) + where * np.uint64(_M) + np.uint64(band))
                    keys.append(key & ~np.uint64(3) | np.uint64(band & 3))
                    nodes.append(np.full(len(key), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], names=["key", "node"])

    return documents.select("text").mapInArrow(sign, "key long, node long")


def _meetings(signed: DataFrame) -> DataFrame:
    """What sets share segments, from rows sorted by segment.

    ``kind`` 'pair': ``a`` and ``b`` share ``n`` segments that few sets have. 'common': ``a`` has a segment that more than
    ``MOST`` sets have, with the key ``b``.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, common = np.array([], dtype=np.int64), np.array([], dtype=np.int64), None
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                nodes = np.concatenate([nodes, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
            keys, nodes = keys[new], nodes[new]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            many = (sizes > MOST) | (keys[starts] == common if common is not None else False)
            end = len(keys)  # the last segment's rows may go on in the next batch
            if batch is not None and not many[-1]:
                end, starts, sizes, many = starts[-1], starts[:-1], sizes[:-1], many[:-1]
            group, is_common = np.repeat(np.arange(len(starts)), sizes), np.repeat(many, sizes)
            a, b, kind = [], [], []
            for step in range(1, MOST):
                at = np.flatnonzero((group[step:] == group[:-step]) & ~is_common[step:]) if step < end else []
                if not len(at):
                    break
                a.append(nodes[at]), b.append(nodes[at + step]), kind.append(keys[at] & 3)
            if a:
                pairs, n = np.unique(np.stack([np.concatenate(a), np.concatenate(b), np.concatenate(kind)]), axis=1, return_counts=True)
                yield rows("pair", pairs[0], pairs[1], pairs[2], n)
            at = np.flatnonzero(is_common)
            if len(at) and common is not None and keys[0] == common:
                at = at[1:]  # carried over, so already given
            if len(at):
                yield rows("common", nodes[at], keys[at], keys[at] & 3, np.ones(len(at), dtype=np.int64))
            common = keys[-1] if many.size and end == len(keys) and many[-1] else None
            end = end - 1 if common is not None else end
            keys, nodes = keys[end:], nodes[end:]

    def rows(kind: str, a, b, band, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(a)), pa.array(a), pa.array(b), pa.array(band), pa.array(n)],
                                          names=["kind", "a", "b", "band", "n"])

    return (signed.repartition("key").sortWithinPartitions("key", "node")
            .mapInArrow(meet, "kind string, a long, b long, band long, n long"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets have a similarity of 0.8 or more, found by comparing the whole sets."""
    a, b = (sets.select(F.col("node").alias(c), F.col("hashes").alias(f"of_{c}")) for c in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(a, "a").join(b, "b").where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _close(pairs: DataFrame, parities: DataFrame) -> DataFrame:
    """The pairs whose parities don't rule out a similarity of 0.8. That is told from a small part of each set."""
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, *both in zip(*(c.to_pylist() for c in batch.columns[2:])):
                short, long = sorted(both, key=len)
                short, long, bits = int.from_bytes(short, "little"), int.from_bytes(long, "little"), 8 * len(short)
                long = long if len(both[0]) == len(both[1]) else (long >> bits) ^ (long & ((1 << bits) - 1))
                keep.append(9 * (short ^ long).bit_count() <= n)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a, b = (parities.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("parity").alias(f"of_{c}")) for c in "ab")
    sized = pairs.join(a, "a").join(b, "b").where(5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b"))
    return sized.select("a", "b", F.col("n_a") + F.col("n_b"), "of_a", "of_b").mapInArrow(screen, "a long, b long")


def _close_in_blocks(members: DataFrame, parities: DataFrame) -> DataFrame:
    """Pairs of the same ``hub`` but of different ``component`` whose parities don't rule out a similarity of 0.8.

    A group's sets are put together in blocks of about ``BLOCK``. Blocks, not sets, are copied for each comparison, and
    only close pairs are returned. So a group makes about as many rows as it has sets.
    """
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (members.join(blocks, "hub").join(parities, "node").groupBy("hub", own.alias("own"), "blocks")
             .agg(F.collect_list(F.struct("node", "component", "n", "parity")).alias("sets")))
    dealt = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "sets"))

    def compare(group: pa.Table) -> pa.Table:
        rows = [pa.Table.from_struct_array(x.values) for x in sorted(group["sets"], key=lambda x: x.values[0]["node"].as_py())]
        found = [np.zeros((0, 2), dtype=np.int64)]
        for a_bits, a in _by_length(rows[0]):
            for b_bits, b in _by_length(rows[-1]):
                if max(a_bits, b_bits) > 2 * min(a_bits, b_bits):
                    continue  # sizes too different for a link
                x, y = (_folded(t, min(a_bits, b_bits)) for t in (a, b))
                node, component, n = ([t[c].to_numpy() for t in (a, b)] for c in ("node", "component", "n"))
                for at in range(0, len(x), 32):
                    differ = np.bitwise_count(x[at:at + 32, None] ^ y[None]).sum(axis=2, dtype=np.int64)
                    close = (9 * differ <= n[0][at:at + 32, None] + n[1]) & (component[0][at:at + 32, None] != component[1])
                    i, j = np.nonzero(close)
                    found.append(np.sort(np.stack([node[0][at + i], node[1][j]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _by_length(sets: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    bits = 8 * pc.binary_length(sets["parity"]).to_numpy()
    return [(int(b), sets.filter(pa.array(bits == b))) for b in np.unique(bits)]


def _folded(sets: pa.Table, bits: int) -> np.ndarray:
    """A row of ``bits`` for each set, as for fewer low bits of the hashes."""
    parity = np.frombuffer(b"".join(sets["parity"].to_pylist()), dtype="<u8").reshape(sets.num_rows, -1)
    return parity if 64 * parity.shape[1] == bits else parity[:, :bits // 64] ^ parity[:, bits // 64:]


def _one_of_each(documents: DataFrame, nodes: DataFrame, described: DataFrame, compute, kind: str, name: str) -> DataFrame:
    """(``node``, ``n``, ``name``): what ``compute`` makes of the given sets, each taken again from one of its documents."""
    wanted = described.join(nodes, "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
    wanted = broadcast_up_to(stored(wanted.select("node", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash")), "wanted"), 1_000_000)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(compute, sets))],
                                                 names=["node", "n", name])

    rows = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select("node", "text").mapInArrow(work, f"node long, n long, {name} {kind}")
    return stored(rows, name)


def similar_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents with a Jaccard similarity of 0.8 or more of their five-word sequences, and group them by links.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from the document. The
    result is that of comparing all pairs:

    1. Documents with equal sets count as one from here on.
    2. Sets that share a segment few sets have are compared if they share as many as similar sets must.
    3. In a segment that many sets share, all are compared to one: the set with the most such segments, usually the
       text from which the others were copied. That joins large groups of near copies in linear time.
    4. A set that step 2 may have failed, because too few of its segments were rare, is compared to the other such
       sets around the same text, block by block, unless links already connect them all. So only large groups of
       texts that are almost similar cost more than linear time, and they make no more rows.

    Before two sets are compared as a whole, a few bits of each tell whether they differ in too many elements.

    Null and empty texts have no sequences and no links. Equal sequences are told by 64-bit hashes. Rows with a null id
    or one that repeats link by their own texts; a group in which all ids are null has a null ``component_id``. Other
    columns are ignored; an empty table gives no rows.
    """
    documents = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    described = stored(_described(documents), "described")
    meetings = stored(_meetings(_signed(documents)), "meetings")
    common = meetings.where("kind = 'common'")

    lost = common.groupBy(F.col("a").alias("node")).pivot("band", [0, 1, 2, 3]).count()
    nodes = described.where("node is not null").dropDuplicates(["node"]).join(lost, "node", "left")
    in_band = lambda band: F.coalesce(F.element_at(F.array(*[F.col(f"`{i}`") for i in range(4)]), (F.pmod(band, F.lit(4)) + 1).cast("int")), F.lit(0))
    nodes = stored(nodes.select("node", "n", "band", (F.col("filled_home") - in_band(F.col("band"))).alias("home"),
                                (F.col("filled_below") - in_band(F.col("band") - 1)).alias("below"), "filled_below"), "nodes")

    # Similar sets differ in at most (n + n) / 9 segments, so they share all others that count.
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("band").alias(f"band_{c}"),
                                  F.col("home").alias(f"home_{c}"), F.col("below").alias(f"below_{c}"))
    counted = lambda c: F.when(F.pmod(f"band_{c}", F.lit(4)) == F.col("band"), F.col(f"home_{c}")).otherwise(F.col(f"below_{c}"))
    rare = (meetings.where("kind = 'pair'").groupBy("a", "b", "band").agg(F.sum("n").alias("shared")).join(side("a"), "a").join(side("b"), "b")
            .where((5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b"))
                   & (F.col("shared") >= F.greatest(counted("a"), counted("b")) - F.floor((F.col("n_a") + F.col("n_b")) / 9))))
    # The text from which near copies were made has the most common segments: every copy's untouched parts.
    shared = common.groupBy("a", "band").count()
    hubs = common.join(shared, ["a", "band"]).groupBy("b").agg(F.max(F.struct("count", F.col("a").alias("hub"))).alias("most"))
    starred = common.select("a", "band", F.col("b").alias("key")).join(hubs.select(F.col("b").alias("key"), "most.hub"), "key").where("a != hub").select("a", "hub", "band").distinct()
    pairs = stored(rare.select("a", "b").unionByName(starred.select(F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b"))).distinct(), "pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(common.select(F.col("a").alias("node"))).distinct()
    parities = _one_of_each(documents, involved, described, _parity, "binary", "parity")

    def verified(close: DataFrame) -> DataFrame:
        close = stored(close, "close")
        nodes = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return stored(_similar(close, _one_of_each(documents, nodes, described, lambda s: s.view(np.int64), "array<long>", "hashes")), "links")

    links = verified(_close(pairs, parities))
    groups = stored(connected_components(involved.withColumnRenamed("node", "id"), links), "groups")

    unsure = nodes.select("node", F.explode(F.array(
        F.struct(F.pmod("band", F.lit(4)).cast("long").alias("band"), (F.col("home") <= F.floor(F.col("n") / 4)).alias("unsure")),
        F.struct(F.pmod(F.col("band") - 1, F.lit(4)).cast("long").alias("band"),
                 ((F.col("filled_below") > 0) & (F.col("below") <= F.floor(F.col("n") / 4))).alias("unsure")))).alias("in")).where("in.unsure").select("node", "in.band")
    left = (starred.select(F.explode(F.array("a", "hub")).alias("node"), "hub", "band").distinct().join(unsure, ["node", "band"])
            .join(groups.withColumnRenamed("id", "node"), "node").select("hub", "node", "component").distinct())
    several = left.groupBy("hub").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("hub")
    more = verified(_close_in_blocks(stored(left.join(several, "hub"), "left"), parities))
    if not more.isEmpty():
        groups = connected_components(involved.withColumnRenamed("node", "id"), links.unionByName(more))

    labelled = described.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = stored(labelled.select("doc_id", "n", "component"), "labelled")
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
