"""Remove every passage that also stands elsewhere in the corpus, judged byte by byte.

A suffix array would put all places of the corpus in the order of the text that follows them, and passages that
repeat would be neighbours. Sorting all places moves many times the corpus. But as in induced sorting, a few places
decide for most of the others:

1. Of each string of the wanted length, the smallest of its short substrings is its anchor, so equal strings have
   equal anchors at the same place. Stretches of strings around one anchor are sorted by anchor and whole text.
   Neighbours that agree as a whole repeat. Around an anchor that occurs once, nothing repeats.
2. What that leaves open, mainly the ends of common passages, is sorted again in blocks of eight strings: by the
   core that all eight share, then by the rest.
3. Strings of blocks whose core repeats, but not the rest, are sorted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import stored

#: Bytes that a task hashes at once. Longer texts are taken in parts that overlap.
PART = 1 << 20

_BASE = 0xD6E8FEB86659FD93
#: Strings in a block, one for each byte of a number.
BLOCK = 8
#: What some strings turned out to be, or wait for: repeated; not settled by this sort; their ``a`` occurs in one
#: form only, once or several times; it occurs in several forms, all of which go to the next sort anyway.
REPEATED, COMPARE, ALONE, SEVERAL, COMPARED = range(5)
_FIELDS = ["state", "row", "first", "strings", "a", "b", "left", "right"]
#: ``strings`` strings of a row's text, the first of which begins at ``first``. They are sorted by ``a``, then ``b``. Settled
#: ones pass the sort with a random ``a``; those for the next sort keep theirs in ``b``.
_SCHEMA = "state int, " + ", ".join(f"{f} long" for f in _FIELDS[1:])
_REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(2 * PART, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Hashes:
    """Hashes of any stretches, of 8 bytes at least, of at most ``2 * PART`` bytes."""

    def __init__(self, text: bytes):
        eights = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), dtype=np.uint8), 8)
        self.eights = np.ascontiguousarray(eights).view("<u8").ravel()  # the eight bytes that begin at each place
        terms = _mixed(self.eights[:len(text) - 7])
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms * _powers(_BASE)[:len(terms)])])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + length - 7] - self.sums[start]) * _powers(pow(_BASE, -1, 1 << 64))[start])

    def of_all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length + 7
        return _mixed((self.sums[length - 7:] - self.sums[:n]) * _powers(pow(_BASE, -1, 1 << 64))[:n])


def _together(texts: Iterator[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Join short texts and cut long ones: (bytes, where each text begins there, the three numbers given with each).

    The second number is the text's place in its row and moves on in a text that is cut.
    """
    held, size = [], 0
    for row, place, anchor, text in chain(texts, [(0, 0, 0, None)]):
        for at in range(0, max(1, len(text) - length + 1), PART - length) if text is not None else [None]:
            part = text[at:at + PART - 1] if at is not None else None
            if held and (part is None or size + len(part) > 2 * PART - 1):
                yield b"".join(p for *_, p in held), np.cumsum([0] + [len(p) for *_, p in held]), np.array([x[:3] for x in held]).T
                held, size = [], 0
            if part is not None and len(part) >= length:
                held.append((row, place + at, anchor, part))
                size += len(part)


def _strings(starts: np.ndarray, length: int) -> np.ndarray:
    """Where the strings begin that lie in one text."""
    ends = np.repeat(starts[1:], np.diff(starts))[:starts[-1] - length + 1]
    return np.flatnonzero(np.arange(len(ends)) + length <= ends)


def _stretches(text: bytes, starts: np.ndarray, _: np.ndarray, length: int) -> list[np.ndarray]:
    """Stretches of strings with one anchor: (first, strings, anchor's hash, hash of the whole, anchor's place, 0)."""
    short = max(8, length // 3)
    hashes, n, width = _Hashes(text), len(text) - length + 1, length - short + 1
    anchors = hashes.of_all(short)
    # The smallest anchor of each string, the first of equal ones: its place is kept in the lower half.
    order = (anchors & ~np.uint64(0xFFFFFFFF)) | np.arange(len(anchors), dtype=np.uint64)
    blocks = np.full(-(-len(order) // width) * width, ~np.uint64(0))
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, width)
    left, right = np.minimum.accumulate(blocks, axis=1).ravel(), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:n], left[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    string = _strings(starts, length)
    anchor = anchor[string]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1] + 1)])[:len(string)])
    first, strings, place = string[new], np.diff(np.append(new, len(string))), anchor[new] - string[new]
    whole = hashes.of(first, strings + length - 1) + _mixed(place.astype(np.uint64) << np.uint64(32) | strings.astype(np.uint64))
    return [first, strings, anchors[anchor[new]], _mixed(whole), place, np.zeros(len(new), dtype=np.int64)]


def _chained(x: np.ndarray, *more: np.ndarray) -> np.ndarray:
    x = _mixed(x)
    for y in more:
        x = _mixed(x + y.astype(np.uint64))
    return x


def _low_bytes(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The first ``n`` of eight bytes, 7 at most."""
    return x & ((np.uint64(1) << (8 * n).astype(np.uint64)) - np.uint64(1))


def _blocks(text: bytes, starts: np.ndarray, anchors: np.ndarray, length: int) -> list[np.ndarray]:
    """Blocks of strings by their distance from the anchor: (first, strings, core's hash, hash of the rest, left, right).

    A block's strings differ in the few bytes ``left`` and ``right`` of the core. The last byte of ``left`` tells how many
    strings are missing before the first.
    """
    hashes, string = _Hashes(text), _strings(starts, length)
    owner = np.searchsorted(starts, string, side="right") - 1
    place = BLOCK - 1 - (anchors[owner] - (string - starts[owner])) % BLOCK
    new = np.flatnonzero((place == 0) | np.concatenate([[True], owner[1:] != owner[:-1]])[:len(owner)])
    first, missing, strings = string[new], place[new], np.diff(np.append(new, len(string)))
    begin = first - missing
    core = hashes.of(begin + BLOCK - 1, length - BLOCK + 1)
    left = _low_bytes(hashes.eights[first], BLOCK - 1 - missing) | missing.astype(np.uint64) << np.uint64(56)
    right = _low_bytes(hashes.eights[begin + length], missing + strings - 1)
    return [first, strings, core, _chained(left, right, strings), left, right]


def _single(rows: list[np.ndarray]) -> list[np.ndarray]:
    """The strings of blocks one by one, told by their core and what they have on its left and right."""
    row, first, _, _, core, left, right = (np.repeat(x, rows[2]) for x in rows)
    at = np.arange(len(row)) - np.repeat(np.cumsum(rows[2]) - rows[2], rows[2])
    left, right, core = (x.view(np.uint64) for x in (left, right, core))
    place = (left >> np.uint64(56)).astype(np.int64) + at
    text = _low_bytes(left, BLOCK - 1 - place + at) >> (8 * at).astype(np.uint64)
    zero = np.zeros(len(row), dtype=np.int64)
    return [row, first + at, zero + 1, _chained(core, place, text, _low_bytes(right, place)), zero, zero, zero]


def _rows(state, columns: list[np.ndarray]) -> pa.RecordBatch:
    states = np.broadcast_to(np.int32(state), len(columns[0])).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(states), *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns)], names=_FIELDS)


def _spread(row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each row to be dealt out by, where nothing is compared."""
    return _chained(row.astype(np.uint64), first)


def _joined(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Put strings together that follow one another."""
    order = np.lexsort((columns[1], columns[0]))
    row, first, strings = (x[order] for x in columns[:3])
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (first[1:] != first[:-1] + strings[:-1])])[:len(row)])
    last = np.append(new[1:], len(row))[:len(new)] - 1
    row, first, strings = row[new], first[new], first[last] + strings[last] - first[new]
    zero = np.zeros(len(row), dtype=np.int64)
    return [row, first, strings, _spread(row, first), zero, zero, zero]


def _combined(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Settle what a batch can settle by itself, and hand on one row for each ``a``.

    However many rows share an ``a``, the sort then meets it once for each batch.
    """
    order = np.lexsort((columns[4], columns[3]))
    columns = [x[order] for x in columns]
    a, b = columns[3:5]
    new_a = np.concatenate([[True], a[1:] != a[:-1]])[:len(a)]
    new_b = new_a | np.concatenate([[True], b[1:] != b[:-1]])[:len(a)]
    starts_a, starts_b = np.flatnonzero(new_a), np.flatnonzero(new_b)
    times = np.diff(np.append(starts_b, len(a)))
    forms = np.add.reduceat(new_b, starts_a, dtype=np.int64) if len(a) else starts_a
    again = np.repeat(times > 1, times)
    yield _rows(REPEATED, _joined([x[again] for x in columns]))
    row, first, strings, core, _, *sides = (x[new_b & np.repeat(forms > 1, np.diff(np.append(starts_a, len(a))))] for x in columns)
    yield _rows(COMPARE, [row, first, strings, _spread(row, first), core, *sides])
    yield _rows(np.where(forms > 1, COMPARED, np.where(again[starts_a], SEVERAL, ALONE)), [x[starts_a] for x in columns])


def _sorted_out(rows: DataFrame) -> DataFrame:
    """Settle what is left by sorting it: each row looks at the one before and the one after it."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0  # the last rows so far, and how many of them have been looked at
        for batch in chain(batches, [None]):
            columns = [c.to_numpy() for c in batch.columns] if batch is not None else None
            held = columns if held is None else held if columns is None else [np.concatenate(x) for x in zip(held, columns)]
            if held is None or not len(held[0]):
                continue
            state, a, b = held[0], held[4], held[5]
            same_a = (a[1:] == a[:-1]) & (state[1:] >= ALONE) & (state[:-1] >= ALONE)
            same_b = same_a & (b[1:] == b[:-1]) & (state[1:] != COMPARED) & (state[:-1] != COMPARED)
            beside = lambda same: np.append(same, False) | np.insert(same, 0, False)
            now = np.zeros(len(a), dtype=bool)
            now[done:len(a) - (batch is not None)] = True
            repeated = now & ((state == REPEATED) | (state == ALONE) & beside(same_b))
            compare = now & ((state == ALONE) | (state == SEVERAL)) & beside(same_a & ~same_b)
            yield _rows(REPEATED, [x[repeated] for x in held[1:]])
            yield _rows(COMPARE, [x[compare] for x in (*held[1:5], a, *held[6:])])
            yield _rows(COMPARE, [x[now & (state == COMPARE)] for x in held[1:]])
            done = min(len(a) - 1, 1)
            held = [x[-2:] for x in held]

    return rows.repartition("a").sortWithinPartitions("a", "b").mapInArrow(look, _SCHEMA)


def _on_texts(length: int, find: Callable) -> Callable:
    """Apply ``find`` to the texts of a batch, or to those of their strings that it names."""
    def named(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, bytes]]:
        for row, text, *stretches in zip(*(c.to_pylist() for c in batch.columns)):
            for s in stretches[0] if stretches else [{"first": 0, "strings": len(text), "left": 0}]:
                yield row, s["first"], s["left"], text[s["first"]:s["first"] + s["strings"] + length - 1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, starts, (row, place, anchor) in _together(named(batch), length):
                first, *others = find(text, starts, anchor, length)
                owner = np.searchsorted(starts, first, side="right") - 1
                found.append([row[owner], first - starts[owner] + place[owner], *others])
            if found:
                yield from _combined([np.concatenate(x) for x in zip(*found)])
    return work


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _combined(_single([c.to_numpy() for c in batch.columns[1:]]))


def _without_stretches(length: int) -> Callable:
    """Cut stretches out of the texts of a batch."""
    def cut(text: bytes, stretches: list[dict]) -> tuple[list[dict], bytes]:
        first, end = (np.array(x) for x in zip(*sorted((s["first"], s["first"] + s["strings"] + length - 1) for s in stretches)))
        end = np.maximum.accumulate(end)
        new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
        first, end = first[new], end[np.append(new[1:], len(end)) - 1]
        kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(text)]))
        return [{"start": a, "length": b - a} for a, b in zip(first.tolist(), end.tolist())], kept

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            done = [cut(text, s) if s else ([], text) for text, s in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array([r for r, _ in done], _REMOVED), pa.array([k for _, k in done], pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])
    return work


def cut_repeats(documents: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte of each text that lies in a string of ``length`` bytes that also begins anywhere else.

    "Anywhere else" is another document or another place of the same one; the strings may overlap. All strings are
    judged on the texts as given, so no copy of a repeated passage stays. Strings never reach across texts.

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``removed`` (an array of ``start`` and ``length``, in bytes, with
    bytes between them that stay) and ``kept`` (the bytes that stay, as binary: a cut can split a character). A null
    text is empty and texts of fewer than ``length`` bytes stay whole. Rows that repeat an id are texts of their own,
    and equal rows remove each other's text. Null ids stay null; other columns are ignored; an empty table gives no
    rows. ``length`` is 16 or more. Strings and rows are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("row"), "*")  # equal rows lose the same bytes
    among = lambda rows, *fields: rows.groupBy("row").agg(F.collect_list(F.struct("first", "strings", *fields)).alias("stretches"))  # of one text

    stretches = stored(_sorted_out(texts.select("row", "text").mapInArrow(_on_texts(length, _stretches), _SCHEMA)), "stretches")
    open_texts = texts.join(among(stretches.where(F.col("state") == COMPARE), "left"), "row").select("row", "text", "stretches")
    blocks = stored(_sorted_out(open_texts.mapInArrow(_on_texts(length, _blocks), _SCHEMA)), "blocks")
    strings = _sorted_out(blocks.where(F.col("state") == COMPARE).mapInArrow(_one_by_one, _SCHEMA))

    repeated = stretches.unionByName(blocks).unionByName(strings).where(F.col("state") == REPEATED)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.join(among(repeated), "row", "left").select("doc_id", "text", "stretches")
            .mapInArrow(_without_stretches(length), f"doc_id {kind}, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"))
