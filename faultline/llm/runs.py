"""Find stretches of a text in which the same few words repeat over and over, and cut them to one copy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose words a task indexes together; a longer text is indexed alone.
SLICE = 4 << 20


def _renamed(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pairs of names are that occur more than once, and a new name for each."""
    pairs = left * (right.max(initial=0) + 1) + right
    order = np.argsort(pairs)
    pairs = pairs[order]
    new = np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(order)]
    again = ~(new & np.append(new[1:], True)[:len(order)])
    return order[again], np.cumsum(new)[again]


def find_runs(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every maximal run of at least ``shortest`` words and three periods, by start and period.

    ``words`` are numbers; equal numbers are equal words.

    A run with period q agrees with itself moved by q over at least ``max(shortest - q, 2 * q)`` words, so it holds a
    repeated sequence of g words for the g of its band of periods: the first band ends at g, the next at 2 * g, and so
    on. A sequence that isn't shorter than the period comes again after exactly one period and no sooner. So it is
    enough to index the sequences of g words and to pair each occurrence with the next one: the distance is the
    diagonal on which to look. Pairs are taken by diagonal and place. A pair next to the last one covered on its
    diagonal only extends that stretch by a word; any other begins a new one. All texts of n words cost O(n log n).
    """
    name = np.full(len(words) + 1, -1, dtype=np.int64)  # of the sequence of g words that begins here; -1: it occurs once
    name[:-1] = words
    shortest = max(shortest, 3)
    g, first, found = 1, 1 << (2 * shortest // 3).bit_length() - 1, [np.zeros((3, 0), dtype=np.int64)]
    while True:
        at = np.flatnonzero((name[:-g] >= 0) & (name[g:] >= 0))
        where, names = _renamed(name[at], name[at + g])
        at, g = at[where], 2 * g
        name[:] = -1
        name[at] = names
        if not len(at):
            break
        if g < first:
            continue
        order = np.lexsort((at, names))
        at, names = at[order], names[order]
        lag = at[1:] - at[:-1]
        pair = np.flatnonzero((names[1:] == names[:-1]) & (lag <= g) & (lag > (g // 2 if g > first else 0)))
        place, lag = at[pair], lag[pair]
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        new = np.flatnonzero(np.concatenate([[True], (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)])[:len(lag)])
        covered = np.append(new[1:], len(lag)) - new
        length = covered - 1 + lag[new] + g
        keep = length >= np.maximum(shortest, 3 * lag[new])
        found.append(np.stack([place[new], length, lag[new]])[:, keep])
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _numbered(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words, their numbers, and where each text's words begin. Different texts share no number."""
    words, numbers, starts = [], [], [0]
    for text in texts:
        own, seen, before = text.split(), {}, len(words)
        numbers.extend([before + seen.setdefault(w, len(seen)) for w in own])
        words += own
        starts.append(len(words))
    return words, np.array(numbers, dtype=np.int64), np.array(starts)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts, the second column, have ``SLICE`` bytes at most, or of one row."""
    ends, begin = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64), 0
    while begin < len(ends):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + SLICE, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def collapse_runs(documents: DataFrame, shortest: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every periodic run of each whole text, and the text without the repetitions.

    Words end at ASCII white space. A run is a stretch of at least ``shortest`` words and three periods that repeats
    with its smallest period and that no neighbouring word continues. Of each run the first period stays; a
    word goes if any run repeats it.

    Returns ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length``, ``period``, in words, by start and period) and
    ``collapsed`` (the words that stay, joined by one space). A null or empty text has no words and no runs; repeated
    rows are treated alike; a null ``doc_id`` stays null; other columns are ignored; an empty table gives no rows. No
    row leaves its task, whose memory holds one text at a time if texts are long.
    """
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                words, numbers, starts = _numbered(part.column(1).to_pylist())
                start, length, period = find_runs(numbers, shortest)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                repeated = np.cumsum(change) > 0
                owner = np.searchsorted(starts, start, side="right") - 1
                kept = [b" ".join([w for w, r in zip(words[a:b], repeated[a:b].tolist()) if not r] if repeated[a:b].any() else words[a:b])
                        for a, b in zip(starts[:-1], starts[1:])]
                runs = pa.StructArray.from_arrays([pa.array(start - starts[owner]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(starts))).astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(starts)), runs, pa.array(kept, pa.binary()).view(pa.string())],
                                                 names=["doc_id", "n_words", "runs", "collapsed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
