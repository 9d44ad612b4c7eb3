"""Token ids of whole texts inside Spark tasks, and checksums of id lists.

The work is in the tokenizers library. Most words of a corpus repeat, so each worker remembers the ids of
the words it has met and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode white space, as tokenizers know it.
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Pieces of text that end where every tokenizer that splits at white space splits as well: between a
#: character that isn't white space and white space, between a letter and a full stop or comma, and between a
#: single new line and a letter.
_PIECES = re.compile(f" ?[{_LETTER}]+(?=[ \n.,])|\n(?=[{_LETTER}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = re.compile(f" ?[{_LETTER}]+")
_LETTERS = [c for c in map(chr, range(256)) if re.fullmatch(f"[{_LETTER}]", c)]

#: Rows that are encoded before their ids go back to Spark.
_ROWS = 200


class WordTokenizer(dict):
    """Ids of texts for a tokenizer whose tokens never reach across the start of white space.

    That holds for the BPE tokenizers that split text into words first. The dictionary maps pieces of text to
    their ids as little-endian unsigned 32-bit integers. At ``most`` pieces it puts them aside and starts anew, taking
    over those it meets again; so it keeps ``2 * most`` at the most, which bounds a worker's memory and changes no
    result. Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._encode, self._model, self._most, self._before = tokenizer.encode, tokenizer.model, most, {}
        # What the tokenizer hands to its model for a space before a word, and for each letter.
        def handed(text: str) -> str | None:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            words = [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []
            return words[0][:-1] if len(words) == 1 else None

        self._letters = {" ": handed(" a")} | {c: handed(f"{c}a") for c in _LETTERS}
        self._letters = None if None in self._letters.values() else str.maketrans(self._letters)

    def __missing__(self, piece: str) -> bytes:
        ids = self._before.get(piece)
        if ids is None:
            if self._letters and _WORD.fullmatch(piece):
                found = [t.id for t in self._model.tokenize(piece.translate(self._letters))]
            else:
                found = self._encode(piece, None, False, False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= 40:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > self._most:
            self._before = self.copy()
            self.clear()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and worker process."""
    return WordTokenizer(path)


def encoded(documents: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
            lists: bool = False) -> DataFrame:
    """Encode every whole text and append ``end_id``; a null text counts as empty.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers as one binary value, or an array of int with
    ``lists``), ``n_tokens``, ``task`` (the Spark task that encoded the row) and ``task_start`` (ids of the rows before
    it in that task). Store the result before using the last two: they hold for one run.
    """
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False) if lists else T.BinaryType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("task", T.IntegerType()),
                           T.StructField("task_start", T.LongType())])
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, before = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                found = [tokenizer.ids(x or "") + end for x in batch.column(1).to_pylist()]
                counts = np.fromiter((len(x) // 4 for x in found), dtype=np.int64, count=len(found))
                ends = np.cumsum(counts)
                if lists:
                    ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                                   pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
                else:
                    ids = pa.array(found, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), ids, pa.array(counts), pa.array(np.full(len(found), task, dtype=np.int32)),
                     pa.array(before + ends - counts)], names=schema.names)
                before += int(ends[-1])

    return rows.mapInArrow(encode, schema)


def tokens_before_tasks(rows: DataFrame) -> DataFrame:
    """(``task``, ``before``): ids that all earlier tasks of :func:`encoded` wrote. One row for each task."""
    from pyspark.sql import Window

    totals = rows.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))


def with_global_start(rows: DataFrame, name: str = "start") -> DataFrame:
    """Add the number of ids before each row in the whole corpus: a sum over tasks plus one within the task."""
    before = F.broadcast(tokens_before_tasks(rows))  # as many rows as tasks
    return rows.join(before, "task").withColumn(name, F.col("before") + F.col("task_start")).drop("before")


def _checksums() -> Callable[..., Column]:
    @F.arrow_udf("long")
    def ids_crc32(ids: pa.Array) -> pa.Array:
        values = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
        ends = ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])], type=pa.int64())

    return ids_crc32


def ids_crc32(ids: str | Column) -> Column:
    """Unsigned CRC-32 of an id list, taken as little-endian unsigned 32-bit integers."""
    return _checksums()(ids)
