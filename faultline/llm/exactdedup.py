"""Find exact copies between an immutable snapshot of known texts and a new batch."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.frames import lower_ascii, stored
from faultline.session import fresh_dir

#: Digests for each filter. A filter is about 1.2 bytes for each of them.
FILTER_KEYS = 1 << 15


class FuseFilter:
    """A static binary fuse filter: three table entries combine to a key's 8-bit fingerprint.

    Follows Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). It never misses a
    key it was built from and takes about one foreign key in 256 for known.
    """

    def __init__(self, table: np.ndarray, segment: int, seed: int):
        self.table, self.segment, self.seed = table, segment, seed

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        x = keys + np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
        x ^= x >> np.uint64(33)
        mask, starts = np.uint64(segment - 1), np.uint64(length - 2 * segment)
        first = ((x >> np.uint64(32)) * starts) >> np.uint64(32)
        second = (first + np.uint64(segment)) ^ ((x >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * segment)) ^ (x & mask)
        return np.stack([first, second, third]).astype(np.int64), ((x ^ (x >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build from 64-bit keys. Keys with an entry of their own are set aside, round by round, until none is left."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << max(2, math.floor(math.log(n) / math.log(3.33) + 2.25))
        wanted = round(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
        length = (max(1, -(-wanted // segment) - 2) + 2) * segment
        for seed in range(1, 1000):
            places, prints = cls._places(keys, seed, segment, length)
            count = np.bincount(places.ravel(), minlength=length)
            total = np.bincount(places.ravel(), weights=np.tile(np.arange(len(keys)), 3), minlength=length).astype(np.int64)
            rounds, left = [], len(keys)
            while left:
                own = np.flatnonzero(count == 1)
                found, at = np.unique(total[own], return_index=True)
                if not len(found):
                    break
                rounds.append((found, own[at]))
                gone = places[:, found].ravel()
                np.subtract.at(count, gone, 1)
                np.subtract.at(total, gone, np.tile(found, 3))
                left -= len(found)
            if not left:
                table = np.zeros(length, dtype=np.uint8)
                for found, own in reversed(rounds):
                    table[own] = prints[found] ^ np.bitwise_xor.reduce(table[places[:, found]], axis=0)
                return cls(table, segment, seed)
            if seed % 10 == 0:
                length += segment
        raise RuntimeError("no filter found for these keys")

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.table))
        return np.bitwise_xor.reduce(self.table[places], axis=0) == prints


def _keys(digests: pa.Array) -> np.ndarray:
    """The last 8 bytes of each 32-byte digest."""
    whole = b"".join(digests.to_pylist())
    return np.frombuffer(whole, dtype="<u8").reshape(-1, 4)[:, 3] if whole else np.array([], dtype="<u8")


def text_digests(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``digest``, ``bytes``): SHA-256 and length of the whole text with A to Z in lower case."""
    body = lower_ascii(F.col(f"`{text}`"))
    return documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.unhex(F.sha2(body, 256)).alias("digest"),
                            F.octet_length(body).alias("bytes"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest", "bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def write_snapshot(digests: DataFrame, path: str) -> None:
    """Store the groups of known texts in buckets, and a filter for each bucket. Neither changes afterwards."""
    groups = stored(_groups(digests), "known-groups")
    buckets = max(1, -(-groups.count() // FILTER_KEYS))
    groups.select(_bucket(buckets), "*").write.parquet(f"{path}/exact")

    def build(bucket: pa.Table) -> pa.Table:
        made = FuseFilter.build(_keys(bucket["digest"].combine_chunks()))
        return pa.table({"bucket": bucket["bucket"][:1], "buckets": pa.array([buckets]), "entries": pa.array([made.table.tobytes()]),
                         "segment": pa.array([made.segment]), "seed": pa.array([made.seed])})

    known = digests.sparkSession.read.parquet(f"{path}/exact").select("bucket", "digest")
    (known.groupBy("bucket").applyInArrow(build, "bucket long, buckets long, entries binary, segment long, seed long")
     .write.parquet(f"{path}/filters"))


def _screened(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The batch's groups with ``maybe_known``: false if the snapshot surely lacks them.

    A bucket holds different digests only, spread by hash, so none grows with the copies of a text.
    """
    buckets = filters.agg(F.max("buckets")).first()[0] or 1

    def screen(new: pa.Table, known: pa.Table) -> pa.Table:
        found = np.zeros(new.num_rows, dtype=bool)
        for row in known.to_pylist():
            found = FuseFilter(np.frombuffer(row["entries"], dtype=np.uint8), row["segment"], row["seed"]).holds(
                _keys(new["digest"].combine_chunks())) if new.num_rows else found
        return new.append_column("maybe_known", pa.array(found))

    batch = batch.select(_bucket(buckets), "*")
    schema = batch.withColumn("maybe_known", F.lit(True)).schema
    return batch.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, schema)


def grouped_with_snapshot(spark: SparkSession, path: str, digests: DataFrame) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch: ``digest``, ``bytes``, ``keep_id``, ``group_size``.

    The batch is grouped by itself first. The snapshot's filters then screen its groups; only those that may be
    known join the exact buckets, where SHA-256 and length of the whole text must agree.
    """
    exact = spark.read.parquet(f"{path}/exact").drop("bucket")
    new = stored(_screened(_groups(digests), spark.read.parquet(f"{path}/filters")).drop("bucket"), "screened-groups")
    old_id, old_size = F.col("old.keep_id"), F.col("old.group_size")
    both = (exact.alias("old").join(new.where("maybe_known").alias("new"), ["digest", "bytes"], "full")
            .select("digest", "bytes", F.greatest(old_id, F.col("new.keep_id")).alias("keep_id"),
                    (F.coalesce(old_size, F.lit(0)) + F.coalesce(F.col("new.group_size"), F.lit(0))).alias("group_size")))
    return both.unionByName(new.where(~F.col("maybe_known")).drop("maybe_known"))


def find_copies(known: DataFrame, batch: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document of a known corpus and a new batch, tell which of its equal texts stays.

    Texts are equal when they agree after lower-casing A to Z. Of each group the largest ``doc_id`` stays. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text), one row for each
    row of either table. A null text counts as empty. A null id stays only if its whole group has none; rows that
    repeat the kept id with the same text are all marked as kept. Other columns are ignored, and either table may
    be empty.
    """
    spark, path = batch.sparkSession, fresh_dir(batch.sparkSession, "snapshot")
    old, new = (stored(text_digests(x, doc_id, text), "digests") for x in (known, batch))
    write_snapshot(old, path)
    copied = grouped_with_snapshot(spark, path, new).where("group_size > 1")
    return (old.unionByName(new).join(copied, ["digest", "bytes"], "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def split_at_middle(documents: DataFrame, doc_id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Documents up to the middle of the range of ids, and those after it: what came first, and what is new."""
    low, high = documents.agg(F.min(f"`{doc_id}`"), F.max(f"`{doc_id}`")).first()
    later = F.coalesce(F.col(f"`{doc_id}`") > F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))
    return documents.where(~later), documents.where(later)
