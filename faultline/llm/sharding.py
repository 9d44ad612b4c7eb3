"""Deal documents to shards of near equal size without splitting groups of equal texts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.frames import packed, stored, unpacked

#: Small groups are packed in bundles, so many for each shard; a group of more than a bundle's size is packed alone.
BUNDLES = 128
#: Each bundle or large group is numbered in so many parts.
PARTS = 32


class _Bins:
    """Open bins by remaining capacity: a balanced tree (treap) of (capacity, bin) pairs."""

    def __init__(self):
        self._root = None

    def _split(self, tree, key):
        if tree is None:
            return None, None
        own, rank, left, right = tree
        if own < key:
            low, high = self._split(right, key)
            return (own, rank, left, low), high
        low, high = self._split(left, key)
        return low, (own, rank, high, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] < high[1]:
            return low[0], low[1], low[2], self._merge(low[3], high)
        return high[0], high[1], self._merge(low, high[2]), high[3]

    def add(self, capacity: int, number: int) -> None:
        low, high = self._split(self._root, (capacity, number))
        rank = (number * 0x9E3779B97F4A7C15 + capacity * 0xBF58476D1CE4E5B9) % (1 << 64)
        self._root = self._merge(self._merge(low, ((capacity, number), rank, None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        tree = high
        while tree[2] is not None:
            tree = tree[2]
        _, rest = self._split(high, (tree[0][0], tree[0][1] + 1))
        self._root = self._merge(low, rest)
        return tree[0]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> tuple[list[int], int]:
    """Put items, largest first, into the fullest bin that still holds them; open a bin where none does.

    Returns each item's bin and the number of bins. An item above the capacity gets a bin of its own.
    """
    sizes = list(sizes)
    bins, where, opened = _Bins(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = bins.take_tightest(sizes[item])
        if found is None:
            found, opened = (max(capacity, sizes[item]), opened), opened + 1
        where[item] = found[1]
        bins.add(found[0] - sizes[item], found[1])
    return where, opened


def even_bins(sizes: Iterable[int], bins: int) -> list[int]:
    """Spread items over at most ``bins`` bins at the smallest capacity for which best fit needs no more."""
    sizes = list(sizes)
    low = max([-(-sum(sizes) // bins), *sizes], default=0)
    high = 2 * low
    where, _ = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        tried, opened = best_fit_decreasing(sizes, middle)
        if opened <= bins:
            where, high = tried, middle
        else:
            low = middle + 1
    return where


def assign_shards(documents: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a slot in it; the shards' bytes come out near equal.

    A document's size is the UTF-8 bytes of its text plus 1. Equal texts form a group that stays in one shard,
    unless the group is larger than a shard: then its rows are spread one by one. Groups enter the shards by best
    fit, largest first. Groups above a bundle's size are packed alone; the others are first put together by hash
    in ``shards`` * 128 bundles, which act as single groups. So the driver packs at most ``shards`` * 256 items,
    however many documents there are. Slots are gapless from 0 in each shard.

    Returns the columns of ``documents``, then ``size``, ``shard`` and ``slot``; these replace columns of the same
    name. Null texts count as empty, null ids and repeated rows are placed like any other, and an empty table
    gives no rows.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = documents.select(packed(documents), F.col(f"`{doc_id}`").alias("doc_id"),
                            (F.octet_length(body) + F.lit(1)).cast("long").alias("size"), F.xxhash64(body).alias("content"))
    sizes = stored(rows.select("content", "size").groupBy("content").agg(F.sum("size").alias("bytes")), "shard-groups")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bundles, full = shards * BUNDLES, -(-total // shards)
    alone = F.broadcast(sizes.where(F.col("bytes") * bundles > total))  # fewer than there are bundles

    # A group packed alone is named by its content; bundles and the rows of a group above a shard's size by a number.
    rows = rows.join(alone, "content", "left")
    whole = F.col("bytes").isNotNull() & (F.col("bytes") <= full)
    row_hash = F.xxhash64(F.lit(1), "doc_id")
    rows = rows.select(
        "row", "doc_id", "size", whole.alias("whole"),
        F.when(whole, F.col("content")).otherwise(
            F.pmod(F.when(F.col("bytes").isNull(), F.col("content")).otherwise(row_hash), F.lit(bundles))).alias("item"),
        F.pmod(row_hash, F.lit(PARTS)).alias("part"))
    parts = stored(rows.groupBy("whole", "item", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "shard-parts")

    items = parts.groupBy("whole", "item").agg(F.sum("bytes").alias("bytes")).orderBy("whole", "item").collect()
    where = even_bins([r["bytes"] for r in items], shards)
    placed = documents.sparkSession.createDataFrame(
        [(r["whole"], r["item"], shard) for r, shard in zip(items, where)], "whole boolean, item long, shard int")
    earlier = Window.partitionBy("shard").orderBy("whole", "item", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (parts.join(F.broadcast(placed), ["whole", "item"])
              .select("whole", "item", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot")))
    within = Window.partitionBy("whole", "item", "part").orderBy("doc_id", "size")
    numbered = rows.join(firsts, ["whole", "item", "part"]).withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
    return numbered.select(*unpacked(documents.columns, [F.col("size"), F.col("shard"), F.col("slot")], ["size", "shard", "slot"]))
