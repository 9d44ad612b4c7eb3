"""Exact nearest neighbours by inner product, found through histograms of scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.frames import broadcast_up_to, stored

#: Vectors in a block of candidates and of queries: a task scores one block against another at once.
CANDIDATES, QUERIES = 4096, 512
#: Ranges into which each pass divides the scores that are left.
BINS = 1024
_BLOCK = "block long, ids array<long>, codes binary"


def whole_codes(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down to a whole number; null for a vector that has an unusable one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Put (``id``, ``codes``) rows together in blocks of at most ``rows``, without moving them."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                codes = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                                                  pa.array([codes.tobytes()])], names=["block", "ids", "codes"])
                number += 1

    return vectors.mapInArrow(gather, _BLOCK)


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and all inner products of two blocks; a query's own row scores lowest."""
    queries, others = np.array(row["query_ids"]), np.array(row["ids"])
    a = np.frombuffer(row["query_codes"], dtype="<i8").reshape(len(queries), -1)
    b = np.frombuffer(row["codes"], dtype="<i8").reshape(len(others), -1)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    # Floating-point products are exact, and much faster, while all sums stay below 2**53.
    scores = (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2.0 ** 53 else a @ b.T
    scores[queries[:, None] == others[None, :]] = np.iinfo(np.int64).min
    return queries, others, scores


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _histogram(k: int, span: int, width: int):
    """Count a block pair's scores by range, from a query's ``low`` on up to ``span`` above it.

    Scores below the block's own k-th are left out: the k-th of all can't be among them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, _, scores = _scores(row)
                low = np.array(row["lows"])[:, None]
                where, which = np.nonzero((scores >= np.maximum(_kth(scores, k)[:, None], low)) & (scores < low + span))
                keys, n = np.unique(where * (BINS + 1) + (scores[where, which] - low[where, 0]) // width, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(queries[keys // (BINS + 1)]), pa.array(keys % (BINS + 1)), pa.array(n)],
                                                 names=["query_id", "bin", "n"])
    return count


def _best(k: int):
    """From each block pair, the ``k`` best scores that reach the k-th of all; of equal ones the smaller ids."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, others, scores = _scores(row)
                found = [np.array([], dtype=np.int64)]
                for q, (own, low) in enumerate(zip(scores, row["lows"])):
                    which = np.flatnonzero(own >= low)
                    found.append(q * len(others) + which[np.lexsort((others[which], -own[which]))[:k]])
                q, which = np.divmod(np.concatenate(found), len(others))
                yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(others[which]), pa.array(scores[q, which])],
                                                 names=["query_id", "vec_id", "score"])
    return choose


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's ``k`` highest inner products with all candidates but itself, ties to the smaller id.

    Both tables have ``id`` (long) and ``codes`` (whole numbers, as many in each row; see :func:`whole_codes`). Every
    query meets every candidate, block by block. The first pass counts scores in wide ranges. From the summed
    counts each query learns which range holds its k-th highest score; the next pass divides that range, until
    it is one number. The last pass returns the scores from there on. So no pass keeps or moves all scores.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: fewer than ``k`` rows if there are fewer
    candidates. Rows with a null id or null codes take no part. Rows that share an id are all candidates, but
    never for a query of that id. Inner products must fit 64 bits.
    """
    queries, candidates = (df.select("id", "codes").where(F.col("id").isNotNull() & F.col("codes").isNotNull()) for df in (queries, candidates))
    blocks = stored(_blocks(candidates, CANDIDATES), "candidates")
    asked = stored(_blocks(queries.repartition(max(1, -(-queries.count() // QUERIES))), QUERIES), "queries")
    number = F.row_number().over(Window.orderBy("block")) - 1  # one row for each 512 queries
    asked = stored(asked.select(number.alias("query_block"), F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes")), "queries")
    n = asked.count()
    pairs = blocks.withColumn("query_block", F.explode(F.slice(F.sequence(F.lit(0), F.lit(n)), 1, n)))

    length = F.sqrt(F.aggregate("codes", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = [df.agg(F.max(length)).first()[0] or 0.0 for df in (queries, candidates)]
    reach = int(longest[0] * longest[1] * 1.000001) + 1
    kth = asked.select("query_block", F.posexplode("query_ids").alias("place", "query_id")).withColumns(
        {"low": F.lit(-reach).cast("long"), "need": F.lit(k).cast("long")})

    def met(kth: DataFrame) -> DataFrame:
        """Every pair of a query block and a candidate block, with each query's lowest score of interest."""
        lows = kth.groupBy("query_block").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "low"))), lambda x: x["low"]).alias("lows"))
        return pairs.join(broadcast_up_to(stored(asked.join(lows, "query_block"), "asked"), 32), "query_block")

    span = 2 * reach + 1
    while span > 1:
        width = -(-span // BINS)
        counts = (met(kth).mapInArrow(_histogram(k, span, width), "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        upto = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        needs = kth.select("query_id", F.col("need").alias("wanted")).distinct()
        found = (counts.withColumn("upto", upto).join(needs, "query_id").where("upto >= wanted and upto - n < wanted")
                 .select("query_id", "bin", (F.col("upto") - F.col("n")).alias("above")))
        kth = stored(kth.join(found, "query_id", "left").select(
            "query_block", "place", "query_id", (F.col("low") + F.coalesce(F.col("bin") * width, F.lit(0))).alias("low"),
            (F.col("need") - F.coalesce("above", F.lit(0))).alias("need")), "kth")
        span = width
    best = met(kth).mapInArrow(_best(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
