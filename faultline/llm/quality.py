"""Select good documents by importance resampling with hashed n-gram models.

After Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): one model of what good
documents contain, one of the whole corpus, and a sample in which each document's weight is the ratio of the two.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import packed, stored

#: Hash buckets for sequences of four bytes, then one each for a word that repeats the word before and one that doesn't.
GRAMS = 1 << 16
BUCKETS = GRAMS + 2
#: Gumbel noise rarely moves a log weight by more than this.
NOISE = 10.0


def features(text: str | None) -> tuple[np.ndarray, int, int]:
    """Buckets of a text's four-byte sequences, and how many words do and don't repeat the word before."""
    text = text or ""
    data = np.frombuffer(f"  {text}  ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    words = text.split()
    repeats = sum(map(operator.eq, words, words[1:]))
    return (grams * np.uint32(2654435761)) >> np.uint32(16), repeats, max(len(words) - 1, 0) - repeats


def _counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all documents, and in those marked ``good``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, repeats, others = features(text)
                for row in range(1 + bool(good)):
                    total[row, :GRAMS] += np.bincount(grams, minlength=GRAMS) if len(grams) > GRAMS >> 3 else 0
                    if len(grams) <= GRAMS >> 3:
                        np.add.at(total[row], grams, 1)
                    total[row, GRAMS:] += repeats, others
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], names=["bucket", "n", "good"])

    sums = documents.select("text", "good").mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    out = np.zeros((2, BUCKETS))
    for r in sums.collect():  # one row for each bucket
        out[:, r["bucket"]] = r["n"], r["good"]
    return out


def fit_ratio(documents: DataFrame, good: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log of how much likelier each bucket is in good documents than in the corpus.

    The corpus model counts all documents, that of good ones those named in ``good`` (``good_id``), a table small
    enough to broadcast.
    """
    marked = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).join(
        F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left").withColumn("good", F.col("good_id").isNotNull())
    counts = _counts(marked)
    if not counts[1].any():
        return np.zeros(BUCKETS)
    return np.log((counts[1] + 1) / (counts[1] + 1).sum()) - np.log((counts[0] + 1) / (counts[0] + 1).sum())


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """A text's log-likelihood ratio, as if each text had a thousand sequences: long ones don't outweigh short ones.

    Fifty sequences of ratio 1 are added to every text, so that a few words decide little.
    """
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for grams, repeats, others in map(features, texts.to_pylist()):
            total = ratio[grams].sum() + repeats * ratio[GRAMS] + others * ratio[GRAMS + 1]
            out.append(float(1000 * total / (len(grams) + repeats + others + 50)))
        return pa.array(out, pa.float64())

    return weigh(text)


def kth_largest(values: DataFrame, k: int) -> int | None:
    """The ``k``-th largest of a column ``v`` of whole numbers, by counting in ever narrower ranges."""
    low, high = values.agg(F.min("v"), F.max("v")).first()
    while low is not None and low < high:
        width = -(-(high - low + 1) // 4096)
        place = F.expr(f"(v - {low}L) div {width}L")
        for number, n in sorted(map(tuple, values.where(F.col("v").between(low, high)).groupBy(place.alias("p")).count().collect()), reverse=True):
            if n >= k:
                break
            k -= n
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low


def sample_good(documents: DataFrame, good_ids: DataFrame, most_good: int = 20_000, miss: float = 0.001, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sample documents in proportion to how much likelier they are among good documents than in the corpus.

    ``good_ids`` (``doc_id``) names documents known to be good; of more than ``most_good``, a hash picks so many. Four
    in five of them fit the model. The others tell how many documents to draw: as many as weigh no less than all
    but a share of ``miss`` of these. Adding Gumbel noise to log weights and taking the k largest sums is sampling by
    weight without replacement. Clean and junk texts differ by far more than the noise, so chance decides only
    between doubtful ones.

    Returns the columns of ``documents`` with ``log_weight`` and ``log_key`` (with noise), which replace columns of
    these names. Known ids that don't occur are ignored; without any, all documents stay. Null and empty texts
    weigh about 1. Rows that tie with the last one stay as well. The noise hangs on the id, so reruns agree. An
    empty table gives no rows.
    """
    known = stored(good_ids.select(F.col("doc_id").alias("good_id")).where("good_id is not null").distinct()
                   .orderBy(F.xxhash64("good_id")).limit(most_good), "known-good")
    tested = F.pmod(F.xxhash64(F.lit(1), "good_id"), F.lit(5)) == 0
    ratio = fit_ratio(documents, known.where(~tested), doc_id, text)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"row.`{doc_id}`")), 11) + 0.5) / float(1 << 53)
    weighed = (documents.select(packed(documents), log_weight(F.col(f"`{text}`"), ratio).alias("weight"))
               .withColumn("key", F.col("weight") - F.log(-F.log(uniform))).withColumn("v", F.round(F.col("key") * (1 << 20)).cast("long")))
    slim = stored(weighed.select(F.col(f"row.`{doc_id}`").alias("doc_id"), "weight", "v"), "weights")
    tests = slim.join(F.broadcast(known.where(tested)), F.col("doc_id") == F.col("good_id"))
    least = tests.agg(F.percentile("weight", F.lit(miss))).first()[0]
    k = slim.where(F.col("weight") >= least - NOISE).count() if least is not None else slim.count()
    last = kth_largest(slim, k) if k else 0
    kept = [c for c in documents.columns if c.lower() not in ("log_weight", "log_key")]
    return (weighed.where(F.col("v") >= last)
            .select(*[F.col(f"row.`{c}`").alias(c) for c in kept], F.col("weight").alias("log_weight"), F.col("key").alias("log_key")))
