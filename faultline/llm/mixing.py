"""Mix the sources of a corpus to target weights with Spark's built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.frames import SPACES, broadcast_up_to, packed, stored, unpacked, word_count

#: Each source's random keys are dealt into so many ranges, whose word counts are summed first.
RANGE_BITS = 12


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn. ``sources`` has one row for each."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Share the size of all sources among them by weight: adds ``target``.

    ``sources`` has one row for each source, with ``source_size`` and ``weight``. A target stops at
    ``most_repeats`` times its source's size; the others share the excess by weight. So a source gets
    ``weight * level`` or its limit, whichever is less. With the sources in the order in which they reach their
    limits, the level is the largest of: what is left after the limits before, over the weights not yet served.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    reached = Window.orderBy(limit / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(reached), F.lit(0.0))
    level = ((F.sum("source_size").over(everything) - before(limit))
             / (F.sum("weight").over(everything) - before(F.col("weight"))))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything))).drop("level"))


def _random_key(doc_id: Column, size: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 1)


def _cuts(sized: DataFrame, weights, most_repeats: int) -> DataFrame:
    """One row for each source: how many whole passes it gives, and at which key and word the last pass ends."""
    ranges = stored(sized.groupBy("source", F.shiftright("key", 63 - RANGE_BITS).alias("range"))
                    .agg(F.sum("size").alias("words")), "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (source_targets(weights(sources), most_repeats)
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(F.lit(0)))
               .withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size")))
    targets = stored(targets.withColumnRenamed("source", "its_source"), "mix-targets")
    small = broadcast_up_to(targets)
    same = lambda other: F.col("its_source").eqNullSafe(other)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends_in = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(small, same(F.col("source")))
               .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
               .select("its_source", "range", "before", "rest"))
    ends_in = broadcast_up_to(stored(ends_in, "mix-ends"))
    within = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    ends = (sized.join(ends_in, same(F.col("source")) & (F.shiftright("key", 63 - RANGE_BITS) == F.col("range")))
            .groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("ties"))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(within), F.lit(0)))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select(F.col("source").alias("end_source"), F.col("key").alias("end_key"),
                    F.expr("(rest - before) div ties").alias("end_words")))
    return stored(targets.join(ends, same(F.col("end_source")), "left")
                  .select("its_source", "source_size", "target", "passes", "end_key", "end_words"), "mix-cuts")


def plan_mix(documents: DataFrame, weights=cyclic_weights, most_repeats: int = 3, seed: int = 0,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decide how many words of each document a mix of the sources takes.

    A source's documents are put in random order by a hash. The mix takes them in that order, again from the
    start when it has had all, and stops at the word that fills the source's budget. Word counts are summed over
    ranges of the hash first; only the range in which a budget ends is sorted, so a source may hold any share
    of the rows. ``weights`` turns a table (``source``, ``source_size``) into one with a column ``weight``.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its source) and ``taken`` (words the
    mix takes, repeats counted). Null texts have no words; null is a source of its own; rows that agree in id and
    size share a cut evenly; other columns are ignored; an empty table gives no rows. Reruns agree.
    """
    sized = stored(_sized(documents, seed, doc_id, text, source).select("doc_id", "source", "size", "key"), "mix-sizes")
    cuts = broadcast_up_to(_cuts(sized, weights, most_repeats))
    return (sized.join(cuts, F.col("its_source").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + _last_pass()).alias("taken")))


def _sized(documents: DataFrame, seed: int, doc_id: str, text: str, source: str) -> DataFrame:
    size = word_count(F.col(f"`{text}`"))
    return (documents.select(packed(documents), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
                             F.col(f"`{text}`").alias("text"), size.alias("size"))
            .withColumn("key", _random_key(F.col("doc_id"), F.col("size"), seed)))


def _last_pass() -> Column:
    """Words that the last, unfinished pass takes of a document."""
    return (F.when(F.col("key") < F.col("end_key"), F.col("size"))
            .when(F.col("key") == F.col("end_key"), F.col("end_words")).otherwise(F.lit(0)))


def mix_documents(documents: DataFrame, weights=cyclic_weights, most_repeats: int = 3, seed: int = 0,
                  doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Return the mix itself, with the columns of ``documents``.

    :func:`plan_mix` tells which documents are taken. A document taken in several passes is repeated; the one in
    which a source's budget ends keeps only its first words. Texts don't move between machines.
    """
    sized = stored(_sized(documents, seed, doc_id, text, source).select("doc_id", "source", "size", "key"), "mix-sizes")
    cuts = broadcast_up_to(_cuts(sized, weights, most_repeats))
    rows = (_sized(documents, seed, doc_id, text, source).join(cuts, F.col("its_source").eqNullSafe(F.col("source")))
            .withColumn("rest", _last_pass()))
    whole = F.col("passes") + F.when((F.col("rest") > 0) & (F.col("rest") == F.col("size")), 1).otherwise(0)
    part = F.when((F.col("rest") > 0) & (F.col("rest") < F.col("size")), F.col("rest")).otherwise(F.lit(0))
    copies = F.concat(F.array_repeat(F.lit(None).cast("long"), whole.cast("int")),
                      F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    rows = rows.select("row", "text", F.explode(copies).alias("first_words"))
    # Split after each word: the pieces put together again are the text itself.
    words = F.split("text", f"(?<=[^{SPACES}])(?=[{SPACES}])")
    cut = F.when(F.col("first_words").isNull(), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("first_words").cast("int")), ""))
    return rows.select(*[cut.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in documents.columns])
