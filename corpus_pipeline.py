"""Turn a raw corpus into training sequences: drop junk, drop copies, balance the sources, pack.

Each stage takes a session, the documents that the stage before it kept, and the folder of stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.exactdedup import find_copies, split_at_middle
from faultline.llm.frames import broadcast_up_to, stored
from faultline.llm.mixing import mix_documents
from faultline.llm.packing import pack_sequences
from faultline.llm.quality import sample_good
from faultline.llm.queries import table, tokenizer_file
from faultline.llm.similar import similar_groups


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good."""
    good = table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return sample_good(docs, good).select(docs.columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids aren't in ``dropped``; their texts stay where they are while these are a million at most."""
    dropped = broadcast_up_to(stored(dropped.select("doc_id"), "dropped"), 1_000_000)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the largest id, of each group of equal texts."""
    return _without(docs, find_copies(*split_at_middle(docs)).where("not kept"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return _without(docs, similar_groups(docs).where(F.col("doc_id") != F.col("component_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut the sources to reach their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into sequences of 1024."""
    return pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality classifier", keep_good), ("exact dedup", drop_exact_copies), ("n-gram Jaccard join", drop_similar),
          ("mixing sources to target weights", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
