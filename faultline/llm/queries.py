"""The corpus operators applied to a folder of stored tables.

Each query takes a session and the folder that holds ``<table>.parquet``, and returns a row for each document,
page or vector with counts and checksums, by which two runs or two systems can be compared.
Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import clustering, exactdedup, mixing, packing, quality, repeats, sharding, similar, tokenfiles, topk, warc
from faultline.llm.tokens import ids_crc32
from faultline.session import fresh_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 byte-level BPE ids; one row for each piece of a document."""
    pieces = packing.pack_sequences(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back; one row for each document."""
    path = fresh_dir(spark, "token-files")
    tokenfiles.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return tokenfiles.read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that share at least 80 % of their five-word sequences."""
    return similar.similar_groups(table(spark, sf_dir, "documents"))


def web_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the archives back; one row for each page."""
    files = warc.write_archives(table(spark, sf_dir, "pages"), fresh_dir(spark, "archives"))
    page = lambda record: F.regexp_extract(record, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return warc.read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                            page("refers_to").alias("refers_to"), "verified")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the first half of the documents as known and the second as new, and find every exact copy."""
    known, new = exactdedup.split_at_middle(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return exactdedup.find_copies(known, new).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal size, equal texts together."""
    rows = table(spark, sf_dir, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                               F.lit(None).cast("int").alias("grown_shard"))


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the documents that resemble those labelled as good; one row for each document that stays."""
    good = table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return quality.sample_good(table(spark, sf_dir, "documents").select("doc_id", "text"), good).select("doc_id", "log_weight", "log_key")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    codes = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), topk.whole_codes(F.col("embedding")).alias("codes"))
    return topk.top_scores(codes.where(F.col("id") % 50 == 0), codes)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all sources with weights 1, 2 and 3 in turn, using no document more than three times."""
    return mixing.plan_mix(table(spark, sf_dir, "documents"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every vector to one of 16 clusters; one row for each vector with its cluster's figures."""
    return clustering.cluster_vectors(table(spark, sf_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", clustering.centroid_sha256("centroid").alias("centroid_sha256"))


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that stands anywhere else; one row for each document."""
    return repeats.cut_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
