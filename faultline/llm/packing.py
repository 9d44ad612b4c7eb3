"""Pack documents into training sequences of a fixed length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import stored
from faultline.llm.tokens import encoded, with_global_start


def pack_sequences(documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Concatenate all documents and cut the stream into sequences of ``length`` ids.

    The first pass encodes the texts and counts the ids of each Spark task. Running sums over those counts
    give each document its place in the stream, so no row moves between machines and no order is needed.
    The second pass cuts documents where sequences end. Only the corpus' last sequence can be shorter than
    ``length``.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers as one binary value), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (its place there).
    Each id lies in exactly one piece. A null or empty text is the end id alone; repeated rows are packed as
    often as they occur; a null ``doc_id`` stays null; other columns are ignored; an empty table gives no rows.
    """
    tokens = with_global_start(stored(encoded(documents, tokenizer_path, end_id, doc_id, text), "tokens"), "position")
    last = F.col("position") + F.col("n_tokens") - 1
    cut = tokens.select("*", F.explode(F.sequence(F.floor(F.col("position") / length), F.floor(last / length))).alias("sequence_id"))
    begin = F.greatest(F.col("sequence_id") * length, F.col("position"))
    end = F.least((F.col("sequence_id") + 1) * length, F.col("position") + F.col("n_tokens"))
    return cut.select(
        "doc_id", (begin - F.col("position")).alias("start"), (end - begin).alias("length"),
        F.substring("ids", (4 * (begin - F.col("position")) + 1).cast("int"), (4 * (end - begin)).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))
