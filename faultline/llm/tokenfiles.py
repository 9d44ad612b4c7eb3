"""Store a corpus as token-id files that allow reading only some documents or only their lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.tokens import encoded, with_global_start

#: Ids repeat, so they are dictionary-coded: about two bytes each with 50,000 tokens. The other columns rise
#: slowly and get delta codes, which the second version of the format has. Row groups of 64 MB bound a
#: reader's memory. Pages of 1,000 documents at most, with an index of their smallest and largest doc_id,
#: let a reader skip to the documents it wants.
FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20), "parquet.page.row.count.limit": "1000", "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#task_start": "false",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids as Parquet list columns in ascending ``doc_id`` order.

    Spark deals the texts to tasks by ranges of ``doc_id``; each task encodes its range and writes one file.
    A null text is the end id alone; null ids come first; rows that share an id are all written, in any order;
    other columns are left out; an empty table gives files without rows.
    """
    rows = documents.select(documents[f"`{doc_id}`"].alias("doc_id"), documents[f"`{text}`"].alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded(ordered, tokenizer_path, end_id, lists=True).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Only the columns and, with a filter on ``doc_id``, only the pages that a query uses are read.
    """
    return with_global_start(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", "ids")
