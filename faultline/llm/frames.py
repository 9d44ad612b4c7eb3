"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import fresh_dir

#: The characters that separate words, as a regular-expression class body.
SPACES = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    Later steps then read the same rows however often they run, also after executors were lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a small table for broadcasting after counting that it has at most ``rows`` rows.

    A larger one is returned unmarked and Spark picks the join. Pass a stored table: it is read twice.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def packed(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, so that working columns beside it can't clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name)


def unpacked(columns: list[str], results: list[Column], names: list[str], row: str = "row") -> list[Column]:
    """The columns kept in a struct, then the results; a result replaces an input column of its name."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"{row}.`{c}`").alias(c) for c in columns if c.lower() not in taken]
    return kept + [r.alias(n) for r, n in zip(results, names)]


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
