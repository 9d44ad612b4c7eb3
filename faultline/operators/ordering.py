"""A dense global rank without gathering all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import shared_dir


def global_rank(df: DataFrame, order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Add a 0-based rank in ``order_cols`` order.

    The rows are range-partitioned and sorted by Spark; each row's position
    inside its sorted partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits), and a per-partition row count, one
    row per partition, turns positions into global ranks. Only those counts
    are combined in a single place; they are broadcast, one row per partition.
    """
    shared_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order_cols).withColumn("__rk_id", F.monotonically_increasing_id())
    # Fix the ids once in the shared folder: the counts and the ranks read the same rows.
    sorted_rows = sorted_rows.withColumn("__rk_part", F.shiftright(F.col("__rk_id"), 33)).checkpoint()
    counts = sorted_rows.groupBy("__rk_part").agg(F.count(F.lit(1)).alias("__rk_n"))
    offsets = counts.select("__rk_part", (F.sum("__rk_n").over(
        Window.orderBy("__rk_part").rowsBetween(Window.unboundedPreceding, -1))).alias("__rk_offset"))
    position = F.col("__rk_id") - F.shiftleft(F.col("__rk_part"), 33)
    return (sorted_rows.join(F.broadcast(offsets), "__rk_part")
            .withColumn(name, F.coalesce(F.col("__rk_offset"), F.lit(0)) + position)
            .drop("__rk_id", "__rk_part", "__rk_offset"))
