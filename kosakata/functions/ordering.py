"""Distributed row numbers and running totals over a total order.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned and sorted, each partition counts
its rows, and a prefix sum over those counts (one row per partition) gives each
partition its offset, the same idea as ``zipWithIndex`` but on DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosakata.sources.store import materialize


def with_row_number(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """``df`` with a bigint column ``name``: 1, 2, ... in ``order_cols`` order.

    The order should be total; ties are numbered in an arbitrary but fixed way.
    """
    # Without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps the partitions in order.
    ordered = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_off")
    )


def with_running_totals(df: DataFrame, order_cols: list[str], totals: dict[str, str]) -> DataFrame:
    """``df`` with, for each ``name: column`` of ``totals``, the sum of the column up to and with the row.

    The order should be total. As with row numbers, each range of rows is summed by
    itself and the sums of the ranges before it are added.
    """
    ranged = materialize(df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part").agg(*(F.sum(c).alias(f"_{n}") for n, c in totals.items()))
    before = sums.select("_part", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals))
    inside = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(before), "_part").withColumns(
        {n: F.sum(c).over(inside) + F.col(f"_{n}") for n, c in totals.items()}
    ).drop("_part", *(f"_{n}" for n in totals))
