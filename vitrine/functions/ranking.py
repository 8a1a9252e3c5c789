"""Positions in a total order without funnelling rows through one task.

``row_number`` over an unpartitioned window moves every row to a single task.
``global_position`` instead range-partitions and sorts the rows on the order
keys and records, in one pass, each row's partition and its increasing id within
that partition. Those columns are written once under the checkpoint folder, so
later steps do not depend on the layout being reproduced. Each row's position
is the count of rows in all earlier partitions plus its index within its own;
the per-partition counts are one row per shuffle partition, so they are safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``; ties must already be broken by ``order``."""
    sorted_rows = (
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    pinned = materialize(sorted_rows, "positions")
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = pinned.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
    position = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    return ranked.withColumn(name, position).drop("_part", "_row", "_first", "_before")


def group_position(order_by: list[Column], partition_by: list[str | Column], name: str = "position") -> Column:
    """1-based position within each group (row_number over a partitioned window)."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)).alias(name)


def grouped_position(df: DataFrame, by: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based position within each group of ``by`` following ``order``, for groups of any size.

    Like ``global_position``, but rows are range-partitioned on the group
    columns and then the order keys, so one large group spreads over many
    partitions. A row's position is the number of rows of its group in earlier
    partitions plus its index among its group's rows in its own partition. The
    offsets window runs over at most one row per partition of each group.
    """
    keys = [F.col(c).asc_nulls_first() for c in by]
    sorted_rows = (
        df.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    pinned = materialize(sorted_rows, "group-positions")
    sizes = pinned.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        *[F.col(c).alias(f"_g_{c}") for c in by], F.col("_part").alias("_g_part"), "_first", "_before"
    )
    cond = F.col("_part") == F.col("_g_part")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    ranked = pinned.join(offsets, cond, "inner")
    position = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    helpers = ["_part", "_row", "_first", "_before", "_g_part", *[f"_g_{c}" for c in by]]
    return ranked.withColumn(name, position).drop(*helpers)
