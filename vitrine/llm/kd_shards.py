"""Shards of near-equal size that keep similar documents together, by a k-d tree over their metadata.

All documents start in one node. A node that holds several shards is cut
along the metadata dimension in which it is widest, at the point that divides
its bytes in proportion to the shards on either side, until every node is one
shard. All nodes of a level are cut together, and no node is ever sorted: the
cut is found by summing bytes over ``BINS`` bins of the dimension, then over
bins of a text hash inside the bin that holds the cut, then over bins of an id
hash. Equal texts have equal metadata and equal hashes, so they share a shard
unless a cut would otherwise miss its place by more than ``SLACK`` of a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import grouped_position
from vitrine.session import materialize

BINS = 4096
SLACK = 0.02


def text_coordinate(value: Column) -> Column:
    """A number that orders texts like their first six UTF-8 bytes; null and empty texts come first."""
    start = F.rpad(F.hex(F.substring(F.coalesce(value, F.lit("")).cast("binary"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def _hash_bin(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BINS)).cast("int")


def _cut(points: DataFrame, digit: str, goal: DataFrame) -> DataFrame:
    """Per node, the bin of ``digit`` in which the running sum of bytes reaches the goal.

    Returns (first, <digit>_cut, <digit>_bytes, goal), the goal being what is still to come from inside the bin.
    """
    sums = points.groupBy("first", digit).agg(F.sum("size").alias("bytes"))
    running = Window.partitionBy("first").orderBy(digit)
    summed = sums.withColumn("upto", F.sum("bytes").over(running)).join(F.broadcast(goal), "first")
    return (
        summed.where(F.col("upto") >= F.col("goal"))
        .groupBy("first")
        .agg(F.min(F.struct(digit, "bytes", F.expr("goal - upto + bytes").alias("goal"))).alias("at"))
        .select("first", F.col(f"at.{digit}").alias(f"{digit}_cut"), F.col("at.bytes").alias(f"{digit}_bytes"), "at.goal")
    )


def _split(points: DataFrame, dimensions: int, target: float) -> DataFrame:
    """One level: rows of nodes with several shards move to the lower or upper half of their node's shards."""
    axes = range(dimensions)
    whole = points.agg(*[F.greatest(F.max(f"x{i}") - F.min(f"x{i}"), F.lit(1e-300)).alias(f"all{i}") for i in axes])
    nodes = (
        points.where("shards > 1")
        .groupBy("first", "shards")
        .agg(F.sum("size").alias("bytes"), *[f(f"x{i}").alias(f"{n}{i}") for i in axes for n, f in (("low", F.min), ("high", F.max))])
        .crossJoin(F.broadcast(whole))
    )
    widest = F.greatest(*[F.struct(F.expr(f"(high{i} - low{i}) / all{i}").alias("width"), F.lit(-i).alias("axis")) for i in axes], F.struct(F.lit(-1.0).alias("width"), F.lit(0).alias("axis")))
    nodes = nodes.select("first", "bytes", "shards", (-widest["axis"]).alias("axis"), F.array(*[F.col(f"low{i}") for i in axes]).alias("low"), F.array(*[F.col(f"high{i}") for i in axes]).alias("high"))
    # One row per node, so at most as many rows as shards.
    nodes = F.broadcast(materialize(nodes, "shard-nodes"))
    x, low, high = F.array(*[F.col(f"x{i}") for i in axes])[F.col("axis")], F.col("low")[F.col("axis")], F.col("high")[F.col("axis")]
    place = F.when(high > low, F.least(F.floor((x - low) / (high - low) * BINS), F.lit(BINS - 1))).otherwise(0).cast("int")
    open_ = points.join(nodes.select("first", "axis", "low", "high"), "first").withColumn("d0", place).drop("axis", "low", "high")
    goal = nodes.select("first", F.expr("bytes * floor(shards / 2) / shards").alias("goal"))
    cuts = []
    inside = open_
    for digit in ("d0", "d1", "d2"):
        found = _cut(inside, digit, goal)
        cuts.append(found.withColumnRenamed("goal", f"{digit}_goal"))
        goal = found.select("first", "goal")
        inside = inside.join(F.broadcast(found.select("first", f"{digit}_cut")), "first").where(f"{digit} = {digit}_cut").drop(f"{digit}_cut")
    cut = cuts[0].join(cuts[1], "first").join(cuts[2], "first")
    nearer = "({0}_goal * 2 > {0}_bytes)".format
    lower = F.expr(
        f"""d0 < d0_cut OR (d0 = d0_cut AND (d1 < d1_cut OR (d1 = d1_cut AND
        CASE WHEN d1_bytes <= {SLACK * target} THEN {nearer('d1')}
        ELSE d2 < d2_cut OR (d2 = d2_cut AND {nearer('d2')}) END)))"""
    )
    half = F.floor(F.col("shards") / 2).cast("int")
    moved = open_.join(F.broadcast(cut), "first").withColumn("lower", lower)
    moved = moved.select(
        *[c for c in points.columns if c not in ("first", "shards")],
        F.when(F.col("lower"), F.col("first")).otherwise(F.col("first") + half).alias("first"),
        F.when(F.col("lower"), half).otherwise(F.col("shards") - half).alias("shards"),
    )
    return points.where("shards = 1").unionByName(moved)


def kd_shards(
    docs: DataFrame, shards: int, dimensions: dict[str, Column], doc_id: str = "doc_id", text: str = "text", overhead: int = 16
) -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot), one per row of ``docs``.

    ``size`` is the UTF-8 length of the text plus ``overhead``; shards have near-equal sums of it. ``dimensions``
    maps names to numeric columns of ``docs``; nulls count as the smallest value.
    ``slot`` numbers the rows of a shard from 0 without gaps. A null text has length 0 and checksum 0. Repeated rows
    and null ids are kept. With fewer rows than shards, some shards stay empty.
    """
    bytes_ = F.coalesce(F.col(text), F.lit("")).cast("binary")
    points = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.octet_length(bytes_) + overhead).cast("long").alias("size"),
        F.crc32(bytes_).alias("text_crc32"),
        *[F.coalesce(F.nanvl(c.cast("double"), F.lit(None)), F.lit(-1.0)).alias(f"x{i}") for i, c in enumerate(dimensions.values())],
        _hash_bin(bytes_).alias("d1"),
        _hash_bin(F.col(doc_id).cast("long")).alias("d2"),
        F.lit(0).alias("first"),
        F.lit(shards).alias("shards"),
    )
    points = materialize(points, "shard-points")
    target = (points.agg(F.sum("size")).first()[0] or 0) / shards
    for _ in range((shards - 1).bit_length()):
        points = materialize(_split(points, len(dimensions), target), "shard-points")
    rows = points.select("doc_id", "size", "text_crc32", F.col("first").alias("shard"))
    placed = grouped_position(rows, ["shard"], [F.xxhash64("doc_id"), F.col("doc_id")], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"))
