"""Incremental loading of landed raw batches.

``incremental_ingest`` appends each newly landed batch file to its entity's raw
table exactly once: the file source records which files it has taken in the
checkpoint, and the Parquet sink commits each micro-batch atomically, so a
stopped job resumes without losing or repeating files. There is no watermark
and no state beyond the file log: backfilled dates arriving late are appended
like any other.

``stg_videos_incremental`` keeps the staged video table current by merging
newly landed raw video rows on (video_id, ingested_date): a row replaces the
stored one when it was loaded later. Each micro-batch writes only the dates that it touches
and puts them in place in one step; replaying a micro-batch gives the same table.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.staging import (
    STG_VIDEO_COLUMNS,
    in_ranges,
    rows_per_date,
    snapshot_dedup,
    stg_videos_with_load_time,
    survivor_order,
)
from vitrine.sources import pointer
from vitrine.sources.batches import JSON_OPTIONS, check_entity
from vitrine.sources.fs import FileSystem
from vitrine.sources.schemas import RAW_SCHEMAS, RAW_TABLE_OF_ENTITY


def landed_stream(spark: SparkSession, landing_root: str, entity: str, category: str = "beauty", max_files: int | None = None) -> DataFrame:
    """A stream of the records of every batch file landed for an entity, read with its declared schema."""
    check_entity(entity)
    reader = spark.readStream.schema(RAW_SCHEMAS[entity]).options(**JSON_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(f"{landing_root.rstrip('/')}/{entity}/{category}/*")


def incremental_ingest(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    checkpoint_root: str,
    entities: tuple[str, ...] = ("videos", "channels", "search"),
    category: str = "beauty",
    max_files: int | None = None,
) -> None:
    """Append every batch file landed since the last run to its raw table, then stop.

    A table that holds rows of other writers is refused: beside the stream's own files, readers would no longer see them.
    """
    for entity in entities:
        table = f"{raw_root.rstrip('/')}/{RAW_TABLE_OF_ENTITY[entity]}"
        fs = FileSystem(spark, table)
        if fs.exists(table) and not fs.exists(f"{table}/_spark_metadata") and fs.list_dirs(table) + fs.list_files(table):
            raise RuntimeError(f"{table} holds rows that the incremental ingest did not write; ingest into another table")
        stream = landed_stream(spark, landing_root, entity, category, max_files)
        query = (
            stream.writeStream.format("parquet")
            .partitionBy("ingested_date")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{entity}")
            .trigger(availableNow=True)
            .start(table)
        )
        query.awaitTermination()


def raw_row_counts(spark: SparkSession, raw_root: str, entities: tuple[str, ...] = ("videos", "channels", "search")) -> DataFrame:
    """Rows per (entity, snapshot date) in the raw tables under ``raw_root``."""
    frames = []
    fs = FileSystem(spark, raw_root)
    for entity in entities:
        path = f"{raw_root.rstrip('/')}/{RAW_TABLE_OF_ENTITY[entity]}"
        if not fs.exists(path):
            continue
        frames.append(
            spark.read.parquet(path).groupBy(F.lit(entity).alias("entity"), "ingested_date").agg(F.count(F.lit(1)).alias("row_count"))
        )
    if not frames:
        return spark.createDataFrame([], "entity string, ingested_date date, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_staged_videos(batch: DataFrame, staged_path: str) -> None:
    """Upsert one micro-batch of raw video rows into the staged table at ``staged_path``.

    The dates that the batch touches are written anew beside the old ones, and then a small file that
    names the folder of each date is replaced. A merge that is stopped before that leaves the table as it was. Folders that are no
    longer named stay until they are removed by hand.
    """
    spark = batch.sparkSession
    incoming = stg_videos_with_load_time(batch)
    rows = rows_per_date(incoming)
    dates = [d.isoformat() for d in rows]
    if not dates:
        return
    folders = pointer.current(spark, staged_path)
    stored = [f"{staged_path.rstrip('/')}/{folders[d]}" for d in dates if d in folders]
    candidates = incoming
    if stored:
        kept = spark.read.schema(incoming.schema).parquet(*stored)
        candidates = incoming.unionByName(kept)
        rows = Counter(rows) + Counter(rows_per_date(kept))
    # Ranges, so that each task writes one or two dates.
    keys = ["ingested_date", "video_id"]
    merged = snapshot_dedup(in_ranges(candidates, keys, rows), [*keys, "_range"], survivor_order())
    version = f"merge-{uuid.uuid4().hex}"
    merged.withColumn("day", F.col("ingested_date")).write.partitionBy("day").parquet(f"{staged_path.rstrip('/')}/{version}")
    pointer.switch(spark, staged_path, folders | {d: f"{version}/day={d}" for d in dates})


def stg_videos_incremental(
    spark: SparkSession,
    landing_root: str,
    staged_path: str,
    checkpoint_path: str,
    category: str = "beauty",
    max_files: int | None = None,
) -> None:
    """Merge every raw video file landed since the last run into the staged table, then stop."""
    stream = landed_stream(spark, landing_root, "videos", category, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, _: merge_staged_videos(df, staged_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_staged_videos(spark: SparkSession, staged_path: str) -> DataFrame:
    """The incrementally maintained staged videos, without the load time kept for merging; none before the first merge."""
    schema = stg_videos_with_load_time(spark.createDataFrame([], RAW_SCHEMAS["videos"])).schema
    folders = [f"{staged_path.rstrip('/')}/{f}" for f in pointer.current(spark, staged_path).values()]
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.select(*STG_VIDEO_COLUMNS)
