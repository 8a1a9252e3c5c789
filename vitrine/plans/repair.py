"""Repairing missed and late snapshots from API responses that were stored on the right day.

A backfill that lands days late carries the counters of its landing day. Where the response pages of the
snapshot's own day were kept, their records are better: they are appended to the raw tables as a new landing, and
staging prefers the row loaded last.

Repaired rows lie in files of their own, whose names begin with ``repair-``. By these names a later run tells them from
landed rows, so it finds the same dates and appends only what is not there yet, also after a run that stopped
halfway. Files of a raw table must therefore not be merged while repairs may still run, and repairs run one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numeric import utc_date
from vitrine.operators.quality import union_all
from vitrine.operators.staging import snapshot_dedup
from vitrine.session import materialize
from vitrine.sources.fs import FileSystem
from vitrine.sources.pages import page_items, raw_record
from vitrine.sources.schemas import RAW_TABLE_OF_ENTITY

KEY = ["ingested_date", "topic", "video_id"]
REPAIR = "repair-"


def stored_records(pages: DataFrame, entity: str) -> DataFrame:
    """Raw records of the stored response pages, one per (ingested_date, topic, video_id), with their ``view_count``.

    A page belongs to the day before it was fetched. The record fetched last counts, then the one with most views. Search
    pages whose request names no topic are left out; videos have none.
    """
    own = pages.where(F.col("endpoint") == entity)
    topic = F.lit(None).cast("string")
    if entity == "search":
        topic = F.try_element_at(F.split("request", "&q=", 2), F.lit(2))
        own = own.where(F.col("request").contains("&q="))
    items = page_items(own, "request", "fetched_at")[0].where(F.col("video_id").isNotNull())
    records = items.select(
        F.date_sub(utc_date(F.col("fetched_at")), 1).alias("ingested_date"),
        topic.alias("topic"),
        "video_id",
        F.try_variant_get("_item", "$.statistics.viewCount", "bigint").alias("view_count"),
        F.struct(*raw_record(entity)).alias("record"),
        "fetched_at",
        "page_id",
        "item_pos",
    )
    order = [F.col("fetched_at").desc(), F.col("view_count").desc_nulls_last(), F.col("page_id").asc(), F.col("item_pos").asc()]
    return snapshot_dedup(records, KEY, order).drop("fetched_at", "page_id", "item_pos")


def to_repair(records: DataFrame, landed: DataFrame) -> DataFrame:
    """The records of dates within the range of ``landed`` on which nothing landed in time."""
    days = landed.groupBy("ingested_date").agg(F.min("_loaded_at").alias("first"))
    in_time = days.where(F.datediff(utc_date(F.col("first")), F.col("ingested_date")) <= 1).select("ingested_date")
    first, last = (landed.agg(f("ingested_date")).scalar() for f in (F.min, F.max))
    return records.where(F.col("ingested_date").between(first, last)).join(in_time, "ingested_date", "left_anti")


def raw_keys(raw: DataFrame, entity: str) -> DataFrame:
    """The distinct keys of a raw table's rows."""
    topic, video_id = (F.col("_keyword"), F.col("id.videoId")) if entity == "search" else (F.lit(None).cast("string"), F.col("id"))
    return raw.select("ingested_date", topic.alias("topic"), video_id.alias("video_id")).where("video_id is not null").distinct()


def _same_key(left: str, right: str):
    same = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in KEY]
    return same[0] & same[1] & same[2]


def append_repairs(spark: SparkSession, records: DataFrame, table: str, entity: str) -> int:
    """Add ``records`` to the raw table in files of their own; returns the number of files."""
    fs = FileSystem(spark, table)
    incoming = f"{table.rsplit('/', 1)[0]}/_incoming-{uuid.uuid4().hex}"
    topic = [F.col("topic").alias("_keyword")] if entity == "search" else []
    rows = records.select("record.*", *topic, "ingested_date", F.current_timestamp().alias("_loaded_at"))
    rows.repartitionByRange("ingested_date", "id").write.partitionBy("ingested_date").parquet(incoming)
    moved = 0
    for day in fs.list_dirs(incoming):
        target = f"{table}/{day.rsplit('/', 1)[1]}"
        fs.mkdirs(target)
        for file in fs.list_files(day):
            moved += file.endswith(".parquet") and fs.move_new(file, f"{target}/{REPAIR}{file.rsplit('/', 1)[1]}")
    fs.delete_own(incoming)
    return moved


def repair_snapshots(spark: SparkSession, pages: DataFrame, raw_root: str) -> DataFrame:
    """Append the stored records of missed and late video and search snapshots to the raw tables under ``raw_root``.

    The tables are partitioned by snapshot date. Returns every record found for a date to repair as (entity,
    ingested_date, topic, video_id, view_count, had_late_row), also if an earlier run has appended it. Rows already in the
    tables stay as they are.
    """
    reports = []
    for entity in ("videos", "search"):
        table = f"{raw_root.rstrip('/')}/{RAW_TABLE_OF_ENTITY[entity]}"
        if FileSystem(spark, table).exists(f"{table}/_spark_metadata"):
            raise RuntimeError(f"{table} is written by the incremental ingest; its readers would not see repairs")
        raw = spark.read.parquet(table)
        repaired = F.col("_metadata.file_name").startswith(REPAIR)
        landed = raw.where(~repaired)
        found = materialize(to_repair(stored_records(pages, entity), landed), f"{entity}-repairs").alias("f")
        done = raw_keys(raw.where(repaired), entity).alias("d")
        append_repairs(spark, found.join(done, _same_key("f", "d"), "left_anti"), table, entity)
        late = raw_keys(landed, entity).withColumn("late", F.lit(True)).alias("l")
        reports.append(
            found.join(late, _same_key("f", "l"), "left").select(
                F.lit(entity).alias("entity"),
                *[F.col(f"f.{c}") for c in KEY],
                "view_count",
                F.coalesce("late", F.lit(False)).alias("had_late_row"),
            )
        )
    return union_all(reports)
