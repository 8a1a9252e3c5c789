"""Staging: drop keyless raw rows, keep one row per key and snapshot date, flatten and type.

Raw loads are append-only, so replayed batches leave exact repeats and late
re-fetches leave conflicting repeats of a key. The survivor of a key is the row
loaded last; remaining ties fall back to the larger counters so the choice is
deterministic. The snapshot date is part of every dedup key, so a filter on it
is pushed below the dedup window to the scan.
"""

from __future__ import annotations

import json
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Most rows of one range: some 100 MB of staged videos, which a task sorts in memory.
RANGE_ROWS = 100_000

# Ranges of a small table are not cut below this, so that it does not end in many tiny tasks.
SMALL_RANGE_ROWS = 10_000


def rows_per_date(df: DataFrame) -> dict[date | None, int]:
    """How many rows each snapshot date has."""
    counts = df.groupBy("ingested_date").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["ingested_date"]: r["n"] for r in counts}


def in_ranges(df: DataFrame, keys: list[str], rows: dict[date | None, int]) -> DataFrame:
    """``df`` dealt out by ranges of snapshot date and a hash of ``keys``; the column ``_range`` numbers them.

    ``rows`` has the rows of each date, so the ranges get equal shares without a sample of ``df``, which would
    compute all of it once more. A large table gets more ranges than shuffles have partitions otherwise, so
    that no range outgrows a task.
    """
    spark, total = df.sparkSession, sum(rows.values())
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SMALL_RANGE_ROWS))
    ranges = max(1, usual, -(-total // RANGE_ROWS))
    days = sorted(rows, key=lambda d: (d is not None, d))
    before = accumulate((rows[d] for d in days), initial=0)
    places = json.dumps([{"_day": d and d.isoformat(), "_before": n, "_rows": rows[d]} for d, n in zip(days, before)])
    places = F.from_json(F.lit(places), "array<struct<_day: date, _before: long, _rows: long>>")
    places = spark.range(1).select(F.inline(places))
    place = F.col("_before") + F.pmod(F.xxhash64(*keys), F.col("_rows"))
    return (
        df.join(F.broadcast(places), F.col("ingested_date").eqNullSafe(F.col("_day")), "left")
        .withColumn("_range", F.floor(place / F.lit(max(1, -(-total // ranges)))).cast("int"))
        .drop("_day", "_before", "_rows")
        .repartitionById(ranges, F.col("_range"))
    )


def snapshot_dedup(df: DataFrame, keys: list[str], order: list[Column], ranged: bool = False) -> DataFrame:
    """One row per ``keys``: the first in ``order``.

    With ``ranged``, each task gets one range of the snapshot dates and returns it sorted by ``keys``, so the result can
    be written by date without another shuffle. The rows are counted at once for this.
    """
    if ranged:
        df, keys = in_ranges(df, keys, rows_per_date(df)), [*keys, "_range"]
    w = Window.partitionBy(*keys).orderBy(*order)
    kept = df.withColumn("_dedup_rank", F.row_number().over(w)).where(F.col("_dedup_rank") == 1)
    return kept.drop("_dedup_rank", "_range")


def _counter(c: Column) -> Column:
    # ANSI cast: NULL stays NULL, text that is not an integer fails the job.
    return c.cast("long")


STG_VIDEO_COLUMNS = [
    "video_id",
    "channel_id",
    "video_title",
    "description",
    "published_at",
    "channel_title",
    "category_id",
    "audio_language",
    "duration_iso",
    "definition",
    "view_count",
    "like_count",
    "comment_count",
    "ingested_date",
]


def survivor_order() -> list[Column]:
    """Which staged video row of a key survives: loaded last, then the larger counters."""
    return [
        F.col("_loaded_at").desc(),
        F.col("view_count").desc_nulls_last(),
        F.col("like_count").desc_nulls_last(),
        F.col("comment_count").desc_nulls_last(),
    ]


def stg_videos_with_load_time(raw_videos: DataFrame) -> DataFrame:
    """Keyed, flattened and typed raw video rows, keeping ``_loaded_at`` (no dedup)."""
    return raw_videos.where(F.col("id").isNotNull()).select(
        F.col("id").alias("video_id"),
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.title").alias("video_title"),
        F.col("snippet.description").alias("description"),
        F.col("snippet.publishedAt").alias("published_at"),
        F.col("snippet.channelTitle").alias("channel_title"),
        F.col("snippet.categoryId").alias("category_id"),
        F.col("snippet.defaultAudioLanguage").alias("audio_language"),
        F.col("contentDetails.duration").alias("duration_iso"),
        F.col("contentDetails.definition").alias("definition"),
        _counter(F.col("statistics.viewCount")).alias("view_count"),
        _counter(F.col("statistics.likeCount")).alias("like_count"),
        _counter(F.col("statistics.commentCount")).alias("comment_count"),
        F.col("ingested_date"),
        F.col("_loaded_at"),
    )


def stg_videos(raw_videos: DataFrame, ranged: bool = False) -> DataFrame:
    """Typed video snapshots, one row per (video_id, ingested_date); ``ranged`` as in ``snapshot_dedup``."""
    flat = stg_videos_with_load_time(raw_videos)
    return snapshot_dedup(flat, ["ingested_date", "video_id"], survivor_order(), ranged).drop("_loaded_at")


def stg_channels(
    raw_channels: DataFrame, with_uploads: bool = False, with_load_time: bool = False, ranged: bool = False
) -> DataFrame:
    """Typed channel snapshots, one row per (channel_id, ingested_date).

    ``with_uploads`` adds the uploads playlist id as ``uploads_playlist``, ``with_load_time`` keeps ``_loaded_at``;
    ``ranged`` as in ``snapshot_dedup``.
    """
    cols = [
        F.col("id").alias("channel_id"),
        F.col("_handle").alias("handle"),
        F.col("snippet.title").alias("channel_title"),
        F.col("snippet.description").alias("description"),
        F.col("snippet.customUrl").alias("custom_url"),
        F.col("snippet.country").alias("country"),
        F.col("snippet.publishedAt").alias("channel_published_at"),
        _counter(F.col("statistics.subscriberCount")).alias("subscriber_count"),
        _counter(F.col("statistics.viewCount")).alias("total_view_count"),
        _counter(F.col("statistics.videoCount")).alias("video_count"),
        F.col("statistics.hiddenSubscriberCount").alias("hidden_subscriber_count"),
        F.col("ingested_date"),
    ]
    if with_uploads:
        cols.append(F.col("contentDetails.relatedPlaylists.uploads").alias("uploads_playlist"))
    flat = raw_channels.where(F.col("id").isNotNull()).select(*cols, F.col("_loaded_at"))
    order = [
        F.col("_loaded_at").desc(),
        F.col("subscriber_count").desc_nulls_last(),
        F.col("total_view_count").desc_nulls_last(),
        F.col("video_count").desc_nulls_last(),
    ]
    staged = snapshot_dedup(flat, ["ingested_date", "channel_id"], order, ranged)
    return staged if with_load_time else staged.drop("_loaded_at")


def stg_search(raw_search: DataFrame, ranged: bool = False) -> DataFrame:
    """Keyword search hits, one row per (video_id, topic, ingested_date); topics kept exactly as given.

    ``ranged`` as in ``snapshot_dedup``.
    """
    flat = raw_search.where(F.col("id.videoId").isNotNull() & F.col("_keyword").isNotNull()).select(
        F.col("id.videoId").alias("video_id"),
        F.col("_keyword").alias("topic"),
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.title").alias("video_title"),
        F.col("ingested_date"),
        F.col("_loaded_at"),
    )
    order = [
        F.col("_loaded_at").desc(),
        F.col("video_title").desc_nulls_last(),
        F.col("channel_id").desc_nulls_last(),
    ]
    return snapshot_dedup(flat, ["ingested_date", "video_id", "topic"], order, ranged).drop("_loaded_at")


def greatest_date(df: DataFrame, date_col: str = "ingested_date") -> Column:
    """The table-wide greatest date, as a scalar subquery usable in any expression."""
    return df.agg(F.max(date_col)).scalar()


def latest_snapshot(
    staged: DataFrame, dates: DataFrame | None = None, date_col: str = "ingested_date", latest: Column | None = None
) -> DataFrame:
    """Rows at the single greatest snapshot date of the whole table (not the latest row per key).

    ``dates`` may supply a cheaper frame with the same set of dates (such as the
    keyed raw rows), so the maximum is found without running the dedup twice;
    ``latest`` may supply that maximum directly.
    """
    if latest is None:
        latest = greatest_date(dates if dates is not None else staged, date_col)
    return staged.where(F.col(date_col) == latest)


def keyed_dates(raw: DataFrame, key: Column) -> DataFrame:
    """Snapshot dates of the raw rows that survive staging's key filter."""
    return raw.where(key.isNotNull()).select("ingested_date")


def latest_videos(raw_videos: DataFrame) -> DataFrame:
    """Staged videos of the latest snapshot date."""
    return latest_snapshot(stg_videos(raw_videos), keyed_dates(raw_videos, F.col("id")))


def latest_channels(raw_channels: DataFrame, with_uploads: bool = False) -> DataFrame:
    """Staged channels of the latest channel snapshot date (its own, not the videos' date)."""
    return latest_snapshot(stg_channels(raw_channels, with_uploads), keyed_dates(raw_channels, F.col("id")))
