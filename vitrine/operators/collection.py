"""Collection: what a daily run fetches, expressed over tables already landed.

The platform calls of a collection run become table operations: resolving the
watchlist's handles to channels, taking the newest items of each channel's
uploads playlist, replacing those ids with full video records, and searching
recent videos by topic. ``daily_collect`` stamps the results with the run date
and the handle or keyword, in the raw record shapes, ready to be landed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import utc_time_on
from vitrine.functions.ranking import group_position
from vitrine.functions.text import content_text, fold, normalise_handle
from vitrine.functions.timeutil import day
from vitrine.operators.matching import match_terms
from vitrine.operators.staging import greatest_date, latest_channels


def watchlist_resolve(watchlist: DataFrame, raw_channels: DataFrame) -> DataFrame:
    """Configured handles resolved to channels of the latest channel snapshot; unmatched handles dropped.

    Handles and custom URLs compare after trimming, dropping leading '@' and
    lowercasing. Each configured spelling keeps its own row; when several
    channels share a normalised handle the smallest channel id is taken.
    """
    channels = (
        latest_channels(raw_channels, with_uploads=True)
        .where(F.col("custom_url").isNotNull())
        .select(normalise_handle(F.col("custom_url")).alias("_norm"), "channel_id", "uploads_playlist")
    )
    handles = watchlist.select("handle").distinct().withColumn("_norm", normalise_handle(F.col("handle")))
    matched = handles.join(channels, "_norm", "inner")
    chosen = matched.groupBy("handle").agg(F.min(F.struct("channel_id", "uploads_playlist")).alias("_c"))
    return chosen.select("handle", F.col("_c.channel_id").alias("channel_id"), F.col("_c.uploads_playlist").alias("uploads_playlist"))


def upload_playlists(raw_channels: DataFrame) -> DataFrame:
    """Uploads playlist of each channel at the raw table's greatest snapshot date (last loaded wins)."""
    latest = raw_channels.where(F.col("ingested_date") == greatest_date(raw_channels))
    rows = latest.where(F.col("id").isNotNull() & F.col("contentDetails.relatedPlaylists.uploads").isNotNull())
    return rows.groupBy(F.col("id").alias("channel_id")).agg(
        F.max_by(
            F.col("contentDetails.relatedPlaylists.uploads"),
            F.struct("_loaded_at", F.col("contentDetails.relatedPlaylists.uploads")),
        ).alias("playlist_id")
    )


def recent_uploads(raw_channels: DataFrame, playlist_items: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` items (by position) of each latest channel's uploads playlist."""
    items = (
        playlist_items.where((F.col("position") < n) & F.col("contentDetails.videoId").isNotNull())
        .select("playlist_id", "position", F.col("contentDetails.videoId").alias("video_id"))
        .dropDuplicates(["playlist_id", "position"])
    )
    return upload_playlists(raw_channels).join(items, "playlist_id", "inner").select(
        "channel_id", "playlist_id", F.col("position").cast("int").alias("position"), "video_id"
    )


def hydrate_videos(uploads: DataFrame, latest_videos: DataFrame) -> DataFrame:
    """Full latest-snapshot records of the uploaded ids; ids without a record are dropped."""
    ids = uploads.groupBy("video_id").agg(F.min("position").alias("upload_position"))
    return latest_videos.join(ids, "video_id", "inner").select(
        "video_id",
        "channel_id",
        "video_title",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
        "duration_iso",
        F.col("upload_position").cast("int").alias("upload_position"),
    )


def keyword_discovery(
    latest_videos: DataFrame,
    tracked_topics: DataFrame,
    run_date: Column | date | str,
    k: int = 10,
    max_broadcast: int = 5000,
    language: str | None = None,
) -> DataFrame:
    """Up to ``k`` newest videos per active topic published since the run date, whose text contains the topic.

    With a ``language``, only videos whose audio is in it.
    """
    rd = day(run_date)
    found = latest_videos if language is None else latest_videos.where(F.col("audio_language") == language)
    corpus = found.where(F.col("video_title").isNotNull() & (F.col("published_at") >= utc_time_on(rd))).select(
        "video_id",
        "channel_id",
        "video_title",
        "published_at",
        content_text(F.col("video_title"), F.col("description")).alias("text"),
    )
    terms = (
        tracked_topics.where(F.col("active") & F.col("topic").isNotNull())
        .select("topic")
        .distinct()
        .withColumn("topic_key", fold(F.col("topic")))
        .where(F.length("topic_key") > 0)
    )
    matched = match_terms(corpus, terms, max_broadcast, "text", "topic_key")
    order = [F.col("published_at").desc_nulls_last(), F.col("video_id").asc()]
    ranked = matched.select("*", group_position(order, ["topic"], "rank")).where(F.col("rank") <= k)
    return ranked.select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "video_id",
        "channel_id",
        "video_title",
        "published_at",
        rd.alias("ingested_date"),
    )


def search_batch(hits: DataFrame, run_date: Column | date | str, landed_at: Column) -> DataFrame:
    """Discovered hits in the raw search-hit shape, stamped with keyword, run date and landing time."""
    return hits.select(
        F.struct(F.lit("video").alias("kind"), F.col("video_id").alias("videoId")).alias("id"),
        F.col("topic").alias("_keyword"),
        F.struct(
            F.col("channel_id").alias("channelId"),
            F.col("video_title").alias("title"),
            F.col("published_at").alias("publishedAt"),
            F.lit(None).cast("string").alias("channelTitle"),
        ).alias("snippet"),
        day(run_date).alias("ingested_date"),
        landed_at.alias("_loaded_at"),
    )


def channel_batch(resolved: DataFrame, raw_channels: DataFrame, run_date: Column | date | str, landed_at: Column) -> DataFrame:
    """Latest raw records of the resolved channels, stamped with the configured handle, run date and landing time."""
    latest = raw_channels.where(F.col("ingested_date") == greatest_date(raw_channels)).where(F.col("id").isNotNull())
    one = latest.groupBy("id").agg(F.max_by(F.struct("snippet", "statistics", "contentDetails"), "_loaded_at").alias("_r"))
    return resolved.join(one, F.col("channel_id") == F.col("id"), "inner").select(
        "id",
        F.col("handle").alias("_handle"),
        F.col("_r.snippet").alias("snippet"),
        F.col("_r.statistics").alias("statistics"),
        F.col("_r.contentDetails").alias("contentDetails"),
        day(run_date).alias("ingested_date"),
        landed_at.alias("_loaded_at"),
    )


def video_batch(uploads: DataFrame, latest_videos: DataFrame, run_date: Column | date | str, landed_at: Column) -> DataFrame:
    """The latest record of each row of ``uploads`` in the raw video shape (counters as text); ids without a record are dropped."""
    return uploads.select("video_id").join(latest_videos, "video_id").select(
        F.col("video_id").alias("id"),
        F.struct(
            F.col("channel_id").alias("channelId"),
            F.col("video_title").alias("title"),
            F.col("description").alias("description"),
            F.col("published_at").alias("publishedAt"),
            F.col("channel_title").alias("channelTitle"),
            F.col("category_id").alias("categoryId"),
            F.col("audio_language").alias("defaultAudioLanguage"),
        ).alias("snippet"),
        F.struct(F.col("duration_iso").alias("duration"), F.col("definition").alias("definition")).alias("contentDetails"),
        F.struct(
            F.col("view_count").cast("string").alias("viewCount"),
            F.col("like_count").cast("string").alias("likeCount"),
            F.col("comment_count").cast("string").alias("commentCount"),
        ).alias("statistics"),
        day(run_date).alias("ingested_date"),
        landed_at.alias("_loaded_at"),
    )


def run_batches(
    watchlist: DataFrame,
    tracked_topics: DataFrame,
    raw_channels: DataFrame,
    playlist_items: DataFrame,
    latest_videos: DataFrame,
    run_date: Column | date | str,
    landed_at: Column,
    hits_per_topic: int = 10,
    uploads_per_channel: int = 50,
) -> dict[str, DataFrame]:
    """What one day's run collects, by entity and in the shapes of the raw tables.

    A channel configured under two handles is collected once for each, and so are its newest videos.
    """
    hits = keyword_discovery(latest_videos, tracked_topics, run_date, hits_per_topic)
    resolved = watchlist_resolve(watchlist, raw_channels)
    newest = recent_uploads(raw_channels, playlist_items, uploads_per_channel).select("channel_id", "video_id").distinct()
    uploads = resolved.select("channel_id", "handle").join(newest, "channel_id")
    return {
        "search": search_batch(hits, run_date, landed_at),
        "channels": channel_batch(resolved, raw_channels, run_date, landed_at),
        "videos": video_batch(uploads, latest_videos, run_date, landed_at),
    }


def record_labels(entity: str) -> tuple[Column, Column]:
    """What a raw record of an entity was collected for (its keyword or handle, null for videos), and its id."""
    return {
        "search": (F.col("_keyword"), F.col("id.videoId")),
        "channels": (F.col("_handle"), F.col("id")),
        "videos": (F.lit(None).cast("string"), F.col("id")),
    }[entity]


def stamp_and_union(batches: dict[str, DataFrame]) -> DataFrame:
    """One frame of a run's raw records: entity, run date, landing time, keyword or handle, record id and the record as JSON."""

    def landed(entity: str, df: DataFrame) -> DataFrame:
        tag, record_id = record_labels(entity)
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        stamps = [F.lit(entity).alias("entity"), "ingested_date", "_loaded_at"]
        return df.select(*stamps, tag.alias("tag"), record_id.alias("record_id"), record.alias("record"))

    return reduce(DataFrame.unionByName, [landed(entity, df) for entity, df in batches.items()])
