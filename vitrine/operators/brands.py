"""Brand visibility: which latest-snapshot videos mention which catalogue brands, and by whom.

A brand matches when its folded name occurs in the folded title and description
as a plain substring (see ``matching`` for how the catalogue is joined).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import SPONSOR_PHRASES
from vitrine.functions.numeric import ratio, utc_date
from vitrine.functions.ranking import global_position, grouped_position
from vitrine.functions.text import contains_any, content_text, fold
from vitrine.operators.matching import match_terms
from vitrine.operators.staging import snapshot_dedup
from vitrine.session import materialize


def brand_keys(brands: DataFrame) -> DataFrame:
    """One row per distinct brand name with its folded match key."""
    return (
        brands.where(F.col("brand_name").isNotNull())
        .select("brand_name")
        .distinct()
        .withColumn("brand_key", fold(F.col("brand_name")))
        .where(F.length("brand_key") > 0)
    )


def brand_video_matches(signals: DataFrame, brands: DataFrame, max_broadcast: int = 5000) -> DataFrame:
    """One row per (brand_name, video) whose text mentions the brand, with channel and publication time."""
    keys = brand_keys(brands)
    videos = signals.select(
        "video_id", "channel_id", "published_at", content_text(F.col("video_title"), F.col("description")).alias("text")
    ).where(F.col("text").isNotNull())
    matched = match_terms(videos, keys, max_broadcast, "text", "brand_key")
    return matched.select("brand_name", "video_id", "channel_id", "published_at")


def brand_mentions(matches: DataFrame, latest_channels: DataFrame) -> DataFrame:
    """Per (brand, channel): distinct mentioning videos and the latest publication time, with channel details."""
    per_pair = matches.groupBy("brand_name", "channel_id").agg(
        F.count_distinct("video_id").alias("mention_count"), F.max("published_at").alias("latest_mention_date")
    )
    details = latest_channels.select(F.col("channel_id").alias("_ck"), "handle", "channel_title")
    return per_pair.join(details, F.col("channel_id") == F.col("_ck"), "left").select(
        "brand_name", "channel_id", "handle", "channel_title", "mention_count", "latest_mention_date"
    )


def brand_totals(mentions: DataFrame) -> DataFrame:
    """Per brand: total mentions and distinct creators, most mentioned first."""
    totals = mentions.groupBy("brand_name").agg(
        F.sum("mention_count").cast("long").alias("total_mentions"),
        F.count_distinct("channel_id").alias("creator_count"),
    )
    ranked = global_position(totals, [F.col("total_mentions").desc_nulls_last(), F.col("brand_name").asc_nulls_last()])
    return ranked.select("position", "brand_name", "total_mentions", "creator_count")


def brand_creator_shortlist(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per brand, its creators ranked by mentions, then fit score (NULL last), then channel id."""
    scored = mentions.where(F.col("channel_id").isNotNull()).join(
        profiles.select(F.col("channel_id").alias("_pk"), "commercial_fit_score"), F.col("channel_id") == F.col("_pk"), "left"
    )
    order = [
        F.col("mention_count").desc(),
        F.col("commercial_fit_score").desc_nulls_last(),
        F.col("channel_id").asc(),
    ]
    ranked = grouped_position(scored, ["brand_name"], order)
    return ranked.select(
        "brand_name", "position", "channel_id", "handle", "mention_count", "commercial_fit_score", "latest_mention_date"
    )


def topic_brand_visibility(search: DataFrame, matches: DataFrame) -> DataFrame:
    """Per (topic, brand): hit videos mentioning the brand, their channels, and the share of the topic's videos."""
    topic_videos = search.groupBy("topic").agg(F.count_distinct("video_id").alias("_topic_videos"))
    m = matches.select(F.col("video_id").alias("_mv"), "brand_name", F.col("channel_id").alias("_mc"))
    hits = search.select("topic", "video_id").join(m, F.col("video_id") == F.col("_mv"), "inner")
    per = hits.groupBy("topic", "brand_name").agg(
        F.count_distinct("video_id").alias("videos"), F.count_distinct("_mc").alias("channels")
    )
    return per.join(topic_videos, "topic", "inner").select(
        "topic", "brand_name", "videos", "channels", (F.col("videos") / F.col("_topic_videos")).alias("share")
    )


def brand_campaign_results(signals: DataFrame, matches: DataFrame) -> DataFrame:
    """Per brand and creator with sponsored videos that mention the brand: their results, and how the creator does without sponsors."""
    own = signals.where(F.col("channel_id").isNotNull() & F.col("has_sponsor_signal").isNotNull())
    sponsored = own.where("has_sponsor_signal").select(
        "video_id", "channel_id", "view_count", "engagement_rate", "relative_performance", "published_at"
    )
    campaigns = sponsored.join(matches.select("brand_name", "video_id"), "video_id").groupBy("brand_name", "channel_id").agg(
        F.count(F.lit(1)).alias("campaign_videos"),
        F.sum("view_count").cast("long").alias("total_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("relative_performance").alias("avg_relative_performance"),
        F.max("published_at").alias("latest_published_at"),
    )
    usual = own.where("not has_sponsor_signal").groupBy("channel_id").agg(F.avg("relative_performance").alias("unsponsored_relative_performance"))
    return campaigns.join(usual, "channel_id", "left").select(
        "brand_name",
        "channel_id",
        "campaign_videos",
        "total_views",
        "avg_engagement_rate",
        "avg_relative_performance",
        "unsponsored_relative_performance",
        "latest_published_at",
    )


def brand_share_of_voice(
    staged_videos: DataFrame, brands: DataFrame, sponsor_phrases: tuple[str, ...] = SPONSOR_PHRASES, max_broadcast: int = 5000
) -> DataFrame:
    """Per brand and week of publication: new videos that mention the brand, their reach, and the brand's share of all mentions.

    A video counts as its last snapshot shows it, also when it is gone from the latest one. Every brand has a row for
    every week in which any video was published.
    """
    last = snapshot_dedup(staged_videos, ["video_id"], [F.col("ingested_date").desc()])
    published = utc_date(F.col("published_at"))
    text = content_text(F.col("video_title"), F.col("description"))
    videos = last.where(F.col("video_title").isNotNull() & F.col("published_at").isNotNull()).select(
        F.date_sub(published, F.weekday(published)).alias("week"),
        "channel_id",
        "view_count",
        contains_any(text, sponsor_phrases).alias("_sponsored"),
        text.alias("text"),
    )
    videos = materialize(videos, "videos-by-week")
    mentions = match_terms(videos, brand_keys(brands), max_broadcast, "text", "brand_key").groupBy("brand_name", "week").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if("_sponsored").alias("sponsored_videos"),
        F.count_distinct("channel_id").alias("creators"),
        F.sum("view_count").alias("total_views"),
    )
    # The result has a row for each brand and week; weeks are as few as the calendar has.
    names = brands.where(F.col("brand_name").isNotNull()).select("brand_name").distinct()
    grid = names.crossJoin(F.broadcast(videos.select("week").distinct()))
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("videos", "sponsored_videos", "creators", "total_views")}
    whole = grid.join(mentions, ["brand_name", "week"], "left").withColumns(counts)
    sums = mentions.groupBy("week").agg(F.sum("videos").alias("_all"))
    return whole.join(sums, "week", "left").select("brand_name", "week", *counts, ratio(F.col("videos"), F.col("_all")).alias("share_of_voice"))
