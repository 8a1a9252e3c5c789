"""Reports over all snapshots: scores day by day, versions of texts, and how views grow after publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_SETTINGS, Settings
from vitrine.functions.normalize import minmax_normalize_by_group
from vitrine.functions.numeric import ratio, round_half_away, utc_time_on
from vitrine.functions.ranking import grouped_position
from vitrine.functions.text import contains_any, content_text
from vitrine.operators.creators import FEATURES, NORMALISED, creator_aggregates, score_order, weighted_fit_score
from vitrine.operators.signals import engagement_rate, lower_median
from vitrine.session import materialize


def creator_score_history(staged_videos: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per snapshot date and creator: the fit score that the rebuild after that snapshot gave, its rank and its change.

    Medians, rates and feature ranges are all keyed by the date, so one plan covers the whole history. The change
    is against the creator's previous date with a row.
    """
    run_time = utc_time_on(F.date_add("ingested_date", 1), settings.rebuild_hour_utc)
    text = content_text(F.col("video_title"), F.col("description"))
    videos = staged_videos.select(
        "ingested_date",
        "channel_id",
        "view_count",
        (F.col("published_at") >= run_time - F.make_dt_interval(F.lit(settings.baseline_days))).alias("_recent"),
        engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count")).alias("engagement_rate"),
        contains_any(text, settings.sponsor_phrases).alias("has_sponsor_signal"),
        contains_any(text, settings.commerce_phrases).alias("has_commerce_intent"),
    )
    videos = materialize(videos, "signals-by-day")  # the texts are read once
    recent = videos.where(F.col("_recent") & F.col("view_count").isNotNull() & F.col("channel_id").isNotNull())
    day = F.struct("ingested_date", "channel_id").alias("_day")
    medians = lower_median(recent.select(day, "view_count"), "_day", "view_count").select("_day.*", "median")
    signals = videos.join(medians, ["ingested_date", "channel_id"], "left").withColumn(
        "relative_performance", ratio(F.col("view_count"), F.col("median"))
    )
    per_day = materialize(creator_aggregates(signals, by=("ingested_date", "channel_id")), "creators-by-day")
    normed = minmax_normalize_by_group(per_day, NORMALISED, ["ingested_date"])
    score = weighted_fit_score([F.col(NORMALISED[f]) for f in FEATURES], settings.weights)
    scored = normed.select(F.col("ingested_date").alias("snapshot_date"), "channel_id", "video_count", score.alias("commercial_fit_score"))
    before = F.lag("commercial_fit_score").over(Window.partitionBy("channel_id").orderBy("snapshot_date"))
    changed = scored.withColumn("score_change", round_half_away(F.col("commercial_fit_score") - before, 4))
    ranked = grouped_position(changed, ["snapshot_date"], score_order())
    return ranked.select("snapshot_date", "channel_id", "video_count", "commercial_fit_score", "position", "score_change")


def video_text_history(staged_videos: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each version of a video's title and description: how long it stood, its signals, and whether it added or removed a disclosure.

    A missing description equals an empty one. Days without a snapshot don't end a version, a return to an earlier text does.
    """
    text = content_text(F.col("video_title"), F.col("description"))
    # A digest stands for the text, which is then not moved again.
    digest = F.sha2(F.to_json(F.struct("video_title", F.coalesce("description", F.lit("")).alias("d"))), 256)
    days = staged_videos.select(
        "video_id",
        "ingested_date",
        "video_title",
        contains_any(text, settings.sponsor_phrases).alias("has_sponsor_signal"),
        contains_any(text, settings.commerce_phrases).alias("has_commerce_intent"),
        digest.alias("_text"),
    )
    in_order = Window.partitionBy("video_id").orderBy("ingested_date")
    starts = days.withColumn("_before", F.lag("_text").over(in_order)).where(F.col("_before").isNull() | (F.col("_before") != F.col("_text")))
    was = F.coalesce(F.lag("has_sponsor_signal").over(in_order), F.lit(False))
    now = F.coalesce("has_sponsor_signal", F.lit(False))
    return starts.select(
        "video_id",
        F.row_number().over(in_order).alias("version"),
        "video_title",
        F.col("ingested_date").alias("valid_from"),
        F.date_sub(F.lead("ingested_date").over(in_order), 1).alias("valid_to"),
        "has_sponsor_signal",
        "has_commerce_intent",
        F.when(F.col("_before").isNotNull(), F.when(now & ~was, "added").when(was & ~now, "removed")).alias("sponsor_change"),
    )


def creator_reach_curve(raw_videos: DataFrame) -> DataFrame:
    """Per creator and age in days: how many videos were seen at that age, and the quartiles of their views.

    The age is taken when the counters were read, so late backfills count at their true age. Of several readings at one age
    the least counts.
    """
    age = F.floor((F.unix_micros("_loaded_at") - F.unix_micros("snippet.publishedAt")) / F.lit(86_400_000_000)).cast("int")
    rows = raw_videos.select(
        F.col("snippet.channelId").alias("channel_id"), "id", age.alias("age_days"), F.col("statistics.viewCount").cast("long").alias("views")
    )
    known = rows.where("id is not null and channel_id is not null and views is not null and age_days >= 0")
    per_video = known.groupBy("channel_id", "age_days", "id").agg(F.min("views").alias("views"))
    quartile = "percentile_disc({}) within group (order by views)".format
    names = {"low_views": 0.25, "median_views": 0.5, "high_views": 0.75}
    return per_video.groupBy("channel_id", "age_days").agg(
        F.count(F.lit(1)).alias("videos"), *[F.expr(quartile(q)).cast("long").alias(name) for name, q in names.items()]
    )
