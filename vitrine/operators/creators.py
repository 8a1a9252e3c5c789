"""Creator marts: aggregates, profiles with the commercial fit score, leaderboards and lookups.

Averages are means of per-video ratios. Features are min-max normalised over
all profiles (or within one topic for topic scores), NULL features count as 0
in the weighted sum, and weights are never rescaled, so a lone creator scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.config import FitWeights
from vitrine.functions.normalize import minmax_normalize_by_group, minmax_normalize_global
from vitrine.functions.numeric import rate, round_half_away
from vitrine.functions.ranking import global_position, group_position, grouped_position

FEATURES = ("avg_relative_performance", "avg_engagement_rate", "commerce_intent_rate", "sponsor_signal_rate")

NORMALISED = {
    "avg_relative_performance": "normalized_relative_performance",
    "avg_engagement_rate": "normalized_engagement_rate",
    "commerce_intent_rate": "normalized_commerce_intent",
    "sponsor_signal_rate": "normalized_sponsor_signal",
}

PROFILE_COLUMNS = [
    "channel_id",
    "handle",
    "channel_title",
    "subscriber_count",
    "video_count",
    "avg_engagement_rate",
    "avg_relative_performance",
    "sponsor_signal_rate",
    "commerce_intent_rate",
    "normalized_relative_performance",
    "normalized_engagement_rate",
    "normalized_commerce_intent",
    "normalized_sponsor_signal",
    "commercial_fit_score",
]


def creator_aggregates(signals: DataFrame, by: tuple[str, ...] = ("channel_id",)) -> DataFrame:
    """Per channel: video count, mean engagement and relative performance, sponsor and commerce rates."""
    return signals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("video_count"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("relative_performance").alias("avg_relative_performance"),
        rate(F.col("has_sponsor_signal")).alias("sponsor_signal_rate"),
        rate(F.col("has_commerce_intent")).alias("commerce_intent_rate"),
    )


def weighted_fit_score(cols: list[Column], weights: FitWeights) -> Column:
    """Weighted sum of four normalised features (NULL as 0), rounded to 4 places."""
    w = [weights.relative_performance, weights.engagement_rate, weights.commerce_intent, weights.sponsor_signal]
    total = sum((F.lit(wi) * F.coalesce(c, F.lit(0.0)) for wi, c in zip(w, cols)), F.lit(0.0))
    return round_half_away(total, 4)


def channel_details(latest_channels: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Handle and title (plus ``extra`` columns) of the latest channel snapshot, keyed as ``_ck``."""
    return latest_channels.select(F.col("channel_id").alias("_ck"), "handle", "channel_title", *extra)


def with_channel_details(df: DataFrame, latest_channels: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Left-join channel details on channel_id; unmatched rows keep NULL details."""
    details = channel_details(latest_channels, extra)
    return df.join(details, F.col("channel_id") == F.col("_ck"), "left").drop("_ck")


def creator_profiles(signals: DataFrame, latest_channels: DataFrame, weights: FitWeights = FitWeights()) -> DataFrame:
    """Per creator: channel details, aggregates, globally normalised features and the fit score."""
    aggs = with_channel_details(creator_aggregates(signals), latest_channels, ("subscriber_count",))
    normed = minmax_normalize_global(aggs, NORMALISED)
    score = weighted_fit_score([F.col(NORMALISED[f]) for f in FEATURES], weights)
    return normed.withColumn("commercial_fit_score", score).select(*PROFILE_COLUMNS)


LEADERBOARD_COLUMNS = [
    "position",
    "channel_id",
    "handle",
    "channel_title",
    "subscriber_count",
    "video_count",
    "avg_engagement_rate",
    "avg_relative_performance",
    "sponsor_signal_rate",
    "commerce_intent_rate",
    "commercial_fit_score",
]

def score_order() -> list[Column]:
    """Leaderboard order: best score first, then channel id, NULL id last."""
    return [F.col("commercial_fit_score").desc_nulls_last(), F.col("channel_id").asc_nulls_last()]


def topic_channels(search: DataFrame, topic: Column | str) -> DataFrame:
    """Channels seen in the hits of one topic (exact text) on any date."""
    t = topic if isinstance(topic, Column) else F.lit(topic)
    return search.where((F.col("topic") == t) & F.col("channel_id").isNotNull()).select("channel_id")


def creator_leaderboard(profiles: DataFrame, search: DataFrame | None = None, topic: Column | str | None = None) -> DataFrame:
    """All profiles by descending score; with a topic, only creators seen for it (scores unchanged)."""
    rows = profiles
    if topic is not None and not (isinstance(topic, str) and topic == ""):
        rows = profiles.join(topic_channels(search, topic), "channel_id", "left_semi")
    return global_position(rows, score_order()).select(*LEADERBOARD_COLUMNS)


def topic_creators(profiles: DataFrame, search: DataFrame, topic: Column | str) -> DataFrame:
    """Creators seen in a topic's hits on any date, best score first; an unknown topic gives no rows."""
    rows = profiles.join(topic_channels(search, topic), "channel_id", "left_semi")
    ranked = global_position(rows, score_order())
    return ranked.select(
        "position", "channel_id", "handle", "channel_title", "subscriber_count", "video_count", "commercial_fit_score"
    )


def topic_creator_leaderboards(profiles: DataFrame, search: DataFrame) -> DataFrame:
    """The topic ranking of every topic at once; position restarts per topic."""
    pairs = search.where(F.col("channel_id").isNotNull()).select("topic", "channel_id").distinct()
    scored = pairs.join(profiles.select("channel_id", "commercial_fit_score"), "channel_id", "inner")
    ranked = grouped_position(scored, ["topic"], score_order())
    return ranked.select("topic", "position", "channel_id", "commercial_fit_score")


def leaderboard_positions(profiles: DataFrame, n: int = 50) -> DataFrame:
    """The top ``n`` creators as displayed: position, whole-percent score and signal flags."""
    top = profiles.orderBy(*score_order()).limit(n)
    return top.select(
        group_position(score_order(), [F.lit(0)]),
        "channel_id",
        "handle",
        "channel_title",
        F.round(F.col("commercial_fit_score") * F.lit(100.0)).cast("int").alias("score_pct"),
        (F.col("sponsor_signal_rate") > 0).alias("has_sponsor"),
        (F.col("commerce_intent_rate") > 0).alias("has_commerce"),
    )


def creator_lookup(profiles: DataFrame, channel_id: Column | str | None) -> DataFrame:
    """One profile by exact channel id, or no row."""
    key = channel_id if isinstance(channel_id, Column) else F.lit(channel_id).cast("string")
    return profiles.where(F.col("channel_id") == key)


def recent_order() -> list[Column]:
    """Newest first (unknown publication last), then video id."""
    return [F.col("published_at").desc_nulls_last(), F.col("video_id").asc_nulls_last()]


def creator_recent_videos(signals: DataFrame, channel_id: Column | str, n: int = 30) -> DataFrame:
    """A channel's ``n`` newest latest-snapshot videos with their signals."""
    key = channel_id if isinstance(channel_id, Column) else F.lit(channel_id)
    ranked = signals.where(F.col("channel_id") == key).select("*", group_position(recent_order(), ["channel_id"], "rank"))
    return ranked.where(F.col("rank") <= n).select(
        F.col("rank").cast("int").alias("rank"),
        "video_id",
        "video_title",
        "published_at",
        "view_count",
        "engagement_rate",
        "has_sponsor_signal",
        "has_commerce_intent",
        "relative_performance",
    )


def creator_detail(profiles: DataFrame, signals: DataFrame, channel_ids: DataFrame, n: int = 30) -> DataFrame:
    """Profiles of the given channels with their ``n`` newest videos nested in order.

    ``channel_ids`` is a frame with a ``channel_id`` column; unknown ids give no row.
    """
    wanted = signals.join(channel_ids.select("channel_id").distinct(), "channel_id", "left_semi")
    ranked = wanted.select("*", group_position(recent_order(), ["channel_id"], "rank")).where(F.col("rank") <= n)
    nested = ranked.groupBy("channel_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "rank",
                    "video_id",
                    "video_title",
                    "published_at",
                    "view_count",
                    "engagement_rate",
                    "has_sponsor_signal",
                    "has_commerce_intent",
                    "relative_performance",
                )
            )
        ).alias("videos")
    )
    chosen = profiles.join(channel_ids.select("channel_id").distinct(), "channel_id", "left_semi")
    return chosen.join(nested, "channel_id", "left").withColumn(
        "videos", F.coalesce(F.col("videos"), F.array().cast(nested.schema["videos"].dataType))
    )


def category_fit_scores(profiles: DataFrame, search: DataFrame, weights: FitWeights = FitWeights()) -> DataFrame:
    """Per (topic, creator seen in its hits): the fit score with features normalised within the topic."""
    pairs = search.where(F.col("channel_id").isNotNull()).select("topic", "channel_id").distinct()
    rows = pairs.join(profiles.select("channel_id", *FEATURES), "channel_id", "inner")
    normed = minmax_normalize_by_group(rows, {f: f"_n_{f}" for f in FEATURES}, ["topic"])
    return normed.select(
        "topic",
        "channel_id",
        F.col("_group_rows").alias("creators_in_topic"),
        weighted_fit_score([F.col(f"_n_{f}") for f in FEATURES], weights).alias("topic_fit_score"),
    )


def sponsored_video_feed(signals: DataFrame, latest_channels: DataFrame) -> DataFrame:
    """Latest-snapshot videos with a sponsorship or purchase-intent signal, with the creator's handle."""
    flagged = signals.where(F.col("has_sponsor_signal") | F.col("has_commerce_intent")).select(
        "video_id", "channel_id", "video_title", "published_at", "view_count", "has_sponsor_signal", "has_commerce_intent"
    )
    handles = latest_channels.select(F.col("channel_id").alias("_ck"), "handle")
    return flagged.join(handles, F.col("channel_id") == F.col("_ck"), "left").select(
        "video_id", "channel_id", "handle", "video_title", "published_at", "view_count", "has_sponsor_signal", "has_commerce_intent"
    )


def watchlist_candidates(search: DataFrame, staged_channels: DataFrame, raw_search: DataFrame) -> DataFrame:
    """Channels that topic searches find but nobody watches, best additions to the watchlist first.

    First come those found for the most topics that no watched channel covers.
    """
    watched = staged_channels.select("channel_id").distinct()
    covered = search.join(watched, "channel_id", "left_semi").select("topic").distinct().withColumn("_covered", F.lit(True))
    unwatched = search.where(F.col("channel_id").isNotNull()).join(watched, "channel_id", "left_anti").join(covered, "topic", "left")
    found = unwatched.groupBy("channel_id").agg(
        F.count_distinct("topic").alias("topics"),
        F.count_distinct(F.when(F.col("_covered").isNull(), F.col("topic"))).alias("uncovered_topics"),
        F.count_distinct("video_id").alias("hit_videos"),
        F.max("ingested_date").alias("last_seen"),
    )
    titles = raw_search.groupBy(F.col("snippet.channelId").alias("channel_id")).agg(F.max("snippet.channelTitle").alias("channel_title"))
    order = [F.col(c).desc() for c in ("uncovered_topics", "topics", "hit_videos")] + [F.col("channel_id").asc()]
    ranked = global_position(found.join(titles, "channel_id", "left"), order)
    return ranked.select("position", "channel_id", "channel_title", "topics", "uncovered_topics", "hit_videos", "last_seen")
