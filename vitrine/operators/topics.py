"""Topic marts: daily demand per search topic, week-over-week trend, and topic coverage of creators.

Daily demand tags the hits of every date with today's signals (matched on video
id alone), so history is restated on every rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import rate, ratio, round_half_away
from vitrine.functions.ranking import global_position, grouped_position
from vitrine.functions.text import content_text, fold
from vitrine.operators.matching import match_terms
from vitrine.operators.staging import greatest_date
from vitrine.session import materialize

DAILY_COLUMNS = [
    "topic",
    "ingested_date",
    "video_count",
    "total_views",
    "avg_engagement_rate",
    "sponsor_density",
    "commerce_intent_density",
    "demand_score",
]


def tag_search_hits(search: DataFrame, signals: DataFrame) -> DataFrame:
    """Hits of every date left-joined to today's signals on video_id."""
    sig = signals.select(
        F.col("video_id").alias("_sv"), "view_count", "engagement_rate", "has_sponsor_signal", "has_commerce_intent"
    )
    return search.join(sig, F.col("video_id") == F.col("_sv"), "left").drop("_sv")


def category_demand_daily(search: DataFrame, signals: DataFrame) -> DataFrame:
    """Per (topic, date): videos, views, engagement, sponsor and commerce densities and the demand score.

    Staged hits are unique per (video, topic, date), so the distinct video count
    of a (topic, date) group is its row count.
    """
    tagged = tag_search_hits(search, signals)
    daily = tagged.groupBy("topic", "ingested_date").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        rate(F.col("has_sponsor_signal")).alias("sponsor_density"),
        rate(F.col("has_commerce_intent")).alias("commerce_intent_density"),
    )
    score = (
        F.log(F.lit(1.0) + F.col("video_count"))
        * (F.lit(1.0) + F.col("commerce_intent_density"))
        * (F.lit(1.0) + F.col("sponsor_density"))
    )
    return daily.withColumn("demand_score", round_half_away(score, 4)).select(*DAILY_COLUMNS)


def category_trending(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily demand of the latest ``days`` days against the ``days`` before, per topic.

    Both windows are anchored on the table's greatest date L: current is
    L-(days-1)..L and prior is L-(2*days-1)..L-days. One conditional aggregate
    replaces two aggregates and a join; topics with no current row are dropped.
    """
    last = greatest_date(daily)
    d = F.col("ingested_date")
    current = d.between(F.date_sub(last, days - 1), last)
    prior = d.between(F.date_sub(last, 2 * days - 1), F.date_sub(last, days))
    recent = daily.where(d >= F.date_sub(last, 2 * days - 1))
    agg = recent.groupBy("topic").agg(
        F.avg(F.when(current, F.col("demand_score"))).alias("current_7d_demand"),
        F.avg(F.when(prior, F.col("demand_score"))).alias("prior_7d_demand"),
        F.sum(F.when(current, F.col("video_count"))).alias("current_7d_video_count"),
        F.sum(F.when(current, F.col("total_views"))).alias("current_7d_total_views"),
        F.count(F.when(current, F.lit(1))).alias("_current_days"),
    )
    change = ratio(F.col("current_7d_demand") - F.col("prior_7d_demand"), F.col("prior_7d_demand")) * F.lit(100.0)
    return agg.where(F.col("_current_days") > 0).select(
        "topic",
        "current_7d_demand",
        "prior_7d_demand",
        F.col("current_7d_video_count").cast("long").alias("current_7d_video_count"),
        F.col("current_7d_total_views").cast("long").alias("current_7d_total_views"),
        round_half_away(change, 2).alias("demand_delta_pct"),
    )


def latest_category_demand(daily: DataFrame) -> DataFrame:
    """The latest day's topics by descending demand."""
    latest = daily.where(F.col("ingested_date") == greatest_date(daily))
    ranked = global_position(latest, [F.col("demand_score").desc_nulls_last(), F.col("topic").asc_nulls_last()])
    return ranked.select("position", *DAILY_COLUMNS)


def trending_ranking(trending: DataFrame) -> DataFrame:
    """Topics by descending change, topics without a change last."""
    ranked = global_position(trending, [F.col("demand_delta_pct").desc_nulls_last(), F.col("topic").asc_nulls_last()])
    return ranked.select(
        "position",
        "topic",
        "current_7d_demand",
        "prior_7d_demand",
        "current_7d_video_count",
        "current_7d_total_views",
        "demand_delta_pct",
    )


def creator_topic_hits(search: DataFrame) -> DataFrame:
    """Per (channel, topic): distinct hit videos and days, first and last day seen."""
    return (
        search.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id", "topic")
        .agg(
            F.count_distinct("video_id").alias("hit_videos"),
            F.count_distinct("ingested_date").alias("hit_days"),
            F.min("ingested_date").alias("first_seen"),
            F.max("ingested_date").alias("last_seen"),
        )
    )


def search_watchlist_overlap(search: DataFrame, staged_channels: DataFrame) -> DataFrame:
    """Per topic: distinct videos, those from watched channels, and the watched channels seen."""
    watched = staged_channels.select(F.col("channel_id").alias("_wk")).distinct().withColumn("_watched", F.lit(True))
    hits = search.select("topic", "video_id", "channel_id").join(watched, F.col("channel_id") == F.col("_wk"), "left")
    is_watched = F.col("_watched").isNotNull()
    return hits.groupBy("topic").agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.count_distinct(F.when(is_watched, F.col("video_id"))).alias("watched_videos"),
        F.count_distinct(F.when(is_watched, F.col("channel_id"))).alias("watched_channels"),
    ).withColumn("overlap", F.col("watched_videos") > 0)



def topic_creators_by_text(latest_videos: DataFrame, profiles: DataFrame, tracked_topics: DataFrame, max_broadcast: int = 5000) -> DataFrame:
    """Per active topic, the creators whose own videos contain all of its words, best fit score first.

    Each distinct word is looked for once in a text, whatever the number of topics that use it; a
    topic is met when all its words are. Words may stand in any order and inside longer words.
    """
    split = F.split(fold(F.col("topic")), r"[\s\p{Z}]+")
    words = (
        tracked_topics.where(F.col("active") & F.col("topic").isNotNull())
        .select("topic", F.array_distinct(F.filter(split, lambda w: F.length(w) > 0)).alias("_words"))
        .distinct()
        .select("topic", F.size("_words").alias("_needed"), F.explode("_words").alias("word"))
    )
    texts = latest_videos.where(F.col("video_title").isNotNull() & F.col("channel_id").isNotNull()).select(
        "video_id", "channel_id", content_text(F.col("video_title"), F.col("description")).alias("text")
    )
    found = match_terms(texts, words.select("word").distinct(), max_broadcast, "text", "word").select("video_id", "channel_id", "word")
    met = found.join(words, "word").groupBy("topic", "video_id", "channel_id", "_needed").agg(F.count(F.lit(1)).alias("_met"))
    videos = met.where(F.col("_met") == F.col("_needed")).groupBy("topic", "channel_id").agg(F.count(F.lit(1)).alias("matching_videos"))
    scored = videos.join(profiles.select("channel_id", "video_count", "commercial_fit_score"), "channel_id")
    ranked = grouped_position(scored, ["topic"], [F.col("commercial_fit_score").desc_nulls_last(), F.col("channel_id").asc()])
    share = F.col("matching_videos") / F.col("video_count")
    return ranked.select("topic", "position", "channel_id", "matching_videos", share.alias("share"), "commercial_fit_score")


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words in a text, folded and joined by a space; punctuation between them is ignored."""
    words = F.regexp_extract_all(fold(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def emerging_topics(search: DataFrame, staged_videos: DataFrame, tracked_topics: DataFrame, days: int = 7) -> DataFrame:
    """Two-word phrases that a larger share of videos uses in their titles than in the ``days`` before, and that no active topic has.

    The latest period ends at the last date with a title. A video counts once per phrase and period, however many of
    its titles have it.
    """
    columns = ["video_id", "ingested_date", "video_title"]
    titles = search.select(columns).unionByName(staged_videos.select(columns)).where(F.col("video_title").isNotNull())
    age = F.datediff(greatest_date(titles), F.col("ingested_date"))
    recent = titles.where(age < 2 * days).select("video_id", (age < days).alias("_current"), "video_title")
    # Most titles repeat from day to day; each is cut into phrases once.
    recent = materialize(recent.distinct(), "recent-titles")
    periods = {"current": F.col("_current"), "prior": ~F.col("_current")}

    def used(name: str) -> Column:
        return F.max(periods[name].cast("long")).alias(name)

    videos = recent.groupBy("video_id").agg(*map(used, periods)).agg(*[F.sum(p).alias(f"all_{p}") for p in periods])
    uses = recent.select("video_id", "_current", F.explode(word_pairs(F.col("video_title"))).alias("phrase"))
    counts = uses.groupBy("phrase", "video_id").agg(*map(used, periods)).groupBy("phrase").agg(
        *[F.sum(p).alias(f"{p}_videos") for p in periods]
    )
    known = tracked_topics.where("active").select(F.explode(word_pairs(F.col("topic"))).alias("phrase"))
    shares = {f"{p}_share": F.coalesce(ratio(F.col(f"{p}_videos"), F.col(f"all_{p}")), F.lit(0.0)) for p in periods}
    # One row of totals.
    shared = counts.join(known, "phrase", "left_anti").crossJoin(F.broadcast(videos)).withColumns(shares)
    return shared.where("current_share > prior_share").select("phrase", "current_videos", "prior_videos", *shares)
