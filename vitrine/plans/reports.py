"""Runnable reports: each takes a session and the folder of input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Optional parameters
default to values derived from the data itself: the run time is the scheduled
rebuild after the latest snapshot, a creator defaults to the top of the
leaderboard and a topic to the one with the most hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timeutil import Instant
from vitrine.operators import brands, collection, creators, growth, history, quality, signals, staging, topics
from vitrine.plans import publish, transform
from vitrine.plans.layers import Layers
from vitrine.session import scratch_path
from vitrine.sources import batches, pages
from vitrine.sources.tables import Tables


def layers(spark: SparkSession, folder: str, as_of: Instant | None = None) -> Layers:
    return Layers(Tables(spark, folder), as_of)


def top_creator(profiles: DataFrame) -> Column:
    """Channel id at the top of the leaderboard, as a scalar subquery."""
    return profiles.orderBy(*creators.score_order()).limit(1).select("channel_id").scalar()


def busiest_topic(search: DataFrame) -> Column:
    """The topic with the most staged hits (ties by name), as a scalar subquery."""
    counts = search.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("topic").asc()).limit(1).select("topic").scalar()


# staging


def stg_videos(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).stg_videos


def stg_channels(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).stg_channels


def stg_search(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).stg_search


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).latest_videos


# intermediate


def channel_baseline(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).channel_baseline


def channel_baseline_approx(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).channel_baseline_approx


def content_signals(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).content_signals


# creators


def creator_aggregates(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).creator_aggregates


def creator_profiles(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).creator_profiles


def creator_leaderboard(spark: SparkSession, folder: str, topic: str | None = None, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return creators.creator_leaderboard(ly.creator_profiles, ly.stg_search, topic)


def leaderboard_positions(spark: SparkSession, folder: str, n: int = 50, as_of: Instant | None = None) -> DataFrame:
    return creators.leaderboard_positions(layers(spark, folder, as_of).creator_profiles, n)


# Stands for the creator at the top of the leaderboard; a NULL id matches no creator.
TOP_CREATOR = "(top)"


def creator_lookup(spark: SparkSession, folder: str, channel_id: str | None = TOP_CREATOR, as_of: Instant | None = None) -> DataFrame:
    profiles = layers(spark, folder, as_of).shared("creator_profiles")
    key = top_creator(profiles) if channel_id == TOP_CREATOR else channel_id
    return creators.creator_lookup(profiles, key)


def creator_recent_videos(
    spark: SparkSession, folder: str, channel_id: str | None = None, n: int = 30, as_of: Instant | None = None
) -> DataFrame:
    ly = layers(spark, folder, as_of)
    key = top_creator(ly.creator_profiles) if channel_id is None else channel_id
    return creators.creator_recent_videos(ly.shared("content_signals"), key, n)


def creator_detail(spark: SparkSession, folder: str, top: int = 10, n: int = 30, as_of: Instant | None = None) -> DataFrame:
    """Detail documents (profile plus newest videos) of the ``top`` leaderboard creators."""
    ly = layers(spark, folder, as_of)
    ids = ly.shared("creator_profiles").orderBy(*creators.score_order()).limit(top).select("channel_id")
    return creators.creator_detail(ly.shared("creator_profiles"), ly.shared("content_signals"), ids, n)


def sponsored_video_feed(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return creators.sponsored_video_feed(ly.content_signals, ly.latest_channels)


def category_fit_scores(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return creators.category_fit_scores(ly.creator_profiles, ly.stg_search)


# topics


def category_demand_daily(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).category_demand_daily


def category_trending(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).category_trending


def latest_category_demand(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return topics.latest_category_demand(layers(spark, folder, as_of).category_demand_daily)


def trending_ranking(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return topics.trending_ranking(layers(spark, folder, as_of).category_trending)


def topic_creators(spark: SparkSession, folder: str, topic: str | None = None, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    chosen = busiest_topic(ly.stg_search) if topic is None else topic
    return creators.topic_creators(ly.creator_profiles, ly.stg_search, chosen)


def topic_creator_leaderboards(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return creators.topic_creator_leaderboards(ly.creator_profiles, ly.stg_search)


def creator_topic_hits(spark: SparkSession, folder: str) -> DataFrame:
    return topics.creator_topic_hits(layers(spark, folder).stg_search)


def search_watchlist_overlap(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return topics.search_watchlist_overlap(ly.stg_search, ly.stg_channels)


# brands


def brand_video_matches(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).brand_video_matches


def brand_mentions(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return layers(spark, folder, as_of).brand_mentions


def brand_totals(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return brands.brand_totals(layers(spark, folder, as_of).brand_mentions)


def brand_creator_shortlist(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return brands.brand_creator_shortlist(ly.brand_mentions, ly.creator_profiles)


def topic_brand_visibility(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return brands.topic_brand_visibility(ly.stg_search, ly.brand_video_matches)


# data quality


def _built_tables(ly: Layers) -> dict[str, DataFrame]:
    names = (
        "stg_channels",
        "stg_videos",
        "stg_search",
        "channel_baseline",
        "content_signals",
        "creator_profiles",
        "category_demand_daily",
        "category_trending",
        "brand_mentions",
    )
    return {n: ly.shared(n) for n in names}


def check_not_null(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return quality.not_null_report(_built_tables(layers(spark, folder, as_of)))


def check_unique(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    tables = {n: ly.shared(n) for n in quality.UNIQUE_COLUMNS}
    return quality.unique_report(tables)


def check_score_range(
    spark: SparkSession, folder: str, lo: float = 0.0, hi: float = 1.0, as_of: Instant | None = None
) -> DataFrame:
    return quality.check_score_range(layers(spark, folder, as_of).creator_profiles, lo, hi)


def check_composite_key(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    daily = layers(spark, folder, as_of).category_demand_daily
    return quality.check_composite_key(daily, ["topic", "ingested_date"])


def daily_transform(spark: SparkSession, folder: str, root: str | None = None, as_of: Instant | None = None) -> DataFrame:
    """Rebuild every derived table under ``root`` (a fresh scratch folder by default), from all raw rows and from complete ones.

    One status row per run and table.
    """
    target = root or scratch_path(spark, "daily-transform")
    return transform.rebuild_landed_and_complete(Tables(spark, folder), target, as_of).status


def quality_gate(spark: SparkSession, folder: str, root: str | None = None, as_of: Instant | None = None) -> DataFrame:
    """The declared checks of both rebuilds, layer by layer, as the rebuilds ran them."""
    target = root or scratch_path(spark, "daily-transform")
    return transform.rebuild_landed_and_complete(Tables(spark, folder), target, as_of).checks


def signal_health(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return quality.signal_health(layers(spark, folder, as_of).content_signals)


def signal_rate_alerts(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return quality.signal_rate_alerts(ly.shared("content_signals"), ly.creator_aggregates)


def metric_anomalies(
    spark: SparkSession, folder: str, high_mentions: int | None = None, as_of: Instant | None = None
) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return quality.metric_anomalies(
        ly.shared("content_signals"),
        ly.shared("category_demand_daily"),
        ly.category_trending,
        ly.brand_mentions,
        high_mentions,
    )


def topic_coverage(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return quality.topic_coverage(ly.shared("category_demand_daily"), ly.tables.tracked_topics)


def baseline_coverage(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return quality.baseline_coverage(ly.latest_channels, ly.channel_baseline, ly.shared("latest_videos"))


def row_count_reconciliation(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return quality.row_count_reconciliation(
        ly.tables.raw_search,
        ly.stg_search,
        ly.shared("latest_videos"),
        ly.shared("content_signals"),
        ly.brand_mentions,
        ly.tables.brand_catalog,
    )


def score_distribution(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    return quality.score_distribution(layers(spark, folder, as_of).creator_profiles)


def daily_volume_gaps(spark: SparkSession, folder: str, start=None, end=None, ratio: float = 0.5) -> DataFrame:
    t = Tables(spark, folder)
    return quality.daily_volume_gaps(t.raw_videos, t.raw_channels, t.raw_search, start, end, ratio)


def backfill_detection(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.backfill_detection(t.raw_videos, t.raw_channels, t.raw_search)


def raw_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.raw_duplicate_report(t.raw_videos, t.raw_channels, t.raw_search)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.ingest_summary(t.raw_videos, t.raw_channels, t.raw_search)


# collection


def latest_video_date(tables: Tables) -> Column:
    """The latest video snapshot date, as a scalar subquery."""
    return staging.greatest_date(staging.keyed_dates(tables.raw_videos, F.col("id")))


def first_video_date(tables: Tables) -> Column:
    """The first video snapshot date, as a scalar subquery."""
    return staging.keyed_dates(tables.raw_videos, F.col("id")).agg(F.min("ingested_date")).scalar()


def watchlist_resolve(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return collection.watchlist_resolve(t.watchlist, t.raw_channels)


def recent_uploads(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    t = Tables(spark, folder)
    return collection.recent_uploads(t.raw_channels, t.playlist_items, n)


def hydrate_videos(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    ly = layers(spark, folder)
    uploads = collection.recent_uploads(ly.tables.raw_channels, ly.tables.playlist_items, n)
    return collection.hydrate_videos(uploads, ly.latest_videos)


def keyword_discovery(spark: SparkSession, folder: str, run_date=None, k: int = 10, language: str | None = None) -> DataFrame:
    """Topic search over the latest snapshot; by default over the whole collection window (first snapshot date)."""
    ly = layers(spark, folder)
    rd = first_video_date(ly.tables) if run_date is None else run_date
    return collection.keyword_discovery(ly.latest_videos, ly.tables.tracked_topics, rd, k, language=language)


def daily_collect(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    ly = layers(spark, folder)
    t = ly.tables
    rd = latest_video_date(t) if run_date is None else run_date
    latest = ly.shared("latest_videos")
    return collection.stamp_and_union(
        collection.run_batches(t.watchlist, t.tracked_topics, t.raw_channels, t.playlist_items, latest, rd, F.current_timestamp())
    )


# sources


def flatten_response_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.flatten_response_pages(Tables(spark, folder).api_pages)[0]


def flatten_response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Page ids whose body is not valid JSON, set aside by the flattening."""
    return pages.flatten_response_pages(Tables(spark, folder).api_pages)[1]


def raw_batch_sink(spark: SparkSession, folder: str, root: str | None = None, category: str = "beauty") -> DataFrame:
    """Land every (entity, snapshot date) batch of the raw tables under ``root`` (a fresh scratch folder by default)."""
    target = root or scratch_path(spark, "landing")
    t = Tables(spark, folder)
    manifests = [batches.raw_batch_sink(t.raw(e), target, e, category) for e in ("videos", "channels", "search")]
    return quality.union_all(manifests)


# growth


def video_view_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return growth.video_view_velocity(Tables(spark, folder).raw_videos)


def channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    return growth.channel_growth(staging.stg_channels(Tables(spark, folder).raw_channels, with_load_time=True))


# history


def creator_score_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.creator_score_history(layers(spark, folder).stg_videos)


def video_text_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.video_text_history(layers(spark, folder).stg_videos)


def creator_reach_curve(spark: SparkSession, folder: str) -> DataFrame:
    return history.creator_reach_curve(Tables(spark, folder).raw_videos)


# publishing


def publish_api_results(spark: SparkSession, folder: str, root: str | None = None, as_of: Instant | None = None) -> DataFrame:
    """Write every response of the read API under ``root`` (a fresh scratch folder by default); one row per listed item."""
    return publish.publish_api_results(layers(spark, folder, as_of), root or scratch_path(spark, "responses"))


# planning


def topic_creators_by_text(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return topics.topic_creators_by_text(ly.shared("latest_videos"), ly.creator_profiles, ly.tables.tracked_topics)


def emerging_topics(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return topics.emerging_topics(ly.stg_search, ly.stg_videos, ly.tables.tracked_topics)


def watchlist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return creators.watchlist_candidates(ly.stg_search, ly.stg_channels, ly.tables.raw_search)


def brand_campaign_results(spark: SparkSession, folder: str, as_of: Instant | None = None) -> DataFrame:
    ly = layers(spark, folder, as_of)
    return brands.brand_campaign_results(ly.shared("content_signals"), ly.brand_video_matches)


def brand_share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return brands.brand_share_of_voice(ly.stg_videos, ly.tables.brand_catalog, ly.settings.sponsor_phrases, ly.settings.max_broadcast_terms)


def signal_phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    return signals.signal_phrase_report(layers(spark, folder).latest_videos)
