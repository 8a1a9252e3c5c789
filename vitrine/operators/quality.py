"""Data-quality checks and monitoring reports.

Declared checks (not-null, unique, score range, composite key) return one row
per assertion with a failure count, so a gate can block later layers. The
monitoring reports look for faults the declared checks cannot see: signal
rates out of band, implausible metric values, topic coverage holes, channels
without a baseline, row-count drift between layers, clustered scores, missing
or thin snapshot days, late (backfilled) batches and replayed raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numeric import ratio, round_half_away, utc_date

# Columns declared not-null, per derived table.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_channels": ("channel_id", "handle", "channel_title", "ingested_date"),
    "stg_videos": ("video_id", "channel_id", "video_title", "ingested_date"),
    "stg_search": ("video_id", "topic", "channel_id", "ingested_date"),
    "channel_baseline": ("channel_id", "median_view_count"),
    "content_signals": ("video_id", "channel_id", "has_sponsor_signal", "has_commerce_intent"),
    "creator_profiles": ("channel_id", "commercial_fit_score"),
    "category_demand_daily": ("topic", "ingested_date", "demand_score"),
    "category_trending": ("topic",),
    "brand_mentions": ("brand_name", "channel_id", "mention_count"),
}

# Columns declared unique, per derived table.
UNIQUE_COLUMNS: dict[str, str] = {
    "channel_baseline": "channel_id",
    "content_signals": "video_id",
    "creator_profiles": "channel_id",
    "category_trending": "topic",
}

STAGING_TABLES = ("stg_channels", "stg_videos", "stg_search")
INTERMEDIATE_TABLES = ("channel_baseline", "content_signals")
MART_TABLES = ("creator_profiles", "category_demand_daily", "category_trending", "brand_mentions")


def layer_of(table: str) -> str:
    if table.startswith("stg_"):
        return "staging"
    if table in INTERMEDIATE_TABLES:
        return "intermediate"
    return "marts"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Declared checks


def check_not_null(table: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per column: rows where it is NULL (one aggregate over the table)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures").select(
        F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("long").alias("failures")
    )


def check_unique(table: str, df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-NULL values of ``column`` seen more than once, and the rows carrying them."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.agg(
        F.count(F.lit(1)).alias("duplicated_values"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("duplicate_rows")
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "duplicated_values", "duplicate_rows")


def check_score_range(profiles: DataFrame, lo: float = 0.0, hi: float = 1.0, column: str = "commercial_fit_score") -> DataFrame:
    """Rows whose score lies outside [lo, hi]; NULL and both endpoints pass."""
    s = F.col(column)
    return profiles.where((s < F.lit(lo)) | (s > F.lit(hi))).select("channel_id", column)


def check_composite_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations (NULL equal to NULL) that occur more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_not_null(t, tables[t], cols) for t, cols in NOT_NULL_COLUMNS.items() if t in tables])


def unique_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_unique(t, tables[t], c) for t, c in UNIQUE_COLUMNS.items() if t in tables])


def gate_rows(tables: dict[str, DataFrame], layers: tuple[str, ...]) -> DataFrame:
    """All declared checks of the tables of ``layers`` as (layer, table, check, column, failures)."""
    frames = []
    for t in (t for t in NOT_NULL_COLUMNS if layer_of(t) in layers):
        frames.append(check_not_null(t, tables[t], NOT_NULL_COLUMNS[t]).withColumn("check_name", F.lit("not_null")))
    for t in (t for t in UNIQUE_COLUMNS if layer_of(t) in layers):
        frames.append(
            check_unique(t, tables[t], UNIQUE_COLUMNS[t]).select(
                "table_name", "column_name", F.col("duplicated_values").alias("failures"), F.lit("unique").alias("check_name")
            )
        )
    if "marts" in layers:
        out_of_range = check_score_range(tables["creator_profiles"]).agg(F.count(F.lit(1)).alias("failures"))
        frames.append(
            out_of_range.select(
                F.lit("creator_profiles").alias("table_name"),
                F.lit("commercial_fit_score").alias("column_name"),
                "failures",
                F.lit("range").alias("check_name"),
            )
        )
    rows = union_all(frames)
    layer = F.when(F.col("table_name").startswith("stg_"), "staging").when(
        F.col("table_name").isin(*INTERMEDIATE_TABLES), "intermediate"
    ).otherwise("marts")
    return rows.select(
        layer.alias("layer"),
        "table_name",
        "check_name",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def skipped_checks(spark: SparkSession, layers: tuple[str, ...]) -> DataFrame:
    """The declared checks of ``layers`` with NULL results, for layers blocked by the gate."""
    rows = [(layer_of(t), t, "not_null", c) for t, cols in NOT_NULL_COLUMNS.items() if layer_of(t) in layers for c in cols]
    rows += [(layer_of(t), t, "unique", c) for t, c in UNIQUE_COLUMNS.items() if layer_of(t) in layers]
    if "marts" in layers:
        rows.append(("marts", "creator_profiles", "range", "commercial_fit_score"))
    df = spark.createDataFrame(rows, "layer string, table_name string, check_name string, column_name string")
    return df.select("*", F.lit(None).cast("long").alias("failures"), F.lit(None).cast("boolean").alias("passed"))


# Monitoring


def signal_health(signals: DataFrame) -> DataFrame:
    """One row of signal coverage: counts, rates to 3 places, engagement above 1, missing baselines."""
    agg = signals.agg(
        F.count(F.lit(1)).alias("total_videos"),
        F.count_if(F.col("has_sponsor_signal")).alias("sponsor_signals"),
        F.count_if(F.col("has_commerce_intent")).alias("commerce_intents"),
        F.count_if(F.col("engagement_rate") > 1).alias("anomalous_engagement"),
        F.count_if(F.col("relative_performance").isNull()).alias("missing_baseline"),
    )
    return agg.select(
        "total_videos",
        "sponsor_signals",
        "commerce_intents",
        round_half_away(ratio(F.col("sponsor_signals"), F.col("total_videos")), 3).alias("sponsor_rate"),
        round_half_away(ratio(F.col("commerce_intents"), F.col("total_videos")), 3).alias("commerce_rate"),
        "anomalous_engagement",
        "missing_baseline",
    )


def signal_rate_alerts(
    signals: DataFrame,
    aggregates: DataFrame,
    sponsor_band: tuple[float, float] = (0.05, 0.25),
    commerce_band: tuple[float, float] = (0.30, 0.70),
    channel_sponsor_high: float = 0.90,
) -> DataFrame:
    """Warnings: overall rates outside their bands, and channels whose videos are nearly all sponsored."""
    overall = signals.agg(
        ratio(F.count_if(F.col("has_sponsor_signal")), F.count(F.lit(1))).alias("s"),
        ratio(F.count_if(F.col("has_commerce_intent")), F.count(F.lit(1))).alias("c"),
    )
    sponsor = overall.where((F.col("s") < sponsor_band[0]) | (F.col("s") > sponsor_band[1])).select(
        F.lit("sponsor_rate_out_of_band").alias("alert"), F.lit(None).cast("string").alias("channel_id"), F.col("s").alias("rate")
    )
    commerce = overall.where((F.col("c") < commerce_band[0]) | (F.col("c") > commerce_band[1])).select(
        F.lit("commerce_rate_out_of_band").alias("alert"), F.lit(None).cast("string").alias("channel_id"), F.col("c").alias("rate")
    )
    channels = aggregates.where(
        (F.col("sponsor_signal_rate") >= channel_sponsor_high) & F.col("channel_id").isNotNull()
    ).select(F.lit("channel_sponsor_rate_high").alias("alert"), "channel_id", F.col("sponsor_signal_rate").alias("rate"))
    return union_all([sponsor, commerce, channels])


def _anomaly(df: DataFrame, check: str, subject: Column, value: Column, channel: Column | None = None, day: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(check).alias("check_name"),
        subject.cast("string").alias("subject"),
        (channel if channel is not None else F.lit(None)).cast("string").alias("channel_id"),
        (day if day is not None else F.lit(None)).cast("date").alias("subject_date"),
        value.cast("double").alias("value"),
    )


def metric_anomalies(
    signals: DataFrame,
    daily: DataFrame,
    trending: DataFrame,
    mentions: DataFrame,
    high_mentions: int | None = None,
    change_high: float = 200.0,
    change_low: float = -80.0,
) -> DataFrame:
    """Values outside plausible ranges, one row per offending value."""
    er, ds, dp, mc = (F.col(c) for c in ("engagement_rate", "demand_score", "demand_delta_pct", "mention_count"))
    frames = [
        _anomaly(signals.where(er > 1), "engagement_above_1", F.col("video_id"), er),
        _anomaly(daily.where(ds <= 0), "demand_not_positive", F.col("topic"), ds, day=F.col("ingested_date")),
        _anomaly(trending.where(dp > change_high), "change_above_200", F.col("topic"), dp),
        _anomaly(trending.where(dp < change_low), "change_below_minus_80", F.col("topic"), dp),
        _anomaly(mentions.where(mc < 1), "mentions_zero", F.col("brand_name"), mc, channel=F.col("channel_id")),
    ]
    if high_mentions is not None:
        frames.append(
            _anomaly(mentions.where(mc > high_mentions), "mentions_high", F.col("brand_name"), mc, channel=F.col("channel_id"))
        )
    return union_all(frames)


def topic_coverage(daily: DataFrame, tracked_topics: DataFrame) -> DataFrame:
    """Daily topics that are not configured, and (configured topic, day) pairs with no daily row.

    The topic-by-day grid explodes the distinct demand days (a calendar, one
    entry per day) for each configured topic.
    """
    configured = tracked_topics.where(F.col("active")).select("topic").distinct()
    daily_topics = daily.select("topic").distinct()
    unconfigured = daily_topics.join(configured, "topic", "left_anti").select(
        F.lit("unconfigured").alias("issue"), "topic", F.lit(None).cast("date").alias("ingested_date")
    )
    days = daily.agg(F.array_sort(F.collect_set("ingested_date"))).scalar()
    grid = configured.select("topic", F.explode(days).alias("ingested_date"))
    missing = grid.join(daily.select("topic", "ingested_date"), ["topic", "ingested_date"], "left_anti").select(
        F.lit("missing").alias("issue"), "topic", "ingested_date"
    )
    return unconfigured.unionByName(missing)


def baseline_coverage(latest_channels: DataFrame, baseline: DataFrame, latest_videos: DataFrame) -> DataFrame:
    """Latest-snapshot channels without a baseline, and whether they have any latest-snapshot video."""
    missing = latest_channels.select("channel_id", "handle").join(baseline.select("channel_id"), "channel_id", "left_anti")
    with_videos = latest_videos.select(F.col("channel_id").alias("_vk")).distinct().withColumn("_has", F.lit(True))
    return missing.join(with_videos, F.col("channel_id") == F.col("_vk"), "left").select(
        "channel_id", "handle", F.coalesce(F.col("_has"), F.lit(False)).alias("has_latest_videos")
    )


def row_count_reconciliation(
    raw_search: DataFrame,
    stg_search: DataFrame,
    latest_videos: DataFrame,
    signals: DataFrame,
    mentions: DataFrame,
    brand_catalog: DataFrame,
) -> DataFrame:
    """One row of row counts across layers; each count is a scalar subquery over its table."""

    def rows(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    channels = signals.agg(F.count_distinct("channel_id")).scalar()
    anchor = brand_catalog.agg(F.count(F.lit(1)).alias("brands"))
    return anchor.select(
        rows(raw_search).alias("raw_search_rows"),
        rows(stg_search).alias("stg_search_rows"),
        (rows(raw_search) - rows(stg_search)).alias("search_rows_dropped"),
        rows(latest_videos).alias("latest_video_rows"),
        rows(signals).alias("signal_rows"),
        (rows(latest_videos) == rows(signals)).alias("signals_match"),
        rows(mentions).alias("mention_rows"),
        (F.col("brands") * channels).cast("long").alias("brand_channel_pairs"),
    )


def score_distribution(profiles: DataFrame, column: str = "commercial_fit_score") -> DataFrame:
    """One row describing the spread of scores."""
    s = F.col(column)
    return profiles.agg(
        F.count(F.lit(1)).alias("creators"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.stddev_samp(s).alias("stddev_score"),
        F.count_distinct(s).alias("distinct_scores"),
    ).withColumn("is_constant", F.col("distinct_scores") <= 1)


# Raw-table monitoring


def tagged_raw(videos: DataFrame, channels: DataFrame, search: DataFrame, *cols: str) -> DataFrame:
    """The three raw tables as one frame of ``entity`` plus the given common columns."""
    return union_all(
        [df.select(F.lit(e).alias("entity"), *cols) for e, df in (("videos", videos), ("channels", channels), ("search", search))]
    )


def ingest_summary(videos: DataFrame, channels: DataFrame, search: DataFrame) -> DataFrame:
    """Per run date, raw rows of search hits, channels and videos (repeats and keyless rows included)."""
    tagged = tagged_raw(videos, channels, search, "ingested_date")
    return tagged.groupBy(F.col("ingested_date").alias("run_date")).agg(
        F.count_if(F.col("entity") == "search").alias("search_results"),
        F.count_if(F.col("entity") == "channels").alias("channels"),
        F.count_if(F.col("entity") == "videos").alias("videos"),
    )


def backfill_detection(videos: DataFrame, channels: DataFrame, search: DataFrame) -> DataFrame:
    """(entity, snapshot date) batches whose first row landed after the day following the snapshot."""
    tagged = tagged_raw(videos, channels, search, "ingested_date", "_loaded_at")
    per = tagged.groupBy("entity", "ingested_date").agg(
        F.min("_loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("row_count")
    )
    late = F.datediff(utc_date(F.col("first_loaded_at")), F.date_add(F.col("ingested_date"), 1))
    return per.select("entity", "ingested_date", "first_loaded_at", late.cast("int").alias("days_late"), "row_count").where(
        F.col("days_late") > 0
    )


def daily_volume_gaps(
    videos: DataFrame,
    channels: DataFrame,
    search: DataFrame,
    start=None,
    end=None,
    ratio_of_mean: float = 0.5,
) -> DataFrame:
    """Per entity, calendar days with no raw rows (missing) or far fewer than the mean (low).

    The calendar runs from ``start`` to ``end`` (default: each table's own first
    and last snapshot date); the mean is over the days with rows in that range.
    """
    tagged = tagged_raw(videos, channels, search, "ingested_date")
    counts = tagged.groupBy("entity", "ingested_date").agg(F.count(F.lit(1)).alias("row_count"))
    lo = F.lit(start).cast("date") if start is not None else F.min("ingested_date")
    hi = F.lit(end).cast("date") if end is not None else F.max("ingested_date")
    names = counts.sparkSession.createDataFrame([("videos",), ("channels",), ("search",)], "entity string")
    bounds = names.join(counts, "entity", "left").groupBy("entity").agg(lo.alias("_lo"), hi.alias("_hi"))
    calendar = bounds.select("entity", F.explode(F.sequence("_lo", "_hi")).alias("ingested_date"))
    days = calendar.join(counts, ["entity", "ingested_date"], "left").withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    )
    means = days.where(F.col("row_count") > 0).groupBy("entity").agg(F.avg("row_count").alias("_mean"))
    rows = days.join(means, "entity", "left")
    issue = F.when(F.col("row_count") == 0, F.lit("missing")).when(
        F.col("row_count") < F.lit(ratio_of_mean) * F.col("_mean"), F.lit("low")
    )
    return rows.select("entity", "ingested_date", "row_count", issue.alias("issue")).where(F.col("issue").isNotNull())


def _duplicate_counts(df: DataFrame, entity: str, key: list[Column]) -> DataFrame:
    """Per snapshot date of one raw table: rows, exact repeats, keyless rows and conflicting keys."""
    # By default JSON times end at the millisecond.
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    digest = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", **times}), 256)
    keys = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)])
    rows = df.select("ingested_date", keys.alias("_key"), digest.alias("_row"))
    keyed = rows.groupBy("ingested_date", "_key", "_row").agg(F.count(F.lit(1)).alias("_copies")).select(
        "ingested_date",
        "_copies",
        "_key",
        reduce(lambda a, b: a | b, [F.col(f"_key.k{i}").isNull() for i in range(len(key))]).alias("_null_key"),
    )
    per_key = keyed.groupBy("ingested_date", "_key", "_null_key").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    return per_key.groupBy("ingested_date").agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("exact_repeats"),
        F.sum(F.when(F.col("_null_key"), F.col("_rows")).otherwise(F.lit(0))).cast("long").alias("null_key_rows"),
        F.count_if(~F.col("_null_key") & (F.col("_versions") > 1)).alias("conflicting_keys"),
    ).select(F.lit(entity).alias("entity"), "*")


def raw_duplicate_report(videos: DataFrame, channels: DataFrame, search: DataFrame) -> DataFrame:
    """Per raw table and snapshot date: total rows, exact repeats, keyless rows and conflicting keys.

    Rows are first reduced to their key and a digest of all columns and counted (map-side
    combined), so no text is shuffled and the later steps see each distinct row once.
    """
    return union_all(
        [
            _duplicate_counts(videos, "videos", [F.col("id"), F.col("ingested_date")]),
            _duplicate_counts(channels, "channels", [F.col("id"), F.col("ingested_date")]),
            _duplicate_counts(search, "search", [F.col("id.videoId"), F.col("_keyword"), F.col("ingested_date")]),
        ]
    )
