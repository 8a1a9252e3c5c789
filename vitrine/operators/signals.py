"""Per-channel view baselines and per-video content signals.

The baseline is one trailing window anchored on the run time: the channel's
latest-snapshot videos with known views published in the last ``days`` days.
Signals cover every latest-snapshot video, so older videos are compared with
the recent median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import COMMERCE_PHRASES, SPONSOR_PHRASES
from vitrine.functions.numeric import ratio
from vitrine.functions.text import contains_any, content_text
from vitrine.functions.timeutil import Instant, instant

# Buckets per doubling of the view count used to split a channel's values
# before the exact median is located; each bucket spans about 2% of its values.
_BUCKETS_PER_OCTAVE = 32


def baseline_window(latest: DataFrame, as_of: Instant, days: int = 30) -> DataFrame:
    """Latest-snapshot videos with known views published at or after ``as_of - days`` (no upper bound)."""
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(days))
    return latest.where(F.col("view_count").isNotNull() & (F.col("published_at") >= cutoff))


def _value_bucket(v: Column) -> Column:
    """A bucket number that never decreases as ``v`` grows (log scale, both signs)."""
    pos = F.floor(F.log2(v.cast("double") + F.lit(1.0)) * F.lit(_BUCKETS_PER_OCTAVE))
    neg = F.lit(-1) - F.floor(F.log2(-v.cast("double")) * F.lit(_BUCKETS_PER_OCTAVE))
    return F.when(v < 0, neg).otherwise(pos).cast("long")


def lower_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact lower median, count and mean of ``value`` per ``key``.

    The lower median is the smallest v with at least half of the values <= v.
    Values are first counted per (key, value) with map-side combining, then per
    (key, log-scale bucket). The bucket holding the middle rank is found on the
    few bucket rows of each key, and the exact value is ranked only inside that
    bucket, so even a key holding a large share of all rows is resolved without
    sorting all its values in one task. Returns ``key, median, n, mean``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", _value_bucket(F.col(value)))
    buckets = counts.groupBy(key, "_b").agg(
        F.sum("_c").alias("_bc"), F.sum(F.col(value).cast("double") * F.col("_c")).alias("_bs")
    )
    by_key = Window.partitionBy(key)
    upto = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        buckets.withColumn("_n", F.sum("_bc").over(by_key))
        .withColumn("_mean", F.sum("_bs").over(by_key) / F.col("_n"))
        .withColumn("_before", F.coalesce(F.sum("_bc").over(upto), F.lit(0)))
        .withColumn("_k", F.ceil(F.col("_n") / F.lit(2)))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_bc")))
        .select(
            F.col(key).alias("_key"),
            F.col("_b").alias("_tb"),
            (F.col("_k") - F.col("_before")).alias("_need"),
            F.col("_n").alias("n"),
            F.col("_mean").alias("mean"),
        )
    )
    cond = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_b") == F.col("_tb"))
    inside = counts.join(located, cond, "inner")
    run = Window.partitionBy(key, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        inside.withColumn("_cum", F.sum("_c").over(run))
        .where(F.col("_cum") >= F.col("_need"))
        .groupBy(key)
        .agg(F.min(value).alias("median"), F.first("n").alias("n"), F.first("mean").alias("mean"))
    )


def channel_baseline(latest: DataFrame, as_of: Instant, days: int = 30) -> DataFrame:
    """Per channel: lower median, count and mean of recent views. NULL channel_id is its own group."""
    kept = baseline_window(latest, as_of, days).select("channel_id", "view_count")
    med = lower_median(kept, "channel_id", "view_count")
    return med.select(
        "channel_id",
        F.col("median").cast("long").alias("median_view_count"),
        F.col("n").cast("long").alias("video_count_30d"),
        F.col("mean").alias("avg_view_count_30d"),
    )


def channel_baseline_approx(latest: DataFrame, as_of: Instant, days: int = 30, accuracy: int = 10000) -> DataFrame:
    """The baseline with ``percentile_approx``: bounded memory per channel, rank error at most n/accuracy."""
    kept = baseline_window(latest, as_of, days)
    return kept.groupBy("channel_id").agg(
        F.percentile_approx("view_count", 0.5, accuracy).cast("long").alias("median_view_count"),
        F.count(F.lit(1)).alias("video_count_30d"),
        F.avg(F.col("view_count").cast("double")).alias("avg_view_count_30d"),
    )


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """(likes + comments) / views with missing likes or comments as 0; NULL for NULL or zero views."""
    return ratio(F.coalesce(likes, F.lit(0)) + F.coalesce(comments, F.lit(0)), views)


def content_signals(
    latest: DataFrame,
    baseline: DataFrame,
    sponsor_phrases: tuple[str, ...] = SPONSOR_PHRASES,
    commerce_phrases: tuple[str, ...] = COMMERCE_PHRASES,
) -> DataFrame:
    """Per latest-snapshot video: engagement, views against the channel median, and the two text flags."""
    text = content_text(F.col("video_title"), F.col("description"))
    medians = baseline.select(F.col("channel_id").alias("_bk"), F.col("median_view_count").alias("channel_median_views"))
    videos = latest.select(
        "video_id",
        "channel_id",
        "video_title",
        "description",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
        "ingested_date",
        engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count")).alias("engagement_rate"),
        contains_any(text, sponsor_phrases).alias("has_sponsor_signal"),
        contains_any(text, commerce_phrases).alias("has_commerce_intent"),
    )
    joined = videos.join(medians, F.col("channel_id") == F.col("_bk"), "left")
    return joined.select(
        "video_id",
        "channel_id",
        "video_title",
        "description",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
        "ingested_date",
        "engagement_rate",
        "has_sponsor_signal",
        "has_commerce_intent",
        ratio(F.col("view_count"), F.col("channel_median_views")).alias("relative_performance"),
        "channel_median_views",
    )


def signal_phrase_report(
    latest: DataFrame, sponsor_phrases: tuple[str, ...] = SPONSOR_PHRASES, commerce_phrases: tuple[str, ...] = COMMERCE_PHRASES
) -> DataFrame:
    """Per phrase: how many titled videos contain it, how many contain no other phrase of its list, and its share of all.

    The phrases found in a text become the bits of one number for each list, and one pass over these
    numbers counts all phrases. Phrases that are never found have a row too.
    """
    lists = {"sponsor": sponsor_phrases, "commerce": commerce_phrases}
    text = content_text(F.col("video_title"), F.col("description"))

    def mask(phrases: tuple[str, ...]) -> Column:
        return sum((F.when(contains_any(text, [p]), F.lit(1 << i)).otherwise(F.lit(0)) for i, p in enumerate(phrases)), F.lit(0).cast("long"))

    masks = latest.where(F.col("video_title").isNotNull()).select(*[mask(p).alias(signal) for signal, p in lists.items()])
    found = masks.groupBy(*lists).agg(F.count(F.lit(1)).alias("n"))
    rows = []
    for signal, phrases in lists.items():
        for i, phrase in enumerate(phrases):
            bit, bits = F.lit(1 << i).cast("long"), F.col(signal)
            count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("long")
            rows.append(
                F.struct(
                    F.lit(signal).alias("signal"),
                    F.lit(phrase).alias("phrase"),
                    count(bits.bitwiseAND(bit) != 0).alias("videos"),
                    count(bits == bit).alias("sole_videos"),
                )
            )
    counted = found.agg(F.array(*rows).alias("rows"), F.sum("n").alias("total")).select(F.explode("rows").alias("r"), "total")
    return counted.select("r.*", ratio(F.col("r.videos"), F.col("total")).alias("share"))
