"""Growth from point-in-time counters.

Counters are totals at the moment a snapshot was loaded, so growth is the
difference between two snapshots, never a sum across dates. Backfilled dates
carry the counters of their landing day, so video velocity divides by the time
between the loads rather than between the snapshot dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import ratio, utc_date
from vitrine.operators.staging import greatest_date, keyed_dates, snapshot_dedup, stg_videos_with_load_time, survivor_order


def video_view_velocity(raw_videos: DataFrame) -> DataFrame:
    """Per latest-snapshot video: views gained since its previous snapshot and the gain per day of load time."""
    latest_date = greatest_date(keyed_dates(raw_videos, F.col("id")))
    latest_ids = raw_videos.where(F.col("ingested_date") == latest_date).select("id")
    rows = raw_videos.join(latest_ids, "id", "left_semi")
    staged = snapshot_dedup(stg_videos_with_load_time(rows), ["video_id", "ingested_date"], survivor_order())
    history = staged.select(
        "video_id", "channel_id", "ingested_date", "view_count", "_loaded_at"
    )
    w = Window.partitionBy("video_id").orderBy("ingested_date")
    with_prev = history.select(
        "*",
        F.lag("ingested_date").over(w).alias("previous_date"),
        F.lag("view_count").over(w).alias("previous_view_count"),
        F.lag("_loaded_at").over(w).alias("_prev_loaded"),
    ).where(F.col("ingested_date") == latest_date)
    hours = (F.unix_micros("_loaded_at") - F.unix_micros("_prev_loaded")) / F.lit(3_600_000_000.0)
    gain = F.col("view_count") - F.col("previous_view_count")
    return with_prev.select(
        "video_id",
        "channel_id",
        "ingested_date",
        "view_count",
        "previous_date",
        "previous_view_count",
        gain.alias("view_gain"),
        hours.alias("hours_between"),
        ratio(gain, hours / F.lit(24.0)).alias("views_per_day"),
    )


def _at_or_before(value: str, limit: Column) -> Column:
    """The value at the latest snapshot date whose counters were read by the date ``limit`` (aggregate)."""
    known = utc_date(F.col("_loaded_at")) <= limit
    return F.max_by(F.when(known, F.col(value)), F.when(known, F.struct("_loaded_at", "ingested_date")))


def channel_growth(staged_channels: DataFrame) -> DataFrame:
    """Per channel at its latest snapshot: subscribers and total views, and their growth over 7 and 30 days.

    ``staged_channels`` has the load times. The comparison point is the channel's last reading at least 7 (or 30)
    days before that of its latest snapshot, so a date that was filled in late counts for the day on which its counters were read.
    Growth is NULL without such a reading or when a counter is hidden.
    """
    newest = F.max_by(F.struct("ingested_date", "_loaded_at"), "ingested_date")
    last = staged_channels.groupBy(F.col("channel_id").alias("_k")).agg(newest.alias("_last"))
    rows = staged_channels.join(last, F.col("channel_id") == F.col("_k"), "inner").withColumn("latest_date", F.col("_last.ingested_date"))
    read_on = utc_date(F.col("_last._loaded_at"))
    rows = rows.withColumns({"_d7": F.date_sub(read_on, 7), "_d30": F.date_sub(read_on, 30)})
    at_last = F.col("ingested_date") == F.col("latest_date")
    agg = rows.groupBy("channel_id", "latest_date").agg(
        F.max(F.when(at_last, F.col("handle"))).alias("handle"),
        F.max(F.when(at_last, F.col("subscriber_count"))).alias("subscriber_count"),
        F.max(F.when(at_last, F.col("total_view_count"))).alias("total_view_count"),
        _at_or_before("subscriber_count", F.col("_d7")).alias("subscribers_7d_before"),
        _at_or_before("subscriber_count", F.col("_d30")).alias("subscribers_30d_before"),
        _at_or_before("total_view_count", F.col("_d30")).alias("total_views_30d_before"),
    )
    return agg.select(
        "channel_id",
        "handle",
        "latest_date",
        "subscriber_count",
        "subscribers_7d_before",
        (F.col("subscriber_count") - F.col("subscribers_7d_before")).alias("subscriber_growth_7d"),
        "subscribers_30d_before",
        (F.col("subscriber_count") - F.col("subscribers_30d_before")).alias("subscriber_growth_30d"),
        "total_view_count",
        (F.col("total_view_count") - F.col("total_views_30d_before")).alias("total_view_growth_30d"),
    )
