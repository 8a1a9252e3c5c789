"""The derived tables of one rebuild, composed lazily from the raw tables.

Each property is a DataFrame whose plan reads only what it needs. Layers that
several later tables read (the latest snapshot, the content signals, the
creator profiles and the daily topic demand) are, when first used as an input,
written once as Parquet tables under the session's checkpoint folder, the way
a warehouse would keep them: later plans read the written rows (with column pruning and filter
pushdown) instead of repeating the dedup and joins, and a lost executor does
not force a recomputation from the raw tables. ``pinned=False`` keeps everything
lazy. ``ranged=True`` gives the staging tables in ranges of snapshot date and key, for writing them by date. ``as_of`` is the run time that anchors the trailing baseline
window. When it is not given it is the scheduled rebuild time of the latest
snapshot: ``rebuild_hour_utc`` on the day after the greatest snapshot date.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_SETTINGS, Settings
from vitrine.functions.numeric import utc_time_on
from vitrine.functions.timeutil import Instant, instant
from vitrine.operators import brands, creators, signals, staging, topics
from vitrine.session import materialize
from vitrine.sources.tables import Tables


def scheduled_run_time(latest_video_date: Column, hour: int) -> Column:
    """The rebuild time after the latest video snapshot."""
    return utc_time_on(F.date_add(latest_video_date, 1), hour)


class Layers:
    """Staging, intermediate and mart tables of one rebuild."""

    def __init__(
        self,
        tables: Tables,
        as_of: Instant | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        pinned: bool = True,
        ranged: bool = False,
    ):
        self.tables = tables
        self.settings = settings
        self._as_of = as_of
        self.pinned = pinned
        self.ranged = ranged
        self._given: set[str] = set()
        self._latest: dict[str, Column] = {}

    def use(self, name: str, df: DataFrame, latest: date | None = None) -> None:
        """Use an already built table (for instance one read back after writing) for layer ``name``.

        ``latest`` is its greatest snapshot date, if that is known; otherwise the table is read for it.
        """
        self.__dict__[name] = df
        self._given.add(name)
        if latest is not None:
            self._latest[name] = F.lit(latest)

    # Layers read by several later layers; they are written once when first used as an input.
    SHARED = ("latest_videos", "content_signals", "creator_profiles", "category_demand_daily")

    def shared(self, name: str) -> DataFrame:
        """A layer as the input of other work: written once and read back if it is shared and pinning is on."""
        key = f"_shared_{name}"
        if key not in self.__dict__:
            df = self.table(name)
            if self.pinned and name in self.SHARED and name not in self._given:
                df = materialize(df, name)
            self.__dict__[key] = df
        return self.__dict__[key]

    @cached_property
    def latest_video_date(self) -> Column:
        """The latest video snapshot date (one scalar subquery shared by every use, unless the date is known)."""
        if "stg_videos" in self._latest:
            return self._latest["stg_videos"]
        return staging.greatest_date(staging.keyed_dates(self.tables.raw_videos, F.col("id")))

    @cached_property
    def as_of(self) -> Column:
        if self._as_of is None:
            return scheduled_run_time(self.latest_video_date, self.settings.rebuild_hour_utc)
        return instant(self._as_of)

    # staging
    @cached_property
    def stg_videos(self) -> DataFrame:
        return staging.stg_videos(self.tables.raw_videos, ranged=self.ranged)

    @cached_property
    def stg_channels(self) -> DataFrame:
        return staging.stg_channels(self.tables.raw_channels, ranged=self.ranged)

    @cached_property
    def stg_search(self) -> DataFrame:
        return staging.stg_search(self.tables.raw_search, ranged=self.ranged)

    @cached_property
    def latest_videos(self) -> DataFrame:
        if "stg_videos" in self._given:
            return staging.latest_snapshot(self.stg_videos, latest=self._latest.get("stg_videos"))
        return staging.latest_snapshot(self.stg_videos, latest=self.latest_video_date)

    @cached_property
    def latest_channels(self) -> DataFrame:
        if "stg_channels" in self._given:
            return staging.latest_snapshot(self.stg_channels, latest=self._latest.get("stg_channels"))
        return staging.latest_channels(self.tables.raw_channels)

    @cached_property
    def _baseline_videos(self) -> DataFrame:
        """What the baselines need of the latest videos; only these columns are written for them."""
        if "_shared_latest_videos" in self.__dict__ or "latest_videos" in self._given or not self.pinned:
            return self.shared("latest_videos")
        return materialize(self.latest_videos.select("channel_id", "published_at", "view_count"), "baseline-videos")

    # intermediate
    @cached_property
    def channel_baseline(self) -> DataFrame:
        return signals.channel_baseline(self._baseline_videos, self.as_of, self.settings.baseline_days)

    @cached_property
    def channel_baseline_approx(self) -> DataFrame:
        return signals.channel_baseline_approx(self._baseline_videos, self.as_of, self.settings.baseline_days)

    @cached_property
    def content_signals(self) -> DataFrame:
        return signals.content_signals(
            self.shared("latest_videos"),
            self.channel_baseline,
            self.settings.sponsor_phrases,
            self.settings.commerce_phrases,
        )

    # marts
    @cached_property
    def creator_aggregates(self) -> DataFrame:
        return creators.creator_aggregates(self.shared("content_signals"))

    @cached_property
    def creator_profiles(self) -> DataFrame:
        return creators.creator_profiles(self.shared("content_signals"), self.latest_channels, self.settings.weights)

    @cached_property
    def category_demand_daily(self) -> DataFrame:
        return topics.category_demand_daily(self.stg_search, self.shared("content_signals"))

    @cached_property
    def category_trending(self) -> DataFrame:
        return topics.category_trending(self.shared("category_demand_daily"), self.settings.trend_days)

    @cached_property
    def brand_video_matches(self) -> DataFrame:
        return brands.brand_video_matches(
            self.shared("content_signals"), self.tables.brand_catalog, self.settings.max_broadcast_terms
        )

    @cached_property
    def brand_mentions(self) -> DataFrame:
        return brands.brand_mentions(self.brand_video_matches, self.latest_channels)

    def table(self, name: str) -> DataFrame:
        """A layer by its table name."""
        return getattr(self, name)
