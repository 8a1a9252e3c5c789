"""Access to the input tables of one deployment, stored as Parquet under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily opened input tables ``<folder>/<name>.parquet`` (a file or a folder of parts)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with the given frames in place of those of their names."""
        other = Tables(self.spark, self.folder)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("spark", "folder")} | frames)
        return other

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def raw_videos(self) -> DataFrame:
        return self.read("raw_videos")

    @cached_property
    def raw_channels(self) -> DataFrame:
        return self.read("raw_channels")

    @cached_property
    def raw_search(self) -> DataFrame:
        return self.read("raw_search")

    @cached_property
    def playlist_items(self) -> DataFrame:
        return self.read("playlist_items")

    @cached_property
    def api_pages(self) -> DataFrame:
        return self.read("api_pages")

    @cached_property
    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    @cached_property
    def brand_catalog(self) -> DataFrame:
        return self.read("brand_catalog")

    @cached_property
    def tracked_topics(self) -> DataFrame:
        return self.read("tracked_topics")

    def raw(self, entity: str) -> DataFrame:
        """Raw table of an entity: videos, channels or search."""
        return {"videos": self.raw_videos, "channels": self.raw_channels, "search": self.raw_search}[entity]
