"""Declared schemas of the raw records as the collection step lands them.

Counters are text so that both ``"12"`` and ``12`` load unchanged; staging casts
them. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampType


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, type_, True) for name, type_ in fields])


S, TS = StringType(), TimestampType()

RAW_VIDEO_SCHEMA = _struct(
    ("id", S),
    (
        "snippet",
        _struct(
            ("channelId", S),
            ("title", S),
            ("description", S),
            ("publishedAt", TS),
            ("channelTitle", S),
            ("categoryId", S),
            ("defaultAudioLanguage", S),
        ),
    ),
    ("contentDetails", _struct(("duration", S), ("definition", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
    ("ingested_date", DateType()),
    ("_loaded_at", TS),
)

RAW_CHANNEL_SCHEMA = _struct(
    ("id", S),
    ("_handle", S),
    ("snippet", _struct(("title", S), ("description", S), ("customUrl", S), ("country", S), ("publishedAt", TS))),
    (
        "statistics",
        _struct(("subscriberCount", S), ("viewCount", S), ("videoCount", S), ("hiddenSubscriberCount", BooleanType())),
    ),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
    ("ingested_date", DateType()),
    ("_loaded_at", TS),
)

RAW_SEARCH_SCHEMA = _struct(
    ("id", _struct(("kind", S), ("videoId", S))),
    ("_keyword", S),
    ("snippet", _struct(("channelId", S), ("title", S), ("publishedAt", TS), ("channelTitle", S))),
    ("ingested_date", DateType()),
    ("_loaded_at", TS),
)

# Raw schema of each landed entity.
RAW_SCHEMAS: dict[str, StructType] = {
    "videos": RAW_VIDEO_SCHEMA,
    "channels": RAW_CHANNEL_SCHEMA,
    "search": RAW_SEARCH_SCHEMA,
}

# Raw table that holds each entity.
RAW_TABLE_OF_ENTITY: dict[str, str] = {
    "videos": "raw_videos",
    "channels": "raw_channels",
    "search": "raw_search",
}
