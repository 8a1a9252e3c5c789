"""Flattening landed API response pages into one row per returned item.

Bodies are parsed once into Spark's variant type. A body that is not valid
JSON parses to NULL and goes to the quarantine output; pages without items, with
an empty items array or with an error body add no rows. Counters are accepted
as JSON numbers or as integer text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.schemas import RAW_SCHEMAS


def _get(item, path: str, type_: str):
    return F.try_variant_get(item, path, type_)


def raw_record(entity: str) -> list[Column]:
    """The columns of a raw video or search record, without date and load time, from a row of ``page_items``."""
    item = F.col("_item")
    fields = {f.name: f.dataType for f in RAW_SCHEMAS[entity].fields}
    snippet = _get(item, "$.snippet", fields["snippet"].simpleString()).alias("snippet")
    if entity == "search":
        return [F.struct(_get(item, "$.id.kind", "string").alias("kind"), F.col("video_id").alias("videoId")).alias("id"), snippet]
    # Counters pass through a number, so that staging can read whatever form they came in.
    counters = [_get(item, f"$.statistics.{c}", "bigint").cast("string").alias(c) for c in fields["statistics"].names]
    details = _get(item, "$.contentDetails", fields["contentDetails"].simpleString())
    return [F.col("video_id").alias("id"), snippet, details.alias("contentDetails"), F.struct(*counters).alias("statistics")]


def page_items(pages: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return (items, quarantine): each item of each distinct page as a variant, and page ids with invalid JSON.

    Items come as (page_id, endpoint, the given ``columns`` of their page, item_pos, _item, video_id). A key may occur twice in an object, as JSON allows; the last one counts. For that, this sets
    ``spark.sql.variant.allowDuplicateKeys`` in the session.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    distinct_pages = pages.dropDuplicates(["page_id"]).select(
        "page_id", "endpoint", *columns, F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))).alias("_whole")
    )
    # Inside brackets, a valid body is exactly one element; text after it or an empty body is not.
    elements = _get(F.col("_whole"), "$", "array<variant>")
    distinct_pages = distinct_pages.select(
        "page_id", "endpoint", *columns, F.when(F.size(elements) == 1, elements[0]).alias("_v")
    )
    quarantine = distinct_pages.where(F.col("_v").isNull()).select("page_id")
    exploded = distinct_pages.where(F.col("_v").isNotNull()).select(
        "page_id", "endpoint", *columns, F.posexplode(_get(F.col("_v"), "$.items", "array<variant>")).alias("item_pos", "_item")
    )
    item = F.col("_item")
    id_is_object = F.schema_of_variant(_get(item, "$.id", "variant")).startswith("OBJECT")
    video_id = F.when(id_is_object, _get(item, "$.id.videoId", "string")).otherwise(_get(item, "$.id", "string"))
    return exploded.withColumn("video_id", video_id), quarantine


def flatten_response_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (items, quarantine): one flat row per item of each distinct page, and page ids with invalid JSON."""
    exploded, quarantine = page_items(pages)
    item = F.col("_item")
    details = F.schema_of_variant(_get(item, "$.contentDetails", "variant"))
    items = exploded.select(
        "page_id",
        "endpoint",
        F.col("item_pos").cast("int").alias("item_pos"),
        "video_id",
        _get(item, "$.snippet.channelId", "string").alias("channel_id"),
        _get(item, "$.snippet.title", "string").alias("title"),
        F.try_to_timestamp(_get(item, "$.snippet.publishedAt", "string")).alias("published_at"),
        _get(item, "$.statistics.viewCount", "bigint").alias("view_count"),
        _get(item, "$.statistics.likeCount", "bigint").alias("like_count"),
        _get(item, "$.statistics.commentCount", "bigint").alias("comment_count"),
        F.coalesce(details.startswith("OBJECT"), F.lit(False)).alias("has_content_details"),
    )
    return items, quarantine
