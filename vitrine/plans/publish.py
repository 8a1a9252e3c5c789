"""Every response of the read API, computed in one run and put in place together.

Responses are JSON documents, one per line, in a text table partitioned by route. A list is cut into pages of a bounded
number of items, so a response may grow with the data while no document does. A list without items is one
page with an empty list. A run writes a new version and then makes it the current one in a single step; readers never see parts of two runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import brands, creators, topics
from vitrine.operators.quality import union_all
from vitrine.plans.layers import Layers
from vitrine.session import materialize
from vitrine.sources import pointer

CREATORS = "/api/creators"
CREATOR = "/api/creators/{channel_id}"
CATEGORIES = "/api/categories"
TRENDING = "/api/categories/trending"
CATEGORY_CREATORS = "/api/categories/{topic}/creators"
BRANDS = "/api/brands"

PAGE = 1000
ALL_FIELDS = {"ignoreNullFields": "false"}


def _json(*columns: str | Column) -> Column:
    return F.to_json(F.struct(*columns), ALL_FIELDS)


def _items(rows: DataFrame, route: str, item_id: str, subject: str | None = None) -> DataFrame:
    """Listed rows as (route, subject, position, item_id, item), the item with all columns but the subject."""
    shown = [c for c in rows.columns if c != subject]
    return rows.select(
        F.lit(route).alias("route"),
        (F.col(subject) if subject else F.lit(None).cast("string")).alias("subject"),
        "position",
        F.col(item_id).alias("item_id"),
        _json(*shown).alias("item"),
    )


def list_documents(items: DataFrame, lists: DataFrame, page: int = PAGE) -> DataFrame:
    """Rows (route, document): the pages of each (route, subject) of ``lists``, also of those without items."""
    number = (F.floor((F.col("position") - 1) / page) + 1).cast("int")
    pages = items.groupBy("route", "subject", number.alias("page")).agg(F.array_sort(F.collect_list(F.struct("position", "item"))).alias("_items"))
    same = (F.col("l.route") == F.col("p.route")) & F.col("l.subject").eqNullSafe(F.col("p.subject"))
    found = lists.alias("l").join(pages.alias("p"), same, "left").select("l.route", "l.subject", F.coalesce("page", F.lit(1)).alias("page"), "_items")
    head = _json("subject", "page")
    joined = F.coalesce(F.array_join("_items.item", ","), F.lit(""))
    return found.select("route", F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"items":['), joined, F.lit("]}")).alias("document"))


def publish_api_results(ly: Layers, root: str, page: int = PAGE, videos: int = 30) -> DataFrame:
    """Write all responses under ``root`` and make them current; returns (route, subject, position, item_id) of every listed item.

    Versions that are no longer current stay until they are removed by hand.
    """
    spark = ly.tables.spark
    profiles, search = ly.shared("creator_profiles"), ly.stg_search
    details = materialize(creators.creator_detail(profiles, ly.shared("content_signals"), profiles.select("channel_id"), videos), "creator-details")
    by_topic = creators.topic_creator_leaderboards(profiles, search).join(
        profiles.select("channel_id", "handle", "channel_title", "subscriber_count", "video_count"), "channel_id"
    )
    listed = [
        _items(creators.creator_leaderboard(profiles), CREATORS, "channel_id"),
        _items(topics.latest_category_demand(ly.shared("category_demand_daily")), CATEGORIES, "topic"),
        _items(topics.trending_ranking(ly.category_trending), TRENDING, "topic"),
        _items(by_topic, CATEGORY_CREATORS, "channel_id", "topic"),
        _items(brands.brand_totals(ly.brand_mentions), BRANDS, "brand_name"),
    ]
    items = materialize(union_all(listed), "listed-items")
    whole = spark.createDataFrame([(r, None) for r in (CREATORS, CATEGORIES, TRENDING, BRANDS)], "route string, subject string")
    per_topic = search.select(F.lit(CATEGORY_CREATORS).alias("route"), F.col("topic").alias("subject")).distinct()
    documents = list_documents(items, whole.unionByName(per_topic), page).unionByName(
        details.select(F.lit(CREATOR).alias("route"), _json(*details.columns).alias("document"))
    )
    version = f"version-{uuid.uuid4().hex}"
    documents.write.partitionBy("route").text(f"{root.rstrip('/')}/{version}")
    pointer.switch(spark, root, {"responses": version})
    seen = details.select("channel_id", F.explode("videos").alias("v")).select(
        F.lit(CREATOR).alias("route"), F.col("channel_id").alias("subject"), F.col("v.rank").cast("int").alias("position"), F.col("v.video_id").alias("item_id")
    )
    return items.drop("item").unionByName(seen)


def published(spark: SparkSession, root: str) -> DataFrame:
    """The current responses under ``root``, as (route, document)."""
    version = pointer.current(spark, root).get("responses")
    schema = "document string, route string"
    if version is None:
        return spark.createDataFrame([], schema).select("route", "document")
    return spark.read.schema("value string, route string").text(f"{root.rstrip('/')}/{version}").select("route", F.col("value").alias("document"))
