"""A small hand-worked example: every expected value below was computed by hand from the formulas.

Run time 2026-06-30 08:00 UTC, so the baseline window starts at 2026-05-31 08:00.
Channels A, B and D are in the 2026-06-29 channel snapshot, C only in 2026-06-28;
D has no videos. The videos of the 2026-06-29 snapshot are a1-a3, b1-b4 and c1;
the 2026-06-28 snapshot holds z1, an exact replay of a1 and a keyless row.
All names, titles and counters are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import brands, creators, topics
from vitrine.plans.layers import Layers
from vitrine.sources.schemas import RAW_CHANNEL_SCHEMA, RAW_SEARCH_SCHEMA, RAW_VIDEO_SCHEMA
from vitrine.sources.tables import Tables

AS_OF = "2026-06-30T08:00:00Z"
LATEST = dt.date(2026, 6, 29)
EARLIER = dt.date(2026, 6, 28)


def ts(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def video(vid, channel, title, desc, published, views, likes, comments, day=LATEST):
    counters = [None if x is None else str(x) for x in (views, likes, comments)]
    loaded = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0), dt.timezone.utc)
    return (vid, (channel, title, desc, published, None, "26", "tr"), ("PT1M", "hd"), tuple(counters), day, loaded)


def channel(cid, title, day):
    loaded = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0), dt.timezone.utc)
    return (cid, f"@{cid.lower()}", (title, None, f"@{cid.lower()}", "TR", None), ("100", "1000", "10", False), (("UU" + cid,),), day, loaded)


def hit(vid, topic, cid, day):
    loaded = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0), dt.timezone.utc)
    return (("video", vid), topic, (cid, "t", None, None), day, loaded)


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    a1 = video("a1", "A", "Reklam: CeraVe", "trendyol link", ts(2026, 6, 20), 100, 10, 0)
    videos = [
        a1,
        video("a2", "A", "rutin", None, ts(2026, 5, 31, 8, 0), 300, None, 30),
        video("a3", "A", "eski notebook", "cerave cerave", ts(2026, 4, 1), 200, 10, 10),
        video("b1", "B", "Sephora haul", "yeni", ts(2026, 6, 25), 1000, 40, 10),
        video("b2", "B", "iş birliği", "L'Oréal", ts(2026, 6, 26), 0, 5, 0),
        video("b3", "B", "canlı yayın", "L’Oréal", ts(2026, 6, 27), None, None, None),
        video("b4", "B", "blink", None, ts(2026, 6, 28), 500, 175, 0),
        video("c1", "C", "arşiv", "nivea", ts(2026, 1, 1), 10, 15, 5),
        a1,
        video(None, "A", "keyless", None, ts(2026, 6, 1), 5, 0, 0),
        video("z1", "A", "sponsor", None, ts(2026, 6, 1), 50, 0, 0, day=EARLIER),
    ]
    channels = [
        channel("A", "Channel A", LATEST),
        channel("B", "Channel B", LATEST),
        channel("D", "Channel D", LATEST),
        channel("C", "Channel C", EARLIER),
    ]
    hits = [
        hit("a1", "retinol", "A", dt.date(2026, 6, 29)),
        hit("a1", "retinol", "A", dt.date(2026, 6, 29)),
        hit("x1", "retinol", "X", dt.date(2026, 6, 29)),
        hit("b1", "retinol", "B", dt.date(2026, 6, 23)),
        hit("x2", "retinol", "X", dt.date(2026, 6, 22)),
        hit("z1", "retinol", "A", dt.date(2026, 6, 16)),
        hit("a1", "retinol", "A", dt.date(2026, 6, 15)),
        hit("x3", "favorilerim", "X", dt.date(2026, 6, 29)),
        hit("b2", "dermokozmetik", "B", dt.date(2026, 6, 20)),
    ]
    catalog = [(1, n) for n in ("CeraVe", "Note", "Sephora", "L'Oréal", "Nivea", "Garnier")]
    spark.createDataFrame(videos, RAW_VIDEO_SCHEMA).write.parquet(os.path.join(folder, "raw_videos.parquet"))
    spark.createDataFrame(channels, RAW_CHANNEL_SCHEMA).write.parquet(os.path.join(folder, "raw_channels.parquet"))
    spark.createDataFrame(hits, RAW_SEARCH_SCHEMA).write.parquet(os.path.join(folder, "raw_search.parquet"))
    spark.createDataFrame(catalog, "brand_id long, brand_name string").write.parquet(os.path.join(folder, "brand_catalog.parquet"))
    return Layers(Tables(spark, folder), AS_OF)


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_signals(layers):
    got = rows(layers.content_signals, "video_id")
    want = {
        "a1": (0.1, 1.0, True, True),
        "a2": (0.1, 3.0, False, False),
        "a3": (0.1, 2.0, False, False),
        "b1": (0.05, 2.0, False, True),
        "b2": (None, 0.0, True, False),
        "b3": (None, None, False, False),
        "b4": (0.35, 1.0, False, True),
        "c1": (2.0, None, False, False),
    }
    assert set(got) == set(want)
    for vid, (eng, rel, sponsor, commerce) in want.items():
        r = got[vid]
        assert r["engagement_rate"] == pytest.approx(eng) if eng is not None else r["engagement_rate"] is None
        assert r["relative_performance"] == pytest.approx(rel) if rel is not None else r["relative_performance"] is None
        assert (r["has_sponsor_signal"], r["has_commerce_intent"]) == (sponsor, commerce), vid


def test_baseline(layers):
    got = {r["channel_id"]: tuple(r)[1:] for r in layers.channel_baseline.collect()}
    assert got == {"A": (100, 2, 200.0), "B": (500, 3, 500.0)}


def test_profiles_and_leaderboard(layers):
    got = rows(layers.creator_profiles, "channel_id")
    assert set(got) == {"A", "B", "C"}
    assert got["A"]["commercial_fit_score"] == 0.6333
    assert got["B"]["commercial_fit_score"] == 0.2908
    assert got["C"]["commercial_fit_score"] == 0.3
    assert got["B"]["normalized_engagement_rate"] == pytest.approx(0.052632, abs=1e-6)
    assert got["A"]["normalized_commerce_intent"] == pytest.approx(2 / 3)
    assert got["C"]["normalized_relative_performance"] is None
    assert got["C"]["handle"] is None and got["A"]["handle"] == "@a"
    assert (got["A"]["video_count"], got["B"]["video_count"], got["C"]["video_count"]) == (3, 4, 1)
    board = [r["channel_id"] for r in creators.creator_leaderboard(layers.creator_profiles).orderBy("position").collect()]
    assert board == ["A", "C", "B"]
    for_topic = creators.topic_creators(layers.creator_profiles, layers.stg_search, "retinol").orderBy("position")
    assert [(r["channel_id"], r["commercial_fit_score"]) for r in for_topic.collect()] == [("A", 0.6333), ("B", 0.2908)]


def test_daily_demand(layers):
    got = {(r["topic"], r["ingested_date"].isoformat()): r for r in layers.category_demand_daily.collect()}
    want = {
        ("retinol", "2026-06-29"): (2, 100, 0.5, 0.5, 2.4719),
        ("retinol", "2026-06-23"): (1, 1000, 0.0, 1.0, 1.3863),
        ("retinol", "2026-06-22"): (1, None, 0.0, 0.0, 0.6931),
        ("retinol", "2026-06-16"): (1, None, 0.0, 0.0, 0.6931),
        ("retinol", "2026-06-15"): (1, 100, 1.0, 1.0, 2.7726),
        ("favorilerim", "2026-06-29"): (1, None, 0.0, 0.0, 0.6931),
        ("dermokozmetik", "2026-06-20"): (1, 0, 1.0, 0.0, 1.3863),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        r = got[key]
        assert (r["video_count"], r["total_views"], r["sponsor_density"], r["commerce_intent_density"], r["demand_score"]) == values


def test_trending_and_week_boundaries(layers):
    got = {r["topic"]: tuple(r)[1:] for r in layers.category_trending.collect()}
    assert got == {
        "retinol": (pytest.approx(1.9291), pytest.approx(0.6931), 3, 1100, 178.33),
        "favorilerim": (pytest.approx(0.6931), None, 1, None, None),
    }
    daily = layers.category_demand_daily
    for dropped in (dt.date(2026, 6, 22), dt.date(2026, 6, 16)):
        one_end = topics.category_trending(daily.where(F.col("ingested_date") != F.lit(dropped)))
        assert one_end.where(F.col("topic") == "retinol").first()["prior_7d_demand"] == pytest.approx(0.6931)


def test_brand_mentions(layers):
    got = {(r["brand_name"], r["channel_id"]): r["mention_count"] for r in layers.brand_mentions.collect()}
    assert got == {("CeraVe", "A"): 2, ("Note", "A"): 1, ("Sephora", "B"): 1, ("L'Oréal", "B"): 1, ("Nivea", "C"): 1}
    totals = {r["brand_name"]: (r["position"], r["total_mentions"]) for r in brands.brand_totals(layers.brand_mentions).collect()}
    assert totals["CeraVe"] == (1, 2)
