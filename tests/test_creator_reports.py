"""Creator pages, topic leaderboards and approximate medians on small rows, and the score history against today's profiles."""

import math
import random

from pyspark.sql import functions as F

from vitrine.operators.creators import creator_detail, creator_leaderboard
from vitrine.operators.signals import channel_baseline_approx
from vitrine.plans import reports


def test_score_history_ends_with_the_current_profiles(spark, sf001):
    history = reports.creator_score_history(spark, sf001)
    last = history.where(F.col("snapshot_date") == history.agg(F.max("snapshot_date")).first()[0])
    columns = ["position", "channel_id", "video_count", "commercial_fit_score"]
    got, want = (sorted(map(tuple, df.select(columns).collect())) for df in (last, reports.creator_leaderboard(spark, sf001)))
    assert got == want and got


def test_creator_detail_nests_the_newest_videos_in_order(spark, sf001):
    ly = reports.layers(spark, sf001)
    profiles, signals = ly.shared("creator_profiles"), ly.shared("content_signals")
    ids = spark.createDataFrame([(r[0],) for r in profiles.where("channel_id is not null").select("channel_id").limit(5).collect()] + [("nobody",), (None,)], "channel_id string")
    got = {r["channel_id"]: r for r in creator_detail(profiles, signals, ids, 3).collect()}
    assert len(got) == 5
    for key, row in got.items():
        own = signals.where(F.col("channel_id") == key).orderBy(F.desc_nulls_last("published_at"), "video_id").limit(3).collect()
        assert [(v["rank"], v["video_id"], v["view_count"]) for v in row["videos"]] == [(i, v["video_id"], v["view_count"]) for i, v in enumerate(own, 1)]
        assert row["video_count"] == signals.where(F.col("channel_id") == key).count()


def test_leaderboard_of_one_topic_keeps_scores_and_renumbers(spark, sf001):
    ly = reports.layers(spark, sf001)
    profiles, search = ly.shared("creator_profiles"), ly.stg_search
    topic = spark.range(1).select(reports.busiest_topic(search)).first()[0]
    seen = {r[0] for r in search.where(F.col("topic") == topic).select("channel_id").distinct().collect()}
    everyone = creator_leaderboard(profiles).orderBy("position").collect()
    want = [(r["channel_id"], r["commercial_fit_score"]) for r in everyone if r["channel_id"] in seen]
    got = creator_leaderboard(profiles, search, topic).orderBy("position").collect()
    assert [(r["channel_id"], r["commercial_fit_score"]) for r in got] == want and 0 < len(want) < len(everyone)
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
    assert creator_leaderboard(profiles, search, "no such topic").count() == 0


def test_approximate_median_is_an_observed_value_of_nearly_the_middle_rank(spark):
    rng = random.Random(4)
    views = {name: [int(10 ** rng.uniform(0, 8)) for _ in range(n)] for name, n in (("hot", 20_000), ("a", 1), ("b", 2), ("c", 101))}
    rows = [(c, v) for c, values in views.items() for v in values]
    frame = spark.createDataFrame(rows, "channel_id string, view_count long").repartition(8)
    frame = frame.withColumn("published_at", F.lit("2026-01-01T00:00:00Z").cast("timestamp"))
    got = {r["channel_id"]: r for r in channel_baseline_approx(frame, "2026-01-02T08:00:00Z").collect()}
    for name, values in views.items():
        n, median = len(values), got[name]["median_view_count"]
        ranks = [i for i, v in enumerate(sorted(values), 1) if v == median]
        assert min(abs(i - math.ceil(n / 2)) for i in ranks) <= math.ceil(n / 100)
        assert got[name]["video_count_30d"] == n
