"""A daily run lands each batch once, loads exactly its own batches, and can be repeated after a stop at any point."""

import pytest
from pyspark.sql import functions as F

from vitrine.operators import collection
from vitrine.plans import daily_run
from vitrine.plans.layers import Layers
from vitrine.plans.reports import first_video_date
from vitrine.sources.batches import batch_path
from vitrine.sources.fs import FileSystem
from vitrine.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    tables = Tables(spark, sf001)
    return tables, Layers(tables).shared("latest_videos"), spark.range(1).select(first_video_date(tables)).first()[0]


def run(inputs, root):
    tables, latest, run_date = inputs
    got = daily_run.daily_ingest_run(tables, latest, str(root / "landing"), str(root / "raw"), run_date)
    return sorted(map(tuple, got.collect()), key=str)


def loaded(spark, root):
    return {e: spark.read.parquet(str(root / "raw" / f"raw_{e}")) for e in ("search", "channels", "videos")}


@pytest.fixture(scope="module")
def first_run(spark, inputs, tmp_path_factory):
    """A run into raw tables that already hold a row for the same date."""
    root = tmp_path_factory.mktemp("daily")
    tables, _, run_date = inputs
    for entity in ("search", "channels", "videos"):
        rows = tables.raw(entity).limit(1).withColumn("ingested_date", F.lit(run_date))
        rows.write.partitionBy("ingested_date").parquet(str(root / "raw" / f"raw_{entity}"))
    return root, run(inputs, root)


def test_rows_are_those_of_the_collection_steps(spark, inputs, first_run):
    tables, latest, run_date = inputs
    want = {}
    for r in collection.keyword_discovery(latest, tables.tracked_topics, run_date).collect():
        want["search", r["topic"], r["video_id"], run_date] = 1
    known = {r["video_id"] for r in latest.select("video_id").collect()}
    uploads = collection.recent_uploads(tables.raw_channels, tables.playlist_items).collect()
    for r in collection.watchlist_resolve(tables.watchlist, tables.raw_channels).collect():
        want["channels", r["handle"], r["channel_id"], run_date] = 1
        for video in {u["video_id"] for u in uploads if u["channel_id"] == r["channel_id"]} & known:
            want["videos", None, video, run_date] = want.get(("videos", None, video, run_date), 0) + 1
    assert first_run[1] == sorted([(*k, n) for k, n in want.items()], key=str)
    assert {r[0] for r in first_run[1]} == {"search", "channels", "videos"}


def test_given_rows_stay_and_a_repeated_run_adds_nothing(spark, inputs, first_run):
    root, rows = first_run
    before = {e: df.count() for e, df in loaded(spark, root).items()}
    assert before == {e: 1 + sum(r[4] for r in rows if r[0] == e) for e in before}
    assert run(inputs, root) == rows
    assert {e: df.count() for e, df in loaded(spark, root).items()} == before
    assert all(df.where("_loaded_at is null or ingested_date is null").count() == 0 for df in loaded(spark, root).values())


def test_a_run_stopped_while_loading_loads_the_rest_later(spark, inputs, tmp_path, monkeypatch):
    move, moved = FileSystem.move_new, []

    def stop_at_second_file(self, src, dst):
        if "raw_" in dst and dst.endswith(".parquet"):
            if len(moved) == 1:
                raise KeyboardInterrupt
            moved.append(dst)
        return move(self, src, dst)

    monkeypatch.setattr(FileSystem, "move_new", stop_at_second_file)
    with pytest.raises(KeyboardInterrupt):
        run(inputs, tmp_path)
    monkeypatch.undo()
    rows = run(inputs, tmp_path)
    assert {e: df.count() for e, df in loaded(spark, tmp_path).items()} == {
        e: sum(r[4] for r in rows if r[0] == e) for e in ("search", "channels", "videos")
    }


def test_an_empty_batch_is_not_written(spark, inputs, tmp_path):
    tables, latest, run_date = inputs
    quiet = tables.replaced(tracked_topics=tables.tracked_topics.where("false"))
    rows = run((quiet, latest, run_date), tmp_path)
    assert {r[0] for r in rows} == {"channels", "videos"}
    assert not FileSystem(spark, str(tmp_path)).exists(batch_path(str(tmp_path / "landing"), "search", "beauty", run_date))


def test_language_filter(spark, inputs):
    tables, latest, run_date = inputs
    one = latest.where("audio_language is not null").groupBy("audio_language").count().orderBy(F.desc("count")).first()[0]
    got = collection.keyword_discovery(latest, tables.tracked_topics, run_date, k=10**6, language=one)
    want = collection.keyword_discovery(latest, tables.tracked_topics, run_date, k=10**6)
    want = want.join(latest.where(F.col("audio_language") == one).select("video_id"), "video_id", "left_semi")
    pairs = lambda df: sorted(map(tuple, df.select("topic", "video_id").collect()))
    assert pairs(got) == pairs(want) and pairs(got)
