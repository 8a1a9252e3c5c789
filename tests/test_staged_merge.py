"""The incremental staging keeps its table whole when it is stopped, and the ingest refuses tables of other writers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vitrine.operators import staging
from vitrine.operators.staging import stg_videos
from vitrine.sources import pointer
from vitrine.sources.batches import load_batches, raw_batch_sink
from vitrine.sources.schemas import RAW_VIDEO_SCHEMA
from vitrine.sources.tables import Tables
from vitrine.streaming import ingest


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_merge_stopped_before_the_switch_loses_nothing(spark, sf0001, tmp_path, monkeypatch):
    videos, staged = Tables(spark, sf0001).raw_videos, str(tmp_path / "staged")
    videos = videos.where("ingested_date >= date'2025-12-15'")
    early = F.col("_loaded_at") < F.lit("2025-12-22").cast("timestamp")
    assert ingest.read_staged_videos(spark, staged).count() == 0
    ingest.merge_staged_videos(videos.where(early), staged)
    before = stg_videos(videos.where(early))
    assert same_rows(ingest.read_staged_videos(spark, staged), before)
    switch = pointer.switch

    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(pointer, "switch", stopped)
    with pytest.raises(KeyboardInterrupt):
        ingest.merge_staged_videos(videos, staged)
    assert same_rows(ingest.read_staged_videos(spark, staged), before)
    monkeypatch.setattr(pointer, "switch", switch)
    for _ in range(2):  # a micro-batch may be repeated
        ingest.merge_staged_videos(videos.where(~early), staged)
        assert same_rows(ingest.read_staged_videos(spark, staged), stg_videos(videos))


def test_the_stream_refuses_a_table_that_batches_were_loaded_into(spark, sf0001, tmp_path):
    landing, raw = str(tmp_path / "landing"), str(tmp_path / "raw")
    search = Tables(spark, sf0001).raw_search
    raw_batch_sink(search.where(F.col("ingested_date") == search.agg(F.max("ingested_date")).first()[0]), landing, "search")
    load_batches(spark, landing, raw, ("search",))
    with pytest.raises(RuntimeError, match="did not write"):
        ingest.incremental_ingest(spark, landing, raw, str(tmp_path / "checkpoints"), ("search",))


def test_a_large_merge_is_cut_into_ranges_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "RANGE_ROWS", 100, raising=False)
    day, loaded = date(2025, 12, 1), datetime(2025, 12, 2)
    rows = spark.createDataFrame([(f"v{i}", None, None, None, day, loaded) for i in range(1200)], RAW_VIDEO_SCHEMA)
    staged = str(tmp_path / "staged")
    for part in (rows.where("id < 'v5'"), rows):
        ingest.merge_staged_videos(part, staged)
    merged = ingest.read_staged_videos(spark, staged)
    files = merged.groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first()
    assert files[0] < 200 and files[1] == 1200


def test_ranges_are_dealt_out_without_reading_the_rows_for_a_sample(spark, monkeypatch):
    monkeypatch.setattr(staging, "RANGE_ROWS", 100)
    days = [None, date(2025, 12, 1), date(2025, 12, 2)]
    keys = [(days[i % 3], None if i % 50 == 0 else f"v{i % 400}") for i in range(1500)]
    rows = spark.createDataFrame(keys, "ingested_date date, video_id string")
    dealt = staging.in_ranges(rows, ["ingested_date", "video_id"], staging.rows_per_date(rows))
    assert "rangepartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    dealt = dealt.withColumn("task", F.spark_partition_id())
    tasks = dealt.groupBy("ingested_date", "video_id").agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("rows"))
    assert tasks.agg(F.max("tasks"), F.sum("rows")).first() == (1, 1500)  # a key stays together
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] < 200
    unknown = staging.in_ranges(rows, ["ingested_date", "video_id"], {days[1]: 500})
    assert unknown.count() == 1500  # rows of a date that was not counted are kept
