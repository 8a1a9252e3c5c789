"""Batch landing is write-once and exact; the rebuild's gate blocks later layers on broken staging."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vitrine.operators import staging
from vitrine.plans.layers import Layers
from vitrine.plans.transform import rebuild_landed_and_complete, run_daily_transform
from vitrine.session import scratch_path
from vitrine.sources.batches import BatchExistsError, load_batches, raw_batch_scan, raw_batch_sink
from vitrine.sources.fs import FileSystem
from vitrine.sources.pages import flatten_response_pages
from vitrine.sources.schemas import RAW_VIDEO_SCHEMA
from vitrine.sources.tables import Tables


def test_sink_round_trip_refuses_existing_and_reads_missing_as_empty(spark, sf0001):
    videos = Tables(spark, sf0001).raw_videos
    root = scratch_path(spark, "test-landing")
    manifest = raw_batch_sink(videos, root, "videos")
    assert manifest.agg(F.sum("row_count")).first()[0] == videos.count()
    day = videos.agg(F.max("ingested_date")).first()[0]
    back = raw_batch_scan(spark, root, "videos", day)
    want = videos.where(F.col("ingested_date") == day)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    with pytest.raises(BatchExistsError):
        raw_batch_sink(videos.where(F.col("ingested_date") == day), root, "videos")
    assert raw_batch_scan(spark, root, "videos", "1999-01-01").count() == 0
    assert raw_batch_scan(spark, root, "videos", "1999-01-01").schema == RAW_VIDEO_SCHEMA
    empty = raw_batch_sink(videos.limit(0), scratch_path(spark, "test-empty"), "videos")
    assert empty.count() == 0
    with pytest.raises(ValueError):
        raw_batch_sink(videos, root, "comments")


def test_loading_twice_doubles_the_raw_table(spark, sf0001):
    t = Tables(spark, sf0001)
    landing, raw = scratch_path(spark, "test-landing"), scratch_path(spark, "test-raw")
    raw_batch_sink(t.raw_search, landing, "search")
    first = load_batches(spark, landing, raw, ("search",))
    second = load_batches(spark, landing, raw, ("search",))
    n = t.raw_search.count()
    assert first.select("total_rows").distinct().first()[0] == n
    assert second.select("total_rows").distinct().first()[0] == 2 * n
    with pytest.raises(ValueError):
        load_batches(spark, landing, raw, ("comments",))


def test_gate_blocks_later_layers_on_a_failing_staging_check(spark, sf0001, tmp_path):
    # A copy of the smallest tables in which every channel title is missing.
    src = Tables(spark, sf0001)
    folder = str(tmp_path / "broken")
    for name in ("raw_videos", "raw_search", "brand_catalog"):
        src.read(name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    broken = src.raw_channels.withColumn("snippet", F.col("snippet").withField("title", F.lit(None).cast("string")))
    broken.write.parquet(os.path.join(folder, "raw_channels.parquet"))
    result = run_daily_transform(Tables(spark, folder), str(tmp_path / "out"))
    status = {r["table_name"]: r["status"] for r in result.status.collect()}
    assert status["stg_channels"] == "built" and status["creator_profiles"] == "skipped"
    checks = result.checks.collect()
    assert len(checks) == 32
    failed = [r for r in checks if r["passed"] is False]
    assert ("stg_channels", "channel_title") in {(r["table_name"], r["column_name"]) for r in failed}
    assert all(r["failures"] is None for r in checks if r["layer"] != "staging")


def test_clean_staging_builds_every_table_and_checks_marts(spark, sf0001, tmp_path):
    # A copy of the smallest tables with keyless and untitled rows removed, so staging passes.
    src = Tables(spark, sf0001)
    folder = str(tmp_path / "clean")
    src.raw_videos.where(F.col("snippet.channelId").isNotNull() & F.col("snippet.title").isNotNull()).write.parquet(
        os.path.join(folder, "raw_videos.parquet")
    )
    src.raw_channels.where(F.col("snippet.title").isNotNull()).write.parquet(os.path.join(folder, "raw_channels.parquet"))
    src.raw_search.where(F.col("snippet.channelId").isNotNull()).write.parquet(os.path.join(folder, "raw_search.parquet"))
    src.brand_catalog.write.parquet(os.path.join(folder, "brand_catalog.parquet"))
    out = str(tmp_path / "out")
    first = run_daily_transform(Tables(spark, folder), out)
    assert {r["status"] for r in first.status.collect()} == {"built"}
    checks = first.checks.collect()
    assert len(checks) == 32 and all(r["failures"] is not None for r in checks)
    assert [r for r in checks if r["check_name"] == "range"][0]["passed"] is True
    again = run_daily_transform(Tables(spark, folder), out)
    assert sorted(map(tuple, first.status.collect())) == sorted(map(tuple, again.status.collect()))


def test_complete_records_pass_the_gate_that_landed_ones_fail(spark, sf001, tmp_path):
    result = rebuild_landed_and_complete(Tables(spark, sf001), str(tmp_path))
    status = {(r["run"], r["table_name"]): r for r in result.status.collect()}
    assert len(status) == 18 and result.status.columns == ["run", "table_name", "status", "row_count"]
    assert status["landed", "creator_profiles"]["status"] == "skipped"
    assert all(r["status"] == "built" and r["row_count"] > 0 for (run, _), r in status.items() if run == "complete")
    checks = result.checks.collect()
    assert len(checks) == 64
    assert all(r["passed"] for r in checks if r["run"] == "complete" and r["layer"] == "staging")
    assert all(r["failures"] is None for r in checks if r["run"] == "landed" and r["layer"] != "staging")
    assert all(r["failures"] is not None for r in checks if r["run"] == "complete")


def test_rebuild_with_an_empty_search_table(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    tables.__dict__["raw_search"] = tables.raw_search.limit(0)
    result = run_daily_transform(tables, str(tmp_path / "rebuilt"))
    assert result.status.count() == 9 and result.checks.count() == 32


def test_quarantine_takes_bodies_with_text_after_them(spark):
    bodies = [(1, '{"items": []}'), (2, '{"items": []} xyz'), (3, ""), (4, '{"items": [{"id": "v"}]}'), (5, "{}, {}")]
    bodies.append((6, '{"kind": "a", "kind": "b", "items": [{"id": "old", "id": "new"}]}'))
    pages = spark.createDataFrame([(i, "videos", b) for i, b in bodies], "page_id long, endpoint string, body string")
    items, quarantine = flatten_response_pages(pages)
    assert sorted((r["page_id"], r["video_id"]) for r in items.collect()) == [(4, "v"), (6, "new")]
    assert sorted(r["page_id"] for r in quarantine.collect()) == [2, 3, 5]


def test_a_batch_folder_that_appears_meanwhile_is_left_alone(spark, tmp_path):
    for name in ("new", "old"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text(name)
    fs = FileSystem(spark, str(tmp_path))
    assert not fs.move_new(str(tmp_path / "new"), str(tmp_path / "old"))
    assert (tmp_path / "old" / "part").read_text() == "old"
    assert fs.move_new(str(tmp_path / "new"), str(tmp_path / "free")) and (tmp_path / "free" / "part").read_text() == "new"


def test_a_large_staging_table_is_sorted_in_ranges_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(staging, "RANGE_ROWS", 100, raising=False)
    day, loaded = date(2025, 12, 1), datetime(2025, 12, 2)
    rows = spark.createDataFrame([(f"v{i % 1200}", None, None, None, day, loaded) for i in range(1500)], RAW_VIDEO_SCHEMA)
    staged = staging.stg_videos(rows, ranged=True)
    sizes = staged.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] < 200 and sizes[1] == 1200


def test_rebuilt_tables_are_stored_with_strong_compression(spark, sf0001, tmp_path):
    result = run_daily_transform(Tables(spark, sf0001), str(tmp_path))
    assert all(f.endswith(".zstd.parquet") for table in result.tables.values() for f in table.inputFiles())


def test_a_known_latest_date_is_not_looked_up_in_the_table(spark, sf0001):
    layers = Layers(Tables(spark, sf0001))
    want, staged = layers.latest_videos, layers.stg_videos
    given = Layers(Tables(spark, sf0001))
    given.use("stg_videos", staged, staged.agg(F.max("ingested_date")).first()[0])
    for frame in (given.latest_videos, spark.range(1).select(given.as_of)):
        assert "subquery" not in frame._jdf.queryExecution().executedPlan().toString().lower()
    assert given.latest_videos.exceptAll(want).count() == 0 and want.exceptAll(given.latest_videos).count() == 0
    assert spark.range(1).select(given.as_of).first() == spark.range(1).select(layers.as_of).first()


def test_noted_counts_are_those_of_the_written_tables(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    last = tables.raw_videos.agg(F.max("ingested_date")).first()[0] + timedelta(days=3)
    # Repeated rows, rows without a key, and a later snapshot that is incomplete; made up for this test.
    odd = spark.createDataFrame([(i, None, None, None, last, datetime(2026, 1, 5)) for i in ("v", "v", None)], RAW_VIDEO_SCHEMA)
    result = rebuild_landed_and_complete(tables.replaced(raw_videos=tables.raw_videos.unionByName(odd)), str(tmp_path))
    status = {f"{r['run']}/{r['table_name']}": r["row_count"] for r in result.status.collect() if r["status"] == "built"}
    assert status == {name: df.count() for name, df in result.tables.items()}
    assert result.tables["landed/stg_videos"].where(F.col("ingested_date") == last).count() == 1
    run_time = result.as_of.cast("date") == F.date_add(F.lit(last), 1)
    assert spark.range(1).select(run_time).first()[0]


def test_a_load_parses_each_landed_file_once_and_counts_odd_rows_by_batch(spark, tmp_path):
    # Landed lines made up for this test: repeats, rows without key or date, a broken line, a date of another batch, blank lines.
    row, lost = '{"_keyword": "a", "ingested_date": "2025-12-%02d"}', '{"_keyword": "a"}'
    for day in range(1, 31):
        folder = tmp_path / "landing" / "search" / "beauty" / f"2025-12-{day:02d}"
        folder.mkdir(parents=True)
        for part in range(day % 4):
            lines = [row % day] * day + [lost, '{"_keyword": ', row % 31, ""]
            (folder / f"part-{part}.json").write_text("\n".join(lines))
    before = jobs(spark)
    loaded = load_batches(spark, str(tmp_path / "landing"), str(tmp_path / "raw"), ("search",))
    assert jobs(spark) - before <= 4  # one to write; the schema and the size of the table take three
    want = {date(2025, 12, d): (d + 3) * (d % 4) for d in range(1, 31) if d % 4}
    assert {r["ingested_date"]: r["rows_loaded"] for r in loaded.collect()} == want
    assert {r["total_rows"] for r in loaded.collect()} == {sum(want.values())}
    one = load_batches(spark, str(tmp_path / "landing"), str(tmp_path / "raw"), ("search",), run_date="2025-12-03")
    assert list(map(tuple, one.collect())) == [("search", date(2025, 12, 3), 18, sum(want.values()) + 18)]
    empty = load_batches(spark, str(tmp_path / "landing"), str(tmp_path / "raw"), ("search",), run_date="2025-12-04")
    assert empty.count() == 0


def jobs(spark) -> int:
    """How many jobs the session has started outside of job groups."""
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup())
