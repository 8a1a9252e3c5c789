"""Missed and late snapshots are repaired from stored pages once; landed rows stay as they are. All records are made up."""

import json
from datetime import date, datetime, timezone

import pytest

from vitrine.operators.staging import stg_search, stg_videos
from vitrine.plans.repair import repair_snapshots
from vitrine.sources.schemas import RAW_SCHEMAS


def at(day, hour=6):
    return datetime(2025, 10, day, hour, tzinfo=timezone.utc)


def video(id_, views, day, landed):
    return (id_, ("c", id_, None, None, None, None, None), None, (str(views), None, None), date(2025, 10, day), at(landed))


def hit(id_, topic, day, landed):
    return ((None, id_), topic, ("c", id_, None, None), date(2025, 10, day), at(landed))


def item(id_, views=None, **more):
    return {"id": id_, "snippet": {"channelId": "c", "title": "new"}, "statistics": {"viewCount": views}} | more


# The 2nd landed late, on the 3rd nothing landed.
VIDEOS = [video("a", 1, 1, 2), video("a", 99, 2, 9), video("b", 98, 2, 9), video("a", 4, 4, 5), (None, None, None, None, date(2025, 10, 4), at(5))]
HITS = [hit("a", "red", 1, 2), hit("a", "red", 3, 4)]
PAGES = [
    (1, "videos", "id=a", at(3), [item("a", "20"), item("a", 21), item(None, 5)]),
    (2, "videos", "id=a", at(3, 7), [item("a", 15.0), item("a", None)]),
    (2, "videos", "id=a", at(3, 7), [item("a", 15.0), item("a", None)]),
    (3, "videos", "id=a", at(4), [item("a", "30", contentDetails={"duration": "PT1M"}), item("c")]),
    (4, "videos", "id=a", at(2), [item("a", 7)]),
    (5, "videos", "id=a", at(28), [item("a", 7)]),
    (6, "search", "type=video&q=red&q=x ", at(3), [item({"kind": "k", "videoId": "s"})]),
    (7, "search", "type=video", at(3), [item({"videoId": "t"})]),
]
WANT = [
    ("search", date(2025, 10, 2), "red&q=x ", "s", None, False),
    ("videos", date(2025, 10, 2), None, "a", 15, True),
    ("videos", date(2025, 10, 3), None, "a", 30, False),
    ("videos", date(2025, 10, 3), None, "c", None, False),
]


@pytest.fixture()
def root(spark, tmp_path):
    for entity, rows in (("videos", VIDEOS), ("search", HITS)):
        spark.createDataFrame(rows, RAW_SCHEMAS[entity]).write.partitionBy("ingested_date").parquet(str(tmp_path / f"raw_{entity}"))
    return tmp_path


def pages(spark, given=PAGES):
    rows = [(*p[:4], 200, json.dumps({"items": p[4]})) for p in given]
    return spark.createDataFrame([*rows, (9, "videos", "", at(3), 200, "{")], "page_id long, endpoint string, request string, fetched_at timestamp, http_status int, body string")


def rows(spark, root, entity):
    names = RAW_SCHEMAS[entity].names
    return sorted(map(str, spark.read.parquet(str(root / f"raw_{entity}")).select(names).collect()))


def test_repairs_are_appended_once(spark, root):
    before = {e: rows(spark, root, e) for e in ("videos", "search")}
    assert sorted(map(tuple, repair_snapshots(spark, pages(spark), str(root)).collect()), key=str) == sorted(WANT, key=str)
    after = {e: rows(spark, root, e) for e in before}
    assert all(set(before[e]) <= set(after[e]) for e in before)
    assert {e: len(after[e]) - len(before[e]) for e in before} == {"videos": 3, "search": 1}
    assert sorted(map(tuple, repair_snapshots(spark, pages(spark), str(root)).collect()), key=str) == sorted(WANT, key=str)
    assert {e: rows(spark, root, e) for e in before} == after


def test_staging_prefers_repaired_rows(spark, root):
    repair_snapshots(spark, pages(spark), str(root))
    staged = stg_videos(spark.read.parquet(str(root / "raw_videos"))).collect()
    assert {(r["video_id"], r["ingested_date"].day): r["view_count"] for r in staged} == {
        ("a", 1): 1, ("a", 2): 15, ("b", 2): 98, ("a", 3): 30, ("c", 3): None, ("a", 4): 4,
    }
    assert {r["duration_iso"] for r in staged if r["ingested_date"].day == 3} == {"PT1M", None}
    assert ("s", "red&q=x ") in {(r["video_id"], r["topic"]) for r in stg_search(spark.read.parquet(str(root / "raw_search"))).collect()}


def test_pages_found_later_add_only_their_own_records(spark, root):
    repair_snapshots(spark, pages(spark, PAGES[:1]), str(root))
    few = len(rows(spark, root, "videos"))
    repair_snapshots(spark, pages(spark), str(root))
    assert len(rows(spark, root, "videos")) == few + 2
    assert repair_snapshots(spark, pages(spark, []), str(root)).count() == 0
