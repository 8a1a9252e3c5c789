"""Published responses hold what the reports return, and a new version replaces the old one as a whole."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.plans import publish, reports
from vitrine.plans.layers import Layers
from vitrine.sources import pointer
from vitrine.sources.tables import Tables


@pytest.fixture(scope="module")
def site(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("site"))
    items = publish.publish_api_results(reports.layers(spark, sf001), root, page=7).collect()
    responses = defaultdict(list)
    for r in publish.published(spark, root).collect():
        responses[r["route"]].append(json.loads(r["document"]))
    return root, items, responses


def test_items_are_those_of_the_reports(spark, sf001, site):
    ids = defaultdict(dict)
    for r in site[1]:
        assert r["position"] not in ids[r["route"], r["subject"]]
        ids[r["route"], r["subject"]][r["position"]] = r["item_id"]
    wanted = {
        (publish.CREATORS, None): (reports.creator_leaderboard, "channel_id"),
        (publish.CATEGORIES, None): (reports.latest_category_demand, "topic"),
        (publish.TRENDING, None): (reports.trending_ranking, "topic"),
        (publish.BRANDS, None): (reports.brand_totals, "brand_name"),
    }
    for key, (report, item) in wanted.items():
        assert ids[key] == {r["position"]: r[item] for r in report(spark, sf001).collect()}
    boards = defaultdict(dict)
    for r in reports.topic_creator_leaderboards(spark, sf001).collect():
        boards[publish.CATEGORY_CREATORS, r["topic"]][r["position"]] = r["channel_id"]
    assert boards == {k: v for k, v in ids.items() if k[0] == publish.CATEGORY_CREATORS}
    top = reports.creator_lookup(spark, sf001).first()["channel_id"]
    assert ids[publish.CREATOR, top] == {r["rank"]: r["video_id"] for r in reports.creator_recent_videos(spark, sf001).collect()}


def test_documents_list_the_items_in_pages(spark, sf001, site):
    _, items, responses = site
    for route in (publish.CREATORS, publish.CATEGORIES, publish.TRENDING, publish.BRANDS, publish.CATEGORY_CREATORS):
        found = [(d["subject"], i["position"]) for d in responses[route] for i in d["items"]]
        assert sorted(found, key=str) == sorted([(r["subject"], r["position"]) for r in items if r["route"] == route], key=str)
        assert all(len(d["items"]) <= 7 and [i["position"] for i in d["items"]] == sorted(i["position"] for i in d["items"]) for d in responses[route])
    all_topics = {r["topic"] for r in reports.stg_search(spark, sf001).select("topic").distinct().collect()}
    lists = {d["subject"]: d["items"] for d in responses[publish.CATEGORY_CREATORS]}
    assert set(lists) == all_topics
    assert set(responses[publish.CREATORS][0]["items"][0]) == set(reports.creator_leaderboard(spark, sf001).columns)
    assert all(d["videos"] for d in responses[publish.CREATOR])


def test_a_list_without_items_has_an_empty_page(spark):
    items = spark.createDataFrame([("r", "a", i, '{"x":%d}' % i) for i in (2, 3, 1)], "route string, subject string, position int, item string")
    lists = spark.createDataFrame([("r", "a"), ("r", 'b"'), ("s", None)], "route string, subject string")
    got = sorted(r["document"] for r in publish.list_documents(items, lists, 2).collect())
    assert [json.loads(d) for d in got] == [
        {"subject": "a", "page": 1, "items": [{"x": 1}, {"x": 2}]},
        {"subject": "a", "page": 2, "items": [{"x": 3}]},
        {"subject": 'b"', "page": 1, "items": []},
        {"subject": None, "page": 1, "items": []},
    ]


def test_a_rerun_replaces_everything_at_once(spark, sf0001, site, monkeypatch):
    root, _, responses = site
    tables = Tables(spark, sf0001)
    count = lambda: publish.published(spark, root).count()
    before, switch = count(), pointer.switch

    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(pointer, "switch", stopped)
    with pytest.raises(KeyboardInterrupt):
        publish.publish_api_results(Layers(tables.replaced(brand_catalog=tables.brand_catalog.limit(0))), root)
    assert count() == before == sum(map(len, responses.values()))
    monkeypatch.setattr(pointer, "switch", switch)
    items = publish.publish_api_results(Layers(tables.replaced(brand_catalog=tables.brand_catalog.limit(0))), root)
    assert items.where(F.col("route") == publish.BRANDS).count() == 0
    brands = publish.published(spark, root).where(F.col("route") == publish.BRANDS).collect()
    assert [json.loads(r["document"])["items"] for r in brands] == [[]]
