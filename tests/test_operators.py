"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from vitrine.functions.ranking import global_position
from vitrine.functions.text import content_text, contains_any, normalise_handle
from vitrine.operators.matching import match_terms
from vitrine.operators.signals import channel_baseline, lower_median
from vitrine.sources.pages import flatten_response_pages


def _brute_lower_median(values):
    s = sorted(values)
    return s[math.ceil(len(s) / 2) - 1]


def test_lower_median_matches_brute_force_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    groups = {"hot": 3000, "a": 1, "b": 2, "c": 4, None: 5, "neg": 7, "ties": 9}
    for key, n in groups.items():
        for _ in range(n):
            if key == "neg":
                v = rng.randint(-50, 50)
            elif key == "ties":
                v = 10
            else:
                v = int(10 ** rng.uniform(0, 9))
            rows.append((key, v))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: (r["median"], r["n"], r["mean"]) for r in lower_median(df, "k", "v").collect()}
    for key in groups:
        vals = [v for k, v in rows if k == key and v is not None]
        med, n, mean = got[key]
        assert med == _brute_lower_median(vals), key
        assert n == len(vals)
        assert mean == pytest.approx(sum(vals) / len(vals))


def test_lower_median_even_count_takes_lower_middle(spark):
    df = spark.createDataFrame([("x", 10), ("x", 20), ("x", 30), ("x", 40)], "k string, v long")
    assert lower_median(df, "k", "v").first()["median"] == 20


def test_baseline_window_bounds(spark):
    as_of = dt.datetime(2026, 6, 30, 8, 0, tzinfo=dt.timezone.utc)

    def ts(*parts):
        return dt.datetime(*parts, tzinfo=dt.timezone.utc)

    rows = [
        ("v1", "A", ts(2026, 5, 31, 8, 0), 300),  # exactly at the cutoff: kept
        ("v2", "A", ts(2026, 5, 31, 7, 59), 999),  # just before: dropped
        ("v3", "A", ts(2026, 7, 5), 100),  # after the run time: kept (no upper bound)
        ("v4", "A", ts(2026, 6, 10), None),  # unknown views: dropped
        ("v5", "B", ts(2026, 6, 10), 0),  # zero views count
    ]
    latest = spark.createDataFrame(rows, "video_id string, channel_id string, published_at timestamp, view_count long")
    got = {r["channel_id"]: tuple(r)[1:] for r in channel_baseline(latest, as_of).collect()}
    assert got == {"A": (100, 2, 200.0), "B": (0, 1, 0.0)}


def test_global_position_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(f"c{i:04d}", rng.choice([0.1, 0.5, 0.9, None])) for i in range(500)] + [(None, 0.5)]
    df = spark.createDataFrame(rows, "channel_id string, score double").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("channel_id").asc_nulls_last()]
    got = [(r["position"], r["channel_id"]) for r in global_position(df, order).collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_matching_is_the_same_in_blocks_of_any_size(spark):
    docs = spark.createDataFrame(
        [
            ("d1", "nota notalar"),
            ("d2", "pure 100% cilt"),
            ("d3", "skin_lab ve skinxlab"),
            ("d4", "l’oréal değil l'oréal"),
            ("d5", "a"),
            ("d6", ""),
        ],
        "doc string, text string",
    )
    terms = spark.createDataFrame(
        [("nota",), ("pure 100%",), ("skin_lab",), ("l'oréal",), ("a",), ("ab",), ("zzz",)], "term_key string"
    )
    brute = sorted((d, t) for d, text in docs.collect() for (t,) in terms.collect() if t in text)
    for block in (2, 3, 100):
        assert sorted((r["doc"], r["term_key"]) for r in match_terms(docs, terms, block).collect()) == brute


def test_a_large_catalogue_gives_the_same_pairs_as_a_small_one(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choices("abc 🙂é\n'", k=n))
    texts = [word(rng.randint(0, 60)) for _ in range(150)] + [None, "", "ab", "abc" * 3000]
    keys = sorted({word(rng.randint(1, 5)) for _ in range(300)} | {"abc", "🙂", "ab"})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc int, text string")
    # Some keys belong to two names.
    terms = spark.createDataFrame([(f"n{i}", k) for i, k in enumerate(keys + keys[:9])], "name string, term_key string")
    want = sorted((d, n) for d, text in enumerate(texts) if text for n, k in terms.collect() if k in text)
    for block in (150, 5000):
        assert sorted((r["doc"], r["name"]) for r in match_terms(docs, terms, block, few=10).collect()) == want


def test_text_folding_and_phrase_flags(spark):
    df = spark.createDataFrame(
        [("İndirim var", None), ("FİYATI", "yok"), ("blink", "x"), (None, "sponsor"), ("Reklam", "trendyol link")],
        "title string, description string",
    )
    text = content_text(F.col("title"), F.col("description"))
    got = df.select(
        contains_any(text, ("indirim",)).alias("indirim"),
        contains_any(text, ("fiyatı",)).alias("fiyati"),
        contains_any(text, ("link",)).alias("link"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, False, False),
        (False, False, False),
        (False, False, True),
        (None, None, None),
        (False, False, True),
    ]


def test_handle_normalisation(spark):
    df = spark.createDataFrame([(" @@KozmoVitrin ",), ("kozmovitrin",), ("\t@Glow\n",)], "h string")
    assert [r[0] for r in df.select(normalise_handle(F.col("h"))).collect()] == ["kozmovitrin", "kozmovitrin", "glow"]


def test_flatten_response_pages(spark):
    # Response bodies made up for the test, including a truncated one and an error body.
    page1 = (
        '{"items": [{"id": "v1", "snippet": {"channelId": "c1", "title": "t", '
        '"publishedAt": "2025-11-08T13:04:27Z"}, "statistics": {"viewCount": 12, "likeCount": "5"}, '
        '"contentDetails": {"duration": "PT1M"}}, {"id": "v2"}]}'
    )
    pages = spark.createDataFrame(
        [
            (1, "videos", page1),
            (1, "videos", page1),
            (2, "search", '{"items": [{"id": {"kind": "video", "videoId": "v3"}, "snippet": {"channelId": "c3"}}]}'),
            (3, "videos", '{"error": {"code": 403}}'),
            (4, "videos", '{"items": []}'),
            (5, "videos", '{"items": [{"id": "v9"'),
        ],
        "page_id long, endpoint string, body string",
    )
    items, quarantine = flatten_response_pages(pages)
    got = sorted(tuple(r) for r in items.select("page_id", "item_pos", "video_id", "view_count", "like_count", "has_content_details").collect())
    assert got == [(1, 0, "v1", 12, 5, True), (1, 1, "v2", None, None, False), (2, 0, "v3", None, None, False)]
    assert [r[0] for r in quarantine.collect()] == [5]
    first = items.where(F.col("video_id") == "v1").first()
    assert first["published_at"] == dt.datetime(2025, 11, 8, 13, 4, 27)


def test_grouped_position_matches_sorting_with_a_hot_group(spark):
    from vitrine.functions.ranking import grouped_position

    rng = random.Random(11)
    rows = [("hot", f"c{i:05d}", rng.choice([0.2, 0.4, None])) for i in range(2000)]
    rows += [(g, f"c{i:05d}", rng.random()) for g in ("a", "b") for i in range(5)] + [(None, "z", 0.1), (None, "y", 0.1)]
    df = spark.createDataFrame(rows, "g string, channel_id string, score double").repartition(9)
    order = [F.col("score").desc_nulls_last(), F.col("channel_id").asc()]
    got = sorted((r["g"] or "", r["position"], r["channel_id"]) for r in grouped_position(df, ["g"], order).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        want += [(g or "", i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_rows_that_differ_by_a_microsecond_conflict(spark):
    from vitrine.operators.quality import _duplicate_counts

    times = "timestamp'2025-01-01 00:00:00.000001'", "timestamp'2025-01-01 00:00:00.000002'"
    rows = spark.sql(" union all ".join(f"select 'a' as id, date'2025-01-01' as ingested_date, {t} as _loaded_at" for t in times))
    got = _duplicate_counts(rows, "videos", [F.col("id"), F.col("ingested_date")]).first()
    assert (got["total_rows"], got["exact_repeats"], got["conflicting_keys"]) == (2, 0, 1)
