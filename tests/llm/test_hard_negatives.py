"""Mined negatives equal those found by comparing every anchor with every row."""

import numpy as np
import pytest

from vitrine.llm import hard_negatives as hn

ROWS = "id long, label long, vector array<long>, score string"


def by_hand(rows, anchors, positives=5, negatives=3):
    """All rows that hard_negatives should return, from all inner products."""
    ids, labels, vectors = [r[0] for r in rows], [r[1] for r in rows], np.array([r[2] for r in rows])
    out = []
    for a in anchors:
        at = ids.index(a)
        ranked = sorted((-int(s), i, label) for s, i, label in zip(vectors @ vectors[at], ids, labels) if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == labels[at]][:positives]:
            fits = [r for r in ranked if r[2] != labels[at] and -50 * score <= -100 * r[0] <= -95 * score][:negatives]
            out += [(a, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(64, 16, 8192), (4, 3, 50)])
def test_equals_all_inner_products(spark, monkeypatch, sizes):
    for name, value in zip(("LEAF", "FANOUT", "TREE"), sizes):
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 60, (420, 6))
    vectors[30:90] = vectors[7]  # ties across labels
    labels = np.where(rng.random(420) < 0.4, 1, rng.integers(0, 5, 420))  # one label is frequent
    rows = [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(900, None, [1] * 6, "x"), (901, 1, None, "x"), (902, 1, [1, None, 1, 1, 1, 1], "x"), (903, 1, [], "x"), (None, 1, [9] * 6, "x")]
    odd += [(904, 1, [5000] * 7, "x"), rows[7]]  # another length; a repeated row
    frame = spark.createDataFrame(rows + odd, ROWS).repartition(3)
    got = hn.hard_negatives(frame, frame.where("id % 20 = 0 or id = 7 or id = 904"))
    assert sorted(map(tuple, got.collect())) == by_hand(rows, [*range(0, 420, 20), 7])


def test_empty_tables_and_anchors_without_matches(spark):
    none = spark.createDataFrame([], ROWS)
    assert hn.hard_negatives(none, none).count() == 0
    lone = spark.createDataFrame([(1, 1, [3, 4], ""), (2, 2, [3, 4], "")], ROWS)
    assert hn.hard_negatives(lone, lone).count() == 0


def test_scores_beyond_the_exact_range_of_doubles(spark):
    big = 1 << 27
    rows = [(1, 1, [big, 1]), (2, 1, [big, 3]), (3, 2, [big * 9 // 10, 2]), (4, 2, [big * 9 // 10, 3]), (5, 2, [big * 9 // 10, 1])]
    frame = spark.createDataFrame([(*r, "") for r in rows], ROWS)
    got = hn.hard_negatives(frame, frame.where("id = 1"))
    assert sorted(map(tuple, got.collect())) == by_hand(rows, [1])
    assert [r["negative_id"] for r in got.orderBy("rank").collect()] == [4, 3, 5]
