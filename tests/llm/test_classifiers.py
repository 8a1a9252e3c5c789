"""Toxicity and quality models on held-out texts, and the ordinal fit on data drawn from its own model."""

import random

import numpy as np

from vitrine.llm import lsa_quality, toxicity


def made_up(n, seed):
    """Made-up documents: every sixth is toxic, every fifth is symbol junk."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(["an", "the", "or", "is", "ing", "to"], k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(40, 200))
        toxic, good = i % 6 == 0, i % 5 != 0
        for _ in range(rng.randint(3, 15) * toxic):
            words[rng.randrange(len(words))] = rng.choice(["vilename", "vilenames", "slurword"])
        rows.append((i, " ".join(w if good else w + rng.choice(["***", "###", "&&&"]) for w in words), int(toxic), int(good)))
    return rows


def frames(spark, rows):
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, "one"), (-3, "the " * 60_000), (0, rows[0][1])], "doc_id long, text string")
    return data.select("doc_id", "text").unionByName(odd), data.select("doc_id", "toxic", "quality")


def test_toxic_texts_are_found_and_others_left_alone(spark):
    rows = made_up(600, 1)
    docs, labels = frames(spark, rows)
    model = toxicity.fit_severity(docs, labels, usable="key % 4 != 0")
    got = toxicity.with_severity(docs, model).select("doc_id", "severity.*").collect()
    assert len(got) == 605
    found = {r["doc_id"]: r["toxic"] >= 0.2 for r in got if r["doc_id"] is not None and r["doc_id"] >= 0 and r["doc_id"] % 4 == 0}
    wrong = sum(found[i] != bool(t) for i, _, t, _ in rows if i in found)
    assert wrong <= 2
    assert all(0 <= r["toxic"] <= r["grade"] <= 2 for r in got)


def test_quality_is_learnt_from_how_texts_look(spark):
    rows = made_up(600, 2)
    docs, labels = frames(spark, rows)
    vote = lsa_quality.fit_quality(docs, labels, usable="key % 4 != 0")
    got = lsa_quality.with_quality(docs, vote, name="score").select("doc_id", "score").collect()
    assert len(got) == 605 and all(0 <= r["score"] <= 1 for r in got)
    found = {r["doc_id"]: r["score"] >= 0.3 for r in got if r["doc_id"] is not None and r["doc_id"] >= 0 and r["doc_id"] % 4 == 0}
    assert sum(found[i] != bool(q) for i, _, _, q in rows if i in found) <= 2


def test_without_labels_nothing_is_toxic_and_scores_are_zero(spark):
    docs, labels = frames(spark, made_up(12, 3))
    none = labels.limit(0)
    assert toxicity.with_severity(docs, toxicity.fit_severity(docs, none)).where("severity.toxic > 0").count() == 0
    assert lsa_quality.with_quality(docs, lsa_quality.fit_quality(docs, none)).where("quality_score > 0").count() == 0
    assert toxicity.with_severity(docs.limit(0), toxicity.fit_severity(docs, labels)).count() == 0


def test_ordinal_fit_recovers_its_own_model():
    rng = np.random.default_rng(1)
    weights, thresholds = np.array([2.0, -1.0, 0.0]), np.array([0.5, 2.5])
    x = rng.random((20_000, 3)) * 2
    grades = (x @ weights + rng.logistic(size=len(x)) > thresholds[:, None]).sum(axis=0)
    rows, columns = np.divmod(np.arange(x.size), 3)
    got, cuts = toxicity.fit_ordinal(rows, columns, x.ravel(), grades, 3)
    assert np.allclose(got, weights, atol=0.15) and np.allclose(cuts, thresholds, atol=0.2)
