"""Vector search against all products, shards of even size, and mixes that reach their targets."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import kd_shards, mixing, segment_search


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-30, 30, (300, 24))
    vectors[50:120] = vectors[3]  # many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (None, [1] * 24, "x"), (901, [1, None], "x"), (902, [], "x")]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, score string")
    got = [tuple(r) for r in segment_search.top_k(frame.where("id % 20 = 0"), frame, 7).collect()]
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(got) == sorted(want)


def documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 400)) + str(i % 90), rng.choice(["a", "a", "b", "c", None])) for i in range(400)]
    return spark.createDataFrame(rows + [(7, None, "a"), (7, None, "a"), (None, "x y", "é")], "doc_id long, text string, source string")


def test_shards_have_even_bytes_and_gapless_slots(spark):
    got = kd_shards.kd_shards(documents(spark), 6, {"length": F.length("text")}).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == 403 and len(sizes) == 6
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_reaches_targets_without_repeating_too_often(spark):
    docs = documents(spark)
    got = mixing.mix_amounts(docs, block_words=16).collect()
    assert len(got) == 403 and all(r["taken"] <= 3 * r["size"] for r in got)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - key[1]) <= 0.02 * key[1] + 32 for key, n in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_amounts(docs, block_words=16).collect()))
    words = sum(len((r["text"] or "").split()) for r in mixing.mixed_documents(docs, block_words=16).collect())
    assert abs(words - sum(taken.values())) <= 64


def test_mixed_texts_are_passages_of_their_documents(spark):
    rows = [(i, " ".join(f"{i}.{n}" for n in range(300)), "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {i: f" {text} " for i, text, _ in rows}
    got = mixing.mixed_documents(docs, block_words=16).collect()
    assert len({r["doc_id"] for r in got}) < len(got)
    assert all(f" {r['text']} " in texts[r["doc_id"]] for r in got)
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix_amounts(docs, block_words=16).collect()}
    assert sum(len(r["text"].split()) for r in got) == sum(taken.values())
