"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from vitrine.llm import simhash


def plain_fingerprint(text, shingle=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, ids, max_bits):
    """Smallest reachable id by comparing all pairs."""
    name = list(ids)
    values = np.array(prints, np.uint64)
    changed = True
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= max_bits) for v in values]
    while changed:
        changed = False
        for i, others in enumerate(near):
            low = min(name[j] for j in others)
            if low < name[i]:
                name[i], changed = low, True
    return name


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "GAMMA", "delta", "Éps", "zeta", "eta", "theta", "iota", "kappa"]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 120))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t\t"]).join(changed))
    texts += [None, "", " \n", "one", "one", "a b c d", "word " * 50_000, " ", "x" * 200_000]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids))), "doc_id long, text string, fingerprint string")
    got = {r[0]: (int(r[1], 16), r[2]) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in ids] == prints
    assert [got[i][1] for i in ids] == plain_groups(prints, ids, 4)


def test_groups_over_many_close_fingerprints(spark, monkeypatch):
    """Small leaves force the search across leaves; one crowd of close fingerprints and random ones around it."""
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 1, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(300)], np.uint64)
    chain = [int(centre[0]) ^ (2**64 - 1)]
    for step in range(12):
        chain.append(chain[-1] ^ (0b1111 << (4 * step)))
    values = np.unique(np.concatenate([centre ^ flips, rng.integers(0, 2**63, 300, dtype=np.uint64), np.array(chain, np.uint64)]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(frame, 4)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) == 0).count() == 0
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    got = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    want = plain_groups(values, list(range(len(values))), 4)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = sorted(simhash.near_duplicates(docs).collect(), key=str)
    assert len(rows) == 4 and [r["component_id"] for r in rows if r["doc_id"] == 3] == [3, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
