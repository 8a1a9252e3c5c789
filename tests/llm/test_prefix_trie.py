"""The trie equals one built conversation by conversation in plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from vitrine.llm import prefix_trie as pt


def by_hand(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return sorted(out, key=str)


def trie_of(spark, conversations):
    turns = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in pt.prefix_trie(pt.ordered_turns(frame), ids).collect()), key=str)


def conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "é" * 50), ("assistant", ""), ("", "hi"), ("system", "be brief")]
    made = {i * 37_000: [rng.choice(turns[: rng.choice((1, 2, 5))]) for _ in range(rng.randint(0, 7))] for i in range(-5, n)}
    return made | {10**7 + i: turns[:3] for i in range(n)}  # a third to a half of all are the same


@pytest.mark.parametrize("paths", [1, 2, 7, 20_000])
def test_equals_a_trie_of_dictionaries(spark, monkeypatch, paths):
    monkeypatch.setattr(pt, "BLOCK_PATHS", paths)
    monkeypatch.setattr(pt, "IDS", 1 << 10)
    made = conversations(paths, 150)
    assert trie_of(spark, made) == by_hand(made)


def test_one_conversation_none_and_no_turns(spark):
    assert trie_of(spark, {}) == []
    for made in ({5: []}, {5: [("user", "a"), ("user", "b")]}, {5: [], 6: []}):
        assert trie_of(spark, made) == by_hand(made)


def test_a_long_conversation_and_odd_rows(spark):
    made = {1: [("user", str(i)) for i in range(90)], 2: [("user", str(i)) for i in range(60)]}
    assert trie_of(spark, made) == by_hand(made)
    rows = [(1, None, None, "a"), (1, 2, "user", None), (1, 2, "user", None), (None, 1, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((tuple(r) for r in pt.prefix_trie(pt.ordered_turns(frame)).collect()), key=str)
    assert got == by_hand({1: [("", "a"), ("user", ""), ("user", "")]})
