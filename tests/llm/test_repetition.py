"""Repetition counts against a plain count over word tuples."""

import random
import re
from collections import Counter

from vitrine.llm import repetition


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    shares = []
    chars = sum(map(len, words))
    for n in repetition.MAX_REPEATED:
        met, marked = set(), set()
        for i in range(len(words) - n + 1):
            gram = tuple(words[i : i + n])
            if gram in met:
                marked |= set(range(i, i + n))
            met.add(gram)
        shares.append(sum(len(words[i]) for i in marked) / max(chars, 1))
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed, shares


def test_counts_match_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a b", "a b c a b c", "é ü x\u0085y\n\n\r\né ü x\u0085y", "x " * 30_000, "y" * 100_000]
    for _ in range(150):
        words = rng.choices(["a", "bb", "ccc", "été", "#x*", "d|"] + [f"w{i}" for i in range(rng.choice([3, 40, 2000]))], k=rng.randint(1, 300))
        texts.append("".join(w + rng.choice(" \t\n  ") for w in words))
        texts.append("\n".join(rng.choices([f"line {i} of text" for i in range(20)], k=rng.randint(1, 30))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: r for r in repetition.repetition_rules(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:7] + texts[9:], 0):
        i = i if i < 7 else i + 2
        *counts, shares = plain(text)
        row = got[i]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")] == counts
        assert all(abs(row[f"repeated_{n}"] - s) < 1e-9 for n, s in zip(repetition.MAX_REPEATED, shares))
        assert not (row["kept"] and row["base_failed"])
    assert repetition.repetition_rules(docs.limit(0)).count() == 0


def test_clean_text_is_kept_and_repeated_passages_are_not(spark):
    rng = random.Random(6)
    clean = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(60))
    docs = spark.createDataFrame([(1, clean), (2, " ".join([clean[:900], passage, "between", passage]))], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in repetition.repetition_rules(docs).collect()} == {1: True, 2: False}
