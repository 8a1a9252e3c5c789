"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines.

For several n, the n-grams of a text are hashed by a rolling sum in numpy. A
character counts as repeated at n when its word lies in an n-gram that occurred
earlier in the text. Texts of which too large a share is
repeated, at any n or in whole lines, are rejected, as are those that fail the
base rules on length and on words in repeated three-word windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import byte_values

# Largest allowed share of word characters inside repeated n-grams, by n.
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest allowed share of word characters in lines that repeat an earlier one.
MAX_LINES = 0.20
MIN_WORDS = 50
WINDOW = 3
SYMBOLS = re.compile(rb"[#*$%&|<>]")
BASE = np.uint64(0x9E3779B97F4A7C15)

COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "repeated_lines": pa.float64(),
} | {f"repeated_{n}": pa.float64() for n in MAX_REPEATED}


def repeated(hashes: np.ndarray, first_too: bool) -> np.ndarray:
    """Which hashes occur more than once; without ``first_too``, only the later occurrences."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in an n-gram marked in ``starts``."""
    edges = np.zeros(words + 1, np.int64)
    edges[:-1][: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def measure(text: bytes) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    words = text.split()
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    if not text.isascii():  # continuation bytes are no characters of their own
        lengths = np.fromiter((len(w.decode()) for w in words), np.int64, n)
    chars = int(lengths.sum())
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip():
            if line in seen:
                dup_lines += 1
                dup_chars += len(b"".join(line.split()).decode())
            seen.add(line)
    digest = xxhash.xxh64_intdigest
    ids = np.fromiter(map(digest, words), np.uint64, n)
    rolling, shares, repeat_words = ids.copy(), {}, 0
    for size in range(2, max(MAX_REPEATED) + 1):
        rolling = rolling[:-1] * BASE + ids[size - 1 :] if n >= size else ids[:0]
        if size == WINDOW:
            repeat_words = int(covered(repeated(rolling, True), size, n).sum())
        if size in MAX_REPEATED:
            inside = covered(repeated(rolling, False), size, n)
            shares[size] = float(lengths[inside].sum()) / max(chars, 1)
    lines = dup_chars / max(chars, 1)
    failed = n < MIN_WORDS or 100 * repeat_words > 50 * n
    kept = not failed and lines <= MAX_LINES and all(shares[s] <= most for s, most in MAX_REPEATED.items())
    return n, chars, len(SYMBOLS.findall(text)), dup_lines, repeat_words, failed, kept, lines, *shares.values()


def repetition_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, counts, the share of characters that is repeated, and the verdicts.

    ``n_words`` counts what ASCII white space separates and ``word_chars`` its characters; ``n_symbols`` the characters
    ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line; ``n_repeat_words`` words in three-word
    windows that occur twice or more. ``base_failed``: fewer than 50 words, or more than half of them in such windows.
    ``kept``: neither that nor too much repetition. Null and empty texts have no words and fail.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list(zip(*map(measure, byte_values(batch.column(1))))) or [[]] * len(COLUMNS)
            arrays = [pa.array(v, kind) for v, kind in zip(values, COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *COLUMNS])

    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, ", ".join(["doc_id long", *[f"{name} {kinds[kind]}" for name, kind in COLUMNS.items()]]))
