"""Byte-level byte-pair encoding with a given table of ranks.

A text is cut into words by a pattern. The bytes of a word are merged pair by pair, always the
adjacent pair whose joined bytes have the lowest rank (the leftmost of equals),
until no pair has a rank; the ranks of what remains are the token ids. Each
distinct word is merged once per task and remembered, since few words make up
most of a text. Decoding joins the bytes of the ids.

The rank table has a fixed size and travels to the tasks as a literal.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files: contractions, letters, digits and symbols with
# an optional space before them, and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words remembered by a task; beyond that it forgets them all and starts anew.
REMEMBERED = 200_000
# Longer words are merged with a heap, whose cost does not grow with the square of the length.
SHORT = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from a file of lines with the token in base64 and its rank."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a short word: every round merges the best pair of all."""
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, NONE) for a, b in zip(parts, parts[1:])]
    while pairs:
        best = min(pairs)
        if best == NONE:
            break
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NONE)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NONE)
    return [ranks[p] for p in parts]


NONE = 1 << 62


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word of any length: pairs wait in a heap, ordered by rank and position."""
    n = len(word)
    end = list(range(1, n + 1))  # of the part that begins here; 0 once it is merged into the one before
    before = list(range(-1, n - 1))

    def pair(i: int) -> tuple[int, int, int] | None:
        middle = end[i]
        if middle >= n:
            return None
        rank = ranks.get(word[i : end[middle]])
        return None if rank is None else (rank, i, end[middle])

    heap = [p for p in map(pair, range(n)) if p]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
        for j in (before[i], i):
            if j >= 0 and (p := pair(j)):
                heappush(heap, p)
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i : end[i]]])
        i = end[i]
    return out


class Encoder:
    """Encodes texts with one rank table; keeps the ids of the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORDS):
        self.ranks = ranks
        self.find = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        raw = word.encode()
        rank = self.ranks.get(raw)
        ids = [rank] if rank is not None else (merge_short if len(raw) <= SHORT else merge_long)(raw, self.ranks)
        packed = np.array(ids, "<u4").tobytes()
        if len(raw) <= SHORT:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        known, new = self.known.get, self.word
        return b"".join([known(w) or new(w) for w in self.find(text)])


def pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """Token bytes by id; ids without a token have none."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        table[rank] = piece
    return table


def decode(ids: Iterable[int], table: list[bytes]) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join([table[i] for i in ids])


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", tokens: bool = True
) -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256, tokens), one per row of ``docs``: each whole text encoded and decoded again.

    The first digest is of the ids as little-endian unsigned 32-bit integers, the second of the bytes decoded from them, so
    that it equals the digest of the text if nothing was lost. ``tokens`` are the ids; they can be left out. Null texts count as
    empty and have no tokens.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    kinds = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    kinds += [("tokens", pa.list_(pa.int32()))] * tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, by_id = Encoder(table.value), pieces(table.value)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                packed = encoder.encode(value.as_py() or "")
                ids = np.frombuffer(packed, "<i4")
                back = decode(ids.tolist(), by_id)
                rows.append((len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(back).hexdigest(), ids))
            columns = list(zip(*rows)) or [()] * 4
            arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *[name for name, _ in kinds]])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens array<int>" * tokens
    return rows.mapInArrow(run, schema)
