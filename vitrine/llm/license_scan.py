"""Licence notices in documents, found by winnowed fingerprints and confirmed by banded alignment.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` neighbouring hashes the
smallest is kept as a fingerprint, so that any ``GRAM + WINDOW - 1`` words in common
give a common fingerprint. An inverted index leads from the fingerprints of the notices to
their places. A document that shares some is aligned with the notice word by word,
within a band around the place where they meet; words may be missing, added or replaced, but not those
that tell a licence from its relatives: its name, its version, and words such as Lesser or NonCommercial. Notices are a
short fixed list, so the index travels to the tasks; documents never meet each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.license_texts import NAMES, QUALIFIERS

GRAM = 3
WINDOW = 2
# Words that may be added or missing before the alignment leaves the band.
BAND = 12
BASE = np.uint64(0x9E3779B97F4A7C15)
# A version number is one word.
WORD = regex.compile(r"[vV]?\p{N}+(?:\.\p{N}+)+|[\p{L}\p{N}]+")
VERSION = regex.compile(r"v?(\p{N}+(?:\.\p{N}+)*?)(?:\.0)*")


def plain(word: str) -> str:
    """The word in lower case; of version numbers, v2.0 and 2.0 are the same as 2."""
    version = VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


def split_words(text: str) -> list[str]:
    return [w.lower() if w.isalpha() else plain(w) for w in WORD.findall(text)]


def names_and_versions(words: list[str]) -> set[str]:
    return {w for w in words if w in NAMES or VERSION.fullmatch(w)}


def qualifiers(words: list[str]) -> set[str]:
    """What the words that turn one licence into another stand for."""
    pairs = (f"{a} {b}" for a, b in zip(words, words[1:]))
    return {QUALIFIERS[w] for part in (words, pairs) for w in part if w in QUALIFIERS}


def run_hashes(ids: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``gram`` words, given the hashes of the words, and the position of the first word of each."""
    n = max(len(ids) - gram + 1, 0)
    hashes = ids[:n].copy()
    for i in range(1, gram):
        hashes = hashes * BASE + ids[i : i + n]
    return hashes ^ (hashes >> np.uint64(31)), np.arange(n)


def fingerprints(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The winnowed ones of the hashes of runs of ``GRAM`` words, and the position of the first word of each."""
    hashes, at = run_hashes(ids, GRAM)
    n = len(hashes)
    if n < 1:
        return hashes, at
    if n <= WINDOW:
        at = np.array([int(hashes.argmin())])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
        at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return hashes[at], at


def word_ids(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def common_run(size: int, min_coverage: float) -> int:
    """How many words in a row a text surely shares with a notice of ``size`` words if it has enough of them and none is added."""
    enough = int(np.ceil(min_coverage * size))
    return -(-enough // (size - enough + 1))


def align(notice: list[str], words: list[str], offset: int, low: int, high: int) -> tuple[int, int, int]:
    """The most words of ``notice`` that ``words`` holds in order, and the first and last place where they are.

    Word i of the notice may only match words from ``offset + i - BAND`` to ``offset + i + BAND``, within ``low`` to ``high - 1``. Of alignments with as many
    matches, the one that ends first and then the one that begins last is taken.
    """
    wide = 2 * BAND + 1
    # Per place of the band: matches so far, minus the last place, and the first place.
    row = [(0, 0, 0)] * wide
    for i, word in enumerate(notice):
        new: list[tuple[int, int, int]] = []
        for j in range(wide):
            at = offset + i + j - BAND
            best = row[j + 1] if j + 1 < wide else (0, 0, 0)
            if j and new[j - 1] > best:
                best = new[j - 1]
            if low <= at < high and words[at] == word:
                matches, _, first = row[j]
                found = (matches + 1, -at, first if matches else at)
                best = max(best, found)
            new.append(best)
        row = new
    matches, last, first = max(row)
    return matches, first, -last


class Scanner:
    """Looks for the given notices, (licence, text) pairs, in one text after another."""

    def __init__(self, notices: list[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.notices = [(licence, split_words(text)) for licence, text in notices]
        self.telling = [(names_and_versions(words), qualifiers(words)) for _, words in self.notices]
        # Short notices may share fewer words in a row than a fingerprint needs, so all their runs are kept.
        self.indexes = []
        for gram in (None, 2, GRAM):
            index = defaultdict(list)
            for number, (_, words) in enumerate(self.notices):
                run = common_run(len(words), min_coverage)
                if gram == (None if run >= GRAM + WINDOW - 1 else 2 if run < GRAM else GRAM):
                    for value, at in zip(*self.hashes(word_ids(words), gram)):
                        index[int(value)].append((number, int(at)))
            if index:
                self.indexes.append((gram, index, np.array(sorted(index), np.uint64)))

    @staticmethod
    def hashes(ids: np.ndarray, gram: int | None) -> tuple[np.ndarray, np.ndarray]:
        return run_hashes(ids, gram) if gram else fingerprints(ids)

    def scan(self, text: str) -> list[tuple[str, int, float, int, int]]:
        """Per occurrence: licence, number of the notice, share of its words found, and the span in characters."""
        words = split_words(text)
        ids, offsets, present = word_ids(words), defaultdict(set), set(words)
        for gram, index, keys in self.indexes:
            values, places = self.hashes(ids, gram)
            near = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
            for hit in np.flatnonzero(keys[near] == values):
                for number, at in index[int(values[hit])]:
                    if self.telling[number][0] <= present:
                        offsets[number].add(int(places[hit]) - at)
        found, spans = [], None
        for number, starts in offsets.items():
            licence, notice = self.notices[number]
            needed, own = self.telling[number]
            low, tried = 0, None
            for offset in sorted(starts):
                if tried is not None and offset - tried <= BAND // 2 or offset + len(notice) <= low:
                    continue  # within the band of a place already aligned
                if not needed.issubset(words[max(offset - BAND, low) : offset + len(notice) + BAND]):
                    continue
                tried = offset
                parts = [(low, len(words))]
                while parts:
                    begin, end = parts.pop()
                    matches, first, last = align(notice, words, offset, begin, end)
                    if matches < self.min_coverage * len(notice):
                        continue
                    # The first words may be those of an earlier notice that this one has as well.
                    while (closer := align(notice, words, offset, first + 1, last + 1))[0] == matches:
                        first = closer[1]
                    span = words[first : last + 1]
                    after = first + 1  # past a relative, the notice itself may follow
                    if needed.issubset(span) and qualifiers(span) == own:
                        spans = spans or [m.span() for m in WORD.finditer(text)]
                        found.append((matches, licence, number, matches / len(notice), spans[first][0], spans[last][1]))
                        after = last + 1
                        low = max(low, after)
                    parts += [(begin, first), (after, end)]
        best: list[tuple] = []
        for match in sorted(found, key=lambda x: (-x[0], -x[3], x[4], x[2])):
            if all(match[5] <= other[3] or match[4] >= other[4] for other in best):
                best.append(match[1:])
        return sorted(best, key=lambda x: x[3])


def scan_licences(
    docs: DataFrame, notices: list[tuple[str, str]], doc_id: str = "doc_id", text: str = "text", min_coverage: float = 0.8
) -> DataFrame:
    """Rows (doc_id, licence, notice, coverage, start, end), one per notice found in a document.

    ``notice`` is the number of the notice in the list, ``coverage`` the share of its words found in order (at least
    ``min_coverage``; the name, version and qualifiers of the licence must be among them), ``start`` and ``end`` the span in the text, in characters. Of notices
    that overlap, the one with the most words found is reported. Documents without a notice, null and empty texts give no rows; repeated rows are scanned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, min_coverage)
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0), batch.column(1)):
                if found := scanner.scan(value.as_py() or ""):
                    rows += [(key.as_py(), *f) for f in found]
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int32()]
            names = ["doc_id", "licence", "notice", "coverage", "start", "end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, licence string, notice int, coverage double, start int, end int")
