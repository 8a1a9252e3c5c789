"""Text quality by a vote of the nearest labelled documents in a latent space.

A text is described by terms for how its words look (letters, capitals, digits and the
symbols around them), which words repeat their predecessor or an earlier line, and its length. The
weighted term frequencies of labelled documents are reduced to their strongest
``DIMENSIONS`` latent directions. Every document is then compared with all labelled
vectors by exact cosine products, block by block, and its score is the mean label of its
``NEIGHBOURS`` most similar ones, weighted by similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.labelled import labelled_sample

# Labelled documents that vote; with DIMENSIONS, this bounds what is sent to every task.
SAMPLE = 8000
DIMENSIONS = 32
TERMS = 1000
MIN_DOCUMENTS = 3
NEIGHBOURS = 25
BLOCK = 256
# Words whose looks are remembered by a task.
REMEMBERED = 200_000
LOOKS = [(re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]{2,}"), "AA"), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


def look(word: str) -> str:
    """What a word looks like: runs of small letters, capitals and digits become one sign each, symbols stay."""
    for pattern, sign in LOOKS:
        word = pattern.sub(sign, word)
    return word[:12]


def terms(text: str, known: dict[str, str]) -> Counter:
    """The terms of a text and how many words have them; ``known`` keeps the looks of words already met."""
    words = text.split()
    if len(known) > REMEMBERED:
        known.clear()
    for word in set(words).difference(known):
        known[word] = look(word)
    out = Counter(map(known.__getitem__, words))
    out["(same as before)"] = sum(a == b for a, b in zip(words, words[1:]))
    pairs = Counter(zip(words, words[1:], words[2:]))
    out["(seen before)"] = sum(pairs.values()) - len(pairs)
    out["(length %d)" % len(words).bit_length()] = max(len(words), 1)
    return out


@dataclass
class LatentVote:
    """Term weights, latent directions, and the vectors and labels of the documents that vote."""

    index: dict[str, int]
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def matrix(self, counted: list[Counter]) -> np.ndarray:
        """Weighted term frequencies: square roots of the shares of words, times the rarity of the term."""
        out = np.zeros((len(counted), len(self.index)), np.float32)
        for row, counts in zip(out, counted):
            total = max(sum(counts.values()), 1)
            for term, n in counts.items():
                if (at := self.index.get(term)) is not None:
                    row[at] = (n / total) ** 0.5
        return out * self.weights

    def place(self, counted: list[Counter]) -> np.ndarray:
        """Latent vectors of length one, or zero for texts without any known term."""
        found = self.matrix(counted) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        """From 0 to 1, higher for better texts; 0 for texts that resemble no labelled document."""
        count, out = min(NEIGHBOURS, len(self.labels)), [np.zeros(0)]
        for block in batched(texts, BLOCK):
            if not count:
                out.append(np.zeros(len(block)))
                continue
            near = self.place([terms(t, self.known) for t in block]) @ self.vectors.T
            best = np.argpartition(near, -count, axis=1)[:, -count:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** 4
            out.append((weight * self.labels[best]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12))
        return np.clip(np.concatenate(out), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", usable=None) -> LatentVote:
    """The vote of up to ``SAMPLE`` documents that ``labels`` (doc_id, quality) marks 0 or 1.

    ``usable`` is a condition on the column ``key``, the document's id. Without labelled documents all scores are 0.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE, usable, doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            counted = [terms(t.as_py(), known).items() for t in batch.column(1)]
            counted = pa.array([[(k, n) for k, n in c if n] for c in counted], pa.map_(pa.string(), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), counted], ["label", "terms"])

    counted = sample.mapInArrow(run, "label int, terms map<string, long>")
    frequent = counted.select(F.explode("terms").alias("term", "n")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    frequent = frequent.where(F.col("docs") >= MIN_DOCUMENTS).orderBy(F.desc("docs"), "term").limit(TERMS).collect()
    index = {r["term"]: i for i, r in enumerate(frequent)}
    kept = F.map_filter("terms", lambda term, _: F.array_contains(F.lit(list(index) or [""]), term))
    # At most SAMPLE rows of at most TERMS counts.
    rows = counted.select("label", kept.alias("terms")).collect()
    if not rows or not index:
        return LatentVote({}, np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    met = np.array([r["docs"] for r in frequent])
    vote = LatentVote(index, np.log(1 + len(rows) / met).astype(np.float32), np.eye(len(index), dtype=np.float32), np.zeros((0, 0)), np.zeros(0))
    rows = sorted(rows, key=lambda r: (r["label"], sorted(r["terms"].items())))
    found = vote.matrix([Counter(r["terms"]) for r in rows])
    _, directions = np.linalg.eigh(found.T.astype(float) @ found)
    vote.directions = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    vote.vectors = vote.place([Counter(r["terms"]) for r in rows])
    vote.labels = np.array([r["label"] for r in rows], float)
    return vote


def with_quality(docs: DataFrame, vote: LatentVote, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``name``, the score of each whole text. Null texts count as empty."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array(vote.scores(t.as_py() or "" for t in part), pa.float64())

    return docs.withColumn(name, score(F.col(text).cast("string")))
