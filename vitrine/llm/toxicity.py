"""Severity of toxic language by ordinal regression on words and word beginnings.

A document gets grade 0 (clean), 1 (toxic) or 2 (heavily toxic). The cumulative-link model has one weight per feature and one
threshold between neighbouring grades:

    P(grade <= j) = 1 / (1 + exp(score - threshold_j)),    score = sum of weight_f * log(1 + count_f)

so the weights are shared by all grades. Its output is the expected grade and the
probability of any toxicity. Features are whole words and their first three to seven letters, which also
catches inflected and compounded forms; only those that are clearly more frequent in
toxic documents are kept, so that long clean passages do not outweigh toxic ones.

Labels only say whether a document is toxic. Toxic documents count as grade 2 when the
share of their words that carry the most telling features is above that of the median toxic document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.labelled import labelled_sample

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
STARTS = range(3, 8)
# Labelled documents that the model is fitted on, and features that it may have.
SAMPLE = 20_000
MAX_FEATURES = 4000
MIN_DOCUMENTS = 3
# Standard errors by which a feature must be more frequent among toxic documents than among clean ones.
MIN_APART = 2
TELLING = 0.5
# Words whose features are remembered by a task; beyond that it forgets them all and starts anew.
REMEMBERED = 200_000


def features_of(word: str) -> list[str]:
    """The features of a lower-cased word: its beginnings, marked with a star, and the word itself."""
    return [word[:n] + "*" for n in STARTS if len(word) >= n] + [word]


def _grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade <= j) for j from -1 to the highest grade, one row per score."""
    inner = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))
    return np.hstack([np.zeros((len(scores), 1)), inner, np.ones((len(scores), 1))])


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, features: int, penalty: float = 1e-3, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by gradient steps on its penalised likelihood.

    The matrix is given by the places and values of its entries. Grades run from 0 without gaps.
    """
    n, top = len(grades), int(grades.max())
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / n, 1e-6, 1 - 1e-6)
    thresholds = np.log(shares / (1 - shares))
    both = np.concatenate([np.zeros(features), thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))])
    mean, square = np.zeros_like(both), np.zeros_like(both)
    for step in range(1, steps + 1):
        weights, first, gaps = both[:features], both[features : features + 1], np.exp(both[features + 1 :])
        thresholds = np.cumsum(np.concatenate([first, gaps]))
        below = _grade_probabilities(np.bincount(rows, values * weights[columns], minlength=n), thresholds)
        upper, lower = below[np.arange(n), grades + 1], below[np.arange(n), grades]
        by_score = (1 - upper - lower) / n
        likely = np.maximum(upper - lower, 1e-12)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades + 1, -upper * (1 - upper) / likely / n)
        np.add.at(by_threshold, grades, lower * (1 - lower) / likely / n)
        by_threshold = by_threshold[1:-1]
        rest = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves every threshold after it
        slope = np.concatenate([np.bincount(columns, values * by_score[rows], minlength=features) + penalty * weights, rest[:1], rest[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        both = both - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return both[:features], np.cumsum(np.concatenate([both[features : features + 1], np.exp(both[features + 1 :])]))


@dataclass
class SeverityModel:
    """Weights by feature and the thresholds between grades. Without thresholds every document has severity 0."""

    index: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def counts(self, text: str) -> Counter:
        """How many words of the text have each feature of the model."""
        out: Counter = Counter()
        for word in WORD.findall(text.lower()):
            at = self.known.get(word)
            if at is None:
                at = tuple(self.index[f] for f in features_of(word) if f in self.index)
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = at
            if at:
                out.update(at)
        return out

    def severity(self, texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and probability of a grade above 0 of each text."""
        scores = np.array([sum(self.weights[f] * np.log1p(c) for f, c in self.counts(t).items()) for t in texts], float)
        if not len(self.thresholds):
            return np.zeros(len(scores)), np.zeros(len(scores))
        above = 1 - _grade_probabilities(scores, self.thresholds)[:, 1:-1]
        return above.sum(axis=1), above[:, 0]


def _telling_features(sample: DataFrame) -> dict[str, float]:
    """The features that are most clearly more frequent in toxic documents, with the difference in standard errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                found = pa.array({f for w in set(WORD.findall(text.as_py().lower())) for f in features_of(w)}, pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([label.as_py()] * len(found), pa.int32()), found], ["label", "feature"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    met = sample.mapInArrow(run, "label int, feature string").groupBy("feature")
    met = met.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    p, q, all_ = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / clean, (F.col("n") + 1) / (toxic + clean + 2)
    apart = (p - q) / F.sqrt(all_ * (1 - all_) * (1 / toxic + 1 / clean))
    best = met.where(F.col("n") >= MIN_DOCUMENTS).select("feature", apart.alias("apart"))
    best = best.where(F.col("apart") > MIN_APART).orderBy(F.desc("apart"), "feature").limit(MAX_FEATURES)
    return {r["feature"]: r["apart"] for r in best.collect()}


def fit_severity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", usable=None) -> SeverityModel:
    """The model for the labels in ``labels`` (doc_id, toxic), fitted on up to ``SAMPLE`` labelled documents.

    Without both toxic and clean labelled documents, the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE, usable, doc_id, text)
    apart = _telling_features(sample)
    if not apart:
        return SeverityModel({}, np.zeros(0), np.zeros(0))
    model = SeverityModel({f: i for i, f in enumerate(apart)}, np.zeros(len(apart)), np.zeros(0))
    telling = np.array(list(apart.values())) >= TELLING * max(apart.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, body in zip(batch.column(0), batch.column(1)):
                found = model.counts(body.as_py())
                words = max(len(WORD.findall(body.as_py())), 1)
                share = sum(c for f, c in found.items() if telling[f]) / words
                row = {"label": label.as_py(), "share": share, "at": list(found), "n": list(found.values())}
                yield pa.RecordBatch.from_pylist([row], kinds)

    kinds = pa.schema([("label", pa.int32()), ("share", pa.float64()), ("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))])
    # At most SAMPLE rows of at most MAX_FEATURES counts.
    table = sample.mapInArrow(run, "label int, share double, at array<int>, n array<int>").toPandas()
    table = table.sort_values(["label", "share"], kind="stable")
    toxic = table["label"].to_numpy() == 1
    middle = table["share"][toxic].median()
    grades = toxic.astype(int) + (toxic & (table["share"].to_numpy() > middle))
    rows = np.repeat(np.arange(len(table)), table["at"].map(len))
    columns, counts = (np.concatenate([*table[c], np.zeros(0, int)]).astype(int) for c in ("at", "n"))
    model.weights, model.thresholds = fit_ordinal(rows, columns, np.log1p(counts), grades, len(apart))
    return model


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text", name: str = "severity") -> DataFrame:
    """``docs`` with a column ``name``: a struct of the expected grade (``grade``) and the probability of toxicity (``toxic``).

    Null and empty texts are scored like texts without any feature of the model.
    """

    kind = pa.struct([("grade", pa.float64()), ("toxic", pa.float64())])

    @F.arrow_udf("grade double, toxic double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            grade, toxic = model.severity(t.as_py() or "" for t in part)
            yield pa.StructArray.from_arrays([pa.array(grade), pa.array(toxic)], fields=list(kind))

    return docs.withColumn(name, score(F.col(text).cast("string")))
