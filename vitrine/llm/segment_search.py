"""Exact search for the vectors with the largest inner product, pruned by segment statistics.

Vectors are packed into blocks, and every block of queries meets every block of
candidates. Within such a pair, each vector is summarised by the mean and
deviation of its segments: for a segment of n components,

    |q - v|^2 >= n * ((mean_q - mean_v)^2 + (dev_q - dev_v)^2)

which, with |q|^2 and |v|^2 known, bounds the inner product from above by
n * (mean_q * mean_v + dev_q * dev_v). The bound is taken with few long segments
first, then with many short ones for the candidates left, and only those that
remain are multiplied out. The k candidates with the best coarse bounds give the score to
beat, so the result is exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
SEGMENTS = (4, 16)


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, as longs; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _pack(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of one length: (dim, ids, data), the data as little-endian longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            starts = lists.offsets.to_numpy()[:-1]
            values = lists.values.to_numpy()
            for dim in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == dim)
                for i in range(0, len(rows), size):
                    part = rows[i : i + size]
                    data = values[starts[part][:, None] + np.arange(dim)].astype("<i8").tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dim], pa.int32()), pa.array([ids[part]], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                        ["dim", "ids", "data"],
                    )

    return vectors.mapInArrow(run, "dim int, ids array<long>, data binary")


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Features whose inner product bounds that of the vectors from above: scaled means and deviations."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    n = np.diff(edges)
    sums = np.add.reduceat(vectors, edges[:-1], axis=1)
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    return np.hstack([sums / np.sqrt(n), np.sqrt(np.maximum(squares - sums * sums / n, 0))])


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query: positions of its ``k`` best vectors other than its own, and their inner products."""
    q, v = queries.astype(np.float64), vectors.astype(np.float64)
    largest = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * q.shape[1]
    exact_q, exact_v = (q, v) if largest < 2**53 else (queries, vectors)
    slack = 1e-9 * largest + 1e-6
    levels = [(segment_features(q, s), segment_features(v, s)) for s in SEGMENTS]
    bounds = levels[0][0] @ levels[0][1].T
    for i, own in enumerate(query_ids):
        bound = bounds[i]
        left = np.flatnonzero(ids != own)
        if len(left) > k:
            first = left[np.argpartition(bound[left], -k)[-k:]]
            beat = (exact_v[first] @ exact_q[i]).min()
            left = left[bound[left] >= beat - slack]
            for of_queries, of_vectors in levels[1:]:
                left = left[of_vectors[left] @ of_queries[i] >= beat - slack]
        scores = exact_v[left] @ exact_q[i]
        if len(left) > k:
            good = scores >= np.partition(scores, -k)[-k]
            left, scores = left[good], scores[good]
        order = np.lexsort((ids[left], -scores))[:k]
        yield left[order], scores[order].astype(np.int64)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs have the columns ``id`` (long) and ``vector`` (array of long); further columns are ignored. Ties
    go to the smaller id, and a query never finds vectors of its own id. Rows
    with a null id, a null or empty vector or a null component take no part;
    vectors of different length never meet. Queries with the same id are answered
    together, as one list of ``k``. Fewer than ``k`` candidates give fewer rows.
    Components must be small enough for the inner product to fit a long.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).where(whole)

    asked = materialize(_pack(usable(queries), QUERY_BLOCK), "query-blocks")
    held = materialize(_pack(usable(vectors), CANDIDATE_BLOCK), "vector-blocks")
    # Packed blocks meet, not rows: each row of this join is a matrix product's worth of work.
    pairs = asked.select("dim", F.col("ids").alias("query_ids"), F.col("data").alias("query_data")).crossJoin(
        held.select(F.col("dim").alias("vector_dim"), "ids", "data")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                dim, query_ids, query_data, ids, data = (batch.column(i)[row] for i in range(5))
                dim, query_ids, ids = dim.as_py(), query_ids.values.to_numpy(), ids.values.to_numpy()
                q, v = (np.frombuffer(x.as_buffer(), "<i8").reshape(-1, dim) for x in (query_data, data))
                found = list(best_of_block(q, query_ids, v, ids, k))
                counts = [len(at) for at, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, counts)),
                        pa.array(ids[np.concatenate([at for at, _ in found])]),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = (
        pairs.where("dim = vector_dim")
        .select("dim", "query_ids", "query_data", "ids", "data")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
