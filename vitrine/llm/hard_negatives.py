"""Hard negatives: vectors of another label that score nearly as high as a true match of an anchor.

Vectors are packed into R-trees of a bounded size, by sorting them into tiles along their widest
coordinates. For a query q, the bounding box of a node holds the inner products of all its vectors between

    sum(min(q_i * low_i, q_i * high_i))  and  sum(max(q_i * low_i, q_i * high_i))

A search takes boxes from a queue, the most promising first. It skips a box whose interval misses the
range of scores asked for, and ends when the next box can't reach the last of the k best
found so far. A box that can only tie with it is opened, since a smaller id wins a tie.
All arithmetic is on integers, so the results are exact.

Every block of queries meets every tree. Spark deals these pairs to tasks; a task keeps the best of each query over all the trees
that it sees, and passes on no more than that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

LEAF = 256
FANOUT = 16
TREE = 8192
QUERY_BLOCK = 256
# Trees that Spark may hold for a task while it pairs them with queries.
TREES_HELD = 32
LEAST, MOST = -(1 << 62), 1 << 62


def packed_order(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Row numbers in tile order: cut into slabs by label, then along the two widest coordinates, down to leaves."""
    widest = np.argsort(vectors.min(0) - vectors.max(0), kind="stable")[:2]
    axes = [labels, *vectors[:, widest].T]
    slabs = math.ceil(math.ceil(len(vectors) / LEAF) ** (1 / len(axes)))

    def tiled(part: np.ndarray, axis: int) -> list[np.ndarray]:
        if axis == len(axes) or len(part) <= LEAF:
            return [part]
        part = part[np.argsort(axes[axis][part], kind="stable")]
        step = math.ceil(len(part) / slabs / LEAF) * LEAF  # whole leaves, so that no leaf lies in two slabs
        return [tile for i in range(0, len(part), step) for tile in tiled(part[i : i + step], axis + 1)]

    return np.concatenate(tiled(np.arange(len(vectors)), 0))


def boxes(vectors: np.ndarray, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the tree from leaves to root: lowest and highest coordinates and labels of each node."""
    level, width, levels = (vectors, vectors, labels, labels), LEAF, []
    while True:
        at = np.arange(0, len(level[0]), width)
        level = tuple(f.reduceat(x, at) for f, x in zip((np.minimum, np.maximum) * 2, level))
        levels.append(level)
        if len(at) == 1:
            return levels
        width = FANOUT


def best_first(
    reach: list[list[float]], least: list[list[float]], allowed: list[list[bool]], scores_of, low: float, high: float, k: int, best: list
) -> None:
    """Adds to the heap ``best`` of (score, -id) what belongs among the ``k`` best with a score in [low, high]."""
    top = len(reach) - 1
    queue = [(-min(reach[top][0], high), top, 0)] if allowed[top][0] and reach[top][0] >= low and least[top][0] <= high else []
    while queue:
        bound, level, node = heappop(queue)
        if len(best) == k and -bound < best[0][0]:
            return
        if level == 0:
            for found in scores_of(node, max(low, best[0][0]) if len(best) == k else low, high):
                if len(best) < k:
                    heappush(best, found)
                elif found > best[0]:
                    heappushpop(best, found)
            continue
        below = level - 1
        for child in range(node * FANOUT, min((node + 1) * FANOUT, len(reach[below]))):
            if allowed[below][child] and reach[below][child] >= low and least[below][child] <= high:
                heappush(queue, (-min(reach[below][child], high), below, child))


def _packs(rows: DataFrame, size: int, numbers: list[str], in_tiles: bool) -> DataFrame:
    """Blocks of up to ``size`` rows of one dimension: (dim, data, and one binary of longs for each column of ``numbers``)."""
    names = ["dim", "data", *numbers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False).astype("<i8") for i in range(len(numbers))]
            lists = batch.column(len(numbers))
            lengths, starts, values = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()[:-1], lists.values.to_numpy()
            for dim in np.unique(lengths).tolist():
                held = np.flatnonzero(lengths == dim)
                for i in range(0, len(held), size):
                    part = held[i : i + size]
                    data = values[starts[part][:, None] + np.arange(dim)].astype("<i8")
                    if in_tiles:
                        order = packed_order(data, columns[1][part])
                        part, data = part[order], data[order]
                    packed = [data.tobytes(), *[c[part].tobytes() for c in columns]]
                    yield pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), *[pa.array([p], pa.binary()) for p in packed]], names)

    return rows.select(*numbers, "vector").mapInArrow(run, "dim int, " + ", ".join(f"{n} binary" for n in names[1:]))


def search(queries: DataFrame, trees: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each query, as (id, tag, found, score), k best for each task that met the query.

    ``queries`` has (id, tag, label, low, high, vector): only scores in [low, high] count, and only rows with the
    query's label, or with another one. A query never finds its own id.
    """
    asked = materialize(_packs(queries.sortWithinPartitions("id"), QUERY_BLOCK, ["id", "label", "tag", "low", "high"], False), "query-blocks")
    cores = queries.sparkSession.sparkContext.defaultParallelism
    side = math.ceil(math.sqrt(8 * cores))
    # Blocks meet, not rows: each row of this join is the search of a whole tree for a whole block of queries.
    pairs = (
        asked.withColumn("block", F.monotonically_increasing_id())
        .repartition(side)
        .join(
            trees.select(*[F.col(c).alias(f"tree_{c}") for c in trees.columns])
            .repartition(max(side, math.ceil(trees.count() / TREES_HELD)))
            .hint("shuffle_replicate_nl")
        )
    )
    columns = ["block", *asked.columns, *[f"tree_{c}" for c in trees.columns]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, keys = None, [], []

        def found() -> pa.RecordBatch:
            rows = [(*key, -other, score) for key, heap in zip(keys, best) for score, other in heap]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], ["id", "tag", "found", "score"]
            )

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(j)[i] for j, name in enumerate(columns)}
                dim = row["dim"].as_py()
                if dim != row["tree_dim"].as_py():
                    continue
                read = lambda name: np.frombuffer(row[name].as_buffer(), "<i8")
                ids, tags, asked_labels, lows, highs = (read(n).tolist() for n in ("id", "tag", "label", "low", "high"))
                if row["block"].as_py() != block:
                    yield found()
                    block, keys, best = row["block"].as_py(), list(zip(ids, tags)), [[] for _ in ids]
                q, v = read("data").reshape(-1, dim), read("tree_data").reshape(-1, dim)
                others, labels = read("tree_id"), read("tree_label")
                if float(np.abs(q).max()) * float(np.abs(v).max()) * dim < 2**53:
                    q, v = q.astype(np.float64), v.astype(np.float64)  # still exact, and much faster to multiply
                levels = boxes(v, labels)
                up, down = np.maximum(q, 0), np.minimum(q, 0)
                reach = [up @ high.T + down @ low.T for low, high, _, _ in levels]
                least = [up @ low.T + down @ high.T for low, high, _, _ in levels]
                allowed = {}
                for label in set(asked_labels):
                    fits = [(a <= label) & (b >= label) if same_label else (a != label) | (b != label) for _, _, a, b in levels]
                    allowed[label] = [f.tolist() for f in fits]
                ranked = {}
                for j, label in enumerate(asked_labels):
                    if j == 0 or ids[j] != ids[j - 1]:
                        ranked = {}  # leaves scored for this id, used for all its ranges

                    def scores_of(leaf: int, low: float, high: float) -> list[tuple[int, int]]:
                        if leaf not in ranked:
                            part = slice(leaf * LEAF, (leaf + 1) * LEAF)
                            at = np.flatnonzero(((labels[part] == label) == same_label) & (others[part] != ids[j]))
                            scores, last = (v[part] @ q[j])[at].astype(np.int64), -others[part][at]
                            order = np.lexsort((last, scores))
                            ranked[leaf] = scores[order], last[order]
                        scores, last = ranked[leaf]
                        end = int(scores.searchsorted(high, "right"))
                        best = slice(max(end - k, 0), end)
                        return [x for x in zip(scores[best].tolist(), last[best].tolist()) if x[0] >= low]

                    reaches, leasts = ([x[j].tolist() for x in bounds] for bounds in (reach, least))
                    best_first(reaches, leasts, allowed[label], scores_of, lows[j], highs[j], k, best[j])
        yield found()

    return pairs.select(*columns).mapInArrow(run, "id long, tag long, found long, score long")


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training on contrasts.

    ``rows`` has ``id`` (long), ``label`` (long) and ``vector`` (array of long); other columns are ignored. ``anchors`` has the
    ``id`` of each anchor among them. Scores are inner products with the anchor. The positives of an anchor are
    its ``positives`` best rows of the same label. For each, the negatives are the ``negatives`` best rows of another label
    whose score is between ``least_percent`` and ``most_percent`` of the positive's. Ties go to the smaller id.

    Rows without an id or label, and those with a null or empty vector or a null component, take no part. Vectors of
    different length never meet. Fewer candidates give fewer rows, an empty table none. An id names one vector:
    of repeated rows of an id one is kept. Inner products must fit a long.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    usable = rows.where(whole).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    usable = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "labelled-vectors")
    # Vectors of one label lie together, so that most trees hold few labels and can be skipped as a whole.
    trees = materialize(_packs(usable.repartitionByRange("label", F.col("vector")[0]), TREE, ["id", "label"], True), "vector-trees")
    asked = usable.join(anchors.select(F.col("id").cast("long").alias("id")).distinct(), "id", "left_semi")

    every = asked.select("id", F.lit(0).cast("long").alias("tag"), "label", F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"), "vector")
    near = materialize(_ranked(search(every, trees, positives, True), ["id"], positives), "positives")
    near = near.select("id", F.col("found").alias("tag"), F.col("score").alias("positive_score"))

    # The whole scores whose hundredfold is between the two percentages of the positive's.
    low = F.ceil(F.col("positive_score").cast("decimal(20, 0)") * least_percent / 100).cast("long")
    high = F.floor(F.col("positive_score").cast("decimal(20, 0)") * most_percent / 100).cast("long")
    windows = asked.join(near, "id").select("id", "tag", "label", low.alias("low"), high.alias("high"), "vector").where("low <= high")
    hard = _ranked(search(windows, trees, negatives, False), ["id", "tag"], negatives)
    return hard.join(near, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"),
        F.col("tag").alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
