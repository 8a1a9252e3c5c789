"""The trie of conversations: every distinct beginning, who shares it, and what sharing it saves.

A turn becomes a key of fixed length, made of a hash of its role and text and of the size of the text. A conversation is
the joined keys of its turns, its path. Paths are counted, sorted over the whole cluster and cut into blocks.

In a block, neighbours in the order have common beginnings of known lengths (LCPs). The members of a prefix of length d are
neighbours with LCPs of at least d all through, so the range minima of the LCPs tell how far they reach. A sparse table
holds the minima of all stretches of 1, 2, 4, ... LCPs; with it, each candidate prefix finds its first and its last member
by two binary searches of its own, for all candidates of a block at once. Candidates are the prefixes where paths end
or part; those between them have the members of the next one below.

Prefixes that go on in another block give one partial row for each block. All their values are sums or minima, so Spark
adds these rows up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

HASH = 16
KEY = HASH + 8
BLOCK_PATHS = 20_000
BLOCK_BYTES = 8 << 20
# Ids written into one value before they are hashed: those that share this many leading binary digits.
IDS = 1 << 16
NOTHING = hashlib.sha256().hexdigest()

NODE = (
    "block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_key(role: Column, text: Column) -> Column:
    """A turn as hexadecimal digits: 128 bits that tell (role, text) apart, then the bytes of the text. Nulls count as empty."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    told_apart = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(told_apart, F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * (KEY - HASH), "0"))


def ordered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows (conv_id, at, key): the turns of each conversation numbered from 1 by ``turn``, null first, and then by their keys."""
    keyed = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), turn_key(F.col(role), F.col(text)).alias("key"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "key")
    return keyed.where("conv_id is not null").select("conv_id", F.row_number().over(order).alias("at"), "key")


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows (path, ids, n, first): conversations with equal turns, their ids joined by commas in pieces of a bounded size."""
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "key"))).alias("turns"))
    named = ids.select("conv_id").where("conv_id is not null").distinct().join(whole, "conv_id", "left")
    path = F.unhex(F.array_join(F.coalesce(F.col("turns.key"), F.array().cast("array<string>")), ""))
    pieces = named.select("conv_id", path.alias("path")).groupBy("path", F.floor(F.col("conv_id") / IDS).alias("piece"))
    joined = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    return pieces.agg(joined.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // KEY
    x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
    return int(np.argmax(x != y)) // KEY


def _blocks(pieces: DataFrame) -> DataFrame:
    """Sorted paths in blocks: (part, block, paths, n, first, ends), with one entry in each list for every distinct path."""
    names = ["part", "block", "paths", "n", "first", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, path, digest, n, first = [], 0, None, None, 0, 0

        def block() -> pa.RecordBatch:
            values = [pa.array([[r[i] for r in rows]], pa.list_(kind)) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.string()))]
            return pa.RecordBatch.from_arrays(values, names[2:])

        for batch in batches:
            for now, ids, more, smallest in zip(*(batch.column(i) for i in range(4))):
                now = now.as_py()
                if now != path:
                    if path is not None:
                        rows.append((path, n, first, digest.hexdigest()))
                        held += len(path)
                        if len(rows) >= BLOCK_PATHS or held >= BLOCK_BYTES:
                            yield block()
                            rows, held = [], 0
                    path, digest, n, first = now, hashlib.sha256(), 0, smallest.as_py()
                digest.update(("," * (n > 0) + ids.as_py()).encode())
                n += more.as_py()
        if path is not None:
            rows.append((path, n, first, digest.hexdigest()))
            yield block()

    ordered = pieces.repartitionByRange("path").sortWithinPartitions("path", "piece").select("path", "ids", "n", "first")
    packed = ordered.mapInArrow(run, "paths array<binary>, n array<long>, first array<long>, ends array<string>")
    return packed.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("block"), "*")


class RangeMinimum:
    """Minima of all stretches of 1, 2, 4, ... values, from which that of any stretch follows."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def lowest(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The minimum of the values from ``left`` to ``right``, both included."""
        out = np.empty(len(left), self.levels[0].dtype)
        level = np.frexp(right - left + 1)[1] - 1
        for i in np.unique(level).tolist():
            at = level == i
            out[at] = np.minimum(self.levels[i][left[at]], self.levels[i][right[at] - (1 << i) + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last path with the same ``depth`` turns as the path ``at``, where value i is the LCP of the paths i - 1 and i."""
        left, right = at.copy(), at.copy()
        last = len(self.levels[0]) - 1
        for i in reversed(range(len(self.levels))):
            level, step = self.levels[i], 1 << i
            reach = left - step
            left = np.where((reach >= 0) & (level[np.maximum(reach + 1, 0)] >= depth), reach, left)
            reach = right + step
            right = np.where((reach <= last) & (level[np.minimum(right + 1, len(level) - 1)] >= depth), reach, right)
        return left, right


def block_nodes(paths: list[bytes], n: np.ndarray, first: np.ndarray, ends: list[str], before: int, after: int) -> dict[str, list | np.ndarray]:
    """The trie of sorted distinct paths; ``before`` and ``after`` are the LCPs with the paths outside, -1 if there are none.

    Nodes that go on outside have a ``key``, and children of such nodes a ``parent_key``.
    """
    count = len(paths)
    depths = np.array([len(p) // KEY for p in paths])
    lcp = np.array([-1, *map(shared_turns, paths, paths[1:]), -1])
    true_lcp = lcp.copy()
    true_lcp[0], true_lcp[-1] = before, after

    # Bytes of text in the first d turns of each path, all paths one after the other.
    sizes = [np.frombuffer(p, np.uint8).reshape(-1, KEY)[:, HASH:].copy().view(">i8").ravel() for p in paths]
    at = np.append(0, np.cumsum(depths + 1))
    text = np.concatenate([np.append(0, np.cumsum(s)) for s in sizes]).astype(np.int64)
    whole = text[at[:-1] + depths]
    total = lambda values: np.append(0, np.cumsum(values))
    convs, leaves = total(n), total(true_lcp[1:] < depths)
    read, stored = total(n * whole), total(whole - text[at[:-1] + np.maximum(true_lcp[:-1], 0)])

    # Candidates: where a path ends and where it parts from its neighbours.
    minima, smallest = RangeMinimum(lcp[:-1]), RangeMinimum(first)
    where = np.tile(np.arange(count), 3)
    depth = np.concatenate([depths, lcp[:-1], lcp[1:]])
    where, depth = where[depth >= 0], depth[depth >= 0]
    left, right = minima.extents(where, depth)
    width = int(depths.max()) + 1
    code, one = np.unique(left * width + depth, return_index=True)
    left, right, depth = left[one], right[one], depth[one]

    # Each candidate and the prefixes above it with the same members, up to where its paths part from others.
    above = np.maximum(lcp[left], lcp[right + 1])
    up = np.flatnonzero(above >= 0)
    parent_left, parent_right = minima.extents(left[up], above[up])
    children = np.zeros(len(code), np.int64)
    parent = np.searchsorted(code, parent_left * width + above[up])
    np.add.at(children, parent, 1)
    chain = depth - above
    node = np.repeat(np.arange(len(code)), chain)
    d = depth[node] - (np.arange(len(node)) - np.repeat(np.cumsum(chain) - chain, chain))
    l, r = left[node], right[node]
    bottom, top = d == depth[node], d == above[node] + 1
    mother_left, mother_right = left.copy(), right.copy()
    mother_left[up], mother_right[up] = parent_left, parent_right
    ml, mr = np.where(top, mother_left[node], l), np.where(top, mother_right[node], r)

    outside = lambda l, r, d: ((l == 0) & (d <= before)) | ((r == count - 1) & (d <= after))
    goes_on, mother_goes_on = outside(l, r, d), (d > 0) & outside(ml, mr, d - 1)
    continued = (l == 0) & (before >= d)  # begins in an earlier block
    n_convs = convs[r + 1] - convs[l]
    shorter = text[at[l] + np.maximum(d - 1, 0)]
    new = stored[r + 1] - stored[l + 1] + whole[l] - np.where(continued, text[at[l] + np.maximum(true_lcp[l], 0)], shorter)
    key = lambda path, turns: hashlib.sha256(paths[path][: turns * KEY]).digest()
    here = bottom & (depths[l] == d) & ~continued
    keys, parents = [None] * len(d), [None] * len(d)
    for i in np.flatnonzero(goes_on).tolist():
        keys[i] = key(l[i], d[i])
    for i in np.flatnonzero(mother_goes_on).tolist():
        parents[i] = key(l[i], d[i] - 1)
    return {
        "key": keys,
        "parent_key": parents,
        "conv_id": smallest.lowest(l, r),
        "depth": d,
        "parent_conv_id": np.ma.array(smallest.lowest(ml, mr), mask=(d == 0) | mother_goes_on),
        "n_convs": n_convs,
        # A child that began in an earlier block is counted there.
        "n_children": np.where(bottom, children[node], 1) - ((l == 0) & (before > d)),
        "n_leaves": leaves[r + 1] - leaves[l],
        "saved_tokens": read[r + 1] - read[l] - n_convs * shorter - new,
        "ends_sha256": [ends[p] if whole_path else None for p, whole_path in zip(l.tolist(), here.tolist())],
    }


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one (the root) to whole conversations.

    ``turns`` is what ``ordered_turns`` returns, or rows of the same form; ``conversations`` has the ``conv_id`` of all conversations, where some
    have no turns. Returns ``conv_id`` (the smallest with this beginning), ``depth`` (its turns), ``parent_conv_id`` (that of
    the beginning without the last turn), ``n_convs``, ``n_children`` (beginnings one turn longer), ``n_leaves`` (longest
    beginnings that start with this one), ``saved_tokens`` (bytes of text that needn't be stored or computed again if each
    beginning from here on is kept once) and ``ends_sha256`` (a digest of the ids of the conversations that end here, ascending
    and joined by commas).

    Rows without a conversation id take no part. Without any conversation there is no row. All
    keys of one conversation must fit the memory of a task (24 bytes for each turn); the number of conversations that share a beginning isn't limited.
    """
    ids = turns if conversations is None else conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
    blocks = materialize(_blocks(_paths(turns.where("conv_id is not null"), ids)), "path-blocks")
    # The neighbours of each block; a block is one row here, with two paths.
    edges = blocks.select("block", F.col("paths")[0].alias("head"), F.element_at("paths", -1).alias("tail"))
    order = Window.orderBy("block")
    edges = edges.select("block", F.lag("tail").over(order).alias("before"), F.lead("head").over(order).alias("after"))
    names = [part.split()[0] for part in NODE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, paths, n, first, ends, before, after = (c[i] for c in batch.columns)
                paths, before, after = paths.as_py(), before.as_py(), after.as_py()
                found = block_nodes(
                    paths,
                    n.values.to_numpy(),
                    first.values.to_numpy(),
                    ends.as_py(),
                    -1 if before is None else shared_turns(before, paths[0]),
                    -1 if after is None else shared_turns(paths[-1], after),
                )
                kinds = {"key": pa.binary(), "parent_key": pa.binary(), "ends_sha256": pa.string()}
                columns = [pa.array(found[name], kinds.get(name, pa.int64())) for name in names[1:]]
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()] * len(columns[0]), pa.int64()), *columns], names)

    nodes = materialize(
        blocks.join(edges, "block").select("block", "paths", "n", "first", "ends", "before", "after").mapInArrow(run, NODE), "trie-nodes"
    )
    parts = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    merged = materialize(merged, "shared-nodes")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    # Within a block, so that the many children of a common beginning stay spread.
    in_block = parts.select("block", F.col("key").alias("parent_key")).join(parents, "parent_key")
    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns.append(F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
    inner = nodes.where("key is null").join(in_block, ["block", "parent_key"], "left").select(*columns)
    outer = merged.withColumn("parent_conv_id", F.lit(None).cast("long")).join(parents, "parent_key", "left").select(*columns)
    return inner.unionByName(outer)
