"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has one bit per bit of the 64-bit shingle hashes: 1 where more than
half of the shingles have a 1. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits; a group is everything reachable over links.

The search for links is exact:

1. Equal fingerprints are merged first, so copies cost one row however many there are.
2. The 64 bits are cut into ``max_bits + 2`` blocks. Fingerprints within
   ``max_bits`` of each other agree on at least two whole blocks, so each
   fingerprint is filed under every pair of blocks, and only fingerprints of one
   file can be linked through it.
3. A file is kept in Gray-code order, in which neighbours differ in few bits, and
   indexed by a tree: a node covers up to ``FAN_OUT`` neighbouring nodes and holds
   the bits that all of them share. Pairs of nodes are compared from the top down; when the
   shared bits already differ in more than ``max_bits`` places, no pair below is
   looked at.
4. Files are range-partitioned in that order and cut into leaves of at most
   ``LEAF`` fingerprints, so a crowded file spreads over many tasks. Leaves of one file meet
   each other only if their shared bits allow a link.
5. A leaf or a pair of leaves reports a spanning set of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import byte_values
from vitrine.llm.components import components
from vitrine.session import materialize

SEED = 42
FAN_OUT = 8
LEAF = 4096
# Node pairs that are expanded at once; bounds the memory of the search.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased words of a text, as an unsigned 64-bit number; no words give 0.

    Words are what ASCII white space separates, A-Z are lower-cased. A text of fewer than
    ``shingle`` words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    last = ends[shingle - 1 :].tolist()
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint), the fingerprint as a signed long; one per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle) for t in byte_values(batch.column(1))), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of two whole blocks each, as signed longs; fingerprints within ``max_bits`` agree on one of them."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit word in the Gray-code sequence, ordered as a signed long."""
    for step in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, step))
    return value


def _shared(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``values`` that begin at ``starts``: which bits all members share, and those bits."""
    ones, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
    return ~(ones ^ some), ones


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the sets that the links join; each set is named by its smallest member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root = up


def linked_sets(values: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """The smallest index that each value reaches over links inside its group.

    ``values`` are unsigned 64-bit words; equal groups lie together, each in Gray order.
    """
    n = len(values)
    root = np.arange(n)
    if n == 0:
        return root
    # Levels of the tree, leaves first: shared bits, their values, first and last child of each node.
    levels = [(np.full(n, ~np.uint64(0)), values, np.arange(n), np.arange(n))]
    owner = group
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        first = np.concatenate(([True], owner[1:] != owner[:-1]))
        within = np.arange(len(owner)) - np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0))
        starts = np.flatnonzero(within % FAN_OUT == 0)
        leaf_starts = starts
        for _, _, low, _ in levels[:0:-1]:
            leaf_starts = low[leaf_starts]
        levels.append((*_shared(values, leaf_starts), starts, np.append(starts[1:], len(owner)) - 1))
        owner = owner[starts]
    tops = np.arange(len(levels[-1][1]))
    todo = [(len(levels) - 1, tops, tops)]
    while todo:
        level, p, q = todo.pop()
        if len(p) > PAIRS_AT_ONCE // FAN_OUT**2 and level:
            half = len(p) // 2
            todo += [(level, p[half:], q[half:]), (level, p[:half], q[:half])]
            continue
        if level == 0:
            keep = p != q
            root = _roots(root, p[keep], q[keep])
            continue
        low, high = levels[level][2:]
        wide, tall = high[p] - low[p] + 1, high[q] - low[q] + 1
        each = wide * tall
        pair = np.repeat(np.arange(len(p)), each)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
        a, b = low[p][pair] + nth // tall[pair], low[q][pair] + nth % tall[pair]
        keep = a <= b
        a, b = a[keep], b[keep]
        mask, bits = levels[level - 1][:2]
        near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 1:
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        if len(a):
            todo.append((level - 1, a, b))
    return root


def _links(values: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    root = linked_sets(values, group, max_bits)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return values[moved].view(np.int64), values[root[moved]].view(np.int64)


FOUND = "a long, b long, file int, key long, mask long, bits long, members array<long>"


def _rows(schema: pa.Schema, **columns) -> Iterator[pa.RecordBatch]:
    """One batch with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    if n:
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
        )


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` within ``max_bits`` of each other."""
    masks = block_masks(max_bits)
    files = F.explode(
        F.array(*[F.struct(F.lit(i).alias("file"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    )
    filed = (
        distinct.select("fingerprint", files.alias("f"))
        .select("f.file", "f.key", gray_rank(F.col("fingerprint")).alias("rank"), "fingerprint")
        .repartitionByRange("file", "key", "rank")
        .sortWithinPartitions("file", "key", "rank")
    )
    leaf = LEAF
    schema = pa.schema(
        [("a", pa.int64()), ("b", pa.int64()), ("file", pa.int32()), ("key", pa.int64())]
        + [("mask", pa.int64()), ("bits", pa.int64()), ("members", pa.list_(pa.int64()))]
    )

    def rows(**columns) -> Iterator[pa.RecordBatch]:
        return _rows(schema, **columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside leaves; leaves whose file may go on elsewhere are passed on with their shared bits."""

        rest = None
        begun = False

        def handle(file: np.ndarray, key: np.ndarray, values: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal begun
            change = np.concatenate(([True], (file[1:] != file[:-1]) | (key[1:] != key[:-1])))
            starts = np.flatnonzero(change)
            sizes = np.diff(np.append(starts, len(values)))
            within = np.arange(len(values)) - np.repeat(starts, sizes)
            a, b = _links(values, np.cumsum(change | (within % leaf == 0)), max_bits)
            yield from rows(a=a, b=b)
            goes_on = sizes > leaf
            goes_on[0] |= not begun
            goes_on[-1] |= last
            begun = True
            for start, size in zip(starts[goes_on].tolist(), sizes[goes_on].tolist()):
                for i in range(start, start + size, leaf):
                    members = values[i : min(i + leaf, start + size)]
                    mask, bits = _shared(members, np.array([0]))
                    yield from rows(
                        file=file[start : start + 1],
                        key=key[start : start + 1],
                        mask=mask.view(np.int64),
                        bits=bits.view(np.int64),
                        members=[members.view(np.int64)],
                    )

        for batch in batches:
            file, key, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
            now = (file, key, values.view(np.uint64))
            if rest is not None:
                now = tuple(np.concatenate(x) for x in zip(rest, now))
            file, key, values = now
            # The last file of a batch may go on in the next one; what exceeds whole leaves waits for it.
            same = np.flatnonzero((file != file[-1]) | (key != key[-1]))
            cut = int(same[-1]) + 1 if len(same) else 0
            if cut:
                yield from handle(file[:cut], key[:cut], values[:cut], False)
            elif len(values) > 16 * leaf:
                cut = len(values) // leaf * leaf
                yield from handle(file[:cut], key[:cut], values[:cut], True)
                begun = False
            rest = tuple(x[cut:] for x in now)
        if rest is not None and len(rest[0]):
            yield from handle(*rest, True)

    found = materialize(filed.mapInArrow(search, FOUND), "fingerprint-links")
    # Fingerprints are distinct, so the first one names its leaf within a file.
    leaves = found.where("file is not null").withColumn("leaf", F.col("members")[0])
    heads = leaves.select("file", "key", "mask", "bits", "leaf")
    other = heads.select("file", "key", *[F.col(c).alias(f"other_{c}") for c in ("mask", "bits", "leaf")])
    differ = F.bit_count(
        F.col("bits").bitwiseXOR(F.col("other_bits")).bitwiseAND(F.col("mask")).bitwiseAND(F.col("other_mask"))
    )
    meets = (
        heads.join(other, ["file", "key"])
        .where((F.col("leaf") < F.col("other_leaf")) & (differ <= max_bits))
        .select("file", "key", "leaf", "other_leaf")
        .join(leaves.select("file", "key", "leaf", "members"), ["file", "key", "leaf"])
        .join(
            leaves.select("file", "key", F.col("leaf").alias("other_leaf"), F.col("members").alias("other_members")),
            ["file", "key", "other_leaf"],
        )
        .select("members", "other_members")
    )

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch.column(0), batch.column(1)):
                values = np.concatenate([x.values.to_numpy(zero_copy_only=False) for x in (mine, theirs)]).view(np.uint64)
                rank = values.copy()
                for step in (1, 2, 4, 8, 16, 32):
                    rank ^= rank >> np.uint64(step)
                values = values[np.argsort(rank)]
                a, b = _links(values, np.zeros(len(values), np.int64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return found.where("file is null").select("a", "b").unionByName(meets.mapInArrow(across, "a long, b long"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id among all documents reachable over links of at most ``max_bits``
    differing bits. Null and empty texts have the fingerprint 0 and are linked
    like any other. Repeated rows stay, with equal results; a null doc_id is kept
    and never names a group unless the group has no other id. Other columns are ignored.
    """
    rows = materialize(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    first = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(fingerprint_links(first.select("fingerprint"), max_bits))
    named = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
