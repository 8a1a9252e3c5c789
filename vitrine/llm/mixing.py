"""A training mix in which every source reaches its target share of the words.

The words of each source form one long stream (its documents in a pseudorandom
order), cut into blocks of a fixed number of words. The output consists of
shards of slots, one block per slot. For every output shard, the number of slots
of each source is drawn: the whole part of its expected number is certain, and
what remains of the shard is drawn from the multinomial distribution of the
fractions. A source's slots, counted through all shards, run through
pseudorandom permutations of its blocks: each pass over the source takes every
block once before any block is taken again. Blocks are then joined by index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import byte_values
from vitrine.session import materialize

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 16
BUCKET_ROWS = 10_000
SEED = 42


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``number`` and ``target`` to rows (source, source_size), one per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the sum of all sizes. No target
    exceeds ``max_repeats`` times its source's size; the excess goes to the others by weight. With c the capacity and w
    the weight, targets are least(c, level * w): sorted by c / w, sources are full as long
    as their capacity is below their share of what the ones before them left.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    numbered = numbered.withColumn("weight", F.col("number") % 3 + 1).withColumn("capacity", F.col("source_size") * max_repeats)
    everything, before = Window.partitionBy(), Window.orderBy(F.expr("capacity / weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = numbered.withColumn("level", level).withColumn("open", F.col("capacity") >= F.col("level") * F.col("weight"))
    final = F.min(F.when(F.col("open"), F.struct(F.expr("capacity / weight"), "number", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", "number", F.least("capacity", final * F.col("weight")).cast("double").alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each index goes under the pseudorandom permutation of range(size) that the key chooses.

    A four-round Feistel network permutes the smallest even power of two that holds the size; results beyond
    the size go through it again.
    """
    half = np.ceil(np.log2(np.maximum(size, 4)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for step in range(1, 5):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _streamed(rows: DataFrame, buckets: int) -> DataFrame:
    """Adds ``start``, the position of each row's first word in the stream of its source.

    Sums run within hash buckets of a source and then over its buckets, so a source of any size spreads over many tasks.
    """
    rows = rows.withColumn("place", F.xxhash64("doc_id", F.lit(SEED))).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    inner = Window.partitionBy("number", "bucket").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0)))
    outer = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    offsets = offsets.select("number", "bucket", F.coalesce(F.sum("words").over(outer), F.lit(0)).alias("before"))
    return rows.join(offsets, ["number", "bucket"]).withColumn("start", F.col("before") + F.col("within"))


def _slots(sources: DataFrame, block_words: int, max_repeats: int, seed: int) -> DataFrame:
    """Rows (shard, slot, number, block): the block that each slot of the mix holds."""
    spark = sources.sparkSession
    # One number per source.
    table = sources.where("source_size > 0").orderBy("number").select("number", "source_size", "target").toPandas()
    blocks = -(-table["source_size"].to_numpy(np.int64) // block_words)
    expected = table["target"].to_numpy(float) * blocks / table["source_size"].to_numpy(float)
    numbers, total = table["number"].to_numpy(np.int64), int(round(expected.sum()))
    shards = -(-total // SHARD_SLOTS)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                size = total * (shard + 1) // shards - total * shard // shards
                share = expected * (size / expected.sum())
                counts = np.floor(share + 1e-9)
                rest = np.maximum(share - counts, 0)
                if size > counts.sum() and rest.sum() > 0:
                    counts += np.random.default_rng([seed, shard]).multinomial(int(size - counts.sum()), rest / rest.sum())
                yield pd.DataFrame({"shard": shard, "number": numbers, "blocks": blocks, "slots": counts.astype(np.int64)})

    drawn = spark.range(shards).mapInPandas(draw, "shard long, number long, blocks long, slots long")
    drawn = materialize(drawn, "mix-shards")
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    runs = drawn.withColumn("done", F.coalesce(F.sum("slots").over(before), F.lit(0))).withColumn(
        "first", F.coalesce(F.sum("slots").over(ahead), F.lit(0))
    )
    nth = runs.where("slots > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("i"))
    # A draw can give a source that is already repeated as often as allowed a few slots too many; they stay empty.
    nth = nth.withColumn("index", F.col("done") + F.col("i")).where(F.col("index") < F.col("blocks") * max_repeats)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, slot, number, blocks, index = (c.to_numpy() for c in batch.columns)
            key = (index // blocks) * 1_000_003 + number * 7919 + seed
            block = permuted(index % blocks, blocks, key)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard, slot, number, block)], ["shard", "slot", "number", "block"])

    nth = nth.select("shard", (F.col("first") + F.col("i")).alias("slot"), "number", "blocks", "index")
    return nth.mapInArrow(place, "shard long, slot long, number long, block long")


def word_counts(docs: DataFrame, doc_id: Column, source: Column, text: Column) -> DataFrame:
    """Rows (doc_id, source, size), the size being the number of words between ASCII white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array((len(t.split()) for t in byte_values(batch.column(2))), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["doc_id", "source", "size"])

    rows = docs.select(doc_id.cast("long").alias("doc_id"), source.cast("string").alias("source"), text.cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, source string, size long")


class Mix:
    """The mix of one table of documents.

    ``rows`` has the columns row (unique), doc_id, source and size; null sources are one source. Documents without
    words are never taken. An empty table gives an empty mix.
    """

    def __init__(self, rows: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = 3, seed: int = SEED):
        sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
        self.sources = materialize(source_targets(sizes.drop("n"), max_repeats), "mix-sources")
        buckets = rows.count() // BUCKET_ROWS + 1
        of = self.sources.withColumnRenamed("source", "source_name")
        named = rows.join(of, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
        self.rows = materialize(_streamed(named, buckets), "mix-stream")
        self.slots = _slots(self.sources, block_words, max_repeats, seed)
        self.block_words = block_words

    def pieces(self) -> DataFrame:
        """Rows (row, first_word, last_word, uses): which words of a document the mix takes, and how often."""
        b = self.block_words
        end = F.col("start") + F.col("size")
        spans = self.rows.where("size > 0").select(
            "row", "number", "start", end.alias("end"),
            F.explode(F.sequence(F.floor(F.col("start") / b), F.floor((end - 1) / b))).alias("block"),
        )
        uses = self.slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("uses"))
        # Spark takes the exploded slots for as small as the draws they come from; there is one row per block, so no broadcast.
        return spans.join(uses.hint("merge"), ["number", "block"]).select(
            "row",
            (F.greatest(F.col("start"), F.col("block") * b) - F.col("start")).alias("first_word"),
            (F.least(F.col("end"), (F.col("block") + 1) * b) - F.col("start")).alias("last_word"),
            "uses",
        )


def numbered_rows(df: DataFrame) -> DataFrame:
    """The rows with a unique ``row``, written down so that the numbers hold in later reads."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()), "mix-rows", compression="zstd")


def mix_amounts(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """Rows (doc_id, size, source_size, target, taken), one per row of ``docs``: how many words the mix takes of each.

    Words taken twice count twice. ``target`` and ``source_size`` are those of the document's source. Options as for ``Mix``.
    """
    rows = numbered_rows(word_counts(docs, F.col(doc_id), F.col(source), F.col(text)))
    mix = Mix(rows, **options)
    taken = mix.pieces().groupBy("row").agg(F.sum(F.expr("(last_word - first_word) * uses")).alias("taken"))
    return mix.rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Every text is a continuous passage of its document, often all of it. A document appears once for each
    time that words of it are taken, and if words between them are left out that time, once for each passage. Columns other
    than the text keep their values, except that ``n_chars``, if there is one, is that of the new text.
    """
    inner = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = docs.columns.index(text)
    body, names = f"c{at}", inner.columns
    kept = numbered_rows(inner)
    sized = word_counts(kept, F.col("row"), F.col(names[docs.columns.index(source)]), F.col(body))
    mix = Mix(sized.withColumnRenamed("doc_id", "row").withColumn("doc_id", F.col("row")), **options)
    taken = mix.pieces().groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word", "uses"))).alias("pieces"))

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        return pd.Series([taken_texts(t, p) for t, p in zip(texts, pieces)], dtype=object)

    texts = kept.join(taken, "row").withColumn("parts", cut(F.col(body), F.col("pieces"))).withColumn("part", F.explode("parts"))
    length = [c.lower() for c in docs.columns].index("n_chars") if "n_chars" in [c.lower() for c in docs.columns] else None
    columns = [F.col("part") if i == at else F.length("part").cast(docs.schema[i].dataType) if i == length else F.col(c) for i, c in enumerate(names)]
    return texts.select(*columns).toDF(*docs.columns)


def taken_texts(text: str, pieces) -> list[str]:
    """For each repeat, the passages that the pieces taken at least that often make up; adjacent pieces are one passage."""
    raw = text.encode()
    words = np.frombuffer(raw, np.uint8)
    blank = (words == 32) | ((words >= 9) & (words <= 13))
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    edges = np.append(starts, len(raw))
    out = []
    for turn in range(1, max(p["uses"] for p in pieces) + 1):
        passages: list[list[int]] = []
        for piece in pieces:
            if piece["uses"] < turn:
                continue
            if passages and passages[-1][1] == piece["first_word"]:
                passages[-1][1] = piece["last_word"]
            else:
                passages.append([piece["first_word"], piece["last_word"]])
        out += [raw[edges[first] : edges[last]].decode().rstrip(" \t\n\x0b\x0c\r") for first, last in passages]
    return out
