"""Token ids of a corpus in Parquet files from which single columns, documents and stretches of tokens can be read.

A folder holds two tables:

* ``tokens``: one row per document in ascending order of ids, with the list of its token ids. Each file is one
  stretch of the corpus. ``part`` numbers the stretches and ``offset`` counts the tokens before the document in its own one.
* ``parts``: one row per stretch, with the tokens in all stretches before it.

Token ids repeat often, so their pages are dictionary-encoded; the other columns rise slowly or vary little, so theirs
are delta-encoded. Row groups and pages are kept small and have an index with the range of values in each page. A reader that
asks for few columns, documents or tokens therefore skips the rest.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 1 << 20
PAGE_ROWS = 2000
# Ids handed from Python to Spark at once.
BATCH_IDS = 1 << 20

# Words that a Python worker remembers before it starts anew; until the next time it keeps the older ones too.
REMEMBERED = 300_000
# Letters that are changed one by one, if at all, before a word is encoded.
LETTERS = "".join(chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha())
# Signs that may follow a word; an apostrophe may belong to it.
SIGNS = string.punctuation.replace("'", "")

TOKENS = "part int, doc_id long, offset long, n_tokens long, tokens array<int>"


def write_options(row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> dict[str, str]:
    """Options of Spark's Parquet writer for the layout of the table ``tokens``."""
    plain = {f"parquet.enable.dictionary#{column}": "false" for column in ("part", "doc_id", "offset", "n_tokens")}
    return plain | {
        "parquet.enable.dictionary": "true",
        "parquet.writer.version": "PARQUET_2_0",  # delta encoding of what has no dictionary
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.size": str(PAGE_BYTES),
        "parquet.page.row.count.limit": str(page_rows),
        "compression": "zstd",
    }


class WordEncoder(dict):
    """Gives the ids of ``tokenizer.encode`` in a fraction of its time, for BPE tokenizers that drop white space and part letters from signs.

    No token of theirs reaches over a space, so words are encoded one by one and remembered: this is a dictionary from words to their packed ids.
    When it is full, it starts anew and takes over the words that occur again. Words of plain letters, with or without signs
    after them, go to the tokenizer's model directly, in the form that its first steps give each letter; all others take the usual way.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        prepare = lambda c: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0]
        self.prepared = str.maketrans({c: prepare(c) for c in LETTERS})
        self.parted = re.compile(f"([{LETTERS}]+)([{re.escape(SIGNS)}]*)").fullmatch
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = self.word(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def word(self, word: str) -> bytes:
        parts = self.parted(word)
        if parts is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif parts[2]:
            return self[parts[1]] + self[parts[2]]
        else:
            ids = [t.id for t in self.tokenize(word.translate(self.prepared))]
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def load_encoder(tokenizer: str, by_word: bool):
    """The tokenizer of a file's content, or its ``WordEncoder``. A Python worker keeps it, with the words it knows, for its next tasks."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    encoder.encode_special_tokens = True  # names of special tokens in a text are ordinary text
    return WordEncoder(encoder) if by_word else encoder


def encode_in_order(
    docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", by_word: bool = False
) -> DataFrame:
    """The rows of ``tokens``: each whole text encoded, with ``end_id`` after it, in ascending order of ids.

    ``tokenizer`` is the content of a tokenizer file; ``by_word`` encodes faster with those that ``WordEncoder`` suits. Null texts count as empty. Rows without an id come
    first; rows with the same id are ordered by a hash of their text.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    tie = F.xxhash64("text")
    # A given number, since Spark would merge stretches by their bytes, which are few for the work of encoding them.
    stretches = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(stretches, "doc_id", tie).sortWithinPartitions("doc_id", tie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        encoder = load_encoder(held.value, by_word)
        part, offset = TaskContext.get().partitionId(), 0

        def rows(ids: list[int | None], lists: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal offset
            sizes = np.array([len(x) for x in lists], np.int64)
            ends = np.cumsum(sizes)
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(lists), pa.int32()))
            before = offset + ends - sizes
            offset += int(ends[-1])
            columns = [pa.array([part] * len(ids), pa.int32()), pa.array(ids, pa.int64()), pa.array(before), pa.array(sizes), tokens]
            return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "offset", "n_tokens", "tokens"])

        for batch in batches:
            ids, lists, waiting = [], [], 0
            for key, value in zip(batch.column(0), batch.column(1)):
                if by_word:
                    found = np.frombuffer(encoder.encode(value.as_py()), "<i4")
                else:
                    found = np.array(encoder.encode(value.as_py(), add_special_tokens=False).ids, np.int32)
                ids.append(key.as_py())
                lists.append(np.append(found, np.int32(end_id)))
                waiting += len(found)
                if waiting >= BATCH_IDS:
                    yield rows(ids, lists)
                    ids, lists, waiting = [], [], 0
            if ids:
                yield rows(ids, lists)

    return ordered.mapInArrow(run, TOKENS)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    by_word: bool = False,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_rows: int = PAGE_ROWS,
) -> None:
    """Writes the token ids of ``docs`` to the new folder ``path``; an empty table gives an empty one. See ``encode_in_order``."""
    spark, path = docs.sparkSession, path.rstrip("/")
    encoded = encode_in_order(docs, Path(tokenizer_file).read_text(encoding="utf-8"), end_id, doc_id, text, by_word)
    encoded.write.options(**write_options(row_group_bytes, page_rows)).parquet(f"{path}/tokens")
    # Two columns without the ids; one row per file remains.
    sizes = spark.read.schema(TOKENS).parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    sizes = sizes.coalesce(1).selectExpr("part", "tokens", "sum(tokens) over (order by part) - tokens as before")
    sizes.write.parquet(f"{path}/parts")


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, tokens long, before long").parquet(f"{path.rstrip('/')}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, tokens); ``start`` counts the tokens of all documents before.

    Only the columns used later are read, and filters on ``doc_id`` and ``n_tokens`` skip row groups and pages.
    """
    rows = spark.read.schema(TOKENS).parquet(f"{path.rstrip('/')}/tokens")
    return rows.join(_parts(spark, path).select("part", "before"), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "tokens"
    )


def read_span(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The tokens at the places ``first`` to ``last - 1`` of the corpus, as (doc_id, start, tokens) for each document in it.

    ``start`` is the place of the first token returned. Pages that lie outside are not read. An empty span gives no rows.
    """
    met = _parts(spark, path).where((F.col("before") < last) & (F.col("before") + F.col("tokens") > first))
    edges = met.agg(F.min(F.struct("part", "before")).alias("a"), F.max(F.struct("part", "before")).alias("b")).first()
    if first >= last or edges["a"] is None:
        return read_documents(spark, path).select("doc_id", "start", "tokens").limit(0)
    (low, before_low), (high, before_high) = edges["a"], edges["b"]
    part, offset = F.col("part"), F.col("offset")
    rows = spark.read.schema(TOKENS).parquet(f"{path.rstrip('/')}/tokens").where(part.between(low, high))
    rows = rows.where((part < high) | (offset < last - before_high)).where((part > low) | (offset + F.col("n_tokens") > first - before_low))
    rows = rows.join(met.select("part", "before"), "part").withColumn("start", F.col("before") + offset)
    skip = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    take = F.least(F.col("start") + F.col("n_tokens"), F.lit(last)) - F.col("start") - skip
    return rows.select("doc_id", (F.col("start") + skip).alias("start"), F.slice("tokens", (skip + 1).cast("int"), take.cast("int")).alias("tokens"))


def with_checksum(documents: DataFrame) -> DataFrame:
    """Adds ``ids_crc32``, the unsigned CRC-32 of the tokens as little-endian unsigned 32-bit integers, in place of the tokens."""
    kept = [c for c in documents.columns if c != "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for x in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.select(*kept).dtypes)
    return documents.select(*kept, "tokens").mapInArrow(run, f"{schema}, ids_crc32 long")
