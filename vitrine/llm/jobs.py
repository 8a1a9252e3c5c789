"""Runnable jobs of (spark, folder) over the tables ``documents``, ``embeddings``, ``pages`` and ``labels``.

Each applies one operator of this package to a whole table, with the settings used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, kd_shards, license_scan, lsa_quality, mixing, repetition, segment_search, simhash, token_files, toxicity, warc
from vitrine.llm.license_texts import NOTICES
from vitrine.session import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
# The id that ends a document in the token files.
END_ID = 1
# Documents at least this likely to be toxic are rejected; about a tenth of all are toxic.
TOXIC = 0.2
# Documents with a lower quality score are rejected.
GOOD = 0.3
# A fifth of the labels is kept out of all fitting, to measure the models on.
HELD_OUT = "crc32(cast({} as string)) % 5 = 0".format


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of four-word shingles, linked within four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, by the inner product of components in steps of 1/64."""
    rows = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), segment_search.quantised(F.col("embedding"), 64).alias("vector")
    )
    rows = rows.where("vector is not null")
    return segment_search.top_k(rows.where("id % 20 = 0"), rows, k=20)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards of near-equal bytes, each holding documents of like language and length."""
    docs = _table(spark, folder, "documents")
    dimensions = {"lang": kd_shards.text_coordinate(F.col("lang")), "length": F.log1p(F.octet_length("text"))}
    placed = kd_shards.kd_shards(docs, 40, dimensions)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources reach their target shares."""
    return mixing.mix_amounts(_table(spark, folder, "documents"))


def token_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The rank table in ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document and digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    return byte_bpe.encode_documents(_table(spark, folder, "documents"), token_ranks(tokenizer_dir), tokens=False)


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as freshly written token files hold it: where it starts, its length and a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to the environment variable TOKENIZER_DIR.
    """
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_FILE)
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer, END_ID, by_word=True)
    return token_files.with_checksum(token_files.read_documents(spark, path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in freshly written web archives says: stored in full, or a revisit of an equal page."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    found = warc.resolved(warc.read_archives(spark, path))
    return found.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules on length and repetition, with the counts behind the verdicts."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with how much of it is there and where."""
    return license_scan.scan_licences(_table(spark, folder, "documents"), NOTICES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = lsa_quality.with_quality(docs.select("doc_id", "text"), quality_vote(docs, _table(spark, folder, "labels")), name="score")
    return scored.select(
        "doc_id", F.expr(HELD_OUT("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def quality_vote(docs: DataFrame, labels: DataFrame) -> lsa_quality.LatentVote:
    """The quality model of ``docs``, fitted without the labels that are held out."""
    return lsa_quality.fit_quality(docs, labels, usable=~F.expr(HELD_OUT("key")))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the expected severity (0 to 2), the probability of toxicity, and whether it is rejected for it."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.with_severity(docs.select("doc_id", "text"), severity_model(docs, _table(spark, folder, "labels")), name="s")
    return scored.select(
        "doc_id", F.col("s.grade").alias("severity"), F.col("s.toxic").alias("probability"), (F.col("s.toxic") >= TOXIC).alias("toxic")
    )


def severity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SeverityModel:
    """The toxicity model of ``docs``, fitted without the labels that are held out."""
    return toxicity.fit_severity(docs, labels, usable=~F.expr(HELD_OUT("key")))
