"""From raw documents to a tokenised, mixed training corpus, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables (for the labels), and returns a DataFrame. Stages are written as Parquet and
read again in between, so each starts from finished files.

    run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, jobs, lsa_quality, mixing, simhash, toxicity
from vitrine.session import materialize


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use; Spark tells names apart without regard to case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are unlikely to be toxic. Null and empty texts stay."""
    model = jobs.severity_model(docs, _labels(spark, sf_dir))
    name = _free_name(docs, "severity")
    return toxicity.with_severity(docs, model, name=name).where(F.col(name)["toxic"] < jobs.TOXIC).drop(name)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good. Without any labels nothing is dropped."""
    vote = jobs.quality_vote(docs, _labels(spark, sf_dir))
    if not len(vote.labels):
        return docs
    name = _free_name(docs, "quality")
    return lsa_quality.with_quality(docs, vote, name=name).where(F.col(name) >= jobs.GOOD).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id. Rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that a mix with target shares for the sources takes, as documents; some come more than once, some not at all."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests of them and of the text decoded from them."""
    return byte_bpe.encode_documents(docs, jobs.token_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
