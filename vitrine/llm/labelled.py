"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, size: int, usable: Column | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (label, text): the texts of up to ``size`` documents that ``labels`` (doc_id and ``label``) marks 0 or 1.

    Which ones is decided by a hash of the id, so reruns agree and both labels are as frequent as among all. ``usable`` is a
    condition on the column ``key``, the id. Rows without an id or with another label are left out, null texts are
    empty. Only the chosen ids, whose number is bounded, are broadcast.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("key"), F.col(label).cast("int").alias("label"))
    known = known.where("key is not null and label in (0, 1)")
    if usable is not None:
        known = known.where(usable)
    chosen = known.groupBy("key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(size)
    found = docs.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")
    return materialize(found.select("label", F.coalesce("text", F.lit("")).alias("text")), "labelled-sample")
