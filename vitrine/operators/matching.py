"""Substring matching of a term list against document text.

Terms are broadcast in blocks of a bounded number, so document text is never shuffled and the
catalogue may have any size. Each document is tested against each term of a small
catalogue. In a large one, every term is filed under one of its three-character pieces, the one that fewest
terms have, and a document is tested only against the terms filed under its own pieces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ranking import global_position
from vitrine.operators.staging import snapshot_dedup

# Up to this many terms, testing them all is cheaper than cutting texts into pieces.
FEW_TERMS = 500


def pieces(text: Column) -> Column:
    """The distinct runs of three characters in a text; none if it is shorter."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1)))


def filed_terms(terms: DataFrame, key: str) -> DataFrame:
    """``terms`` of three characters or more with ``_piece``, the piece of the key that fewest keys have."""
    keys = terms.select(key).distinct().select(key, F.explode(pieces(F.col(key))).alias("_piece"))
    counts = keys.groupBy("_piece").agg(F.count(F.lit(1)).alias("_terms"))
    rarest = snapshot_dedup(keys.join(counts, "_piece"), [key], [F.col("_terms").asc(), F.col("_piece").asc()])
    return terms.join(rarest.drop("_terms"), key).select(*terms.columns, "_piece")


def match_terms(
    docs: DataFrame, terms: DataFrame, max_broadcast: int, text: str = "text", key: str = "term_key", few: int = FEW_TERMS
) -> DataFrame:
    """All (document, term) pairs where the document text contains the term key.

    ``terms`` must have distinct keys per payload; a document matches a term at
    most once. At most ``max_broadcast`` terms are broadcast at a time. More than ``few`` terms are filed by their pieces.
    """
    count = terms.count()
    blocks = -(-count // max_broadcast)
    if blocks <= 1:
        parts = [terms]
    else:
        numbered = global_position(terms, [F.col(c).asc_nulls_last() for c in (key, *terms.columns)], "_position")
        block = F.floor((F.col("_position") - 1) / max_broadcast)
        parts = [numbered.where(block == i).drop("_position") for i in range(blocks)]
    contains = F.col(text).contains(F.col(key))
    if count <= few:
        return reduce(DataFrame.unionByName, [docs.join(F.broadcast(part), contains, "inner") for part in parts])
    cut = docs.withColumn("_piece", F.explode(pieces(F.col(text))))
    found = [cut.join(F.broadcast(filed_terms(part, key)), "_piece").where(contains).drop("_piece") for part in parts]
    # Terms of one or two characters have no piece.
    short = [docs.join(F.broadcast(part.where(F.length(key) < 3)), contains, "inner") for part in parts]
    return reduce(DataFrame.unionByName, found + short)
