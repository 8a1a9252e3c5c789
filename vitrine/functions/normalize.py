"""Min-max normalisation of feature columns.

``(x - min x) / (max x - min x)``; NULL when x is NULL or all values are equal.
The global form takes min and max from one aggregate evaluated as a scalar
subquery, so no single task ever sees all rows; the grouped form aggregates per
group and joins the bounds back, which holds for groups of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.try_divide(x - lo, F.nullif(hi - lo, F.lit(0.0)))


def minmax_normalize_global(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each ``source -> target`` pair, the source scaled to [0, 1] over all rows."""
    bounds = []
    for i, src in enumerate(columns):
        bounds += [F.min(F.col(src).cast("double")).alias(f"lo{i}"), F.max(F.col(src).cast("double")).alias(f"hi{i}")]
    stats = df.agg(F.struct(*bounds)).scalar()
    return df.withColumns(
        {
            tgt: _scaled(F.col(src).cast("double"), stats[f"lo{i}"], stats[f"hi{i}"])
            for i, (src, tgt) in enumerate(columns.items())
        }
    )


def minmax_normalize_by_group(df: DataFrame, columns: dict[str, str], by: list[str]) -> DataFrame:
    """The same scaling within each group of ``by``, with the group's row count as ``_group_rows``."""
    aggs = [F.count(F.lit(1)).alias("_group_rows")]
    for i, src in enumerate(columns):
        aggs += [F.min(F.col(src).cast("double")).alias(f"_lo{i}"), F.max(F.col(src).cast("double")).alias(f"_hi{i}")]
    bounds = df.groupBy(*by).agg(*aggs)
    joined = df.join(bounds, on=by, how="inner")
    out = joined.withColumns(
        {
            tgt: _scaled(F.col(src).cast("double"), F.col(f"_lo{i}"), F.col(f"_hi{i}"))
            for i, (src, tgt) in enumerate(columns.items())
        }
    )
    return out.drop(*[c for i in range(len(columns)) for c in (f"_lo{i}", f"_hi{i}")])
