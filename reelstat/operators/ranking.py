"""Top-k helpers.

Per-group top-k uses ``row_number() <= k`` over a window.  Spark plans that
filter as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so each map task forwards at most k rows per group: a genre or
year holding a third of all movies never ships all its rows to one task.
A global top-k becomes ``TakeOrderedAndProject``; the rank is then numbered
over the k surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], by: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``, numbered from 1."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
