"""Joins against a side whose size is checked before it is broadcast.

The optimizer's size estimate for a filtered scan can be no smaller for a
one-row-per-file header table than for the lines it describes, and it may
then broadcast the wrong side.  ``join_checked`` counts the small side
first: within ``max_rows`` it is broadcast; beyond, both sides shuffle into a
hash join built on the small side, where adaptive execution splits skewed
keys (one file or movie holding a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 20 MB for one-row-per-file header tables.
BROADCAST_MAX_ROWS = 200_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("shuffle_hash"), on, how)
