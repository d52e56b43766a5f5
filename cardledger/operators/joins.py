"""Joins of a large frame with a lookup derived from it.

A lookup derived by aggregation (medians, quantiles, counts per account) grows
with the number of accounts. It is neither cached nor broadcast by force:
adaptive execution knows its real size in bytes once it is computed, ships it
to every task where that is small, and otherwise joins by key and splits hot
accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(big: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner",
                null_safe: bool = False) -> DataFrame:
    """Join ``big`` with ``lookup`` on ``on``; with ``null_safe``, null keys equal each other."""
    if not null_safe:
        return big.join(lookup, on, how)
    renamed = lookup.select(*[F.col(c).alias(f"_k_{c}") if c in on else F.col(c) for c in lookup.columns])
    cond = reduce(lambda a, b: a & b, [big[c].eqNullSafe(renamed[f"_k_{c}"]) for c in on])
    return big.join(renamed, cond, how).drop(*[f"_k_{c}" for c in on])
