"""Keeping the last write per key.

A keyed store shows the last value written under a key, so replaying a log
into it leaves, for every key, the line with the largest position.  Here that
is one grouped aggregation with ``max_by`` over the line position: Spark
combines partial results on the map side, so repeated keys never gather in
one task before the shuffle, and hot keys stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    keep_order: bool = True,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the largest ``order``.

    ``order`` must be unique per row (a line number), so the winner is
    unambiguous and the result does not depend on partitioning.  With
    ``keep_order`` the winning ``order`` value is returned as well.
    """
    aggs = [F.max_by(F.col(v), F.col(order)).alias(v) for v in values]
    if keep_order:
        aggs.append(F.max(order).alias(order))
    return df.groupBy(*keys).agg(*aggs)


def first_and_last_by_key(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Per key: number of rows, smallest and largest ``order`` and their ``value``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
        F.min_by(value, order).alias(f"first_{value}"),
        F.max_by(value, order).alias(f"last_{value}"),
    )
