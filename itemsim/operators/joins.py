"""Join helpers: broadcasting only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

# Session setting that overrides BROADCAST_ROW_LIMIT (a row count).
BROADCAST_ROWS_KEY = "spark.itemsim.broadcastMaxRows"


def broadcast_row_limit(df: DataFrame) -> int:
    """The row limit for broadcasts in ``df``'s session."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(BROADCAST_ROW_LIMIT)))


def broadcast_if_small(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first, each task passing on its count alone, so a
    side that grows with the data is never shipped whole to every task; a
    larger side is returned unmarked and Spark shuffles both sides instead.
    ``max_rows`` defaults to the session's ``spark.itemsim.broadcastMaxRows``,
    else :data:`BROADCAST_ROW_LIMIT`; the sides broadcast here are narrow (ids
    and counts), so a million rows stays within tens of megabytes.
    """
    limit = broadcast_row_limit(small) if max_rows is None else max_rows
    n = small.count()
    return F.broadcast(small) if n <= limit else small
