"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from itemsim.sources.tables import new_run_dir


def stored(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written once as Parquet to a new folder that every executor can read, and read from there.

    ``rows_at_once`` bounds the rows that are held in memory to write or read them, for tables of very large rows.
    """
    folder = new_run_dir(df.sparkSession, label)
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.parquet(folder)
