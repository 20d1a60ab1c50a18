"""Writing results: tables created only once, sorted typed files, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.text import with_shortest_double_text
from itemsim.operators.layouts import render
from itemsim.sources.tables import shared_dir


def save_table_if_absent(df: DataFrame, table: str, path: str | None = None) -> bool:
    """Create table ``table`` filled with ``df`` unless it already exists.

    Returns True when the table was created and written, False when one of
    that name existed; then nothing is written and it stays exactly as it
    was.  With ``path`` the table's files live there (an external table).
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    writer = df.write.format("parquet").mode("errorifexists")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return True


def created_flag(spark: SparkSession, created: bool) -> DataFrame:
    """One-row ``(created boolean)`` result of a save."""
    return spark.createDataFrame([(created,)], "created boolean")


def write_sorted_parquet(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``df`` sorted by ``order`` and return it as read back from the files.

    The global sort range-partitions the rows, so part files follow each
    other in key order and no single task holds the whole output.
    """
    df.orderBy(*order).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sorted_lines(df: DataFrame, path: str, order: list) -> None:
    """Write column ``line`` as text files in the order of ``order``."""
    df.orderBy(*order).select("line").write.mode("errorifexists").text(path)


def mean_rating_lines(means: DataFrame) -> DataFrame:
    """``(item_id, line)``: ``<id without leading zeros>\\t<mean>`` for all-digit ids.

    The mean uses the shortest round-trip double layout.  Ids with any other
    character give no line.
    """
    digits = means.where(F.col("item_id").rlike(r"^[0-9]+\z"))
    text = with_shortest_double_text(digits, "mean_rating", "_mean_text")
    return text.select(
        "item_id",
        F.concat(_numeric_id(F.col("item_id")), F.lit("\t"), F.col("_mean_text")).alias("line"),
    )


def _numeric_id(item_id: F.Column) -> F.Column:
    return F.regexp_replace(item_id, r"^0+(?=[0-9])", "")


def numeric_id_order(item_col: str = "item_id") -> list:
    """Sort keys giving ascending integer id, then id text, for all-digit ids of any length."""
    num = _numeric_id(F.col(item_col))
    return [F.length(num), num, F.col(item_col)]


def export_mean_ratings(means: DataFrame, path: str) -> DataFrame:
    """Write mean-rating lines sorted by integer id (ties by id text); return them.

    The lines are computed once, into the shared folder: neither the sort nor
    any use of the result computes the means again.
    """
    shared_dir(means.sparkSession)
    lines = mean_rating_lines(means).checkpoint()
    write_sorted_lines(lines, path, numeric_id_order())
    return lines


def export_similarity_text(similarities: DataFrame, layout: str, path: str) -> DataFrame:
    """Write similarity rows as text lines in ``layout``, sorted by ``(item_a, item_b)``.

    ``layout`` is one of :data:`itemsim.operators.layouts.LAYOUTS`.  Returns
    the rendered ``(item_a, item_b, line)`` rows, which are computed once.
    """
    shared_dir(similarities.sparkSession)
    lines = render(similarities, layout).checkpoint()
    write_sorted_lines(lines, path, ["item_a", "item_b"])
    return lines
