"""Reading the raw ``::`` catalog file and rating log from text files.

A file, folder or glob of text files is read with Spark's text source, one
row per line (``\\n``, ``\\r\\n`` or ``\\r`` ends a line).  Lines are numbered
in the order one reader would meet them, files by path and then by position,
so that "the later line wins" means what it means for a single log file.

A line's ``line_no`` is its place, taken in the scan that reads it: a struct of
the file's path, the byte offset of the input split and the row's index in the
reading task.  Structs compare field by field, so a later place is larger.
There is no second scan and no numbering of splits: wherever Spark cuts the
files when the query runs, each line comes with its own place.  The input
files must not change while they are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.sources.text_logs import parse_movie_lines, parse_rating_lines


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)`` for every line of the text files at ``path``; ``line_no`` orders them by file and position."""
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(place.alias("line_no"), "value")


def load_items(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Typed ``(line_no, item_id, title, genres)`` per valid line of catalog text files.

    Repeated ids are kept; :func:`itemsim.operators.latest.latest_by_key`
    over ``line_no`` keeps the last line per id.
    """
    return parse_movie_lines(read_raw_lines(spark, path), on_error)


def load_ratings(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Typed ``(line_no, user_id, item_id, rating)`` per valid line of rating text files.

    Repeated (user, item) keys are kept; keep the last line per key with
    :func:`itemsim.operators.latest.latest_by_key` over ``line_no``.
    """
    return parse_rating_lines(read_raw_lines(spark, path), on_error)
