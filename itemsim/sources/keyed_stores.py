"""Reading snapshots of the keyed rating and item stores.

The rating store is keyed by ``user_id::item_id`` with the score held as
text in a named column; the item store is keyed by item id with title,
genres and a stored rating count as text.  Cells are parsed on read, and
only the named score column is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.fields import count_text_or_null, int32_or_null

KEY_SEPARATOR = "::"


def scan_keyed_ratings(
    store: DataFrame, key_col: str = "row_key", score_col: str = "score"
) -> DataFrame:
    """Typed ``(user_id, item_id, rating)`` from a store keyed by ``user::item``.

    A row whose score cell is NULL or not a whole 32-bit integer gives no row.
    """
    key = F.split(F.col(key_col), KEY_SEPARATOR, -1)
    rating = int32_or_null(score_col)
    return (
        store.select(
            F.get(key, 0).alias("user_id"),
            F.get(key, 1).alias("item_id"),
            rating.alias("rating"),
        )
        .where(F.col("rating").isNotNull())
    )


def stored_item_counts(
    items: DataFrame, id_col: str = "movie_id", count_col: str = "rating_count"
) -> DataFrame:
    """``(item_id, rating_count)`` from the item store; non-digit cells give NULL."""
    return items.select(
        F.col(id_col).alias("item_id"),
        count_text_or_null(count_col).alias("rating_count"),
    )


def item_store_catalog(items: DataFrame) -> DataFrame:
    """The item store as a catalog: ``(item_id, title, genres, rating_count)``."""
    return items.select(
        F.col("movie_id").alias("item_id"),
        F.col("name").alias("title"),
        F.col("genres"),
        count_text_or_null("rating_count").alias("rating_count"),
    )


# DuckDB statement for the same scan over the ``rating_store`` table.
def keyed_ratings_sql(score_col: str = "score") -> str:
    return f"""
SELECT split_part(row_key, '::', 1) AS user_id, split_part(row_key, '::', 2) AS item_id,
       CAST({score_col} AS INTEGER) AS rating
FROM rating_store
WHERE regexp_full_match({score_col}, '[+-]?[0-9]+') AND try_cast({score_col} AS INTEGER) IS NOT NULL
"""


KEYED_RATINGS_SQL = keyed_ratings_sql("score")
KEYED_PRIOR_RATINGS_SQL = keyed_ratings_sql("prior_score")

STORED_COUNTS_SQL = """
SELECT movie_id AS item_id,
       CASE WHEN regexp_full_match(rating_count, '[0-9]+') THEN try_cast(rating_count AS BIGINT) END AS rating_count
FROM movie_store
"""
