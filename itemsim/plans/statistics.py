"""Per-item statistics, catalog merges, store audits and mean exports.

Each function named after a result takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import stats
from itemsim.plans.ingest import CURRENT_CATALOG_SQL, CURRENT_RATINGS_SQL, current_catalog, current_ratings
from itemsim.sources.keyed_stores import (
    KEYED_PRIOR_RATINGS_SQL,
    KEYED_RATINGS_SQL,
    STORED_COUNTS_SQL,
    item_store_catalog,
    scan_keyed_ratings as scan_store,
    stored_item_counts,
)
from itemsim.sources.sinks import export_mean_ratings as write_mean_lines
from itemsim.sources.tables import new_run_dir, read_log, read_table
from itemsim.sources.text_logs import VALID_RATING_LINES_SQL, parse_rating_lines as parse_rating_text


def store_ratings(spark: SparkSession, tables_dir: str, score_col: str = "score") -> DataFrame:
    return scan_store(read_table(spark, tables_dir, "rating_store"), score_col=score_col)


def item_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each rated item's current ratings from the rating log."""
    return stats.item_mean_rating(current_ratings(spark, tables_dir))


def item_rating_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current ratings (distinct raters) per rated item."""
    return stats.item_rating_count(current_ratings(spark, tables_dir))


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: current ratings k and the k(k-1)/2 pair rows they generate."""
    return stats.user_rating_activity(current_ratings(spark, tables_dir))


def approx_item_rater_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct rater count per item straight from valid log lines."""
    return stats.approx_item_rater_count(parse_rating_text(read_log(spark, tables_dir, "rating_lines")))


def catalog_with_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded catalog with each item's current count and mean, plus rated ids not in it."""
    return stats.catalog_with_stats(current_catalog(spark, tables_dir), current_ratings(spark, tables_dir))


def scan_keyed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the rating store's current score column."""
    return store_ratings(spark, tables_dir, "score")


def scan_keyed_prior_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the rating store's older prior_score column."""
    return store_ratings(spark, tables_dir, "prior_score")


def attach_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored rating with its item's stored count from the item store."""
    counts = stored_item_counts(read_table(spark, tables_dir, "movie_store"))
    return stats.attach_item_counts(store_ratings(spark, tables_dir), counts)


def stale_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose stored count differs from a fresh count over the rating store."""
    stored = stored_item_counts(read_table(spark, tables_dir, "movie_store"))
    fresh = stats.item_rating_count(store_ratings(spark, tables_dir))
    return stats.stale_counts(stored, fresh)


def upsert_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item store merged with fresh counts from the rating log."""
    items = item_store_catalog(read_table(spark, tables_dir, "movie_store"))
    return stats.upsert_item_counts(items, stats.item_rating_count(current_ratings(spark, tables_dir)))


def upsert_store_counts_into(store: DataFrame, ratings: DataFrame, out_path: str) -> DataFrame:
    """Write the item store merged with fresh counts as a new version at ``out_path``."""
    merged = stats.upsert_store_counts(store, stats.item_rating_count(ratings))
    merged.write.mode("errorifexists").parquet(out_path)
    return store.sparkSession.read.parquet(out_path)


def upsert_store_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ratings in the rating store and merge them into a new item store version."""
    run = new_run_dir(spark, "store-counts")
    return upsert_store_counts_into(
        read_table(spark, tables_dir, "movie_store"), store_ratings(spark, tables_dir), f"{run}/movie_store"
    )


def input_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scanned from each input table of the store-based similarity job."""
    return stats.count_rows(
        rating_store=read_table(spark, tables_dir, "rating_store"),
        movie_store=read_table(spark, tables_dir, "movie_store"),
    )


def export_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mean ratings from the log as tab-separated lines in integer id order."""
    run = new_run_dir(spark, "mean-export")
    return write_mean_lines(stats.item_mean_rating(current_ratings(spark, tables_dir)), f"{run}/means")


def export_store_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mean ratings from the rating store as tab-separated lines in integer id order."""
    run = new_run_dir(spark, "store-mean-export")
    return write_mean_lines(stats.item_mean_rating(store_ratings(spark, tables_dir)), f"{run}/means")


# -- statements of the same results in DuckDB --------------------------------------

ITEM_MEAN_RATING_SQL = f"""
SELECT item_id, CAST(sum(rating) AS DOUBLE) / count(*) AS mean_rating FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id
"""

ITEM_RATING_COUNT_SQL = f"""
SELECT item_id, count(*) AS rating_count FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id
"""

ITEM_STATS_SQL = f"""
SELECT item_id, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS mean_rating
FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id
"""

USER_RATING_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS ratings, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS pair_rows
FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id
"""

CATALOG_WITH_STATS_SQL = f"""
SELECT coalesce(c.item_id, s.item_id) AS item_id, c.title, c.genres, s.rating_count, s.mean_rating
FROM ({CURRENT_CATALOG_SQL}) c
FULL JOIN (SELECT item_id, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS mean_rating
           FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id) s ON c.item_id = s.item_id
"""

SCAN_KEYED_RATINGS_SQL = KEYED_RATINGS_SQL
SCAN_KEYED_PRIOR_RATINGS_SQL = KEYED_PRIOR_RATINGS_SQL

ATTACH_ITEM_COUNTS_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, c.rating_count
FROM ({KEYED_RATINGS_SQL}) r LEFT JOIN ({STORED_COUNTS_SQL}) c ON r.item_id = c.item_id
"""

STALE_COUNT_AUDIT_SQL = f"""
SELECT coalesce(s.item_id, f.item_id) AS movie_id, s.rating_count AS stored_count, f.rating_count AS fresh_count
FROM ({STORED_COUNTS_SQL}) s
FULL JOIN (SELECT item_id, count(*) AS rating_count FROM ({KEYED_RATINGS_SQL}) GROUP BY item_id) f
  ON s.item_id = f.item_id
WHERE s.rating_count IS DISTINCT FROM f.rating_count
"""

UPSERT_ITEM_COUNTS_SQL = f"""
SELECT coalesce(m.movie_id, f.item_id) AS item_id, m.name AS title, m.genres,
       coalesce(f.rating_count,
                CASE WHEN regexp_full_match(m.rating_count, '[0-9]+') THEN try_cast(m.rating_count AS BIGINT) END)
         AS rating_count
FROM movie_store m
FULL JOIN (SELECT item_id, count(*) AS rating_count FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id) f
  ON m.movie_id = f.item_id
"""

UPSERT_STORE_COUNTS_SQL = f"""
SELECT coalesce(m.movie_id, f.item_id) AS movie_id, m.name, m.genres,
       coalesce(CAST(f.rating_count AS VARCHAR), m.rating_count) AS rating_count
FROM movie_store m
FULL JOIN (SELECT item_id, count(*) AS rating_count FROM ({KEYED_RATINGS_SQL}) GROUP BY item_id) f
  ON m.movie_id = f.item_id
"""

INPUT_ROW_COUNT_SQL = """
SELECT 'rating_store' AS table_name, count(*) AS rows FROM rating_store
UNION ALL SELECT 'movie_store' AS table_name, count(*) AS rows FROM movie_store
"""

# Valid-line count per item: the exact figure the sketch estimates.
EXACT_ITEM_RATER_COUNT_SQL = f"""
SELECT item_id, count(DISTINCT user_id) AS raters FROM ({VALID_RATING_LINES_SQL}) GROUP BY item_id
"""
