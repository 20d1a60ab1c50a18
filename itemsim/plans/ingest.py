"""Ingest jobs: raw logs to typed, deduplicated tables with quarantines.

Each function named after a result takes ``(spark, tables_dir)`` where
``tables_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.operators.latest import first_and_last_by_key, latest_by_key
from itemsim.operators.repair import repaired_ratings, store_differences, unknown_items
from itemsim.sources.sinks import created_flag, save_table_if_absent
from itemsim.sources.tables import in_even_parts, new_run_dir, read_log, read_table
from itemsim.sources.text_logs import (
    MOVIE_QUARANTINE_SQL,
    RATING_QUARANTINE_SQL,
    VALID_MOVIE_LINES_SQL,
    VALID_RATING_LINES_SQL,
    movie_quarantine,
    parse_movie_lines as parse_movie_text,
    parse_rating_lines as parse_rating_text,
    rating_quarantine,
)


def current_ratings_from_lines(lines: DataFrame, rows: int | None = None) -> DataFrame:
    """``(user_id, item_id, rating)``: the last valid line per user and item.

    With ``rows``, about how many ``lines`` has, no task compares more than a bounded share of them.
    """
    rated = parse_rating_text(lines)
    if rows is not None:
        rated = in_even_parts(rated, rows, "user_id", "item_id")
    return latest_by_key(rated, ["user_id", "item_id"], "line_no", ["rating"], keep_order=False)


def catalog_from_lines(lines: DataFrame) -> DataFrame:
    """``(item_id, title, genres)``: the last valid catalog line per item id."""
    return latest_by_key(
        parse_movie_text(lines), ["item_id"], "line_no", ["title", "genres"], keep_order=False
    )


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_ratings_from_lines(read_log(spark, tables_dir, "rating_lines"))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it as read back.

    Used where a job reads the same intermediate table several times (the
    current ratings feed the pair join, the per-user split sizes and the
    item counts): the parse and deduplication then run once, and the
    lineage is cut at a durable copy in the shared folder.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_current_ratings(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """The current ratings of the rating log, written once under ``run_dir``."""
    return materialize(current_ratings(spark, tables_dir), f"{run_dir}/current_ratings")


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_from_lines(read_log(spark, tables_dir, "movie_lines"))


# -- results -------------------------------------------------------------------


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating per valid rating line, duplicates unresolved."""
    return parse_rating_text(read_log(spark, tables_dir, "rating_lines"))


def parse_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog row per valid catalog line, duplicates unresolved."""
    return parse_movie_text(read_log(spark, tables_dir, "movie_lines"))


def latest_rating_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and item, the rating on its last valid line and that line's number."""
    parsed = parse_rating_text(read_log(spark, tables_dir, "rating_lines"))
    return latest_by_key(parsed, ["user_id", "item_id"], "line_no", ["rating"])


def latest_movie_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item id, title and genres of its last valid catalog line and that line's number."""
    parsed = parse_movie_text(read_log(spark, tables_dir, "movie_lines"))
    return latest_by_key(parsed, ["item_id"], "line_no", ["title", "genres"])


def rating_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines the ingest rejects, with the reason."""
    return rating_quarantine(read_log(spark, tables_dir, "rating_lines"))


def movie_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines the ingest rejects."""
    return movie_quarantine(read_log(spark, tables_dir, "movie_lines"))


def overwritten_ratings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written on two or more valid lines, with the first and the winning rating."""
    parsed = parse_rating_text(read_log(spark, tables_dir, "rating_lines"))
    return first_and_last_by_key(parsed, ["user_id", "item_id"], "line_no", "rating").where(
        F.col("lines") >= 2
    )


def load_rating_log_into(
    lines: DataFrame, out_dir: str, table: str | None = None
) -> tuple[DataFrame, bool]:
    """Validate, quarantine, deduplicate and save the rating log.

    Invalid lines go to ``<out_dir>/quarantine`` with their reason; the
    current ratings are saved as a table (``table``, stored under
    ``<out_dir>/ratings``) only if that table does not exist yet.  Returns the
    saved ratings as read back, and whether they were created.
    """
    spark = lines.sparkSession
    rating_quarantine(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    ratings = current_ratings_from_lines(lines)
    path = f"{out_dir}/ratings"
    if table is None:
        ratings.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path), True
    created = save_table_if_absent(ratings, table, path)
    return spark.table(table), created


def load_movie_catalog_into(
    lines: DataFrame, out_dir: str, table: str | None = None
) -> tuple[DataFrame, bool]:
    """Validate, quarantine, deduplicate and save the catalog file."""
    spark = lines.sparkSession
    movie_quarantine(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    catalog = catalog_from_lines(lines)
    path = f"{out_dir}/catalog"
    if table is None:
        catalog.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path), True
    created = save_table_if_absent(catalog, table, path)
    return spark.table(table), created


def _fresh_table_name(run_dir: str, prefix: str) -> str:
    return f"{prefix}_{run_dir.rsplit('-', 1)[-1]}"


def load_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rating log into a new ratings table and return its rows."""
    run = new_run_dir(spark, "load-ratings")
    ratings, _ = load_rating_log_into(
        read_log(spark, tables_dir, "rating_lines"), run, _fresh_table_name(run, "ratings")
    )
    return ratings


def load_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalog file into a new catalog table and return its rows."""
    run = new_run_dir(spark, "load-catalog")
    catalog, _ = load_movie_catalog_into(
        read_log(spark, tables_dir, "movie_lines"), run, _fresh_table_name(run, "catalog")
    )
    return catalog


def repaired_ratings_into(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Save the ratings with repaired item ids to ``<out_dir>/ratings``, and the items that the catalog lacks to ``<out_dir>/unknown_items``."""
    parsed = parse_rating_text(read_log(spark, tables_dir, "rating_lines"))
    ratings = materialize(repaired_ratings(parsed, current_catalog(spark, tables_dir)), f"{out_dir}/ratings")
    unknown_items(ratings).write.mode("errorifexists").parquet(f"{out_dir}/unknown_items")
    return ratings


def repair_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings, with movie ids that lost their leading zeros written as the catalog does."""
    return repaired_ratings_into(spark, tables_dir, new_run_dir(spark, "repair-ids"))


def reconcile_rating_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key on which the keyed rating store and the rating log disagree."""
    return store_differences(current_ratings(spark, tables_dir), read_table(spark, tables_dir, "rating_store"))


def save_table_if_absent_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the current ratings under a new table name; report whether it was created."""
    run = new_run_dir(spark, "save-ratings")
    ratings = current_ratings(spark, tables_dir)
    created = save_table_if_absent(ratings, _fresh_table_name(run, "ratings"), f"{run}/ratings")
    return created_flag(spark, created)


# -- statements of the same results in DuckDB, over the raw tables ---------------

CURRENT_RATINGS_SQL = f"""
SELECT user_id, item_id, arg_max(rating, line_no) AS rating
FROM ({VALID_RATING_LINES_SQL}) GROUP BY user_id, item_id
"""

LATEST_RATING_PER_KEY_SQL = f"""
SELECT user_id, item_id, arg_max(rating, line_no) AS rating, max(line_no) AS line_no
FROM ({VALID_RATING_LINES_SQL}) GROUP BY user_id, item_id
"""

CURRENT_CATALOG_SQL = f"""
SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
FROM ({VALID_MOVIE_LINES_SQL}) GROUP BY item_id
"""

LATEST_MOVIE_PER_ID_SQL = f"""
SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres, max(line_no) AS line_no
FROM ({VALID_MOVIE_LINES_SQL}) GROUP BY item_id
"""

OVERWRITTEN_RATINGS_SQL = f"""
SELECT user_id, item_id, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       arg_min(rating, line_no) AS first_rating, arg_max(rating, line_no) AS last_rating
FROM ({VALID_RATING_LINES_SQL}) GROUP BY user_id, item_id HAVING count(*) >= 2
"""

PARSE_RATING_LINES_SQL = VALID_RATING_LINES_SQL
PARSE_MOVIE_LINES_SQL = VALID_MOVIE_LINES_SQL
RATING_INGEST_QUARANTINE_SQL = RATING_QUARANTINE_SQL
MOVIE_INGEST_QUARANTINE_SQL = MOVIE_QUARANTINE_SQL

REPAIR_MOVIE_IDS_SQL = f"""
WITH c AS MATERIALIZED (SELECT item_id FROM ({CURRENT_CATALOG_SQL})),
     l AS (SELECT line_no, user_id, rating, CASE WHEN item_id NOT IN (SELECT item_id FROM c)
                  AND regexp_full_match(item_id, '[0-9]{{1,6}}') AND lpad(item_id, 7, '0') IN (SELECT item_id FROM c)
                  THEN lpad(item_id, 7, '0') ELSE item_id END AS item_id
           FROM ({VALID_RATING_LINES_SQL}))
SELECT user_id, item_id, arg_max(rating, line_no) AS rating, item_id IN (SELECT item_id FROM c) AS in_catalog
FROM l GROUP BY user_id, item_id
"""

RECONCILE_RATING_STORE_SQL = f"""
WITH l AS (SELECT user_id || '::' || item_id AS row_key, rating AS log_rating FROM ({CURRENT_RATINGS_SQL})),
     b AS (SELECT coalesce(l.row_key, s.row_key) AS row_key, log_rating, score,
                  CASE WHEN s.row_key IS NULL THEN 'missing' WHEN l.row_key IS NULL THEN 'extra'
                       WHEN NOT coalesce(regexp_full_match(score, '[+-]?[0-9]+'), false) OR try_cast(score AS INTEGER) IS NULL THEN 'unreadable'
                       WHEN try_cast(score AS INTEGER) <> log_rating THEN 'different' END AS problem
           FROM l FULL JOIN rating_store s ON s.row_key = l.row_key)
SELECT row_key, problem, log_rating, score FROM b WHERE problem IS NOT NULL
"""
