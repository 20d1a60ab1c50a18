"""Similarity results and jobs over the rating log or the keyed stores.

Each function named after a result takes ``(spark, tables_dir)``.  Pair
queries over every co-rated pair grow with the sum of k(k-1)/2 over users;
anchor-led queries filter the lead ratings first and grow with the anchors'
ratings times their raters' activity.

A result that reads the current ratings several times first writes them to
the shared folder and leaves them there, as the result is read later.  To make
several results from one copy, and to have it removed after use, store the
ratings in a job's folder and pass them on::

    with job_folder(spark, "reports") as folder:
        ratings = stored_current_ratings(spark, tables_dir, folder)
        item_similarity_full(spark, tables_dir, ratings).write.parquet(...)
        anchor_set_similarity(spark, tables_dir, ratings).write.parquet(...)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.operators import similarity as sim, stats
from itemsim.operators.pairs import all_pair_moments, corating_pairs as pair_rows
from itemsim.plans.ingest import (
    CURRENT_RATINGS_SQL,
    materialize,
    stored_current_ratings,
    load_movie_catalog_into,
    load_rating_log_into,
)
from itemsim.plans.statistics import store_ratings
from itemsim.sources.keyed_stores import KEYED_RATINGS_SQL, STORED_COUNTS_SQL, stored_item_counts
from itemsim.sources.sinks import export_similarity_text, write_sorted_parquet
from itemsim.sources.tables import new_run_dir, read_log, read_table

# Name of the anchor list used by the standard similarity reports.
LAUNCH_SET = "launch"

PAIR_ORDER = ["item_a", "item_b"]


def job_ratings(spark: SparkSession, tables_dir: str, label: str, ratings: DataFrame | None = None) -> DataFrame:
    """``ratings`` if given, else the rating log's current ratings, written once as the job reads them repeatedly."""
    return ratings if ratings is not None else stored_current_ratings(spark, tables_dir, new_run_dir(spark, label))


def launch_anchors(spark: SparkSession, tables_dir: str, support_override: int | None = None) -> DataFrame:
    return sim.anchor_table(
        read_table(spark, tables_dir, "anchor_sets"), LAUNCH_SET, support_override=support_override
    )


def corating_pairs(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Every user's pairs of distinct rated items with both ratings."""
    return pair_rows(job_ratings(spark, tables_dir, "corating-pairs", ratings))


def pair_moments(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Exact co-rater count and rating sums per co-rated pair."""
    return all_pair_moments(job_ratings(spark, tables_dir, "pair-moments", ratings))


def pearson_similarity(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Pearson correlation per co-rated pair (0 when undefined)."""
    return sim.pearson_similarity(job_ratings(spark, tables_dir, "pearson-similarity", ratings))


def cosine_similarity(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Cosine of co-raters' raw ratings per co-rated pair."""
    return sim.cosine_similarity(job_ratings(spark, tables_dir, "cosine-similarity", ratings))


def jaccard_similarity(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Jaccard overlap of rater sets per co-rated pair."""
    return sim.jaccard_similarity(job_ratings(spark, tables_dir, "jaccard-similarity", ratings))


def all_pairs_similarity(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Pearson, cosine, Jaccard and support for every co-rated pair."""
    return sim.all_pairs_similarity(job_ratings(spark, tables_dir, "all-pairs-similarity", ratings))


def filter_anchor_items(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Co-rated pairs led by a launch anchor, with their co-rater count."""
    moments = sim.anchored_moments(job_ratings(spark, tables_dir, "filter-anchor-items", ratings), launch_anchors(spark, tables_dir))
    return moments.select("item_a", "item_b", "n")


def filter_min_support(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Launch-anchor pairs with at least their anchor's required co-raters."""
    moments = sim.anchored_moments(job_ratings(spark, tables_dir, "filter-min-support", ratings), launch_anchors(spark, tables_dir))
    return moments.where(F.col("n") >= F.col("min_support")).select("item_a", "item_b", "n")


def item_similarity_basic(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Cosine, Pearson and support for launch-anchor pairs, no threshold."""
    return sim.item_similarity_basic(job_ratings(spark, tables_dir, "item-similarity-basic", ratings), launch_anchors(spark, tables_dir))


def item_similarity_full(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """The standard report: all scores and counts for launch-anchor pairs meeting their threshold."""
    return sim.item_similarity_full(job_ratings(spark, tables_dir, "item-similarity-full", ratings), launch_anchors(spark, tables_dir))


def item_similarity_full_min2(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """The standard report with at least two co-raters for every anchor."""
    return sim.item_similarity_full(
        job_ratings(spark, tables_dir, "item-similarity-full-min2", ratings), launch_anchors(spark, tables_dir, support_override=2)
    )


def anchor_similarity_either_side(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """Every neighbour of each launch anchor, the anchor always first."""
    return sim.item_similarity_full(
        job_ratings(spark, tables_dir, "anchor-similarity-either-side", ratings), launch_anchors(spark, tables_dir), side="either"
    )


def anchor_set_similarity(spark: SparkSession, tables_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """The standard report for every named anchor list at once, tagged with its name."""
    anchors = sim.anchor_table(read_table(spark, tables_dir, "anchor_sets"), set_name=None)
    return sim.anchored_similarity(job_ratings(spark, tables_dir, "anchor-set-similarity", ratings), anchors)


def _rendered_and_written(spark: SparkSession, rows: DataFrame, layout: str, label: str) -> DataFrame:
    run = new_run_dir(spark, label)
    saved = write_sorted_parquet(rows, f"{run}/rows", PAIR_ORDER)
    return export_similarity_text(saved, layout, f"{run}/{layout}")


def basic_record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic similarity rows as colon-packed text records, written as text files."""
    return _rendered_and_written(spark, item_similarity_basic(spark, tables_dir), "basic_record", "basic-records")


def basic_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic similarity rows as report lines, written as text files."""
    return _rendered_and_written(spark, item_similarity_basic(spark, tables_dir), "basic_report", "basic-reports")


def full_record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard report rows as four-decimal records, written as text files."""
    return _rendered_and_written(spark, item_similarity_full(spark, tables_dir), "full_record", "full-records")


def full_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard report rows as report lines, written as text files."""
    return _rendered_and_written(spark, item_similarity_full(spark, tables_dir), "full_report", "full-reports")


def save_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the standard report as typed files sorted by pair and read it back."""
    run = new_run_dir(spark, "similarities")
    return write_sorted_parquet(item_similarity_full(spark, tables_dir), f"{run}/similarities", PAIR_ORDER)


def basic_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine and Pearson for launch-anchor pairs from the rating store, records written."""
    run = new_run_dir(spark, "basic-job")
    ratings = materialize(store_ratings(spark, tables_dir), f"{run}/store_ratings")
    rows = sim.item_similarity_basic(ratings, launch_anchors(spark, tables_dir))
    saved = write_sorted_parquet(rows, f"{run}/similarities", PAIR_ORDER)
    export_similarity_text(saved, "basic_record", f"{run}/records")
    return saved


def full_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scores for launch-anchor pairs from the keyed stores, with stored counts; records and report written."""
    run = new_run_dir(spark, "full-job")
    counts = stored_item_counts(read_table(spark, tables_dir, "movie_store"))
    ratings = materialize(store_ratings(spark, tables_dir), f"{run}/store_ratings")
    rows = sim.item_similarity_full(ratings, launch_anchors(spark, tables_dir), item_counts=counts)
    saved = write_sorted_parquet(rows, f"{run}/similarities", PAIR_ORDER)
    export_similarity_text(saved, "full_record", f"{run}/records")
    export_similarity_text(saved, "full_report", f"{run}/report")
    return saved


def raw_to_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both raw logs, merge fresh counts into the catalog, then score launch-anchor pairs."""
    run = new_run_dir(spark, "raw-job")
    catalog, _ = load_movie_catalog_into(read_log(spark, tables_dir, "movie_lines"), f"{run}/catalog_load")
    ratings, _ = load_rating_log_into(read_log(spark, tables_dir, "rating_lines"), f"{run}/rating_load")
    merged = stats.upsert_item_counts(
        catalog.withColumn("rating_count", F.lit(None).cast("bigint")), stats.item_rating_count(ratings)
    )
    merged.write.mode("errorifexists").parquet(f"{run}/catalog_counted")
    counts = spark.read.parquet(f"{run}/catalog_counted")
    rows = sim.item_similarity_full(ratings, launch_anchors(spark, tables_dir), item_counts=counts)
    return write_sorted_parquet(rows, f"{run}/similarities", PAIR_ORDER)


# -- statements of the same results in DuckDB --------------------------------------


def _pairs_sql(ratings_sql: str) -> str:
    return f"""
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM ({ratings_sql}) a JOIN ({ratings_sql}) b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""


def _moments_sql(pairs_sql: str) -> str:
    return f"""
SELECT item_a, item_b, count(*) AS n,
       CAST(sum(rating_a) AS BIGINT) AS sx, CAST(sum(rating_b) AS BIGINT) AS sy,
       CAST(sum(rating_a * rating_a) AS BIGINT) AS sxx, CAST(sum(rating_b * rating_b) AS BIGINT) AS syy,
       CAST(sum(rating_a * rating_b) AS BIGINT) AS sxy
FROM ({pairs_sql}) GROUP BY item_a, item_b
"""


def _scores_sql(moments_sql: str, counts_sql: str) -> str:
    return f"""
SELECT m.item_a, m.item_b,
       coalesce((n * CAST(sxy AS DOUBLE) - CAST(sx AS DOUBLE) * sy)
                / nullif(sqrt(n * CAST(sxx AS DOUBLE) - CAST(sx AS DOUBLE) * sx)
                         * sqrt(n * CAST(syy AS DOUBLE) - CAST(sy AS DOUBLE) * sy), 0), 0) AS pearson,
       CASE WHEN n = 1 THEN -1 ELSE CAST(sxy AS DOUBLE) / nullif(sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE)), 0) END
         AS cosine,
       CAST(n AS DOUBLE) / nullif(CAST(ca.rating_count AS DOUBLE) + cb.rating_count - n, 0) AS jaccard,
       n, ca.rating_count AS n_a, cb.rating_count AS n_b
FROM ({moments_sql}) m
LEFT JOIN ({counts_sql}) ca ON ca.item_id = m.item_a
LEFT JOIN ({counts_sql}) cb ON cb.item_id = m.item_b
"""


def _anchors_sql(set_filter: str = "set_name = 'launch'", support: str = "max(coalesce(min_support, 1))") -> str:
    return f"""
SELECT set_name, movie_id AS item_id, {support} AS min_support FROM anchor_sets WHERE {set_filter}
GROUP BY set_name, movie_id
"""


def _counts_sql(ratings_sql: str) -> str:
    return f"SELECT item_id, count(*) AS rating_count FROM ({ratings_sql}) GROUP BY item_id"


def scores_sql(ratings_sql: str) -> str:
    """All scores of every co-rated pair of the ratings that ``ratings_sql`` selects."""
    return _scores_sql(_moments_sql(_pairs_sql(ratings_sql)), _counts_sql(ratings_sql))


CORATING_PAIRS_SQL = _pairs_sql(CURRENT_RATINGS_SQL)
PAIR_MOMENTS_SQL = _moments_sql(CORATING_PAIRS_SQL)
ALL_PAIRS_SIMILARITY_SQL = _scores_sql(PAIR_MOMENTS_SQL, _counts_sql(CURRENT_RATINGS_SQL))
PEARSON_SIMILARITY_SQL = f"SELECT item_a, item_b, pearson, n FROM ({ALL_PAIRS_SIMILARITY_SQL})"
COSINE_SIMILARITY_SQL = f"SELECT item_a, item_b, cosine, n FROM ({ALL_PAIRS_SIMILARITY_SQL})"
JACCARD_SIMILARITY_SQL = f"SELECT item_a, item_b, jaccard, n, n_a, n_b FROM ({ALL_PAIRS_SIMILARITY_SQL})"

LAUNCH_ANCHORS_SQL = _anchors_sql()

FILTER_ANCHOR_ITEMS_SQL = f"""
SELECT item_a, item_b, n FROM ({PAIR_MOMENTS_SQL}) WHERE item_a IN (SELECT item_id FROM ({LAUNCH_ANCHORS_SQL}))
"""

FILTER_MIN_SUPPORT_SQL = f"""
SELECT m.item_a, m.item_b, m.n FROM ({PAIR_MOMENTS_SQL}) m JOIN ({LAUNCH_ANCHORS_SQL}) a ON a.item_id = m.item_a
WHERE m.n >= a.min_support
"""

ITEM_SIMILARITY_BASIC_SQL = f"""
SELECT item_a, item_b, cosine, pearson, n FROM ({ALL_PAIRS_SIMILARITY_SQL})
WHERE item_a IN (SELECT item_id FROM ({LAUNCH_ANCHORS_SQL}))
"""


def _flagship_sql(ratings_sql: str, counts_sql: str, anchors_sql: str) -> str:
    scores = _scores_sql(_moments_sql(_pairs_sql(ratings_sql)), counts_sql)
    return f"""
SELECT s.* FROM ({scores}) s JOIN ({anchors_sql}) a ON a.item_id = s.item_a WHERE s.n >= a.min_support
"""


ITEM_SIMILARITY_FULL_SQL = _flagship_sql(CURRENT_RATINGS_SQL, _counts_sql(CURRENT_RATINGS_SQL), LAUNCH_ANCHORS_SQL)
ITEM_SIMILARITY_FULL_MIN2_SQL = _flagship_sql(
    CURRENT_RATINGS_SQL, _counts_sql(CURRENT_RATINGS_SQL), _anchors_sql(support="2")
)

ANCHOR_SET_SIMILARITY_SQL = f"""
SELECT a.set_name, s.* FROM ({ALL_PAIRS_SIMILARITY_SQL}) s
JOIN ({_anchors_sql(set_filter='true')}) a ON a.item_id = s.item_a WHERE s.n >= a.min_support
"""

ANCHOR_SIMILARITY_EITHER_SIDE_SQL = f"""
WITH s AS ({ALL_PAIRS_SIMILARITY_SQL}), a AS ({LAUNCH_ANCHORS_SQL})
SELECT s.item_a, s.item_b, s.pearson, s.cosine, s.jaccard, s.n, s.n_a, s.n_b
FROM s JOIN a ON a.item_id = s.item_a WHERE s.n >= a.min_support
UNION ALL
SELECT s.item_b AS item_a, s.item_a AS item_b, s.pearson, s.cosine, s.jaccard, s.n, s.n_b AS n_a, s.n_a AS n_b
FROM s JOIN a ON a.item_id = s.item_b WHERE s.n >= a.min_support
"""

SAVE_SIMILARITIES_SQL = ITEM_SIMILARITY_FULL_SQL
RAW_TO_SIMILARITY_JOB_SQL = ITEM_SIMILARITY_FULL_SQL

BASIC_SIMILARITY_JOB_SQL = f"""
SELECT item_a, item_b, cosine, pearson, n
FROM ({_scores_sql(_moments_sql(_pairs_sql(KEYED_RATINGS_SQL)), _counts_sql(KEYED_RATINGS_SQL))})
WHERE item_a IN (SELECT item_id FROM ({LAUNCH_ANCHORS_SQL}))
"""

FULL_SIMILARITY_JOB_SQL = _flagship_sql(KEYED_RATINGS_SQL, STORED_COUNTS_SQL, LAUNCH_ANCHORS_SQL)

