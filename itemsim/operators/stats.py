"""Per-item and per-user statistics over current ratings, and catalog merges.

All aggregations group by the id as exact text, so ``42`` and ``0000042`` are
two items.  Spark aggregates partially on the map side, so a hot item or a
busy user costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.joins import broadcast_if_small


def item_rating_count(ratings: DataFrame) -> DataFrame:
    """``(item_id, rating_count)``: number of current ratings per rated item."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("rating_count"))


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    """``(item_id, mean_rating)``: exact sum over count per rated item, unrounded."""
    return ratings.groupBy("item_id").agg(
        (F.sum(F.col("rating").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("mean_rating")
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """``(item_id, rating_count, mean_rating)`` in one pass."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        (F.sum(F.col("rating").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("mean_rating"),
    )


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """``(user_id, ratings, pair_rows)``: ratings k per user and the k(k-1)/2 pairs they make."""
    k = F.count(F.lit(1))
    return ratings.groupBy("user_id").agg(k.alias("ratings"), (k * (k - 1) / 2).cast("bigint").alias("pair_rows"))


def approx_item_rater_count(ratings: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """``(item_id, approx_raters)``: HyperLogLog estimate of distinct raters per item.

    Works on raw parsed lines as well as on current ratings: repeated lines and
    re-ratings hash to the same user and do not inflate the estimate.  The
    sketch is merged across tasks, so no item's raters gather in one place.  An
    item's sketch grows with its raters up to ``2 ** sketch_bits`` registers,
    so the many items with few raters take few bytes; 13 bits give a standard
    error of about 1%.
    """
    return ratings.groupBy("item_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)), F.lit(1)).cast("bigint").alias("approx_raters")
    )


def upsert_item_counts(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge fresh counts into a catalog ``(item_id, title, genres, rating_count)``.

    A counted id missing from the catalog gains a row with only its count; an
    item with no fresh count keeps its old count (or none).  The result is a
    new DataFrame; write it to a new location rather than over its input.
    """
    fresh = counts.select("item_id", F.col("rating_count").alias("_fresh"))
    return (
        items.join(fresh, "item_id", "full")
        .select(
            "item_id",
            "title",
            "genres",
            F.coalesce("_fresh", "rating_count").alias("rating_count"),
        )
    )


def upsert_store_counts(store: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge fresh counts into the raw item store, keeping its text cells.

    Counted ids get the count as decimal text; other rows keep their cell as
    it was, NULL included.  New ids gain a row with NULL name and genres.
    """
    fresh = counts.select(F.col("item_id").alias("movie_id"), F.col("rating_count").alias("_fresh"))
    return (
        store.select("movie_id", "name", "genres", "rating_count")
        .join(fresh, "movie_id", "full")
        .select(
            "movie_id",
            "name",
            "genres",
            F.coalesce(F.col("_fresh").cast("string"), F.col("rating_count")).alias("rating_count"),
        )
    )


def attach_item_counts(ratings: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Each rating with its item's stored count; ratings without a catalog row are kept.

    ``item_counts`` holds one row per item id, so this left join never grows
    the rating table.  It is broadcast when its row count passes the size
    check, so a hot item's ratings never meet in one task; otherwise Spark
    sort-merges, and adaptive execution splits the hot item's partition.
    """
    counts = broadcast_if_small(item_counts.select("item_id", "rating_count"))
    return ratings.join(counts, "item_id", "left").select("user_id", "item_id", "rating", "rating_count")


def count_rows(**tables: DataFrame) -> DataFrame:
    """``(table_name, rows)``: the number of rows of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Ids whose stored count differs from a fresh one (NULL differs from any number).

    ``stored``: ``(item_id, rating_count)``; ``fresh``: ``(item_id, rating_count)``.
    """
    s = stored.select(F.col("item_id").alias("movie_id"), F.col("rating_count").alias("stored_count"))
    f = fresh.select(F.col("item_id").alias("movie_id"), F.col("rating_count").alias("fresh_count"))
    return s.join(f, "movie_id", "full").where(~F.col("stored_count").eqNullSafe(F.col("fresh_count")))


def catalog_with_stats(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog ``(item_id, title, genres)`` with each item's count and mean.

    Rated ids missing from the catalog appear with NULL title and genres;
    catalog items without ratings have NULL statistics.
    """
    stats = item_rating_stats(ratings)
    return catalog.select("item_id", "title", "genres").join(stats, "item_id", "full").select(
        "item_id", "title", "genres", "rating_count", "mean_rating"
    )
