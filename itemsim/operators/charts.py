"""Ranked lists of items for visitors: the best rated of each genre, and those that gain raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.operators.joins import broadcast_if_small
from itemsim.sources.tables import in_even_parts, shared_dir

# Items in each list, and ratings at the overall mean that each item's own are averaged with.
LISTED = 10
MEAN_WEIGHT = 25


def best_by_genre(ratings: DataFrame, catalog: DataFrame, count: int = LISTED, mean_weight: int = MEAN_WEIGHT) -> DataFrame:
    """``(genre, rank, item_id, title, rating_count, score)``: the ``count`` best rated items of each genre.

    The score is the mean of the item's ratings together with ``mean_weight``
    ratings at the overall mean, so that a few high ratings don't decide.
    ``catalog`` holds ``(item_id, title, genres)`` with ``|`` between genres;
    equal scores go by ``item_id``.
    """
    shared_dir(ratings.sparkSession)
    sums = ratings.groupBy("item_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("rating_count")).checkpoint()
    mean = sums.agg(F.sum("total") / F.sum("rating_count")).first()[0]
    score = F.round((F.col("total") + mean_weight * F.lit(mean)) / (F.col("rating_count") + mean_weight), 9)
    labels = F.array_distinct(F.filter(F.transform(F.split("genres", r"\|"), lambda label: F.trim(label)), lambda label: label != ""))
    listed = catalog.select("item_id", "title", F.explode(labels).alias("genre"))
    scored = listed.join(broadcast_if_small(sums.select("item_id", "rating_count", score.alias("score"))), "item_id")
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("score"), "item_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("genre", "rank", "item_id", "title", "rating_count", "score")


def trending_items(stamped: DataFrame, catalog: DataFrame, count: int = LISTED, rows: int | None = None) -> DataFrame:
    """``(month, rank, item_id, title, raters, previous)``: for each month the items that gained the most raters.

    ``stamped`` holds ``(user_id, item_id, stamp)``, the stamp in Unix seconds;
    months are those of UTC.  A user counts once per item and month.
    ``previous`` is the number of the month before, equal gains go by
    ``item_id``, and ``title`` is NULL for items that ``catalog`` lacks.  With
    ``rows``, about how many ``stamped`` has, no task looks for repeated users
    among more than a bounded share of them.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("stamp") / 86400).cast("int"))
    active = stamped.select(F.trunc(day, "month").alias("month"), "item_id", "user_id")
    if rows is not None:
        active = in_even_parts(active, rows, "month", "item_id", "user_id")
    raters = active.distinct().groupBy("month", "item_id").agg(F.count(F.lit(1)).alias("raters"))
    # A few rows per item: one for each month.
    earlier = Window.partitionBy("item_id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    compared = raters.withColumn("previous", F.when(follows, F.lag("raters").over(earlier)).otherwise(0))
    gain = F.col("raters") - F.col("previous")
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc(gain), "item_id"))
    best = compared.where(gain > 0).withColumn("rank", rank).where(F.col("rank") <= count)
    # At most `count` rows a month, so the catalog is only looked up for these.
    return best.join(catalog.select("item_id", "title"), "item_id", "left").select("month", "rank", "item_id", "title", "raters", "previous")
