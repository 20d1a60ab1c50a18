"""Items whose rater sets largely overlap, found by MinHash without pairing co-rated items.

Each item's raters are summed up by the least value of many hash functions.
Two items agree on one such value with a probability equal to the Jaccard
similarity of their rater sets.  The values are cut into bands, and items that
agree on a whole band are candidates, whose similarity is then estimated from
all values.

Items with one and the same rater set are one entry until the end, so that any
number of them costs no more than one.  Their pairs, and those of bands that
many sets share, are formed on the grid of :mod:`itemsim.operators.pairs`,
which spreads a large group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.operators.pairs import pair_join
from itemsim.sources.tables import in_even_parts, new_run_dir, shared_dir

# Hash functions, and values per band.  A pair at a similarity of 0.5 agrees on some band in 98 of 100 cases.
HASHES = 256
BAND_ROWS = 4

# Raters of one item that a task sums up at most, on average.
SHARE_RATERS = 500_000

# Pairs are listed from this similarity on.
LEAST_JACCARD = 0.5

# How far an estimate may lie below that: two and a half times its standard deviation there.
MARGIN = 0.08


def rater_sets(raters: DataFrame, rows: int | None = None) -> DataFrame:
    """``(item_id, k, set_a, set_b, least)`` per item of ``raters (item_id, user_id)``, repeated rows counting once.

    ``k`` is the number of raters; with two 64-bit sums ``set_a`` and
    ``set_b`` it tells rater sets apart.  ``least`` are the least hash values.
    With ``rows``, about how many ``raters`` has, no task looks for repeated
    rows among more than a bounded share of them.
    """
    if rows is not None:
        raters = in_even_parts(raters, rows, "item_id", "user_id")
    stored = f"{new_run_dir(raters.sparkSession, 'raters')}/rows"
    raters.distinct().write.parquet(stored)
    hashed = raters.sparkSession.read.parquet(stored).select("item_id", F.xxhash64("user_id").alias("u"), F.xxhash64(F.lit(1), "user_id").alias("v"))
    # An item's entry is long, so each task gets all raters of few items, and only a share of a very popular item's.
    k = hashed.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    popular = k.where(F.col("raters") > SHARE_RATERS).select("item_id", F.ceil(F.col("raters") / SHARE_RATERS).alias("shares"))
    share = F.pmod(F.col("u"), F.coalesce("shares", F.lit(1))).alias("share")
    # One row at most for each SHARE_RATERS raters.
    shared = hashed.join(F.broadcast(popular), "item_id", "left").select("item_id", "u", "v", share)
    hashed = in_even_parts(shared, hashed.count(), "item_id", "share")
    least = [F.min(F.shiftright(F.xxhash64("u", F.lit(i)), 32).cast("int")).alias(f"h{i}") for i in range(HASHES)]
    summed = hashed.groupBy("item_id").agg(F.count(F.lit(1)).alias("k"), F.bit_xor("u").alias("set_a"), F.bit_xor("v").alias("set_b"), *least)
    return summed.select("item_id", "k", "set_a", "set_b", F.array(*[f"h{i}" for i in range(HASHES)]).alias("least"))


def estimated_jaccard(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Jaccard similarity of two sets by their least hash values, moved to the nearest that sets of their sizes can have."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(HASHES)
    common = F.least(F.round(equal * (size_a + size_b) / (1 + equal)), size_a, size_b)
    return common / (size_a + size_b - common)


def overlap_candidates(raters: DataFrame, least_jaccard: float = LEAST_JACCARD, rows: int | None = None) -> DataFrame:
    """``(item_a, item_b, approx_jaccard)``: pairs of items whose rater sets have about ``least_jaccard`` or more in common.

    ``raters`` holds ``(item_id, user_id)``, about ``rows`` rows if given.  Estimates are within 0.1 of the
    exact value in over 95 of 100 pairs; pairs a little below the limit may be
    listed as well.  ``item_a < item_b`` in binary text order.
    """
    shared_dir(raters.sparkSession)
    items = rater_sets(raters, rows).withColumn("set_id", F.xxhash64("k", "set_a", "set_b")).checkpoint()
    sets = items.groupBy("set_id").agg(F.first("k").alias("k"), F.first("least").alias("least")).checkpoint()
    members = items.select("set_id", "item_id")

    bands = F.array(*[F.xxhash64(F.lit(i), F.slice("least", i + 1, BAND_ROWS)) for i in range(0, HASHES, BAND_ROWS)])
    banded = sets.select(F.explode(bands).alias("user_id"), F.col("set_id").alias("item_id"), F.lit(0).alias("rating"))
    met = pair_join(banded).select("item_a", "item_b").distinct()

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(f"item_{name}"), F.col("k").alias(f"k_{name}"), F.col("least").alias(f"least_{name}"))

    jaccard = estimated_jaccard(F.col("least_a"), F.col("least_b"), F.col("k_a"), F.col("k_b"))
    near = met.join(side("a"), "item_a").join(side("b"), "item_b").select("item_a", "item_b", jaccard.alias("approx_jaccard"))
    near = near.where(F.col("approx_jaccard") >= least_jaccard - MARGIN)

    first, second = (members.select(F.col("set_id").alias(f"item_{s}"), F.col("item_id").alias(s)) for s in "ab")
    apart = near.join(first, "item_a").join(second, "item_b").select("a", "b", "approx_jaccard")
    same = pair_join(members.select(F.col("set_id").alias("user_id"), "item_id", F.lit(0).alias("rating")))
    every = apart.union(same.select("item_a", "item_b", F.lit(1.0)))
    return every.select(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"), "approx_jaccard")
