"""Co-rating pairs and their moments.

For every user, every pair of distinct items they rated yields one row with
both ratings.  Summed per pair, those rows give the exact moments
``n, sx, sy, sxx, syy, sxy`` from which every similarity score follows.  When
every pair is wanted, :mod:`itemsim.operators.tiles` forms and sums them.

Pair rows grow as k(k-1)/2 for a user with k ratings, so one busy user can
outweigh everyone else.  The self-join therefore runs on a per-user grid: a
user whose ratings exceed ``cell_rows`` on a side has that side split into
``ceil(k / cell_rows)`` hash buckets of items, and each (lead bucket, partner
bucket) cell becomes its own join key.  Lead rows are copied once per partner
bucket and partner rows once per lead bucket, so every item pair still meets
in exactly one cell; no user is capped or sampled, and no task receives more
than about ``cell_rows**2`` pair rows from one user.  Users below the limit
use a single cell and are not copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.operators.joins import broadcast_if_small
from itemsim.operators.tiles import BLOCK_ROWS, MOMENT_SCHEMA, Output, moment_rows, tiled_pairs
from itemsim.sources.tables import shared_dir

# Ratings per user and side above which the user's pair rows are split.
DEFAULT_CELL_ROWS = 2048

SIDES = ("first", "either")

_LEAD_SPLITS = "_lead_splits"
_PARTNER_SPLITS = "_partner_splits"


def _splits(k: F.Column, cell_rows: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(k / F.lit(cell_rows))).cast("int")


def _heavy_users(lead: DataFrame, partner: DataFrame | None, cell_rows: int) -> DataFrame:
    """``(user_id, _lead_splits, _partner_splits)`` for users that need splitting.

    One partial aggregation per side counts each user's ratings; only users
    above ``cell_rows`` on some side are kept, so the table holds at most
    (ratings / cell_rows) rows.
    """
    if partner is None:
        k = lead.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
        return k.where(F.col("k") > cell_rows).select(
            "user_id",
            _splits(F.col("k"), cell_rows).alias(_LEAD_SPLITS),
            _splits(F.col("k"), cell_rows).alias(_PARTNER_SPLITS),
        )
    sides = lead.select("user_id", F.lit(1).alias("_l"), F.lit(0).alias("_p")).unionByName(
        partner.select("user_id", F.lit(0).alias("_l"), F.lit(1).alias("_p"))
    )
    k = sides.groupBy("user_id").agg(F.sum("_l").alias("kl"), F.sum("_p").alias("kp"))
    return k.where((F.col("kl") > cell_rows) | (F.col("kp") > cell_rows)).select(
        "user_id",
        _splits(F.col("kl"), cell_rows).alias(_LEAD_SPLITS),
        _splits(F.col("kp"), cell_rows).alias(_PARTNER_SPLITS),
    )


def _with_splits(df: DataFrame, heavy: DataFrame) -> DataFrame:
    return df.join(heavy, "user_id", "left").withColumns(
        {
            _LEAD_SPLITS: F.coalesce(_LEAD_SPLITS, F.lit(1)),
            _PARTNER_SPLITS: F.coalesce(_PARTNER_SPLITS, F.lit(1)),
        }
    )


def _bucket(item: str, splits: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(item)), F.col(splits).cast("bigint")).cast("int")


def _copies(splits: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(splits) - 1))


def pair_join(
    lead: DataFrame,
    partner: DataFrame | None = None,
    side: str = "first",
    lead_extra: Sequence[str] = (),
    partner_extra: Sequence[str] = (),
    cell_rows: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """Pair each lead rating with the same user's other ratings.

    ``lead`` and ``partner`` hold ``(user_id, item_id, rating, ...)``; with
    ``partner=None`` the lead ratings pair with themselves.  ``side='first'``
    keeps pairs with ``item_a < item_b`` (binary text order); ``'either'``
    keeps every partner item other than the lead item.  Columns named in
    ``lead_extra`` / ``partner_extra`` travel with the lead / partner rows.

    Output: ``user_id, item_a, item_b, rating_a, rating_b`` plus the extras.
    """
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    # The heavy-user table is small and read by both sides: checkpoint it once
    # (to the shared checkpoint folder) so its count and both joins read files.
    shared_dir(lead.sparkSession)
    heavy = broadcast_if_small(_heavy_users(lead, partner, cell_rows).checkpoint(eager=True))
    other = lead if partner is None else partner

    a = (
        _with_splits(lead, heavy)
        .select(
            "user_id",
            F.col("item_id").alias("item_a"),
            F.col("rating").alias("rating_a"),
            *lead_extra,
            _bucket("item_id", _LEAD_SPLITS).alias("_cell_a"),
            _copies(_PARTNER_SPLITS).alias("_cell_b"),
        )
    )
    b = (
        _with_splits(other, heavy)
        .select(
            F.col("user_id").alias("_user_b"),
            F.col("item_id").alias("item_b"),
            F.col("rating").alias("rating_b"),
            *partner_extra,
            _copies(_LEAD_SPLITS).alias("_cell_a_b"),
            _bucket("item_id", _PARTNER_SPLITS).alias("_cell_b_b"),
        )
    )
    order = F.col("item_a") < F.col("item_b") if side == "first" else F.col("item_a") != F.col("item_b")
    joined = a.join(
        b,
        (F.col("user_id") == F.col("_user_b"))
        & (F.col("_cell_a") == F.col("_cell_a_b"))
        & (F.col("_cell_b") == F.col("_cell_b_b"))
        & order,
        "inner",
    )
    return joined.select(
        "user_id", "item_a", "item_b", "rating_a", "rating_b", *lead_extra, *partner_extra
    )


def corating_pairs(ratings: DataFrame, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """``(user_id, item_a, item_b, rating_a, rating_b)`` for every user and item pair, ``item_a < item_b``."""
    return pair_join(ratings.select("user_id", "item_id", "rating"), cell_rows=cell_rows)


def moment_aggregates() -> list[F.Column]:
    """Exact 64-bit pair moments over pair rows."""
    x = F.col("rating_a").cast("bigint")
    y = F.col("rating_b").cast("bigint")
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    ]


MOMENT_COLUMNS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def pair_moments(pairs: DataFrame, keys: Sequence[str] = ("item_a", "item_b")) -> DataFrame:
    """``(*keys, n, sx, sy, sxx, syy, sxy)`` summed per pair (partial sums map-side)."""
    return pairs.groupBy(*keys).agg(*moment_aggregates())


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows (name)``, one for each id, with a gapless number ``<name>_no`` from 0 in the order of the rows."""
    shared_dir(rows.sparkSession)
    spread = rows.select(name).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    # One row per partition: the number of ids in the partitions before it.
    sizes = spread.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select("_part", before.alias("_first"))
    number = F.col("_first") + F.col("_at") - F.shiftleft(F.col("_part"), 33)
    return spread.withColumn("_part", part).join(F.broadcast(firsts), "_part").select(name, number.cast("int").alias(f"{name}_no"))


def item_codes(ratings: DataFrame) -> DataFrame:
    """``(item_id, code)``: the distinct items numbered from 0 in the binary text order of their ids.

    The table is checkpointed so that every join reads the same codes.
    """
    ids = ratings.select("item_id").where(F.col("item_id").isNotNull()).distinct().orderBy("item_id")
    return numbered(ids, "item_id").withColumnRenamed("item_id_no", "code").checkpoint(eager=True)


def pair_tiles(
    ratings: DataFrame,
    item_counts: DataFrame | None,
    output: Output,
    schema: str,
    cell_rows: int = BLOCK_ROWS,
    max_dictionary_rows: int | None = None,
    wanted: DataFrame | None = None,
    sums: bool = True,
) -> DataFrame:
    """What ``output`` makes of all co-rated pairs, or of those in ``wanted (item_a, item_b)``, tile by tile.

    Without ``sums`` the pairs' common raters are only counted.  See :func:`all_pair_moments` for the other arguments.
    """
    codes = item_codes(ratings)
    small = broadcast_if_small(codes, max_dictionary_rows)
    known = ratings.where("user_id is not null and rating is not null")
    coded = known.join(small, "item_id").select("user_id", "code", "rating")
    items = codes.withColumn("rating_count", F.lit(None).cast("bigint"))
    if item_counts is not None:
        counts = item_counts.select("item_id", F.col("rating_count").cast("bigint").alias("rating_count"))
        items = codes.join(broadcast_if_small(counts), "item_id", "left")
    if wanted is not None:
        a, b = (small.select(F.col("item_id").alias(f"item_{s}"), F.col("code").alias(s)) for s in "ab")
        wanted = wanted.join(a, "item_a").join(b, "item_b").select("a", "b")
    return tiled_pairs(coded, items, output, schema, cell_rows, wanted, sums)


def all_pair_moments(
    ratings: DataFrame,
    item_counts: DataFrame | None = None,
    cell_rows: int = BLOCK_ROWS,
    max_dictionary_rows: int | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """``(item_a, item_b, n, sx, sy, sxx, syy, sxy[, n_a, n_b])`` for every co-rated pair.

    The pairs are formed and summed in tiles (see :mod:`itemsim.operators.tiles`),
    in which a user has at most about ``cell_rows`` ratings a side.  With
    ``item_counts`` (``item_id, rating_count``) each side's count is attached.
    The items' codes are broadcast to the ratings up to ``max_dictionary_rows``
    items, by default the session's broadcast row limit.  Ratings without a
    user, an item or a value do not count.  ``item_a < item_b`` in binary text
    order.  With ``wanted (item_a, item_b)`` only the pairs it lists are returned.
    """
    moments = pair_tiles(ratings, item_counts, moment_rows, MOMENT_SCHEMA, cell_rows, max_dictionary_rows, wanted)
    return moments if item_counts is not None else moments.drop("n_a", "n_b")
