"""Item-to-item similarity: anchors, support thresholds and scores.

The jobs here go from one table to the next, with small side tables counted
and checkpointed on the way: ratings -> pair rows -> exact moments ->
support filter -> item counts -> scores.  Anchor filters are applied to the
lead ratings before the self-join, so only pairs that can survive are ever
formed, and one aggregation feeds all three scores.

Anchors are small lists of item ids, optionally named (``set_name``) and
with a ``min_support``: the least number of co-raters a pair led by that
anchor needs.  NULL means no own threshold (the default, 1, applies); when
an anchor is listed with several thresholds, the largest applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.scores import cosine, jaccard, pearson
from itemsim.operators.joins import broadcast_if_small
from itemsim.operators.pairs import DEFAULT_CELL_ROWS, all_pair_moments, pair_join, pair_moments, pair_tiles
from itemsim.operators.stats import item_rating_count
from itemsim.operators.tiles import BLOCK_ROWS, COUNT_SCHEMA, count_rows
from itemsim.sources.tables import shared_dir

SIMILARITY_COLUMNS = ("item_a", "item_b", "pearson", "cosine", "jaccard", "n", "n_a", "n_b")
BASIC_COLUMNS = ("item_a", "item_b", "cosine", "pearson", "n")


def anchor_table(
    anchor_sets: DataFrame,
    set_name: str | None = "launch",
    default_support: int = 1,
    support_override: int | None = None,
) -> DataFrame:
    """Distinct anchors ``(set_name, item_id, min_support)`` from an anchor list table.

    ``anchor_sets`` holds ``(set_name, movie_id, min_support)``.  With
    ``set_name`` given only that list is kept.  Repeated rows count once; an
    anchor listed several times keeps its largest threshold, NULL meaning
    ``default_support``.  ``support_override`` replaces every threshold.
    """
    rows = anchor_sets
    if set_name is not None:
        rows = rows.where(F.col("set_name") == F.lit(set_name))
    support = F.coalesce(F.col("min_support"), F.lit(default_support))
    if support_override is not None:
        support = F.lit(support_override)
    return rows.groupBy("set_name", F.col("movie_id").alias("item_id")).agg(
        F.max(support).cast("bigint").alias("min_support")
    )


def anchor_ids(ids: list[str], min_support: dict[str, int] | None = None, default_support: int = 1):
    """Anchor rows from a Python list, for callers without an anchor table."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    thresholds = min_support or {}
    rows = [("", i, int(thresholds.get(i, default_support))) for i in dict.fromkeys(ids)]
    return spark.createDataFrame(rows, "set_name string, item_id string, min_support bigint")


def add_scores(moments: DataFrame) -> DataFrame:
    """Add ``pearson`` and ``cosine`` (and ``jaccard`` when ``n_a``/``n_b`` exist)."""
    out = moments.withColumns({"pearson": pearson(), "cosine": cosine()})
    if "n_a" in moments.columns and "n_b" in moments.columns:
        out = out.withColumn("jaccard", jaccard())
    return out


def distinct_anchors(anchors: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per anchor id: ``(item_id, min_support[, n_a])``.

    An anchor held by several lists keeps its smallest threshold, the least
    any of its lists asks for; each list's own threshold is applied after
    scoring.  With ``counts`` the anchor's own count is attached as ``n_a``.
    """
    out = anchors.groupBy("item_id").agg(F.min("min_support").alias("min_support"))
    if counts is not None:
        out = out.join(counts.select("item_id", F.col("rating_count").alias("n_a")), "item_id", "left")
    return out


def anchored_moments(
    ratings: DataFrame,
    anchors: DataFrame,
    side: str = "first",
    cell_rows: int = DEFAULT_CELL_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Moments of pairs led by an anchor: ``(item_a, item_b, min_support[, n_a], n, ...)``.

    The anchor table is joined to the ratings before pairing, so only lead
    ratings of anchors enter the self-join.  Each anchor id is paired once,
    however many lists hold it (see :func:`distinct_anchors`).  With
    ``side='first'`` a pair is led when its smaller id is the anchor; with
    ``'either'`` every neighbour of the anchor is paired, the anchor always in
    ``item_a``.  With ``counts`` the anchor's count ``n_a`` travels with the
    lead rows, so no later join is keyed on the few anchor ids.
    """
    r = ratings.select("user_id", "item_id", "rating")
    led = distinct_anchors(anchors, counts)
    carried = tuple(c for c in led.columns if c != "item_id")
    lead = r.join(broadcast_if_small(led), "item_id")
    pairs = pair_join(lead, r, side=side, lead_extra=carried, cell_rows=cell_rows)
    return pair_moments(pairs, keys=("item_a", "item_b", *carried))


def fresh_item_counts(ratings: DataFrame) -> DataFrame:
    """``(item_id, rating_count)`` of ``ratings``, computed once and checkpointed.

    The counts feed two joins and a size check; the checkpoint (in the shared
    checkpoint folder) lets all three read one small result instead of
    aggregating the ratings again each time.
    """
    shared_dir(ratings.sparkSession)
    return item_rating_count(ratings.select("item_id")).checkpoint(eager=True)


def _attach_partner_counts(moments: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_b``: the count of ``item_b``.

    Each ``item_b`` appears at most once per anchor, so this join has no hot
    key even when the anchors are few; the counts are broadcast when their
    measured size allows.
    """
    cb = counts.select(F.col("item_id").alias("item_b"), F.col("rating_count").alias("n_b"))
    return moments.join(broadcast_if_small(cb), "item_b", "left")


def anchored_similarity(
    ratings: DataFrame,
    anchors: DataFrame,
    side: str = "first",
    item_counts: DataFrame | None = None,
    apply_support: bool = True,
    cell_rows: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """Full scores for anchor-led pairs, one row per list holding the anchor, tagged with ``set_name``.

    ``item_counts`` (``item_id, rating_count``) supplies ``n_a``/``n_b``;
    by default they are recounted from ``ratings`` before any filter.  Pairs
    are formed and scored once per anchor id, then repeated for each list
    that holds the anchor (a broadcast of the size-checked list table) and
    kept where ``n`` reaches that list's threshold.
    """
    counts = item_counts if item_counts is not None else fresh_item_counts(ratings)
    moments = anchored_moments(ratings, anchors, side=side, cell_rows=cell_rows, counts=counts)
    if apply_support:
        moments = moments.where(F.col("n") >= F.col("min_support"))
    scored = add_scores(_attach_partner_counts(moments.drop("min_support"), counts))
    lists = anchors.select("set_name", F.col("item_id").alias("item_a"), F.col("min_support").alias("_list_support"))
    tagged = scored.join(broadcast_if_small(lists), "item_a")
    if apply_support:
        tagged = tagged.where(F.col("n") >= F.col("_list_support"))
    return tagged.select("set_name", *SIMILARITY_COLUMNS)


def item_similarity_full(
    ratings: DataFrame,
    anchors: DataFrame | None = None,
    side: str = "first",
    item_counts: DataFrame | None = None,
    apply_support: bool = True,
    cell_rows: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """Pearson, cosine, Jaccard, support and both item counts per pair.

    With ``anchors=None`` every co-rated pair (``item_a < item_b``) is scored
    and no threshold applies.  Otherwise pairs are led by an anchor and kept
    when ``n`` reaches the anchor's ``min_support`` (see :func:`anchor_table`).
    """
    if anchors is not None:
        return anchored_similarity(
            ratings, anchors, side, item_counts, apply_support, cell_rows
        ).drop("set_name")
    return all_pairs_similarity(ratings, item_counts, cell_rows)


def all_pairs_similarity(
    ratings: DataFrame, item_counts: DataFrame | None = None, cell_rows: int = BLOCK_ROWS, wanted: DataFrame | None = None
) -> DataFrame:
    """Scores for every co-rated pair, or for those in ``wanted (item_a, item_b)``.

    Moments and counts come from :func:`itemsim.operators.pairs.all_pair_moments`.
    """
    r = ratings.select("user_id", "item_id", "rating")
    counts = item_counts if item_counts is not None else fresh_item_counts(r)
    return add_scores(all_pair_moments(r, counts, cell_rows, wanted=wanted)).select(*SIMILARITY_COLUMNS)


def item_similarity_basic(
    ratings: DataFrame,
    anchors: DataFrame | None = None,
    side: str = "first",
    cell_rows: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """Cosine, Pearson and support ``n`` per pair, with no support threshold."""
    if anchors is None:
        moments = all_pair_moments(ratings, cell_rows=cell_rows)
    else:
        moments = anchored_moments(ratings, anchors, side=side, cell_rows=cell_rows)
    return add_scores(moments).select(*BASIC_COLUMNS)


# Column pairs that trade places when a pair is turned around.
_SWAPPED = (("item_a", "item_b"), ("rating_a", "rating_b"), ("n_a", "n_b"), ("sx", "sy"), ("sxx", "syy"))


def _turned(pairs: DataFrame) -> DataFrame:
    """``pairs`` with every a/b column pair exchanged (scores are symmetric)."""
    swap = {}
    for a, b in _SWAPPED:
        if a in pairs.columns and b in pairs.columns:
            swap[a], swap[b] = b, a
    return pairs.select(*[F.col(swap.get(c, c)).alias(c) for c in pairs.columns])


def filter_anchor_items(pairs: DataFrame, anchors: DataFrame, side: str = "first") -> DataFrame:
    """Rows of a pair table (pair rows, moments or scores) led by an anchor.

    ``side='first'`` keeps pairs whose ``item_a`` is an anchor.  ``'either'``
    also keeps pairs whose ``item_b`` is one, turned around so that the
    anchor is ``item_a``; a pair of two anchors then appears once per anchor.
    Forming only anchor-led pairs in the first place
    (:func:`anchored_moments`) is far cheaper; this filter serves pair tables
    that already exist.
    """
    if side not in ("first", "either"):
        raise ValueError(f"side must be 'first' or 'either', not {side!r}")
    ids = broadcast_if_small(anchors.select(F.col("item_id").alias("item_a")).distinct())
    led = pairs.join(ids, "item_a", "left_semi")
    if side == "first":
        return led
    turned = _turned(pairs).join(ids, "item_a", "left_semi")
    return led.unionByName(turned)


def pearson_similarity(ratings: DataFrame, cell_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(item_a, item_b, pearson, n)`` for every co-rated pair; 0 where undefined."""
    return add_scores(all_pair_moments(ratings, cell_rows=cell_rows)).select("item_a", "item_b", "pearson", "n")


def cosine_similarity(ratings: DataFrame, cell_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(item_a, item_b, cosine, n)`` for every co-rated pair; -1 for one co-rater."""
    return add_scores(all_pair_moments(ratings, cell_rows=cell_rows)).select("item_a", "item_b", "cosine", "n")


def jaccard_similarity(
    ratings: DataFrame, item_counts: DataFrame | None = None, cell_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(item_a, item_b, jaccard, n, n_a, n_b)`` for every co-rated pair, over whole rater sets."""
    r = ratings.select("user_id", "item_id", "rating")
    counts = item_counts if item_counts is not None else fresh_item_counts(r)
    common = pair_tiles(r, counts, count_rows, COUNT_SCHEMA, cell_rows, sums=False)
    return common.select("item_a", "item_b", jaccard().alias("jaccard"), "n", "n_a", "n_b")


def filter_min_support(pairs: DataFrame, anchors: DataFrame, default_support: int = 1) -> DataFrame:
    """Anchor-led pairs whose ``n`` reaches their anchor's threshold."""
    t = broadcast_if_small(
        anchors.groupBy(F.col("item_id").alias("item_a")).agg(F.max("min_support").alias("_min_support"))
    )
    return (
        pairs.join(t, "item_a")
        .where(F.col("n") >= F.coalesce(F.col("_min_support"), F.lit(default_support)))
        .drop("_min_support")
    )
