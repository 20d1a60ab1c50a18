"""Mixing sources to target sizes by systematic sampling, with SQL expressions only.

Every source gets a target size in words.  The documents of a source stand in
one line, each expecting ``target / source size`` copies; with the running sum
of expected copies shifted by one random offset per source, a document is
taken once for every whole number that its own share crosses.  So each takes
the expected number of copies rounded up or down, and the source's total comes
out near its target.

The line is never sorted as a whole.  It runs through size classes, within a
class through hash buckets, and within a bucket by size: a document's place is
the number of rows in the buckets before its own (from a table of bucket
counts, whose length does not grow with the rows) plus its place in the
bucket.  A source that holds most rows is spread over its classes and buckets.

A NULL text has size 0; a NULL source is a source of its own and comes last.
Repeated rows stand in line one by one.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.columns import columns_without, spare_prefix, word_count

# Weights given to the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)

# Total of the targets, and the largest target of a source, relative to what is there.
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0

# Hash buckets in each size class, and size classes for each doubling of the size.
BUCKETS = 64
CLASSES_PER_DOUBLING = 2
BUCKET = ("source", "class", "bucket")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` for rows ``(source, size)``.

    Targets share ``TOTAL_SHARE`` of all words by weight; a source stops at
    ``MOST_COPIES`` times its size, and what exceeds that is shared again by
    weight among the others until none is above.  In order of size per weight
    the sources that stop come first, so running sums over that order say
    where stopping ends.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = MOST_COPIES * F.col("source_size")
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shared = (
        totals.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("per_weight", rest / F.sum("weight").over(after))
        .withColumn("stops", F.col("most") <= F.col("per_weight") * F.col("weight"))
    )
    # The first source that does not stop fixes the share per weight of all that follow.
    level = F.first(F.when(~F.col("stops"), F.col("per_weight")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return shared.select(
        "source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target")
    )


def mix_sources(docs: DataFrame, size: Column | None = None, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``docs``.

    ``size`` defaults to the number of words in column ``text``.  Columns of
    these names in ``docs`` are replaced.  The same rows and seed give the
    same mix.
    """
    kept = columns_without(docs, "size", "source_size", "target", "copies")
    p = spare_prefix(docs)
    place, key = f"{p}place", [f"{p}source", f"{p}class", f"{p}bucket"]
    size = word_count(F.col("text")) if size is None else size
    sized = docs.withColumn("size", size.cast("bigint"))
    lined = sized.select(
        *kept,
        "size",
        F.col("source").alias(key[0]),
        F.floor(CLASSES_PER_DOUBLING * F.log2(F.col("size") + 1)).cast("int").alias(key[1]),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BUCKETS)).cast("int").alias(key[2]),
    )
    starts = _bucket_starts(lined.select(*[F.col(k).alias(c) for k, c in zip(key, BUCKET, strict=True)], "size"))

    placed = lined.withColumn(place, F.row_number().over(Window.partitionBy(*key).orderBy("size", id_col)))
    rate = F.coalesce(starts["target"] / F.nullif(starts["source_size"], F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), placed[key[0]]), F.lit(1 << 20)) / (1 << 20)
    at = starts["start"] + placed[place]
    crossed = F.floor(rate * at + offset) - F.floor(rate * (at - 1) + offset)
    return placed.join(starts, [placed[k].eqNullSafe(starts[c]) for k, c in zip(key, BUCKET, strict=True)]).select(
        *[placed[c] for c in kept],
        placed["size"],
        starts["source_size"],
        starts["target"],
        F.least(crossed, F.ceil(rate)).cast("bigint").alias("copies"),
    )


def _bucket_starts(lined: DataFrame) -> DataFrame:
    """For each bucket, the rows of its source that stand before it, and the source's size and target.

    Before a bucket stand the source's earlier classes and the class's earlier buckets.
    """

    def earlier(keys: list[str], order: str) -> Column:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    def same(a: DataFrame, b: DataFrame, cols: list[str]) -> list[Column]:
        return [a[c].eqNullSafe(b[c]) for c in cols]

    counts = lined.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    targets = source_targets(counts.select("source", "size"))
    classes = counts.groupBy("source", "class").agg(F.sum("n").alias("n"))
    classes = classes.select("source", "class", earlier(["source"], "class").alias("class_start"))
    buckets = counts.select(*BUCKET, earlier(["source", "class"], "bucket").alias("bucket_start"))
    buckets = buckets.join(classes, same(buckets, classes, ["source", "class"])).select(
        *[buckets[c] for c in BUCKET], (F.col("class_start") + F.col("bucket_start")).alias("start")
    )
    return buckets.join(targets, same(buckets, targets, ["source"])).select(
        *[buckets[c] for c in BUCKET], "start", "source_size", "target"
    )


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    p = spare_prefix(docs)
    planned = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), seed=seed)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(f"{p}copy")
    return planned.where(F.col("copies") > 0).select("row", copies).select("row.*")
