"""Moments of all co-rated pairs, summed where the pairs are formed.

Pair rows far outnumber ratings, so they are never shuffled.  Items are dealt
into blocks, and every two blocks make a tile.  A user's ratings go to the tiles
of the blocks they fall into, two short lists at a time, and each tile forms and
sums its pairs by itself.  Every pair belongs to exactly one tile; nobody is
capped or sampled, and a tile works through its pairs slice by slice.

A tile also gets the ids and counts of its own items, so no table of all items
has to fit anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pair rows that a tile has on average, and ratings of two blocks that it may hold, in large jobs.
TILE_PAIRS = 60_000_000
TILE_RATINGS = 12_000_000

# Pair rows that are worth a tile of their own while there are idle cores.
LEAST_TILE_PAIRS = 200_000

# Most ratings of one user in a block.
BLOCK_ROWS = 50_000

# Pair rows summed at once, and ratings passed on at once.
SLICE_PAIRS = 1 << 19
SLICE_RATINGS = 1 << 21

# Times as many places as pair rows that a slice's sums may be looked up in, instead of sorting the rows.
SPARSE = 16

# Many users' lists for a tile, packed by :func:`_packed`.
LISTS_SCHEMA = "tile int, lists binary"

# What is packed of users' lists, two at a time: the lengths of both (``first`` and ``other``), then what they
# hold.  An item's place in its block stands for its code.
LISTS = ("first", "other", "places", "ratings")

MOMENT_SCHEMA = "item_a string, item_b string, n bigint, sx bigint, sy bigint, sxx bigint, syy bigint, sxy bigint, n_a bigint, n_b bigint"

COUNT_SCHEMA = "item_a string, item_b string, n bigint, n_a bigint, n_b bigint"

NEAREST_SCHEMA = "item_id string, neighbour_id string, jaccard double, n bigint"

# Above this, sums of products might leave 64 bits.
LARGEST_SUM = float(2**63)

# Whole numbers below this are exact as doubles.
LARGEST_EXACT = float(2**53)


@dataclass
class Pairs:
    """Some of a tile's pairs: places of both items in the tile's tables, and ``n, sx, sy, sxx, syy, sxy``, or ``n`` alone, by row."""

    a: np.ndarray
    b: np.ndarray
    sums: np.ndarray


@dataclass
class Items:
    """A tile's items in the order of their ids; ``counts`` is NaN where an item has none."""

    ids: pa.Array
    rating_count: pa.Array
    counts: np.ndarray


# What a tile returns of its pairs, which come in turn.
Output = Callable[[Iterator[Pairs], Items], Iterator[pa.RecordBatch]]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def block_count(users: int, ratings: int, pairs: int, most: int, cores: int, block_rows: int) -> int:
    """Blocks such that tiles are neither too large for a task nor fewer than the cores can work on."""
    tiles = max(pairs / TILE_PAIRS, min(4 * cores, pairs / LEAST_TILE_PAIRS))
    return max(1, math.ceil(math.sqrt(2 * tiles)), math.ceil(2 * ratings / TILE_RATINGS), math.ceil(most / block_rows))


def _packed(columns: list[np.ndarray]) -> bytes:
    """Whole numbers as compressed Arrow data, each column in the smallest type that holds it.

    A rating goes to as many tiles as there are blocks, so its size decides how much is shuffled.
    """
    arrays = []
    for values in columns:
        kind = np.result_type(np.min_scalar_type(values.min(initial=0)), np.min_scalar_type(values.max(initial=0)))
        arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values.astype(kind))))
    batch = pa.RecordBatch.from_arrays(arrays, LISTS)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(lists: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The columns of all ``lists``, one after the other."""
    parts = [pa.ipc.open_stream(packed.as_buffer()).read_next_batch() for packed in lists]
    for name in LISTS:
        yield np.concatenate([np.asarray(part[name].flatten()).astype(np.int32, copy=False) for part in parts])


def _deal(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn users' lists of ``(code, rating)`` into a row for each tile that some of these users have pairs in."""
    def some(codes: np.ndarray, ratings: np.ndarray, user: np.ndarray) -> pa.RecordBatch:
        block = codes % blocks
        order = np.lexsort((codes, block, user))
        codes, ratings, group = codes[order], ratings[order], (user * blocks + block)[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(group)])
        owner, block = np.divmod(group[starts], blocks)
        # Each list meets itself and the user's later ones.
        later = np.searchsorted(owner, owner, side="right") - np.arange(len(owner))
        left, right = np.repeat(np.arange(len(owner)), later), ranges(np.arange(len(owner)), later)
        other = np.where(left == right, 0, sizes[right])
        useful = (left != right) | (sizes[left] > 1)
        tile = (block[left] * blocks + block[right])[useful]
        order = np.argsort(tile, kind="stable")
        tile, left, right, other = tile[order], left[useful][order], right[useful][order], other[useful][order]
        at = ranges(np.stack([starts[left], starts[right]], 1).ravel(), np.stack([sizes[left], other], 1).ravel())
        begins = np.flatnonzero(np.diff(tile, prepend=-1))
        lists = np.r_[begins, len(tile)]
        ends = np.r_[0, np.cumsum(sizes[left] + other)][lists]
        held = (lists, sizes[left]), (lists, other), (ends, codes[at] // blocks), (ends, ratings[at])
        packed = [_packed([values[e[i] : e[i + 1]] for e, values in held]) for i in range(len(begins))]
        return pa.RecordBatch.from_arrays([pa.array(tile[begins].astype(np.int32)), pa.array(packed, pa.binary())], ["tile", "lists"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch["codes"].offsets))
            codes, ratings = (np.asarray(batch[c].flatten()).astype(np.int64) for c in ("codes", "ratings"))
            ends = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                start = ends[first] - sizes[first]
                last = max(first + 1, int(np.searchsorted(ends, start + max(1, SLICE_RATINGS // blocks), side="right")))
                part = slice(start, ends[last - 1])
                yield some(codes[part], ratings[part], np.repeat(np.arange(last - first), sizes[first:last]))
                first = last

    return run


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sums of their columns."""
    order = np.argsort(keys, kind="stable")
    keys, sums = keys[order], sums[:, order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    total = np.add.reduceat(sums, starts, axis=1)
    if np.abs(sums).max() * float(len(keys)) >= LARGEST_SUM and (np.abs(np.add.reduceat(sums.astype(float), starts, axis=1)) >= LARGEST_SUM).any():
        raise OverflowError("the sum of two items' ratings exceeds 64 bits")
    return keys[starts], total


def _looked_up(keys: np.ndarray, x: np.ndarray | None, y: np.ndarray | None, low: int) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_summed` returns for pair rows, by a table of all keys from ``low`` on; without ``x`` and ``y`` only their number."""
    keys = keys - low
    n = np.bincount(keys)
    found = np.flatnonzero(n)
    if x is None:
        return found + low, n[found][None]
    place = np.empty(len(n), dtype=np.int32)
    place[found] = np.arange(len(found))
    at = place[keys]
    sums = [np.bincount(at, values).astype(np.int64) for values in (x, y, x * x, y * y, x * y)]
    return found + low, np.stack([n[found], *sums])


def _tile_pairs(
    first: np.ndarray, ends: np.ndarray, items: np.ndarray, ratings: np.ndarray, n_items: int, alone: bool, sums: bool = True
) -> Iterator[Pairs]:
    """Pairs of a tile whose rows each hold a user's list, ``first`` ratings long, and another one, or none if ``alone``.

    Without ``sums`` the pairs' common raters are only counted.
    """
    # A tile's ratings are counted in 32 bits, as there are many numbers for each.
    starts, ends = ends[:-1].astype(np.int32), ends[1:].astype(np.int32)
    lead = ranges(starts, first).astype(np.int32)
    row = np.repeat(np.arange(len(first), dtype=np.int32), first)
    begin, size = (starts + first).astype(np.int32)[row], ends[row]
    if alone:
        # The user's ratings of later items.
        same = (items[lead][1:] == items[lead][:-1]) & (row[1:] == row[:-1])
        runs = np.r_[np.flatnonzero(~same) + 1, len(lead)].astype(np.int32)
        begin = runs[np.searchsorted(runs, lead, side="right")]
    size -= begin
    del row
    order = np.argsort(items[lead], kind="stable").astype(np.int32)
    lead, begin, size = lead[order], begin[order], size[order]
    del order
    total = np.cumsum(size, dtype=np.int64)
    item = items[lead]
    begins = np.r_[np.flatnonzero(np.diff(item, prepend=-1)), len(lead)]
    exact = max(-float(ratings.min(initial=0)), float(ratings.max(initial=0))) ** 2 * max(SLICE_PAIRS, int(size.max(initial=0))) < LARGEST_EXACT
    none = np.empty(0, dtype=np.int64), np.empty((6 if sums else 1, 0), dtype=np.int64)
    held = none
    at = 0
    while at < len(lead):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SLICE_PAIRS, side="right")))
        # A slice ends with an item, unless the item has more pairs than a slice takes.
        start = int(begins[np.searchsorted(begins, to, side="right") - 1])
        to = start if start > at else to
        some = slice(at, to)
        partner = ranges(begin[some], size[some])
        keys = np.repeat(item[some].astype(np.int64) * n_items, size[some]) + items[partner]
        low, places = int(item[at]) * n_items, int(item[to - 1] - item[at] + 1) * n_items
        x, y = (np.repeat(ratings[lead[some]].astype(np.int64), size[some]), ratings[partner].astype(np.int64)) if sums else (None, None)
        at = to
        if len(keys) and places <= SPARSE * len(keys) and (exact or not sums):
            keys, total_sums = _looked_up(keys, x, y, low)
        elif len(keys):
            one = np.ones_like(keys)
            keys, total_sums = _summed(keys, np.stack([one, x, y, x * x, y * y, x * y] if sums else [one]))
        else:
            keys, total_sums = none
        if len(held[0]):
            keys, total_sums = _summed(np.r_[held[0], keys], np.c_[held[1], total_sums])
        held = none
        if not len(keys):
            continue
        if at < len(lead) and item[at] == item[at - 1]:
            # The last item's pairs go on in the next slice.
            whole = int(np.searchsorted(keys, int(item[at]) * n_items))
            held = keys[whole:], total_sums[:, whole:]
            keys, total_sums = keys[:whole], total_sums[:, :whole]
        yield _in_order(keys, total_sums, n_items)


def _in_order(keys: np.ndarray, sums: np.ndarray, n_items: int) -> Pairs:
    a, b = np.divmod(keys, n_items)
    turned = sums[[0, 2, 1, 4, 3, 5]] if len(sums) > 1 else sums
    return Pairs(np.minimum(a, b), np.maximum(a, b), np.where(a > b, turned, sums))


def moment_rows(pairs: Iterator[Pairs], items: Items) -> Iterator[pa.RecordBatch]:
    """All pairs with their moments and both counts."""
    for some in pairs:
        a, b = pa.array(some.a), pa.array(some.b)
        columns = [items.ids.take(a), items.ids.take(b), *map(pa.array, some.sums), items.rating_count.take(a), items.rating_count.take(b)]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in MOMENT_SCHEMA.split(", ")])


def count_rows(pairs: Iterator[Pairs], items: Items) -> Iterator[pa.RecordBatch]:
    """All pairs with the number of their common raters and both counts."""
    for some in pairs:
        a, b = pa.array(some.a), pa.array(some.b)
        columns = [items.ids.take(a), items.ids.take(b), pa.array(some.sums[0]), items.rating_count.take(a), items.rating_count.take(b)]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COUNT_SCHEMA.split(", ")])


def nearest_rows(count: int, min_support: int) -> Output:
    """For each of a tile's items the ``count`` others of the tile with the largest rater overlap, as ``NEAREST_SCHEMA``.

    Only pairs with ``min_support`` common raters are taken; equal scores go by the neighbour's id.
    """

    def best(item: np.ndarray, neighbour: np.ndarray, jaccard: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((neighbour, -jaccard, item))
        item = item[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < count
        return item[kept], neighbour[order][kept], jaccard[order][kept], n[order][kept]

    def run(pairs: Iterator[Pairs], items: Items) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        # What an item's neighbour needs to be listed: the last overlap in a full list.
        least = np.zeros(len(items.counts))
        for some in pairs:
            often = some.sums[0] >= min_support
            a, b, n = some.a[often], some.b[often], some.sums[0][often]
            jaccard = n / (items.counts[a] + items.counts[b] - n)
            for item, neighbour in ((a, b), (b, a)):
                near = jaccard >= least[item]
                held.append((item[near], neighbour[near], jaccard[near], n[near]))
            if sum(len(h[0]) for h in held[1:]) > max(len(held[0][0]), SLICE_PAIRS):
                held = [best(*map(np.concatenate, zip(*held, strict=True)))]
                item, _, jaccard, _ = held[0]
                full = np.flatnonzero(item[count - 1 :] == item[: len(item) - count + 1]) + count - 1
                least[item[full]] = jaccard[full]
        if held:
            item, neighbour, jaccard, n = best(*map(np.concatenate, zip(*held, strict=True)))
            columns = [items.ids.take(pa.array(item)), items.ids.take(pa.array(neighbour)), pa.array(jaccard), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NEAREST_SCHEMA.split(", ")])

    return run


def _among(pairs: Iterator[Pairs], wanted: np.ndarray, n_items: int) -> Iterator[Pairs]:
    """The pairs whose key is in the ordered list ``wanted``."""
    for some in pairs:
        keys = some.a * n_items + some.b
        found = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
        yield Pairs(some.a[found], some.b[found], some.sums[:, found])


def _tiles(blocks: int, chosen: bool, output: Output, sums: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tile(number: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        known = rows.filter(rows["item_id"].is_valid()).select(["codes", "item_id", "rating_count"]).combine_chunks()
        lists = rows["lists"].drop_null()
        # Rows with neither lists nor an item name a pair that is asked for.
        asked = rows.filter(pc.and_(rows["lists"].is_null(), rows["item_id"].is_null()))["codes"].combine_chunks().flatten()
        if not len(lists) or chosen and not len(asked):
            return
        item_codes = np.asarray(known["codes"].combine_chunks().flatten())
        order = np.argsort(item_codes)
        counts = known["rating_count"].combine_chunks().take(pa.array(order))
        items = Items(known["item_id"].combine_chunks().take(pa.array(order)), counts, np.asarray(counts.cast(pa.float64()).to_numpy(zero_copy_only=False)))
        item_codes = item_codes[order]
        first, other, places, ratings = _unpacked(lists)
        pair = divmod(number, blocks)
        # Each item's place among the tile's items, by its place in the first or second block.
        tables = [np.searchsorted(item_codes, np.arange(block, int(item_codes[-1]) + blocks + 1, blocks)).astype(np.int32) for block in pair]
        second = np.repeat(np.tile([False, True], len(first)), np.stack([first, other], 1).ravel())
        places = np.where(second, tables[1][places], tables[0][places])
        del second
        ends = np.r_[0, np.cumsum(first + other, dtype=np.int64)]
        found = _tile_pairs(first, ends, places, ratings, len(order), pair[0] == pair[1], sums)
        if chosen:
            places = np.searchsorted(item_codes, np.asarray(asked)).reshape(-1, 2)
            found = _among(found, np.unique(places.min(1) * len(order) + places.max(1)), len(order))
        yield from output(found, items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = None, []
        for batch in batches:
            tiles = np.asarray(batch["tile"])
            for start, end in zip(bounds := np.r_[0, np.flatnonzero(np.diff(tiles)) + 1].tolist(), [*bounds[1:], len(tiles)], strict=True):
                if start < end and tiles[start] != number:
                    if held:
                        yield from tile(number, pa.Table.from_batches(held))
                    number, held = int(tiles[start]), []
                held.append(batch.slice(start, end - start))
        if held:
            yield from tile(number, pa.Table.from_batches(held))

    return run


def tiled_pairs(coded: DataFrame, items: DataFrame, output: Output, schema: str, block_rows: int = BLOCK_ROWS, wanted: DataFrame | None = None, sums: bool = True) -> DataFrame:
    """What ``output`` returns for the co-rated pairs of every tile.

    ``coded`` holds ``(user_id, code, rating)``, ``items`` holds ``(item_id,
    code, rating_count)`` with codes from 0 that follow the ids' order.  With
    ``wanted`` (two codes, ``a`` and ``b``), only these pairs are passed on.
    Without ``sums`` the output gets the pairs' numbers of common raters alone.
    """
    spark = coded.sparkSession
    coded = coded if sums else coded.withColumn("rating", F.lit(0))
    k = coded.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    size = k.agg(F.count("k"), F.sum("k"), F.sum(F.col("k") * (F.col("k") - 1) / 2), F.max("k")).first()
    cores = spark.sparkContext.defaultParallelism
    blocks = block_count(*(int(x or 0) for x in size), cores, block_rows)

    each = F.collect_list(F.struct("code", "rating")).alias("rated")
    lists = coded.groupBy("user_id").agg(each).select(F.col("rated.code").alias("codes"), F.col("rated.rating").alias("ratings"))
    dealt = lists.mapInArrow(_deal(blocks), LISTS_SCHEMA)
    block, other = F.col("code") % blocks, F.col("other")
    known = items.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        (F.least(block, other) * blocks + F.greatest(block, other)).cast("int").alias("tile"),
        F.array(F.col("code").cast("int")).alias("codes"), "item_id", "rating_count",
    )
    if wanted is not None:
        a, b = F.col("a") % blocks, F.col("b") % blocks
        place = (F.least(a, b) * blocks + F.greatest(a, b)).cast("int").alias("tile")
        dealt = dealt.unionByName(wanted.select(place, F.array("a", "b").alias("codes")), allowMissingColumns=True)
    every = dealt.unionByName(known, allowMissingColumns=True)
    tiles = every.repartition(blocks * (blocks + 1) // 2, "tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(_tiles(blocks, wanted is not None, output, sums), schema)
