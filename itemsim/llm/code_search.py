"""Exact nearest neighbours among 64-bit codes by Hamming distance.

Codes are cut into four segments, and every segment has an index of the codes by
its value.  The search grows a radius: in round ``r`` a query looks up all values
that differ from its own in exactly ``r`` bits, in every segment.  A code not
found by then differs in more than ``r`` bits in each segment, so in
``4 * (r + 1)`` bits at least; a query is finished once its k-th best distance is
below that.

The codes are dealt into parts, each with an index of its own, and a query
searches every part.  A part's index is built and searched within one task, so
that neither the looked-up values nor the codes they meet are shuffled; only the
best ``k + 1`` of each part go on.  More than ``k + 1`` equal codes can never be
in one answer, and equal queries are searched once.

Rows without a vector are not found and find nothing.  Ties in distance go by
id.  A row is never its own neighbour, but a repeated id may find its other row.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.sources.tables import shared_dir

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS

# Codes in a part, and queries that search it in one task.
PART_CODES = 200_000
PART_QUERIES = 2_000


def sign_code(vector: Column) -> Column:
    """A vector's signs as a 64-bit code: bit i is set when component i is above 0 (components 64 apart are added)."""
    whole = F.transform(vector, lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    added = F.transform(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        lambda i: F.aggregate(F.filter(whole, lambda _, j: j % BITS == i), F.lit(0.0), lambda a, x: a + x),
    )
    bits = F.transform(
        F.when(F.size(vector) <= BITS, whole).otherwise(added), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(0),
    )
    code = F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) > 0, code)


class SegmentIndex:
    """Codes by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = self._values(codes)
        self.order = [np.argsort(v, kind="stable") for v in values]
        self.ends = [np.r_[0, np.cumsum(np.bincount(v, minlength=1 << WIDTH))] for v in values]

    @staticmethod
    def _values(codes: np.ndarray) -> list[np.ndarray]:
        return [(codes >> np.uint64(s * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64) for s in range(SEGMENTS)]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest codes; equally near ones by place."""
        own = self._values(np.array([query]))
        places, worst = np.empty(0, dtype=np.int64), BITS
        for radius in range(WIDTH + 1):
            found = [places]
            for value, order, ends in zip(own, self.order, self.ends, strict=True):
                values = value ^ _MASKS[radius]
                starts, sizes = ends[values], ends[values + 1] - ends[values]
                met = order[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
                found.append(met[np.bitwise_count(self.codes[met] ^ query) <= worst])
            places = np.unique(np.concatenate(found))
            distances = np.bitwise_count(self.codes[places] ^ query).astype(np.int32)
            best = np.argsort(distances, kind="stable")[:k]
            places, distances = places[best], distances[best]
            if len(places) == min(k, len(self.codes)):
                worst = distances[-1]
                if worst < SEGMENTS * (radius + 1):
                    break
        return places, distances


# By radius, the segment values with that many bits set.
_MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), r)], dtype=np.int64) for r in range(WIDTH + 1)]


def nearest_codes(points: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: for each of ``queries (id, code)`` its ``k`` nearest of ``points (id, code)``."""
    shared_dir(points.sparkSession)
    wanted = k + 1
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    known = points.where("code is not null").withColumn("place", place).where(F.col("place") <= wanted).select("id", "code").checkpoint()
    asked = queries.where("code is not null").select("code").distinct().checkpoint()
    parts, groups = max(1, math.ceil(known.count() / PART_CODES)), max(1, math.ceil(asked.count() / PART_QUERIES))

    def dealt(rows: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("code"), F.lit(count)).cast("int").alias(own), every).repartition(parts * groups, "part", "group")

    def search(codes: pa.Table, some: pa.Table) -> pa.Table:
        codes = codes.take(pc.sort_indices(codes["id"], null_placement="at_start"))
        index = SegmentIndex(np.asarray(codes["code"]).astype(np.int64).view(np.uint64))
        found = [index.nearest(q, wanted) for q in np.asarray(some["code"]).astype(np.int64).view(np.uint64)] if len(codes) else []
        at, distances = (np.concatenate([np.empty(0, t), *(f[i] for f in found)]) for i, t in enumerate((np.int64, np.int32)))
        query = some["code"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]).astype(np.int64)))
        return pa.table({"query": query, "distance": pa.array(distances), "id": codes["id"].take(pa.array(at))})

    left, right = dealt(known, "part", parts, "group", groups), dealt(asked, "group", groups, "part", parts)
    id_type = known.schema["id"].dataType.simpleString()
    near = left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(search, f"query bigint, distance int, id {id_type}")
    named = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    others = named.join(near.hint("merge"), "query").where(~F.col("id").eqNullSafe(F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return others.select("query_id", rank.alias("rank"), F.col("id").alias("neighbour_id"), "distance").where(F.col("rank") <= k)
