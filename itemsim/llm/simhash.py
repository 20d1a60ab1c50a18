"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Each document gets a 64-bit fingerprint: every shingle of consecutive words is
hashed, and a fingerprint bit is set when it is set in more than half of the
hashes.  Documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form a group.

Documents with one fingerprint are one point.  The 64 bits are cut into
``radius + 1`` blocks; two points within the radius agree in at least one
block, so points are brought together by block value and compared there, tile
by tile, with numpy's exclusive-or and bit counts.  Points are sorted by their
number of set bits, and a pair of tiles whose numbers differ by more than the
radius is skipped.  A block value with more points than a task should hold is
cut into parts, and each pair of parts is a task's work of its own.  A
comparison passes on a spanning forest of its links, never all pairs.

Texts are read whole.  A NULL or empty text has fingerprint 0, and is linked
like any other.  Repeated rows are in the same group.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.columns import spare_prefix
from itemsim.llm.components import connected_components
from itemsim.llm.storage import stored

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

# Fingerprints in one tile, and the most that one task compares with one another.
TILE = 512
PART = 16384

# Runs of equal block values up to this length are compared by shifting the whole batch.
SHORT_RUN = 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (A-Z in lower case), as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs (doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for each i; ``labels`` names each point's set by a member of it."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_points(points: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of its set's first member, sets being what links within ``radius`` connect."""
    weight = np.bitwise_count(points)
    order = np.argsort(weight, kind="stable")
    points, weight, labels = points[order], weight[order].astype(np.int64), np.arange(len(points))
    for i in range(0, len(points), TILE):
        left = points[i : i + TILE, None]
        most = weight[min(i + TILE, len(points)) - 1] + radius
        for j in range(i, len(points), TILE):
            if weight[j] > most:
                break
            near = np.bitwise_count(left ^ points[None, j : j + TILE]) <= radius
            a, b = np.nonzero(near)
            _merge(labels, a + i, b + j)
    out = np.empty_like(labels)
    out[order] = order[labels]
    return out


def _links(keys: np.ndarray, points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among points of one key; ``keys`` are run numbers in ascending order."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for shift in range(1, min(int(lengths[lengths <= SHORT_RUN].max(initial=1)), len(keys))):
        near = short[shift:] & (keys[shift:] == keys[:-shift])
        near &= np.bitwise_count(points[shift:] ^ points[:-shift]) <= radius
        yield points[shift:][near], points[:-shift][near]
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        run = points[start : start + length]
        first = link_points(run, radius)
        other = first != np.arange(length)
        yield run[other], run[first[other]]


def near_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)``: links that connect the distinct fingerprints of ``points (fp)`` as all links within ``radius`` would."""
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    values = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fp", 64 - hi), 64 - hi + lo).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    keyed = points.select("fp", F.explode(F.array(*values)).alias("key")).select("fp", "key.*")
    shared = keyed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    # A point meets every part of its key: pairs of parts (own part, other part), in ascending order.
    met = F.when(parts == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.least(p, own) * parts + F.greatest(p, own))
    )
    tasks = keyed.join(shared, ["block", "value"]).select("block", "value", F.explode(met).alias("part"), "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rest = table if rest is None else np.concatenate([rest, table])
            if not len(rest):
                continue
            # The last key may go on in the next batch.
            tail = int(np.flatnonzero((rest[:, :3] == rest[-1, :3]).all(axis=1))[0])
            yield from found(rest[:tail])
            rest = rest[tail:]
        if rest is not None:
            yield from found(rest)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        keys = np.cumsum(np.r_[False, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)])
        for a, b in _links(keys, np.ascontiguousarray(rows[:, 3]).view(np.uint64), radius):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    key = ["block", "value", "part"]
    return tasks.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``: its fingerprint and its group's smallest ``doc_id``."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(points.select("fp"), radius))
    grouped = points.join(roots, points["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Where several rows of a group have that ``doc_id``, one of them stays.
    Rows without a ``doc_id`` stay only if their whole group has none, and
    then one does.  Unrelated texts under one ``doc_id`` are groups of their own.
    """
    p = spare_prefix(docs)

    @F.arrow_udf("bigint")
    def marks(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    # The rows are written with their fingerprints, so that a row is known by its number from here on.
    marked = stored(docs.withColumns({f"{p}fp": marks("text"), f"{p}row": F.monotonically_increasing_id()}), "marked")
    points = marked.groupBy(f"{p}fp").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", f"{p}row")).alias("first"))
    points = points.select(F.col(f"{p}fp").alias("fp"), "first").checkpoint()
    roots = connected_components(near_links(points.select("fp"), radius))
    least = points.join(roots, points["fp"] == roots["node"], "left").groupBy(F.coalesce("root", "fp")).agg(F.min("first").alias("first"))
    chosen = least.select(F.col(f"first.{p}row").alias(f"{p}row"))
    return marked.join(chosen, f"{p}row", "left_semi").select(*docs.columns)
