"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a string of :data:`WINDOW` bytes that also starts at
another place, in the same document or another, is removed.  Strings are
judged on the input, overlaps count, and matches never cross documents.

**Dealing out the work.**  Windows are brought together by an anchor: the
``k``-byte string with the least hash in the window.  Equal windows have equal
anchors.  Neighbouring windows with one anchor form a segment, so a document
becomes a short list of (anchor, segment hash) rows.  Most anchors occur once,
and their windows cannot repeat.  Where all segments of an anchor are equal,
all their windows do.  Only distinct segments that share an anchor need to be
compared, and only their texts are moved.

**Comparing segments.**  A task sorts the suffixes of its segments, which gives
their Burrows-Wheeler transform, here over symbols of eight bytes.  Breadth
first, it extends the intervals of equal prefixes backwards by one symbol at a
time, which yields common prefixes by increasing length, and stops at the
window's length: intervals that are still not split hold repeated windows.

**Frequent anchors.**  An anchor can have more distinct segments than a task
should hold, as at the edges of a passage that a third of all documents quote.
Its segments are cut again with a longer anchor.  In the last round the anchor
is the whole window, and counting replaces comparing.

A NULL text counts as empty.  Texts shorter than a window lose nothing.
Repeated rows of a window's length or more are copies of one another and lose
everything.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.columns import whole_text
from itemsim.llm.storage import stored

WINDOW = 200
SYMBOL = 8

# Anchor lengths of the rounds; the last one is the window itself.
ANCHORS = (64, 136, WINDOW)

# Distinct segments of an anchor that one task compares; with more, the anchor is cut again.
MOST_SEGMENTS = 10_000

# Text that is searched for anchors, or compared, at a time.
BUFFER_BYTES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as an integer that sorts as the bytes do."""
    v = data.astype(np.uint64)
    for step, bits in ((1, 8), (2, 16), (4, 32)):
        v = (v[:-step] << np.uint64(bits)) | v[step:]
    return v


def segments(texts: list[bytes], anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``(text number, first window, windows, anchor hash, whether the anchor recurs)``."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    size, span = int(lengths.sum()), WINDOW - anchor + 1
    padded = size + span + -(size + span) % span
    words = _words(np.frombuffer(b"".join(texts) + bytes(padded - size + anchor + SYMBOL), np.uint8))
    hashes = np.zeros(padded, np.uint64)
    for at in range(0, anchor, SYMBOL):
        hashes += words[at : at + padded]
        hashes *= _MIX
        hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    # The least hash of each window, by its upper half, then by position.
    low = np.uint64((1 << 32) - 1)
    ranked = ((hashes & ~low) | np.arange(padded, dtype=np.uint64)).reshape(-1, span)
    before = np.minimum.accumulate(ranked, axis=1).ravel()
    after = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(after[:size], before[span - 1 : span - 1 + size]) & low).astype(np.int64)
    value = hashes[place]

    text = np.repeat(np.arange(len(texts)), lengths)
    ends = np.cumsum(lengths)
    inside = np.arange(size) + WINDOW <= ends[text]
    new = np.r_[True, (value[1:] != value[:-1]) | (text[1:] != text[:-1])][:size]
    starts = np.flatnonzero(new & inside)
    lasts = np.flatnonzero(inside & ~np.r_[(inside & ~new)[1:], False][:size])
    first = starts - (ends - lengths)[text[starts]]
    return text[starts], first, lasts - starts + 1, value[starts].view(np.int64), place[starts] != place[lasts]


def repeated_windows(texts: list[bytes]) -> np.ndarray:
    """For each position of the joined ``texts``, whether the window that starts there also starts elsewhere."""
    # A symbol's length of filling ends each text; symbols that reach into it are each unlike any other.
    lengths = np.array([len(t) + SYMBOL for t in texts], dtype=np.int64)
    size = int(lengths.sum())
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    symbols = _words(np.frombuffer(bytes(SYMBOL).join(texts) + bytes(2 * SYMBOL), np.uint8))[:size]
    cut = left < 2 * SYMBOL
    order = np.lexsort((np.where(cut, np.arange(size), -1), cut, symbols))

    def is_new(*keys: np.ndarray) -> np.ndarray:
        out = np.zeros(size, dtype=bool)
        out[:1] = True
        for key in keys:
            out[1:] |= key[1:] != key[:-1]
        return out

    def ranks(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        out = np.empty(size, dtype=np.int64)
        out[order] = np.cumsum(new) - 1
        return out

    first = is_new(symbols[order]) | cut[order]
    first[1:] |= cut[order][:-1]
    rank, step = ranks(order, first), SYMBOL
    # Suffix order by doubling the length that is compared.
    while step < WINDOW and rank.max(initial=0) < size - 1:
        further = np.r_[rank[step:], np.zeros(min(step, size), np.int64)] + 1
        key = rank * np.int64(size + 2) + further
        order = np.argsort(key)
        rank, step = ranks(order, is_new(key[order])), 2 * step

    # Breadth-first extension: a prefix of n + 1 symbols recurs where its first symbol and the n after it do.
    place = np.empty(size, dtype=np.int64)
    place[order] = np.arange(size)
    split = is_new(symbols[order]) | cut[order]
    split[1:] |= cut[order][:-1]
    following = place[np.minimum(order + SYMBOL, size - 1)]
    open_ = np.flatnonzero(~split)
    for _ in range(WINDOW // SYMBOL - 1):
        interval = np.cumsum(split)
        parted = interval[following[open_]] != interval[following[open_ - 1]]
        split[open_[parted]] = True
        open_ = open_[~parted]
    out = np.zeros(size, dtype=bool)
    out[order[open_]] = out[order[open_ - 1]] = True
    return out[left > SYMBOL]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """``(start, length)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist(), strict=True))


def _in_buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and texts of rows ``(key, text binary)``, some megabytes at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size > BUFFER_BYTES:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _find_segments(texts: DataFrame, anchor: int) -> DataFrame:
    """``(key, first, windows, anchor, segment, recurs)`` for ``texts (key, text)``; ``segment`` hashes the segment's bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, some in _in_buffers(batches):
            text, first, windows, anchors, recurs = segments(some, anchor)
            views = [memoryview(t) for t in some]
            spans = zip(text.tolist(), first.tolist(), (first + windows + WINDOW - 1).tolist(), strict=True)
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(views[t][a:b]) for t, a, b in spans), np.uint64, len(text))
            columns = [np.array(keys, dtype=np.int64)[text], first.astype(np.int32), windows.astype(np.int32), anchors]
            columns += [hashes.view(np.int64), recurs]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["key", "first", "windows", "anchor", "segment", "recurs"]
    kinds = "key bigint, first int, windows int, anchor bigint, segment bigint, recurs boolean"
    return texts.select("key", "text").mapInArrow(run, kinds)


def _segment_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(anchor, segment, text)`` for ``wanted (key, first, windows, anchor, segment)``."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("first", "windows", "anchor", "segment")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                rows = [
                    (c["anchor"], c["segment"], text[c["first"] : c["first"] + c["windows"] + WINDOW - 1])
                    for text, cuts in zip(some["text"].to_pylist(), some["cuts"].to_pylist(), strict=True)
                    for c in cuts
                ]
                kinds = pa.int64(), pa.int64(), pa.binary()
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "segment", "text"])

    # All columns of the texts go along, so that a later join of the same texts can use the same shuffle.
    return texts.join(lists, "key").mapInArrow(run, "anchor bigint, segment bigint, text binary")


def _compare(cut: DataFrame) -> DataFrame:
    """``(anchor, segment, runs)``: windows of the segments ``cut (anchor, segment, text)`` that recur in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, names, texts, size = [], [], [], 0
        for batch in batches:
            for anchor, segment, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > BUFFER_BYTES and anchor != anchors[-1]:
                    yield found(anchors, names, texts)
                    anchors, names, texts, size = [], [], [], 0
                anchors.append(anchor)
                names.append(segment)
                texts.append(text)
                size += len(text)
        if texts:
            yield found(anchors, names, texts)

    def found(anchors: list, names: list, texts: list[bytes]) -> pa.RecordBatch:
        flags = np.split(repeated_windows(texts), np.cumsum([len(t) for t in texts])[:-1])
        runs = [[{"at": a, "n": n} for a, n in _runs(f)] for f in flags]
        kind = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))
        return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(names), pa.array(runs, kind)], ["anchor", "segment", "runs"])

    kinds = "anchor bigint, segment bigint, runs array<struct<at:int,n:int>>"
    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, kinds).where("size(runs) > 0")


def find_repeats(texts: DataFrame, anchors: tuple[int, ...] = ANCHORS, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """``(key, at, n)``: runs of windows of ``texts (key bigint, text binary, ...)`` that also start elsewhere."""
    every = stored(_find_segments(texts, anchors[0]), "segments")
    # Narrow rows first: most anchors occur once, and the rest of their rows need not move.
    times = F.sum(F.when(F.col("recurs"), 2).otherwise(1))
    shared = every.groupBy("anchor").agg(times.alias("times")).where("times > 1").select("anchor")
    parts = stored(every.join(shared, "anchor", "left_semi"), "shared-segments")
    if len(anchors) == 1:
        # All windows of an anchor are equal.
        return parts.select("key", F.col("first").alias("at"), F.col("windows").alias("n"))

    differ = (F.min("segment") != F.max("segment")) | F.max("recurs")
    parts = parts.join(parts.groupBy("anchor").agg(differ.alias("differ")), "anchor")
    whole = parts.where("not differ").select("key", F.col("first").alias("at"), F.col("windows").alias("n"))
    kinds = (
        parts.where("differ")
        .groupBy("anchor", "segment")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "windows")).alias("one"))
        .select("anchor", "segment", "n", "one.*")
    )
    kinds = stored(kinds, "distinct-segments")
    crowded = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > most_segments).checkpoint()
    copied = kinds.where("n > 1").select("anchor", "segment", F.array(F.struct(F.lit(0).alias("at"), F.col("windows").alias("n"))).alias("runs"))
    if crowded.isEmpty():
        runs = _compare(_segment_texts(texts, kinds))
    else:
        runs = _compare(_segment_texts(texts, kinds.join(crowded, "anchor", "left_anti")))
        again = _segment_texts(texts, kinds.join(crowded, "anchor", "left_semi"))
        named = again.withColumn("key", F.xxhash64("anchor", "segment")).checkpoint()
        finer = find_repeats(named.select("key", "text"), anchors[1:], most_segments)
        finer = finer.groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
        runs = runs.union(named.drop("text").join(finer, "key").select("anchor", "segment", "runs"))
    found = parts.where("differ").join(runs.union(copied), ["anchor", "segment"])
    placed = found.select("key", "first", F.explode("runs").alias("run"))
    return whole.union(placed.select("key", (F.col("first") + F.col("run.at")).alias("at"), F.col("run.n").alias("n")))


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs (doc_id, text)``.

    ``n_spans`` counts the removed runs, and ``kept_sha256`` is the digest of
    the bytes that stay; ``with_text`` adds these as binary column ``kept``.
    """
    text = whole_text(F.col("text"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.cast("binary").alias("text"))
    repeats = find_repeats(texts)
    lists = repeats.groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut(*row) for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())[: 4 + with_text]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    def cut(text: bytes, runs: list[dict] | None) -> tuple:
        if not runs:
            return len(text), 0, 0, hashlib.sha256(text).hexdigest(), text
        change = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(change, [r["at"] for r in runs], 1)
        np.add.at(change, [r["at"] + r["n"] + WINDOW - 1 for r in runs], -1)
        gone = np.cumsum(change)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        return len(text), int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest(), kept

    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * with_text
    return texts.join(lists, "key", "left").select("doc_id", "text", "runs").mapInArrow(run, fields)
