"""Token-id files: documents' token ids in a compact binary format, written and read by Spark.

A folder holds files of one segment each.  A segment, all numbers but the
header's little-endian, is

* a header of 48 bytes: ``TIDS0002``, then as big-endian 64-bit integers,
  which SQL can read, the number of the writing task, the segment's number in
  the task, and the counts of documents, ids and blocks;
* per document its ``doc_id`` (int64), whether it has one (uint8) and its
  number of ids (uint32);
* per block its start in bytes from the first block (uint64);
* the blocks, of :data:`BLOCK_IDS` ids each (the last padded with its first).

A block is a patched frame of reference: its least id (uint32), the bit width
(uint8), the number of exceptions (uint16), then each id less the least one in
``width`` bits, most significant bit first.  The width is the one that
:data:`PACKED_SHARE` of the ids fit in; for the others, the exceptions, their
places (uint16) and differences (uint32) follow.  Any block can be read alone.

Documents are in ascending ``doc_id`` order over all segments, taken by
(task, segment); those without a ``doc_id`` come first.  A NULL text is
written as an empty one, repeated rows as they are.  An empty table gives no
documents.  Files are written by Spark's committed output and read as whole
files, at any path that Spark can reach.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsim.llm.encoder import word_encoder

MAGIC = b"TIDS0002"
HEADER = struct.Struct(">8s5q")
BLOCK = struct.Struct("<IBH")
BLOCK_IDS = 1024
PACKED_SHARE = 0.95

# Ids packed in one pass, a multiple of BLOCK_IDS.
PACKED_AT_ONCE = 512 * BLOCK_IDS

# Ids after which a segment ends, at the next document's end.
SEGMENT_IDS = 4_000_000


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids``."""
    return [block for at in range(0, len(ids), PACKED_AT_ONCE) for block in _packed(ids[at : at + PACKED_AT_ONCE])]


def _packed(ids: np.ndarray) -> list[bytes]:
    padded = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK_IDS)]).astype(np.uint32).reshape(-1, BLOCK_IDS)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    at = int(PACKED_SHARE * BLOCK_IDS) - 1
    width = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(np.float64))[1]
    blocks: list[bytes] = [b""] * len(padded)
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        some, size = rest[at], 16 if w <= 16 else 32
        each = np.unpackbits(some.astype(f">u{size // 8}").view(np.uint8), axis=1).reshape(len(at), BLOCK_IDS, size)
        packed = np.packbits(each[:, :, size - w :].reshape(len(at), -1), axis=1)
        over = some >> np.uint32(w) > 0 if w < 32 else np.zeros_like(some, dtype=bool)
        for row, i in enumerate(at.tolist()):
            places = np.flatnonzero(over[row])
            head = BLOCK.pack(int(least[i]), w, len(places))
            blocks[i] = b"".join(
                (head, packed[row].tobytes(), places.astype("<u2").tobytes(), rest[i][places].astype("<u4").tobytes())
            )
    return blocks


def unpack_block(data: memoryview) -> np.ndarray:
    """Ids of the block at the start of ``data``."""
    least, width, exceptions = BLOCK.unpack_from(data)
    size = BLOCK_IDS * width // 8
    packed = np.frombuffer(data, np.uint8, size, BLOCK.size)
    bits = 16 if width <= 16 else 32
    each = np.zeros((BLOCK_IDS, bits), dtype=np.uint8)
    each[:, bits - width :] = np.unpackbits(packed).reshape(BLOCK_IDS, width)
    rest = np.packbits(each).view(f">u{bits // 8}").astype(np.uint32)
    at = BLOCK.size + size
    places = np.frombuffer(data, "<u2", exceptions, at)
    rest[places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(least)


def write_segment(task: int, number: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> bytes:
    """A segment with the ids of ``docs``."""
    ids = np.concatenate(docs)
    blocks = pack_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    parts = [
        HEADER.pack(MAGIC, task, number, len(docs), len(ids), len(blocks)),
        np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
        np.array([d is not None for d in doc_ids], dtype=np.uint8).tobytes(),
        np.array([len(d) for d in docs], dtype="<u4").tobytes(),
        starts.astype("<u8").tobytes(),
    ]
    return b"".join(parts + blocks)


def read_segment(data: bytes) -> tuple[int, int, list[int | None], list[np.ndarray]]:
    """``(task, segment number, doc ids, ids of each document)``."""
    magic, task, number, n_docs, n_ids, n_blocks = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token-id segment")
    at = HEADER.size
    doc_ids = np.frombuffer(data, "<i8", n_docs, at)
    known = np.frombuffer(data, np.uint8, n_docs, at + 8 * n_docs)
    lengths = np.frombuffer(data, "<u4", n_docs, at + 9 * n_docs)
    starts = np.frombuffer(data, "<u8", n_blocks, at + 13 * n_docs)
    blocks = memoryview(data)[at + 13 * n_docs + 8 * n_blocks :]
    ids = np.concatenate([np.empty(0, np.uint32), *[unpack_block(blocks[s:]) for s in starts.tolist()]])[:n_ids]
    names = [d if k else None for d, k in zip(doc_ids.tolist(), known.tolist(), strict=True)]
    return task, number, names, np.split(ids, np.cumsum(lengths, dtype=np.int64)[:-1]) if n_docs else []


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, segment_ids: int = SEGMENT_IDS
) -> None:
    """Encode ``docs (doc_id bigint, text)`` and write their ids, with ``end_id`` after each document, to ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        names, held, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                names += some.column(0).to_pylist()
                new = encoder.encode([t or "" for t in some.column(1).to_pylist()])
                held += [np.append(ids, np.uint32(end_id)) for ids in new]
                size += sum(map(len, new)) + len(new)
                if size >= segment_ids:
                    yield row(write_segment(task, number, names, held))
                    names, held, size, number = [], [], 0, number + 1
        if held:
            yield row(write_segment(task, number, names, held))

    def row(segment: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = ordered.mapInArrow(run, "segment binary")
    # The text writer puts a string's bytes into the file as they are, and a line end after each.
    segments.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _header_number(content: Column, field: int) -> Column:
    """A 64-bit integer of the header, read without decoding the file."""
    return F.conv(F.hex(F.substring(content, 9 + 8 * field, 8)), 16, 10).cast("bigint")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it.  ``with_ids`` adds
    the ids as an array.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                task, number, names, docs = read_segment(content.as_py())
                lengths = np.array([len(d) for d in docs], dtype=np.int64)
                columns = [
                    pa.array(np.full(len(docs), task)),
                    pa.array(np.full(len(docs), number)),
                    pa.array(names, pa.int64()),
                    pa.array(np.cumsum(lengths) - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in docs], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([d.astype(np.int32) for d in docs], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, fields)

    fields = ["task", "segment", "doc_id", "at", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    kinds = ", ".join(f"{name} bigint" for name in fields[:6]) + ", ids array<int>" * with_ids
    docs = files.mapInArrow(run, kinds)
    # One row per segment, thus one for millions of ids.
    sizes = files.select(
        *[_header_number(F.col("content"), i).alias(name) for i, name in ((0, "task"), (1, "segment"), (3, "n"))]
    )
    before = Window.orderBy("task", "segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("task", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return docs.join(sizes, ["task", "segment"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), *fields[4:]
    )
