"""Packing tokenized documents into sequences of equal length.

A document's ids (with an end id) are first cut into full windows; what is
left over is packed by best fit: pieces in order of falling length, each into
the open sequence with the least room that still holds it.  Open sequences
are found through a segment tree over the possible amounts of room.  What the
packing then leaves open is closed by cutting: pieces of the emptiest sequence
fill the gaps of the others, until one sequence at most has padding.

Every task packs the documents of its own input split, as they come, in groups
of bounded size: no document moves, and a lost task packs the same way again.
A NULL text is packed as an empty one, which is its end id alone.  Repeated
rows are packed one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from itemsim.llm.encoder import word_encoder

WINDOW = 1024
END_ID = 0

# Left-over ids that are held and packed together by a task.
GROUP_IDS = 4_000_000

# Sequences written in one batch.
OUTPUT_SEQUENCES = 2_000

# Sequence numbers that each task can give.
TASK_BITS = 33


class Piece(NamedTuple):
    """A run of a document's ids; ``doc`` numbers the documents of a group."""

    doc: int
    start: int
    ids: np.ndarray


class OpenSequences:
    """Open sequences by room left, with a segment tree that finds the tightest one that fits."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.waiting: list[list[int]] = [[] for _ in range(window + 1)]
        self.count = [0] * (2 * self.size)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.waiting[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``length``."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.waiting[room].pop()


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> list[list[int]]:
    """Indices of ``lengths`` by sequence: best fit in order of falling length."""
    sequences: list[list[int]] = []
    open_ = OpenSequences(window)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, at = open_.take(length) or (window, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        if room > length:
            open_.add(room - length, at)
    return sequences


def close_gaps(sequences: list[list[Piece]], window: int = WINDOW) -> list[list[Piece]]:
    """Fill the fullest open sequences with cut pieces of the emptiest, so that at most one keeps padding."""
    room = lambda s: window - sum(len(p.ids) for p in s)
    full = [s for s in sequences if not room(s)]
    gaps = sorted((s for s in sequences if room(s)), key=room)
    first, last = 0, len(gaps) - 1
    while first < last:
        need = room(gaps[first])
        while need and first < last:
            piece = gaps[last].pop()
            cut = piece.ids[:need]
            gaps[first].append(piece._replace(ids=cut))
            need -= len(cut)
            if len(cut) < len(piece.ids):
                gaps[last].append(piece._replace(start=piece.start + len(cut), ids=piece.ids[len(cut) :]))
            elif not gaps[last]:
                last -= 1
        if not need:
            first += 1
    return full + [s for s in gaps[: last + 1] if s]


def pack_group(docs: list[np.ndarray], window: int = WINDOW) -> list[list[Piece]]:
    """Sequences of pieces that hold each id of ``docs`` once."""
    full, left = [], []
    for d, ids in enumerate(docs):
        whole = len(ids) // window * window
        full += [[Piece(d, s, ids[s : s + window])] for s in range(0, whole, window)]
        if whole < len(ids):
            left.append(Piece(d, whole, ids[whole:]))
    packed = best_fit(np.array([len(p.ids) for p in left], dtype=np.int64), window)
    return full + close_gaps([[left[i] for i in s] for s in packed], window)


PIECE_COLUMNS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """One row per piece of ``docs (doc_id, text)``: where it lies in its document and in its sequence.

    ``start`` and ``length`` count ids in the document, ``offset`` in the
    sequence; ``doc_tokens`` is the document's number of ids with its end id.
    ``with_ids`` adds the piece's ids as an array.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << TASK_BITS
        keys, group, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                group += [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(texts)]
                keys.append(some.column(0))
                held += sum(map(len, group[-len(texts) :]))
                if held > GROUP_IDS:
                    rows = pack_group(group, window)
                    yield from written(rows, keys, group, sequence)
                    sequence += len(rows)
                    keys, group, held = [], [], 0
        if group:
            yield from written(pack_group(group, window), keys, group, sequence)

    def written(sequences: list[list[Piece]], keys: list, group: list, first: int) -> Iterator[pa.RecordBatch]:
        ids = pa.chunked_array(keys)
        for at in range(0, len(sequences), OUTPUT_SEQUENCES):
            rows, owners, texts = [], [], []
            for number, pieces in enumerate(sequences[at : at + OUTPUT_SEQUENCES], first + at):
                offset = 0
                for doc, start, part in pieces:
                    crc = zlib.crc32(part.astype("<u4").tobytes())
                    rows.append((start, len(part), crc, len(group[doc]), number, offset))
                    owners.append(doc)
                    texts.append(part)
                    offset += len(part)
            columns = [ids.take(pa.array(owners)).combine_chunks(), *map(pa.array, np.array(rows, dtype=np.int64).T)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    columns = f"doc_id {kind}, {PIECE_COLUMNS}" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, columns)
