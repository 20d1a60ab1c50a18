"""Token counts of whole texts under a SentencePiece BPE model.

Ordinary texts are encoded as they are.  A very long text is encoded in
chunks that overlap, so that the memory it needs is bounded, and the chunks'
tokens are spliced at a token that both have at the same place of the text.

Such a splice gives the tokens of the whole text.  Byte-pair merging leaves a
row of tokens alone exactly when it leaves every two neighbours alone: the
first merge across a boundary would happen in the two tokens by themselves as
well.  With a shared token, every pair of neighbours stands in one of the two
chunks' own encodings.  Where an overlap holds no shared token it is doubled,
and a text without any (one letter repeated, for example) is encoded whole.

A NULL or empty text has no tokens, repeated rows are counted one by one, and
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from itemsim.llm.columns import whole_text

# Characters of a chunk, and of its overlap with the chunk before.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500

# Texts encoded in one call.
TEXTS = 200


class TokenCounter:
    """Counts tokens exactly as ``len(model.encode(text))`` does."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model, self.chunk, self.overlap = SentencePieceProcessor(model_file=model_file), chunk, overlap
        ids = range(self.model.get_piece_size())
        self.is_byte = np.array([self.model.is_byte(i) for i in ids])
        # A letter that is no piece comes as its bytes, of which the first one stands for the letter.
        self.chars = np.array([self._chars(i) for i in ids])
        # Pieces that merging may make but not keep are split again, which a splice could not see.
        self.can_splice = not any(self.model.is_unused(i) for i in ids)

    def _chars(self, piece: int) -> int:
        if self.model.is_control(piece):
            return 0
        name = self.model.id_to_piece(piece)
        return int(int(name[3:5], 16) & 0xC0 != 0x80) if self.is_byte[piece] else len(name)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(t) <= self.chunk else self._count_long(t) for t in texts]

    def _placed(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Tokens of ``text[begin:end]`` and where in ``text`` they start; None if the model changes the text's length."""
        ids = np.array(self.model.encode(text[begin:end]))
        ends = np.cumsum(self.chars[ids])
        # The model puts a space before a text.
        return (ids, begin - 1 + ends - self.chars[ids]) if ends[-1] == end - begin + 1 else None

    def _shared(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[int, int] | None:
        """Places in ``a`` and ``b`` of the first token that both have at the same place of the text."""
        _, i, j = np.intersect1d(*(np.where(self.is_byte[ids], -1 - k, starts) for k, (ids, starts) in enumerate((a, b))), return_indices=True)
        same = np.flatnonzero((a[0][i] == b[0][j]) & ~self.is_byte[a[0][i]])
        return (int(i[same[0]]), int(j[same[0]])) if len(same) else None

    def _count_long(self, text: str) -> int:
        counted, begin, end = 0, 0, self.chunk
        held = self._placed(text, begin, end) if self.can_splice else None
        while held and end < len(text):
            overlap, splice, last = self.overlap, None, min(len(text), end + self.chunk)
            while not splice and overlap < end - begin:
                following = self._placed(text, end - overlap, last)
                splice = following and self._shared(held, following)
                overlap *= 2
            if not splice:
                break
            counted += splice[0]
            held = following[0][splice[1] :], following[1][splice[1] :]
            begin, end = int(held[1][0]), last
        return counted + len(held[0]) if held and end == len(text) else len(self.model.encode(text))


@cache
def token_counter(model_file: str) -> TokenCounter:
    """The process's own counter for a model file."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs (doc_id, text)``, without begin or end tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model_file)
        for batch in batches:
            counts = [n for at in range(0, batch.num_rows, TEXTS) for n in counter.count(batch["text"][at : at + TEXTS].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], names)

    names = ["doc_id", "n_bytes", "n_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = whole_text(F.col("text"))
    sized = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    return sized.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
