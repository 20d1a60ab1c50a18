"""Exact nearest examples by cosine, with an inverted index that reads long lists by block.

Examples are numbered and taken in blocks.  A term that few examples hold has
the list of them, which is always read.  Any other term's weights stand in a
table, and the index keeps the largest of each block: what the term can add to
a cosine there at most.  For each text the short lists and the block maxima
give every example a bound, and the table is only read for those whose bound
reaches the k-th best cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

BLOCK = 8

# Terms with more examples than this are read by block.
LONG_LIST = 900

# Texts whose bounds are computed at once.
TEXTS = 64

# The examples compared first, for each one that is asked for.
FIRST = 8

# More than what rounding can take from a bound.
SLACK = 1e-4

Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Examples as vectors of length one: the terms and weights of each, one example after the other."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_terms: int, block: int = BLOCK, long_list: int = LONG_LIST):
        weights, owner = weights.astype(np.float32, copy=False), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        held = np.bincount(terms, minlength=n_terms)
        frequent = np.flatnonzero(held > long_list)
        self.row = np.full(n_terms, -1, dtype=np.int32)
        self.row[frequent] = np.arange(len(frequent))
        self.block, self.shape = block, (len(sizes), len(frequent))
        long = np.flatnonzero(self.row[terms] >= 0)
        place = owner[long].astype(np.int64) * len(frequent) + self.row[terms[long]]
        self.place, self.value = place.astype(np.int32 if len(sizes) * len(frequent) < 2**31 else np.int64), weights[long]
        del long, place
        short = np.flatnonzero(self.row[terms] < 0)
        short = short[np.argsort(terms[short], kind="stable")]
        self.ends = np.r_[0, np.cumsum(np.where(self.row < 0, held, 0))]
        self.examples, self.weights = owner[short], weights[short]

    @cached_property
    def table(self) -> np.ndarray:
        """Weights of the frequent terms by example, filled when a text is first compared: where the index is made, nothing needs it."""
        table = np.zeros(self.shape, dtype=np.float32)
        table.ravel()[self.place] = self.value
        # The table says it all now.
        self.place = self.value = None
        return table

    @cached_property
    def most(self) -> np.ndarray:
        return np.maximum.reduceat(self.table, np.arange(0, self.shape[0], self.block), axis=0)

    def __getstate__(self) -> dict:
        """Most of the table is 0, so only the rest is sent to the tasks."""
        state = {k: v for k, v in self.__dict__.items() if k not in ("table", "most")}
        if self.place is None:
            state["place"] = np.flatnonzero(self.table)
            state["value"] = self.table.ravel()[state["place"]]
        return state

    def __len__(self) -> int:
        return self.shape[0]

    def _listed(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms with short lists add to each example's cosine."""
        starts = self.ends[terms]
        sizes = self.ends[terms + 1] - starts
        some = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.examples[some], self.weights[some] * np.repeat(weights, sizes), minlength=len(self))

    def nearest(self, texts: list[Vector], k: int) -> Iterator[Vector]:
        """For each text (terms and weights) the ``k`` nearest examples and their cosines above 0; equal ones by number."""
        for first in range(0, len(texts), TEXTS):
            some = texts[first : first + TEXTS]
            frequent = np.zeros((len(some), self.table.shape[1]))
            for i, (terms, weights) in enumerate(some):
                row = self.row[terms]
                frequent[i, row[row >= 0]] = weights[row >= 0]
            by_block = frequent.astype(np.float32) @ self.most.T
            for text, asked, blocks in zip(some, frequent, by_block, strict=True):
                listed = self._listed(*text)
                bounds = listed + np.repeat(blocks, self.block)[: len(self)]
                least = 0.0
                if len(self) > FIRST * k:
                    # The k-th best of those with the highest bounds is a fair guess already.
                    likely = np.argpartition(bounds, -FIRST * k)[-FIRST * k :]
                    least = np.partition(listed[likely] + self.table[likely] @ asked, -k)[-k]
                near = np.flatnonzero((bounds >= least - SLACK) & (bounds > 0))
                cosines = listed[near] + self.table[near] @ asked
                best = np.lexsort((near, -np.round(cosines, 12)))[:k]
                best = best[cosines[best] > 0]
                yield near[best], cosines[best]
