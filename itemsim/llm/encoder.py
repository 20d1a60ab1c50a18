"""Encoding texts with a tokenizer file, each distinct word once.

A tokenizer that splits texts into words, numbers and punctuation before it
merges gives a word the same ids wherever it stands, so a text's ids are those
of its words in a row.  Words are cut at single spaces and line ends, and the
distinct ones are looked up in a bounded cache.  New ones made of letters go
through the tokenizer many in one call; punctuation at their end is looked up
apart.  Texts where white space meets white space, and so may merge, are
encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Punctuation that a tokenizer separates from the letters before it and keeps in one piece.
TAIL = '.,;:!?|"%&$*#()'

# Words kept in the cache, characters looked up at a time, words joined to one text, and such texts encoded in one call.
CACHE_WORDS = 500_000
SLICE_CHARS = 4_000_000
JOINED_WORDS = 128
CALL_TEXTS = 32

# Characters that Python takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts to token ids exactly as ``tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Joined words are told apart by the line end's own id, or else by tokens that end a word.
        line_end = self._ids("a\nb")[1:-1]
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.line_end = line_end[0] if len(line_end) == 1 else None
        # White space and case may have no say, so that fewer words are distinct.
        self.folds = not line_end and self._ids("A b") == self._ids("a\nB")
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._reset()

    def _ids(self, text: str) -> list[int]:
        # The fast call leaves out each token's place in the text, which nothing here needs.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _reset(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(1 << 20, dtype=np.uint32)
        self.bounds = np.zeros(1 << 16, dtype=np.int64)
        self.unsafe: list[int] = []

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Put words with their ids, given in a row, into the cache."""
        n = len(self.index)
        ends = self.bounds[n] + np.cumsum(lengths)
        while self.bounds[n] + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while n + len(words) >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.ids[self.bounds[n] : self.bounds[n] + len(ids)] = ids
        self.bounds[n + 1 : n + 1 + len(words)] = ends
        self.index.update(zip(words, range(n, n + len(words)), strict=True))

    def _add_alone(self, word: str) -> None:
        ids = np.array(self._ids(word), dtype=np.uint32)
        self._add([word], ids, np.array([len(ids)]))

    def _add_letters(self, words: list[str]) -> None:
        """Encode words of letters, each with or without a space before it, many in one call."""
        joined = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        for start in range(0, len(joined), CALL_TEXTS):
            call = joined[start : start + CALL_TEXTS]
            found = self.tokenizer.encode_batch_fast(["\n".join(some) for some in call], add_special_tokens=False)
            for some, encoding in zip(call, found, strict=True):
                self._add_joined(some, np.array(encoding.ids, dtype=np.uint32))

    def _add_joined(self, words: list[str], ids: np.ndarray) -> None:
        """Put words into the cache, given the ids of a text that has each on a line."""
        if self.line_end is None:
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            lengths = np.diff(ends, prepend=0)
        else:
            line_ends = ids == self.line_end
            lengths = np.diff(np.r_[-1, np.flatnonzero(line_ends), len(ids)]) - 1
            ids = ids[~line_ends]
        if len(lengths) == len(words) and lengths.sum() == len(ids):
            self._add(words, ids, lengths)
        else:
            for word in words:
                self._add_alone(word)

    def _learn(self, words: list[str]) -> None:
        """Give new words a place in the cache."""
        bases = [w.rstrip(TAIL) for w in words]
        letters = [b.isalpha() or b[1:].isalpha() and b[0] == " " for b in bases]
        self._add_letters(list(set(compress(bases, letters)).difference(self.index)))
        ended = [(w, b) for w, b, ok in zip(words, bases, letters, strict=True) if ok and w is not b]
        names, bases = zip(*ended, strict=True) if ended else ((), ())
        tails = [w[len(b) :] for w, b in ended]
        for word in {w for w, ok in zip(words, letters, strict=True) if not ok}.union(tails).difference(self.index):
            bare = word[1:] if word[:1] == " " else word
            if word != "\n" and (not bare or bare[0].isspace() or bare[-1].isspace()):
                self.unsafe.append(len(self.index))
            self._add_alone(word)
        # A word with punctuation after it has the ids of both.
        at = np.empty(2 * len(names), dtype=np.int64)
        at[::2], at[1::2] = (np.fromiter(map(self.index.__getitem__, some), np.int64, len(names)) for some in (bases, tails))
        ids, lengths = self._in_a_row(at)
        self._add(list(names), ids, lengths.reshape(-1, 2).sum(axis=1))

    def _in_a_row(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the cached words numbered ``at``, one after the other, and each word's number of ids."""
        starts = self.bounds[at]
        lengths = self.bounds[at + 1] - starts
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as ``uint32`` arrays."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > SLICE_CHARS:
                out += self._encode(some)
                some, size = [], 0
        return out + self._encode(some)

    def _cut(self, text: str) -> str | None:
        """A text with ``\\0`` between its words; None if it has to be encoded whole."""
        if not text or "\0" in text:
            return None
        if self.folds:
            if "<|" in text or _SEPARATORS.search(text):
                return None
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return "\0".join(text.split()) or None
            return "\0".join(text.lower().split()) or None
        if "\n\n" in text or "\n " in text or text[0] == "\n" or text[-1] == "\n":
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.index) > CACHE_WORDS:
            self._reset()
        parts = pc.split_pattern(pa.array(map(self._cut, texts), pa.large_string()), "\0")
        apart = set(np.flatnonzero(parts.is_null()).tolist())
        bounds = np.r_[0, np.cumsum(parts.value_lengths().fill_null(0))]
        words = parts.flatten().dictionary_encode()
        # By way of an object array, as pyarrow's own lists take several times as long.
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        at = np.fromiter(map(self.index.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        learned = distinct[new].tolist()
        self._learn(learned)
        at[new] = np.fromiter(map(self.index.__getitem__, learned), np.int64, len(learned))
        at = at[words.indices]
        if self.unsafe:
            flags = np.zeros(len(self.index), dtype=bool)
            flags[self.unsafe] = True
            apart.update((np.searchsorted(bounds, np.flatnonzero(flags[at]), side="right") - 1).tolist())
        ids, lengths = self._in_a_row(at)
        ends = np.r_[0, np.cumsum(lengths)][bounds]
        return [
            np.array(self._ids(text), dtype=np.uint32) if i in apart else ids[ends[i] : ends[i + 1]]
            for i, text in enumerate(texts)
        ]


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The process's own encoder for a tokenizer file, so that tasks of one worker share its cache."""
    # Spark's tasks keep the cores busy; threads of the tokenizer's own would only add work.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file)
