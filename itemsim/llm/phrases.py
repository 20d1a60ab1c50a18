"""Phrases whose words stand together more often than the words alone would suggest.

Texts are cut at punctuation and line ends, and every run of up to four words
between two cuts counts as a phrase.  Phrases are counted by fingerprint: a
word's value is a polynomial of its bytes, a phrase's a polynomial of its
words' values, and differences of prefix sums give those of all runs at once.

Texts of one language are gathered into chunks, which are written once.  Each
chunk passes on its distinct fingerprints with their counts and its own number,
which points to where they occur.  Fingerprints that are frequent over all
chunks go back to the chunks that hold them.  Longer phrases are only counted
where every two neighbours are frequent, as no others can be.  In the end the
chunks count the frequent phrases by their text, so that fingerprints that
collide are told apart, and only these phrases are ever written out.

A NULL text is read as an empty one, and a NULL language as ``und``.  Repeated
rows count again, and an empty table gives no rows.  Of the columns of a table
only ``lang`` and ``text`` are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.storage import stored

MOST_WORDS = 4
LEAST_COUNT = 30
TOP = 2000

# A phrase is left out when a longer one around it has at least this percentage of its count.
PART_PERCENT = 80

NO_LANGUAGE = "und"

# Bytes of text in a chunk, and chunk numbers that each task can give.
CHUNK_BYTES = 3_000_000
TASK_BITS = 33

# Words whose letters are given a value at once, and chunks that Parquet reads and writes at once.
WORDS_AT_ONCE = 1 << 16
CHUNKS_AT_ONCE = 2

# A-Z in lower case; what ends a phrase becomes a line end, and a tab a space.
_PLAIN = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

# An odd base has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well mixed."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of ``base``, from 1 on."""
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def run_values(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs ``values[starts[i]:ends[i]]``, from prefix sums of one polynomial."""
    bits = len(values).bit_length()
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, bits)[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])


class ChunkWords:
    """The words of a chunk in the order of the text, each with a value of its own for phrases to be made of."""

    def __init__(self, text: bytes, lang: str):
        self.raw = np.frombuffer(text, np.uint8)
        self.inside = np.r_[False, (self.raw != 32) & (self.raw != 10), False]
        edges = np.flatnonzero(self.inside[1:] != self.inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(self.raw == 10), self.starts)
        name = np.frombuffer(f"{lang} ".encode(), np.uint8).astype(np.uint64)
        salt = run_values(name, np.array([0]), np.array([len(name)]))
        self.values = np.empty(len(self.starts), dtype=np.uint64)
        for i in range(0, len(self.starts), WORDS_AT_ONCE):
            starts, ends = self.starts[i : i + WORDS_AT_ONCE], self.ends[i : i + WORDS_AT_ONCE]
            letters = self.raw[starts[0] : ends[-1]] + np.uint64(1)
            self.values[i : i + WORDS_AT_ONCE] = run_values(letters, starts - starts[0], ends - starts[0]) ^ salt

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``size`` words start that no cut divides, and their fingerprints."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        at = at[self.piece[at] == self.piece[at + size - 1]]
        return at, run_values(self.values, at, at + size).view(np.int64)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words' own text."""
        offsets = np.r_[0, np.cumsum(self.ends - self.starts)].astype(np.int64)
        letters = np.ascontiguousarray(self.raw[self.inside[1:-1]])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers).dictionary_encode()

    def texts(self, at: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct texts of the runs of ``size`` words that start ``at``, and how often each occurs."""
        codes, words = np.asarray(self.coded.indices).astype(np.int64), self.coded.dictionary
        if size == 1:
            counts = np.bincount(codes[at], minlength=len(words))
            parts, counts = [words.filter(pa.array(counts > 0))], counts[counts > 0]
        else:
            same = codes[at]
            for i in range(1, size):
                same = np.unique(same * len(words) + codes[at + i], return_inverse=True)[1]
            _, first, counts = np.unique(same, return_index=True, return_counts=True)
            parts = [words.take(pa.array(codes[at[first] + i])) for i in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string()), counts


class Known:
    """A set of fingerprints; most others are told apart by a table of their first bits."""

    BITS = 20

    def __init__(self, fps: np.ndarray):
        self.fps = np.sort(fps)
        self.table = np.zeros(1 << self.BITS, dtype=bool)
        self.table[self._first_bits(self.fps)] = True

    def _first_bits(self, fps: np.ndarray) -> np.ndarray:
        return (fps.view(np.uint64) >> np.uint64(64 - self.BITS)).view(np.int64)

    def has(self, fps: np.ndarray) -> np.ndarray:
        found = self.table[self._first_bits(fps)]
        some = fps[found]
        if len(some):
            found[found] = self.fps[np.minimum(np.searchsorted(self.fps, some), len(self.fps) - 1)] == some
        return found


def _chunks(docs: DataFrame) -> DataFrame:
    """``(chunk, lang, text)``: the texts of each language in a row, with only spaces and line ends between words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << TASK_BITS
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                lang, text = lang.as_py(), (text.as_py() or "").encode().translate(_PLAIN)
                start = 0
                while start < len(text):
                    # Very long texts are cut where a phrase ends anyway.
                    end = len(text) if len(text) - start <= CHUNK_BYTES else text.find(b"\n", start + CHUNK_BYTES) + 1 or len(text)
                    held.setdefault(lang, []).append(text[start:end])
                    sizes[lang] = sizes.get(lang, 0) + end - start
                    start = end
                    if sum(sizes.values()) > 2 * CHUNK_BYTES:
                        largest = max(sizes, key=sizes.get)
                        del sizes[largest]
                        yield chunk(number, largest, held.pop(largest))
                        number += 1
        for lang, texts in held.items():
            yield chunk(number, lang, texts)
            number += 1

    def chunk(number: int, lang: str, texts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([lang]), pa.array([b"\n".join(texts)])], ["chunk", "lang", "text"])

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)), "text").mapInArrow(run, "chunk bigint, lang string, text binary")


def _frequent(chunks: DataFrame, sizes: tuple[int, ...], least: int) -> DataFrame:
    """``(chunk, fp)``: fingerprints of runs of ``sizes`` words that occur at least ``least`` times, for each chunk that has them.

    Where ``chunks`` come with the fingerprints ``known``, every two neighbours of a run have to be among these.
    """
    guided = "known" in chunks.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = ChunkWords(batch["text"][i].as_py(), batch["lang"][i].as_py())
                pairs = np.zeros(len(found.starts), dtype=bool)
                if guided:
                    at, fps = found.phrases(2)
                    pairs[at[Known(np.asarray(batch["known"][i].values)).has(fps)]] = True
                for size in sizes:
                    at, fps = found.phrases(size)
                    if guided:
                        fps = fps[np.logical_and.reduce([pairs[at + j] for j in range(size - 1)])]
                    fps, counts = np.unique(fps, return_counts=True)
                    columns = [np.full(len(fps), batch["chunk"][i].as_py()), fps, counts]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "fp", "n"])

    counted = chunks.mapInArrow(run, "chunk bigint, fp bigint, n bigint")
    total = F.sum("n").over(Window.partitionBy("fp"))
    return stored(counted.withColumn("total", total).where(F.col("total") >= least).select("chunk", "fp"), "frequent")


def _with_known(chunks: DataFrame, frequent: DataFrame) -> DataFrame:
    """``chunks``, each with the list of its own ``frequent (chunk, fp)`` fingerprints."""
    known = frequent.groupBy("chunk").agg(F.collect_list("fp").alias("known"))
    return chunks.join(known, "chunk", "left").withColumn("known", F.coalesce("known", F.array().cast("array<bigint>")))


def _counted_texts(chunks: DataFrame, most_words: int) -> DataFrame:
    """``(lang, phrase, words, n)`` by chunk for its ``known`` phrases, and a row without a phrase for all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, known = batch["lang"][i].as_py(), Known(np.asarray(batch["known"][i].values))
                found = ChunkWords(batch["text"][i].as_py(), lang)
                yield rows(lang, pa.array([None], pa.string()), 0, np.array([len(found.starts)]))
                for size in range(1, most_words + 1):
                    at, fps = found.phrases(size)
                    at = at[known.has(fps)]
                    if len(at):
                        phrases, counts = found.texts(at, size)
                        yield rows(lang, phrases, size, counts)

    def rows(lang: str, phrases: pa.Array, words: int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(lang, len(counts)), phrases, pa.repeat(pa.scalar(words, pa.int32()), len(counts)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    return chunks.mapInArrow(run, "lang string, phrase string, words int, n bigint")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """``(lang, phrase, words, a)`` for the runs of up to ``most_words`` words that occur ``a >= least`` times in a language.

    ``words`` is the run's number of words.  A row per language without a phrase has the number of all words.
    """
    chunks = stored(_chunks(docs), "chunks", rows_at_once=CHUNKS_AT_ONCE)
    frequent = _frequent(chunks, (1, 2), least)
    if most_words > 2:
        frequent = frequent.union(_frequent(_with_known(chunks, frequent), tuple(range(3, most_words + 1)), least))
    texts = _counted_texts(_with_known(chunks, frequent), most_words)
    counts = texts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a"))
    return stored(counts.where((F.col("a") >= least) | F.col("phrase").isNull()), "phrases")


def find_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: for each language the ``top`` phrases of ``docs (lang, text)``.

    A phrase of two to four words is cut in two wherever its score
    ``2000000 * a / (l + r)``, rounded down, is lowest (the first such place);
    ``a``, ``l`` and ``r`` count the phrase, its first and its second part, and
    ``n`` all words of the language.  Equal scores go by count, then by text.
    """
    counts = phrase_counts(docs, least)
    texts = counts.where("phrase is not null")
    found = texts.where("words > 1").select("lang", "phrase", "words", "a", F.split("phrase", " ").alias("parts"))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    def count_of(side: str, name: str) -> DataFrame:
        return texts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))

    k = F.col("k")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, k).alias("first"), part(k + 1, F.col("words") - k).alias("rest"))
    cuts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    # Decimals, as a product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: part(start, length))))
    around = found.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("around")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < PART_PERCENT * F.col("a"), F.lit(True)))

    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = alone.withColumn("rank", best.cast("bigint")).where(F.col("rank") <= top)
    # One row per language.
    all_words = counts.where("phrase is null").select("lang", F.col("a").alias("n"))
    return ranked.join(all_words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
