"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all their
words.  A word's term is its stem, its first six letters.  Starts of four or
five letters are terms as well where they are clearly more frequent under one
label, so that inflected forms of a telling word meet.  Each term weighs more
the better it tells the labels apart; otherwise the bulk of a text, which says
little about toxicity, would drown what does.  The labelled examples stand in
the index of :mod:`itemsim.llm.block_max`.

A score is the share of toxic examples among the nearest, weighted by
closeness, with the toxicity rate of examples without any word as a prior.  A
text that shares no term with an example gets that rate, as do NULL and empty
texts.  Repeated rows get equal scores; without usable labels every score is 0,
or 1 when all are toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, LongType

from itemsim.llm.block_max import BlockMaxIndex, Vector
from itemsim.llm.columns import columns_without
from itemsim.llm.storage import stored

# Letters of a word's stem, and of the shorter starts that count where they mark a label.
STEM_LETTERS = 6
START_LETTERS = (4, 5)

# A start marks a label when it is this much more frequent under it, with this likelihood ratio.
LEAST_LIFT = 3.0
LEAST_RATIO = 15.0

# Weight, before the square root, of a term that both labels hold equally often.
PLAIN_WEIGHT = 0.1

# Stems that a task counts before it passes their counts on.
HELD_STEMS = 200_000

NEAREST = 15

# Labelled examples whose weights are computed at once.
EXAMPLES_AT_ONCE = 1000

# An example counts by this power of its cosine, so that a near copy outweighs many loosely related texts.
CLOSENESS = 3
PRIOR_WEIGHT = 0.5

# Documents passed on at once, as both sides hold what is passed on.
KEPT_AT_ONCE = 500

# Bytes of text split into words at once.
SPLIT_BYTES = 2 << 20

_WORD = regex.compile(r"\p{L}+")


def label_ratio(a, b, toxic, clean, log):
    """Log-likelihood ratio of separate rates against one rate, for terms that ``a`` toxic and ``b`` clean texts hold."""
    rate = (a + b) / (toxic + clean)
    return 2 * (a * log((a + 1e-9) / (toxic * rate)) + b * log((b + 1e-9) / (clean * rate)))


def label_lift(a, b, toxic, clean):
    """How many times as frequent a term is in toxic texts as in clean ones."""
    return ((a + 0.5) / (toxic + 1)) / ((b + 0.5) / (clean + 1))


@dataclass
class ToxicityModel:
    """Labelled examples as an inverted index; ``stems`` and ``weights`` are by term."""

    stems: pa.Array
    weights: np.ndarray
    prior: float
    starts: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    id_type: DataType = field(default_factory=LongType)
    ids: list = field(default_factory=list)
    labels: np.ndarray = field(default_factory=lambda: np.empty(0))
    index: BlockMaxIndex | None = None

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> Vector:
        weights = (1 + np.log(counts)) * self.weights[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)

    def add_examples(self, ids: list, labels: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> None:
        """``terms`` and their ``counts`` of all examples in a row, ``sizes`` being how many each example has."""
        self.ids, self.labels = ids, np.asarray(labels, dtype=float)
        weights, ends = np.empty(len(terms), dtype=np.float32), np.r_[0, np.cumsum(sizes)]
        # Some examples at a time, as each step needs a number of 64 bits for every term of theirs.
        for first in range(0, len(sizes), EXAMPLES_AT_ONCE):
            some = sizes[first : first + EXAMPLES_AT_ONCE]
            part = slice(ends[first], ends[first + len(some)])
            raw = (1 + np.log(counts[part])) * self.weights[terms[part]]
            norms = np.sqrt(np.add.reduceat(raw**2, np.cumsum(some) - some))
            weights[part] = raw / np.repeat(np.where(norms > 0, norms, 1.0), some)
        self.index = BlockMaxIndex(terms, weights, sizes, len(self.weights))

    def score(self, texts: pa.Array) -> Iterator[tuple[float, list]]:
        """Score of each text and the ids of the examples it rests on."""
        if self.index is None:
            yield from ((self.prior, []) for _ in range(len(texts)))
            return
        for rows in term_counts(texts, self.stems, self.starts):
            for at, cosines in self.index.nearest([self.vector(*r) for r in rows], NEAREST):
                weights = cosines**CLOSENESS
                score = (weights @ self.labels[at] + PRIOR_WEIGHT * self.prior) / (weights.sum() + PRIOR_WEIGHT)
                yield round(float(min(1.0, max(0.0, score))), 12), [self.ids[i] for i in at.tolist()]


def _split(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Words of runs of texts: where each text's words end, the words' places in a list of distinct words, that list."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SPLIT_BYTES)))
        words = pc.split_pattern_regex(pc.utf8_lower(texts[first:last]), r"\PL+")
        found = words.flatten().dictionary_encode()
        yield np.r_[0, np.cumsum(np.asarray(pc.list_value_length(words)))], np.asarray(found.indices), found.dictionary
        first = last


def term_counts(texts: pa.Array, stems: pa.Array | None, starts: pa.Array) -> Iterator[list]:
    """Terms and their counts in each text, in runs of texts.

    Terms are places in ``stems``, or text when that is None.  A start that
    marks a label has a ``^`` before it, as it may also be a whole word.
    """
    for ends, words, distinct in _split(texts):
        length = pc.utf8_length(distinct)
        terms = [pc.if_else(pc.greater(length, 0), pc.utf8_slice_codeunits(distinct, 0, STEM_LETTERS), None)]
        for n in START_LETTERS:
            start = pc.utf8_slice_codeunits(distinct, 0, n)
            marks = pc.and_(pc.greater(length, n), pc.is_in(start, value_set=starts))
            terms.append(pc.if_else(marks, pc.binary_join_element_wise("^", start, ""), None))
        every = pc.unique(pa.chunked_array(terms).drop_null()) if stems is None else stems
        table = np.stack([np.asarray(pc.fill_null(pc.index_in(t, value_set=every, skip_nulls=True), -1)) for t in terms], 1)
        rows = []
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            found = table[words[start:end]].ravel()
            rows.append(np.unique(found[found >= 0], return_counts=True))
        yield [(every.take(pa.array(t)), c) for t, c in rows] if stems is None else rows


def _start_labels(sample: DataFrame) -> DataFrame:
    """``(stem, toxic, clean)``: numbers of sample texts that hold each start of a longer word, by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*batch.columns, strict=True):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                seen[label.as_py() > 0].update({w[:n] for w in words for n in START_LETTERS if len(w) > n})
                if len(seen[0]) + len(seen[1]) > HELD_STEMS:
                    yield counted(seen)
                    seen = Counter(), Counter()
        yield counted(seen)

    def counted(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
        stems = list(seen[0].keys() | seen[1].keys())
        columns = [stems, [seen[1][s] for s in stems], [seen[0][s] for s in stems]]
        kinds = pa.string(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = ["stem", "toxic", "clean"]
    parts = sample.select("text", "label").mapInArrow(run, "stem string, toxic bigint, clean bigint")
    return parts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from a bounded ``sample (doc_id, text, label)``, label 1 being toxic."""
    n = {r["toxic"]: r["n"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    id_type = sample.schema["doc_id"].dataType
    if not toxic or not clean:
        return ToxicityModel(pa.array([], pa.string()), np.empty(0), float(bool(toxic)), id_type=id_type)
    counts = F.col("toxic"), F.col("clean"), toxic, clean
    lift = label_lift(*counts)
    marks = (label_ratio(*counts, F.log) >= LEAST_RATIO) & ((lift >= LEAST_LIFT) | (lift <= 1 / LEAST_LIFT))
    starts = pa.array(sorted(r["stem"] for r in _start_labels(sample).where(marks).collect()), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in term_counts(batch["text"], None, starts):
                ends = pa.array(np.r_[0, np.cumsum([len(c) for _, c in rows])], pa.int32())
                terms = pa.ListArray.from_arrays(ends, pa.concat_arrays([t for t, _ in rows]))
                times = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([c for _, c in rows]), pa.int32()))
                part = batch.slice(at, len(rows))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], part["text_key"], terms, times], names)
                at += len(rows)

    names = ["doc_id", "label", "text_key", "terms", "times"]
    kinds = f"doc_id {id_type.simpleString()}, label int, text_key bigint, terms array<string>, times array<int>"
    split = stored(sample.select("doc_id", "text", "label", F.xxhash64("text").alias("text_key")).mapInArrow(run, kinds), "terms")
    # Both tables hold no more than the bounded sample does.
    one = F.explode("terms").alias("term")
    held = split.select(one, "label").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") > 0).alias("toxic")).orderBy("term").toArrow()
    stems, in_toxic = held["term"].combine_chunks(), np.asarray(held["toxic"]).astype(float)
    held = np.asarray(held["n"]).astype(float)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"]
            coded = pa.ListArray.from_arrays(terms.offsets, pc.index_in(terms.values, value_set=stems))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], batch["text_key"], coded, batch["times"]], names)

    found = split.mapInArrow(code, kinds.replace("array<string>", "array<int>")).orderBy(F.col("doc_id").cast("string"), "label", "text_key").toArrow()
    ids, labels = found["doc_id"].to_pylist(), (np.asarray(found["label"]) > 0).astype(int)
    sizes = np.asarray(pc.list_value_length(found["terms"])).astype(np.int64)
    terms, times = (np.asarray(pc.list_flatten(found[c])) for c in ("terms", "times"))
    del found

    counts = in_toxic, held - in_toxic, toxic, clean
    # A lift below the least one counts for less, however sure it is.
    tells = np.maximum(0, label_ratio(*counts, np.log)) * np.minimum(1, np.abs(np.log(label_lift(*counts))) / np.log(LEAST_LIFT)) ** 2
    weights = np.log((toxic + clean + 1) / held) * np.sqrt(PLAIN_WEIGHT + tells)

    some = sizes > 0
    prior = (labels[~some].sum() + toxic / (toxic + clean)) / (np.count_nonzero(~some) + 1)
    model = ToxicityModel(stems, weights, float(prior), starts, id_type)
    if some.any():
        model.add_examples([i for i, s in zip(ids, some.tolist(), strict=True) if s], labels[some], terms, times, sizes[some])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` (ids of the nearest labelled examples, nearest first) to ``docs``.

    Columns of these names are replaced; all others, whatever their names, are kept.
    """
    kept = columns_without(docs, "score", "evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(model.score(batch["text"]))
            columns = [*batch.columns, pa.array([s for s, _ in scored], pa.float64())]
            columns.append(pa.array([e for _, e in scored], to_arrow_type(ArrayType(model.id_type))))
            yield pa.RecordBatch.from_arrays(columns, [*kept, "score", "evidence"])

    fields = docs.select(*kept).schema.add("score", "double").add("evidence", ArrayType(model.id_type))
    return docs.select(*kept).mapInArrow(run, fields)


def below_toxicity(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), KEPT_AT_ONCE):
                some = batch.slice(first, KEPT_AT_ONCE)
                clean = [score < limit for score, _ in model.score(some["text"])]
                yield some.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
