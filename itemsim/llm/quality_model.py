"""Quality scores by a generalised additive model with pairwise interactions.

A text is described by a few measures of its form (:data:`MEASURES`).  Each
measure is cut into bins at its quantiles, and the model gives every bin a
value; a few pairs of measures have a table of values over both.  A score is
the logistic function of the sum of the values that a text's bins have: one
lookup and addition per table, for a whole batch at once, and each table can
be read or plotted to see what the model has learned.

Learning is cyclic gradient boosting: the measures take turns, and at each turn
a tree of at most two levels, fitted to what is still unexplained, is added to
the measure's table.  The pairs that then explain most of the rest get trees
that cut once along each measure.

NULL and empty texts have all measures 0 and get a score like any other text.
Repeated rows get equal scores.  Without labels every score is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from itemsim.llm.columns import columns_without

MEASURES = (
    "words (log)",
    "characters per word",
    "distinct words per word",
    "words equal to the one before, per word",
    "lines that repeat a line, per line",
    "words per line (log)",
    "capital letters per character",
    "digits per character",
    "symbols per character",
    "exclamation marks per word",
    "bars per word",
    "full stops and commas per word",
)

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
SMOOTHING = 5.0

_CAPITALS, _DIGITS, _SYMBOLS, _STOPS = (
    bytes(range(65, 91)),
    bytes(range(48, 58)),
    b"#*$%&<>@^~=+_{}[]\\/",
    b".,",
)


def measures(text: str | None) -> list[float]:
    """The :data:`MEASURES` of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, size = len(words), len(data)
    without = lambda some: size - len(data.translate(None, some))
    return [
        math.log1p(n),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        math.log1p(n / len(lines)),
        without(_CAPITALS) / size,
        without(_DIGITS) / size,
        without(_SYMBOLS) / size,
        data.count(b"!") / n,
        data.count(b"|") / n,
        without(_STOPS) / n,
    ]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SMOOTHING)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + SMOOTHING)


def _tree(gradient: np.ndarray, weight: np.ndarray, levels: int = 2) -> np.ndarray:
    """Values of a tree over ordered bins: the best cut, then the best in either part."""
    if levels and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g[-1], w[-1]) + 1e-9:
            parts = (gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:])
            return np.concatenate([_tree(a, b, levels - 1) for a, b in parts])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts a table of bins once along each side."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = lambda x: (x, x[-1:] - x, x[:, -1:] - x, x[-1, -1] - x[-1:] - x[:, -1:] + x)
    low = [(a, b) for a, b in zip(parts(g), parts(w), strict=True)]
    gains = sum(_gain(a, b) for a, b in low)[1:-1, 1:-1]
    i, j = (int(x) + 1 for x in np.unravel_index(np.argmax(gains), gains.shape))
    leaf = [_leaf(a[i, j], b[i, j]) for a, b in low]
    out = np.empty_like(gradient)
    out[:i, :j], out[i:, :j], out[:i, j:], out[i:, j:] = leaf
    return float(gains.max()), out


@dataclass
class QualityModel:
    """Cut points per measure, a value per bin, and value tables of pairs of measures."""

    start: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores (0 to 1) of rows of measures."""
        total = np.full(len(x), self.start)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[i], x[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            a, b = (np.searchsorted(self.coarse[k], x[:, k], side="right") for k in (i, j))
            total += table[a, b]
        return 1 / (1 + np.exp(-total))


def fit_tables(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Learn from rows of measures ``x`` with labels ``y`` (0 or 1)."""
    if not len(y):
        return QualityModel()
    rate = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(start=float(np.log(rate / (1 - rate))))
    quantiles = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
    model.cuts = [quantiles(x[:, i], BINS) for i in range(x.shape[1])]
    model.coarse = [quantiles(x[:, i], PAIR_BINS) for i in range(x.shape[1])]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    fine, coarse = ([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(cuts)] for cuts in (model.cuts, model.coarse))
    total = np.full(len(y), model.start)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*(np.bincount(fine[i], v, len(table)) for v in unexplained()))
            table += step
            total += step[fine[i]]

    def over(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        at = coarse[i] * shape[1] + coarse[j]
        return _quadrants(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in unexplained()))

    able = [i for i, c in enumerate(model.coarse) if len(c)]
    best = sorted(combinations(able, 2), key=lambda p: -over(*p)[0])[:PAIRS]
    model.pairs = {p: np.zeros((len(model.coarse[p[0]]) + 1, len(model.coarse[p[1]]) + 1)) for p in best}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            step = RATE * over(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def fit_quality(sample: DataFrame) -> QualityModel:
    """Learn from a bounded ``sample (text, label)``, label 1 being good; only its measures reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([measures(t) for t in batch.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, batch.column(1)], ["x", "label"])

    # In a fixed order, so that the sums do not depend on which task ends first.
    rows = sorted((r["x"], r["label"]) for r in sample.select("text", "label").mapInArrow(run, "x array<double>, label int").collect())
    x = np.array([r[0] for r in rows], dtype=float).reshape(-1, len(MEASURES))
    return fit_tables(x, np.array([r[1] > 0 for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``docs``; a column of this name is replaced, all others are kept."""
    kept = columns_without(docs, "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch["text"]]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*kept, "score"])

    return docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("score", "double"))
