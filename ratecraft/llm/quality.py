"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a dozen ratios (symbols, letter case, repeated words and lines, word
and line lengths). Each feature is cut into bins, and boosting visits the features in turn,
adding a small step from a shallow tree on that feature alone, so that each ends up with
one lookup table. Pairs of features whose joint cuts explain most of what is left get
two-dimensional tables. A score is the sum of a text's table entries.

Edge cases: NULL and empty texts are scored as texts without words; without labelled rows
of both classes the score is 1 if good labels are all there is, else 0; text length is
unbounded; extra columns are kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import fresh_name
from ratecraft.llm.labelled import training_texts

PER_CLASS = 10_000  # labelled texts learnt from, per class
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
FEATURES = (
    "words", "bytes_per_word", "upper", "digits", "symbols", "beyond_ascii", "commas_stops",
    "distinct_words", "commonest_word", "distinct_lines", "words_per_line", "marked_words", "bare_words",
)


def describe(text: bytes) -> list[float]:
    """The features of one UTF-8 text, in the order of ``FEATURES``."""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = seen[65:91].sum() + seen[97:123].sum()
    stops = seen[44] + seen[46]
    space = seen[9:14].sum() + seen[32]
    symbols = seen[33:127].sum() - letters - seen[48:58].sum() - stops
    counts = Counter(words)
    return [
        math.log1p(len(words)), (size - space) / n, seen[65:91].sum() / max(1, letters), seen[48:58].sum() / size,
        symbols / size, seen[128:].sum() / size, stops / n, len(counts) / n / (1 + n) ** -0.25,
        max(counts.values(), default=0) / n, len(set(lines)) / max(1, len(lines)), math.log1p(n / max(1, len(lines))),
        symbols / n, sum(map(bytes.isalpha, counts)) / max(1, len(counts)),
    ]


def _matrix(texts) -> np.ndarray:
    return np.array([describe(t.as_py() or b"") for t in texts]).reshape(-1, len(FEATURES))


class AdditiveModel:
    """Lookup tables per feature and per chosen feature pair."""

    def __init__(self, x: np.ndarray, y: np.ndarray, prior: float):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        self.coarse = [np.unique(np.quantile(column, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for column in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        self.start = math.log(y.mean() / (1 - y.mean()))
        bins, total = self._bins(x, self.edges), np.full(len(y), self.start)
        for _ in range(ROUNDS):
            for f, table in enumerate(self.tables):
                slope, bend = self._gradient(total, y)
                step = self._tree(np.bincount(bins[f], slope, len(table)), np.bincount(bins[f], bend, len(table)))
                table += step
                total += step[bins[f]]
        coarse = self._bins(x, self.coarse)
        slope, bend = self._gradient(total, y)
        gain = {(a, b): self._cross(coarse, a, b, slope, bend)[0] for a, b in combinations(range(len(FEATURES)), 2)}
        for pair in sorted(gain, key=gain.get)[-PAIRS:]:
            self.pairs[pair] = np.zeros((len(self.coarse[pair[0]]) + 1, len(self.coarse[pair[1]]) + 1))
        for _ in range(PAIR_ROUNDS):
            for (a, b), table in self.pairs.items():
                step = self._cross(coarse, a, b, *self._gradient(total, y))[1]
                table += step
                total += step[coarse[a], coarse[b]]
        # The sample is balanced and the corpus is not: shift the start to the true shares.
        self.start += math.log(prior / (1 - prior)) - math.log(y.mean() / (1 - y.mean()))

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, "right") for e, column in zip(edges, x.T)]

    @staticmethod
    def _gradient(total: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    @staticmethod
    def _tree(slope: np.ndarray, bend: np.ndarray, depth: int = 2) -> np.ndarray:
        """Step per bin of a tree of ``depth`` cuts along one feature."""
        leaf = np.full(len(slope), RATE * slope.sum() / (bend.sum() + 5.0))
        if depth and len(slope) > 1:
            s, b = np.cumsum(slope)[:-1], np.cumsum(bend)[:-1]
            gain = s**2 / (b + 5.0) + (slope.sum() - s) ** 2 / (bend.sum() - b + 5.0)
            cut = int(gain.argmax()) + 1
            if gain.max() > slope.sum() ** 2 / (bend.sum() + 5.0) + 1e-9:
                return np.concatenate([AdditiveModel._tree(slope[p], bend[p], depth - 1) for p in (slice(cut), slice(cut, None))])
        return leaf

    def _cross(self, coarse: list[np.ndarray], a: int, b: int, slope: np.ndarray, bend: np.ndarray) -> tuple[float, np.ndarray]:
        """Best cut of both features at once: its gain and the step of each cell."""
        shape = len(self.coarse[a]) + 1, len(self.coarse[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        s, h = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (slope, bend))
        best, step = 0.0, np.zeros(shape)
        low = lambda t: t.cumsum(0).cumsum(1)[:-1, :-1]
        quarters = []
        for t in (s, h):
            both, rows, columns = low(t), t.sum(1).cumsum()[:-1, None], t.sum(0).cumsum()[None, :-1]
            quarters.append((both, rows - both, columns - both, t.sum() - rows - columns + both))
        if min(shape) > 1:
            gain = sum(u**2 / (v + 5.0) for u, v in zip(*quarters))
            i, j = np.unravel_index(gain.argmax(), gain.shape)
            best = float(gain[i, j])
            for (rows, columns), u, v in zip(((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None))), *quarters):
                step[rows, columns] = RATE * u[i, j] / (v[i, j] + 5.0)
        return best, step

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for table, own in zip(self.tables, self._bins(x, self.edges)):
            total += table[own]
        coarse = self._bins(x, self.coarse)
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class ConstantModel:
    """The answer where only one class is known."""

    def __init__(self, value: float):
        self.value = value

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.value)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> AdditiveModel | ConstantModel:
    """A model of the ``quality`` labels, from about ``per_class`` texts of each class.

    Features are computed where the texts are; only the sample's feature rows are gathered.
    """
    sample, counts = training_texts(docs, labels, "quality", per_class)
    if len(counts) < 2:
        return ConstantModel(1.0 if counts.get(1) else 0.0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(2), *map(pa.array, _matrix(batch.column(1)).T)], ["doc_id", "label", *FEATURES])

    schema = "doc_id long, label int, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = sample.select("doc_id", F.col("text").cast("binary"), "label").mapInArrow(extract, schema).toPandas().sort_values("doc_id")
    if rows["label"].nunique() < 2:
        return ConstantModel(counts[1] / (counts[0] + counts[1]))
    return AdditiveModel(rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy(float), counts[1] / (counts[0] + counts[1]))


def score(docs: DataFrame, model: AdditiveModel | ConstantModel, text: Column) -> Column:
    """Probability that ``text`` is of good quality under ``model``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.predict(_matrix(texts)))

    return probability(text.cast("string").cast("binary"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their own columns."""
    name = fresh_name(docs, "quality_score")
    scored = docs.withColumn(name, score(docs, train(docs, labels), F.col("text")))
    return scored.where(F.col(name) >= least).select(*docs.columns)
