"""Toxicity scores by logistic regression, learnt online with FTRL-proximal updates.

Features are hashed words, word stems, neighbouring word pairs and pairs that skip one
word, each counted once per text. Every coordinate has its own learning rate, and the L1
penalty leaves few weights that differ from zero, so the model is a short list that every
worker can hold.

Edge cases: NULL and empty texts get the score of a text without known features; without
labelled rows of both classes the score is the share of toxic labels (0 without any
labels); text length is unbounded; extra columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.decontaminate import words_of
from ratecraft.llm.labelled import training_texts

SPACE = 1 << 22  # hashed coordinates
STEM = 4  # bytes of a word's stem
PER_CLASS = 6000  # labelled texts learnt from, per class
VISITS, MOST_PASSES = 20_000, 24  # texts shown in all, and passes over a small sample
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1
PAIR, SKIP, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def features(text: bytes) -> np.ndarray:
    """Hashed coordinates of a text's words, stems, word pairs and skip pairs."""
    words = words_of(text)
    whole = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    stems = np.fromiter((xxhash.xxh3_64_intdigest(w[:STEM]) for w in words), np.uint64, len(words)) * START
    pairs, skips = whole[:-1] * PAIR + whole[1:], whole[:-2] * SKIP + whole[2:]
    return (np.concatenate([whole, stems, pairs, skips]) >> np.uint64(42)).astype(np.int64)


def _learn(rows: list[tuple[np.ndarray, int]]) -> dict[int, float]:
    """Weights by coordinate after FTRL-proximal passes; the intercept is at ``SPACE``."""
    z, n = np.zeros(SPACE + 1), np.zeros(SPACE + 1)
    penalty = lambda at: np.where(at == SPACE, 0.0, L1)

    def weights(at: np.ndarray) -> np.ndarray:
        own, limit = z[at], penalty(at)
        return np.where(np.abs(own) <= limit, 0.0, (np.sign(own) * limit - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(min(MOST_PASSES, math.ceil(VISITS / max(1, len(rows))))):
        for at, label in rows:
            w = weights(at)
            error = 1 / (1 + math.exp(-max(-35.0, min(35.0, float(w.sum()))))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error * error
    at = np.flatnonzero(z)
    w = weights(at)
    return dict(zip(at[w != 0].tolist(), w[w != 0].tolist()))


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> dict[int, float]:
    """Weights learnt from about ``per_class`` labelled texts of each class.

    Online learning is sequential, so one task sees the bounded sample; its features are
    computed in parallel first.
    """
    sample, counts = training_texts(docs, labels, "toxic", per_class)
    if len(counts) < 2:
        return {SPACE: 35.0 if counts.get(1) else -35.0}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(t.as_py() or b"")).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["doc_id", "label", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for label, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rows.append((np.append(np.frombuffer(found, np.int32), SPACE), label))
        model = _learn(rows)
        yield pa.record_batch([pa.array(model.keys(), pa.int64()), pa.array(model.values(), pa.float64())], ["at", "weight"])

    found = sample.select("doc_id", F.col("text").cast("binary"), "label").mapInArrow(extract, "doc_id long, label int, found binary")
    ordered = found.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    model = {row["at"]: row["weight"] for row in ordered.mapInArrow(learn, "at long, weight double").collect()}
    # The sample is balanced and the corpus is not: shift the intercept to the true shares.
    drawn = {value: min(count, per_class) for value, count in counts.items()}
    model[SPACE] = model.get(SPACE, 0.0) + math.log(counts[1] / counts[0]) - math.log(drawn[1] / drawn[0])
    return model


def score(docs: DataFrame, model: dict[int, float], text: Column) -> Column:
    """Probability that ``text`` is toxic under ``model``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tables: list[np.ndarray] = []

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(np.zeros(SPACE + 1, np.float32))
            tables[0][list(shared.value)] = list(shared.value.values())
        weights = tables[0]
        sums = np.empty(len(texts))
        for i, t in enumerate(texts):
            at = features(t.as_py() or b"")
            sums[i] = weights[np.unique(at[weights[at] != 0])].sum(dtype=np.float64) + weights[SPACE]
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return probability(text.cast("string").cast("binary"))
