"""Backoff language model against a plain version that keeps all counts in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import language_model, word_blocks


class PlainModel:
    """Katz backoff by its definition, over lists of tokens."""

    def __init__(self, texts, order):
        self.counts = [Counter(tuple(t[i:i + n]) for t in texts for i in range(len(t) - n + 1)) for n in range(1, order + 1)]
        self.shares = [language_model.discounts([0, *(sum(v == r for v in c.values()) for r in range(1, 7))]) for c in self.counts]
        self.uses, self.known = sum(self.counts[0].values()), len(self.counts[0])

    def chance(self, words):
        if len(words) == 1:
            return (self.counts[0][words] + 0.1) / (self.uses + 0.1 * (self.known + 1))
        before = self.counts[len(words) - 2][words[:-1]]
        if not before:
            return self.chance(words[1:])
        if seen := self.counts[len(words) - 1][words]:
            return self.shares[len(words) - 1][min(seen, 6)] * seen / before
        after = [w for w in self.counts[len(words) - 1] if w[:-1] == words[:-1]]
        return (1 - sum(map(self.chance, after))) / (1 - sum(self.chance(w[1:]) for w in after)) * self.chance(words[1:])


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(word_blocks, "BLOCK_WORDS", 150)
    monkeypatch.setattr(word_blocks, "SHARD_KEYS", 700)
    monkeypatch.setattr(language_model, "SPREAD", 20)
    random.seed(order)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(random.choices(words, [1 / (i + 1) for i in range(30)], k=random.randint(1, 25))) for _ in range(150)]
    texts += [None, "", " \t", "W0 w0\nw0", "new words only", "w1 new w2"] + texts[:3] * 4 + [" ".join(words * 12)]
    docs = spark.createDataFrame([(i // 2 if i < 8 else i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    learn = F.col("doc_id") % 5 != 0
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    ids = [i // 2 if i < 8 else i for i in range(len(texts))]
    model = PlainModel([t for i, t in zip(ids, tokens) if i % 5], order)
    for context in list(model.counts[order - 2])[:20]:
        assert math.isclose(sum(model.chance((*context, *w)) for w in model.counts[0]) + model.chance((*context, "?")), 1) or context[-1] == "\n"
    expected = []
    for i, t in zip(ids, tokens):
        base = sum(math.log10(model.chance((w,))) for w in t)
        score = sum(math.log10(model.chance(tuple(t[max(0, j - order + 1):j + 1]))) for j in range(len(t)))
        expected.append((i, i % 5 != 0, len(t), sum((w,) in model.counts[0] for w in t), model.uses, base, score))
    got = sorted(map(tuple, language_model.score_texts(docs, learn, order).collect()))
    for mine, plain in zip(got, sorted(expected), strict=True):
        assert mine[:5] == plain[:5] and mine[5:] == pytest.approx(plain[5:], rel=1e-9)


def test_nothing_to_learn_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows} == {(1, 3, 0, 0, 0.0, 0.0), (None, 1, 0, 0, 0.0, 0.0)}
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []
