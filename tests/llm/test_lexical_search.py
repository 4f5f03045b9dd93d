"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ratecraft.llm import lexical_search, word_blocks


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    rows = []
    for item, text in queries.items():
        scored = []
        for doc_id, c in counts:
            size = 10 + 90 * c.total() * filled // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * size))
                for w in set(terms(text)) if c[w]
            )
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "BLOCK_WORDS", 2000)
    monkeypatch.setattr(word_blocks, "SHARD_KEYS", 5000)
    monkeypatch.setattr(lexical_search, "QUERIES", 12)
    monkeypatch.setattr(lexical_search, "WIDTH", 32)
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 20)
    random.seed(3)
    words = [f"{a}{i}" for i in range(100) for a in ("x", "É", "Z")]
    text = lambda n: " ".join(random.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    texts = [text(random.randint(1, 120)) for _ in range(300)] + [None, "", "-- !", text(3000)] + [text(20)] * 15
    docs = [(i if i % 50 else None, t) for i, t in enumerate(texts)] + [(7, "x1 x1 z2")] * 2
    queries = {f"q{i}": text(random.randint(1, 12)) for i in range(30)} | {"copy": texts[-1], "none": None, "unknown": "nowhere"}
    rows = [(i, t, 0, 0) for i, t in docs]
    got = lexical_search.rank_documents(
        spark.createDataFrame(rows, "doc_id long, text string, score int, block int"),
        spark.createDataFrame([*queries.items(), ("copy", texts[-1])], "item_id string, text string"), 10,
    )
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), queries).collect() == []
    assert lexical_search.rank_documents(docs, queries.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, queries).collect()] == [("q", 1, 1)]
