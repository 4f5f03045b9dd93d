"""Repeated stretches against checking every stretch and period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from ratecraft.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for q in range(1, len(words)):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_texts():
    random.seed(2)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "A a " * 5, "x " * 3000, "b a a a a a a a a b " * 40]
    for _ in range(400):
        words = random.choices("abc", k=random.randint(1, 60))
        if random.random() < 0.6:
            at, period = random.randint(0, len(words)), random.choices("abcdé", k=random.randint(1, 40))
            words[at:at] = (period * 7)[:random.randint(1, 7 * len(period))]
        texts.append(random.choice([" ", "  ", "\n"]).join(words))
    return texts


def test_cover_reaches_every_pair_of_places():
    differences = {int(a - b) % periodic_runs.SPAN for a in periodic_runs.COVER for b in periodic_runs.COVER}
    assert differences == set(range(periodic_runs.SPAN))


def test_common_prefixes_equal_reading_on():
    random.seed(4)
    ids = np.array(random.choices([1, 2], k=300) + [1, 2, 2] * 150 + random.choices([1, 2], k=40) + [1, 2, 2] * 90 + [3])
    prefixes = periodic_runs.CommonPrefixes(ids)
    a, b = np.array([(a, b) for a in range(0, len(ids), 7) for b in range(0, len(ids), 5) if a != b]).T
    for i, j, n in zip(a.tolist(), b.tolist(), prefixes.between(a, b).tolist()):
        end = min(len(ids) - i, len(ids) - j)
        assert n == next((k for k in range(end) if ids[i + k] != ids[j + k]), end)


def test_runs_equal_trying_all_periods(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, period int")
    got = {r.doc_id: r for r in periodic_runs.summarise_runs(docs).collect()}
    short = {r.doc_id: r for r in periodic_runs.collapse_repeats(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        row = got[i]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (len(runs), *best, exponent)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        kept = " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert row.runs_sha256 == digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)) and row.collapsed_sha256 == digest(kept)
        assert short[i].text == (kept if runs else text) and short[i].found == "x"
    assert periodic_runs.summarise_runs(docs.limit(0)).collect() == []
