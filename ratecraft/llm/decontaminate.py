"""Find and remove documents that repeat benchmark passages word for word.

Documents are read in shards. Each shard gets a suffix array over its words, sorted by the
first ``WINDOW`` words of every suffix. It is sparse: a suffix is left out if one of the
words that any match would need does not occur in the benchmark at all. Every suffix of
every benchmark item is then looked up by binary search, which gives all its occurrences
and so the longest verbatim stretches with their places in the document.

The benchmark is taken in blocks of bounded size, one after the other, so its words never
outgrow a worker; documents are never shuffled.

Words are runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z
lower-cased. Edge cases: NULL and empty texts have no words and are clean; an item shorter
than a window counts as one whole window; repeated items and rows count alike; the words of
items without an id are hits, though no item is named; an empty benchmark finds nothing; extra columns are kept by the filter.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import fresh_name, stage

WINDOW = 13
BLOCK_CHARS = 1 << 22  # benchmark characters looked up at a time; their windows take under 400 MB
SHARD_WORDS = 1 << 20  # document words under one suffix array
FOUND = "struct<n_words:long,items:array<string>,spans:array<struct<start:int,end:int>>>"
# Bytes of words, with A-Z lower-cased; all others become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TestSuffixes:
    """The distinct windows of one block of benchmark items, ready for lookup."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                windows.setdefault(tuple(ids[start:start + WINDOW]), set()).update([] if item is None else [item])
        self.items = [sorted(found) for found in windows.values()]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.shortest = int(self.lengths.min()) if windows else 0
        # Shorter windows reach from "all further words smallest" to "all further words largest".
        fill = lambda value: self.packed(np.array([w + (value,) * (WINDOW - len(w)) for w in windows], np.uint32).reshape(-1, WINDOW))
        self.low, self.high = fill(0), fill(0xFFFFFFFF)

    @staticmethod
    def packed(rows: np.ndarray) -> np.ndarray:
        """Rows of word ids as byte strings that sort like the rows."""
        return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * WINDOW}").ravel()

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``ids`` (padded at the end) and the windows that occur there."""
        none = np.zeros(0, np.int64)
        if not self.items:
            return none, none
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        start = np.flatnonzero(known[self.shortest:] - known[:-self.shortest] == self.shortest)
        start = start[start <= len(ids) - WINDOW]
        suffixes = self.packed(ids[start[:, None] + np.arange(WINDOW)])
        order = np.argsort(suffixes, kind="stable")
        suffixes, start = suffixes[order], start[order]
        first = np.searchsorted(suffixes, self.low, "left")
        count = np.searchsorted(suffixes, self.high, "right") - first
        window = np.repeat(np.arange(len(first)), count)
        return start[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())], window

    def search(self, texts: list[bytes]) -> list[dict]:
        """Word count, items and hit stretches of each text."""
        out: list[dict] = []
        shard: list[np.ndarray] = []
        sizes: list[int] = []

        def flush() -> None:
            if not sizes:
                return
            gap = np.zeros(WINDOW, np.int64)
            ids = np.concatenate([part for own in shard for part in (own, gap)])
            begins = np.cumsum([0, *(n + WINDOW for n in sizes[:-1])])
            at, window = self.occurrences(ids)
            order = np.argsort(at, kind="stable")
            at, window = at[order], window[order]
            cuts = np.searchsorted(at, [*begins, len(ids)])
            for n, begin, lo, hi in zip(sizes, begins.tolist(), cuts[:-1], cuts[1:]):
                items = {item for w in np.unique(window[lo:hi]).tolist() for item in self.items[w]}
                start = at[lo:hi] - begin
                out.append({"n_words": n, "items": sorted(items), "spans": joined(start, start + self.lengths[window[lo:hi]])})
            shard.clear()
            sizes.clear()

        for text in texts:
            words = words_of(text)
            shard.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)))
            sizes.append(len(words))
            if sum(sizes) > SHARD_WORDS:
                flush()
        flush()
        return out


def joined(start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Stretches covered by the intervals, in order; touching ones stay apart."""
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] >= reach[:-1]]))
    last = np.concatenate([new[1:], [len(start)]]) - 1
    return [{"start": s, "end": e} for s, e in zip(start[new].tolist(), reach[last].tolist())]


def _merge(before: dict | None, now: dict) -> dict:
    if before is None:
        return now
    spans = before["spans"] + now["spans"]
    edges = (np.array([s[k] for s in spans], np.int64) for k in ("start", "end"))
    return {"n_words": now["n_words"], "items": sorted({*before["items"], *now["items"]}), "spans": joined(*edges)}


def _search(table):
    """The lookup of a broadcast ``table`` in a column of texts, added to earlier findings."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        now = table.value.search([t or b"" for t in texts.to_pylist()])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))])
        return pa.array([_merge(b, n) for b, n in zip(before.to_pylist(), now)], kind)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name``: words, benchmark items found and hit stretches."""
    tests = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    found = F.lit(None).cast(FOUND)
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        table = docs.sparkSession.sparkContext.broadcast(TestSuffixes([(r[0], bytes(r[1] or b"")) for r in rows]))

        docs = docs.withColumn(name, _search(table)(F.col("text").cast("string").cast("binary"), found))
        if block < blocks - 1:
            docs = stage(docs, "decontaminate")
        found = F.col(name)
    return docs


def hit_words(found: Column) -> Column:
    """Number of words inside the hit stretches."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])


def contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies inside a benchmark passage."""
    return (F.size(found["spans"]) > 0) & (share * hit_words(found) >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The clean rows of ``docs``, with their own columns."""
    name = fresh_name(docs, "passages")
    return find_passages(docs, benchmark, name).where(~contaminated(F.col(name))).select(*docs.columns)
