"""Rank documents for text queries by the words they share.

A word in a document has an impact: its rarity times a share that grows with its occurrences and
shrinks with the document's length. Every document folds the impacts of all its words into a
sketch of ``WIDTH`` maxima, at places given by the words' hashes. Summing a query's places gives a
bound that no true score exceeds, for a whole batch of queries and documents by one matrix
product. Documents are then scored exactly in the order of their bounds, until the next bound is
below the last of the best scores so far.

All figures are whole numbers, so results do not depend on the cluster. Words are runs of ASCII
letters and digits and of any characters beyond ASCII, with A-Z lower-cased. Edge cases: NULL
and empty texts hold no words and match nothing; rows that repeat an id are ranked each;
documents without an id count in the statistics but are not returned; query texts that share an
id are one query; no documents or no queries give an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm import word_blocks
from ratecraft.llm.common import stage
from ratecraft.llm.decontaminate import words_of
from ratecraft.llm.word_blocks import Block, expanded, squeezed

WIDTH = 1024  # maxima per sketch
QUERIES = 1000  # queries bounded together, about
QUERY_CHARS = 1 << 22  # and their characters
DOCUMENTS = 512  # sketches held at a time
INDEX = "block long, ids array<long>, lengths binary, vocabulary binary, rarity binary, terms binary, words binary, uses binary"


def postings(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted vocabulary; then document, word number and occurrences of every pair of the two."""
    vocabulary, number = np.unique(block.vocabulary, return_inverse=True)
    size = max(len(vocabulary), 1)
    pairs, uses = np.unique(block.doc * size + number[block.words], return_counts=True)
    return vocabulary, pairs // size, pairs % size, uses


def holders(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """The block's distinct words and the number of its documents that hold each."""
    vocabulary, _, words, _ = postings(block)
    return [(vocabulary, np.bincount(words, minlength=len(vocabulary)))]


def build_index(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Occurrences of every word per document with its rarity, written to the shared folder;
    the number of documents with words, and the number of all words."""
    blocks = word_blocks.pack(docs, words_of, F.lit(True))
    filled = F.size(F.filter("sizes", lambda n: n > 0))
    filled, total = (n or 0 for n in blocks.agg(F.sum(filled), F.sum("n_words")).first())

    def index(block: Block, totals: dict) -> pa.Table:
        vocabulary, doc, words, uses = postings(block)
        found = totals[0][0] if totals else np.zeros(0, np.int64)
        rarity = np.floor(1000 * np.log((2 * filled + 2) / (2 * found + 1))).astype(np.int64)
        terms = np.bincount(doc, minlength=len(block.sizes))
        row = [block.number, block.ids, *map(squeezed, (block.sizes, vocabulary, rarity, terms, words, uses))]
        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 6]
        return pa.table([pa.array([value], kind) for value, kind in zip(row, kinds)], [c.split()[0] for c in INDEX.split(", ")])

    rows = word_blocks.with_totals(blocks, word_blocks.add_up(blocks, holders), index, INDEX)
    return stage(rows, "lexical-index"), filled, total


def places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where words stand in a sketch."""
    return (hashes % np.uint64(width)).astype(np.int64)


class Impacts:
    """Impacts of all words of an indexed block, with exact scores and bounds of scores."""

    def __init__(self, row: dict, filled: int, total: int):
        lengths, vocabulary, rarity, terms, words, uses = (expanded(row[name]) for name in ("lengths", "vocabulary", "rarity", "terms", "words", "uses"))
        self.vocabulary = vocabulary.view(np.uint64)
        self.doc = np.repeat(np.arange(len(terms)), terms)
        self.pairs = self.doc * len(self.vocabulary) + words
        size = 10 + 90 * lengths * filled // max(total, 1)
        self.impact = rarity[words] * (1_000_000_000 * uses // (1000 * uses + 8 * size[self.doc]))
        self.hashes = self.vocabulary[words]
        self.named = np.array([i is not None for i in row["ids"]], bool)
        self.ids = np.array([i or 0 for i in row["ids"]], np.int64)

    def sketches(self, first: int, last: int, width: int) -> np.ndarray:
        """A row of ``width`` maxima per document from ``first`` up to ``last``; zeros for those without an id."""
        lo, hi = np.searchsorted(self.doc, [first, last])
        found = np.zeros((last - first, width), np.int64)
        np.maximum.at(found.ravel(), (self.doc[lo:hi] - first) * width + places(self.hashes[lo:hi], width), self.impact[lo:hi])
        return found * self.named[first:last, None]

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for the words with the hashes ``terms``."""
        number = np.searchsorted(self.vocabulary, terms)
        number = number[self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] == terms]
        wanted = docs[:, None] * len(self.vocabulary) + number
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.impact[at], 0).sum(1)


def searcher(queries, filled: int, total: int, k: int):
    """The best ``k`` documents of each query among all blocks that one task reads."""
    width, held = WIDTH, DOCUMENTS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms = queries.value
        wanted = np.array([np.bincount(places(own, width), minlength=width) for own in terms], float).T
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(names)
        least = np.ones(len(names))  # a score has to reach this to count
        for batch in batches:
            for b in range(len(batch)):
                block = Impacts(batch.slice(b, 1).to_pylist()[0], filled, total)
                for first in range(0, len(block.ids) if len(block.pairs) else 0, held):
                    # Sums stay far below 2**53, so the product is exact.
                    bounds = block.sketches(first, min(first + held, len(block.ids)), width).astype(float) @ wanted
                    for i in np.flatnonzero(bounds.max(0) >= least).tolist():
                        order = np.argsort(-bounds[:, i], kind="stable")
                        for start in range(0, len(order), 2 * k):
                            near = order[start:start + 2 * k]
                            near = near[bounds[near, i] >= least[i]]
                            if not len(near):
                                break
                            scores = block.scores(near + first, terms[i])
                            good = scores >= least[i]
                            scores, ids = (np.concatenate(p) for p in zip(best[i], (scores[good], block.ids[near + first][good])))
                            top = np.lexsort([ids, -scores])[:k]
                            best[i] = scores[top], ids[top]
                            least[i] = scores[top[-1]] if len(top) == k else 1
        columns = [np.repeat(np.arange(len(names)), [len(s) for s, _ in best]), *(np.concatenate(p) for p in zip(*best))]
        yield pa.record_batch([pa.array([names[i] for i in columns[0]], pa.string()), pa.array(columns[2]), pa.array(columns[1])], ["item_id", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``. Equal scores rank by ``doc_id``; documents
    that share no word with a query are left out.
    """
    index, filled, total = build_index(docs)
    asked = queries.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    rows, size = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = max(1, math.ceil(rows / QUERIES), math.ceil((size or 0) / QUERY_CHARS))
    found = []
    for part in range(parts):
        terms: dict[str | None, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            terms.setdefault(item, set()).update(words_of(bytes(text or b"")))
        terms = {item: np.array([*map(xxhash.xxh64_intdigest, own)], np.uint64) for item, own in terms.items() if own}
        if terms:
            shared = docs.sparkSession.sparkContext.broadcast((list(terms), list(terms.values())))
            found.append(index.mapInArrow(searcher(shared, filled, total, k), "item_id string, doc_id long, score long"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
