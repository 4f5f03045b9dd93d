"""Documents packed into blocks of numbered words, and totals over all blocks.

A block holds whole documents of about ``BLOCK_WORDS`` words: a number for every word and the
64-bit hashes of its distinct words. When an operator needs corpus-wide counts, every block
sends each of its keys (a word, a word sequence) once with its own count. Keys are dealt over
shards by value, a shard adds them up and answers each block that asked. So a word that fills a
third of the corpus costs one entry per block, and the number of shards follows the corpus.
Arrays are stored byte by byte, lowest bytes first, and compressed.

Edge cases: NULL texts count as empty; an empty text is a document without words; a text longer
than a block makes a block of its own; rows that repeat an id stay apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import stage

BLOCK_WORDS = 1 << 19
SHARD_KEYS = 1 << 20  # keys that all blocks together send to one shard, about
SEQUENCE_BITS = 40  # bits that tell word sequences of one shard apart; two of them meet once in a million
BLOCKS = "block long, n_words long, ids array<long>, marks array<boolean>, sizes array<long>, words binary, vocabulary binary"
TOTALS = "block long, level int, shard int, totals binary, first binary"


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers of 64 bits as compressed bytes."""
    planes = np.ascontiguousarray(values, None if values.dtype == np.uint64 else np.int64).view(np.uint8).reshape(-1, 8)
    return pa.compress(planes.T.tobytes(), "zstd", asbytes=True)


def expanded(data: bytes) -> np.ndarray:
    """The numbers that ``squeezed`` stored, as signed ones."""
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8)
    return planes.reshape(8, -1).T.copy().view(np.int64).ravel()


class Block:
    """One block, as arrays: ``words`` index ``vocabulary``, ``doc`` is each word's document."""

    def __init__(self, row: dict):
        self.number, self.ids = row["block"], row["ids"]
        self.marks = np.array(row["marks"], bool)
        self.sizes = np.array(row["sizes"], np.int64)
        self.vocabulary = expanded(row["vocabulary"]).view(np.uint64)
        self.words = expanded(row["words"])
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)


def pack(docs: DataFrame, split: Callable[[bytes], list[bytes]], mark: Column) -> DataFrame:
    """Blocks over the ``doc_id`` and ``text`` of ``docs``, written to the shared folder.

    ``split`` cuts a UTF-8 text into words; ``mark`` is a flag kept for every document.
    """
    limit = BLOCK_WORDS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        words, ids, marks, size = [], [], [], 0
        for batch in batches:
            for doc_id, marked, text in zip(*batch.columns):
                words.append(split(text.as_py() or b""))
                ids.append(doc_id.as_py())
                marks.append(bool(marked.as_py()))
                size += len(words[-1]) + 1  # documents without words fill a block too
                if size >= limit:
                    yield packed(number, ids, marks, words)
                    number, words, ids, marks, size = number + 1, [], [], [], 0
        if ids:
            yield packed(number, ids, marks, words)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), mark.alias("mark"), F.col("text").cast("string").cast("binary"))
    return stage(texts.mapInArrow(build, BLOCKS), "word-blocks")


def packed(number: int, ids: list, marks: list, words: list[list[bytes]]) -> pa.RecordBatch:
    known: dict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    sizes = [len(w) for w in words]
    numbers = np.fromiter((known[w] for own in words for w in own), np.int64, sum(sizes))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    row = {"block": number, "n_words": sum(sizes), "ids": ids, "marks": marks, "sizes": sizes, "words": squeezed(numbers), "vocabulary": squeezed(hashes)}
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(row, kinds))))


def add_up(blocks: DataFrame, counted: Callable[[Block], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Totals over all blocks for the keys of each block, written to the shared folder.

    ``counted`` gives a block's sorted distinct keys and their counts, one pair per level.
    ``totals_of`` returns the answer to a block in the same order.
    """
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = 1 + n_words // SHARD_KEYS
    step = (1 << 64) // shards + 1
    spare = np.uint64(max(0, 64 - SEQUENCE_BITS - shards.bit_length()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                rows = []
                for level, (keys, counts) in enumerate(counted(block)):
                    cuts = [0, *np.searchsorted(keys, np.array([s * step for s in range(1, shards)], np.uint64)), len(keys)]
                    keys = keys >> spare if level else keys
                    rows += [
                        (block.number, level, s, squeezed(np.diff(keys[lo:hi], prepend=np.uint64(0))), squeezed(counts[lo:hi]))
                        for s, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo
                    ]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "level", "shard", "keys", "counts"])

    sent = blocks.mapInArrow(send, "block long, level int, shard int, keys binary, counts binary")
    return stage(sent.groupBy("level", "shard").applyInArrow(_answer, TOTALS), "word-totals")


def _answer(rows: pa.Table) -> pa.Table:
    keys = [np.cumsum(expanded(k.as_py())) for k in rows["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(place, np.concatenate([expanded(c.as_py()) for c in rows["counts"]])).astype(np.int64)[place]
    leads = np.zeros(len(place), np.int64)
    leads[first] = 1
    answers = [pa.array([squeezed(part) for part in np.split(values, cuts)], pa.binary()) for values in (totals, leads)]
    return rows.select(["block", "level", "shard"]).append_column("totals", answers[0]).append_column("first", answers[1])


def with_totals(blocks: DataFrame, totals: DataFrame, work: Callable[[Block, dict], pa.Table], schema: str) -> DataFrame:
    """``work`` applied to every block with its totals: per level, the total of each key and
    whether this block is the one that answers for the key."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        levels: dict[int, list] = {}
        for row in answers.sort_by([("level", "ascending"), ("shard", "ascending")]).to_pylist():
            levels.setdefault(row["level"], []).append((expanded(row["totals"]), expanded(row["first"]) > 0))
        return work(Block(block.to_pylist()[0]), {level: tuple(map(np.concatenate, zip(*parts))) for level, parts in levels.items()})

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)
