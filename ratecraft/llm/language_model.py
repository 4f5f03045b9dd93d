"""Score texts with a Katz backoff language model learnt from the corpus itself.

Sequences of up to ``order`` words are counted over all learning documents. A sequence seen r
times keeps the Good-Turing share of its count; what that frees goes to the words that never
followed the same context, in proportion to the model of the next lower order. The backoff
weight of a context is what it freed divided by the lower-order probability of exactly those
words, so the probabilities after any context add up to one. Single words have the probability
(count + 0.1) / (all + 0.1 (distinct + 1)), which leaves a share for all unknown words together.

Every text is scored word by word and closed by an end token. A word whose sequence was seen
takes its discounted share; any other multiplies the context's weight with the next lower order.
Counts and weights live in tables dealt by key over the cluster.

Words are separated by white space, with A-Z lower-cased. Edge cases: NULL and empty texts are an
end token alone; repeated rows are counted and scored each; with nothing to learn from, every
word is unknown; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm import word_blocks
from ratecraft.llm.common import ASCII_LOWER, stage
from ratecraft.llm.word_blocks import Block

END = b"\n"  # no word holds a line feed
RELIABLE = 5  # counts up to this are discounted by Good-Turing
KEPT = 0.999  # share that larger counts keep, so that every context frees something
ADDED = 0.1  # added to the count of every single word
SPREAD = 1 << 20  # occurrences of a context per copy of its weight
MIX = np.uint64(0x9E3779B97F4A7C15)

DOC = [("doc_id", pa.int64()), ("learnt", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("seen_score", pa.float64())]
CONTEXT = [("context", pa.int64()), ("count", pa.int64()), ("freed", pa.float64()), ("lower", pa.float64())]
SKIPPED = [("doc", pa.int64()), ("context", pa.int64()), ("count", pa.int64()), ("times", pa.int64())]
SCORED = (
    "block long, docs array<struct<doc_id:long,learnt:boolean,n_tokens:long,n_known:long,base_score:double,seen_score:double>>, "
    "contexts array<struct<context:long,count:long,freed:double,lower:double>>, skipped array<struct<doc:long,context:long,count:long,times:long>>"
)


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.translate(ASCII_LOWER).split(), END]


def sequences(block: Block, order: int) -> list[np.ndarray]:
    """Key of the sequence of 1, 2, ... words that ends at each word of the block."""
    keys = [block.vocabulary[block.words]]
    for _ in range(1, order):
        keys.append(np.concatenate([[np.uint64(0)], keys[-1][:-1]]) * MIX + keys[0])
    return keys


def counted(order: int):
    """A block's sequences of each length with their occurrences in learning documents."""

    def count(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        found = []
        for n, keys in enumerate(sequences(block, order)):
            whole = block.place >= n
            distinct, at = np.unique(keys[whole], return_inverse=True)
            found.append((distinct, np.bincount(at, block.marks[block.doc[whole]], len(distinct))))
        return found

    return count


def counts_of_counts(totals: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Per level and count (larger ones together): number of sequences and their occurrences."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = word_blocks.expanded(row["totals"])[word_blocks.expanded(row["first"]) > 0]
                group = np.minimum(own, RELIABLE + 2)
                columns = [np.arange(RELIABLE + 3), np.bincount(group, minlength=RELIABLE + 3), np.bincount(group, own, RELIABLE + 3).astype(np.int64)]
                yield pa.record_batch([pa.array([row["level"]] * (RELIABLE + 3), pa.int32()), *map(pa.array, columns)], ["level", "count", "keys", "uses"])

    rows = totals.select("level", "totals", "first").mapInArrow(tally, "level int, count long, keys long, uses long")
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("level", "count").agg(F.sum("keys"), F.sum("uses")).collect()}


def discounts(numbers: list[int]) -> np.ndarray:
    """Share that a count of 0, 1, 2, ... keeps, from ``numbers[r]`` sequences seen r times.

    Where these give no share between nothing and all, as in a corpus of copies, a count r
    keeps r / (r + 1). The last share holds for all larger counts.
    """
    shares = [0.0]
    past = (RELIABLE + 1) * numbers[RELIABLE + 1] / max(numbers[1], 1)
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * numbers[r + 1] / (r * max(numbers[r], 1))
        share = (turing - past) / (1 - past) if past < 1 else 0.0
        shares.append(share if 0 < share < 1 else r / (r + 1))
    return np.array([*shares, KEPT])


def summed(groups: list[np.ndarray], *values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct combinations of ``groups`` and the sums of ``values`` over each."""
    order = np.lexsort(groups)
    groups = [g[order] for g in groups]
    start = np.flatnonzero(np.concatenate([[True], np.any([g[1:] != g[:-1] for g in groups], axis=0)])) if len(order) else order
    return [g[start] for g in groups], [np.add.reduceat(v[order], start) if len(order) else v for v in values]


def structs(fields: list, columns: list) -> pa.Array:
    """One list of all rows, as an array of length one."""
    rows = pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def scorer(order: int, known: int, uses: int, shares: list[np.ndarray]):
    """Scores of a block's documents but for backoff weights, what its sequences add to those
    weights, and the contexts whose weights its documents need."""
    unit = 1 / (uses + ADDED * (known + 1))

    def score(block: Block, totals: dict) -> pa.Table:
        keys = sequences(block, order)
        count = totals[0][0][np.unique(keys[0], return_inverse=True)[1]] if len(keys[0]) else np.zeros(0, np.int64)
        base = chance = (count + ADDED) * unit
        n_known, result = count > 0, np.log10(base)
        added, pending = [], []
        for n in range(1, order):
            whole = np.flatnonzero(block.place >= n)
            context, before = np.zeros(len(count), np.uint64), np.zeros(len(count), np.int64)
            context[whole], before[whole] = keys[n - 1][whole - 1], count[whole - 1]
            _, first, at = np.unique(keys[n][whole], return_index=True, return_inverse=True)
            count, leads = np.zeros(len(count), np.int64), np.zeros(len(count), bool)
            if len(whole):
                count[whole], leads[whole[first]] = totals[n][0][at], totals[n][1]
            seen = count > 0
            share = shares[n][np.minimum(count, RELIABLE + 1)]
            own = np.flatnonzero(leads & seen)
            added.append((context[own], before[own], (1 - share[own]) * count[own] / before[own], chance[own]))
            chance = np.where(seen, share * count / np.maximum(before, 1), 0)
            result[seen] = np.log10(chance[seen])
            # A sequence that was seen needs no weight of shorter contexts either.
            pending = [(waits & ~seen, c, b) for waits, c, b in pending] + [(~seen & (before > 0), context, before)]
        needed = [(block.doc[waits], c[waits], b[waits]) for waits, c, b in pending]
        asked, (times,) = summed([np.concatenate(p) for p in zip(*needed)], np.ones(sum(len(n[0]) for n in needed), np.int64))
        context, size, freed, lower = (np.concatenate(p) for p in zip(*added))
        (context, size), (freed, lower) = summed([context, size], freed, lower)
        per_doc = lambda values: np.bincount(block.doc, values, len(block.sizes))
        docs = [block.ids, block.marks, block.sizes, per_doc(n_known).astype(np.int64), per_doc(np.log10(base)), per_doc(result)]
        skipped = [asked[0], asked[1].view(np.int64), asked[2], times]
        parts = [structs(DOC, docs), structs(CONTEXT, [context.view(np.int64), size, freed, lower]), structs(SKIPPED, skipped)]
        return pa.table([pa.array([block.number]), *parts], ["block", "docs", "contexts", "skipped"])

    return score


def score_texts(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``learnt``, ``n_tokens``, ``n_known`` (tokens that
    the learning documents hold), ``train_tokens`` (all tokens of those), and the log10
    probabilities ``base_score`` by single words and ``score`` by the backoff model.

    The model learns from the documents for which ``learn`` is true; ``order`` is at least 2.
    """
    blocks = word_blocks.pack(docs, tokens_of, learn)
    totals = word_blocks.add_up(blocks, counted(order))
    tally = counts_of_counts(totals)
    known = sum(keys for (level, count), (keys, _) in tally.items() if level == 0 and count > 0)
    uses = sum(used for (level, _), (_, used) in tally.items() if level == 0)
    shares = [discounts([tally.get((level, r), (0, 0))[0] for r in range(RELIABLE + 2)]) for level in range(order)]
    scored = stage(word_blocks.with_totals(blocks, totals, scorer(order, known, uses, shares), SCORED), "language-model", "zstd")

    # A context that many documents need is copied in proportion to its count, so its rows spread out.
    copies = F.floor(F.col("count") / SPREAD)
    weights = (
        scored.select(F.inline("contexts")).groupBy("context", "count").agg(F.sum("freed").alias("freed"), F.sum("lower").alias("lower"))
        .select("context", F.log10(F.col("freed") / F.greatest(1 - F.col("lower"), F.lit(1e-15))).alias("weight"), F.explode(F.sequence(F.lit(0), copies.cast("int"))).alias("copy"))
    )
    asked = scored.select("block", F.inline("skipped")).withColumn("copy", F.pmod(F.xxhash64("block", "doc"), copies + 1).cast("int"))
    backoff = asked.join(weights, ["context", "copy"]).groupBy("block", "doc").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff"))
    rows = scored.select("block", F.posexplode("docs").alias("doc", "own")).select("block", "doc", "own.*")
    return rows.join(backoff, ["block", "doc"], "left").select(
        "doc_id", "learnt", "n_tokens", "n_known", F.lit(uses).cast("long").alias("train_tokens"), "base_score",
        (F.col("seen_score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )
