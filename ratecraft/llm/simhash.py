"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison.

A fingerprint bit is set if it is set in more than half of the hashes of the document's
word shingles. Distinct fingerprints are sorted into tiles by the population counts of
their four 16-bit quarters. Two fingerprints within ``radius`` bits have counts that differ
by ``radius`` at most in total, so all other tile pairs are skipped; the rest are compared
exactly with numpy exclusive-or and bit counts. Large tiles are cut into blocks, exact
copies are one fingerprint, and each pair of blocks returns a spanning forest of its links
rather than every pair, so a group of any size stays linear.

Edge cases: NULL and empty texts, and texts of white space, have fingerprint zero and are
linked like any other; texts shorter than a shingle are hashed whole; rows without an id
never name a group and the filter keeps them; rows that repeat an id are filtered by their
texts like any others; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import ASCII_LOWER, fresh_name, stage
from ratecraft.llm.components import connected_components

SEED = 42
BLOCK = 2048  # fingerprints per block of a tile, on average
HASH_BLOCK = 1 << 15  # shingles whose bits are counted at a time


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of one UTF-8 text over ``width``-word shingles, as an unsigned integer."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        bits = np.unpackbits(hashes[start:start + HASH_BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py() or b"", width) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def _forest(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the links ``a[i]-b[j]`` given by index arrays."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a[left].tolist(), b[right].tolist()):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def links_within(classes: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``head`` ids whose fingerprints are near.

    ``classes`` holds one row per distinct ``fingerprint`` with its ``head`` id. Every pair
    within ``radius`` bits is connected by the links returned, directly or through others.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)).cast("int") for i in range(4)]
    code = sum((q * 32**i for i, q in enumerate(quarters)), F.lit(0))
    tiled = classes.where("head is not null").select("head", "fingerprint", code.alias("tile"))
    # 17**4 tiles exist at most, so their sizes are always small enough to broadcast.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = stage(
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"))
        .agg(F.collect_list("head").alias("heads"), F.collect_list("fingerprint").alias("prints")),
        "simhash-blocks",
    )
    # Steps between tiles whose counts differ by the radius at most, each pair in one direction.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    shifts = sorted({shift for s in steps if (shift := sum(d * 32**i for i, d in enumerate(s))) >= 0})
    ours = blocks.select(
        F.struct("tile", "block").alias("own"), F.col("heads").alias("heads_a"), F.col("prints").alias("prints_a"),
        F.explode(F.array(*(F.col("tile") + s for s in shifts))).alias("tile"),
    )
    theirs = blocks.select("tile", F.struct("tile", "block").alias("other"), F.col("heads").alias("heads_b"), F.col("prints").alias("prints_b"))
    pairs = ours.join(theirs, "tile").where("own <= other").select("heads_a", "prints_a", "heads_b", "prints_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in zip(*batch.columns):
                heads_a, prints_a, heads_b, prints_b = (np.asarray(x.values) for x in row)
                for start in range(0, len(prints_a), 512):
                    apart = np.bitwise_count(prints_a[start:start + 512, None] ^ prints_b[None, :])
                    i, j = np.nonzero(apart <= radius)
                    found += _forest(i, j, heads_a[start:start + 512], heads_b)
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of ``radius`` bits.
    """
    prints = stage(fingerprints(docs, width), "simhash")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head")), "simhash-classes")
    groups = connected_components(links_within(classes, radius)).withColumnRenamed("node", "head")
    named = classes.join(groups, "head", "left").select("fingerprint", F.coalesce("component", "head").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the ``doc_id``, or a free number for further rows of the same id."""
    own = F.col("doc_id").cast("long")
    counts = docs.where(own.isNotNull()).groupBy(own.alias("id")).agg(F.count("*").alias("rows"))
    if counts.where("rows > 1").isEmpty():
        return docs.withColumn(name, own)
    # Row numbers differ from run to run, so they are written down once.
    row = fresh_name(docs, "row_number")
    rows = stage(docs.withColumn(name, own).withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    first = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("id")).agg(F.min(row).alias("first"), F.count("*").alias("rows"))
    further = rows.join(first.where("rows > 1").select("id", "first"), (F.col(name) == F.col("id")) & (F.col(row) > F.col("first")), "left_semi")
    largest = rows.agg(F.max(name)).first()[0]
    numbers = further.select(F.col(row).alias("further"))
    renamed = F.when(F.col("further").isNull(), F.col(name)).otherwise(F.col(row) + F.lit(largest + 1))
    return rows.join(numbers, F.col(row) == F.col("further"), "left").withColumn(name, renamed).select(*docs.columns, name)


def keep_one_per_group(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id."""
    name, key = fresh_name(docs, "row_id"), fresh_name(docs, "copy_id")
    rows = with_row_ids(docs, name)
    texts = rows.select(F.col(name).alias("doc_id"), "text")
    copies = near_duplicates(texts, width, radius).where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return rows.join(copies, F.col(name) == F.col(key), "left_anti").select(*docs.columns)
