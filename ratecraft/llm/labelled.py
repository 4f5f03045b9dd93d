"""Training rows for text classifiers: a fold rule and a bounded, balanced sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """``doc_id``, ``text`` and ``label`` of about ``per_class`` rows of each class, and the
    number of labelled rows per class outside the held-out fold.

    Rows are drawn by a hash of their id, so the sample does not depend on file layout. It
    is small by construction, so its ids are broadcast and texts are not shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")
    )
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col("label") == value, int(BUCKETS * min(1.0, per_class / count))).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)) < share)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(drawn), "doc_id"), counts
