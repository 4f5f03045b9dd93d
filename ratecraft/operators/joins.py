"""Joining item rows to small per-group figures.

Many operators compute figures per group (fences, bucket edges, offsets, bandwidths) and
attach them back to the item rows. Broadcasting the figures avoids shuffling the item rows
at all, but it is only safe when the number of groups is bounded. Callers state that bound
when they know it (a global aggregate has one row, a bucket table has one row per bucket, a
fixed category domain has a known size). Without a bound the choice is left to adaptive
query execution: it broadcasts only when the figures' measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise keeps a shuffle join whose skewed
partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of figure rows that is broadcast on the strength of a stated bound.
MAX_BROADCAST_ROWS = 100_000


def join_figures(rows: DataFrame, figures: DataFrame, keys: Sequence[str], how: str = "inner",
                 max_rows: int | None = None) -> DataFrame:
    """Join ``figures`` (at most ``max_rows`` rows when given) onto ``rows`` by ``keys``."""
    if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS:
        figures = F.broadcast(figures)
    return rows.join(figures, list(keys), how)
