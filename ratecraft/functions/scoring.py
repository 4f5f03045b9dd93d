"""Rating scores, bands and tiers as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.cleaning import ColumnOrName, _col


def total_votes(pos: ColumnOrName, neg: ColumnOrName) -> Column:
    """Vote total, computed on demand and never stored."""
    return _col(pos) + _col(neg)


def positive_ratio(pos: ColumnOrName, neg: ColumnOrName) -> Column:
    """``pos / (pos + neg)``; NULL when there are no votes."""
    p = _col(pos).cast("double")
    return F.try_divide(p, p + _col(neg).cast("double"))


def wilson_lower_bound(pos: ColumnOrName, neg: ColumnOrName, z: float = presets.WILSON_Z) -> Column:
    """Lower bound of the Wilson score interval for the share of positive votes.

    ``(p + z^2/2n - z*sqrt(p(1-p)/n + z^2/4n^2)) / (1 + z^2/n)``, clamped to 0..1 so that
    rounding never pushes a zero-positive item below 0. NULL when there are no votes.
    """
    n = (_col(pos) + _col(neg)).cast("double")
    p = F.try_divide(_col(pos).cast("double"), n)
    z2 = F.lit(z * z)
    centre = p + z2 / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    raw = (centre - spread) / (F.lit(1.0) + z2 / n)
    bounded = F.when(raw < F.lit(0.0), F.lit(0.0)).when(raw > F.lit(1.0), F.lit(1.0)).otherwise(raw)
    return F.when(n > F.lit(0.0), bounded)


def band(
    c: ColumnOrName,
    edges: Sequence[float] = presets.PRICE_BAND_EDGES,
    labels: Sequence[str] = presets.PRICE_BAND_LABELS,
) -> Column:
    """Right-closed bands: value <= edges[0] gets labels[0], ..., above the last edge the last label.

    NULL values get a NULL band.
    """
    col = _col(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = col <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(col.isNotNull(), F.lit(labels[len(edges)]))


def popularity_tier(
    midpoint: ColumnOrName,
    known: ColumnOrName,
    edges: Sequence[int] = presets.POPULARITY_TIER_EDGES,
    labels: Sequence[str] = presets.POPULARITY_TIER_LABELS,
) -> Column:
    """Popularity tier from the owner midpoint.

    Unknown lower bound or NULL midpoint falls in the first tier; otherwise the midpoint is
    compared with inclusive upper edges.
    """
    mid = _col(midpoint)
    expr = F.when(~F.coalesce(_col(known), F.lit(False)) | mid.isNull(), F.lit(labels[0]))
    for edge, label in zip(edges, labels[1:]):
        expr = expr.when(mid <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def category_order(c: ColumnOrName, order: Sequence[str]) -> Column:
    """1-based business position of a category; unknown labels get ``len(order) + 1``."""
    pos = F.array_position(F.array(*[F.lit(o) for o in order]), _col(c)).cast("int")
    return F.when(pos > F.lit(0), pos).otherwise(F.lit(len(order) + 1))


def size_label(value: ColumnOrName, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``|value|`` by ascending thresholds: below thresholds[i] gets labels[i], else the last."""
    mag = F.abs(_col(value))
    expr = None
    for t, label in zip(thresholds, labels):
        expr = F.when(mag < F.lit(t), F.lit(label)) if expr is None else expr.when(mag < F.lit(t), F.lit(label))
    return expr.when(mag.isNotNull(), F.lit(labels[len(thresholds)]))
