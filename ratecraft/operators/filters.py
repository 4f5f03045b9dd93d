"""Dashboard filters compiled to one predicate, and name search.

A :class:`FilterSpec` is an immutable description of the dashboard's selections; it is
compiled to a single Spark predicate so that column filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.operators.catalog import indicator_columns, quoted, tag_name

ALL = "All"


@dataclass(frozen=True)
class FilterSpec:
    """Dashboard selections; an empty or unset field applies no filter.

    ``years`` - release years (any of); ``price_range`` - inclusive (lo, hi), NULL prices never
    match; ``tags`` - tags of which a row must carry ANY, tags outside the catalog's indicators
    are ignored and no tag filter applies when none is known; ``developer`` - exact developer,
    ``None`` or ``"All"`` for any; ``is_free`` and ``owners_known`` - drill-down flags.
    """

    years: tuple[int, ...] = ()
    price_range: tuple[float, float] | None = None
    tags: tuple[str, ...] = ()
    developer: str | None = None
    is_free: int | None = None
    owners_known: bool | None = None


def tag_predicate(df: DataFrame, tags: tuple[str, ...], prefix: str = presets.TAG_PREFIX) -> Column | None:
    """ANY of the known selected tags via their indicators; ``None`` when no selected tag is known."""
    known = {tag_name(c, prefix): c for c in indicator_columns(df, prefix)}
    cols = [known[t] for t in dict.fromkeys(tags) if t in known]
    if not cols:
        return None
    pred = quoted(cols[0]) == F.lit(1)
    for c in cols[1:]:
        pred = pred | (quoted(c) == F.lit(1))
    return pred


def spec_conditions(df: DataFrame, spec: FilterSpec) -> list[Column]:
    """The selections of ``spec`` as filter conditions (a NULL result drops the row).

    Conditions are plain comparisons, so Spark pushes them into the Parquet scan.
    """
    conds = []
    if spec.years:
        conds.append(F.col("year").isin(list(spec.years)))
    if spec.price_range is not None:
        lo, hi = spec.price_range
        conds.append(F.col("price").between(float(lo), float(hi)))
    tags = tag_predicate(df, tuple(spec.tags)) if spec.tags else None
    if tags is not None:
        conds.append(tags)
    if spec.developer is not None and spec.developer != ALL:
        conds.append(F.col("developer") == F.lit(spec.developer))
    if spec.is_free is not None:
        conds.append(F.col("is_free") == F.lit(spec.is_free))
    if spec.owners_known is not None:
        conds.append(F.col("owners_min_known") == F.lit(spec.owners_known))
    return conds


def spec_predicate(df: DataFrame, spec: FilterSpec) -> Column:
    """One boolean per row: TRUE exactly when the row matches ``spec`` (never NULL)."""
    pred = F.lit(True)
    for cond in spec_conditions(df, spec):
        pred = pred & F.coalesce(cond, F.lit(False))
    return pred


def apply_filters(df: DataFrame, spec: FilterSpec) -> DataFrame:
    """Rows matching every selection of ``spec`` (repeats kept, order unchanged)."""
    for cond in spec_conditions(df, spec):
        df = df.where(cond)
    return df


def name_matches(col: Column, pattern: str) -> Column:
    """Regular-expression search anywhere in the text, ignoring case in every script.

    Uses Unicode case folding and Unicode character classes; accents are not folded.
    NULL text never matches.
    """
    return F.coalesce(col.rlike("(?iU)" + pattern), F.lit(False))


def search_names(df: DataFrame, pattern: str, developer: str | None = None, column: str = "name") -> DataFrame:
    """Rows whose ``column`` matches ``pattern`` (empty pattern: every row), optionally one developer."""
    out = df if not pattern else df.where(name_matches(F.col(column), pattern))
    if developer is not None and developer != ALL:
        out = out.where(F.col("developer") == F.lit(developer))
    return out
