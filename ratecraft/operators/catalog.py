"""Schema-level helpers for the curated catalog (no data is scanned)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft import presets


def quoted(name: str) -> Column:
    """A column reference that tolerates dots, spaces and other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def indicator_columns(df: DataFrame, prefix: str = presets.TAG_PREFIX) -> list[str]:
    """Names of the 0/1 tag indicator columns, in schema order (``genres`` itself excluded)."""
    return [c for c in df.columns if c.startswith(prefix) and c != "genres"]


def tag_name(column: str, prefix: str = presets.TAG_PREFIX) -> str:
    """Tag of an indicator column: its name without the prefix."""
    return column[len(prefix):]


def with_total_ratings(df: DataFrame) -> DataFrame:
    """Add the computed vote total ``positive_ratings + negative_ratings``."""
    return df.withColumn("total_ratings", F.col("positive_ratings") + F.col("negative_ratings"))


def carried_tags(df: DataFrame, prefix: str = presets.TAG_PREFIX) -> Column:
    """Array of the tags whose indicator equals 1 on the row, in indicator order."""
    cols = indicator_columns(df, prefix)
    if not cols:
        return F.array().cast("array<string>")
    flags = [F.when(quoted(c) == F.lit(1), F.lit(tag_name(c, prefix))) for c in cols]
    return F.filter(F.array(*flags), lambda t: t.isNotNull())
