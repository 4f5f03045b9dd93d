"""CSV exports of catalog slices and the catalog round trip.

Exports are written as headered UTF-8 CSV folders (one part file per partition, never
funnelled through a single task) and returned as read back with the declared schema, so
the returned rows are exactly what a consumer of the file sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.catalog import quoted
from ratecraft.operators.filters import FilterSpec, apply_filters, search_names
from ratecraft.session import read_table, run_folder
from ratecraft.sources.files import read_csv, write_csv

# Display columns of the home-page export, in order.
DISPLAY_COLUMNS = ("name", "price", "price_group", "rating_ratio", "wilson_score", "year", "developer", "genres")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder at ``path`` and return it read back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def display_slice(df: DataFrame, spec: FilterSpec) -> DataFrame:
    """Filtered rows in the nine display columns (vote total computed, not stored)."""
    return apply_filters(df, spec).select(
        *[F.col(c) for c in DISPLAY_COLUMNS],
        (F.col("positive_ratings") + F.col("negative_ratings")).alias("total_ratings"),
    )


def export_filtered_catalog(spark: SparkSession, base: str, years: Sequence[int] = (),
                            price_lo: float | None = None, price_hi: float | None = None,
                            tags: Sequence[str] = ()) -> DataFrame:
    """Export the rows matching a dashboard filter (unset fields: no filter) as CSV."""
    inf = float("inf")
    rng = None if price_lo is None and price_hi is None else (
        -inf if price_lo is None else price_lo, inf if price_hi is None else price_hi)
    spec = FilterSpec(years=tuple(years), price_range=rng, tags=tuple(tags))
    out = run_folder(spark, "export_filtered") + "/catalog.csv"
    return export_csv(display_slice(read_table(spark, base, "catalog_snapshot"), spec), out)


def export_search_results(spark: SparkSession, base: str, query: str = "nocturne",
                          developer: str = "All") -> DataFrame:
    """Export the search page's slice (name pattern and developer) with every catalog column."""
    df = read_table(spark, base, "catalog_snapshot")
    out = run_folder(spark, "export_search") + "/search.csv"
    return export_csv(search_names(df, query, developer), out)


def catalog_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole catalog to CSV and read it back with its declared types."""
    df = read_table(spark, base, "catalog_snapshot")
    out = run_folder(spark, "catalog_csv") + "/catalog.csv"
    return export_csv(df.select(*[quoted(c) for c in df.columns]), out)
