"""Least squares on several terms, from sums of products that every partition adds up."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.distributions import t_quantile_two_sided

DEPENDENT = 1e-10  # share of a term left over by earlier ones, below which it adds nothing


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the partition's sums of products of all column pairs."""
    total = None
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        x = x[~np.isnan(x).any(axis=1)]  # NULL arrives as NaN
        own = np.einsum("ij,ik->jk", x, x)
        total = own if total is None else total + own
    if total is not None:
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])


def _sweep(g: np.ndarray, j: int) -> np.ndarray:
    """Bring term ``j`` into the fit: its row turns into coefficients, the rest into what remains."""
    out = g - np.multiply.outer(g[:, j], g[j]) / g[j, j]
    out[j], out[:, j] = g[j] / g[j, j], -g[:, j] / g[j, j]
    out[j, j] = 1 / g[j, j]
    return out


def _solve(names: list[str]):
    """Coefficients and standard errors from the summed products; the last column is the outcome."""
    size = len(names) + 1

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for cells in frame["cells"]:
                g = np.zeros(size * size)
                for cell in cells:
                    g[cell["at"]] = cell["total"]
                g = g.reshape(size, size)
                n = round(g[0, 0])
                unit = np.sqrt(np.where(np.diag(g) > 0, np.diag(g), 1.0))
                g = g / unit / unit[:, None]
                kept = []
                for j in range(size - 1):
                    if g[j, j] > DEPENDENT:  # what earlier terms leave of this one
                        kept.append(j)
                        g = _sweep(g, j)
                found = {}
                if n > len(kept):
                    rest = g[-1, -1] if g[-1, -1] > 1e-14 else 0.0  # an exact fit leaves rounding only
                    found = {j: (g[j, -1] * unit[-1] / unit[j], math.sqrt(rest / (n - len(kept)) * g[j, j]) * unit[-1] / unit[j]) for j in kept}
                for j, name in enumerate(names):
                    rows.append((j + 1, name, n, n - len(kept), *found.get(j, (None, None))))
            yield pd.DataFrame(rows, columns=["position", "term", "n", "freedom", "coefficient", "std_error"])

    return run


def least_squares(df: DataFrame, terms: dict[str, Column], outcome: Column, level: float = 0.95) -> DataFrame:
    """Ordinary least squares of ``outcome`` on ``terms`` and an intercept, one row per term.

    Rows with a NULL anywhere are left out. A term that earlier ones determine exactly is not
    fitted and has NULL figures; so have all terms when there are no more rows than terms.
    """
    columns = [F.lit(1.0), *terms.values(), outcome]
    rows = df.select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    sums = rows.mapInArrow(_products, "products array<double>").select(F.posexplode("products").alias("at", "v"))
    cells = sums.groupBy("at").agg(F.sum("v").alias("total")).agg(F.collect_list(F.struct("at", "total")).alias("cells"))
    schema = "position int, term string, n long, freedom long, coefficient double, std_error double"
    fit = cells.mapInPandas(_solve(["intercept", *terms]), schema)
    half = t_quantile_two_sided(F.lit(level), F.greatest("freedom", F.lit(1))) * F.col("std_error")
    return fit.select(
        "position", "term", "n", "coefficient", "std_error", F.try_divide("coefficient", "std_error").alias("t"),
        (F.col("coefficient") - half).alias("ci_low"), (F.col("coefficient") + half).alias("ci_high"),
    )
