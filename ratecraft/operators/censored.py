"""Typical values from ranges: a normal fit of logarithms of which only limits are known."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 100  # Newton steps at most; about ten are usual

_upper_tail = np.vectorize(lambda z: math.erfc(z / math.sqrt(2)) / 2, otypes=[float])


def _likelihood(low: np.ndarray, high: np.ndarray, weight: np.ndarray, a: float, b: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood, gradient and second derivatives at 1 / sigma = ``a`` and mu / sigma = ``b``."""
    bottom, top = a * low - b, a * high - b
    flip = bottom > 0  # both limits above the mean: the difference is taken in the upper tail
    share = np.where(flip, _upper_tail(bottom) - _upper_tail(top), _upper_tail(-top) - _upper_tail(-bottom))
    share = np.maximum(share, 1e-300)
    slopes, bends = np.zeros((2, len(low))), np.zeros((2, 2, len(low)))
    for limit, z, sign in ((high, top, 1), (low, bottom, -1)):
        known = np.isfinite(limit)
        x, z = np.where(known, limit, 0.0), np.where(known, z, 0.0)
        density = sign * known * np.exp(-z * z / 2) / math.sqrt(2 * math.pi) / share
        by = np.stack([x, -np.ones_like(x)])
        slopes += density * by
        bends -= z * density * by[:, None] * by[None]
    bends -= slopes[:, None] * slopes[None]
    return float(weight @ np.log(share)), slopes @ weight, bends @ weight


def fit_ranges(low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> tuple[float, float] | None:
    """Mean and deviation that make the ranges likeliest, or nothing if no deviation above 0 does.

    The likelihood has a single peak in 1 / sigma and mu / sigma, so Newton steps, halved while
    they lead downhill, find it from anywhere.
    """
    if not low.max(initial=-np.inf) > high.min(initial=np.inf):
        return None
    limits = np.concatenate([low, high])
    limits = limits[np.isfinite(limits)]
    centre, unit = limits.mean(), limits.std()
    low, high = (low - centre) / unit, (high - centre) / unit
    at = np.array([1.0, 0.0])
    value, slope, bend = _likelihood(low, high, weight, *at)
    for _ in range(STEPS):
        step = -np.linalg.lstsq(bend, slope, rcond=None)[0]
        while np.abs(step).max() > 1e-12:
            ahead = at + step
            if ahead[0] > 0 and (new := _likelihood(low, high, weight, *ahead))[0] >= value:
                break
            step = step / 2
        else:
            break
        at, (value, slope, bend) = ahead, new
    return float(centre + unit * at[1] / at[0]), float(unit / at[0])


def typical_from_ranges(df: DataFrame, group: str, low: Column, high: Column, typical: str) -> DataFrame:
    """Per ``group``: rows, rows without a lower limit, the typical value and the deviation.

    A row's value lies above ``low`` and at most at ``high``. A lower limit that is NULL or below
    1 is none; rows with ``high`` below 1 or ``low`` not below ``high`` are left out. The typical
    value is 10 to the mean logarithm. Rows are counted per distinct range first, so a group
    reaches its fit as one row per range, however many rows it has.
    """
    usable = ~F.coalesce((high < F.lit(1)) | (low >= high), F.lit(False))
    ranges = df.where(usable).groupBy(
        F.col(group), F.when(low >= F.lit(1), F.log10(low)).alias("low"), F.log10(high).alias("high")).agg(F.count(F.lit(1)).alias("rows"))

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        bottom, top = cells["low"].astype(float).fillna(-np.inf).to_numpy(), cells["high"].astype(float).fillna(np.inf).to_numpy()
        found = fit_ranges(bottom, top, cells["rows"].to_numpy(float))
        mean, deviation = found or (None, None)
        return pd.DataFrame({
            group: cells[group].iloc[:1], "items": [int(cells["rows"].sum())], "censored": [int(cells["rows"][np.isneginf(bottom)].sum())],
            typical: pd.Series([None if mean is None else 10 ** mean], dtype=object), "sigma": pd.Series([deviation], dtype=object)})

    kind = df.schema[group].dataType.simpleString()
    return ranges.groupBy(group).applyInPandas(fit, f"`{group}` {kind}, items long, censored long, `{typical}` double, sigma double")
