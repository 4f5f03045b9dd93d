"""Distribution views: histograms, kernel densities, Q-Q points and normality screens.

Histograms and densities are aggregates over (bin or grid point) keys that combine
map-side; Q-Q points and the Shapiro-Wilk screen work on a seeded, size-capped sample per
variable, taken with a per-partition group limit before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.distributions import normal_cdf, normal_quantile
from ratecraft.operators.joins import join_figures
from ratecraft.operators.ordering import seeded_sample, staged_value_counts, value_ranks


def equal_width_histograms(df: DataFrame, columns: Sequence[str], bins: int = 40, label: str = "variable") -> DataFrame:
    """Counts in ``bins`` equal-width bins of each column over its own [min, max].

    The last bin also holds the maximum. Every bin is listed, empty ones with count 0;
    columns without values have none. When all values are equal every value is in bin 0 and
    all edges equal that value. All ranges are found in one small job and enter the plan as
    constants, so binning all columns is one narrow scan and a tiny aggregate.
    """
    values = {c: F.col(f"`{c}`").cast("double") for c in columns}
    found = df.agg(*[F.struct(F.min(v), F.max(v)) for v in values.values()]).first()
    ranges = {c: tuple(r) for c, r in zip(columns, found) if r[0] is not None}
    spark = df.sparkSession
    if not ranges:
        return spark.createDataFrame([], f"`{label}` string, bin int, bin_lo double, bin_hi double, count bigint")
    placed = [F.struct(F.lit(c).alias(label), _bin_of(values[c], lo, hi, bins).alias("bin")) for c, (lo, hi) in ranges.items()]
    counts = df.select(F.inline(F.array(*placed))).where(F.col("bin").isNotNull()).groupBy(label, "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = F.array(*[
        F.struct(F.lit(c).alias(label), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"), F.lit(float((hi - lo) / bins)).alias("width"))
        for c, (lo, hi) in ranges.items()
    ])
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.inline(edges))
    return join_figures(grid, counts, [label, "bin"], "left", max_rows=bins * len(ranges)).select(
        label, "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
        F.when(F.col("bin") == F.lit(bins - 1), F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + F.lit(1)) * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _bin_of(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of a value, exactly ``[lo + i w, lo + (i + 1) w)`` despite rounding; NULL for NULL."""
    low, width = F.lit(float(lo)), F.lit(float((hi - lo) / bins))
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0))
    raw = F.floor((v - low) / width).cast("int")
    fixed = F.when(v < low + raw * width, raw - F.lit(1)).when(v >= low + (raw + F.lit(1)) * width, raw + F.lit(1)).otherwise(raw)
    return F.when(v.isNotNull(), F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """The histogram of one column (see :func:`equal_width_histograms`)."""
    return equal_width_histograms(df, [value], bins).drop("variable")


def density_curve(df: DataFrame, value: str, group: str, grid: int = 200, cut: float = 3.0,
                  max_groups: int | None = None, cells_per_bandwidth: int = 1000) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid, Scott's bandwidth ``s n^(-1/5)``.

    Groups with fewer than two values or no spread give no rows. Values are first gathered
    into cells of width ``h / cells_per_bandwidth`` keeping, per cell, the count and the first
    two moments of the offsets ``d`` from the cell centre ``c``. The kernel sum over a cell
    uses the second-order expansion
    ``K((x - v)/h) = K(z) (1 + z d/h + (z^2 - 1) d^2 / (2 h^2))`` with ``z = (x - c)/h``,
    whose error is of order ``(d/h)^3`` (below 1e-10 here). The (cell, grid point) work is
    therefore bounded by the value range over the bandwidth, not by the number of rows,
    and every aggregate combines map-side.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        group, F.col(value).cast("double").alias("_v"))
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("s"),
        F.min("_v").alias("lo"), F.max("_v").alias("hi"),
    ).where((F.col("n") >= F.lit(2)) & (F.col("s") > F.lit(0.0)))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("x0", F.col("lo") - F.lit(cut) * F.col("h")).withColumn(
        "step", ((F.col("hi") + F.lit(cut) * F.col("h")) - F.col("x0")) / F.lit(float(grid - 1))
    ).withColumn("cell", F.col("h") / F.lit(float(cells_per_bandwidth)))
    with_cell = join_figures(rows, stats, [group], "inner", max_groups)
    centre = F.floor((F.col("_v") - F.col("lo")) / F.col("cell")) * F.col("cell") + F.col("lo") + F.col("cell") / F.lit(2.0)
    d = F.col("_v") - F.col("_c")
    cells = with_cell.withColumn("_c", centre).groupBy(group, "_c").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(d).alias("s1"), F.sum(d * d).alias("s2"),
        F.first("n").alias("n"), F.first("h").alias("h"), F.first("x0").alias("x0"), F.first("step").alias("step"))
    pts = cells.select(group, "_c", "cnt", "s1", "s2", "n", "h", "x0", "step",
                       F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"))
    x = F.col("x0") + F.col("k") * F.col("step")
    z = (x - F.col("_c")) / F.col("h")
    h = F.col("h")
    kern = F.exp(-(z * z) / F.lit(2.0)) * (
        F.col("cnt") + z * F.col("s1") / h + (z * z - F.lit(1.0)) * F.col("s2") / (F.lit(2.0) * h * h))
    dens = pts.groupBy(group, "k").agg(
        F.sum(kern).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("x0").alias("x0"), F.first("step").alias("step"))
    return dens.select(
        group, F.col("k").cast("int").alias("k"), (F.col("x0") + F.col("k") * F.col("step")).alias("x"),
        (F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))).alias("density"),
        F.col("h").alias("bandwidth"),
    )


def long_values(df: DataFrame, variables: dict[str, Column], key_cols: Sequence[str]) -> DataFrame:
    """Unpivot named expressions into ``(variable, value)`` rows, keeping the key columns."""
    return df.select(*key_cols, F.inline(F.array(*[
        F.struct(F.lit(n).alias("variable"), e.cast("double").alias("value")) for n, e in variables.items()
    ]))).where(F.col("value").isNotNull())


def qq_points(df: DataFrame, variables: dict[str, Column], key_cols: Sequence[str], n: int = 1000,
              seed: int = 42) -> DataFrame:
    """Normal Q-Q points per variable on a seeded sample of at most ``n`` values.

    Sorted sample values against ``Phi^-1(i / (m + 1))`` with the line ``mean + std * q``.
    """
    long = long_values(df, variables, key_cols)
    sample = seeded_sample(long, n, seed, [*key_cols, "variable"], groups=["variable"])
    w = Window.partitionBy("variable").orderBy("value")
    ranked = sample.select(
        "variable", "value", F.row_number().over(w).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy("variable")).alias("m"),
        F.avg("value").over(Window.partitionBy("variable")).alias("_mean"),
        F.stddev_samp("value").over(Window.partitionBy("variable")).alias("_std"),
    )
    q = normal_quantile(F.col("i") / (F.col("m") + F.lit(1.0)))
    return ranked.select(
        "variable", F.col("i").cast("int").alias("i"), F.col("value").alias("sample_value"),
        q.alias("theoretical"), (F.col("_mean") + F.col("_std") * q).alias("line"),
    )


def _shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and p by Royston's (1995) approximation, for 3 <= n <= 5000."""
    nd = NormalDist()
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    ss = float(((x - x.mean()) ** 2).sum())
    if ss == 0.0:
        return 1.0, 1.0
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
        w = min(1.0, float((a @ x) ** 2 / ss))
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, min(1.0, p)
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(m @ m)
    u = 1.0 / math.sqrt(n)
    an = m[-1] / math.sqrt(mm) + 0.221157 * u - 0.147981 * u**2 - 2.071190 * u**3 + 4.434685 * u**4 - 2.706056 * u**5
    a = m / math.sqrt(mm)
    if n > 5:
        an1 = m[-2] / math.sqrt(mm) + 0.042981 * u - 0.293762 * u**2 - 1.752461 * u**3 + 5.682633 * u**4 - 3.582633 * u**5
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
        a = m / math.sqrt(phi)
        a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
        a = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = min(1.0, float((a @ x) ** 2 / ss))
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        inner = gamma - math.log(max(1e-300, 1 - w))
        z = (-math.log(inner) - mu) / sigma if inner > 0 else float("inf")
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln**3 - 0.083751 * ln**2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln**2 - 0.082676 * ln - 0.4803)
        z = (math.log(max(1e-300, 1 - w)) - mu) / sigma
    return w, 1.0 - nd.cdf(z) if math.isfinite(z) else 0.0


def _screen(pdf: pd.DataFrame) -> pd.DataFrame:
    name = pdf["variable"].iloc[0]
    vals = pdf["value"].to_numpy(dtype=float)
    if len(vals) < 3:
        return pd.DataFrame([(name, len(vals), None, None, None)],
                            columns=["variable", "n", "w", "p", "normal"])
    w, p = _shapiro_wilk(vals)
    return pd.DataFrame([(name, len(vals), w, p, bool(p >= 0.05))], columns=["variable", "n", "w", "p", "normal"])


def normality_screen(df: DataFrame, variables: dict[str, Column], key_cols: Sequence[str],
                     n: int = 3000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk W and p per variable on a seeded sample of at most ``n`` values (at least 3).

    Each variable's sample is bounded by ``n``, so the per-group Python step handles at most
    ``n`` values; normal when ``p >= 0.05``.
    """
    long = long_values(df, variables, key_cols)
    sample = seeded_sample(long, n, seed, [*key_cols, "variable"], groups=["variable"]).select("variable", "value")
    return sample.groupBy("variable").applyInPandas(
        _screen, "variable string, n long, w double, p double, normal boolean")


def _polynomial(x: Column, *factors: float) -> Column:
    """``factors[0] + factors[1] x + ...``"""
    out = F.lit(0.0)
    for factor in reversed(factors):
        out = out * x + F.lit(factor)
    return out


def normality_all_rows(df: DataFrame, variables: dict[str, Column], span: int = 1 << 16) -> DataFrame:
    """Shapiro-Wilk W and p per variable over every row (Royston's approximation for n >= 12).

    Each rank needs its normal score, so distinct values are spread into their ranks again; a
    common value is first cut into spans of ranks that different tasks take. Sums are then all
    that is needed. Variables with fewer than 12 values, or without spread, have NULL figures.
    """
    long = long_values(df, variables, [])
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, variables))).alias("variable"))
    facts = long.groupBy("variable").agg(
        F.avg("value").alias("mean"), (F.var_pop("value") * F.count(F.lit(1))).alias("squares"), F.count(F.lit(1)).alias("size"))
    counts = staged_value_counts(long, "value", ["variable"])
    ranked = join_figures(value_ranks(counts, "value", ["variable"], max_groups=len(variables), weight="copies"), facts, ["variable"], "inner", len(variables))
    last = F.col("start") + F.col("cnt") - F.lit(1)
    spans = ranked.select("variable", "n", (F.col("value") - F.col("mean")).alias("x"), last.alias("last"),
                          F.explode(F.sequence("start", last, F.lit(span).cast("bigint"))).alias("lo")).repartition("variable", "lo")
    ranks = spans.select("variable", "n", "x", F.explode(F.sequence("lo", F.least("last", F.col("lo") + F.lit(span - 1)))).alias("i"))
    scored = ranks.withColumn("m", normal_quantile((F.col("i") - F.lit(0.375)) / (F.col("n") + F.lit(0.25))))
    inner = F.col("i").between(F.lit(3), F.col("n") - F.lit(2))
    at = lambda rank: F.max(F.when(F.col("i") == rank, F.col("x")))
    sums = scored.groupBy("variable").agg(
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.when(inner, F.col("m") * F.col("x"))).alias("mx"),
        at(F.lit(1)).alias("x1"), at(F.lit(2)).alias("x2"), at(F.col("n") - F.lit(1)).alias("x3"), at(F.col("n")).alias("x4"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("m"))).alias("m4"), F.max(F.when(F.col("i") == F.col("n") - F.lit(1), F.col("m"))).alias("m3"),
    )
    all_ = names.join(facts, "variable", "left").join(sums, "variable", "left").withColumn(
        "ok", F.coalesce((F.col("size") >= F.lit(12)) & (F.col("x4") > F.col("x1")), F.lit(False)))
    u, root = F.lit(1.0) / F.sqrt("size"), F.sqrt("mm")
    found = all_.withColumns({
        "a4": F.col("m4") / root + _polynomial(u, 0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056),
        "a3": F.col("m3") / root + _polynomial(u, 0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
    })
    two = F.lit(2.0)
    scale = F.try_divide(F.col("mm") - two * F.col("m4") * F.col("m4") - two * F.col("m3") * F.col("m3"),
                         F.lit(1.0) - two * F.col("a4") * F.col("a4") - two * F.col("a3") * F.col("a3"))
    total = F.try_divide(F.col("mx"), F.sqrt(scale)) + F.col("a4") * (F.col("x4") - F.col("x1")) + F.col("a3") * (F.col("x3") - F.col("x2"))
    found = found.withColumn("w", F.when(F.col("ok"), F.least(F.lit(1.0), F.try_divide(total * total, F.col("squares")))))
    size = F.ln("size")
    centre = _polynomial(size, -1.5861, -0.31082, -0.083751, 0.0038915)
    spread = F.exp(_polynomial(size, -0.4803, -0.082676, 0.0030302))
    z = (F.ln(F.greatest(F.lit(1e-300), F.lit(1.0) - F.col("w"))) - centre) / spread
    found = found.withColumn("p", F.when(F.col("ok"), normal_cdf(-z)))
    return found.select("variable", F.coalesce("size", F.lit(0)).cast("bigint").alias("n"), "w", "p", (F.col("p") >= F.lit(0.05)).alias("is_normal"))
