"""Statistical tests and models over catalog columns.

Spark reduces the rows to sufficient statistics (counts, means, central moments,
co-moments) with mergeable aggregates; each test is then a column expression over that
small result, with tails from :mod:`ratecraft.functions.distributions`. Numerically,
moments come from Spark's central-moment aggregates, never from raw power sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.distributions import correlation_p, f_upper_p, t_quantile_two_sided, t_two_sided_p
from ratecraft.functions.scoring import category_order, size_label
from ratecraft.operators.catalog import indicator_columns, quoted, tag_name
from ratecraft.operators.joins import join_figures
from ratecraft.operators.ordering import value_ranks
from ratecraft.operators.rollups import pearson_r
from ratecraft.session import run_folder


def _all_rows() -> Window:
    """A window over a whole (small, already aggregated) table."""
    return Window.partitionBy(F.lit(0))


def _sig(p: Column) -> Column:
    return F.coalesce(p < F.lit(presets.ALPHA), F.lit(False))


# Moments shared by several tests ---------------------------------------------------------


def cell_moments(df: DataFrame, cells: dict[str, Column], x: str = "price", y: str = "wilson_score") -> DataFrame:
    """Moments of ``y``, and of its pairs with ``x``, per combination of the category columns ``cells``.

    Written once. Tests over any of the categories, or over all rows, pool these few rows, so
    any number of tests costs one scan.
    """
    v, both = F.col(y).cast("double"), F.col(x).isNotNull() & F.col(y).isNotNull()
    px, py = F.when(both, F.col(x).cast("double")), F.when(both, v)
    found = df.groupBy(*[c.alias(name) for name, c in cells.items()]).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"), F.min(v).alias("least"), F.max(v).alias("most"),
        F.regr_count(py, px).alias("pairs"), F.avg(px).alias("mean_x"), F.avg(py).alias("mean_y"),
        F.regr_sxx(py, px).alias("sxx"), F.regr_syy(py, px).alias("syy"), F.regr_sxy(py, px).alias("sxy"), F.min(px).alias("least_x"), F.max(px).alias("most_x"),
    )
    path = run_folder(df.sparkSession, "moments")
    found.write.parquet(path)
    return df.sparkSession.read.schema(found.schema).parquet(path)


def pooled_moments(cells: DataFrame, group: str) -> DataFrame:
    """Per non-NULL ``group``: n, mean and sample variance, from the rows of :func:`cell_moments`."""
    one = Window.partitionBy("_g")
    known = cells.withColumn("_g", F.col(group)).where(F.col("_g").isNotNull() & (F.col("n") > F.lit(0)))
    pooled = F.sum(F.col("n") * F.col("mean")).over(one) / F.sum("n").over(one)
    flat = F.min("least").over(one) == F.max("most").over(one)
    known = known.withColumns({"_mean": F.when(flat, F.col("least")).otherwise(pooled), "_flat": flat})
    gap = F.col("mean") - F.col("_mean")
    squares = F.when(F.first("_flat"), F.lit(0.0)).otherwise(F.sum(F.col("squares") + F.col("n") * gap * gap))
    return known.groupBy("_g").agg(
        F.sum("n").alias("n"), F.first("_mean").alias("mean"), F.try_divide(squares, F.sum("n") - F.lit(1)).alias("var"))


def pooled_correlation(cells: DataFrame) -> DataFrame:
    """``n`` and the correlation ``_r`` of all pairs, from the rows of :func:`cell_moments`."""
    share = lambda c: F.sum(F.col("pairs") * F.col(c)).over(_all_rows()) / F.sum("pairs").over(_all_rows())
    rows = cells.where(F.col("pairs") > F.lit(0)).withColumns({"_x": F.col("mean_x") - share("mean_x"), "_y": F.col("mean_y") - share("mean_y")})
    total = lambda within, a, b: F.sum(F.col(within) + F.col("pairs") * F.col(a) * F.col(b))
    flat = (F.min("least_x") == F.max("most_x")) | (F.min("least") == F.max("most"))
    r = F.try_divide(total("sxy", "_x", "_y"), F.sqrt(total("sxx", "_x", "_x") * total("syy", "_y", "_y")))
    return rows.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("n"), F.when(~flat, r).alias("_r"))


# Two-group comparison ------------------------------------------------------------------


def two_group_moments(df: DataFrame, value: str, group: str, a: int | str, b: int | str) -> DataFrame:
    """One aggregate of count, mean and sample variance of ``value`` in groups ``a`` and ``b``."""
    v = F.col(value)
    rows = df.where(v.isNotNull())
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    return rows.agg(
        F.count_if(ga).alias("n_a"), F.avg(F.when(ga, v)).alias("mean_a"), F.var_samp(F.when(ga, v)).alias("var_a"),
        F.count_if(gb).alias("n_b"), F.avg(F.when(gb, v)).alias("mean_b"), F.var_samp(F.when(gb, v)).alias("var_b"),
    )


def welch_t_test(df: DataFrame, value: str = "wilson_score", group: str = "is_free",
                 a: int = 0, b: int = 1, min_sample: int = presets.MIN_GROUP_SAMPLE,
                 labels: tuple[str, str] = ("paid", "free")) -> DataFrame:
    """Welch's unequal-variance t-test of ``value``, group ``a`` minus group ``b``.

    Groups smaller than ``min_sample`` give t = 0, p = 1, NULL df and zero means/stds.
    """
    return _welch_of(two_group_moments(df, value, group, a, b), min_sample, labels)


def _welch_of(m: DataFrame, min_sample: int = presets.MIN_GROUP_SAMPLE, labels: tuple[str, str] = ("paid", "free")) -> DataFrame:
    la, lb = labels
    valid = (F.col("n_a") >= F.lit(min_sample)) & (F.col("n_b") >= F.lit(min_sample))
    sa, sb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(sa + sb))
    df_ws = F.try_divide((sa + sb) * (sa + sb),
                         sa * sa / (F.col("n_a") - F.lit(1)) + sb * sb / (F.col("n_b") - F.lit(1)))
    stats = m.select(
        "*", valid.alias("valid"),
        F.when(valid, t).otherwise(F.lit(0.0)).alias("t"),
        F.when(valid, df_ws).alias("df"),
    ).withColumn("p", F.when(F.col("valid"), t_two_sided_p("t", "df")).otherwise(F.lit(1.0)))
    verdict = (
        F.when((F.col("t") > F.lit(0)) & _sig(F.col("p")), F.lit(f"{la.capitalize()} games rated higher"))
        .when((F.col("t") < F.lit(0)) & _sig(F.col("p")), F.lit(f"{lb.capitalize()} games rated higher"))
        .otherwise(F.lit("No significant difference"))
    )
    zero = F.lit(0.0)
    return stats.select(
        F.col("n_a").cast("bigint").alias(f"n_{la}"), F.col("n_b").cast("bigint").alias(f"n_{lb}"),
        F.when(F.col("valid"), F.col("mean_a")).otherwise(zero).alias(f"mean_{la}"),
        F.when(F.col("valid"), F.col("mean_b")).otherwise(zero).alias(f"mean_{lb}"),
        F.when(F.col("valid"), F.sqrt("var_a")).otherwise(zero).alias(f"std_{la}"),
        F.when(F.col("valid"), F.sqrt("var_b")).otherwise(zero).alias(f"std_{lb}"),
        "t", "df", "p", "valid", verdict.alias("verdict"),
    )


def cohens_d(df: DataFrame, value: str = "wilson_score", group: str = "is_free", a: int = 0, b: int = 1,
             min_sample: int = presets.MIN_GROUP_SAMPLE) -> DataFrame:
    """Cohen's d of ``a`` minus ``b`` over the pooled sample standard deviation, with a size label."""
    return _cohens_d_of(two_group_moments(df, value, group, a, b), min_sample)


def _cohens_d_of(m: DataFrame, min_sample: int = presets.MIN_GROUP_SAMPLE) -> DataFrame:
    valid = (F.col("n_a") >= F.lit(min_sample)) & (F.col("n_b") >= F.lit(min_sample))
    pooled = F.sqrt(F.try_divide(
        (F.col("n_a") - F.lit(1)) * F.col("var_a") + (F.col("n_b") - F.lit(1)) * F.col("var_b"),
        (F.col("n_a") + F.col("n_b") - F.lit(2)).cast("double"),
    ))
    d = F.when(pooled == F.lit(0.0), F.lit(0.0)).otherwise(F.try_divide(F.col("mean_a") - F.col("mean_b"), pooled))
    label = size_label("d", presets.COHENS_D_THRESHOLDS, ("SMALL", "MEDIUM", "LARGE"))
    return m.select(
        F.when(valid, d).otherwise(F.lit(0.0)).alias("d"), pooled.alias("pooled_std"), valid.alias("_valid")
    ).select("d", "pooled_std", F.when(F.col("_valid"), label).otherwise(F.lit("N/A")).alias("label"))


# Confidence intervals ------------------------------------------------------------------


def group_moments(df: DataFrame, value: str, group: Column | str) -> DataFrame:
    """Per group: rows with a name, n, mean and sample std of ``value`` (non-NULL values only)."""
    g = F.col(group) if isinstance(group, str) else group
    rows = df.where(F.col(value).isNotNull()).withColumn("_g", g).where(F.col("_g").isNotNull())
    return rows.groupBy("_g").agg(
        F.count("name").alias("games") if "name" in df.columns else F.count(F.lit(1)).alias("games"),
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.var_samp(value).alias("var"),
    )


def mean_confidence_interval(df: DataFrame, value: str = "wilson_score", group: str = "price_group",
                             level: float = 0.95, order: Sequence[str] = presets.PRICE_BAND_LABELS) -> DataFrame:
    """Per group: mean with a t-based interval (``max(n - 1, 1)`` degrees of freedom).

    Returns no rows unless there are at least two groups, each with at least two rows.
    """
    m = group_moments(df, value, group)
    m = m.withColumn("_k", F.count(F.lit(1)).over(_all_rows())).withColumn("_min_n", F.min("n").over(_all_rows()))
    m = m.where((F.col("_k") >= F.lit(2)) & (F.col("_min_n") >= F.lit(2)))
    q = t_quantile_two_sided(F.lit(level), F.greatest(F.col("n") - F.lit(1), F.lit(1)))
    half = q * F.col("std") / F.sqrt(F.col("n").cast("double"))
    return m.select(
        F.col("_g").alias(group), category_order("_g", order).alias("band_order"),
        F.col("games").cast("bigint").alias("games"), F.col("n").cast("bigint").alias("n"),
        F.col("mean").alias("mean_wilson"), F.col("std").alias("std_wilson"),
        (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
    )


def mean_ci_two_groups(df: DataFrame, value: str = "wilson_score", group: str = "is_free",
                       groups: dict[str, int] | None = None, levels: Sequence[float] = (0.90, 0.95, 0.99),
                       min_sample: int = presets.MIN_GROUP_SAMPLE) -> DataFrame:
    """Mean and t intervals (n - 1 df) at several levels for two groups, when both are large enough."""
    groups = groups or {"free": 1, "paid": 0}
    label = F.lit(None).cast("string")
    for name, code in groups.items():
        label = F.when(F.col(group) == F.lit(code), F.lit(name)).otherwise(label)
    m = group_moments(df.select(value, group), value, label)
    m = m.withColumn("_min_n", F.min("n").over(_all_rows())).withColumn("_k", F.count(F.lit(1)).over(_all_rows()))
    m = m.where((F.col("_k") == F.lit(len(groups))) & (F.col("_min_n") >= F.lit(min_sample)))
    m = m.withColumn("level", F.explode(F.array(*[F.lit(float(x)) for x in levels])))
    half = t_quantile_two_sided(F.col("level"), F.col("n") - F.lit(1)) * F.col("std") / F.sqrt(F.col("n").cast("double"))
    return m.select(
        F.col("_g").alias("grp"), "level", F.col("n").cast("bigint").alias("n"), "mean", "std",
        (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
    )


# ANOVA ---------------------------------------------------------------------------------


def one_way_anova(df: DataFrame, value: str, group: Column | str, group_word: str = "groups") -> DataFrame:
    """One-way ANOVA with eta squared.

    Valid when there are at least two groups, each with two or more values; otherwise
    F = 0, p = 1, eta squared = 0 and label ``N/A``. F is +Infinity when all variation is
    between groups.
    """
    return _anova_of(group_moments(df, value, group), group_word)


def _anova_of(m: DataFrame, group_word: str) -> DataFrame:
    grand = F.sum(F.col("n") * F.col("mean")).over(_all_rows()) / F.sum("n").over(_all_rows())
    m = m.withColumn("_grand", grand)
    s = m.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("n"),
        F.min("n").alias("_min_n"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) * (F.col("mean") - F.col("_grand"))).alias("ssb"),
        F.sum((F.col("n") - F.lit(1)) * F.coalesce(F.col("var"), F.lit(0.0))).alias("ssw"),
    )
    valid = (F.col("k") >= F.lit(2)) & (F.col("_min_n") >= F.lit(2))
    d1, d2 = F.col("k") - F.lit(1), F.col("n") - F.col("k")
    f = (
        F.when((F.col("ssw") == F.lit(0.0)) & (F.col("ssb") > F.lit(0.0)), F.lit(float("inf")))
        .otherwise(F.try_divide(F.try_divide(F.col("ssb"), d1), F.try_divide(F.col("ssw"), d2)))
    )
    sst = F.col("ssb") + F.col("ssw")
    eta = F.when(sst == F.lit(0.0), F.lit(0.0)).otherwise(F.try_divide(F.col("ssb"), sst))
    out = s.select(
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("k"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        f.alias("_f"), d1.alias("_d1"), d2.alias("_d2"), eta.alias("_eta"),
    )
    out = out.select(
        "k", "n", "valid",
        F.when(F.col("valid"), F.col("_f")).otherwise(F.lit(0.0)).alias("f"),
        F.when(F.col("valid"), f_upper_p("_f", "_d1", "_d2")).otherwise(F.lit(1.0)).alias("p"),
        F.when(F.col("valid"), F.col("_eta")).otherwise(F.lit(0.0)).alias("eta_sq"),
    )
    label = size_label("eta_sq", presets.ETA_SQUARED_THRESHOLDS, ("SMALL", "MEDIUM", "LARGE"))
    verdict = F.when(_sig(F.col("p")), F.lit(f"Significant difference across {group_word}")).otherwise(
        F.lit("No significant difference"))
    return out.select(
        "k", "n", "f", "p", "eta_sq",
        F.when(F.col("valid"), label).otherwise(F.lit("N/A")).alias("eta_label"),
        "valid", verdict.alias("verdict"),
    )


# Correlation and trends ----------------------------------------------------------------


def correlation_test(pairs: DataFrame, x: Column, y: Column, min_rows: int = 3) -> DataFrame:
    """Pearson r, r squared and two-sided p over complete pairs; fewer than ``min_rows`` gives r = 0, p = 1."""
    both = pairs.select(x.cast("double").alias("_x"), y.cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    s = both.agg(F.count(F.lit(1)).alias("n"), pearson_r(F.col("_x"), F.col("_y")).alias("_r"))
    return _correlation_of(s, min_rows)


def _correlation_of(s: DataFrame, min_rows: int = 3) -> DataFrame:
    valid = F.col("n") >= F.lit(min_rows)
    r = F.when(valid, F.col("_r")).otherwise(F.lit(0.0))
    return s.select(
        F.col("n").cast("bigint").alias("n"), r.alias("r"), (r * r).alias("r2"),
        F.when(valid, correlation_p(F.col("_r"), F.col("n"))).otherwise(F.lit(1.0)).alias("p"),
        valid.alias("valid"),
    )


def pearson_test(df: DataFrame, x: str = "price", y: str = "wilson_score") -> DataFrame:
    """Pearson test with strength, direction and verdict labels."""
    return _judged_correlation(correlation_test(df, F.col(x), F.col(y)))


def _judged_correlation(base: DataFrame) -> DataFrame:
    strength = size_label("r", presets.CORRELATION_THRESHOLDS, ("No correlation", "Weak", "Moderate", "Strong"))
    direction = F.when(F.col("r") < F.lit(0.0), F.lit("negative")).when(F.col("r").isNotNull(), F.lit("positive"))
    verdict = F.when(
        _sig(F.col("p")), F.concat_ws(" ", strength, direction, F.lit("correlation"))
    ).otherwise(F.lit("No significant correlation"))
    return base.select("n", "r", "r2", "p", strength.alias("strength"), direction.alias("direction"),
                       "valid", verdict.alias("verdict"))


def known_owner_rows(df: DataFrame) -> DataFrame:
    """Rows with a known owner lower bound, a positive midpoint and a score."""
    return df.where(
        F.coalesce(F.col("owners_min_known"), F.lit(False))
        & (F.col("owners_midpoint") > F.lit(0))
        & F.col("wilson_score").isNotNull()
    )


def log_owner_pearson(df: DataFrame) -> DataFrame:
    """Pearson test of log10 owner midpoint against score on rows with known owners."""
    rows = known_owner_rows(df)
    return correlation_test(rows, F.log10(F.col("owners_midpoint").cast("double")), F.col("wilson_score"))


def spearman_test(df: DataFrame, x: str, y: str, buckets: int | None = None) -> DataFrame:
    """Spearman's rho: Pearson correlation of average ranks (ties share their mean rank).

    The input is read once, into a table of distinct pairs with their counts. Ranks of ``y``
    meet those pairs by value; per value of ``x`` only sums remain, so a common ``x`` never
    gathers its rows. Ranks are centred on their mean, which is known beforehand.
    """
    rows = df.select(F.col(x).alias("x"), F.col(y).alias("y")).where("x is not null and y is not null")
    path = run_folder(df.sparkSession, "pairs")
    rows.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")).write.parquet(path)
    pairs = df.sparkSession.read.parquet(path)

    def centred(value: str) -> DataFrame:
        ranks = value_ranks(pairs, value, buckets=buckets, weight="w")
        return ranks.select(value, "n", "cnt", (F.col("start") + (F.col("cnt") - F.col("n")) / F.lit(2.0) - F.lit(1.0)).alias("r"))

    ry = centred("y").select("y", "r")
    by_x = pairs.join(ry, "y").groupBy("x").agg(
        F.sum(F.col("w") * F.col("r")).alias("sy"), F.sum(F.col("w") * F.col("r") * F.col("r")).alias("syy"))
    sums = by_x.join(centred("x"), "x").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.sum(F.col("r") * F.col("sy")).alias("xy"),
        F.sum(F.col("cnt") * F.col("r") * F.col("r")).alias("xx"), F.sum("syy").alias("yy"))
    rho = F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))
    valid = F.col("n") >= F.lit(3)
    return sums.select("n", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)).alias("_r"), rho.isNull().alias("_flat")).select(
        F.col("n").cast("bigint").alias("n"),
        F.when(~valid, F.lit(0.0)).when(~F.col("_flat"), F.col("_r")).alias("rho"),
        F.when(~valid, F.lit(1.0)).when(~F.col("_flat"), correlation_p(F.col("_r"), F.col("n"))).alias("p"),
        valid.alias("valid"),
    )


def linear_fit(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Least-squares line of y on x with intercept: n, slope, intercept and r squared."""
    both = df.select(x.cast("double").alias("_x"), y.cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    r = pearson_r(F.col("_x"), F.col("_y"))
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        (r * r).alias("r2"),
    )


def linear_trends(df: DataFrame) -> DataFrame:
    """Score trend on price (all rows) and on log10 owner midpoint (rows with known owners)."""
    price = linear_fit(df, F.col("price"), F.col("wilson_score")).select(F.lit("price").alias("fit"), "*")
    owners = linear_fit(known_owner_rows(df), F.log10(F.col("owners_midpoint").cast("double")),
                        F.col("wilson_score")).select(F.lit("log_owners").alias("fit"), "*")
    return price.unionByName(owners)


def trend_points(df: DataFrame, key_cols: Sequence[str] = ("appid",)) -> DataFrame:
    """Scatter points with their fitted values on the whole-table trend lines.

    For each fit of :func:`linear_trends`, every eligible row gets
    ``fitted = intercept + slope * x``. The fits table has two rows and is broadcast.
    """
    price = df.select(*key_cols, F.lit("price").alias("fit"), F.col("price").cast("double").alias("x"),
                      F.col("wilson_score").alias("y"))
    owners = known_owner_rows(df).select(
        *key_cols, F.lit("log_owners").alias("fit"), F.log10(F.col("owners_midpoint").cast("double")).alias("x"),
        F.col("wilson_score").alias("y"))
    points = price.unionByName(owners).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    lines = linear_trends(df).select("fit", "slope", "intercept")
    return join_figures(points, lines, ["fit"], "inner", max_rows=2).select(
        "fit", *key_cols, "x", "y", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"))


def grouped_trend(df: DataFrame, x: str = "price", y: str = "wilson_score", group: str = "price_group",
                  min_total: int = 5) -> DataFrame:
    """One least-squares line per group; no rows at all when fewer than ``min_total`` rows qualify."""
    rows = df.where(F.col(group).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    fits = rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    total = fits.withColumn("_total", F.sum("n").over(_all_rows()))
    return total.where(F.col("_total") >= F.lit(min_total)).drop("_total")


# Shape ---------------------------------------------------------------------------------


def shape_statistics(df: DataFrame, variables: dict[str, Column]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per variable (0 for constant input)."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("variable"), expr.cast("double").alias("value")) for name, expr in variables.items()
    ]))).where(F.col("value").isNotNull())
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, variables))).alias("variable"))
    m = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("value").alias("g1"), F.kurtosis("value").alias("g2"),
        F.var_pop("value").alias("m2"),
    )
    m = names.join(m, "variable", "left").fillna(0, ["n"])  # a variable without values keeps its row
    n = F.col("n").cast("double")
    const = F.col("m2") == F.lit(0.0)
    skew = F.when(F.col("n") < F.lit(3), F.lit(None)).when(const, F.lit(0.0)).otherwise(
        F.col("g1") * F.sqrt(n * (n - F.lit(1.0))) / (n - F.lit(2.0)))
    kurt = F.when(F.col("n") < F.lit(4), F.lit(None)).when(const, F.lit(0.0)).otherwise(
        ((n + F.lit(1.0)) * F.col("g2") + F.lit(6.0)) * (n - F.lit(1.0)) / ((n - F.lit(2.0)) * (n - F.lit(3.0))))
    return m.select("variable", F.col("n").cast("bigint").alias("n"),
                    skew.cast("double").alias("skewness"), kurt.cast("double").alias("kurtosis"))


# Collinearity ----------------------------------------------------------------------------


def gram_entries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uncentred cross products ``sum(x_i * x_j)`` for ``j <= i`` as ``(i, j, g)`` rows.

    Rows are counted per distinct value vector first (a map-side combined aggregate), and
    only the distinct vectors are expanded into their ``k (k + 1) / 2`` products.
    """
    vec = F.array(*[quoted(c).cast("double") for c in columns])
    vectors = df.select(vec.alias("_v")).groupBy("_v").agg(F.count(F.lit(1)).alias("_rows"))
    cells = vectors.select(
        "_rows", "_v", F.posexplode("_v").alias("i", "vi")
    ).select(
        "i", "_rows", "vi", F.posexplode(F.slice("_v", 1, F.col("i") + F.lit(1))).alias("j", "vj")
    )
    return cells.groupBy("i", "j").agg(F.sum(F.col("vi") * F.col("vj") * F.col("_rows")).alias("g"))


def _vif_from_gram(k: int, tags: list[str], rel_tol: float = 1e-9):
    def run(batches):
        for pdf in batches:
            g = np.zeros((k, k))
            for cells in pdf["cells"]:
                for cell in cells:
                    v = 0.0 if cell["g"] is None or pd.isna(cell["g"]) else float(cell["g"])
                    g[cell["i"], cell["j"]] = g[cell["j"], cell["i"]] = v
            out = []
            for i in range(k):
                gii = g[i, i]
                if gii <= 0.0:
                    out.append((tags[i], None))
                    continue
                others = [j for j in range(k) if j != i]
                a = g[np.ix_(others, others)]
                c = g[others, i]
                coef = np.linalg.lstsq(a, c, rcond=None)[0]
                rss = gii - float(c @ coef)
                out.append((tags[i], float("inf") if rss <= rel_tol * gii else gii / rss))
            yield pd.DataFrame(out, columns=["tag", "vif"])
    return run


def variance_inflation(df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Variance inflation factor of each tag indicator on the others, without an intercept.

    ``R2_i`` is uncentred; VIF is +Infinity for an exact linear combination and NULL for an
    all-zero indicator. Spark builds the k x k Gram matrix; only that matrix (bounded by the
    number of tags) is gathered into one row and solved in one small Python task.
    """
    cols = indicator_columns(df)
    tags = [tag_name(c) for c in cols]
    complete = df
    for c in cols:
        complete = complete.where(quoted(c).isNotNull())
    gram = gram_entries(complete, cols).agg(F.collect_list(F.struct("i", "j", "g")).alias("cells"))
    vifs = gram.mapInPandas(_vif_from_gram(len(cols), tags), "tag string, vif double")
    w = Window.orderBy(F.col("vif").desc_nulls_last(), F.col("tag").asc())
    return vifs.select("tag", "vif", F.coalesce(F.col("vif") > F.lit(threshold), F.lit(False)).alias("flagged"),
                       F.row_number().over(w).cast("int").alias("rank"))


# Bootstrap -------------------------------------------------------------------------------


def _poisson_one(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the CDF (support capped where P < 1e-9)."""
    import math

    cdf, acc, term = [], 0.0, math.exp(-1.0)
    for k in range(12):
        acc += term
        cdf.append(acc)
        term /= (k + 1)
    expr = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_mean_interval(df: DataFrame, value: str = "wilson_score", group: str = "price_group",
                            level: float = 0.95, replicates: int = 1000, seed: int | None = None,
                            cells: int = 4096) -> DataFrame:
    """Percentile bootstrap interval of each group's mean (Poisson bootstrap).

    Rows are first dealt at random into ``cells`` sums and counts per group. Each cell gets
    an independent Poisson(1) weight per replicate. The spread of the replicate means has the
    same expectation as with single rows and varies by about ``1 / sqrt(2 * cells)``, while
    the work no longer grows with rows times replicates.
    """
    # The row id depends on the row's place alone, so a repeated task deals alike.
    rows = df.select(group, value, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(cells)).alias("_cell"))
    rows = rows.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    exact = rows.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(value).alias("mean"))
    dealt = rows.groupBy(group, "_cell").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    rep = dealt.select(group, "_sum", "_n", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("_rep"))
    # Draw the uniform once per (cell, replicate) and invert the CDF on that column: the draw
    # must not be repeated inside the comparison chain, where each copy would advance its own
    # generator and the weights would no longer be Poisson.
    rep = rep.withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    rep = rep.withColumn("_w", _poisson_one(F.col("_u")))
    means = rep.where(F.col("_w") > F.lit(0)).groupBy(group, "_rep").agg(
        (F.sum(F.col("_w") * F.col("_sum")) / F.sum(F.col("_w") * F.col("_n"))).alias("_m"))
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    ci = means.groupBy(group).agg(F.percentile(F.col("_m"), F.array(F.lit(lo), F.lit(hi))).alias("_q"))
    return exact.join(ci, group, "left").select(
        group, "n", "mean", F.get(F.col("_q"), 0).alias("ci_low"), F.get(F.col("_q"), 1).alias("ci_high"))


# Report tables ---------------------------------------------------------------------------


def test_summary(df: DataFrame, tier: Column) -> DataFrame:
    """Four-row verification table: t-test, correlation and the two ANOVAs, with effect sizes.

    All four come from one table of moments per free flag, price band and popularity tier.
    """
    cells = cell_moments(df, {"is_free": F.col("is_free"), "band": F.col("price_group"), "tier": tier})
    by_flag = pooled_moments(cells, "is_free")
    side = lambda flag, name: [
        F.coalesce(F.max(F.when(F.col("_g") == F.lit(flag), F.col("n"))), F.lit(0)).alias(f"n_{name}"),
        *[F.max(F.when(F.col("_g") == F.lit(flag), F.col(c))).alias(f"{c}_{name}") for c in ("mean", "var")],
    ]
    paid_and_free = by_flag.agg(*side(0, "a"), *side(1, "b"))
    welch = _welch_of(paid_and_free)
    d = _cohens_d_of(paid_and_free)
    t1 = welch.select(F.lit(1).alias("_k"), "t", "p", "verdict").join(d.select(F.lit(1).alias("_k"), "d"), "_k")
    row1 = t1.select(
        F.lit(1).alias("position"), F.lit("Welch's T-test").alias("test"), F.lit("Free vs Paid").alias("comparison"),
        F.col("t").alias("statistic"), F.col("p").alias("p_value"), F.lit("Cohen's d").alias("effect_name"),
        F.col("d").alias("effect_size"), F.col("verdict").alias("interpretation"))
    pr = _judged_correlation(_correlation_of(pooled_correlation(cells)))
    row2 = pr.select(
        F.lit(2).alias("position"), F.lit("Pearson Correlation").alias("test"),
        F.lit("Price vs Wilson Score").alias("comparison"), F.col("r").alias("statistic"), F.col("p").alias("p_value"),
        F.lit("r^2").alias("effect_name"), F.col("r2").alias("effect_size"), F.col("verdict").alias("interpretation"))
    band = _anova_of(pooled_moments(cells, "band"), "groups")
    row3 = band.select(
        F.lit(3).alias("position"), F.lit("One-way ANOVA (Price)").alias("test"), F.lit("Price groups").alias("comparison"),
        F.col("f").alias("statistic"), F.col("p").alias("p_value"), F.lit("eta^2").alias("effect_name"),
        F.col("eta_sq").alias("effect_size"), F.col("verdict").alias("interpretation"))
    pop = _anova_of(pooled_moments(cells, "tier"), "tiers")
    row4 = pop.select(
        F.lit(4).alias("position"), F.lit("One-way ANOVA (Popularity)").alias("test"),
        F.lit("Popularity tiers").alias("comparison"), F.col("f").alias("statistic"), F.col("p").alias("p_value"),
        F.lit("eta^2").alias("effect_name"), F.col("eta_sq").alias("effect_size"),
        F.col("verdict").alias("interpretation"))
    return row1.unionByName(row2).unionByName(row3).unionByName(row4)


def year_overview(df: DataFrame, year: int, min_corr: int = 3, min_fit: int = 5) -> DataFrame:
    """Headline figures of one release year plus the price-score correlation and trend line."""
    rows = df.where(F.col("year") == F.lit(year))
    both = F.col("price").isNotNull() & F.col("wilson_score").isNotNull()
    px, py = F.when(both, F.col("price")), F.when(both, F.col("wilson_score"))
    s = rows.agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.avg("price"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.avg("wilson_score"), F.lit(0.0)).alias("avg_wilson"),
        F.coalesce(F.sum(F.col("positive_ratings") + F.col("negative_ratings")), F.lit(0)).cast("bigint").alias("total_votes"),
        F.count_if(both).alias("_pairs"),
        pearson_r(px, py).alias("_r"),
        F.regr_slope(py, px).alias("_slope"),
        F.regr_intercept(py, px).alias("_intercept"),
    )
    return s.select(
        F.lit(year).cast("bigint").alias("year"), F.col("games").cast("bigint").alias("games"),
        "avg_price", "avg_wilson", "total_votes",
        F.when(F.col("_pairs") >= F.lit(min_corr), F.col("_r")).alias("r"),
        F.when(F.col("_pairs") >= F.lit(min_fit), F.col("_slope")).alias("slope"),
        F.when(F.col("_pairs") >= F.lit(min_fit), F.col("_intercept")).alias("intercept"),
    )
