"""Distribution tails and quantiles as column expressions.

Spark SQL has no beta, gamma or error function, so these call the static special
functions of Apache Commons Math (bundled with Spark) through ``try_reflect``. They are
meant for aggregated rows (one per test or group), never for item-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.functions.cleaning import ColumnOrName, _col

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).try_cast("double")


def regularized_beta(x: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Regularised incomplete beta function ``I(x; a, b)``; NULL when any argument is NULL."""
    xc, ac, bc = _col(x), _col(a), _col(b)
    return F.when(
        xc.isNotNull() & ac.isNotNull() & bc.isNotNull(),
        _reflect_double(_BETA, "regularizedBeta", xc, ac, bc),
    )


def t_two_sided_p(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Two-sided Student-t tail ``I(df/(df+t^2); df/2, 1/2)``."""
    tc, dfc = _col(t).cast("double"), _col(df).cast("double")
    return regularized_beta(dfc / (dfc + tc * tc), dfc / F.lit(2.0), F.lit(0.5))


def f_upper_p(f: ColumnOrName, d1: ColumnOrName, d2: ColumnOrName) -> Column:
    """Upper tail of the F distribution ``I(d2/(d2+d1 F); d2/2, d1/2)``; 0 for an infinite F."""
    fc, d1c, d2c = _col(f).cast("double"), _col(d1).cast("double"), _col(d2).cast("double")
    x = F.when(fc == F.lit(float("inf")), F.lit(0.0)).otherwise(d2c / (d2c + d1c * fc))
    return regularized_beta(x, d2c / F.lit(2.0), d1c / F.lit(2.0))


def correlation_p(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Two-sided p-value of a correlation ``r`` on ``n`` pairs: ``I(1 - r^2; (n-2)/2, 1/2)``."""
    rc, nc = _col(r).cast("double"), _col(n).cast("double")
    one_minus = F.greatest(F.lit(0.0), F.lit(1.0) - rc * rc)
    return regularized_beta(one_minus, (nc - F.lit(2.0)) / F.lit(2.0), F.lit(0.5))


def t_quantile_two_sided(level: ColumnOrName, df: ColumnOrName, iterations: int = 64) -> Column:
    """Quantile ``1 - (1 - level)/2`` of Student's t with ``df`` degrees of freedom.

    Solves ``I(x; df/2, 1/2) = 1 - level`` for ``x`` by bisection on (0, 1), then returns
    ``sqrt(df (1 - x) / x)``. The two-sided tail is increasing in ``x``.
    """
    lvl, dfc = _col(level).cast("double"), _col(df).cast("double")
    alpha = F.lit(1.0) - lvl
    init = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
        tail = _reflect_double(_BETA, "regularizedBeta", mid, dfc / F.lit(2.0), F.lit(0.5))
        return F.when(
            tail < alpha, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    bracket = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step)
    x = (bracket["lo"] + bracket["hi"]) / F.lit(2.0)
    return F.when(dfc > F.lit(0.0), F.sqrt(dfc * (F.lit(1.0) - x) / x))


def normal_quantile(p: ColumnOrName) -> Column:
    """Standard normal quantile ``sqrt(2) * erfinv(2p - 1)`` for ``0 < p < 1``."""
    pc = _col(p).cast("double")
    return F.sqrt(F.lit(2.0)) * _reflect_double(_ERF, "erfInv", F.lit(2.0) * pc - F.lit(1.0))


def normal_cdf(z: ColumnOrName) -> Column:
    """Standard normal CDF ``erfc(-z / sqrt(2)) / 2``."""
    zc = _col(z).cast("double")
    return _reflect_double(_ERF, "erfc", -zc / F.sqrt(F.lit(2.0))) / F.lit(2.0)
