"""Predict how new releases will be received from what is known when they appear."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.catalog import indicator_columns, quoted, tag_name
from ratecraft.operators.regression import least_squares
from ratecraft.session import read_table, run_folder
from ratecraft.sources.files import write_parquet

log = logging.getLogger(__name__)

NEW_SINCE = datetime.date(2026, 1, 1)


def release_terms(catalog: DataFrame, plain: bool = False) -> dict[str, Column]:
    """Price and tags, NULL as 0; unless ``plain``, the logarithm of the price as well."""
    price = F.coalesce(F.col("price"), F.lit(0.0))
    terms = {"price": price} if plain else {"price": price, "log_price": F.log1p(F.greatest(price, F.lit(0.0)))}
    return terms | {tag_name(c): F.coalesce(quoted(c), F.lit(0)) for c in sorted(indicator_columns(catalog))}


def fit_score(past: DataFrame, plain: bool = False) -> DataFrame:
    """``term`` and ``coefficient`` of the score; the mean alone if there are too few rows for more."""
    fit = least_squares(past, release_terms(past, plain), F.col("wilson_score")).select("term", "coefficient")
    mean = past.agg(F.lit("mean").alias("term"), F.avg("wilson_score").alias("coefficient"))
    return fit.unionByName(mean)


def predicted(catalog: DataFrame, fitted: DataFrame, plain: bool = False) -> Column:
    """The score that a fitted table predicts for rows of ``catalog``, within 0 and 1."""
    known = {r["term"]: r["coefficient"] for r in fitted.collect()}  # one row per term
    if known.get("intercept") is None:
        return F.lit(known.get("mean")).cast("double")
    value = F.lit(known["intercept"])
    for name, term in release_terms(catalog, plain).items():
        if known.get(name) is not None:
            value = value + F.lit(known[name]) * term
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))


def predict_new_releases(spark: SparkSession, base: str, since: datetime.date = NEW_SINCE) -> DataFrame:
    """Fit the Wilson score on earlier releases and predict it for those from ``since`` on.

    Writes the fitted terms (``predictor``, for :func:`predicted` on later releases) and the root
    mean squared errors (``errors``) beside those of the mean and of plain least squares.
    """
    catalog, folder = read_table(spark, base, "catalog_snapshot"), run_folder(spark, "score_prediction")
    past, new = catalog.where(F.col("release_date") < F.lit(since)), catalog.where(F.col("release_date") >= F.lit(since))
    write_parquet(fit_score(past), f"{folder}/predictor")
    fitted = spark.read.parquet(f"{folder}/predictor")
    ways = {
        "predictor": predicted(new, fitted),
        "mean": predicted(new, fitted.where("term = 'mean'")),
        "least_squares": predicted(new, fit_score(past, plain=True), plain=True),
    }
    error = lambda way: F.sqrt(F.avg(F.pow(way - F.col("wilson_score"), F.lit(2))))
    write_parquet(new.agg(*[error(way).alias(name) for name, way in ways.items()]), f"{folder}/errors")
    log.info("root mean squared errors: %s", spark.read.parquet(f"{folder}/errors").first().asDict())
    return new.select("appid", "wilson_score", ways["predictor"].alias("predicted_score"))
