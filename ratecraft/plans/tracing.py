"""Where each crawled app went: dropped at one step of integration or curation, or published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.cleaning import parse_release_date, to_number
from ratecraft.session import read_table, run_folder
from ratecraft.sources.files import write_parquet
from ratecraft.sources.landed import ingest_detail_responses, ingest_listing_pages

log = logging.getLogger(__name__)


def app_outcomes(listing: DataFrame, requested: DataFrame, details: DataFrame) -> DataFrame:
    """``appid``, ``name`` and ``outcome`` of every app listed or requested.

    ``listing`` and ``details`` hold one row per app, ``requested`` the ids asked for, repeats
    allowed. The outcome is the first step that an app did not pass, in the order in which
    integration and curation apply them.
    """
    ours = listing.select("appid", "name", "positive", "negative", "initialprice", F.lit(True).alias("listed"))
    asked = requested.where("appid is not null").select("appid").distinct().withColumn("asked", F.lit(True))
    found = details.select("appid", parse_release_date("release_date_text").alias("released"), F.lit(True).alias("answered"))
    votes = F.col("positive") + F.col("negative")
    in_period = F.year("released").between(presets.PERIOD_FIRST_YEAR, presets.PERIOD_LAST_YEAR)
    outcome = (
        F.when(F.col("listed").isNull(), "not_listed")
        .when(F.col("appid") < F.lit(presets.MIN_APP_ID), "below_minimum")
        .when(F.col("asked").isNull(), "not_requested")
        .when(F.col("answered").isNull(), "no_valid_detail")
        .when(F.col("released").isNull(), "no_release_date")
        .when(~in_period, "outside_period")
        .when(to_number("initialprice").isNull(), "quarantined")
        .when(votes > F.lit(presets.MIN_VOTES_EXCLUSIVE), "published")
        .otherwise("too_few_votes")
    )
    return ours.join(asked, "appid", "full").join(found, "appid", "left").select("appid", "name", outcome.alias("outcome"))


def trace_app_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Trace every crawled app, write the trace and log the number of apps per outcome."""
    responses, out = read_table(spark, base, "detail_responses"), run_folder(spark, "app_outcomes") + "/trace"
    listing = ingest_listing_pages(read_table(spark, base, "listing_pages"))
    write_parquet(app_outcomes(listing, responses, ingest_detail_responses(responses)), out)
    traced = spark.read.parquet(out)
    for row in traced.groupBy("outcome").count().orderBy("outcome").collect():
        log.info("apps %s: %d", row["outcome"], row["count"])
    return traced
