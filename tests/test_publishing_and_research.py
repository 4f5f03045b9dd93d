"""Publication, refresh, CSV distribution and research reports, by their laws and on small rows."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators import distributions
from ratecraft.operators.quality import validate_catalog
from ratecraft.operators.regression import least_squares
from ratecraft.plans import integration, reports, research
from ratecraft.session import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_source_agreement_against_plain_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    listing = {r.appid: r for r in integration.ingest_listing_job(spark, base).collect()}
    pairs = [(listing[d.appid], d) for d in integration.ingest_detail_job(spark, base).collect() if d.appid in listing]

    def kind(a, b):
        if not a or not b:
            return "listing_only" if a else "detail_only" if b else "neither"
        return "same" if a == b else "case_only" if a.upper() == b.upper() else "different"

    found = {r.field: r.asDict() for r in integration.source_agreement_job(spark, base).collect()}
    for field, theirs in (("name", "store_name"), ("developer", "developer"), ("publisher", "publisher")):
        counts = Counter(kind(a[field], b[theirs]) for a, b in pairs)
        kinds = ("same", "case_only", "different", "listing_only", "detail_only", "neither")
        assert found[field] == {"field": field, "apps": len(pairs), **{k: counts[k] for k in kinds}}


def test_price_history_intervals(spark):
    # Responses made up for the test: two days at one price, a sale, then the first price again.
    body = '{"7": {"success": true, "data": {"name": "x", "price_overview": {"initial": 1000, "final": %d, "discount_percent": %d}}}}'
    at = lambda day, hour: datetime.datetime(2026, 2, day, hour)
    rows = [(7, 200, at(1, 1), body % (1000, 0)), (7, 200, at(1, 9), body % (1000, 0)), (7, 200, at(2, 1), body % (1000, 0)),
            (7, 500, at(2, 2), None), (7, 200, at(2, 3), body % (500, 50)), (7, 200, at(3, 1), body % (1000, 0)), (7, 200, at(3, 1), body % (1000, 0))]
    frame = spark.createDataFrame(rows, "appid long, status int, fetched_at timestamp, payload string")
    found = [tuple(r)[1:] for r in research.price_history(frame).orderBy("valid_from").collect()]
    assert found == [(at(1, 1), at(2, 3), 10.0, 10.0, 0, 3), (at(2, 3), at(3, 1), 10.0, 5.0, 50, 1), (at(3, 1), None, 10.0, 10.0, 0, 1)]


def test_least_squares_agrees_with_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.random((60, 2))
    y = 1 + 2 * x[:, 0] - x[:, 1] + 0.1 * rng.random(60)
    frame = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)] + [(None, 1.0, 1.0)], "a double, b double, y double")
    found = least_squares(frame, {"a": F.col("a"), "b": F.col("b"), "both": F.col("a") + F.col("b")}, F.col("y")).orderBy("position").collect()
    design = np.column_stack([np.ones(60), x])
    assert [r.coefficient for r in found[:3]] == pytest.approx(np.linalg.lstsq(design, y, rcond=None)[0].tolist())
    assert found[3].coefficient is None and {r.n for r in found} == {60}


def test_normality_over_all_rows_agrees_with_the_sampled_test(spark):
    values = np.random.default_rng(3).normal(5, 2, 500).round(1)  # with ties
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    found = distributions.normality_all_rows(frame, {"v": F.col("v"), "none": F.lit(None).cast("double"), "flat": F.lit(1.0)}, span=7).collect()
    by_name = {r.variable: r for r in found}
    assert (by_name["v"].w, by_name["v"].p) == pytest.approx(distributions._shapiro_wilk(values), abs=1e-8)
    assert (by_name["none"].n, by_name["none"].w, by_name["flat"].n, by_name["flat"].p) == (0, None, 500, None)


def test_tag_trends_and_owner_counts(spark, sf0001):
    trends = research.tag_trend_forecast(spark, sf0001).toPandas()
    assert trends[["item_share", "vote_share"]].to_numpy().min() >= 0 and trends[["item_share", "vote_share"]].to_numpy().max() <= 1
    assert trends[trends.is_forecast].groupby("tag").size().eq(1).all()
    counts = reports.owner_range_counts(spark, sf0001).toPandas()
    raw = read_table(spark, sf0001, "raw_games").distinct().where("owners is not null")
    assert counts["items"].sum() == raw.count()
