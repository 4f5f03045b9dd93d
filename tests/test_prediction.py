"""Predicted scores of new releases: accuracy, what they may depend on, and awkward tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratecraft.plans import prediction
from ratecraft.session import read_table


def test_error_is_near_that_of_simple_predictors(spark, sf001):
    catalog = read_table(spark, sf001, "catalog_snapshot").toPandas()
    is_new = np.array([d is not None and d >= prediction.NEW_SINCE for d in catalog["release_date"]])
    tags = [c for c in catalog if c.startswith("genre_")]
    design = np.column_stack([np.ones(len(catalog)), catalog[["price", *tags]].fillna(0).to_numpy(float)])
    score = catalog["wilson_score"].to_numpy(float)
    line = design[is_new] @ np.linalg.lstsq(design[~is_new], score[~is_new], rcond=None)[0]
    error = lambda guess: np.sqrt(np.mean((guess - score[is_new]) ** 2))
    found = prediction.predict_new_releases(spark, sf001).toPandas()
    assert len(found) == is_new.sum() and found["predicted_score"].between(0, 1).all()
    own = np.sqrt(np.mean((found["predicted_score"] - found["wilson_score"]) ** 2))
    assert own <= 1.05 * error(line) and own <= 1.05 * error(score[~is_new].mean())


def test_new_scores_change_no_prediction_and_few_rows_give_the_mean(spark, sf0001, tmp_path):
    catalog = read_table(spark, sf0001, "catalog_snapshot")
    new = F.col("release_date") >= F.lit(prediction.NEW_SINCE)
    few = catalog.where(~new).orderBy("appid").limit(3).union(catalog.where(new))
    tables = {
        "given": catalog, "few": few, "none": catalog.where(new),
        "changed": catalog.withColumns({c: F.when(~new, F.col(c)) for c in ("wilson_score", "rating_ratio", "ccu", "owners_max", "positive_ratings")}),
    }
    found = {}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / name / "catalog_snapshot.parquet"))
        found[name] = sorted((r.appid, r.predicted_score) for r in prediction.predict_new_releases(spark, str(tmp_path / name)).collect())
    assert [a for a, _ in found["given"]] == [a for a, _ in found["changed"]]
    assert np.allclose([s for _, s in found["given"]], [s for _, s in found["changed"]])
    assert len({s for _, s in found["few"]}) == 1 and {s for _, s in found["none"]} == {None}
