"""Every rule fails on an injected fault; results ignore partitioning; plans stay scalable."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import inference, ordering, profiling, quality, rollups
from ratecraft.plans import reports
from tests.compare import normalise


def catalog(spark, folder):
    return spark.read.parquet(os.path.join(folder, "catalog_snapshot.parquet"))


@pytest.fixture(scope="module")
def clean_row(spark, sf0001):
    df = catalog(spark, sf0001)
    rules = quality.catalog_rules(df)
    bad = F.lit(False)
    for pred in rules.values():
        bad = bad | F.coalesce(pred, F.lit(False))
    known = F.col("owners_min").isNotNull() & (F.size("genres") > F.lit(0))
    return df.where(~bad & known).orderBy("appid").limit(1).cache()


def violations(df):
    return {r["rule"]: r["violations"] for r in quality.validate_catalog(df).collect()}


def faults() -> dict:
    return {
        "id_name_present": {"name": F.lit(None).cast("string")},
        "price_non_negative": {"price": F.lit(-1.0)},
        "ratio_in_range": {"rating_ratio": F.lit(1.5)},
        "score_in_range": {"wilson_score": F.lit(-0.1)},
        "year_in_window": {"year": F.lit(2030).cast("bigint")},
        "min_votes": {"positive_ratings": F.lit(10).cast("bigint"), "negative_ratings": F.lit(5).cast("bigint")},
        "year_matches_date": {"year": F.year("release_date").cast("bigint") + F.lit(1)},
        "free_zero_price": {"is_free": F.lit(1).cast("bigint"), "price": F.lit(5.0)},
        "paid_positive_price": {"is_free": F.lit(0).cast("bigint"), "price": F.lit(0.0)},
        "censored_bound_null": {"owners_min_known": F.lit(False), "owners_min": F.lit(10).cast("bigint")},
        "min_le_max": {"owners_min": F.col("owners_max") + F.lit(1)},
        "midpoint_consistent": {"owners_midpoint": F.col("owners_midpoint") + F.lit(1)},
        "discount_range": {"discount": F.lit(150).cast("bigint")},
        "band_domain": {"price_group": F.lit("cheap")},
        # A made-up over-long name.
        "name_length": {"name": F.lit("x" * 300)},
        "indicators_binary": {"genre_action": F.lit(2).cast("bigint")},
        "indicators_match_tags": {"genres": F.array().cast("array<string>")},
    }


def test_clean_row_passes_every_rule(clean_row):
    assert clean_row.count() == 1
    assert all(v == 0 for v in violations(clean_row).values())


RULES = ["id_name_present", "price_non_negative", "ratio_in_range", "score_in_range", "year_in_window",
         "min_votes", "year_matches_date", "free_zero_price", "paid_positive_price", "censored_bound_null",
         "min_le_max", "midpoint_consistent", "discount_range", "band_domain", "name_length",
         "indicators_binary", "indicators_match_tags"]


@pytest.mark.parametrize("rule", RULES)
def test_rule_fails_on_injected_fault(clean_row, rule):
    faulty = clean_row.withColumns(faults()[rule])
    if rule == "indicators_match_tags":
        assert clean_row.first()["genres"], "the clean row must carry a tag"
    assert violations(faulty.unionByName(clean_row))[rule] >= 1


def test_duplicate_id_fails_uniqueness(clean_row):
    assert violations(clean_row.unionByName(clean_row))["unique_appid"] == 1


def test_audit_reports_injected_faults(spark, clean_row):
    faulty = clean_row.withColumns({"is_free": F.lit(1).cast("bigint"), "price": F.lit(5.0)})
    contract = spark.createDataFrame([], "column_name string, dtype string, source string, storage string, "
                                         "description string, rule string")
    found = {r["check_name"]: r for r in quality.audit(faulty, contract).collect()}
    assert found["free_but_priced"]["count"] == 1


REPARTITIONED = {
    "tag_performance": lambda df: rollups.tag_performance(df, 5),
    "tag_cooccurrence": rollups.tag_cooccurrence,
    "developer_leaderboard": lambda df: rollups.group_leaderboard(df, "developer", 3, 20),
    "describe": lambda df: profiling.describe(df, ["price", "wilson_score", "ccu"]),
    "box_summary": lambda df: ordering.box_summary(df, "wilson_score", ["price_group"]),
    "spearman": lambda df: inference.spearman_test(inference.known_owner_rows(df), "owners_midpoint", "wilson_score"),
    "anova": lambda df: inference.one_way_anova(df.where(F.col("wilson_score").isNotNull()), "wilson_score", "price_group"),
    "fingerprint": quality.table_fingerprint,
    "ranked": lambda df: ordering.ranked_rows(df.select("appid", "wilson_score"), [("wilson_score", True), ("appid", False)]),
}


@pytest.mark.parametrize("name", sorted(REPARTITIONED))
def test_results_ignore_partitioning(spark, sf001, name):
    df = catalog(spark, sf001)
    shuffled = df.repartition(13).orderBy(F.rand(7)).repartition(5)
    job = REPARTITIONED[name]
    assert normalise(job(df).toPandas(), 9) == normalise(job(shuffled).toPandas(), 9)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dashboard_filters_reach_the_scan(spark, sf001):
    plan = plan_text(reports.filter_catalog(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "In(year" in pushed[0] and "GreaterThanOrEqual(price" in pushed[0]


@pytest.mark.parametrize("name", ["tag_performance", "tag_cooccurrence", "ranked_catalog", "density_curves",
                                  "validate_catalog", "spearman_owners_score", "describe_numeric"])
def test_item_rows_never_pass_through_python(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_group_figures_are_broadcast_when_bounded(spark, sf001):
    plan = plan_text(reports.box_summary_by_tier(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_curation_gate_stops_publishing(spark, sf0001, tmp_path):
    from ratecraft.plans import curation

    raw = spark.read.parquet(os.path.join(sf0001, "raw_games.parquet"))
    # Made-up fault: every list price becomes 1,500.00 (150,000 cents), above the gate's ceiling.
    faulty = raw.withColumn("initialprice", F.lit("150000"))
    curated = curation.curate_rows(curation.typed_raw_games(faulty), dedupe=True)
    with pytest.raises(curation.CurationGateError):
        curation.publish(curated, str(tmp_path / "run"))
    assert not (tmp_path / "run" / "catalog").exists()


def test_curation_publishes_sorted_indicators(spark, sf0001, tmp_path):
    from ratecraft.plans import curation

    raw = spark.read.parquet(os.path.join(sf0001, "raw_games.parquet"))
    published = curation.publish(curation.curate_rows(curation.typed_raw_games(raw), dedupe=True), str(tmp_path / "ok"))
    indicators = [c for c in published.columns if c.startswith("genre_")]
    assert indicators == sorted(indicators) and len(indicators) >= 22
    assert published.columns[:20] == list(curation.presets.CURATED_CORE_COLUMNS)
    checks = violations(published)
    assert checks["unique_appid"] == 0 and checks["indicators_match_tags"] == 0 and checks["indicators_binary"] == 0
