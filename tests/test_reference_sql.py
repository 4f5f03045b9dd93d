"""Every report that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from ratecraft.plans import curation, exports, integration, reports
from ratecraft.plans.reference_sql import QUERIES
from ratecraft.streaming import crawl_health, detail_stream, listing_stream
from tests.compare import assert_same

JOBS = {
    "untagged_count": reports.untagged_count,
    "metric_long_format": reports.metric_long_format,
    "score_divergence": reports.score_divergence,
    "price_histogram": reports.price_histogram,
    "box_summary_by_tier": reports.box_summary_by_tier,
    "box_summary_by_free_flag": reports.box_summary_by_free_flag,
    "curated_price_box": reports.curated_price_box,
    "raw_price_box": reports.raw_price_box,
    "density_curves": reports.density_curves,
    "filter_catalog": reports.filter_catalog,
    "search_catalog_names": reports.search_catalog_names,
    "ranked_catalog": reports.ranked_catalog,
    "ingest_listing_pages": integration.ingest_listing_job,
    "ingest_detail_responses": integration.ingest_detail_job,
    "unmatched_detail_ids": integration.unmatched_detail_job,
    "build_raw_catalog": integration.build_raw_catalog_job,
    "curate_catalog": curation.curate_catalog_job,
    "curate_from_landed": curation.curate_from_landed_job,
    "repair_catalog_types": curation.repair_catalog_job,
    "export_filtered_catalog": exports.export_filtered_catalog,
    "catalog_csv_roundtrip": exports.catalog_csv_roundtrip,
    "export_search_results": exports.export_search_results,
    "missingness_report": reports.missingness_report,
    "missingness_classes": reports.missingness_classes,
    "playtime_zero_inflation": reports.playtime_zero_inflation,
    "small_sample_items": reports.small_sample_items,
    "retention_funnel": reports.retention_funnel,
    "distinct_domains": reports.distinct_domains,
    "kpi_summary": reports.kpi_summary,
    "items_per_year": reports.items_per_year,
    "top_developers_by_count": reports.top_developers_by_count,
    "describe_numeric": reports.describe_numeric,
    "column_ranges": reports.column_ranges,
    "tag_counts": reports.tag_counts,
    "tag_performance": reports.tag_performance,
    "filtered_tag_performance": reports.filtered_tag_performance,
    "price_band_summary": reports.price_band_summary,
    "developer_leaderboard": reports.developer_leaderboard,
    "leaderboard_shares": reports.leaderboard_shares,
    "tag_cooccurrence": reports.tag_cooccurrence,
    "crawl_health_windows": crawl_health.crawl_health_job,
    "stream_listing_ingest": listing_stream.stream_listing_job,
    "stream_detail_ingest": detail_stream.stream_detail_job,
    "validate_catalog": reports.validate_catalog,
    "audit_catalog": reports.audit_catalog,
    "data_dictionary": reports.data_dictionary,
    "column_profile": reports.column_profile,
    "schema_conformance": reports.schema_conformance,
    "welch_paid_vs_free": reports.welch_paid_vs_free,
    "cohens_d_paid_vs_free": reports.cohens_d_paid_vs_free,
    "mean_ci_by_band": reports.mean_ci_by_band,
    "mean_ci_free_paid": reports.mean_ci_free_paid,
    "anova_by_price_band": reports.anova_by_price_band,
    "anova_by_popularity_tier": reports.anova_by_popularity_tier,
    "pearson_price_score": reports.pearson_price_score,
    "log_owners_pearson": reports.log_owners_pearson,
    "spearman_owners_score": reports.spearman_owners_score,
    "linear_trends": reports.linear_trends,
    "trend_by_price_band": reports.trend_by_price_band,
    "shape_statistics": reports.shape_statistics,
    "test_summary": reports.test_summary,
    "drilldown_year_overview": reports.drilldown_year_overview,
    "tag_vif": reports.tag_vif,
    "box_summary_by_band": reports.box_summary_by_band,
    "describe_score_free_paid": reports.describe_score_free_paid,
    "score_histograms": reports.score_histograms,
    "variable_histograms": reports.variable_histograms,
    "price_histogram_under_60": reports.price_histogram_under_60,
    "describe_raw_prices": reports.describe_raw_prices,
    "raw_preview": reports.raw_preview,
    "median_playtime_by_year": reports.median_playtime_by_year,
    "ratio_score_points": reports.ratio_score_points,
}


def test_every_statement_has_a_job():
    assert set(QUERIES) <= set(JOBS), sorted(set(QUERIES) - set(JOBS))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), QUERIES[name], sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), QUERIES[name], odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_at_smallest_scale(spark, sf0001, name):
    assert_same(JOBS[name](spark, sf0001), QUERIES[name], sf0001)
