"""Versioned tables, files without declared types, and how landed records are chosen."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ratecraft.operators import distributions, inference, ordering, profiling
from ratecraft.plans import integration, reports
from ratecraft.session import read_table
from ratecraft.sources import files, landed, versions
from tests.test_faults_and_plans import plan_text


def test_readers_follow_complete_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    with pytest.raises(LookupError):
        versions.read_version(spark, root)
    assert versions.publish_version(spark.range(3), root) == 1
    before = versions.read_version(spark, root)
    with pytest.raises(Exception):  # the run stops while it writes its data
        versions.publish_version(spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id")), root)
    assert versions.current_version(spark, root) == 1 and versions.read_version(spark, root).count() == 3
    assert versions.publish_version(spark.range(7), root) == 2
    assert versions.read_version(spark, root).count() == 7
    assert before.count() == 3 and versions.read_version(spark, root, 1).count() == 3
    with pytest.raises(LookupError):
        versions.read_version(spark, root, 9)


def test_raw_catalog_is_replaced(spark, sf0001):
    first = integration.build_raw_catalog_job(spark, sf0001)
    root = integration.raw_catalog_folder(spark)
    number = versions.current_version(spark, root)
    with pytest.raises(AnalysisException):
        integration.build_raw_catalog_job(spark, sf0001 + "/absent")
    assert versions.current_version(spark, root) == number
    second = integration.build_raw_catalog_job(spark, sf0001)
    assert versions.current_version(spark, root) == number + 1
    assert versions.read_version(spark, root).inputFiles() == second.inputFiles() != first.inputFiles()
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_types_follow_all_fields(spark, tmp_path):
    # Made-up values with quotes, line breaks, commas and texts that stand for nothing.
    rows = [
        ("1", "-2", ".5", "True", 'say "hi",\nnow', "12", " 7", "9223372036854775808", None, "2024-01-05"),
        ("NA", "", "1e3", "False", "None", "1.0", "7", "1", None, "2024-01-06"),
        (None, "+30", "nan", None, " padded ", "x", "8", "2", "", ""),
    ]
    names = ["whole", "signed", "decimal", "flag", "text", "mixed", "space", "large", "nothing", "day"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    files.write_published_csv(table, str(tmp_path / "csv"))
    loaded = files.read_csv_inferred(spark, str(tmp_path / "csv"))
    assert [t for _, t in loaded.dtypes] == ["bigint", "bigint", "double", "boolean", "string", "string", "string", "double", "string", "string"]
    got = {r.space: r for r in loaded.collect()}
    assert got[" 7"].text == 'say "hi",\nnow' and got["7"].text is None and got["8"].text == " padded "
    assert (got["7"].whole, got["7"].signed, got["7"].decimal, got["8"].decimal, got["8"].signed) == (None, None, 1000.0, None, 30)


def test_kept_records_are_chosen_by_numbers(spark, sf0001):
    for kept in (integration.ingest_listing_job(spark, sf0001), integration.ingest_detail_job(spark, sf0001)):
        plan = plan_text(kept)
        assert "HashAggregate" in plan and "SortAggregate" not in plan and "SortMergeJoin" not in plan
    records = landed.listing_records(read_table(spark, sf0001, "listing_pages"))
    whole = landed.first_record_per_app(records).select(*landed.LISTING_COLUMNS)
    assert sorted(map(str, whole.collect())) == sorted(map(str, integration.ingest_listing_job(spark, sf0001).collect()))


def test_reports_scan_the_catalog_once_or_twice(spark, sf0001):
    reads = lambda df: plan_text(df).count("catalog_snapshot.parquet")
    for job in (reports.box_summary_by_tier, reports.describe_numeric, reports.normality_all_rows, reports.test_summary, reports.variable_histograms):
        assert reads(job(spark, sf0001)) <= 2, job.__name__


def test_pooled_tests_equal_separate_ones(spark, sf001):
    catalog = read_table(spark, sf001, "catalog_snapshot")
    summary = {r.position: r for r in inference.test_summary(catalog, F.col("owners_max")).collect()}
    alone = [inference.welch_t_test(catalog).first().t, inference.pearson_test(catalog).first().r,
             inference.one_way_anova(catalog, "wilson_score", "price_group").first().f, inference.one_way_anova(catalog, "wilson_score", "owners_max").first().f]
    assert [summary[i + 1].statistic for i in range(4)] == pytest.approx(alone, rel=1e-9)
    flat = catalog.select("is_free", "price_group", F.lit(1).alias("owners_max"), F.lit(0.1).alias("wilson_score"), "price")
    assert inference.test_summary(flat, F.col("owners_max")).where("position = 2").first().statistic is None


def test_histograms_of_columns_with_and_without_values(spark):
    frame = spark.createDataFrame([(0.0, 5.0, None), (1.0, 5.0, None), (4.0, None, None)], "a double, b double, c double")
    got = {(r.variable, r.bin): (r.bin_lo, r.bin_hi, r["count"]) for r in distributions.equal_width_histograms(frame, ["a", "b", "c"], 2).collect()}
    assert got == {("a", 0): (0.0, 2.0, 2), ("a", 1): (2.0, 4.0, 1), ("b", 0): (5.0, 5.0, 2), ("b", 1): (5.0, 5.0, 0)}
    assert distributions.equal_width_histograms(frame.select("c"), ["c"]).count() == 0
    assert profiling.describe(frame, ["b"]).first()["p50"] == 5.0


def test_first_distinct_rows(spark):
    frame = spark.createDataFrame([(2, "b"), (1, "a"), (1, "a"), (3, None), (None, "z")], "id int, v string")
    assert [tuple(r) for r in ordering.first_distinct_rows(frame, 3, "id").collect()] == [(1, "a"), (2, "b"), (3, None)]
    assert ordering.first_distinct_rows(frame, 9, "id").count() == 4
