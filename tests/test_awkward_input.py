"""Expected values for input that the ordinary test tables do not hold.

All rows are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ratecraft.functions.cleaning import parse_tag_list
from ratecraft.operators import inference, ordering, profiling, quality
from ratecraft.plans import curation, exports, integration, reports
from ratecraft.session import read_table
from ratecraft.sources import files, landed
from ratecraft.streaming import detail_stream, listing_stream

DETAIL = "appid long, status int, fetched_at timestamp, payload string"


def folder_copy(spark, source, target, *tables, rows=None):
    """Copies of tables as folders of part files, the layout in which Spark writes them."""
    for table in tables:
        frame = read_table(spark, source, table)
        (frame if rows is None else frame.limit(rows)).repartition(3).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def test_streams_read_folder_tables_and_empty_ones(spark, sf0001, tmp_path):
    folder = folder_copy(spark, sf0001, tmp_path / "full", "listing_pages", "detail_responses")
    for job, batch in ((listing_stream.stream_listing_job, integration.ingest_listing_job), (detail_stream.stream_detail_job, integration.ingest_detail_job)):
        expected = {r.appid for r in batch(spark, sf0001).select("appid").collect()}
        assert expected and {r.appid for r in job(spark, folder).select("appid").collect()} == expected
        assert {r.appid for r in job(spark, sf0001).select("appid").collect()} == expected
    empty = folder_copy(spark, sf0001, tmp_path / "empty", "listing_pages", "detail_responses", rows=0)
    assert listing_stream.stream_listing_job(spark, empty).count() == 0
    assert detail_stream.stream_detail_job(spark, empty).count() == 0


def test_ranks_do_not_depend_on_partition_counts(spark):
    frame = spark.range(3000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("score"))
    expected = [r.id for r in frame.orderBy(F.desc_nulls_last("score"), "id").collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for count in ("3", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            ranked = ordering.ranked_rows(frame, [("score", True), ("id", False)]).collect()
            assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == expected
            assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_anova_of_one_group_is_not_valid(spark):
    frame = spark.createDataFrame([("a", 0.1), ("a", 0.5), ("a", 0.3)], "g string, v double")
    row = inference.one_way_anova(frame, "v", "g").first().asDict()
    assert row["valid"] is False and 0.0 in row.values() and 1.0 in row.values()
    assert inference.one_way_anova(frame.limit(0), "v", "g").count() == 1


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = [("a", 1, None), ("", None, 2.5), (None, 3, 0.0), ('say "x", or\ny', 4, 1.0)]
    frame = spark.createDataFrame(rows, "t string, n long, d double")
    files.write_csv(frame.coalesce(1), str(tmp_path / "x.csv"))
    assert {tuple(r) for r in files.read_csv(spark, str(tmp_path / "x.csv"), frame.schema).collect()} == set(rows)


def test_one_sided_price_range(spark, sf0001):
    catalog = read_table(spark, sf0001, "catalog_snapshot")
    assert exports.export_filtered_catalog(spark, sf0001, price_hi=5.0).count() == catalog.where("price <= 5").count()
    assert exports.export_filtered_catalog(spark, sf0001, price_lo=5.0).count() == catalog.where("price >= 5").count()


def test_payloads_that_end_in_a_new_line_or_hold_other_fields(spark):
    pages = spark.createDataFrame([(1, json.dumps({"1500001": {"appid": 1500001, "name": "A"}}) + "\r\n")], "page long, payload string")
    assert [r.appid for r in landed.ingest_listing_pages(pages).collect()] == [1500001]
    body = lambda data: json.dumps({"7": {"success": True, "data": data}}) + "\n"
    responses = spark.createDataFrame([(7, 200, None, body(d)) for d in ({"name": "A"}, {"undeclared": 1}, {})], DETAIL)
    assert [r.valid for r in landed.parse_detail_responses(responses).collect()] == [True, True, False]


def test_tag_lists_hold_quoted_strings_only(spark):
    cases = {
        "['A', \"Shoot 'em Up\"]": ["A", "Shoot 'em Up"], "[]": [], " [ 'A' ] ": ["A"], "[1, 2]": [], "['A'] junk": [], "['A', null]": [], "oops": [], None: [],
        "['a', 'b',]": [],
    }
    frame = spark.createDataFrame([(c,) for c in cases], "c string")
    assert [r[0] for r in frame.select(parse_tag_list("c")).collect()] == list(cases.values())


def test_crawl_without_valid_details(spark, sf0001, tmp_path):
    nothing = spark.createDataFrame([(1500001, 500, None, None)], DETAIL)
    counts = integration.build_and_write_raw(read_table(spark, sf0001, "listing_pages"), nothing, str(tmp_path / "raw"))
    assert counts.listed > 0 and counts.matched == 0
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 0


def test_every_row_without_a_list_price_is_quarantined(spark, sf001):
    raw = read_table(spark, sf001, "raw_games").dropDuplicates()
    curated = curation.curate_rows(curation.typed_raw_games(raw)).where("quarantined")
    bad = raw.where("initialprice is null or try_cast(initialprice as double) is null")
    assert sorted(map(str, (r[0] for r in curated.select("list_price_text").collect()))) == sorted(map(str, (r[0] for r in bad.select("initialprice").collect())))


def test_reports_keep_their_rows_without_values(spark, sf0001):
    empty = read_table(spark, sf0001, "catalog_snapshot").limit(0)
    described = profiling.describe(empty, ["price", "year"]).collect()
    assert {(r.column_name, r["count"], r.mean) for r in described} == {("price", 0, None), ("year", 0, None)}
    shapes = inference.shape_statistics(empty, {"price": F.col("price")}).collect()
    assert [(r.variable, r.n, r.skewness) for r in shapes] == [("price", 0, None)]
    box = ordering.box_summary(empty, "price").collect()
    assert [(r.n, r.median, r.outliers) for r in box] == [(0, None, 0)]


def test_missing_columns_break_the_column_order(spark, sf0001):
    catalog, contract = (read_table(spark, sf0001, t) for t in ("catalog_snapshot", "data_contract"))
    cut = catalog.select(*[c for c in catalog.columns if not c.startswith("genre")])
    order = quality.schema_conformance(cut, contract).where("check_name = 'column_order'").first()
    assert order.result == "FAIL" and "genres" in order.details


def test_blank_developers_are_not_ranked(spark, tmp_path):
    rows = [("", "")] * 9 + [("Ada", None), (None, "Ada"), ("Bo", "")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "appid long, developer_x string, developer_y string")
    frame.write.parquet(str(tmp_path / "raw_games.parquet"))
    assert [(r.developer, r.games) for r in reports.top_developers_by_count(spark, str(tmp_path)).collect()] == [("Ada", 2), ("Bo", 1)]
