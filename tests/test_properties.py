"""Laws and independent checks for reports whose rows cannot be stated as one exact query."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecraft.functions.distributions import normal_quantile, t_quantile_two_sided
from ratecraft.operators import ordering, profiling, quality
from ratecraft.plans import integration, reports
from ratecraft.streaming import detail_stream, listing_stream
from tests.compare import normalise


def catalog(spark, folder):
    return spark.read.parquet(os.path.join(folder, "catalog_snapshot.parquet"))


def test_t_quantile_matches_closed_forms(spark):
    rows = spark.createDataFrame([(0.95, 1.0), (0.99, 1.0), (0.90, 2.0), (0.95, 2.0), (0.95, 1e6)], "level double, df double")
    got = [r[0] for r in rows.select(t_quantile_two_sided("level", "df")).collect()]
    expected = [
        math.tan(math.pi * (0.975 - 0.5)),
        math.tan(math.pi * (0.995 - 0.5)),
        (2 * 0.95 - 1) / math.sqrt(2 * 0.95 * 0.05),
        (2 * 0.975 - 1) / math.sqrt(2 * 0.975 * 0.025),
        # Cornish-Fisher: the t quantile exceeds z by (z^3 + z) / (4 df) to first order.
        1.959963984540054 + (1.959963984540054 ** 3 + 1.959963984540054) / 4e6,
    ]
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, rel=1e-6)


def test_normal_quantile(spark):
    row = spark.range(1).select(normal_quantile(F.lit(0.975)).alias("q"), normal_quantile(F.lit(0.5)).alias("m")).first()
    assert row["q"] == pytest.approx(1.959963984540054, rel=1e-9)
    assert row["m"] == pytest.approx(0.0, abs=1e-12)


def test_mean_ci_by_band_is_t_interval(spark, sf001):
    out = reports.mean_ci_by_band(spark, sf001).toPandas()
    pdf = catalog(spark, sf001).select("price_group", "wilson_score").toPandas().dropna()
    assert set(out["price_group"]) == set(pdf["price_group"])
    for _, row in out.iterrows():
        vals = pdf.loc[pdf["price_group"] == row["price_group"], "wilson_score"].to_numpy()
        assert row["n"] == len(vals)
        assert row["mean_wilson"] == pytest.approx(vals.mean(), rel=1e-9)
        assert row["std_wilson"] == pytest.approx(vals.std(ddof=1), rel=1e-9)
        half = row["ci_high"] - row["mean_wilson"]
        assert row["mean_wilson"] - row["ci_low"] == pytest.approx(half, rel=1e-9)
        q = half * math.sqrt(len(vals)) / vals.std(ddof=1)
        # For hundreds of degrees of freedom the t quantile lies just above the normal one.
        assert 1.959963984540054 < q < 1.959963984540054 * (1 + 3.0 / len(vals))


def test_mean_ci_free_paid_levels(spark, sf001):
    out = reports.mean_ci_free_paid(spark, sf001).toPandas()
    assert sorted(out["level"].round(2).unique().tolist()) == [0.9, 0.95, 0.99]
    assert set(out["grp"]) == {"free", "paid"}
    for grp, part in out.groupby("grp"):
        widths = part.sort_values("level").eval("ci_high - ci_low").to_numpy()
        assert np.all(np.diff(widths) > 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_vif_matches_least_squares(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = reports.tag_vif(spark, base).toPandas().set_index("tag")
    df = catalog(spark, base)
    pdf = df.select(*[c for c in df.columns if c.startswith("genre_")]).toPandas().dropna().astype(float)
    x = pdf.to_numpy()
    for i, col in enumerate(pdf.columns):
        tag = col[len("genre_"):]
        y = x[:, i]
        others = np.delete(x, i, axis=1)
        coef = np.linalg.lstsq(others, y, rcond=None)[0]
        rss = float(((y - others @ coef) ** 2).sum())
        tss = float((y ** 2).sum())
        if tss == 0:
            assert pd.isna(out.loc[tag, "vif"])
        elif rss <= 1e-9 * tss:
            assert math.isinf(out.loc[tag, "vif"])
        else:
            assert out.loc[tag, "vif"] == pytest.approx(tss / rss, rel=1e-6)
        assert bool(out.loc[tag, "flagged"]) == bool(out.loc[tag, "vif"] > 5)
    assert sorted(out["rank"]) == list(range(1, len(out) + 1))


def test_seeded_sample_is_exact_and_layout_independent(spark, sf001):
    df = catalog(spark, sf001)
    first = ordering.seeded_sample(df, 500, 42, ["appid"]).toPandas()
    again = ordering.seeded_sample(df.repartition(7, "year").orderBy(F.rand(3)), 500, 42, ["appid"]).toPandas()
    other = ordering.seeded_sample(df, 500, 43, ["appid"]).toPandas()
    assert len(first) == 500
    assert normalise(first, 9) == normalise(again, 9)
    assert normalise(first, 9) != normalise(other, 9)
    assert len(ordering.seeded_sample(df.limit(40), 500, 42, ["appid"]).collect()) == 40


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = reports.approx_quantiles(spark, base).toPandas()
    pdf = catalog(spark, base).toPandas()
    for _, row in out.iterrows():
        vals = np.sort(pdf[row["column_name"]].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert row["count"] == n
        lo = np.searchsorted(vals, row["value"], side="left") + 1
        hi = np.searchsorted(vals, row["value"], side="right")
        assert hi >= lo, "value must occur in the column"
        assert lo - 0.01 * n - 1 <= row["p"] * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_five_percent(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = reports.column_profile(spark, base).toPandas().set_index("column_name")
    approx = reports.column_profile_approx(spark, base).toPandas().set_index("column_name")
    assert list(approx.index) == list(exact.index)
    for name, row in approx.iterrows():
        d = exact.loc[name, "distinct_count"]
        assert row["non_null"] == exact.loc[name, "non_null"]
        assert row["null_pct"] == pytest.approx(exact.loc[name, "null_pct"])
        assert abs(row["approx_distinct"] - d) <= max(0.05 * d, 1)
        if d <= 100:
            assert row["approx_distinct"] == d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fingerprint_laws(spark, folder):
    df = catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    base = quality.table_fingerprint(df).first()
    shuffled = quality.table_fingerprint(df.repartition(5).orderBy(F.rand(1))).first()
    assert base == shuffled
    assert base["row_count"] == df.count()
    changed = df.withColumn("price", F.when(F.col("appid") == df.first()["appid"], F.col("price") + 0.01).otherwise(F.col("price")))
    assert quality.table_fingerprint(changed).first()["digest"] != base["digest"]
    fewer = df.where(F.col("appid") != df.first()["appid"])
    assert quality.table_fingerprint(fewer).first()["digest"] != base["digest"]
    # Made-up three-value table: NULL, empty text and "0" must give different digests.
    kinds = [spark.createDataFrame([(v,)], "v string") for v in (None, "", "0")]
    digests = {quality.table_fingerprint(k).first()["digest"] for k in kinds}
    assert len(digests) == 3


def test_bootstrap_interval_tolerance(spark, sf001):
    out = reports.bootstrap_mean_ci(spark, sf001).toPandas()
    pdf = catalog(spark, sf001).select("price_group", "wilson_score").toPandas().dropna()
    for _, row in out.iterrows():
        vals = pdf.loc[pdf["price_group"] == row["price_group"], "wilson_score"].to_numpy()
        assert row["n"] == len(vals)
        assert row["mean"] == pytest.approx(vals.mean(), rel=1e-9)
        if len(vals) >= 30:
            se = vals.std(ddof=1) / math.sqrt(len(vals))
            assert abs(row["ci_low"] - (vals.mean() - 1.96 * se)) <= 0.35 * se
            assert abs(row["ci_high"] - (vals.mean() + 1.96 * se)) <= 0.35 * se
            assert row["ci_low"] <= row["mean"] <= row["ci_high"]


def test_qq_points_follow_the_normal_quantiles(spark, sf001):
    out = reports.qq_points(spark, sf001).toPandas()
    from statistics import NormalDist

    for variable, part in out.groupby("variable"):
        part = part.sort_values("i")
        n = len(part)
        assert n <= 1000
        assert np.all(np.diff(part["sample_value"].to_numpy()) >= 0)
        expected = [NormalDist().inv_cdf(i / (n + 1)) for i in part["i"]]
        assert np.allclose(part["theoretical"].to_numpy(), expected, atol=1e-9)
        vals = part["sample_value"].to_numpy()
        assert np.allclose(part["line"].to_numpy(), vals.mean() + vals.std(ddof=1) * np.array(expected), atol=1e-9)


def test_normality_screen_bounds(spark, sf001):
    out = reports.normality_screen(spark, sf001).toPandas()
    assert len(out) == 3
    assert ((out["w"] > 0) & (out["w"] <= 1)).all()
    assert ((out["p"] >= 0) & (out["p"] <= 1)).all()
    assert (out["normal"] == (out["p"] >= 0.05)).all()
    assert (out["n"] <= 3000).all()


def test_listing_stream_equals_batch(spark, sf001):
    streamed = listing_stream.stream_listing_job(spark, sf001).toPandas()
    batch = integration.ingest_listing_job(spark, sf001).toPandas()
    assert normalise(streamed, 9) == normalise(batch, 9)


def test_detail_stream_equals_batch(spark, sf001):
    streamed = detail_stream.stream_detail_job(spark, sf001).toPandas()
    batch = integration.ingest_detail_job(spark, sf001).toPandas()
    assert normalise(streamed, 9) == normalise(batch, 9)


def test_ranking_with_a_hot_value(spark):
    # Made-up rows: a third of them share one score, the rest are distinct; NULL scores rank last.
    rows = [(i, 0.5 if i % 3 == 0 else i / 1000.0, i % 7) for i in range(3000)] + [(5000 + i, None, 1) for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, score double, votes bigint")
    ranked = ordering.ranked_rows(df, [("score", True), ("id", False)]).toPandas()
    expected = pd.DataFrame(rows, columns=["id", "score", "votes"]).sort_values(
        ["score", "id"], ascending=[False, True], na_position="last").reset_index(drop=True)
    expected["rank"] = range(1, len(expected) + 1)
    got = ranked.sort_values("rank").reset_index(drop=True)
    assert got["rank"].tolist() == list(range(1, len(rows) + 1))
    assert got["id"].tolist() == expected["id"].tolist()


def test_density_cells_match_exact_kernel_sum(spark):
    from ratecraft.operators.distributions import density_curve

    # Made-up values: 20,000 normal draws in two groups, dense enough that many share a cell.
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0.6, 0.1, 12000), rng.normal(0.3, 0.05, 8000)])
    groups = ["a"] * 12000 + ["b"] * 8000
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": values}))
    out = density_curve(df, "v", "g", cells_per_bandwidth=20).toPandas()
    for g, part in out.groupby("g"):
        v = values[np.array(groups) == g]
        h = v.std(ddof=1) * len(v) ** -0.2
        x = part.sort_values("k")["x"].to_numpy()
        exact = np.exp(-((x[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert part["bandwidth"].iloc[0] == pytest.approx(h, rel=1e-9)
        assert np.allclose(part.sort_values("k")["density"].to_numpy(), exact, rtol=1e-5, atol=1e-8)


def test_read_curated_csv_coerces_types(spark, tmp_path):
    from ratecraft.sources.files import read_curated_csv

    # Made-up curated rows in the source's CSV style: list literals, text flags, junk numbers.
    text = (
        "appid,name,release_date,year,price,is_free,owners_min_known,genres,genre_indie\n"
        '1,"Alpha, ""the"" game",2024-03-01,2024,9.99,0,True,"[\'Indie\', ""Shoot \'em Up""]",1\n'
        "2,Beta,not a date,12.0,abc,1,False,oops,\n"
    )
    path = tmp_path / "curated.csv"
    path.write_text(text, encoding="utf-8")
    rows = read_curated_csv(spark, str(path)).orderBy("appid").collect()
    assert rows[0]["name"] == 'Alpha, "the" game'
    assert str(rows[0]["release_date"]) == "2024-03-01"
    assert rows[0]["genres"] == ["Indie", "Shoot 'em Up"]
    assert rows[0]["owners_min_known"] is True and rows[0]["genre_indie"] == 1
    assert rows[1]["release_date"] is None and rows[1]["year"] == 12 and rows[1]["price"] is None
    assert rows[1]["genres"] == [] and rows[1]["genre_indie"] is None and rows[1]["owners_min_known"] is False


def test_preview_orders_and_limits(spark, sf001):
    df = catalog(spark, sf001)
    got = [r["appid"] for r in ordering.preview(df, 5).collect()]
    assert got == sorted(r["appid"] for r in df.select("appid").collect())[:5]


def test_streams_survive_restart_with_late_data(spark, sf001, tmp_path):
    pages = spark.read.parquet(os.path.join(sf001, "listing_pages.parquet"))
    responses = spark.read.parquet(os.path.join(sf001, "detail_responses.parquet"))
    cut_page = pages.approxQuantile("page", [0.5], 0.0)[0]
    cut_time = responses.select(F.percentile_approx("fetched_at", 0.5)).first()[0]

    def run_twice(first, second, start, read, name):
        source, table, checkpoint = (str(tmp_path / f"{name}_{part}") for part in ("src", "table", "ckpt"))

        def run():
            # One file per micro-batch and a snapshot every second batch, so compaction runs.
            start(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2).awaitTermination()

        first.repartition(3).write.mode("append").parquet(source)
        run()
        # The rest lands later, including rows that sort before what already arrived.
        second.repartition(3).write.mode("append").parquet(source)
        run()
        # A third run over the same checkpoint finds nothing new and changes nothing.
        run()
        assert os.path.isdir(os.path.join(table, "_snapshots"))
        return read(spark, table).toPandas()

    listing = run_twice(pages.where(F.col("page") >= cut_page), pages.where(F.col("page") < cut_page),
                        listing_stream.start_listing_stream, listing_stream.read_listing_table, "listing")
    assert normalise(listing, 9) == normalise(integration.ingest_listing_job(spark, sf001).toPandas(), 9)

    details = run_twice(responses.where(F.col("fetched_at") >= F.lit(cut_time)),
                        responses.where(F.col("fetched_at") < F.lit(cut_time)),
                        detail_stream.start_detail_stream, detail_stream.read_detail_table, "detail")
    assert normalise(details, 9) == normalise(integration.ingest_detail_job(spark, sf001).toPandas(), 9)


def test_crawl_health_stream_emits_final_windows_once(spark, sf001, tmp_path):
    from ratecraft.streaming import crawl_health

    responses = spark.read.parquet(os.path.join(sf001, "detail_responses.parquet"))
    source, sink, checkpoint = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    # Land the responses in stored (arrival) order, in six consecutive files.
    ordered = responses.coalesce(1).withColumn("_arrival", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_arrival", [i / 6 for i in range(1, 6)], 0.0)
    edges = [-1.0, *bounds, float("inf")]
    for lo, hi in zip(edges, edges[1:]):
        chunk = ordered.where((F.col("_arrival") > lo) & (F.col("_arrival") <= hi)).drop("_arrival")
        chunk.coalesce(1).write.mode("append").parquet(source)
    crawl_health.start_crawl_health_stream(spark, source, sink, checkpoint, processing_time=None,
                                           max_files_per_trigger=1).awaitTermination()
    emitted = spark.read.parquet(sink).toPandas()
    final = crawl_health.crawl_health(responses).toPandas().set_index("window_start")
    counts = ["responses", "valid", "throttled", "server_errors", "rejected"]
    assert len(emitted) > 0 and emitted["window_start"].is_unique
    for _, row in emitted.iterrows():
        assert [row[c] for c in counts] == [final.loc[row["window_start"], c] for c in counts]
    # Only windows within the allowed lateness of the newest response may still be open.
    newest = pd.Timestamp(responses.agg(F.max("fetched_at")).first()[0])
    still_open = set(final.index) - set(emitted["window_start"])
    assert all(pd.Timestamp(w) + pd.Timedelta(hours=1) > newest - pd.Timedelta(hours=12) for w in still_open)
    # Once the crawl has ended, the last windows are added and none is repeated.
    finished = crawl_health.finished_crawl_health(spark, responses, sink).toPandas()
    assert len(finished) > len(emitted)
    assert normalise(finished, 9) == normalise(crawl_health.crawl_health(responses).toPandas(), 9)


def test_column_profile_counts_equal_values_once(spark):
    from ratecraft.operators.profiling import column_profile

    rows = [(0.0, "a", [1, 2], None), (-0.0, "a ", [2, 1], None), (float("nan"), "", [1, 2], None), (float("nan"), None, None, None)]
    df = spark.createDataFrame(rows, "number double, text string, list array<int>, nothing timestamp")
    got = {r["column_name"]: (r["non_null"], r["null_pct"], r["distinct_count"]) for r in column_profile(df).collect()}
    assert got == {"number": (4, 0.0, 2), "text": (3, 25.0, 3), "list": (3, 25.0, 2), "nothing": (0, 100.0, 0)}
    empty = column_profile(df.limit(0)).collect()
    assert [(r["non_null"], r["null_pct"], r["distinct_count"]) for r in empty] == [(0, None, 0)] * 4


def test_bootstrap_weights_are_poisson_one(spark):
    from ratecraft.operators.inference import _poisson_one

    draws = spark.range(200000).withColumn("_u", F.rand(11)).withColumn("w", _poisson_one(F.col("_u")))
    row = draws.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v"),
                    F.avg((F.col("w") == 0).cast("double")).alias("p0")).first()
    assert row["m"] == pytest.approx(1.0, abs=0.01)
    assert row["v"] == pytest.approx(1.0, abs=0.02)
    assert row["p0"] == pytest.approx(math.exp(-1.0), abs=0.005)


def test_shapiro_wilk_matches_published_examples():
    from ratecraft.operators.distributions import _shapiro_wilk

    # Weights of eleven men, the worked example of Shapiro and Wilk (1965).
    w, p = _shapiro_wilk(np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], dtype=float))
    assert w == pytest.approx(0.78881, abs=5e-5)
    assert p == pytest.approx(0.006704, abs=5e-6)
    w3, p3 = _shapiro_wilk(np.array([1.0, 2.0, 4.0]))
    assert w3 == pytest.approx(27 / 28, abs=1e-9)
    assert p3 == pytest.approx(0.6369, abs=1e-4)


def test_trend_points_lie_on_the_whole_table_lines(spark, sf001):
    points = reports.linear_trend_points(spark, sf001).toPandas()
    lines = reports.linear_trends(spark, sf001).toPandas().set_index("fit")
    assert set(points["fit"]) == {"price", "log_owners"}
    for fit, part in points.groupby("fit"):
        assert len(part) == lines.loc[fit, "n"]
        expected = lines.loc[fit, "intercept"] + lines.loc[fit, "slope"] * part["x"]
        assert np.allclose(part["fitted"], expected, atol=1e-12)
    again = reports.linear_trend_points(spark, sf001).toPandas()
    assert normalise(points, 9) == normalise(again, 9)
