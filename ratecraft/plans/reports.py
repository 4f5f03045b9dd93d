"""Published reports over a folder of tables.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; the caller decides when to run it. Parameters default to the dashboard's
settings and can be overridden.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.cleaning import blank_to_null, clip_upper, leading_iso_date, prefer_source, to_number
from ratecraft.functions.scoring import popularity_tier
from ratecraft.operators import distributions as dist
from ratecraft.operators import inference as inf
from ratecraft.operators import ordering as order
from ratecraft.operators import profiling as prof
from ratecraft.operators import quality as qual
from ratecraft.operators import rollups as roll
from ratecraft.operators.catalog import quoted, with_total_ratings
from ratecraft.operators.filters import FilterSpec, apply_filters, search_names
from ratecraft.session import read_table, run_folder
from ratecraft.sources.files import write_parquet

log = logging.getLogger(__name__)

CATALOG = "catalog_snapshot"
RAW = "raw_games"
CONTRACT = "data_contract"


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CATALOG)


def _raw(spark: SparkSession, base: str, columns: Sequence[str]) -> DataFrame:
    """Raw rows projected to ``columns``, identical rows counted once."""
    return prof.distinct_rows_by_key(read_table(spark, base, RAW), "appid", columns)


def _tier():
    return popularity_tier("owners_midpoint", "owners_min_known")


# Rollups -------------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures: items, mean price, mean score, total votes."""
    return roll.kpi_summary(_catalog(spark, base))


def items_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Items per release year."""
    return roll.count_by(_catalog(spark, base), "year").select(F.col("year").cast("bigint"), F.col("games").cast("bigint"))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Items per tag indicator, ranked."""
    return roll.tag_counts(_catalog(spark, base))


def tag_performance(spark: SparkSession, base: str, min_support: int = 30) -> DataFrame:
    """Tags ranked by vote-weighted score among tags with enough items."""
    return roll.tag_performance(_catalog(spark, base), min_support)


def filtered_tag_performance(spark: SparkSession, base: str, years: Sequence[int] = (2024, 2025),
                             price_lo: float = 0.0, price_hi: float = 30.0, min_support: int = 30) -> DataFrame:
    """Tag ranking on a dashboard slice of years and a price range."""
    spec = FilterSpec(years=tuple(years), price_range=(price_lo, price_hi))
    return roll.tag_performance(apply_filters(_catalog(spark, base), spec), min_support)


def price_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Score and price per price band, in business order."""
    return roll.price_band_summary(_catalog(spark, base))


def developer_leaderboard(spark: SparkSession, base: str, min_support: int = 3, k: int = 20) -> DataFrame:
    """Top developers by vote-weighted score."""
    return roll.group_leaderboard(_catalog(spark, base), "developer", min_support, k)


def leaderboard_shares(spark: SparkSession, base: str) -> DataFrame:
    """Treemap cells of the top 30 developers."""
    return roll.leaderboard_shares(_catalog(spark, base))


def tag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Tag pair co-occurrence counts."""
    return roll.tag_cooccurrence(_catalog(spark, base))


def untagged_count(spark: SparkSession, base: str) -> DataFrame:
    """Items without any tag."""
    return roll.untagged_count(_catalog(spark, base))


def metric_long_format(spark: SparkSession, base: str) -> DataFrame:
    """Ratio and score in long form."""
    return roll.melt_metrics(_catalog(spark, base))


def score_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Gap between raw ratio and Wilson score."""
    return roll.score_divergence(_catalog(spark, base))


def ratio_score_points(spark: SparkSession, base: str) -> DataFrame:
    """Raw ratio and Wilson score of every item with its log10 vote total."""
    votes = F.col("positive_ratings") + F.col("negative_ratings")
    return _catalog(spark, base).select("appid", "rating_ratio", "wilson_score", F.when(votes > F.lit(0), F.log10(votes)).alias("log_votes"))


def column_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Filter bounds of price, year, score and vote total."""
    df = _catalog(spark, base)
    return roll.column_ranges(df, {
        "price": F.col("price"), "year": F.col("year"), "wilson_score": F.col("wilson_score"),
        "total_ratings": F.col("positive_ratings") + F.col("negative_ratings"),
    })


def distinct_domains(spark: SparkSession, base: str) -> DataFrame:
    """Sorted values offered by the year, developer and tag filters."""
    return roll.distinct_domains(_catalog(spark, base))


def top_developers_by_count(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Developers with the most raw items (detail developer, else listing developer)."""
    raw = _raw(spark, base, ["developer_x", "developer_y"])
    return roll.top_keys_by_count(raw, blank_to_null(prefer_source("developer_y", "developer_x")), k)


# Ordering and filters ------------------------------------------------------------------


def ranked_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The full catalog ranked by Wilson score (ties by id, then vote total)."""
    df = with_total_ratings(_catalog(spark, base)).select("appid", "name", "wilson_score", "total_ratings", "price")
    ranked = order.ranked_rows(df, [("wilson_score", True), ("appid", False), ("total_ratings", True)])
    return ranked.select("rank", "appid", "name", "wilson_score", "total_ratings", "price")


def seeded_sample(spark: SparkSession, base: str, n: int = presets.SCATTER_SAMPLE,
                  seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """Exact-size repeatable sample of catalog rows."""
    df = _catalog(spark, base)
    return order.seeded_sample(df, n, seed, ["appid"]).select("appid", "price", "wilson_score", "owners_midpoint")


def filter_catalog(spark: SparkSession, base: str, years: Sequence[int] = (2023, 2024),
                   price_lo: float = 5.0, price_hi: float = 30.0,
                   tags: Sequence[str] = ("indie", "roguelike", "space_opera"),
                   developer: str | None = None) -> DataFrame:
    """Catalog rows matching a dashboard filter spec."""
    spec = FilterSpec(years=tuple(years), price_range=(price_lo, price_hi), tags=tuple(tags), developer=developer)
    return apply_filters(_catalog(spark, base), spec).select(
        "appid", "name", "year", "price", "developer", "wilson_score", "genres")


def search_catalog_names(spark: SparkSession, base: str, pattern: str = r"drift|ñandú|rocket\s+garden") -> DataFrame:
    """Case-insensitive regular-expression search over names."""
    return search_names(_catalog(spark, base), pattern).select("appid", "name", "developer", "wilson_score")


# Profiling and diagnostics -----------------------------------------------------------------


def missingness_report(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of raw columns, most missing first.

    Repeated raw rows are exact copies sharing an id, so only the id and one NULL marker per
    column travel through the de-duplicating shuffle, not the row's text.
    """
    raw = read_table(spark, base, RAW)
    markers = raw.select(
        F.col("appid").alias("_id"),
        *[F.when(quoted(c).isNotNull(), F.lit(1).cast("byte")).alias(c) for c in raw.columns],
    )
    return prof.missingness_report(markers.dropDuplicates(["_id"]).drop("_id"))


def missingness_classes(spark: SparkSession, base: str) -> DataFrame:
    """Catalog columns with NULLs and their declared mechanism."""
    return prof.classify_missingness(_catalog(spark, base))


def playtime_zero_inflation(spark: SparkSession, base: str) -> DataFrame:
    """Mean playtime and share of zeros per release year and overall."""
    return prof.zero_inflation(_raw(spark, base, ["year", "average_forever"]), "average_forever", "year")


def small_sample_items(spark: SparkSession, base: str) -> DataFrame:
    """Raw items with fewer than 10 votes."""
    return prof.small_sample_rows(_raw(spark, base, ["name", "positive", "negative"]))


def retention_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows surviving each curation filter."""
    return prof.retention_funnel(_raw(spark, base, ["positive", "negative", "release_date", "owners"]))


def median_playtime_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the median playtime per release year, zeros included."""
    raw = _raw(spark, base, ["release_date", "median_forever"]).withColumn("year", F.year(leading_iso_date("release_date")).cast("bigint"))
    return raw.where("year is not null").groupBy("year").agg(
        F.count(F.lit(1)).alias("items"), F.avg("median_forever").alias("mean_median_forever"))


def owner_range_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw items per owner range text, most frequent first."""
    counts = roll.count_by(_raw(spark, base, ["owners"]), "owners", "items")
    return order.ranked_rows(counts, [("items", True), ("owners", False)]).select(F.col("rank").cast("int").alias("rank"), "owners", "items")


def raw_price_box(spark: SparkSession, base: str, cap: float = 20_000.0) -> DataFrame:
    """Box figures of raw list prices in cents, capped."""
    raw = _raw(spark, base, ["initialprice"]).select(clip_upper(to_number("initialprice"), cap).alias("v"))
    return order.box_summary(raw, "v")


def curated_price_box(spark: SparkSession, base: str, cap: float = 200.0) -> DataFrame:
    """Box figures of curated prices, capped."""
    df = _catalog(spark, base).select(clip_upper(F.col("price"), cap).alias("v"))
    return order.box_summary(df, "v")


def box_summary_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Box figures of Wilson score per popularity tier."""
    df = _catalog(spark, base).select(_tier().alias("tier"), "wilson_score")
    return order.box_summary(df, "wilson_score", ["tier"], max_groups=len(presets.POPULARITY_TIER_LABELS))


def box_summary_by_free_flag(spark: SparkSession, base: str) -> DataFrame:
    """Box figures of Wilson score for free and paid items."""
    df = _catalog(spark, base).where(F.col("is_free").isin(0, 1)).select("is_free", "wilson_score")
    return order.box_summary(df, "wilson_score", ["is_free"], max_groups=2)


def box_summary_by_band(spark: SparkSession, base: str) -> DataFrame:
    """Box figures of Wilson score per price band."""
    df = _catalog(spark, base).where(F.col("price_group").isNotNull()).select("price_group", "wilson_score")
    return order.box_summary(df, "wilson_score", ["price_group"], max_groups=len(presets.PRICE_BAND_LABELS))


def describe_score_free_paid(spark: SparkSession, base: str) -> DataFrame:
    """Describe Wilson score of free and of paid items, side by side as the statistics page shows."""
    df = _catalog(spark, base).where(F.col("is_free").isin(0, 1)).select(
        F.when(F.col("is_free") == F.lit(1), F.lit("free")).otherwise(F.lit("paid")).alias("grp"), "wilson_score")
    return prof.describe_by(df, "wilson_score", "grp", max_groups=2)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of numeric catalog columns."""
    return prof.describe(_catalog(spark, base), presets.DESCRIBE_COLUMNS)


def describe_raw_prices(spark: SparkSession, base: str) -> DataFrame:
    """Describe the raw price and list price side by side, exposing prices left in cents.

    Identical raw rows count once; the list price text is read as a number (junk excluded).
    """
    raw = _raw(spark, base, ["price", "initialprice"]).select(
        F.col("price").cast("double").alias("price"), to_number("initialprice").alias("initialprice"))
    return prof.describe(raw, ["price", "initialprice"])


def approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and deciles of numeric catalog columns."""
    return prof.approx_quantiles(_catalog(spark, base), presets.DESCRIBE_COLUMNS)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type, completeness and exact distinct count of every catalog column."""
    return prof.column_profile(_catalog(spark, base))


def column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Completeness and approximate distinct count of every catalog column."""
    return prof.approx_column_profile(_catalog(spark, base)).select(
        "column_name", "non_null", "null_pct", "approx_distinct")


# Quality -------------------------------------------------------------------------------


def validate_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog rule suite: violations per rule; the overall verdict goes to the log."""
    result = qual.validate_catalog(_catalog(spark, base))
    rules = spark.createDataFrame(result.collect(), result.schema)  # one row per rule
    log.info("catalog validation verdict: %s", qual.overall_verdict(rules))
    return rules


def audit_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Schema and logic findings against the code book, written to a findings table."""
    out = run_folder(spark, "audit") + "/findings"
    write_parquet(qual.audit(_catalog(spark, base), read_table(spark, base, CONTRACT)), out)
    return spark.read.parquet(out)


def schema_conformance(spark: SparkSession, base: str) -> DataFrame:
    """Schema checks against the code book, without scanning data."""
    return qual.schema_conformance(_catalog(spark, base), read_table(spark, base, CONTRACT))


def data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Code book with observed completeness and distinct counts."""
    return qual.data_dictionary(_catalog(spark, base), read_table(spark, base, CONTRACT))


def table_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Order-independent content fingerprint of the catalog."""
    return qual.table_fingerprint(_catalog(spark, base))


# Statistics ------------------------------------------------------------------------------


def welch_paid_vs_free(spark: SparkSession, base: str) -> DataFrame:
    """Welch's t-test of score, paid minus free."""
    return inf.welch_t_test(_catalog(spark, base))


def cohens_d_paid_vs_free(spark: SparkSession, base: str) -> DataFrame:
    """Cohen's d of score between paid and free items."""
    return inf.cohens_d(_catalog(spark, base))


def mean_ci_by_band(spark: SparkSession, base: str, level: float = 0.95) -> DataFrame:
    """Mean score per price band with t intervals."""
    return inf.mean_confidence_interval(_catalog(spark, base), level=level)


def mean_ci_free_paid(spark: SparkSession, base: str) -> DataFrame:
    """Mean score of free and paid items with intervals at three levels."""
    return inf.mean_ci_two_groups(_catalog(spark, base))


def anova_by_price_band(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA of score across price bands."""
    return inf.one_way_anova(_catalog(spark, base), "wilson_score", "price_group", "groups")


def anova_by_popularity_tier(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA of score across popularity tiers."""
    return inf.one_way_anova(_catalog(spark, base), "wilson_score", _tier(), "tiers")


def pearson_price_score(spark: SparkSession, base: str) -> DataFrame:
    """Pearson test of price against score."""
    return inf.pearson_test(_catalog(spark, base))


def log_owners_pearson(spark: SparkSession, base: str) -> DataFrame:
    """Pearson test of log owners against score."""
    return inf.log_owner_pearson(_catalog(spark, base))


def spearman_owners_score(spark: SparkSession, base: str) -> DataFrame:
    """Spearman rank correlation of owner midpoint and score."""
    return inf.spearman_test(inf.known_owner_rows(_catalog(spark, base)), "owners_midpoint", "wilson_score")


def linear_trends(spark: SparkSession, base: str) -> DataFrame:
    """Score trend lines on price and on log owners."""
    return inf.linear_trends(_catalog(spark, base))


def linear_trend_points(spark: SparkSession, base: str) -> DataFrame:
    """Scatter points of all eligible items with fitted values on the price and log-owner trend lines."""
    return inf.trend_points(_catalog(spark, base))


def trend_by_price_band(spark: SparkSession, base: str) -> DataFrame:
    """One score-on-price trend line per price band."""
    return inf.grouped_trend(_catalog(spark, base))


def shape_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Bias-corrected skewness and kurtosis of the main metrics."""
    return inf.shape_statistics(_catalog(spark, base), {
        "wilson_score": F.col("wilson_score"), "price": F.col("price"),
        "total_ratings": F.col("positive_ratings") + F.col("negative_ratings"),
        "rating_ratio": F.col("rating_ratio"),
    })


def tag_vif(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation factors of tag indicators."""
    return inf.variance_inflation(_catalog(spark, base))


def bootstrap_mean_ci(spark: SparkSession, base: str, replicates: int = 1000) -> DataFrame:
    """Bootstrap interval of mean score per price band."""
    return inf.bootstrap_mean_interval(_catalog(spark, base), replicates=replicates)


def tier_mean_intervals(spark: SparkSession, base: str, replicates: int = 1000) -> DataFrame:
    """Bootstrap interval of mean Wilson score per popularity tier."""
    df = _catalog(spark, base).select(_tier().alias("tier"), "wilson_score")
    return inf.bootstrap_mean_interval(df, group="tier", replicates=replicates)


def test_summary(spark: SparkSession, base: str) -> DataFrame:
    """The four-row statistics verification table."""
    return inf.test_summary(_catalog(spark, base), _tier())


def drilldown_year_overview(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Headline figures and price-score relation of one release year."""
    return inf.year_overview(_catalog(spark, base), year)


def raw_preview(spark: SparkSession, base: str, rows: int = 3) -> DataFrame:
    """The first raw items, before any cleaning."""
    return order.first_distinct_rows(read_table(spark, base, "raw_games"), rows, "appid")


# Distributions ---------------------------------------------------------------------------


def price_histogram(spark: SparkSession, base: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of prices."""
    return dist.equal_width_histogram(_catalog(spark, base), "price", bins)


def score_histograms(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of the raw ratio and the Wilson score, each over its own range."""
    return dist.equal_width_histograms(_catalog(spark, base), ("rating_ratio", "wilson_score"), bins, "metric")


def variable_histograms(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of ratio, price and score, as plotted beside their skewness."""
    return dist.equal_width_histograms(_catalog(spark, base), ("rating_ratio", "price", "wilson_score"), bins, "variable")


def price_histogram_under_60(spark: SparkSession, base: str, bins: int = 40, below: float = 60.0) -> DataFrame:
    """Equal-width histogram of the prices below ``below``, over their own range."""
    return dist.equal_width_histogram(_catalog(spark, base).where(F.col("price") < F.lit(below)), "price", bins)


def density_curves(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of score per price band."""
    return dist.density_curve(_catalog(spark, base), "wilson_score", "price_group", max_groups=len(presets.PRICE_BAND_LABELS))


def distribution_densities(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of score for paid and free items, and of ratio, price and score overall."""
    df = _catalog(spark, base)
    kind = F.when(F.col("is_free") == F.lit(0), "paid").when(F.col("is_free") == F.lit(1), "free")
    by_kind = dist.density_curve(df.select(kind.alias("series"), "wilson_score"), "wilson_score", "series", max_groups=2)
    columns = {c: F.col(c) for c in ("rating_ratio", "price", "wilson_score")}
    overall = dist.long_values(df, columns, []).withColumnRenamed("variable", "series")
    return by_kind.unionByName(dist.density_curve(overall, "value", "series", cut=0.0, max_groups=len(columns)))


def normality_all_rows(spark: SparkSession, base: str) -> DataFrame:
    """Shapiro-Wilk test of ratio, price and score over every catalog row."""
    return dist.normality_all_rows(_catalog(spark, base), {c: F.col(c) for c in ("rating_ratio", "price", "wilson_score")})


def qq_points(spark: SparkSession, base: str) -> DataFrame:
    """Normal Q-Q points of score, price and ratio on a seeded sample."""
    df = _catalog(spark, base)
    return dist.qq_points(df, {"wilson_score": F.col("wilson_score"), "price": F.col("price"),
                               "rating_ratio": F.col("rating_ratio")}, ["appid"], presets.QQ_SAMPLE, presets.SAMPLE_SEED)


def normality_screen(spark: SparkSession, base: str) -> DataFrame:
    """Shapiro-Wilk screen of score, price and vote total on a seeded sample."""
    df = _catalog(spark, base)
    return dist.normality_screen(df, {
        "wilson_score": F.col("wilson_score"), "price": F.col("price"),
        "total_ratings": F.col("positive_ratings") + F.col("negative_ratings"),
    }, ["appid"], presets.NORMALITY_SAMPLE, presets.SAMPLE_SEED)
