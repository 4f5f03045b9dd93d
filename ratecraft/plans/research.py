"""Pricing and tag research over crawls and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.operators.catalog import carried_tags, indicator_columns, quoted, tag_name
from ratecraft.operators.censored import typical_from_ranges
from ratecraft.operators.regression import least_squares
from ratecraft.plans.publishing import judge_rows
from ratecraft.session import read_table, run_folder
from ratecraft.sources.files import write_parquet
from ratecraft.sources.landed import parse_detail_responses

STATE = ("list_price", "price", "discount_percent")


def _runs(rows: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Join neighbouring rows (by ``valid_from``) of equal price state within ``parts``."""
    order = Window.partitionBy(*parts).orderBy("valid_from")
    state = F.struct(*STATE)
    marked = rows.withColumn("_new", (~state.eqNullSafe(F.lag(state).over(order))).cast("int"))
    marked = marked.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*parts, "_run").agg(
        F.min("valid_from").alias("valid_from"), *[F.first(c).alias(c) for c in STATE], F.sum("responses").alias("responses"), F.max("last_seen").alias("last_seen")).drop("_run")


def price_history(responses: DataFrame) -> DataFrame:
    """One interval per app and unbroken price state, from all valid detail responses."""
    return _price_intervals(responses).drop("last_seen")


def _price_intervals(responses: DataFrame) -> DataFrame:
    """The price history, with the time of each interval's last response.

    Responses are joined into runs per app and day first, so that an app crawled very often
    brings few rows to the second pass over its whole history.
    """
    valid = parse_detail_responses(responses).where("valid").select(
        "appid", F.col("fetched_at").alias("valid_from"), F.to_date("fetched_at").alias("_day"),
        F.col("store_list_price").alias("list_price"), F.col("store_price").alias("price"), F.col("store_discount").alias("discount_percent"),
        F.lit(1).cast("bigint").alias("responses"), F.col("fetched_at").alias("last_seen"),
    ).dropDuplicates(["appid", "_day", "valid_from"])
    runs = _runs(_runs(valid, ["appid", "_day"]).drop("_day"), ["appid"])
    until = F.lead("valid_from").over(Window.partitionBy("appid").orderBy("valid_from"))
    return runs.select("appid", "valid_from", until.alias("valid_to"), *STATE, "responses", "last_seen")


def price_index(responses: DataFrame) -> DataFrame:
    """Per day: priced and discounted apps, their mean price and a chained price index.

    An app counts with the price in force at the end of the day. The index starts at 100 and
    follows the apps priced on both of two neighbouring days, so newly crawled apps do not
    move it. Only changes of state are summed per day, never one row per app and day; what
    follows has one row per day. Prices are summed in whole cents.
    """
    started = F.to_date("valid_from")
    history = Window.partitionBy("appid").orderBy("valid_from")
    cents = F.round(F.col("price") * F.lit(presets.CENTS_PER_UNIT)).cast("bigint")
    states = _price_intervals(responses).where(F.col("valid_to").isNull() | (F.to_date("valid_to") > started)).select(
        "appid", "valid_from", started.alias("day"), "last_seen", cents.alias("now"),
        (cents.isNotNull() & (F.coalesce("discount_percent", F.lit(0)) > F.lit(0))).cast("int").alias("cut"))
    states = states.withColumns({"before": F.lag("now").over(history), "cut_before": F.lag("cut", 1, 0).over(history)})
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    daily = states.groupBy("day").agg(
        (F.count("now") - F.count("before")).alias("apps"), F.sum(F.col("cut") - F.col("cut_before")).alias("discounted"),
        (total(F.col("now")) - total(F.col("before"))).alias("cents"),
        total(F.when(F.col("before").isNull(), F.col("now"))).alias("entered"), total(F.when(F.col("now").isNull(), F.col("before"))).alias("left"),
        F.max(F.to_date("last_seen")).alias("last_day"))
    days = Window.orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = daily.select(
        "day", "entered", "left", F.col("cents").alias("change"), *[F.sum(c).over(so_far).alias(c) for c in ("apps", "discounted", "cents")],
        F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.max("last_day").over(Window.partitionBy())).alias("until"))
    kept_before = F.col("cents") - F.col("change") - F.col("left")
    step = F.when(kept_before > F.lit(0), (F.col("cents") - F.col("entered")) / kept_before).otherwise(F.lit(1.0))
    indexed = sums.withColumn("price_index", F.lit(100.0) * F.product(step).over(so_far))
    return indexed.select(
        F.explode(F.sequence("day", "until")).alias("day"), F.col("apps").cast("bigint").alias("apps"), F.col("discounted").cast("bigint").alias("discounted"),
        F.try_divide(F.col("cents") / F.lit(presets.CENTS_PER_UNIT), F.col("apps")).alias("mean_price"), "price_index")


def track_records(apps: DataFrame) -> DataFrame:
    """Each app's developer and publisher record from releases before its own day.

    ``apps`` has one row per app. Releases are summed per studio and day before they are
    accumulated, so a studio with very many apps is a short list of days. NULL and empty
    studio names, and apps without a release date, have no record.
    """

    def record(studio: str) -> DataFrame:
        votes = F.when(F.col("wilson_score").isNotNull(), F.col("positive_ratings") + F.col("negative_ratings"))
        daily = apps.where(F.col("release_date").isNotNull() & (F.col(studio) != F.lit(""))).groupBy(studio, "release_date").agg(
            F.count(F.lit(1)).alias("n"), F.sum(votes).alias("votes"), F.sum(F.col("wilson_score") * votes).alias("weighted"))
        before = Window.partitionBy(studio).orderBy("release_date").rowsBetween(Window.unboundedPreceding, -1)
        return daily.select(
            studio, "release_date", F.sum("n").over(before).alias(f"{studio}_releases"),
            F.try_divide(F.sum("weighted").over(before), F.sum("votes").over(before)).alias(f"{studio}_score"),
            F.datediff("release_date", F.max("release_date").over(before)).cast("bigint").alias(f"{studio}_days"))

    both = apps.join(record("developer"), ["developer", "release_date"], "left").join(record("publisher"), ["publisher", "release_date"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return both.select(
        "appid", "release_date", count("developer_releases"), "developer_score", F.col("developer_days").alias("days_since_last"),
        count("publisher_releases"), "publisher_score")


def tag_trends(catalog: DataFrame, first_year: int = presets.PERIOD_FIRST_YEAR, last_year: int = presets.PERIOD_LAST_YEAR) -> DataFrame:
    """Each tag's yearly share of items and of votes, and both trend lines' value a year on.

    Rows are summed per year and set of carried tags before they are spread over the tags.
    """
    rows = catalog.where(F.col("year").between(first_year, last_year))
    votes = F.coalesce(F.col("positive_ratings") + F.col("negative_ratings"), F.lit(0))
    sets = rows.groupBy("year", carried_tags(catalog).alias("tags")).agg(F.count(F.lit(1)).alias("items"), F.sum(votes).alias("votes"))
    years = sets.groupBy("year").agg(F.sum("items").alias("all_items"), F.sum("votes").alias("all_votes"))
    tags = F.array(*[F.lit(tag_name(c)) for c in indicator_columns(catalog)]).cast("array<string>")
    carried = sets.select("year", F.explode("tags").alias("tag"), "items", "votes").groupBy("year", "tag").agg(
        F.sum("items").alias("items"), F.sum("votes").alias("votes"))
    known = years.withColumn("tag", F.explode(tags)).join(carried, ["year", "tag"], "left").select(
        "tag", F.col("year").cast("bigint").alias("year"), F.lit(False).alias("is_forecast"), F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        (F.coalesce("items", F.lit(0)) / F.col("all_items")).alias("item_share"),
        F.coalesce(F.try_divide(F.coalesce("votes", F.lit(0)), "all_votes"), F.lit(0.0)).alias("vote_share"))
    since = F.col("year") - F.lit(first_year)

    def ahead(share: str):
        line = F.regr_intercept(F.col(share), since) + F.regr_slope(F.col(share), since) * (F.max(since) + F.lit(1))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), line)).alias(share)

    forecast = known.groupBy("tag").agg(
        (F.max("year") + F.lit(1)).alias("year"), F.count(F.lit(1)).alias("_years"), ahead("item_share"), ahead("vote_share")
    ).where("_years >= 2").select("tag", "year", F.lit(True).alias("is_forecast"), F.lit(None).cast("bigint").alias("items"), "item_share", "vote_share")
    return known.unionByName(forecast)


def score_drivers_of(catalog: DataFrame) -> DataFrame:
    """Least squares of Wilson score on price, release year and all tag indicators."""
    terms = {"price": F.col("price"), "year": F.col("year") - F.lit(presets.PERIOD_FIRST_YEAR)}
    terms |= {tag_name(c): quoted(c) for c in sorted(indicator_columns(catalog))}
    return least_squares(catalog, terms, F.col("wilson_score"))


# Jobs over a folder of tables -------------------------------------------------------------


def store_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Each app's store prices over time, one interval per price and discount."""
    return price_history(read_table(spark, base, "detail_responses"))


def store_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Store prices day by day, with an index that only real price changes move."""
    return price_index(read_table(spark, base, "detail_responses"))


def release_track_record(spark: SparkSession, base: str) -> DataFrame:
    """What each published app's developer and publisher had released before, and how it was received."""
    folder = run_folder(spark, "track_record")
    judged = judge_rows(read_table(spark, base, "catalog_snapshot"), f"{folder}/checked")
    columns = ("appid", "release_date", "developer", "publisher", "wilson_score", "positive_ratings", "negative_ratings")
    write_parquet(judged.where("outcome = 'published'").select(*columns), f"{folder}/apps")
    return track_records(spark.read.parquet(f"{folder}/apps"))


def censored_owner_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Typical owners per price band, the lowest owner range included."""
    catalog = read_table(spark, base, "catalog_snapshot")
    return typical_from_ranges(catalog, "price_group", F.col("owners_min"), F.col("owners_max"), "typical_owners")


def tag_trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Yearly tag shares of releases and votes, extended to the next year."""
    return tag_trends(read_table(spark, base, "catalog_snapshot"))


def score_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How price relates to Wilson score with tags and release year held constant."""
    return score_drivers_of(read_table(spark, base, "catalog_snapshot"))
