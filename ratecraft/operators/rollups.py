"""Catalog rollups: headline figures, counts, tag and developer rankings, co-occurrence.

Tag statistics read the 0/1 indicator columns. Rows are first grouped by the set of tags
they carry, a hash aggregate that combines map-side, so a hot tag set is one partial row
per partition. Only the distinct tag sets, few compared with the rows, are then expanded
into tags or tag pairs and summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.scoring import category_order
from ratecraft.operators.catalog import carried_tags, indicator_columns, quoted, tag_name
from ratecraft.operators.joins import join_figures
from ratecraft.operators.ordering import ranked_rows



def vote_total() -> Column:
    """``positive_ratings + negative_ratings``, the default weight of score averages."""
    return F.col("positive_ratings") + F.col("negative_ratings")


def _unpivot_row(agg_row: DataFrame, names: Sequence[str], fields: dict[str, str], key: str = "tag") -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>_<i>`` into one row per name."""
    structs = []
    for i, name in enumerate(names):
        parts = [F.lit(name).alias(key)]
        parts += [F.col(f"{alias}_{i}").alias(out) for out, alias in fields.items()]
        structs.append(F.struct(*parts))
    return agg_row.select(F.inline(F.array(*structs)))


def _position(order: Sequence[Column]) -> Column:
    """1-based position over a small, already-aggregated result."""
    return F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int")


def kpi_summary(df: DataFrame) -> DataFrame:
    """Row count, mean price, mean score and vote total; every figure is 0 on empty input."""
    return df.agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.avg("price"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.avg("wilson_score"), F.lit(0.0)).alias("avg_wilson"),
        F.coalesce(F.sum(vote_total()), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def count_by(df: DataFrame, key: str, out: str = "games") -> DataFrame:
    """Rows per non-NULL key value (NULL keys are left out)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def tag_counts(df: DataFrame) -> DataFrame:
    """Rows per tag indicator (value exactly 1), every tag listed, ranked by count then tag."""
    cols = indicator_columns(df)
    tags = [tag_name(c) for c in cols]
    row = df.agg(*[F.count_if(quoted(c) == F.lit(1)).alias(f"items_{i}") for i, c in enumerate(cols)])
    long = _unpivot_row(row, tags, {"items": "items"})
    return long.select(
        "tag", F.col("items").cast("bigint").alias("items"),
        _position([F.col("items").desc(), F.col("tag").asc()]).alias("rank"),
    )


def _tag_sets(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per distinct carried-tag set: ``_rows`` and, per measure, ``_sum_<m>`` and ``_cnt_<m>``.

    Sums and counts skip NULLs, so means and weighted means can be rebuilt exactly per tag.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in measures:
        aggs += [F.sum(name).alias(f"_sum_{name}"), F.count(name).alias(f"_cnt_{name}")]
    projected = df.select(carried_tags(df).alias("_tags"), *[e.alias(n) for n, e in measures.items()])
    return projected.groupBy("_tags").agg(*aggs)


def tag_performance(df: DataFrame, min_support: int = 30, weight: Column | None = None) -> DataFrame:
    """Per tag with at least ``min_support`` member rows: count, mean and vote-weighted scores.

    ``weighted_x = sum(x * w) / sum(w)`` over member rows (NULL when the weights sum to 0);
    ranked by weighted score descending, ties by tag.
    """
    weight = vote_total() if weight is None else weight
    sets = _tag_sets(df, {
        "w": weight,
        "ws": weight * F.col("wilson_score"),
        "wr": weight * F.col("rating_ratio"),
        "s": F.col("wilson_score"),
        "p": F.col("price"),
    })
    per_tag = sets.select(F.explode("_tags").alias("tag"), "*").groupBy("tag").agg(
        F.sum("_rows").alias("games"),
        F.try_divide(F.sum("_sum_s"), F.sum("_cnt_s")).alias("avg_wilson"),
        F.try_divide(F.sum("_sum_ws"), F.sum("_sum_w")).alias("weighted_wilson"),
        F.try_divide(F.sum("_sum_wr"), F.sum("_sum_w")).alias("weighted_ratio"),
        F.try_divide(F.sum("_sum_p"), F.sum("_cnt_p")).alias("avg_price"),
    )
    kept = per_tag.where(F.col("games") >= F.lit(min_support))
    return kept.select(
        "tag", F.col("games").cast("bigint").alias("games"), "avg_wilson", "weighted_wilson",
        "weighted_ratio", "avg_price",
        _position([F.col("weighted_wilson").desc_nulls_last(), F.col("tag").asc()]).alias("rank"),
    )


def price_band_summary(df: DataFrame, order: Sequence[str] = presets.PRICE_BAND_LABELS) -> DataFrame:
    """Per price band: named rows, mean ratio, mean and sample std of score, mean price."""
    return (
        df.where(F.col("price_group").isNotNull())
        .groupBy("price_group")
        .agg(
            F.count("name").alias("games"),
            F.avg("rating_ratio").alias("avg_ratio"),
            F.avg("wilson_score").alias("avg_wilson"),
            F.stddev_samp("wilson_score").alias("std_wilson"),
            F.avg("price").alias("avg_price"),
        )
        .select(
            "price_group", category_order("price_group", order).alias("band_order"),
            F.col("games").cast("bigint").alias("games"), "avg_ratio", "avg_wilson", "std_wilson", "avg_price",
        )
    )


def group_scores(df: DataFrame, key: str, weight: Column | None = None) -> DataFrame:
    """Per non-NULL key: rows, vote-weighted score and ratio, mean price (a mergeable aggregate)."""
    weight = vote_total() if weight is None else weight
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.try_divide(F.sum(weight * F.col("wilson_score")), F.sum(weight)).alias("weighted_wilson"),
            F.try_divide(F.sum(weight * F.col("rating_ratio")), F.sum(weight)).alias("weighted_ratio"),
            F.avg("price").alias("avg_price"),
        )
    )


def group_leaderboard(df: DataFrame, key: str = "developer", min_support: int = 3, k: int = 20) -> DataFrame:
    """Top ``k`` keys with at least ``min_support`` rows by weighted score (ties by key)."""
    order = [F.col("weighted_wilson").desc_nulls_last(), F.col(key).asc()]
    top = group_scores(df, key).where(F.col("games") >= F.lit(min_support)).orderBy(*order).limit(k)
    return top.select(
        _position(order).alias("rank"), key, F.col("games").cast("bigint").alias("games"),
        "weighted_wilson", "weighted_ratio", "avg_price",
    )


def leaderboard_shares(df: DataFrame, key: str = "developer", min_support: int = 3, k: int = 30,
                       width: int = 30) -> DataFrame:
    """Treemap cells: the top ``k`` keys, labels cut to ``width`` characters, equal labels merged.

    A merged cell sums the games and count-weights the score.
    """
    top = group_leaderboard(df, key, min_support, k)
    return (
        top.withColumn("label", F.substring(F.col(key), 1, width))
        .groupBy("label")
        .agg(
            F.sum("games").cast("bigint").alias("games"),
            F.try_divide(F.sum(F.col("games") * F.col("weighted_wilson")), F.sum("games")).alias("weighted_wilson"),
        )
    )


def tag_cooccurrence(df: DataFrame) -> DataFrame:
    """Rows carrying both tags, for every pair ``tag_a >= tag_b`` (diagonal and zeros included).

    Rows are counted per distinct tag set; each distinct set is expanded into its own tag
    pairs, and the full pair grid (bounded by the vocabulary) supplies the zero cells.
    """
    tags = sorted(tag_name(c) for c in indicator_columns(df))
    sets = df.select(F.array_sort(carried_tags(df)).alias("_tags")).groupBy("_tags").agg(
        F.count(F.lit(1)).alias("_rows"))
    pairs = sets.select(
        F.explode(F.flatten(F.transform(
            "_tags", lambda a: F.transform(F.filter("_tags", lambda b: b <= a),
                                           lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))
        ))).alias("_pair"),
        "_rows",
    ).groupBy(F.col("_pair.tag_a").alias("tag_a"), F.col("_pair.tag_b").alias("tag_b")).agg(
        F.sum("_rows").alias("items"))
    spark = df.sparkSession
    vocabulary = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    grid = spark.createDataFrame([(t,) for t in tags], "tag_a string").select(
        "tag_a", F.explode(F.filter(vocabulary, lambda b: b <= F.col("tag_a"))).alias("tag_b"))
    cells = len(tags) * (len(tags) + 1) // 2
    return join_figures(grid, pairs, ["tag_a", "tag_b"], "left", max_rows=cells).select(
        "tag_a", "tag_b", F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"))


def untagged_count(df: DataFrame) -> DataFrame:
    """Rows with no tag, counted by indicators (NULL as 0) and by the tag list."""
    cols = indicator_columns(df)
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(quoted(c), F.lit(0))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(total == F.lit(0)).alias("untagged_by_indicators"),
        F.count_if(F.size("genres") == F.lit(0)).alias("untagged_by_genres"),
    )


def melt_metrics(df: DataFrame, id_col: str = "appid", metrics: Sequence[str] = ("rating_ratio", "wilson_score")) -> DataFrame:
    """Wide metric columns to ``(id, metric, score)`` rows; NULL scores are kept."""
    return df.unpivot([id_col], list(metrics), "metric", "score").select(
        id_col, "metric", F.col("score").cast("double").alias("score")
    )


def pearson_r(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL (no error) when either side is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def score_divergence(df: DataFrame, a: str = "rating_ratio", b: str = "wilson_score") -> DataFrame:
    """Largest and mean ``|a - b|`` and the correlation of ``a`` and ``b`` over complete rows."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    gap = F.abs(F.col(a) - F.col(b))
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(gap).alias("max_gap"),
        F.avg(gap).alias("mean_gap"),
        pearson_r(F.col(a), F.col(b)).alias("r"),
    )


def column_ranges(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Min and max (as DOUBLE) of named expressions, one row per name."""
    aggs = []
    for i, expr in enumerate(columns.values()):
        aggs += [F.min(expr.cast("double")).alias(f"min_{i}"), F.max(expr.cast("double")).alias(f"max_{i}")]
    return _unpivot_row(df.agg(*aggs), list(columns), {"min": "min", "max": "max"}, key="column_name")


def distinct_domains(df: DataFrame) -> DataFrame:
    """Sorted domains offered by filter widgets: years, developers and tags, with ordinals.

    Each domain is de-duplicated by an aggregate first. Years are a small domain and are
    numbered by a window; developers and free-text tags can grow with the catalog, so they
    are numbered by the global ranking, never in a single task. Text order is binary UTF-8
    order, which equals code point order.
    """
    years = df.where(F.col("year").isNotNull()).select("year").distinct().select(
        F.lit("year").alias("domain"), F.col("year").cast("string").alias("value"),
        F.row_number().over(Window.orderBy("year")).cast("int").alias("ordinal"))
    tags = df.select(F.explode("genres").alias("value")).where(F.col("value").isNotNull()).distinct()
    tags = ranked_rows(tags, [("value", False)]).select(
        F.lit("tag").alias("domain"), "value", F.col("rank").cast("int").alias("ordinal"))
    devs = df.where(F.col("developer").isNotNull()).select(F.col("developer").alias("value")).distinct()
    devs = ranked_rows(devs, [("value", False)]).select(
        F.lit("developer").alias("domain"), "value", F.col("rank").cast("int").alias("ordinal"))
    return years.unionByName(devs).unionByName(tags)


def top_keys_by_count(df: DataFrame, key: Column, k: int = 5, out: str = "developer") -> DataFrame:
    """The ``k`` most frequent non-NULL key values, ties by value (code point order)."""
    counts = df.select(key.alias(out)).where(F.col(out).isNotNull()).groupBy(out).agg(
        F.count(F.lit(1)).alias("games"))
    order = [F.col("games").desc(), F.col(out).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(_position(order).alias("rank"), out, F.col("games").cast("bigint").alias("games"))
