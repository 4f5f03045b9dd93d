"""Order statistics, ranks, quantiles and samples that scale past one task.

A global ``row_number`` or an exact ``percentile`` would funnel every value of a group into
one task. Instead, values are first counted per distinct value (a mergeable aggregate),
then cut into range buckets at approximate quantile edges. Running counts are taken inside
each bucket (a window partitioned by group and bucket) and bucket offsets come from a small
per-bucket table, so exact positions are assembled from bounded pieces. A hot value is a
single counted row, so skew in the data never becomes skew in the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.joins import join_figures
from ratecraft.session import run_folder, shuffle_partitions


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(16, 4 * shuffle_partitions(df.sparkSession))


_ALL = "_all"


def _grouped(df: DataFrame, groups: Sequence[str], max_groups: int | None = None
             ) -> tuple[DataFrame, list[str], int | None]:
    """Give ungrouped input one constant group so every step is an equi-keyed plan.

    Returns the frame, the key columns and the known bound on the number of groups (one for
    ungrouped input, else the caller's ``max_groups``).
    """
    if groups:
        return df, list(groups), max_groups
    return df.withColumn(_ALL, F.lit(0)), [_ALL], 1


def bucketed(df: DataFrame, value: str, groups: Sequence[str], buckets: int | None = None,
             max_groups: int | None = None) -> DataFrame:
    """Add ``bucket``: the index of the approximate-quantile range of ``value`` within its group.

    Equal values always share a bucket; NULL values get bucket -1. The edge table has one
    row per group; it is broadcast when ``max_groups`` bounds the groups.
    """
    b = _bucket_count(df, buckets)
    probs = F.array(*[F.lit(i / b) for i in range(1, b)]) if b > 1 else F.array().cast("array<double>")
    edges_agg = F.percentile_approx(F.col(value).cast("double"), probs, max(10_000, 10 * b)) if b > 1 else probs
    edges = df.groupBy(*groups).agg(edges_agg.alias("_edges"))
    joined = join_figures(df, edges, groups, "left", max_groups)
    v = F.col(value).cast("double")
    bucket = F.when(v.isNull(), F.lit(-1)).otherwise(F.size(F.filter("_edges", lambda e: e < v)))
    return joined.withColumn("bucket", bucket.cast("int")).drop("_edges")


def staged_value_counts(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of ``value`` per group with their count ``copies``, written once.

    Ranks and every figure taken from them read this table, so the rows are scanned once.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("copies"))
    path = run_folder(df.sparkSession, "value-counts")
    counts.write.parquet(path)
    return df.sparkSession.read.schema(counts.schema).parquet(path)


def value_ranks(df: DataFrame, value: str, groups: Sequence[str] = (), buckets: int | None = None,
                max_groups: int | None = None, weight: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``value`` per group with their rank span.

    Returns ``groups..., value, cnt, start, n`` where ``start`` is the 1-based rank of the
    value's first copy among the group's ``n`` sorted values; copies occupy
    ``start .. start + cnt - 1``. With ``weight``, a row stands for that many copies.
    """
    df, groups, max_groups = _grouped(df, groups, max_groups)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("cnt"))
    )
    counts = bucketed(counts, value, groups, buckets, max_groups)
    # Offsets of each bucket inside its group: a small table of groups x buckets.
    totals = counts.groupBy(*groups, "bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    by_group = Window.partitionBy(*groups).orderBy("bucket")
    totals = totals.select(
        *groups,
        "bucket",
        F.coalesce(
            F.sum("bucket_cnt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("bucket_cnt").over(Window.partitionBy(*groups)).alias("n"),
    )
    inside = Window.partitionBy(*groups, "bucket").orderBy(value)
    local = counts.select(
        *groups,
        value,
        "cnt",
        "bucket",
        F.coalesce(F.sum("cnt").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    table_rows = None if max_groups is None else max_groups * (_bucket_count(df, buckets) + 1)
    return join_figures(local, totals, [*groups, "bucket"], "inner", table_rows).select(
        *groups,
        value,
        "cnt",
        (F.col("offset") + F.col("before") + F.lit(1)).cast("bigint").alias("start"),
        F.col("n").cast("bigint").alias("n"),
    )


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                    buckets: int | None = None, max_groups: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``(n - 1) p`` of the sorted values.

    Returns one row per group with ``n`` and one column ``q<i>`` per probability, plus
    ``min`` and ``max``. Only the values at the needed positions are pulled out of the
    ranked table, through an equi-join on the group and a range filter.
    """
    df, keys, max_groups = _grouped(df, groups, max_groups)
    counts = staged_value_counts(df, value, keys)
    found = _quantiles_of(value_ranks(counts, value, keys, buckets, max_groups, "copies"), value, probs, keys)
    return found if groups else found.drop(_ALL)


def _quantiles_of(ranked: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str]) -> DataFrame:
    """Quantiles per group from the rank spans of :func:`value_ranks`."""
    v = F.col(value).cast("double")
    last = F.col("start") + F.col("cnt") - F.lit(1)
    aggs = [F.first("n").alias("n"), F.min(v).alias("min"), F.max(v).alias("max")]
    for i, p in enumerate(probs):
        h = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo_pos = F.floor(h) + F.lit(1)
        hi_pos = F.ceil(h) + F.lit(1)
        aggs.append(F.max(F.when((F.col("start") <= lo_pos) & (lo_pos <= last), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("start") <= hi_pos) & (hi_pos <= last), v)).alias(f"_hi{i}"))
    res = ranked.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n", "min", "max"]
    out = []
    for i, p in enumerate(probs):
        h = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        frac = h - F.floor(h)
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}"))
    return res.select(*cols, *out)


def box_summary(df: DataFrame, value: str, groups: Sequence[str] = (), buckets: int | None = None,
                max_groups: int | None = None) -> DataFrame:
    """Box-plot figures per group: n, quartiles, whiskers within 1.5 IQR, outlier count.

    Quartiles interpolate at ``(n - 1) p``; the whiskers are the most extreme values still
    inside the fences; outliers are values beyond the whiskers (copies counted). All figures
    come from one staged table of distinct values and their counts, not from the rows.
    """
    df, keys, max_groups = _grouped(df, groups, max_groups)
    ranked = value_ranks(staged_value_counts(df, value, keys), value, keys, buckets, max_groups, "copies")
    q = _quantiles_of(ranked, value, (0.25, 0.5, 0.75), keys).select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    fences = q.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_low_fence"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_high_fence"),
    )
    v = F.col(value).cast("double")
    joined = join_figures(ranked.drop("n"), fences, keys, "inner", max_groups)
    res = joined.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_low_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_high_fence"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_low_fence")) | (v > F.col("_high_fence")), F.col("cnt"))).alias("outliers"),
    )
    if not groups:  # a table without values still has its one row
        res = df.sparkSession.range(1).drop("id").join(res, F.lit(True), "left")
    whole = lambda name: F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name)
    return res.select(*groups, whole("n"), "q1", "median", "q3", "whisker_low", "whisker_high", whole("outliers"))


def ranked_rows(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Add ``rank``: the 1-based global position of each row in ``order``.

    ``order`` lists ``(column, descending)`` pairs, NULLs last, and should be a total order
    up to identical rows. Rows are range-partitioned and sorted on the whole key, so a hot
    leading value is split by its tie-breaks, and written once to the shared folder with
    their position in their partition. A rank is that position plus the sizes of the
    partitions before it (a broadcast table of one row per partition).
    """
    spark = df.sparkSession
    sort_cols = [(F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last()) for c, d in order]
    # The id holds the partition number above its lowest 33 bits and the row's position in them.
    placed = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).withColumn("_row", F.monotonically_increasing_id())
    path = run_folder(spark, "ranking")
    placed.write.parquet(path)
    local = spark.read.schema(placed.schema).parquet(path).withColumn("_bucket", F.shiftright("_row", 33))
    offsets = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)
    return (
        join_figures(local, offsets, ["_bucket"], "inner", max_rows=shuffle_partitions(spark))
        .withColumn("rank", (F.col("_offset") + position).cast("bigint"))
        .drop("_bucket", "_offset", "_row")
    )


def seeded_sample(df: DataFrame, n: int, seed: int, key_cols: Sequence[str],
                  groups: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per group, repeatable for a seed whatever the layout.

    Rows are ordered by a seeded 64-bit hash of their key columns (ties broken by the full
    row content hash); the first ``n`` are kept. Per group this plans as a window group
    limit, which trims each partition to ``n`` candidates before the shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    h2 = F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in df.columns])
    keyed = df.withColumn("_h", h).withColumn("_h2", h2)
    if not groups:
        return keyed.orderBy("_h", "_h2").limit(n).drop("_h", "_h2")
    w = Window.partitionBy(*groups).orderBy("_h", "_h2")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(n)).drop("_h", "_h2", "_rn")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ("appid",)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, planned as a per-partition limit)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def first_distinct_rows(df: DataFrame, n: int, key: str) -> DataFrame:
    """The first ``n`` distinct rows in the order of ``key``.

    They all lie among the ``n`` smallest keys, so only rows with these are compared whole.
    """
    keys = df.select(F.col(key).alias("_key")).distinct().orderBy(F.col("_key").asc_nulls_last()).limit(n)
    near = df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return preview(near.dropDuplicates(), n, [key])
