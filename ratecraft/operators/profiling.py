"""Profiling and diagnostics: completeness, distinct counts, summaries, retention.

A wide table is scanned once however many columns it has: counts come from one aggregate over
all columns, distinct values from one over (column, value) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft import presets
from ratecraft.functions.cleaning import is_censored_bucket, leading_iso_date
from ratecraft.operators.catalog import quoted
from ratecraft.operators.ordering import exact_quantiles


def distinct_rows_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Project ``columns`` and keep one row per ``key``.

    For inputs whose rows sharing a key are exact copies, this equals dropping identical
    rows while shuffling only the projected columns.
    """
    cols = list(dict.fromkeys([key, *columns]))
    return df.select(*[quoted(c) for c in cols]).dropDuplicates([key])


def _comparable(field: T.StructField) -> Column:
    """A value whose equality matches the column's (arrays and maps compared as JSON text)."""
    c = quoted(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c


def _value_text(field: T.StructField) -> Column:
    """The column as text that is equal exactly where its values are equal."""
    c = _comparable(field)
    if isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)  # local time repeats an hour when clocks go back
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        c = c + F.lit(0.0)  # -0.0 equals 0.0
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, non-NULL count, NULL percentage and exact distinct non-NULL count.

    Rows are cut into (column, value) pairs and counted per pair before the shuffle, so each
    shuffled row carries one value, never a whole row, and a common value travels once per
    partition.
    """
    fields = df.schema.fields
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), _value_text(f).alias("value")) for i, f in enumerate(fields)
    ])))
    counts = values.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("pos").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("values"),
    )
    columns = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields)
    ])))
    non_null = F.coalesce("filled", F.lit(0))
    return columns.join(F.broadcast(counts), "pos", "left").select(  # one row per column
        "column_name", "data_type", non_null.cast("bigint").alias("non_null"),
        F.try_divide(F.lit(100.0) * (F.col("rows") - non_null), F.col("rows")).alias("null_pct"),
        F.coalesce("values", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def _long_hashes(df: DataFrame) -> DataFrame:
    """One narrow row per (row, column): the column's position and a 64-bit hash of its value.

    NULL values keep a NULL hash. Hashing gives every column the same type, so a single
    grouped aggregate serves all columns and each group carries one small buffer.
    """
    pairs = [
        F.struct(F.lit(i).alias("pos"), F.when(_comparable(f).isNotNull(), F.xxhash64(_comparable(f))).alias("h"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.select(F.inline(F.array(*pairs)))


def approx_column_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: non-NULL count and NULL percentage (exact) and an approximate distinct count.

    Distinct counts come from HyperLogLog++ sketches (relative standard deviation ``rsd``),
    one per column in a grouped aggregate, so only one small sketch per column and partition
    crosses the shuffle. Columns whose estimate is below ``exact_below`` are then counted
    exactly over their value hashes; those columns have few values, so the second pass
    shuffles at most about ``exact_below`` keys per column and partition.
    """
    fields = df.schema.fields
    long = _long_hashes(df)
    sketch = {
        r["pos"]: r
        for r in long.groupBy("pos").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("h").alias("non_null"),
            F.approx_count_distinct("h", rsd).alias("estimate"),
        ).collect()
    }
    small = sorted(pos for pos, r in sketch.items() if r["estimate"] < exact_below)
    exact = {}
    if small:
        exact = {
            r["pos"]: r["exact"]
            for r in long.where(F.col("pos").isin(small) & F.col("h").isNotNull())
            .groupBy("pos").agg(F.count_distinct("h").alias("exact")).collect()
        }
    rows = []
    for i, f in enumerate(fields):
        r = sketch.get(i)
        total = r["rows"] if r else 0
        non_null = r["non_null"] if r else 0
        distinct = exact.get(i, 0) if i in small else (r["estimate"] if r else 0)
        null_pct = 100.0 * (total - non_null) / total if total else None
        rows.append((f.name, f.dataType.simpleString(), int(non_null), null_pct, int(distinct)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, non_null bigint, null_pct double, approx_distinct bigint"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL count and percentage of rows (one aggregate, then unpivoted)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(quoted(c).isNull()).alias(f"nc_{i}") for i, c in enumerate(names)]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nc_{i}").cast("bigint").alias("null_count"),
            F.try_divide(F.lit(100.0) * F.col(f"nc_{i}"), F.col("_rows")).alias("null_pct"),
        )
        for i, c in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def missingness_report(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL, most missing first (ties by name), with a rank."""
    nulls = null_counts(df).where(F.col("null_count") > F.lit(0))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return nulls.select("column_name", "null_count", "null_pct", F.row_number().over(w).cast("int").alias("rank"))


def classify_missingness(df: DataFrame, mnar: Sequence[str] = presets.MISSINGNESS_MNAR) -> DataFrame:
    """Columns with NULLs, labelled with their declared mechanism (MNAR or MCAR); no test is run."""
    nulls = null_counts(df).where(F.col("null_count") > F.lit(0))
    mech = F.when(F.col("column_name").isin(list(mnar)), F.lit("MNAR")).otherwise(F.lit("MCAR"))
    return nulls.select("column_name", "null_count", "null_pct", mech.alias("mechanism"))


def describe(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of numeric columns.

    Columns are unpivoted to ``(column_name, value)``; moments come from one grouped
    aggregate and quartiles from the bucketed exact-quantile operator.
    """
    long = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), quoted(c).cast("double").alias("value")) for c in columns
        ]))
    ).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    q = exact_quantiles(long, "value", (0.25, 0.5, 0.75), ["column_name"], buckets, max_groups=len(columns))
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    found = names.join(moments, "column_name", "left").join(q, "column_name", "left")
    return found.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean", "std",
        F.col("min").cast("double").alias("min"), F.col("q0").alias("p25"), F.col("q1").alias("p50"),
        F.col("q2").alias("p75"), F.col("max").cast("double").alias("max"),
    )


def describe_by(df: DataFrame, value: str, group: str, max_groups: int | None = None,
                buckets: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ``value`` per non-NULL group."""
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        group, F.col(value).cast("double").alias("value"))
    moments = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    q = exact_quantiles(rows, "value", (0.25, 0.5, 0.75), [group], buckets, max_groups=max_groups)
    return moments.join(q, group).select(
        group, F.col("count").cast("bigint").alias("count"), "mean", "std",
        F.col("min").cast("double").alias("min"), F.col("q0").alias("p25"), F.col("q1").alias("p50"),
        F.col("q2").alias("p75"), F.col("max").cast("double").alias("max"),
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str],
                     probs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (values present in the column) with exact counts, one pass.

    Rank error is at most ``n / accuracy``; a mergeable sketch per column, no shuffle of values.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = quoted(c).cast("double")
        aggs.append(F.percentile_approx(v, list(probs), accuracy).alias(f"pq_{i}"))
        aggs.append(F.count(v).alias(f"n_{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(p)).alias("p"),
            F.get(F.col(f"pq_{i}"), j).alias("value"),
            F.col(f"n_{i}").cast("bigint").alias("count"),
        )
        for i, c in enumerate(columns)
        for j, p in enumerate(probs)
    ]
    return row.select(F.inline(F.array(*structs)))


def zero_inflation(df: DataFrame, value: str = "average_forever", cohort: str = "year") -> DataFrame:
    """Mean and share of zeros of ``value`` per non-NULL cohort, plus a total row over all rows.

    Rows with a NULL value count in ``rows`` but not as zeros. Uses ``rollup`` so the total
    comes from the same aggregate.
    """
    agg = df.rollup(cohort).agg(
        F.grouping(cohort).alias("_total"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(value).alias(f"mean_{value}"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col(value) == F.lit(0)), F.count(F.lit(1))).alias("zero_pct"),
    )
    kept = agg.where((F.col("_total") == F.lit(1)) | F.col(cohort).isNotNull())
    return kept.select(
        F.col(cohort).cast("bigint").alias(cohort),
        (F.col("_total") == F.lit(1)).alias("is_total"),
        F.col("rows").cast("bigint").alias("rows"),
        f"mean_{value}",
        "zero_pct",
    )


def small_sample_rows(df: DataFrame, below: int = 10) -> DataFrame:
    """Items with fewer than ``below`` votes and their raw positive ratio."""
    total = F.col("positive") + F.col("negative")
    return df.where(total < F.lit(below)).select(
        "appid", "name", "positive", "negative",
        F.try_divide(F.col("positive").cast("double"), total.cast("double")).alias("raw_ratio"),
    )


def retention_funnel(raw: DataFrame,
                     min_votes_exclusive: int = presets.MIN_VOTES_EXCLUSIVE,
                     first_year: int = presets.PERIOD_FIRST_YEAR,
                     last_year: int = presets.PERIOD_LAST_YEAR) -> DataFrame:
    """Rows surviving each curation filter in turn, and the censored-owner share of survivors.

    All four counts come from one aggregate (cumulative conditions).
    """
    votes_ok = F.coalesce((F.col("positive") + F.col("negative")) > F.lit(min_votes_exclusive), F.lit(False))
    year = F.year(leading_iso_date("release_date"))
    period_ok = votes_ok & F.coalesce(year.between(first_year, last_year), F.lit(False))
    censored = period_ok & is_censored_bucket("owners")
    row = raw.agg(
        F.count(F.lit(1)).alias("c_0"),
        F.count_if(votes_ok).alias("c_1"),
        F.count_if(period_ok).alias("c_2"),
        F.count_if(censored).alias("c_3"),
    )
    stages = ["raw", "votes_over_100", "in_period", "censored_owners"]
    structs = []
    for i, stage in enumerate(stages):
        prev = F.col(f"c_{i - 1}") if i else None
        structs.append(F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(stage).alias("stage"),
            F.col(f"c_{i}").cast("bigint").alias("rows"),
            F.try_divide(F.lit(100.0) * F.col(f"c_{i}"), F.col("c_0")).alias("pct_of_raw"),
            (F.try_divide(F.lit(100.0) * F.col(f"c_{i}"), prev) if prev is not None else F.lit(None).cast("double")).alias("pct_of_previous"),
        ))
    return row.select(F.inline(F.array(*structs)))

