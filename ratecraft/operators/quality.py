"""Data-quality rules, audit findings, schema conformance, code book and fingerprints.

Every row rule is a violation predicate; a whole suite is evaluated as one aggregate of
``count_if`` counters over all rows (never a sample), then unpivoted into one row per rule.
Schema checks read only the schema and the small code-book table, never the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft import presets
from ratecraft.functions.cleaning import name_too_long, tag_keys
from ratecraft.operators.catalog import carried_tags, indicator_columns, quoted



def _votes() -> Column:
    return F.col("positive_ratings") + F.col("negative_ratings")


def _midpoint() -> Column:
    return F.floor((F.col("owners_min") + F.col("owners_max")) / F.lit(2)).cast("bigint")


def _nullable_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _any(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def catalog_rules(df: DataFrame,
                  first_year: int = presets.PERIOD_FIRST_YEAR,
                  last_year: int = presets.PERIOD_LAST_YEAR,
                  min_votes: int = presets.MIN_VOTES_RULE,
                  bands: Sequence[str] = presets.PRICE_BAND_LABELS) -> dict[str, Column]:
    """Row-level violation predicates of the curated catalog, by rule name.

    A predicate is true when the row violates the rule. Comparisons with a NULL side are no
    violation unless the rule is about presence.
    """
    ind = [quoted(c) for c in indicator_columns(df)]

    def out_of_unit(c: Column) -> Column:
        return c.isNull() | (c < F.lit(0.0)) | (c > F.lit(1.0))

    return {
        "id_name_present": F.col("appid").isNull() | F.col("name").isNull(),
        "price_non_negative": F.col("price").isNull() | (F.col("price") < F.lit(0.0)),
        "ratio_in_range": out_of_unit(F.col("rating_ratio")),
        "score_in_range": out_of_unit(F.col("wilson_score")),
        "year_in_window": F.col("year").isNull() | ~F.col("year").between(first_year, last_year),
        "min_votes": _votes().isNull() | (_votes() < F.lit(min_votes)),
        "year_matches_date": _nullable_true(F.col("year") != F.year("release_date")),
        "free_zero_price": _nullable_true((F.col("is_free") == F.lit(1)) & (F.col("price") > F.lit(0.0))),
        "paid_positive_price": _nullable_true((F.col("is_free") == F.lit(0)) & (F.col("price") == F.lit(0.0))),
        "censored_bound_null": _nullable_true(~F.col("owners_min_known") & F.col("owners_min").isNotNull()),
        "min_le_max": _nullable_true(F.col("owners_min") > F.col("owners_max")),
        "midpoint_consistent": _nullable_true(F.col("owners_midpoint") != _midpoint()),
        "discount_range": _nullable_true(~F.col("discount").between(0, 100)),
        "band_domain": F.col("price_group").isNull() | ~F.col("price_group").isin(list(bands)),
        "name_length": _nullable_true(name_too_long("name")),
        "indicators_binary": _any([c.isNull() | ~c.isin(0, 1) for c in ind]),
        "indicators_match_tags": _nullable_true(F.array_sort(carried_tags(df)) != tag_keys("genres")),
    }


def validate_catalog(df: DataFrame) -> DataFrame:
    """Run the rule suite over all rows: one row per rule with its violation count and PASS/FAIL.

    ``unique_appid`` counts rows beyond the distinct non-NULL ids; the other rules count
    offending rows. All counters come from a single aggregate.
    """
    rules = catalog_rules(df)
    aggs = [(F.count(F.lit(1)) - F.count_distinct("appid")).alias("v_0")]
    aggs += [F.count_if(pred).alias(f"v_{i + 1}") for i, pred in enumerate(rules.values())]
    names = ["unique_appid", *rules]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"v_{i}").cast("bigint").alias("violations"),
            F.when(F.col(f"v_{i}") == F.lit(0), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
        )
        for i, name in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def overall_verdict(results: DataFrame) -> str:
    """PASS only when every rule passed (an action over the small result table)."""
    failed = results.where(F.col("result") != F.lit("PASS")).limit(1).count()
    return "FAIL" if failed else "PASS"


def logic_checks(df: DataFrame,
                 first_year: int = presets.PERIOD_FIRST_YEAR,
                 last_year: int = presets.PERIOD_LAST_YEAR,
                 min_votes: int = presets.MIN_VOTES_RULE) -> dict[str, Column]:
    """Business-logic findings of the audit; a NULL comparison finds nothing."""
    ind = [quoted(c) for c in indicator_columns(df)]
    return {
        "free_but_priced": (F.col("is_free") == F.lit(1)) & (F.col("price") > F.lit(0.0)),
        "paid_but_zero": (F.col("is_free") == F.lit(0)) & (F.col("price") == F.lit(0.0)),
        "votes_below_100": _votes() < F.lit(min_votes),
        "year_out_of_range": ~F.col("year").between(first_year, last_year),
        "min_above_max": F.col("owners_min") > F.col("owners_max"),
        "midpoint_mismatch": F.col("owners_midpoint") != _midpoint(),
        "bad_indicator": _any([_nullable_true(~c.isin(0, 1)) for c in ind]),
    }


def rule_samples(df: DataFrame, checks: dict[str, Column], key: str = "appid",
                 samples: dict[str, int] | None = None, default_samples: int = 3) -> DataFrame:
    """Per violated check: offending row count (copies included) and the smallest distinct keys.

    Each row is exploded into the checks it violates. Counts are a mergeable aggregate;
    samples use a ``dense_rank`` limit per check, which Spark trims per partition before
    the shuffle, so a check violated by most rows still moves only a few keys.
    """
    samples = samples or {}
    names = list(checks)
    violated = F.filter(
        F.array(*[F.when(_nullable_true(pred), F.lit(n)) for n, pred in checks.items()]),
        lambda x: x.isNotNull(),
    )
    hits = df.select(F.col(key), F.explode(violated).alias("check_name"))
    counts = hits.groupBy("check_name").agg(F.count(F.lit(1)).alias("count"))
    limit = F.lit(default_samples)
    for n in names:
        if n in samples:
            limit = F.when(F.col("check_name") == F.lit(n), F.lit(samples[n])).otherwise(limit)
    w = Window.partitionBy("check_name").orderBy(F.col(key).asc())
    most = max([default_samples, *samples.values()])
    ranked = hits.where(F.col(key).isNotNull()).withColumn("_r", F.dense_rank().over(w))
    # A literal bound right above the window lets Spark plan a per-partition group limit.
    ranked = ranked.where(F.col("_r") <= F.lit(most))
    sampled = ranked.where(F.col("_r") <= limit).groupBy("check_name").agg(
        F.to_json(F.array_sort(F.collect_set(key))).alias("sample"))
    return counts.join(sampled, "check_name", "left").select(
        "check_name", F.col("count").cast("bigint").alias("count"), "sample")


def type_family(dtype: T.DataType) -> str:
    """Code-book type family of a Spark type."""
    if isinstance(dtype, T.ArrayType):
        return presets.LIST_FAMILY
    return presets.TYPE_FAMILIES.get(dtype.simpleString(), dtype.simpleString())


def schema_table(spark: SparkSession, schema: T.StructType, prefix: str = presets.TAG_PREFIX) -> DataFrame:
    """The schema as a small table: position, column name, type family and code-book key."""
    rows = []
    for pos, f in enumerate(schema.fields):
        is_ind = f.name.startswith(prefix) and f.name != "genres"
        rows.append((pos, f.name, type_family(f.dataType), prefix + "*" if is_ind else f.name))
    return spark.createDataFrame(rows, "pos int, column_name string, family string, doc_key string")


def schema_findings(catalog: DataFrame, contract: DataFrame) -> DataFrame:
    """Type mismatches, undocumented catalog columns and missing stored contract columns."""
    spark = catalog.sparkSession
    cols = schema_table(spark, catalog.schema)
    doc = contract.select(F.col("column_name").alias("doc_key"), "dtype", "storage")
    joined = cols.join(doc, "doc_key", "left")
    typed = joined.where(F.col("dtype").isNotNull() & (F.col("family") != F.col("dtype"))).select(
        F.concat(F.lit("type:"), "column_name").alias("check_name"))
    undocumented = joined.where(F.col("dtype").isNull()).select(
        F.concat(F.lit("undocumented:"), "column_name").alias("check_name"))
    missing = doc.where(F.col("storage") == F.lit("stored")).join(cols, "doc_key", "left_anti").select(
        F.concat(F.lit("missing:"), "doc_key").alias("check_name"))
    return typed.unionByName(undocumented).unionByName(missing).select(
        F.lit("schema").alias("category"), "check_name", F.lit(1).cast("bigint").alias("count"),
        F.lit(None).cast("string").alias("sample"))


def audit(catalog: DataFrame, contract: DataFrame) -> DataFrame:
    """Schema and business-logic findings in one table; a single ``all_passed`` row if none."""
    logic = rule_samples(catalog, logic_checks(catalog), samples={"bad_indicator": 2}).select(
        F.lit("logic").alias("category"), "check_name", "count", "sample")
    findings = schema_findings(catalog, contract).unionByName(logic)
    none = findings.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == F.lit(0)).select(
        F.lit("none").alias("category"), F.lit("all_passed").alias("check_name"),
        F.lit(0).cast("bigint").alias("count"), F.lit(None).cast("string").alias("sample"))
    return findings.unionByName(none)


def schema_conformance(catalog: DataFrame, contract: DataFrame,
                       core: Sequence[str] = presets.CURATED_CORE_COLUMNS,
                       forbidden: Sequence[str] = presets.FORBIDDEN_COLUMNS,
                       fragments: Sequence[str] = presets.FORBIDDEN_FRAGMENTS,
                       prefix: str = presets.TAG_PREFIX) -> DataFrame:
    """Column order, forbidden columns and type families against the code book (no data scan)."""
    spark = catalog.sparkSession
    names = catalog.columns
    indicators = [c for c in names if c.startswith(prefix) and c != "genres"]
    expected = list(core) + sorted(indicators)
    order_bad = [c for i, c in enumerate(names) if i >= len(expected) or expected[i] != c]
    order_bad += [c for c in expected if c not in names] + ([] if indicators else [f"{prefix}*"])
    lowered = [f.lower() for f in fragments]
    forbidden_bad = [c for c in names if c in forbidden or any(f in c.lower() for f in lowered)]
    local = spark.createDataFrame(
        [("column_order", ",".join(order_bad)), ("forbidden_absent", ",".join(forbidden_bad))],
        "check_name string, details string",
    )
    cols = schema_table(spark, catalog.schema)
    doc = contract.select(F.col("column_name").alias("doc_key"), "dtype")
    mism = cols.join(doc, "doc_key", "inner").where(F.col("family") != F.col("dtype"))
    types = mism.agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("pos", "column_name"))),
                                     lambda s: s["column_name"])).alias("details")
    ).select(F.lit("types_match").alias("check_name"), F.coalesce("details", F.lit("")).alias("details"))
    both = local.unionByName(types)
    return both.select(
        "check_name",
        F.when(F.col("details") == F.lit(""), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
        "details",
    )


def data_dictionary(catalog: DataFrame, contract: DataFrame, prefix: str = presets.TAG_PREFIX) -> DataFrame:
    """Code book rows (``genre_*`` expanded per indicator) joined with observed completeness.

    Profiles cover every stored row; ``total_ratings`` is profiled from its formula; contract
    columns absent from the catalog keep NULL profile values.
    """
    from ratecraft.operators.profiling import column_profile

    spark = catalog.sparkSession
    profiled = catalog.withColumn("total_ratings", _votes())
    profile = column_profile(profiled).select("column_name", "non_null", "null_pct", "distinct_count")
    keys = schema_table(spark, profiled.schema, prefix).select("column_name", "doc_key")
    doc = contract.select(F.col("column_name").alias("doc_key"), "dtype", "source", "storage", "description", "rule")
    rows = doc.join(keys, "doc_key", "left").select(
        F.coalesce(F.col("column_name"), F.col("doc_key")).alias("column_name"),
        "dtype", "source", "storage", "description", "rule",
    )
    return rows.join(profile, "column_name", "left").select(
        "column_name", "dtype", "source", "storage", "description", "rule",
        F.col("non_null").cast("bigint").alias("non_null"), "null_pct",
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
    )


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Order- and layout-independent fingerprint of a table's multiset of rows.

    Each row is encoded as JSON with explicit nulls (so NULL, ``""`` and 0 differ), hashed
    with SHA-256, and two 60-bit slices of the hashes are summed exactly as decimals.
    """
    enc = F.to_json(F.struct(*[quoted(c) for c in df.columns]), {"ignoreNullFields": "false"})
    h = F.sha2(enc, 256)
    a = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    b = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(a).alias("_a"), F.sum(b).alias("_b"))
    return row.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        F.concat_ws("-", F.col("row_count").cast("string"), F.coalesce(F.col("_a"), F.lit(0)).cast("string"),
                    F.coalesce(F.col("_b"), F.lit(0)).cast("string")).alias("digest"),
    )
