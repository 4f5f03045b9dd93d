"""Curation job: raw catalog -> published curated catalog, and the type-repair job.

Plan shape: curation is one narrow projection and filter per row, then a de-duplication
(only for inputs that may repeat rows). The data-dependent part - one indicator column per
tag - needs the tag vocabulary, which is gathered together with the publishing gate in a
single aggregate over a staged copy, so the raw input is scanned and shuffled once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.cleaning import (
    floor_midpoint,
    is_censored_bucket,
    leading_iso_date,
    owner_bounds,
    parse_tag_list,
    prefer_source,
    repair_indicator,
    flag_to_int,
    tag_keys,
    to_integer,
    to_number,
)
from ratecraft.functions.scoring import band, positive_ratio, wilson_lower_bound
from ratecraft.operators.catalog import indicator_columns, quoted
from ratecraft.session import read_table, run_folder
from ratecraft.sources.files import write_parquet

log = logging.getLogger(__name__)


class CurationGateError(RuntimeError):
    """Raised when kept rows break the publishing gate; nothing is published."""


def typed_raw_games(raw: DataFrame) -> DataFrame:
    """Raw table as stored (text dates, list-literal tags) -> typed release date and tag array."""
    return raw.select(
        "appid", "name", "developer_x", "developer_y", "publisher_x", "publisher_y",
        "positive", "negative", "owners", "initialprice", "discount", "ccu",
        leading_iso_date("release_date").alias("release_date"),
        parse_tag_list("genres").alias("genres"),
    )


def curate_rows(typed: DataFrame,
                first_year: int = presets.PERIOD_FIRST_YEAR,
                last_year: int = presets.PERIOD_LAST_YEAR,
                min_votes_exclusive: int = presets.MIN_VOTES_EXCLUSIVE,
                z: float = presets.WILSON_Z,
                dedupe: bool = False) -> DataFrame:
    """Row-level curation of typed raw rows.

    Keeps rows with more than ``min_votes_exclusive`` votes and a release year in the window
    (NULLs fail both), and every row whose list price is not a number: those are flagged
    ``quarantined`` and carry the offending text in ``list_price_text``. Adds ``tag_keys``
    (normalised tags used for the indicators). The price is the list price in cents / 100.
    With ``dedupe``, identical kept rows count once; the row filter runs first, so only
    surviving rows (and only the columns curation reads) are shuffled.
    """
    votes = F.col("positive") + F.col("negative")
    year = F.year("release_date").cast("bigint")
    listed = to_number("initialprice")
    kept = typed.where(((votes > F.lit(min_votes_exclusive)) & year.between(first_year, last_year)) | listed.isNull())
    if dedupe:
        kept = kept.dropDuplicates()
    price = listed / F.lit(float(presets.CENTS_PER_UNIT))
    lo, hi = owner_bounds("owners")
    censored = is_censored_bucket("owners")
    lo = F.when(censored, F.lit(None).cast("bigint")).otherwise(lo)
    return kept.select(
        F.col("appid").cast("bigint").alias("appid"),
        F.col("name"),
        F.col("release_date"),
        year.alias("year"),
        prefer_source("developer_y", "developer_x").alias("developer"),
        prefer_source("publisher_y", "publisher_x").alias("publisher"),
        price.alias("price"),
        F.when(price == F.lit(0.0), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("is_free"),
        to_integer("discount").alias("discount"),
        band(price).alias("price_group"),
        F.col("positive").cast("bigint").alias("positive_ratings"),
        F.col("negative").cast("bigint").alias("negative_ratings"),
        positive_ratio("positive", "negative").alias("rating_ratio"),
        wilson_lower_bound("positive", "negative", z).alias("wilson_score"),
        lo.alias("owners_min"),
        hi.alias("owners_max"),
        floor_midpoint(lo, hi).alias("owners_midpoint"),
        (~censored).alias("owners_min_known"),
        F.col("ccu").cast("bigint").alias("ccu"),
        F.col("genres"),
        tag_keys("genres").alias("tag_keys"),
        F.when(price.isNull(), F.col("initialprice")).alias("list_price_text"),
        price.isNull().alias("quarantined"),
    )


def gate_and_vocabulary(staged: DataFrame, ceiling: float = presets.PRICE_CEILING) -> list[str]:
    """The publishing gate, then the sorted tag vocabulary.

    Raises :class:`CurationGateError` when a kept price is negative or at least ``ceiling``,
    or a ratio lies outside 0..1. The gate is one aggregate of two flags; the vocabulary is
    de-duplicated by a distributed aggregate and becomes the columns of the published table.
    """
    row = staged.agg(
        F.max(((F.col("price") < F.lit(0.0)) | (F.col("price") >= F.lit(ceiling))).cast("int")).alias("bad_price"),
        F.max(((F.col("rating_ratio") < F.lit(0.0)) | (F.col("rating_ratio") > F.lit(1.0))).cast("int")).alias("bad_ratio"),
    ).first()
    if row["bad_price"] or row["bad_ratio"]:
        raise CurationGateError(
            f"curation gate failed: price out of range={bool(row['bad_price'])}, "
            f"ratio out of range={bool(row['bad_ratio'])}"
        )
    tags = staged.select(F.explode("tag_keys").alias("t")).distinct()
    return sorted(r["t"] for r in tags.collect())


def with_indicators(df: DataFrame, vocabulary: list[str], prefix: str = presets.TAG_PREFIX) -> DataFrame:
    """Core columns in stored order followed by one 0/1 indicator per tag, in name order."""
    indicators = [
        F.array_contains("tag_keys", F.lit(t)).cast("bigint").alias(prefix + t) for t in sorted(vocabulary)
    ]
    return df.select(*[F.col(c) for c in presets.CURATED_CORE_COLUMNS], *indicators)


def publish(curated: DataFrame, folder: str, validate: bool = True) -> DataFrame:
    """Stage, gate, and write the curated table under ``folder``; return the written table.

    Writes ``stage`` (partitioned by the quarantine flag, one pass over the input),
    ``quarantine`` is the flagged partition, and ``catalog`` is the published table with
    indicators. When ``validate`` is set, the rule suite runs on the written table and its
    verdict is logged.
    """
    spark = curated.sparkSession
    stage_path = f"{folder}/stage"
    counts = Observation("quarantine")
    observed = curated.observe(counts, F.count_if(F.col("quarantined")).alias("n"))
    write_parquet(observed, stage_path, partition_by=["quarantined"])
    staged = spark.read.parquet(stage_path)
    kept = staged.where(~F.col("quarantined"))
    quarantined = int(counts.get["n"] or 0)
    if quarantined:
        log.warning("curation: %d rows quarantined (list price is not a number) in %s", quarantined, stage_path)
    vocabulary = gate_and_vocabulary(kept)
    out = f"{folder}/catalog"
    write_parquet(with_indicators(kept, vocabulary), out)
    published = spark.read.parquet(out)
    if validate:
        from ratecraft.operators.quality import overall_verdict, validate_catalog

        verdict = overall_verdict(validate_catalog(published))
        log.info("curation: validation verdict on %s: %s", out, verdict)
    return published


def repair_types(catalog: DataFrame, prefix: str = presets.TAG_PREFIX) -> DataFrame:
    """Repair a stored catalog's flags and indicators, keeping every row and the column order.

    Indicators become 1 when at least 1, else 0 (NULL and junk give 0); ``is_free`` becomes 1
    when non-zero and 0 when zero, NULL staying NULL. Repairing twice equals repairing once.
    """
    indicators = set(indicator_columns(catalog, prefix))
    cols = []
    for c in catalog.columns:
        if c in indicators:
            cols.append(repair_indicator(quoted(c)).alias(c))
        elif c == "is_free":
            cols.append(flag_to_int(quoted(c)).alias(c))
        else:
            cols.append(quoted(c))
    return catalog.select(*cols)


# Jobs over a folder of tables ---------------------------------------------------------


def curate_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Curate the stored raw table into a published catalog; returns its core columns."""
    raw = read_table(spark, base, "raw_games")
    curated = curate_rows(typed_raw_games(raw), dedupe=True)
    published = publish(curated, run_folder(spark, "curated_catalog"))
    return published.select(*presets.CURATED_CORE_COLUMNS)


def curate_from_landed_job(spark: SparkSession, base: str) -> DataFrame:
    """Integration then curation, from landed payloads to the published catalog."""
    from ratecraft.plans.integration import build_and_write_raw

    folder = run_folder(spark, "landed_to_catalog")
    raw_path = f"{folder}/raw_games"
    build_and_write_raw(read_table(spark, base, "listing_pages"), read_table(spark, base, "detail_responses"), raw_path)
    raw = spark.read.parquet(raw_path)
    typed = raw.select(
        "appid", "name", "developer_x", "developer_y", "publisher_x", "publisher_y",
        "positive", "negative", "owners", "initialprice", "discount", "ccu", "release_date", "genres",
    )
    published = publish(curate_rows(typed), folder)
    return published.select(*presets.CURATED_CORE_COLUMNS)


def repair_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Repair the stored catalog's types into a new table (never over the one being read)."""
    out = run_folder(spark, "repaired_catalog") + "/catalog"
    write_parquet(repair_types(read_table(spark, base, "catalog_snapshot")), out)
    return spark.read.parquet(out)


__all__ = [
    "CurationGateError", "typed_raw_games", "curate_rows", "gate_and_vocabulary",
    "with_indicators", "publish", "repair_types", "curate_catalog_job",
    "curate_from_landed_job", "repair_catalog_job",
]
