"""Integration job: landed listing pages + detail responses -> raw catalog table.

Plan shape: both inputs are reduced to one row per app id by mergeable aggregates, which
leave them hash-partitioned on ``appid``; the inner join then needs no further exchange.
Listed and matched counts are gathered with ``observe`` during the write, so reporting
them costs no extra pass.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratecraft import presets
from ratecraft.functions.cleaning import blank_to_null, parse_release_date, to_number
from ratecraft.session import read_table, shared_folder
from ratecraft.sources.files import write_parquet
from ratecraft.sources.landed import (
    detail_attempts,
    ingest_detail_responses,
    ingest_listing_pages,
    parse_detail_responses,
)
from ratecraft.sources.versions import name_version, read_version

log = logging.getLogger(__name__)

RAW_COLUMNS = (
    "appid", "name", "developer_x", "publisher_x", "positive", "negative", "owners",
    "initialprice", "discount", "ccu", "price", "store_name", "release_date", "year",
    "genres", "developer_y", "publisher_y", "is_free",
)


@dataclass
class IntegrationCounts:
    listed: int
    matched: int

    @property
    def unmatched(self) -> int:
        return self.listed - self.matched


def listed_apps(listing: DataFrame, min_id: int = presets.MIN_APP_ID) -> DataFrame:
    """Listing rows (one per id) whose id is at least ``min_id``."""
    return listing.where(F.col("appid") >= F.lit(min_id))


def join_sources(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join of listing and detail rows on ``appid``; listing names get ``_x``, detail ``_y``."""
    left = listed.select(
        "appid", "name",
        F.col("developer").alias("developer_x"), F.col("publisher").alias("publisher_x"),
        "positive", "negative", "owners", F.col("price").alias("listing_price"),
        "initialprice", "discount", "ccu",
    )
    right = details.select(
        "appid", "store_name", "release_date_text", "genres",
        F.col("developer").alias("developer_y"), F.col("publisher").alias("publisher_y"),
        "store_price", "is_free",
    )
    return left.join(right, "appid", "inner")


def shape_raw(joined: DataFrame, first_year: int = presets.PERIOD_FIRST_YEAR,
              last_year: int = presets.PERIOD_LAST_YEAR) -> DataFrame:
    """Resolve price and release date, keep the release window, order the raw columns.

    ``price`` is the detail price, else the listing price text read as a number (kept in
    its own unit), else 0.
    """
    released = parse_release_date("release_date_text")
    shaped = joined.select(
        "*",
        F.coalesce(F.col("store_price"), to_number("listing_price"), F.lit(0.0)).alias("price"),
        released.alias("release_date"),
    ).withColumn("year", F.year("release_date").cast("bigint"))
    return shaped.where(F.col("year").between(first_year, last_year)).select(*RAW_COLUMNS)


def build_raw(listing_pages: DataFrame, detail_responses: DataFrame,
              min_id: int = presets.MIN_APP_ID) -> DataFrame:
    """Lazy raw catalog from landed payloads (no counts gathered)."""
    listed = listed_apps(ingest_listing_pages(listing_pages), min_id)
    details = ingest_detail_responses(detail_responses)
    return shape_raw(join_sources(listed, details))


def _observed(seen: Observation, rows: DataFrame) -> int:
    """The observed row count, or a count of ``rows`` where the plan skipped that branch."""
    try:
        return int(seen.get["n"])
    except Py4JJavaError:  # the observation holds no row
        return rows.count()


def build_and_write_raw(listing_pages: DataFrame, detail_responses: DataFrame, path: str,
                        min_id: int = presets.MIN_APP_ID) -> IntegrationCounts:
    """Build the raw catalog, write it as a new table at ``path`` and report id counts."""
    listed_obs, matched_obs = Observation("listed"), Observation("matched")
    listed = listed_apps(ingest_listing_pages(listing_pages), min_id).observe(
        listed_obs, F.count(F.lit(1)).alias("n"))
    joined = join_sources(listed, ingest_detail_responses(detail_responses)).observe(
        matched_obs, F.count(F.lit(1)).alias("n"))
    write_parquet(shape_raw(joined), path)
    counts = IntegrationCounts(_observed(listed_obs, listed), _observed(matched_obs, joined))
    log.info("integration: listed=%d matched=%d unmatched=%d", counts.listed, counts.matched, counts.unmatched)
    return counts


def unmatched_ids(listing_pages: DataFrame, detail_responses: DataFrame,
                  min_id: int = presets.MIN_APP_ID) -> DataFrame:
    """Listed ids (>= ``min_id``) without any valid detail response, with attempt counts.

    One aggregate over the responses gives attempts, latest status and validity per id;
    the listing ids are left-joined to it.
    """
    listed = listed_apps(ingest_listing_pages(listing_pages), min_id).select("appid")
    attempts = detail_attempts(parse_detail_responses(detail_responses))
    return (
        listed.join(attempts, "appid", "left")
        .where(F.coalesce(F.col("any_valid"), F.lit(0)) == F.lit(0))
        .select(
            "appid",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("last_status").cast("int").alias("last_status"),
        )
    )


def source_agreement(listing: DataFrame, details: DataFrame) -> DataFrame:
    """How far both sources agree on name, developer and publisher, one row per field.

    Every app known to both falls in one count: ``same``, ``case_only`` (equal in upper
    case), ``different``, or present in one source or none. NULL and empty text are missing.
    """
    both = join_sources(listing, details)
    fields = {"name": ("name", "store_name"), "developer": ("developer_x", "developer_y"), "publisher": ("publisher_x", "publisher_y")}
    kinds = ("same", "case_only", "different", "listing_only", "detail_only", "neither")
    counts = [F.count(F.lit(1)).alias("apps")]
    for field, (ours, theirs) in fields.items():
        a, b = blank_to_null(ours), blank_to_null(theirs)
        kind = (
            F.when(a.isNull() & b.isNull(), "neither").when(b.isNull(), "listing_only").when(a.isNull(), "detail_only")
            .when(a == b, "same").when(F.upper(a) == F.upper(b), "case_only").otherwise("different")
        )
        counts += [F.count_if(kind == F.lit(k)).alias(f"{field}_{k}") for k in kinds]
    rows = [F.struct(F.lit(f).alias("field"), "apps", *[F.col(f"{f}_{k}").alias(k) for k in kinds]) for f in fields]
    return both.agg(*counts).select(F.inline(F.array(*rows)))


# Jobs over a folder of landed tables ------------------------------------------------


def source_agreement_job(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of listing and store details on names, developers and publishers."""
    return source_agreement(ingest_listing_job(spark, base), ingest_detail_job(spark, base))


def ingest_listing_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed app id, first record in listing order."""
    return ingest_listing_pages(read_table(spark, base, "listing_pages"))


def ingest_detail_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per app id from its latest valid store-detail response."""
    return ingest_detail_responses(read_table(spark, base, "detail_responses"))


def unmatched_detail_job(spark: SparkSession, base: str) -> DataFrame:
    """Listed ids whose detail enrichment failed, with attempts and latest status."""
    return unmatched_ids(read_table(spark, base, "listing_pages"), read_table(spark, base, "detail_responses"))


def build_raw_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Integrate landed payloads into the next version of the raw table and return it.

    The table lies at :func:`raw_catalog_folder`. Readers of :func:`read_version` get the new
    version once it is complete, and keep the previous one if the run fails.
    """
    root, folder = raw_catalog_folder(spark), f"data-{uuid.uuid4().hex[:12]}"
    build_and_write_raw(read_table(spark, base, "listing_pages"), read_table(spark, base, "detail_responses"), f"{root}/{folder}")
    return read_version(spark, root, name_version(spark, root, folder))


def raw_catalog_folder(spark: SparkSession) -> str:
    """Where the versions of the raw table lie in the shared folder."""
    return f"{shared_folder(spark)}/ratecraft/raw_catalog"
