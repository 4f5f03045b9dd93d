"""Incremental listing ingestion: keep the first record per app id across all arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratecraft.session import run_folder
from ratecraft.sources.landed import LISTING_COLUMNS, first_record_per_app, listing_records
from ratecraft.streaming.common import landed_table, read_merged, read_stream_source, start_merge_stream

# Landed listing rows as they arrive.
LANDED_LISTING = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def reduce_listing_batch(batch: DataFrame) -> DataFrame:
    """Best (smallest page, pos) record per id within one micro-batch."""
    return first_record_per_app(listing_records(batch))


def start_listing_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         file_glob: str | None = None, compact_every: int = 20) -> StreamingQuery:
    """Stream landed listing pages from ``source`` into the listing table at ``table``."""
    stream = read_stream_source(spark, source, LANDED_LISTING, max_files_per_trigger, file_glob)
    return start_merge_stream(stream, reduce_listing_batch, table, checkpoint, available_now,
                              reduce_table=first_record_per_app, columns=LISTING_COLUMNS,
                              compact_every=compact_every)


def read_listing_table(spark: SparkSession, table: str) -> DataFrame:
    """The listing table: smaller (page, pos) wins across the snapshot and later batches."""
    merged = read_merged(spark, table, LISTING_COLUMNS)
    if merged is None:  # nothing has landed yet
        return reduce_listing_batch(spark.createDataFrame([], LANDED_LISTING))
    return first_record_per_app(merged)


def stream_listing_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed listing table to completion into a fresh listing table and read it."""
    folder = run_folder(spark, "listing_stream")
    query = start_listing_stream(spark, landed_table(base, "listing_pages"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_listing_table(spark, f"{folder}/table")
