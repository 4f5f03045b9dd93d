"""Incremental detail ingestion: keep the latest valid response per app id.

Late arrivals are handled by the merge itself: the table keeps, per id, the valid response
with the greatest ``fetched_at``, so an older response arriving late never replaces a newer
one, and invalid responses never reach the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratecraft.session import run_folder
from ratecraft.sources.landed import DETAIL_COLUMNS, latest_valid_detail, parse_detail_responses
from ratecraft.streaming.common import landed_table, read_merged, read_stream_source, start_merge_stream

# Landed detail responses as they arrive.
LANDED_DETAIL = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def reduce_detail_batch(batch: DataFrame) -> DataFrame:
    """Latest valid response per id within one micro-batch."""
    return latest_valid_detail(parse_detail_responses(batch))


def _merge_details(rows: DataFrame) -> DataFrame:
    """Latest ``fetched_at`` per id among already valid detail rows."""
    return latest_valid_detail(rows.withColumn("valid", F.lit(True)))


def start_detail_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None, compact_every: int = 20) -> StreamingQuery:
    """Stream landed detail responses from ``source`` into the details table at ``table``."""
    stream = read_stream_source(spark, source, LANDED_DETAIL, max_files_per_trigger, file_glob)
    return start_merge_stream(stream, reduce_detail_batch, table, checkpoint, available_now,
                              reduce_table=_merge_details, columns=DETAIL_COLUMNS,
                              compact_every=compact_every)


def read_detail_table(spark: SparkSession, table: str) -> DataFrame:
    """The details table: latest ``fetched_at`` wins across the snapshot and later batches."""
    merged = read_merged(spark, table, DETAIL_COLUMNS)
    if merged is None:  # nothing has landed yet
        return reduce_detail_batch(spark.createDataFrame([], LANDED_DETAIL))
    return _merge_details(merged)


def stream_detail_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed responses to completion into a fresh details table and read it."""
    folder = run_folder(spark, "detail_stream")
    query = start_detail_stream(spark, landed_table(base, "detail_responses"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_detail_table(spark, f"{folder}/table")
