"""Crawl health: detail responses per hour of fetch time, by outcome.

``crawl_health`` is the aggregation; applied to the landed table it gives the final counts.
``start_crawl_health_stream`` runs the same aggregation on a live stream with a 12-hour
watermark, so responses up to 12 hours late still count in their own window and each
window is emitted once, when it can no longer change. When a crawl has ended, no later
response closes its last windows; ``finished_crawl_health`` adds those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecraft.session import read_table, run_folder
from ratecraft.sources.landed import parse_detail_responses
from ratecraft.streaming.common import landed_table, read_stream_source
from ratecraft.streaming.detail_stream import LANDED_DETAIL

WINDOW = "1 hour"
LATENESS = "12 hours"


def crawl_health(responses: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per tumbling window of ``fetched_at``: responses, valid, throttled, server errors, rejected."""
    parsed = parse_detail_responses(responses)
    return _window_counts(parsed, window)


def _window_counts(parsed: DataFrame, window: str) -> DataFrame:
    status = F.col("status")
    agg = parsed.groupBy(F.window("fetched_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(status == F.lit(429)).alias("throttled"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if((status == F.lit(200)) & ~F.col("valid")).alias("rejected"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        *[F.col(c).cast("bigint").alias(c) for c in ("responses", "valid", "throttled", "server_errors", "rejected")],
    )


def start_crawl_health_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              lateness: str = LATENESS, window: str = WINDOW,
                              processing_time: str | None = "1 minute", max_files_per_trigger: int | None = None,
                              file_glob: str | None = None) -> StreamingQuery:
    """Stream window counts to Parquet at ``sink``; each window is appended once it is final.

    ``processing_time=None`` processes what has landed and stops (an available-now run);
    windows still within ``lateness`` of the newest response stay open for the next run.
    """
    stream = read_stream_source(spark, source, LANDED_DETAIL, max_files_per_trigger, file_glob)
    parsed = parse_detail_responses(stream).withWatermark("fetched_at", lateness)
    writer = (
        _window_counts(parsed, window)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def finished_crawl_health(spark: SparkSession, responses: DataFrame, sink: str, window: str = WINDOW) -> DataFrame:
    """Every window of a finished crawl once: those emitted to ``sink``, and the later ones.

    ``responses`` is the landed table; only its rows after the last emitted window are counted.
    """
    try:
        emitted = spark.read.parquet(sink)
    except AnalysisException:  # no window was closed yet
        return crawl_health(responses, window)
    last = emitted.agg(F.unix_micros(F.max("window_start"))).first()[0]
    if last is None:
        return crawl_health(responses, window)
    closed_until = F.timestamp_micros(F.lit(last)) + F.expr(f"interval {window}")
    return emitted.unionByName(crawl_health(responses.where(F.col("fetched_at") >= closed_until), window))


def crawl_health_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed response table to completion and return each hour's final counts."""
    folder = run_folder(spark, "crawl_health")
    source = landed_table(base, "detail_responses")
    start_crawl_health_stream(spark, source, f"{folder}/windows", f"{folder}/checkpoint", processing_time=None).awaitTermination()
    return finished_crawl_health(spark, read_table(spark, base, "detail_responses"), f"{folder}/windows")
