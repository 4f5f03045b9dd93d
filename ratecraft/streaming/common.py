"""Shared pieces of the incremental ingestion jobs.

Both landed streams are merged into their tables the same way: every micro-batch is
reduced to its best candidate per app id with the same mergeable aggregate the batch
ingestion uses, and written to a folder named by the batch id. Re-running a batch after a
restart adds the same rows to that folder again, which is harmless, because reading the table
applies the same reduction across all batch folders. Because the reduction is a ``min``/``max``
over a struct led by the ordering key, the result does not depend on arrival order.

Every ``compact_every`` batches the stream also writes a snapshot: the reduction of the
previous snapshot and the batches after it, under ``_snapshots/<batch id>``. Readers take
the latest snapshot and only the batch folders after it, so a read costs one snapshot plus
at most ``compact_every`` batches however long the stream has run. A replayed batch
adds to the same snapshot, so compaction is as idempotent as the batches themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BatchReducer = Callable[[DataFrame], DataFrame]


SNAPSHOTS = "_snapshots"


def _snapshot_ids(spark: SparkSession, table_path: str) -> list[int]:
    """Batch ids of the snapshots written under ``table_path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(f"{table_path}/{SNAPSHOTS}")
    fs = folder.getFileSystem(conf)
    if not fs.exists(folder):
        return []
    ids = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name))
    return sorted(ids)


def read_merged(spark: SparkSession, table_path: str, columns: tuple[str, ...],
                up_to: int | None = None) -> DataFrame | None:
    """The latest complete snapshot (at most ``up_to``) and the batch folders after it.

    Returns ``None`` when nothing has been written yet. The caller applies its reduction.
    """
    snapshots = [i for i in _snapshot_ids(spark, table_path) if up_to is None or i <= up_to]
    base = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{table_path}/{SNAPSHOTS}/{base}").select(*columns))
    try:
        batches = spark.read.parquet(table_path)
    except AnalysisException:  # no batch folder written yet: nothing to infer a schema from
        batches = None
    if batches is not None:
        after = F.col("batch_id") > F.lit(base)
        if up_to is not None:
            after = after & (F.col("batch_id") <= F.lit(up_to))
        parts.append(batches.where(after).select(*columns))
    if not parts:
        return None
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def start_merge_stream(stream: DataFrame, reduce_batch: BatchReducer, table_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       reduce_table: BatchReducer | None = None, columns: tuple[str, ...] = (),
                       compact_every: int = 20) -> StreamingQuery:
    """Start a stream that merges reduced micro-batches into the folder ``table_path``.

    With ``reduce_table`` and ``columns`` given, every ``compact_every`` batches a snapshot
    of the whole table so far is written (see the module notes).
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("append").parquet(f"{table_path}/batch_id={batch_id}")
        if reduce_table is not None and compact_every and (batch_id + 1) % compact_every == 0:
            merged = read_merged(batch.sparkSession, table_path, columns, up_to=batch_id)
            if merged is not None:
                reduce_table(merged).write.mode("append").parquet(f"{table_path}/{SNAPSHOTS}/{batch_id}")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_table(base: str, name: str) -> str:
    """Stream source for table ``name`` of the folder ``base``, be it one file or a folder of
    part files: as a pattern, the path may name either."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_stream_source(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema.

    New files are picked up as they land; ``file_glob`` restricts the stream to matching
    file names (for a folder that holds several tables).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
