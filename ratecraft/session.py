"""Table access and the shared work folder.

Jobs that write intermediate or published tables put them under the folder the cluster
names in ``spark.checkpoint.dir`` (or the context's checkpoint directory). The library
never chooses a folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the context's checkpoint
    directory. The library never picks a folder itself: with neither set it raises, because
    a default location could be local to one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except NotImplementedError:  # Spark Connect sessions have no SparkContext
            folder = None
    if not folder:
        raise RuntimeError("No shared folder: set spark.checkpoint.dir to a location every executor can reach.")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, unique per call."""
    return f"{shared_folder(spark)}/ratecraft/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (used to size range buckets)."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        return 200
