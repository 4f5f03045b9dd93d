"""Tables that are replaced as a whole, version by version.

A new version is written in full beside the earlier ones. Only when it is complete does a
one-row record name it as the next version, and readers follow the latest record. So they
see the old table or the new one, a run that stops halfway changes nothing for them, and
every earlier version stays readable. Nothing is ever deleted or overwritten.

Layout of a table's folder: data in folders of any name, and ``versions/<number>`` with one
record each. Publish to one table from one job at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.files import write_parquet

RECORD = "version int, folder string, published_at timestamp"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """``version``, ``folder`` and ``published_at`` of every version of the table at ``root``."""
    try:
        return spark.read.schema(RECORD).parquet(f"{root}/versions/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the version that readers get, 0 before the first."""
    return versions(spark, root).agg(F.max("version")).first()[0] or 0


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table at ``root`` as of ``version``, the latest by default."""
    number = version or current_version(spark, root)
    record = versions(spark, root).where(F.col("version") == number).first()
    if record is None:
        raise LookupError(f"{root} has no version {number}" if number else f"nothing has been published to {root}")
    return spark.read.parquet(f"{root}/{record['folder']}")


def name_version(spark: SparkSession, root: str, folder: str) -> int:
    """Make the complete table in ``folder`` (relative to ``root``) the next version; returns its number."""
    number = current_version(spark, root) + 1
    record = spark.range(1).select(F.lit(number).alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
    write_parquet(record, f"{root}/versions/{number}")  # fails if another job took the number
    return number


def publish_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns its number."""
    folder = f"data-{uuid.uuid4().hex[:12]}"
    write_parquet(df, f"{root}/{folder}")
    return name_version(df.sparkSession, root, folder)
