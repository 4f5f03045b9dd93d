"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bytes A-Z to a-z; every other byte stays. Applied to UTF-8, it touches ASCII letters only.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_name(frame: DataFrame, stem: str) -> str:
    """A column name that ``frame`` does not use (names compare case-insensitively)."""
    used = {c.lower() for c in frame.columns}
    name = stem
    while name.lower() in used:
        name = f"{stem}_{uuid.uuid4().hex[:6]}"
    return name


def stage(frame: DataFrame, label: str, codec: str = "snappy", tidy: bool = False) -> DataFrame:
    """Write ``frame`` to a fresh table in the shared folder and read it back.

    Later steps read the table instead of repeating the work, and a lost executor costs
    only its own tasks. With ``tidy``, Spark removes the shuffle files of this write as soon
    as it is done, not when the driver next collects its garbage.
    """
    spark: SparkSession = frame.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    if tidy:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path, compression=codec)
    finally:
        if tidy and before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        elif tidy:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def text_or_empty(name: str = "text"):
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
