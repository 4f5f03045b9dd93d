"""Writing and reading stored tables, and CSV exchange files.

CSV is written RFC-4180 style (quotes doubled, fields with newlines quoted) with white
space kept exactly, NULL as an empty unquoted field and empty text as ``""``, so a
round trip keeps every value. Arrays travel as JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
_CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Unquoted nothing is NULL and "" is empty text; a value that cannot occur keeps them apart.
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "FAILFAST",
    "enforceSchema": "true",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table; raises if there is one at ``path`` already."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Encode columns CSV cannot hold natively (arrays, maps, structs) as JSON text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new headered UTF-8 CSV folder; complex columns become JSON text."""
    _csv_ready(df).write.options(**_CSV_OPTIONS).csv(path)


def csv_text_schema(schema: T.StructType) -> T.StructType:
    """The schema a CSV of ``schema`` is read with: complex types arrive as text."""
    fields = []
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
            dtype = T.StringType()
        fields.append(T.StructField(field.name, dtype, True))
    return T.StructType(fields)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with its declared types."""
    raw = spark.read.options(**_CSV_READ_OPTIONS).schema(csv_text_schema(schema)).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.from_json(c, field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


# Fields that stand for a missing value in a file without declared types, quoted or not.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_csv_inferred(spark: SparkSession, path: str, missing: Sequence[str] = MISSING_TEXTS) -> DataFrame:
    """Read a headered CSV whose schema is not declared, with the types that all its fields allow.

    A column is BIGINT if all its values are 64-bit integers, else DOUBLE if all are decimal
    numbers, else BOOLEAN if all are ``True`` or ``False``, else text, as is a column without
    values. Fields equal to one of ``missing`` are NULL. The types come from one aggregate over
    the whole file, never from its first rows.
    """
    raw = spark.read.options(**_CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    text = raw.select(*[F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    checks = {
        "bigint": lambda c: c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast("bigint").isNotNull(),
        "double": lambda c: c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        "boolean": lambda c: c.isin("True", "False"),
    }
    fits = [F.array(*[F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), check(F.col(f"`{c}`")))) for check in checks.values()]) for c in text.columns]
    found = text.agg(*fits).first() if fits else []
    types = [next((name for name, fit in zip(checks, column) if fit), "string") for column in found]
    return text.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(text.columns, types)])


def _list_literal(tags: Column) -> Column:
    """A text array as a list literal: single quotes, or double ones around an apostrophe."""

    def literal(tag: Column) -> Column:
        quoted = F.regexp_extract(F.to_json(F.array(tag)), r"(?s)^\[(.*)\]$", 1)
        inner = F.substring(quoted, F.lit(2), F.char_length(quoted) - 2)
        single = F.concat(F.lit("'"), F.replace(inner, F.lit('\\"'), F.lit('"')), F.lit("'"))
        return F.when(tag.contains("'"), quoted).otherwise(single)

    return F.concat(F.lit("["), F.array_join(F.transform(tags, literal), ", "), F.lit("]"))


def write_published_csv(df: DataFrame, path: str, gaps_as_decimals: bool = True) -> None:
    """Write the catalog in the CSV form in which it is distributed.

    NULL and empty text are empty fields, tag lists are list literals, booleans are ``True``
    or ``False``, and whole numbers end in ``.0`` in columns that hold a NULL (found with one
    aggregate beforehand), unless ``gaps_as_decimals`` is false.
    """
    whole = [f.name for f in df.schema.fields if gaps_as_decimals and isinstance(f.dataType, T.IntegralType)]
    gaps = df.agg(F.lit(0), *[F.max(F.col(f"`{c}`").isNull()) for c in whole]).first()[1:]
    decimal = {c for c, gap in zip(whole, gaps) if gap}
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.ArrayType):
            c = _list_literal(c)
        elif isinstance(field.dataType, T.BooleanType):
            c = F.initcap(c.cast("string"))
        elif field.name in decimal:
            c = F.concat(c.cast("string"), F.lit(".0"))
        cols.append(c.cast("string").alias(field.name))
    df.select(*cols).write.options(**{**_CSV_OPTIONS, "emptyValue": ""}).csv(path)


def read_curated_csv(spark: SparkSession, path: str, columns: Sequence[str] = ()) -> DataFrame:
    """Load a curated catalog CSV as the dashboard does, with typed columns.

    ``columns`` names the file's columns in order; without it the header is read first. The
    file is read as text (every column a string), then coerced by name: ``genres`` from
    a list literal in either quote style to ``ARRAY<STRING>``, ``release_date`` to ``DATE``,
    counts and flags to ``BIGINT`` (whole numbers only; ``'12.0'`` is 12), prices and scores
    to ``DOUBLE``, ``owners_min_known`` to ``BOOLEAN``. Junk becomes NULL, never an error;
    columns that are absent are skipped and unknown columns are kept as text.
    """
    from ratecraft.functions.cleaning import parse_tag_list, to_integer, to_number

    reader = spark.read.options(**_CSV_READ_OPTIONS).option("inferSchema", "false")
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    raw = reader.csv(path)
    integers = {"appid", "year", "is_free", "discount", "positive_ratings", "negative_ratings",
                "owners_min", "owners_max", "owners_midpoint", "ccu"}
    doubles = {"price", "rating_ratio", "wilson_score"}
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if name == "genres":
            c = parse_tag_list(c)
        elif name == "release_date":
            c = F.try_to_date(c)
        elif name == "owners_min_known":
            c = F.lower(F.trim(c)).try_cast("boolean")
        elif name in integers or name.startswith("genre_"):
            c = to_integer(c)
        elif name in doubles:
            c = to_number(c)
        cols.append(c.alias(name))
    return raw.select(*cols)
