"""Landed crawler payloads: listing pages and store-detail responses.

Both kinds arrive as rows holding JSON text. They are parsed against declared schemas
(never inferred) and reduced to one row per app id. Batch jobs write the parsed records once,
choose each id's record by two numbers in a hash aggregate and then fetch only the chosen ones.
Streams combine whole records, as their batches are small and have to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.cleaning import to_strict_integer
from ratecraft.session import run_folder

# Listing record as it appears under its id key. Numbers are read as text and converted
# with an explicit whole-number check, so a malformed value nulls one field, not the record.
LISTING_RECORD = T.StructType(
    [
        T.StructField("appid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("score_rank", T.StringType()),
        T.StructField("positive", T.StringType()),
        T.StructField("negative", T.StringType()),
        T.StructField("userscore", T.StringType()),
        T.StructField("owners", T.StringType()),
        T.StructField("average_forever", T.StringType()),
        T.StructField("average_2weeks", T.StringType()),
        T.StructField("median_forever", T.StringType()),
        T.StructField("median_2weeks", T.StringType()),
        T.StructField("ccu", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("initialprice", T.StringType()),
        T.StructField("discount", T.StringType()),
    ]
)
LISTING_PAYLOAD = T.MapType(T.StringType(), LISTING_RECORD)

LISTING_TEXT_FIELDS = ("name", "developer", "publisher", "owners", "price", "initialprice", "discount")
LISTING_INT_FIELDS = ("positive", "negative", "ccu", "average_forever", "median_forever")

# The part of a store-detail response the catalog uses.
DETAIL_DATA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("store_appid", T.StringType()),
        T.StructField("is_free", T.BooleanType()),
        T.StructField(
            "release_date",
            T.StructType(
                [T.StructField("coming_soon", T.BooleanType()), T.StructField("date", T.StringType())]
            ),
        ),
        T.StructField(
            "genres",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]
                )
            ),
        ),
        T.StructField("developers", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
        T.StructField(
            "price_overview",
            T.StructType(
                [
                    T.StructField("currency", T.StringType()),
                    T.StructField("initial", T.DoubleType()),
                    T.StructField("final", T.DoubleType()),
                    T.StructField("discount_percent", T.DoubleType()),
                ]
            ),
        ),
    ]
)
DETAIL_ENTRY = T.StructType(
    [T.StructField("success", T.BooleanType()), T.StructField("data", DETAIL_DATA)]
)
DETAIL_PAYLOAD = T.MapType(T.StringType(), DETAIL_ENTRY)

_JSON_OPTIONS = {"mode": "PERMISSIVE"}

LISTING_COLUMNS = (
    "appid", "page", "pos", "name", "developer", "publisher", "positive", "negative",
    "owners", "price", "initialprice", "discount", "ccu", "average_forever", "median_forever",
)
DETAIL_COLUMNS = (
    "appid", "fetched_at", "store_name", "release_date_text", "genres", "developer",
    "publisher", "store_price", "is_free",
)


def _well_formed_object(text: Column) -> Column:
    """Cheap structural guard: the body is a JSON object (starts with ``{`` and ends with ``}``).

    Truncated bodies lose their closing brace; the parser's permissive mode could otherwise
    return a partial map for them.
    """
    t = F.btrim(text, F.lit(" \t\r\n"))
    return F.coalesce(t.startswith(F.lit("{")) & t.endswith(F.lit("}")), F.lit(False))


def listing_records(pages: DataFrame) -> DataFrame:
    """Explode landed listing pages into one row per record, with its page and position.

    ``pos`` is the 0-based position of the record in the page's document order. Empty and
    unparseable pages give no rows; keys that are not whole numbers are dropped.
    """
    parsed = pages.select(
        F.col("page").cast("bigint").alias("page"),
        F.when(_well_formed_object(F.col("payload")), F.from_json("payload", LISTING_PAYLOAD, _JSON_OPTIONS)).alias("m"),
    )
    entries = parsed.select("page", F.posexplode(F.map_entries("m")).alias("pos", "e"))
    rec = F.col("e.value")
    cols = [
        to_strict_integer(F.col("e.key")).alias("appid"),
        F.col("page"),
        F.col("pos").cast("int").alias("pos"),
    ]
    for name in ("name", "developer", "publisher", "owners", "price", "initialprice", "discount"):
        cols.append(rec[name].alias(name))
    for name in LISTING_INT_FIELDS:
        cols.append(to_strict_integer(rec[name]).alias(name))
    return entries.select(*cols).where(F.col("appid").isNotNull())


def first_record_per_app(records: DataFrame) -> DataFrame:
    """Keep, per app id, the record with the smallest (page, pos).

    ``min`` over a struct led by (page, pos) is a mergeable aggregate: each partition keeps
    its best candidate per id before the shuffle. Identical repeated pages tie on the whole
    struct, so which copy wins does not matter.
    """
    rest = [c for c in LISTING_COLUMNS if c not in ("appid", "page", "pos")]
    best = F.min(F.struct("page", "pos", *rest)).alias("r")
    return records.groupBy("appid").agg(best).select(
        "appid", *[F.col(f"r.{c}").alias(c) for c in ("page", "pos", *rest)]
    )


def keep_first(records: DataFrame, order: Column) -> DataFrame:
    """Per app id, the record with the smallest ``order``, a whole number, NULL last; of equal ones, any.

    The records are written to the shared folder with a row number. Numbers have a fixed
    width, so they are combined in place before the shuffle, and the wide records are neither
    sorted nor combined: each id's row number fetches its record.
    """
    path = run_folder(records.sparkSession, "landed-records")
    numbered = records.withColumns({"_order": F.coalesce(order, F.lit((1 << 63) - 1)), "_row": F.monotonically_increasing_id()})
    numbered.write.parquet(path)
    rows = records.sparkSession.read.schema(numbered.schema).parquet(path)
    chosen = rows.groupBy("appid").agg(F.min_by("_row", "_order").alias("_row"))
    return rows.join(chosen.hint("shuffle_hash"), ["appid", "_row"]).select(*records.columns)


def ingest_listing_pages(pages: DataFrame) -> DataFrame:
    """Landed listing pages -> one row per app id, first record in listing order wins.

    Page numbers are below 2**32.
    """
    return keep_first(listing_records(pages), F.col("page") * F.lit(1 << 31) + F.col("pos")).select(*LISTING_COLUMNS)


def parse_detail_responses(responses: DataFrame) -> DataFrame:
    """Parse each landed detail response and flag whether it is valid.

    A response is valid when status is 200, the body is a JSON object holding the requested
    id as a key, and that entry has ``success: true`` and a non-empty ``data`` object.
    Adds ``valid`` (BOOLEAN) and the extracted fields; every input row is kept.
    """
    body = F.when(
        (F.col("status") == F.lit(200)) & _well_formed_object(F.col("payload")),
        F.from_json("payload", DETAIL_PAYLOAD, _JSON_OPTIONS),
    )
    entry = F.try_element_at(body, F.col("appid").cast("string"))
    parsed = responses.select(
        F.col("appid").cast("bigint").alias("appid"),
        F.col("status").cast("int").alias("status"),
        F.col("fetched_at"),
        entry.alias("entry"),
        # An object with undeclared fields only looks empty once parsed, so its text decides.
        F.when(F.to_json(entry["data"]) == F.lit("{}"),
               F.call_function("get_json_object", F.col("payload"), F.concat(F.lit("$['"), F.col("appid").cast("string"), F.lit("'].data")))
               ).alias("bare_data"),
    )
    data = F.col("entry.data")
    valid = (
        F.col("entry").isNotNull()
        & F.coalesce(F.col("entry.success"), F.lit(False))
        & data.isNotNull()
        & (F.coalesce("bare_data", F.lit("")) != F.lit("{}"))
    )
    return parsed.select(
        "appid",
        "status",
        "fetched_at",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        data["name"].alias("store_name"),
        data["release_date"]["date"].alias("release_date_text"),
        F.coalesce(
            F.transform(data["genres"], lambda g: g["description"]), F.array().cast("array<string>")
        ).alias("genres"),
        F.get(data["developers"], 0).alias("developer"),
        F.get(data["publishers"], 0).alias("publisher"),
        (data["price_overview"]["final"] / F.lit(100.0)).alias("store_price"),
        (data["price_overview"]["initial"] / F.lit(100.0)).alias("store_list_price"),
        data["price_overview"]["discount_percent"].try_cast("bigint").alias("store_discount"),
        F.coalesce(data["is_free"], F.lit(False)).alias("is_free"),
    )


def latest_valid_detail(parsed: DataFrame) -> DataFrame:
    """Per app id, the valid response with the latest ``fetched_at``.

    ``max`` over a struct led by ``fetched_at`` combines map-side; rows that share id and
    fetch time are copies, so ties are harmless.
    """
    rest = [c for c in DETAIL_COLUMNS if c not in ("appid", "fetched_at")]
    best = F.max(F.struct("fetched_at", *rest)).alias("r")
    return (
        parsed.where(F.col("valid"))
        .groupBy("appid")
        .agg(best)
        .select("appid", *[F.col(f"r.{c}").alias(c) for c in ("fetched_at", *rest)])
    )


def ingest_detail_responses(responses: DataFrame) -> DataFrame:
    """Landed detail responses -> one row per app id from its latest valid response."""
    valid = parse_detail_responses(responses).where(F.col("valid")).select(*DETAIL_COLUMNS)
    return keep_first(valid, -F.unix_micros("fetched_at"))


def detail_attempts(parsed: DataFrame) -> DataFrame:
    """Per requested app id: distinct attempts, status of the latest one, and whether any was valid."""
    return parsed.groupBy("appid").agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max_by("status", "fetched_at").alias("last_status"),
        F.max(F.col("valid").cast("int")).alias("any_valid"),
    )
