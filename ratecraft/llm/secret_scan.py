"""Find credentials in texts with Spark expressions only.

Three published formats are found by pattern: assignments to password-like names, access
key ids and long hexadecimal runs. Other long tokens face a randomness test battery. The
token's encoding is inferred from its characters, and chi-squared uniformity over that
alphabet, a runs test and a lag-one serial correlation must each allow a uniformly random
string. What passes is weighed against ordinary text, whose characters repeat more and
change between letter case and digits less often; the resulting p-values go through
Benjamini-Hochberg control per length class over the whole corpus, because a longer token
gives stronger evidence. A span counts code points and excludes its end.

Edge cases: a NULL text is an empty one and has no spans; repeated rows are scanned alike;
text length is unbounded; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import LOWER, UPPER, fresh_name, text_or_empty

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
BASE_KINDS = ("assign", "access", "hex")
MARK = "\u0001"

# Encodings by the characters they use, narrowest first, with their alphabets in code order.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[a-z]+$", LOWER),
    ("^[A-Z]+$", UPPER),
    ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
# Ordinary text: chance that two characters agree, and that neighbours differ in class.
SAME_CHARACTER, CLASS_CHANGE = 0.066, 0.15
LENGTH_EDGES = (32, 48, 80)
REJECT_RANDOM = 3.5  # standard deviations from a uniformly random string


def matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans (start, end, kind) of the leftmost non-overlapping matches that pass ``keep``.

    Matches are fenced with a control character, so that splitting there alternates between
    the text outside and inside of matches.
    """
    fenced = F.regexp_replace(F.translate(text, MARK, "\u0002"), f"({pattern})", f"{MARK}$1{MARK}")
    empty = F.struct(
        F.lit(0).alias("at"), F.lit(False).alias("inside"),
        F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)").alias("spans"),
    )

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.char_length(piece)
        span = F.struct(seen["at"].alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        taken = seen["inside"] if keep is None else seen["inside"] & keep(piece)
        spans = F.when(taken, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"), spans.alias("spans"))

    return F.aggregate(F.split(fenced, MARK), empty, step, lambda seen: seen["spans"])


def base_spans(text: Column) -> Column:
    """Spans of the three published formats, by start and then in the order of their kinds."""
    long_enough = lambda found: F.char_length(F.regexp_extract(found, ASSIGN, 1)) >= 6
    order = lambda a, b: (
        F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(_rank(a["kind"]) - _rank(b["kind"]))).cast("int")
    )
    spans = F.concat(matches(text, ASSIGN, "assign", long_enough), matches(text, ACCESS, "access"), matches(text, HEX, "hex"))
    return F.array_sort(spans, order)


def _rank(kind: Column) -> Column:
    return F.when(kind == "assign", 0).when(kind == "access", 1).when(kind == "hex", 2).otherwise(3)


def evidence(token: Column) -> Column:
    """How strongly ``token`` speaks against ordinary text, as -2 log10 of its p-value.

    Zero if any test of the battery rejects a uniformly random string.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    plain = F.when(token.rlike(ENCODINGS[0][0]), F.lower(token)).otherwise(token)
    facts = F.struct(
        F.char_length(token).cast("double").alias("n"), F.char_length(alphabet).cast("double").alias("size"),
        F.split(token, "").alias("letters"), F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1.0).alias("codes"),
        plain.alias("plain"),
    )

    def weigh(f: Column) -> Column:
        n, size, codes = f["n"], f["size"], f["codes"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(F.array_distinct(F.split(f["plain"], "")), lambda c: F.pow(n - F.char_length(F.replace(f["plain"], c, F.lit(""))), F.lit(2.0))))
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        switches = total(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
        high = F.floor(size / 2) / size
        runs = (switches - (n - 1) * 2 * high * (1 - high)) / F.sqrt((n - 1) / 4)
        serial = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / spread / F.sqrt(n - 1)
        random = (uniform < REJECT_RANDOM) & (F.abs(runs) < REJECT_RANDOM) & (F.abs(serial) < REJECT_RANDOM)

        # Letter case and digits; separators are left out, as words are often joined by them.
        kinds = F.split(F.translate(F.array_join(f["letters"], ""), f"{UPPER}{LOWER}0123456789+/_-", "A" * 26 + "a" * 26 + "0" * 10), "")
        changes = total(F.zip_with(F.slice(kinds, 1, F.greatest(F.size(kinds) - 1, F.lit(0))), F.slice(kinds, 2, F.greatest(F.size(kinds) - 1, F.lit(0))), lambda a, b: (a != b).cast("double")))
        repeats = (SAME_CHARACTER - (squares - n) / (n * (n - 1))) * n / (2 * SAME_CHARACTER) ** 0.5
        mixing = (changes - CLASS_CHANGE * (n - 1)) / F.sqrt(CLASS_CHANGE * (1 - CLASS_CHANGE) * (n - 1))
        # Letters of one case cannot change class, so only their repeats count.
        z = F.when(f["plain"].rlike("^([a-z]+|[A-Z]+)$"), repeats).otherwise((repeats + mixing) / 2**0.5)
        # Upper normal tail by its logistic approximation.
        power = 1.5976 * z + 0.07056 * z * z * z
        return F.when(random & (z > 0), 2 * F.log1p(F.exp(F.least(power, F.lit(600.0)))) / 2.302585).otherwise(0.0)

    return F.element_at(F.transform(F.array(facts), weigh), 1)


def length_class(token: Column) -> Column:
    return sum(((F.char_length(token) >= edge).cast("int") for edge in LENGTH_EDGES), F.lit(0))


def discovery_limits(docs: DataFrame, rate: float = 0.001) -> list[float]:
    """Least evidence per length class that keeps false discoveries under ``rate``.

    Counts all tokens of all texts. Evidence is counted in whole steps, at most 1,200 per
    class, so only a small histogram leaves the aggregation.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(text_or_empty(), F.lit(f"({TOKEN})"), 1)).alias("token"))
    bins = tokens.groupBy(length_class(F.col("token")).alias("c"), F.floor(evidence(F.col("token"))).alias("e")).count().collect()
    limits = []
    for c in range(len(LENGTH_EDGES) + 1):
        own = sorted(((b.e, b["count"]) for b in bins if b.c == c), reverse=True)
        tested, found, limit = sum(n for _, n in own), 0, float("inf")
        for e, n in own:
            found += n
            if tested * 10 ** (-e / 2) <= rate * found:
                limit = float(e)
        limits.append(limit)
    return limits


def scan(docs: DataFrame, rate: float = 0.001) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (arrays of start, end, kind) per row of ``docs``.

    ``base`` holds the published formats; ``spans`` adds random tokens apart from those.
    """
    found = spans_of(text_or_empty(), discovery_limits(docs, rate))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.base", "found.spans")


def spans_of(text: Column, limits: list[float]) -> Column:
    """Struct of ``base`` and ``spans`` of one text under given discovery limits."""

    def discovered(token: Column) -> Column:
        limit = F.lit(limits[-1])
        for edge, value in reversed(list(zip(LENGTH_EDGES, limits))):
            limit = F.when(F.char_length(token) < edge, F.lit(value)).otherwise(limit)
        return F.floor(evidence(token)) >= limit

    both = F.struct(base_spans(text).alias("base"), matches(text, TOKEN, "random", discovered).alias("random"))

    def merge(found: Column) -> Column:
        apart = F.filter(found["random"], lambda r: ~F.exists(found["base"], lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
        return F.struct(found["base"].alias("base"), F.array_sort(F.concat(found["base"], apart), lambda a, b: (
            F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(_rank(a["kind"]) - _rank(b["kind"]))).cast("int")
        )).alias("spans"))

    return F.element_at(F.transform(F.array(both), merge), 1)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, rate: float = 0.001, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span replaced by ``mask``; other text and all columns stay.

    ``n_chars``, if there is one, is brought up to date where the text changed.
    """
    limits = discovery_limits(docs, rate)
    spans = fresh_name(docs, "secret_spans")
    marked = docs.withColumn(spans, spans_of(text_or_empty(), limits)["spans"])

    def step(seen: Column, span: Column) -> Column:
        # Spans may overlap: each piece starts where the furthest earlier span has ended.
        before = F.concat(F.substring(F.col("text"), seen["done"] + 1, span["start"] - seen["done"]), F.lit(mask))
        pieces = F.when(span["start"] < seen["done"], seen["pieces"]).otherwise(F.concat(seen["pieces"], F.array(before)))
        return F.struct(F.greatest(seen["done"], span["end"]).alias("done"), pieces.alias("pieces"))

    none = F.struct(F.lit(0).alias("done"), F.expr("cast(array() as array<string>)").alias("pieces"))
    join = lambda seen: F.concat(F.array_join(seen["pieces"], ""), F.substring(F.col("text"), seen["done"] + 1, F.char_length("text")))
    hit = F.size(spans) > 0
    out = marked.withColumn("text", F.when(hit, F.aggregate(spans, none, step, join)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
