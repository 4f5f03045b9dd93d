"""Allow or block web addresses by rules and, where none fits, by a learnt model.

The addresses that rules decide are the labelled examples, each once however often it occurs.
Boosted trees learn from their
lexical features: length, path depth, share of digits, character entropy, number of
parameters and the blocked share of the host's suffix. Everything runs as Spark
expressions and Spark ML; no Python touches a row.

Edge cases: an address that is NULL or lacks ``://`` has an empty host and path and is
judged by its other features; if the examples have one verdict only, undecided addresses get
that verdict, and "allow" if there are none; repeated rows are judged each, and alike; an empty
table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import LOWER, UPPER, stage

LEXICAL = ("length", "host_length", "depth", "digits", "entropy", "parameters", "labels")
TRAINING_ROWS = 20_000  # labelled addresses learnt from, about
SUFFIX_SUPPORT = 20  # examples a suffix needs for a statistic of its own
BUCKETS = 1 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of ``verdict`` and ``rule`` of the longest rule that fits, else NULL.

    A rule is a host with a path prefix; it fits the host and all its subdomains.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (columns ``url``, ``host``, ``path``) with its lexical features and suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1)).cast("double")
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda a, c: a - F.when(c != "", share(c) * F.ln(share(c))).otherwise(0.0))
    return urls.withColumns({
        "length": F.char_length(url).cast("double"), "host_length": F.char_length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"), "digits": F.regexp_count(url, F.lit("[0-9]")) / size, "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"), "labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "suffix": F.substring_index("host", ".", -2),
    })


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], trees: int = 12) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row."""
    url = F.col("url").cast("string")
    urls = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    urls = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))

    known = urls.where("found is not null").select("url", "host", "path", (F.col("found.verdict") == "block").cast("double").alias("label"))
    share = TRAINING_ROWS / max(1, known.agg(F.approx_count_distinct("url")).first()[0])
    drawn = known.where(F.pmod(F.xxhash64("url"), F.lit(BUCKETS)) < int(BUCKETS * min(1.0, share))).distinct()
    drawn = stage(with_features(drawn).select("suffix", "label", *LEXICAL), "url-examples")
    prior = drawn.agg(F.avg("label")).first()[0] or 0.0
    if prior in (0.0, 1.0):
        scored = urls.withColumn("block_score", F.lit(prior))
    else:
        # Each suffix kept has SUFFIX_SUPPORT of the drawn examples, which bounds their number.
        suffixes = drawn.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("b")).where(F.col("n") >= SUFFIX_SUPPORT)
        suffixes = F.broadcast(suffixes.select("suffix", ((F.col("b") + prior) / (F.col("n") + 1)).alias("suffix_blocked")))
        assembler = VectorAssembler(inputCols=[*LEXICAL, "suffix_blocked"], outputCol="features")
        assembled = lambda rows: assembler.transform(rows.join(suffixes, "suffix", "left").fillna(prior, ["suffix_blocked"]))
        model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=3, seed=7, cacheNodeIds=False).fit(assembled(drawn).select("features", "label"))
        scored = model.transform(assembled(with_features(urls))).withColumn("block_score", vector_to_array("probability")[1])
    learnt = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learnt).alias("verdict"), "block_score"
    )
