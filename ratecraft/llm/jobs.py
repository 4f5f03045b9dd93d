"""Each operator applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (
    bpe, decontaminate, html_text, language_model, lexical_search, neighbours, passages, quality, secret_scan, simhash, toxicity, url_filter,
)
from ratecraft.llm.labelled import held_out
from ratecraft.session import read_table

# Verdicts by host and path prefix.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page's address."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = html_text.extract_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(vectors, "vec_id", "embedding", 20)
    return neighbours.nearest(index, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding", 20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.BASE_KINDS),
        F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and the decoded text of every document."""
    return bpe.token_digests(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"), "found").select("doc_id", "found")
    return found.select(
        "doc_id", "found.n_words", decontaminate.hit_words(F.col("found")).alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), decontaminate.contaminated(F.col("found")).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 0.3 and more counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _judged(docs, toxicity.score(docs, model, F.col("text")), 0.3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.7 and more counts as good."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return _judged(docs, quality.score(docs, model, F.col("text")), 0.7)


def _judged(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rarity of their words."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    found = language_model.score_texts(read_table(spark, folder, "documents"), F.coalesce(tenth != 0, F.lit(False)))
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
