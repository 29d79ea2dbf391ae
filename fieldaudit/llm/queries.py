"""One function per corpus job: reads the tables of a folder and applies an operator with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.llm import contamination, licenses, mixing, near_duplicates, page_text, quality_model, quality_rules, secrets, vector_search
from fieldaudit.llm import personal_data as personal
from fieldaudit.llm import repeated_spans as spans


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once 50-byte strings seen in earlier documents are cut."""
    return spans.repeated_spans(table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they contaminate it."""
    return contamination.benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_rules.quality_report(table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by format and by context."""
    return personal.personal_data(table(spark, root, "documents"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License mentions of every document."""
    return licenses.license_mentions(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its place in a mix of all sources with tempered weights."""
    return mixing.mixed(table(spark, root, "documents"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, open or encoded."""
    return secrets.secret_report(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_model.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(table(spark, root, "pages"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding by the inner product of whole-numbered vectors."""
    vectors = table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.filter(finite).select(F.col("vec_id").alias("id"), vector_search.whole_numbers(F.col("embedding")).alias("v"))
    found = vector_search.top_products(vectors, F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
