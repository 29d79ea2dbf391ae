"""Training corpus pipeline: filter, deduplicate, decontaminate, clean and mix a table of documents.

Every stage takes ``(spark, docs, root)`` and returns the documents it keeps; ``run`` writes each stage's
result to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.llm.contamination import without_contaminated
from fieldaudit.llm.mixing import mixed
from fieldaudit.llm.near_duplicates import without_near_duplicates
from fieldaudit.llm.quality_rules import without_low_quality
from fieldaudit.llm.secrets import without_secrets
from fieldaudit.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return without_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def secret_masking(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts."""
    return without_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in a mix of the sources; read the result in the order of ``mix_position``."""
    return mixed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
