"""Counts of related records sharing a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators.joins import join_null_safe


def related_counts(primary: DataFrame, related: DataFrame, key: str, related_id: str,
                   count_col: str = "related_count", binary_col: str | None = None) -> DataFrame:
    """Add the number of non-null ``related_id`` rows of ``related`` sharing ``key`` (null matches
    null), 0 when none; ``binary_col`` caps it at 1.

    The related side is aggregated to one row per key before the join.
    """
    counts = related.groupBy(key).agg(F.count(related_id).alias(count_col))
    out = join_null_safe(primary, counts, [key], "left").withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)))
    if binary_col:
        out = out.withColumn(binary_col, F.least(F.col(count_col), F.lit(1)).cast("int"))
    return out


def has_related(primary: DataFrame, related: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add ``flag_col`` = 1 when any ``related`` row shares ``key`` (null matches null), else 0."""
    marks = related.groupBy(key).agg(F.lit(1).alias(flag_col))
    out = join_null_safe(primary, marks, [key], "left")
    return out.withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(0)).cast("int"))
