"""Cumulative (year-to-date) fiscal quarters.

A record placed in quarter q counts in every report quarter q..4. Instead of copying every record
up to four times, the helpers here reduce records to one row per (group, first quarter) first and
only spread those aggregates over the later quarters, so the row explosion is bounded by the
aggregate's size, not the data's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_QUARTER = 4


def cumulative_quarters(df: DataFrame, q_col: str = "first_quarter", out_col: str = "report_quarter",
                        last: int = LAST_QUARTER) -> DataFrame:
    """One row per report quarter q..last for a row placed in quarter q; an unplaced row (null q)
    stays once with a null report quarter."""
    q = F.col(q_col)
    return df.withColumn(out_col, F.explode_outer(F.when(q.isNotNull(), F.sequence(q, F.lit(last)))))


def spread(df: DataFrame, q_col: str = "q", out_col: str = "quarter", last: int = LAST_QUARTER) -> DataFrame:
    """Rows with a quarter q repeated for quarters q..last; unplaced rows are dropped."""
    return df.filter(F.col(q_col).isNotNull()).withColumn(out_col, F.explode(F.sequence(F.col(q_col), F.lit(last))))


def ytd_sum(df: DataFrame, groups: list[str], value: Column | str, out: str, q_col: str = "q") -> DataFrame:
    """Year-to-date sum of ``value`` (null as 0) per groups and quarter, for quarters with a row."""
    v = F.col(value) if isinstance(value, str) else value
    per_q = df.filter(F.col(q_col).isNotNull()).groupBy(*groups, q_col).agg(
        F.coalesce(F.sum(v), F.lit(0)).alias("__v"))
    return spread(per_q, q_col).groupBy(*groups, "quarter").agg(F.sum("__v").cast("bigint").alias(out))


def ytd_count(df: DataFrame, groups: list[str], out: str, q_col: str = "q") -> DataFrame:
    """Year-to-date row count per groups and quarter."""
    per_q = df.filter(F.col(q_col).isNotNull()).groupBy(*groups, q_col).agg(F.count(F.lit(1)).alias("__v"))
    return spread(per_q, q_col).groupBy(*groups, "quarter").agg(F.sum("__v").cast("bigint").alias(out))


def ytd_distinct(df: DataFrame, groups: list[str], key: str, out: str, q_col: str = "q") -> DataFrame:
    """Year-to-date number of distinct non-null ``key`` values per groups and quarter.

    Each value counts from the first quarter it appears in. Rows with a null key still make their
    quarter present (with 0 when nothing else counts).
    """
    firsts = df.filter(F.col(q_col).isNotNull()).groupBy(*groups, key).agg(F.min(q_col).alias(q_col))
    per_q = firsts.groupBy(*groups, q_col).agg(F.count(key).alias("__v"))
    return spread(per_q, q_col).groupBy(*groups, "quarter").agg(F.sum("__v").cast("bigint").alias(out))


def ytd_top(df: DataFrame, groups: list[str], order: Column, out: str, q_col: str = "q") -> DataFrame:
    """Year-to-date greatest ``order`` value (any orderable type, e.g. a struct) per groups."""
    per_q = df.filter(F.col(q_col).isNotNull()).groupBy(*groups, q_col).agg(F.max(order).alias("__v"))
    return spread(per_q, q_col).groupBy(*groups, "quarter").agg(F.max("__v").alias(out))
