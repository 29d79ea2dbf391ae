"""Ordered distinct lists per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_distinct_list(df: DataFrame, group: list[str], value: str, order: list[Column | str],
                          out: str, sep: str = ", ") -> DataFrame:
    """Per group, the distinct non-null ``value`` entries in first-seen ``order``, joined by ``sep``
    ('' when there are none).

    Values are first reduced to their first position per group with a partial aggregate, so the
    collected list holds each distinct value once, never every row of a hot group.
    """
    pos = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    firsts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.min(pos).alias("__pos"))
    lists = firsts.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__pos"), F.col(value).alias("__v")))).alias("__items"))
    joined = lists.select(*group, F.array_join(F.transform("__items", lambda x: x["__v"]), sep).alias(out))
    groups = df.select(*group).distinct()
    return groups.join(joined, group, "left").withColumn(out, F.coalesce(F.col(out), F.lit("")))
