"""Join helpers with explicit null semantics."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor. A few hundred thousand short
# rows stay well under Spark's broadcast limits while covering any staff roster or county map.
LOOKUP_MAX_ROWS = 200_000
# Largest mapping, in rows, that many joins may each send whole through the driver.
MAPPING_MAX_ROWS = 20_000

# Most rows, on average, that one task sorts where the rows of a large table are brought together by key.
ROWS_PER_TASK = 250_000

_checked: "weakref.WeakKeyDictionary[DataFrame, tuple[int, bool]]" = weakref.WeakKeyDictionary()


def within_rows(source: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> bool:
    """Whether ``source`` holds at most ``max_rows`` rows, proven by one small job that stops reading
    after ``max_rows + 1`` rows. The answer is remembered per DataFrame object."""
    hit = _checked.get(source)
    if hit is not None and hit[0] == max_rows:
        return hit[1]
    ok = source.limit(max_rows + 1).count() <= max_rows
    _checked[source] = (max_rows, ok)
    return ok


def together(df: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition, and as many partitions as its rows ask for.

    A fixed number of partitions, or one that goes by compressed bytes, lets a task's memory grow with the table.
    ``like`` is a frame of about as many rows that is cheaper to count.
    """
    parts = -(-(df if like is None else like).count() // ROWS_PER_TASK)
    return df.repartition(parts, *keys) if parts > 1 else df.repartition(*keys)


def lookup(df: DataFrame, source: DataFrame | None = None, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven bounded, else unchanged.

    ``source`` is the table ``df`` is derived from by filters, projections and de-duplication, which
    never add rows, so bounding the source bounds ``df``. Beyond the bound the join is left to Spark:
    a shuffle (sort-merge) join whose partitions adaptive execution sizes and splits when skewed.
    """
    return F.broadcast(df) if within_rows(df if source is None else source, max_rows) else df


def mapping(df: DataFrame, max_rows: int = MAPPING_MAX_ROWS) -> DataFrame:
    """``df`` for a run that joins it many times: beyond ``max_rows`` rows, each of these joins shuffles.

    Spark would go by an estimate of its size, and what it broadcasts passes through the driver once per join.
    """
    return df if within_rows(df, max_rows) else df.hint("merge")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null (``<=>``), keeping the left's key columns.

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys, so this stays an equi-join.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def key_marker(df: DataFrame, key: str, marker: str) -> DataFrame:
    """Distinct values of ``key`` (null as one value) with a constant 1 column ``marker``."""
    return df.groupBy(key).agg(F.lit(1).alias(marker))
