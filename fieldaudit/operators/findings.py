"""Rule findings: named predicates evaluated in one projection and emitted in long form.

A rule is a ``(flag, Column)`` pair; the column is a boolean predicate at the row's grain. All the
rules of a stage become one ``explode`` over an array of fired flag names, so a stage costs one
pass over its rows however many rules it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDING_COLUMNS = ("record_id", "child_id", "flag")


def fired(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose predicate holds (null counts as not holding)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]))


def emit(df: DataFrame, record_id: str, child_id: str | None, rules: list[tuple[str, Column]],
         carry: list[str] = ()) -> DataFrame:
    """One row (record_id, child_id, flag, *carry) per fired rule per input row."""
    child = F.col(child_id).cast("bigint") if child_id else F.lit(None).cast("bigint")
    return df.select(
        F.col(record_id).cast("bigint").alias("record_id"),
        child.alias("child_id"),
        F.explode(fired(rules)).alias("flag"),
        *carry,
    )


def flag_names(rules: list[tuple[str, Column]]) -> list[str]:
    seen = []
    for name, _ in rules:
        if name not in seen:
            seen.append(name)
    return seen
