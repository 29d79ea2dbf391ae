"""Multi-select option cells: 0/1 integer columns named ``<prefix>_<option>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grant goals in option order, with the column that records each.
GOAL_COLUMNS = (
    ("improve_diet_quality", "snap_goal_diet"),
    ("increase_physical_activity_opportunities", "snap_goal_activity"),
    ("increase_food_access", "snap_goal_food_access"),
)


def selected(c) -> Column:
    """True when the option cell equals 1; 0 and null are unselected."""
    return F.coalesce(F.col(c) == 1, F.lit(False)) if isinstance(c, str) else F.coalesce(c == 1, F.lit(False))


def any_selected(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | selected(c)
    return out


def count_selected(cols) -> Column:
    out = F.lit(0)
    for c in cols:
        out = out + selected(c).cast("int")
    return out


def option_columns(df: DataFrame, prefix: str) -> list[str]:
    """Columns of ``df`` named ``<prefix>_<option>``, in column order."""
    return [c for c in df.columns if c.startswith(prefix + "_")]


def option_list(names_and_cols, empty_as_null: bool = True) -> Column:
    """Ordered list of option names whose cell equals 1; null (or empty) when none is selected."""
    arr = F.array_compact(F.array(*[F.when(selected(c), F.lit(name)) for name, c in names_and_cols]))
    if empty_as_null:
        return F.when(F.size(arr) > 0, arr)
    return arr


def goal_list(empty_as_null: bool = False) -> Column:
    """Grant goals selected on a record, in option order."""
    return option_list(GOAL_COLUMNS, empty_as_null=empty_as_null)


def has_goal() -> Column:
    return any_selected([c for _, c in GOAL_COLUMNS])


def n_items(c) -> Column:
    """Number of entries of an array column; a null array has none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))
