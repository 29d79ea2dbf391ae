"""Fold 0/1 option columns into ordered option lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.options import option_columns, option_list

# Multi-select fields of program activities: column prefix and the folded field's name.
PROGRAM_ACTIVITY_FIELDS = (
    ("snap_goal", "snap_ed_grant_goals"),
    ("project", "snap_ed_special_projects"),
    ("fcs_team", "fcs_program_team"),
    ("fcs_goal", "fcs_grant_goals"),
)


def fold_multiselect(df: DataFrame, fields=PROGRAM_ACTIVITY_FIELDS, drop: bool = True) -> DataFrame:
    """For each (prefix, field), add ``field``: the option suffixes whose cell equals 1, in column
    order, null when none is selected. Prefixes with no columns are skipped. The option columns are
    dropped unless ``drop`` is false."""
    adds, dropped = {}, []
    for prefix, name in fields:
        cols = option_columns(df, prefix)
        if not cols:
            continue
        adds[name] = option_list([(c[len(prefix) + 1:], c) for c in cols])
        dropped += cols
    out = df.withColumns(adds)
    return out.drop(*dropped) if drop else out
