"""Participant counts that can be published: activities in groups of at least k that are close in place and time.

All activities start as one group. A group of 2k or more is cut at its median by latitude, then longitude, then the time
of creation, and so on. Every activity first gets its place in the order of each of these, so a cut only needs the place
in the middle. Large groups find it by counting; groups that fit a task are cut to the end there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.sources.sinks import stored, write_table

AXES = ("latitude", "longitude", "created")
RANKS = [f"{axis}_rank" for axis in AXES]
# Activities of a group that one task cuts to the end, and intervals in which larger groups are counted.
TASK_ROWS = 100_000
INTERVALS = 4096


def _ranked(df: DataFrame, axis: str, key: str) -> DataFrame:
    """Add each row's place, from 0, in the order of ``axis``, null first, then ``key``: ``<axis>_rank``."""
    # The id holds the number of the sorted partition and the row's place in it.
    rows = stored(df.orderBy(F.asc_nulls_first(axis), key).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("part", part).join(parts, "part").withColumn(f"{axis}_rank", place).drop("part", "before", "at")


def _halved(rows: DataFrame, rank: str, total: int) -> DataFrame:
    """Cut every ``cell`` in two at its median ``rank``."""
    width = total // INTERVALS + 1
    counted = rows.groupBy("cell", F.floor(F.col(rank) / width).alias("interval")).agg(F.count(F.lit(1)).alias("n"))
    cell = Window.partitionBy("cell")
    upto = F.sum("n").over(cell.orderBy("interval"))
    half = F.floor(F.sum("n").over(cell) / 2)
    middle = counted.select("cell", "interval", "n", upto.alias("upto"), half.alias("half")).filter("upto > half and upto - n <= half").select(
        "cell", "interval", (F.col("half") - F.col("upto") + F.col("n") + 1).alias("nth"))
    near = rows.select("cell", rank, F.floor(F.col(rank) / width).alias("interval")).join(middle, ["cell", "interval"])
    cuts = near.withColumn("i", F.row_number().over(cell.orderBy(rank))).filter("i = nth").select("cell", F.col(rank).alias("cut"))
    return rows.join(cuts, "cell").withColumn("cell", F.concat("cell", F.when(F.col(rank) < F.col("cut"), "0").otherwise("1"))).drop("cut")


def _cells(group: pd.DataFrame, k: int) -> np.ndarray:
    """Final cells of one group's rows."""
    ranks, cells = group[RANKS].to_numpy(), np.empty(len(group), object)
    work = [(np.arange(len(group)), group["cell"].iat[0])]
    while work:
        rows, cell = work.pop()
        if len(rows) < 2 * k:
            cells[rows] = cell
            continue
        rows = rows[np.argsort(ranks[rows, len(cell) % len(AXES)])]
        half = len(rows) // 2
        work += [(rows[:half], cell + "0"), (rows[half:], cell + "1")]
    return cells


def grouped_activities(t, k: int = 10, task_rows: int = TASK_ROWS) -> DataFrame:
    """Every program activity with its group: ``program_id``, ``participants_total``, the three values and ``cell``."""
    places = t.sites.select("site_id", "latitude", "longitude")
    rows = t.program_activities.select("program_id", "participants_total", "created", "site_id").join(places, "site_id", "left").drop("site_id")
    for axis in AXES:
        rows = _ranked(rows, axis, "program_id")
    rows = stored(rows.withColumn("cell", F.lit("")))
    total, cuts = rows.count(), 0
    # Groups of one size differ by one row at most, so all need the same number of cuts to fit a task.
    while -(-total // 2**cuts) > max(task_rows, 2 * k):
        rows = stored(_halved(rows, RANKS[cuts % len(AXES)], total))
        cuts += 1
    names = [c for c in rows.columns if c not in RANKS]
    return rows.groupBy("cell").applyInPandas(lambda g: g.assign(cell=_cells(g, k))[names], rows.select(*names).schema)


def anonymous_groups(activities: DataFrame, k: int = 10) -> DataFrame:
    """Size, participants and extent of every group of ``grouped_activities``; none if there are fewer than ``k`` activities."""
    extent = [f(axis).alias(f"{axis}_{end}") for axis in AXES for f, end in ((F.min, "from"), (F.max, "to"))]
    groups = activities.groupBy("cell").agg(F.count(F.lit(1)).alias("activities"), F.sum(F.coalesce("participants_total", F.lit(0))).alias("participants"), *extent)
    return groups.filter(F.col("activities") >= k)


def write_group_means(t, path: str, k: int = 10) -> None:
    """Write every activity with its group's mean in place of its own count of participants, so totals stay."""
    activities = stored(grouped_activities(t, k))
    means = anonymous_groups(activities, k).select("cell", (F.col("participants") / F.col("activities")).alias("participants_mean"))
    write_table(activities.join(means, "cell").select("program_id", "cell", "participants_mean"), path)
