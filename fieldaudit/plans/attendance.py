"""Sessions whose attendance is implausibly high for their setting, judged by what earlier months show.

Each month leaves a summary: how many sessions of a setting had which attendance. Summaries of several months add up,
so a limit is learnt from them alone, exactly, and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.operators.joins import join_null_safe


def settled_sessions(t) -> DataFrame:
    """Every session with an attendance once, with the ``setting`` of its activity and its ``month``."""
    sessions = t.sessions.filter("num_participants is not null").select(
        "session_id", "program_id", F.trunc("start_date_with_time", "month").alias("month"), "num_participants").dropDuplicates(["session_id"])
    return sessions.join(t.program_activities.select("program_id", "setting"), "program_id", "left")


def attendance_summary(sessions: DataFrame) -> DataFrame:
    """Number of ``sessions`` per ``setting``, ``month`` and attendance."""
    return sessions.groupBy("setting", "month", "num_participants").agg(F.count(F.lit(1)).alias("sessions"))


def attendance_limits(summary: DataFrame, months: DataFrame, share: float = 0.99) -> DataFrame:
    """The attendance that ``share`` of all earlier sessions of the setting don't exceed, for each of ``months``.

    ``months`` has ``setting`` and ``month``. A first month has no limit and no row.
    """
    earlier = summary.withColumnRenamed("month", "then")
    known = join_null_safe(months, earlier, ["setting"], "inner").filter("then < month").groupBy("setting", "month", "num_participants").agg(F.sum("sessions").alias("sessions"))
    whole = Window.partitionBy("setting", "month")
    upto = whole.orderBy("num_participants").rowsBetween(Window.unboundedPreceding, 0)
    known = known.withColumns({"upto": F.sum("sessions").over(upto), "all": F.sum("sessions").over(whole)})
    return known.filter(F.col("upto") >= F.lit(share) * F.col("all")).groupBy("setting", "month").agg(F.min("num_participants").alias("usual_limit"))


def implausible_attendance(sessions: DataFrame, summary: DataFrame) -> DataFrame:
    """The ``sessions`` above the limit of their setting and month, which comes from the ``summary`` of all months."""
    limits = attendance_limits(summary, summary.select("setting", "month").distinct())
    found = join_null_safe(sessions, limits, ["setting", "month"], "inner").filter("num_participants > usual_limit")
    return found.select("session_id", "program_id", "setting", "month", "num_participants", "usual_limit")
