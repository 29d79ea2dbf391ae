"""Program-activity rules: session checks before the parent join, activity checks after it, and
the separate goal check of Family Consumer Science activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.options import any_selected, has_goal, option_columns
from fieldaudit.operators.findings import emit, fired
from fieldaudit.operators.joins import together
from fieldaudit.operators.scope import areas_contain, exclude_test_records
from fieldaudit.plans.rules.common import CARRY, finalize, with_owner
from fieldaudit.sources.sinks import stored

SESSION_FLAGS = ["session_outside_year", "session_no_attendance", "session_zero_attendance",
                 "session_duplicate", "session_too_short"]
RECORD_FLAGS = ["activity_no_goals", "activity_none_plus_project", "activity_no_intervention",
                "activity_wrong_intervention", "activity_vague_setting", "activity_summed_participants"]
FLAGS = SESSION_FLAGS + RECORD_FLAGS
# Session flags that keep a row when flagged rows are collapsed for display.
CHILD_FLAGS = ["session_outside_year", "session_no_attendance", "session_zero_attendance", "session_too_short"]
VAGUE_SETTINGS = "Other places people|Other settings people"


def scoped(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    df = t.program_activities.filter(areas_contain("program_areas", cfg.snap_area))
    return exclude_test_records(df, "name", cfg, site_col=None, name_placeholder=True)


def distinct_sessions(t, *columns: str) -> DataFrame:
    """Every session once, with its id and ``columns`` (all if none are named): rows that share an id are copies."""
    return (t.sessions.select("session_id", *columns) if columns else t.sessions).distinct()


def session_stats(sessions: DataFrame) -> DataFrame:
    """Per program: number of sessions and summed attendance (null as 0)."""
    return sessions.groupBy("program_id").agg(
        F.count("session_id").alias("n_sessions"),
        F.coalesce(F.sum("num_participants"), F.lit(0)).alias("attendance"),
    )


def session_rules(cfg: ReportConfig):
    past = F.col("start_date_with_time") < F.lit(cfg.as_of).cast("timestamp_ntz")
    return [
        ("session_outside_year", (F.col("start_date") < F.lit(cfg.year_start)) | (F.col("start_date") > F.lit(cfg.year_end))),
        ("session_no_attendance", past & F.col("num_participants").isNull()),
        ("session_zero_attendance", past & (F.col("num_participants") == 0)),
        ("session_duplicate", F.col("__same_time") > 1),
        ("session_too_short", F.coalesce(F.col("length") < cfg.min_session_minutes, F.lit(True))),
    ]


def record_rules(df: DataFrame, cfg: ReportConfig):
    projects = option_columns(df, "project")
    others = [c for c in projects if c != "project_none"]
    none_plus = F.coalesce(F.col("project_none") == 1, F.lit(False)) & any_selected(others)
    return [
        ("activity_no_goals", ~has_goal() & ~none_plus),
        ("activity_none_plus_project", none_plus),
        ("activity_no_intervention", F.col("intervention").isNull()),
        ("activity_wrong_intervention", F.col("intervention").isNotNull() & (F.col("intervention") != cfg.network_intervention)),
        ("activity_vague_setting", F.col("setting").rlike(VAGUE_SETTINGS)),
        ("activity_summed_participants", (F.col("n_sessions") > 1) & (F.col("attendance") == F.col("participants_total"))),
        # An activity without sessions has no session long enough.
        ("session_too_short", F.col("n_sessions").isNull()),
    ]


def sessions_by_time(t) -> DataFrame:
    """Distinct sessions that name a program, those of one program and start time together.

    So a program with very many sessions is spread, and all that is worked out from the sessions shares one shuffle.
    Copies are found next to each other in the order that counting by time needs anyway, so sessions are sorted once
    and never gathered in a hash table.
    """
    first = ["program_id", "start_date_with_time"]
    rows = together(t.sessions.filter("program_id is not null"), *first)
    same = Window.partitionBy(*first, *(c for c in rows.columns if c not in first)).orderBy("session_id")
    return rows.withColumn("__copy", F.row_number().over(same)).filter("__copy = 1").drop("__copy")


def sessions_with_same_time(t) -> DataFrame:
    """Distinct sessions with the count of those sharing their program and start time.

    Computed over all sessions: the count is within one program, so scoping programs afterwards gives the same values.
    """
    return _with_same_time(sessions_by_time(t))


def _with_same_time(sessions: DataFrame) -> DataFrame:
    same = F.count("session_id").over(Window.partitionBy("program_id", "start_date_with_time"))
    return sessions.withColumn("__same_time", F.when(F.col("start_date_with_time").isNotNull(), same))


def with_counted_sessions(t):
    """The same export with its distinct sessions stored beside their counts by time.

    For findings of many exports that hold an activity's sessions all or not at all: they need not count them each time.
    """
    return t.replaced(sessions=stored(sessions_with_same_time(t)))


def findings(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    record, session = findings_by_level(t, cfg)
    return finalize(record).unionByName(session)


def findings_by_level(t, cfg: ReportConfig = ReportConfig()) -> tuple[DataFrame, DataFrame]:
    """Findings of the activities, in which repeated input rows still repeat, and those of their sessions, each once."""
    parents = scoped_owners = with_owner(scoped(t, cfg), "unit")
    sessions = t.sessions if "__same_time" in t.sessions.columns else sessions_with_same_time(t)
    parents = parents.join(session_stats(sessions), "program_id", "left")
    record = emit(parents, "program_id", None, record_rules(parents, cfg), CARRY)
    # Session rules read only session columns: they run over the sessions alone, and the findings,
    # far fewer rows than the sessions, are then kept for scoped activities and given their owner.
    # An activity may have very many sessions: only the owners' side is held in memory, and no side is sorted.
    # Sessions and owners are distinct, so their findings are too and need not be compared with each other.
    owners = scoped_owners.select(F.col("program_id").cast("bigint").alias("record_id"), *CARRY)
    owners = owners.repartition("record_id").dropDuplicates(["record_id"])
    session = emit(sessions, "program_id", "session_id", session_rules(cfg)).join(owners.hint("shuffle_hash"), "record_id")
    return record, session


def fcs_findings(t, cfg: ReportConfig = ReportConfig(), dedupe: bool = True) -> DataFrame:
    """Family Consumer Science activities served by the SNAP-Ed team that name no FCS goal."""
    df = with_owner(t.program_activities.filter(areas_contain("program_areas", cfg.fcs_area)), "unit")
    goals = option_columns(df, "fcs_goal")
    rule = [("fcs_activity_no_goals", (F.col("fcs_team_snap_ed") == 1) & ~any_selected(goals))]
    return finalize(emit(df, "program_id", None, rule, CARRY), dedupe)


def collapse_child_rows(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Flagged (activity, session) rows reduced for display.

    Rows are one per session of a scoped activity (one null-session row for a sessionless activity),
    each carrying its session flags and its activity's flags. Rows with a child flag are all kept;
    of an activity's flagged rows without one, only the smallest session id is kept.
    """
    srules = session_rules(cfg)
    child_rules = [(n, p) for n, p in srules if n in CHILD_FLAGS]
    flagged = sessions_with_same_time(t).select("program_id", "session_id", "num_participants", fired(srules).alias("__s"), fired(child_rules).alias("__c"))
    # The clean row to keep is known per activity before sessions meet it: any session without a child flag
    # where the activity itself is flagged, else one that has a flag of its own. So the only join of session
    # rows is the last step, and a very large activity can be split.
    clean = F.size("__c") == 0
    per_activity = flagged.groupBy("program_id").agg(
        F.count("session_id").alias("n_sessions"), F.coalesce(F.sum("num_participants"), F.lit(0)).alias("attendance"),
        F.min(F.when(clean, F.col("session_id"))).alias("__any"),
        F.min(F.when(clean & (F.size("__s") > 0), F.col("session_id"))).alias("__own"))
    parents = scoped(t, cfg).join(per_activity, "program_id", "left")
    rec_rules = [(n, p) for n, p in record_rules(parents, cfg) if n != "session_too_short"]
    rec = parents.select("program_id", "n_sessions", "__any", "__own", fired(rec_rules).alias("__rec"))
    # An activity without sessions gives one row, whose only child flag is the length check.
    sessionless = rec.filter(F.col("n_sessions").isNull()).select(
        "program_id", F.lit(None).cast("bigint").alias("session_id"), (F.size("__rec") + 1).cast("int").alias("n_flags"))
    activity = rec.select("program_id", "__rec", F.when(F.size("__rec") > 0, F.col("__any")).otherwise(F.col("__own")).alias("__first"))
    n_flags = F.size(F.array_distinct(F.concat("__s", "__rec")))
    kept = flagged.join(activity, "program_id").filter((n_flags > 0) & ((F.size("__c") > 0) | (F.col("session_id") == F.col("__first"))))
    return kept.select("program_id", "session_id", n_flags.cast("int").alias("n_flags")).unionByName(sessionless)


def session_rollup(t) -> DataFrame:
    """Per program activity, distinct sessions and summed attendance; zero without sessions."""
    stats = session_stats(distinct_sessions(t, "program_id", "num_participants"))
    return t.program_activities.select("program_id", "participants_total").join(stats, "program_id", "left").select(
        "program_id",
        F.coalesce(F.col("n_sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("attendance"), F.lit(0)).cast("bigint").alias("attendance"),
        "participants_total",
    )
