"""Declared schemas of the record system's table exports.

Reading with a declared schema keeps column types stable across exports instead of trusting
inference; extra columns in a file are ignored and missing ones read as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, DBL = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType(), T.DoubleType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


def _fields(spec):
    return [_f(n, t) for n, t in spec]


AUDIT = [("reported_by", S), ("reported_by_email", S), ("created", TS), ("modified", TS)]
SITE = [("site_id", L), ("site_name", S), ("site_address", S), ("site_city", S), ("site_state", S), ("site_zip", S)]
SNAP_GOALS = [("snap_goal_diet", I), ("snap_goal_activity", I), ("snap_goal_food_access", I)]
COLLABORATORS = [("collaborators", T.ArrayType(S))]

MEMBER = T.StructType(_fields([("member_id", L), ("name", S), ("type", S), ("site_id", L), ("site_name", S), ("site_zip", S)]))
ASSESSMENT = T.StructType(_fields([
    ("assessment_id", L), ("site_id", L), ("assessment_type", S), ("assessment_tool", S),
    ("baseline_score", DBL), ("baseline_date", D), ("follow_up_date", D), ("follow_up_score", DBL),
]))
CHANGE = T.StructType(_fields([("change_id", L), ("site_id", L)]))

SCHEMAS: dict[str, T.StructType] = {
    "staff_roster": T.StructType(_fields([("roster", S), ("unit", S), ("job_class", S), ("name", S), ("email", S), ("netid", S)])),
    "county_units": T.StructType(_fields([("county", S), ("unit", S), ("unit_label", S)])),
    "users": T.StructType(_fields([
        ("user_id", L), ("username", S), ("email", S), ("full_name", S), ("unit", S), ("program_area", S),
        ("viewable_units", S), ("is_active", I),
    ])),
    "sites": T.StructType(_fields([
        ("site_id", L), ("site_name", S), ("parent_site_id", L), ("parent_site_name", S), ("is_active", I),
        ("created", TS), ("created_by", S), ("created_by_email", S), ("modified_by", S), ("address", S),
        ("city", S), ("city__county", S), ("state", S), ("zip_code", S), ("setting", S), ("latitude", DBL),
        ("longitude", DBL), ("contact_name", S), ("contact_email", S), ("contact_phone", S),
    ])),
    "program_activities": T.StructType(_fields(
        [
            ("program_id", L), ("name", S), ("program_areas", S), ("unit", S), ("is_complete", I),
            ("session_start_date", D), ("session_end_date", D), ("intervention", S), ("setting", S),
            ("primary_curriculum", S), ("comments", S), ("participants_total", L),
            ("participants_race_amerind", L), ("participants_race_asian", L), ("participants_race_black", L),
            ("participants_race_hawpac", L), ("participants_race_white", L), ("participants_hispanic", L),
            ("participants_non_hispanic", L),
        ]
        + AUDIT + SITE + SNAP_GOALS
        + [("project_none", I), ("project_abcs", I), ("project_gardens", I), ("project_heat", I),
           ("project_youth_trainers", I), ("project_city_groceries", I)]
        + [("fcs_team_family_life", I), ("fcs_team_nutrition", I), ("fcs_team_consumer_econ", I),
           ("fcs_team_snap_ed", I), ("fcs_team_efnep", I)]
        + [("fcs_goal_diet", I), ("fcs_goal_activity", I), ("fcs_goal_food_access", I)]
        + COLLABORATORS
    )),
    "sessions": T.StructType(_fields([
        ("session_id", L), ("program_id", L), ("start_date", D), ("start_date_with_time", TS), ("length", L),
        ("num_participants", L),
    ])),
    "indirect_activities": T.StructType(_fields(
        [("activity_id", L), ("title", S), ("program_area", S), ("start_date", D), ("end_date", D), ("unit", S), ("type", S)]
        + AUDIT + SNAP_GOALS + COLLABORATORS
    )),
    "channels": T.StructType(_fields(
        [("channel_id", L), ("activity_id", L), ("activity", S), ("channel", S), ("description", S), ("reach", L),
         ("newly_reached", L)] + SITE
    )),
    "coalitions": T.StructType(
        _fields(
            [("coalition_id", L), ("coalition_name", S), ("coalition_unit", S), ("program_area", S),
             ("action_plan_name", S), ("relationship_depth", S), ("on_hiatus", S), ("number_of_members", L)]
            + AUDIT + SNAP_GOALS + COLLABORATORS
        )
        + [_f("members", T.ArrayType(MEMBER))]
    ),
    "partnerships": T.StructType(_fields(
        [("partnership_id", L), ("fiscal_year", I), ("partnership_name", S), ("partnership_unit", S),
         ("program_area", S), ("action_plan_name", S), ("is_direct_ed_intervention", I), ("is_pse_intervention", I),
         ("relationship_depth", S), ("site_county", S)]
        + AUDIT + SITE + SNAP_GOALS + COLLABORATORS
    )),
    "pse_activities": T.StructType(
        _fields(
            [("pse_id", L), ("name", S), ("pse_unit", S), ("program_area", S), ("setting", S), ("intervention", S),
             ("start_fiscal_year", I), ("planning_sites_agreed", I), ("total_reach", L), ("site_id", L),
             ("site_name", S), ("site_zip", S)]
            + AUDIT + SNAP_GOALS + COLLABORATORS
        )
        + [_f("assessments", T.ArrayType(ASSESSMENT)), _f("changes", T.ArrayType(CHANGE))]
    ),
    "survey_responses": T.StructType(_fields([
        ("response_id", S), ("program_id", L), ("program_name", S), ("reported_by_email", S), ("coalition_id", S),
        ("coalition_name", S), ("survey_quarter", S), ("submitted", TS),
    ])),
}

# Columns each export promises to fill, and whether its first column identifies a row.
REQUIRED: dict[str, tuple[str, ...]] = {
    "staff_roster": ("roster",),
    "county_units": ("county", "unit", "unit_label"),
    "users": ("email", "full_name", "is_active", "user_id", "username"),
    "sites": ("created", "is_active", "site_id"),
    "program_activities": ("created", "modified", "program_id"),
    "sessions": ("program_id", "session_id", "start_date_with_time"),
    "indirect_activities": ("activity_id", "created", "modified"),
    "channels": ("activity_id", "channel_id"),
    "coalitions": ("coalition_id", "created", "members", "modified"),
    "partnerships": ("created", "fiscal_year", "modified", "partnership_id"),
    "pse_activities": ("assessments", "changes", "created", "modified", "pse_id"),
    "survey_responses": ("program_id", "response_id", "submitted"),
}
UNIQUE_FIRST_COLUMN = {t for t in SCHEMAS if t not in ("staff_roster", "sessions")}
# Tables whose rows sharing this column are exact copies of one record.
COPIES_BY = {"sessions": "session_id"}

EXPORT_TABLES = tuple(SCHEMAS)
