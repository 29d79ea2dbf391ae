"""Hand-computed cases for the rule packs and reports on tiny tables built here."""

import datetime as dt
import re

from fieldaudit.config import ReportConfig
from fieldaudit.operators.names import supervisor_lookup
from fieldaudit.plans import evaluation, mismatch, partnership_gaps
from fieldaudit.plans.rules import  program_activities
from tests.frames import TS, tables

CFG = ReportConfig()


def flags(df):
    return sorted(((r.record_id, r.child_id, r.flag) for r in df.collect()), key=lambda x: (x[0], x[1] is not None, x[1] or 0, x[2]))


def test_sessionless_activity_only_fails_length(spark):
    pa = [{"program_id": 1, "name": "Cooking", "program_areas": "SNAP-Ed", "snap_goal_diet": 1,
           "intervention": "SNAP-Ed Community Network", "created": TS, "modified": TS}]
    t = tables(spark, program_activities=pa)
    assert flags(program_activities.findings(t, CFG)) == [(1, None, "session_too_short")]


def test_summed_participants_with_null_attendance(spark):
    pa = [{"program_id": 1, "name": "Cooking", "program_areas": "SNAP-Ed", "snap_goal_diet": 1, "participants_total": 0,
           "intervention": "SNAP-Ed Community Network", "created": TS, "modified": TS}]
    s = [{"session_id": i, "program_id": 1, "start_date": dt.date(2024, 9, 1), "length": 30,
          "start_date_with_time": dt.datetime(2024, 11, i)} for i in (1, 2)]
    t = tables(spark, program_activities=pa, sessions=s + s[:1])
    assert flags(program_activities.findings(t, CFG)) == [(1, None, "activity_summed_participants")]


def test_collapse_keeps_child_flags_and_first_clean_row(spark):
    pa = [{"program_id": 1, "name": "Cooking", "program_areas": "SNAP-Ed", "snap_goal_diet": None,
           "intervention": "SNAP-Ed Community Network", "created": TS, "modified": TS}]
    s = [{"session_id": i, "program_id": 1, "start_date": dt.date(2024, 3, 1), "length": 30 if i < 3 else 5,
          "num_participants": 4, "start_date_with_time": dt.datetime(2024, 3, 1, i)} for i in (1, 2, 3)]
    t = tables(spark, program_activities=pa, sessions=s)
    rows = sorted((r.session_id, r.n_flags) for r in program_activities.collapse_child_rows(t, CFG).collect())
    assert rows == [(1, 1), (3, 2)]


def test_sites_count_once_per_goal_list(spark):
    pa = [{"program_id": i, "name": "Cooking", "program_areas": "SNAP-Ed", "site_id": 7, "created": TS, "modified": TS,
           "snap_goal_diet": 1, "snap_goal_activity": a} for i, a in ((1, 0), (2, 1))]
    t = tables(spark, program_activities=pa)
    out = {(r.quarter, r.goal): r.sites for r in evaluation.sites_by_goal(t, CFG).collect()}
    assert out[(2, "improve_diet_quality")] == 2 and out[(2, "increase_physical_activity_opportunities")] == 1


def test_pse_reach_goes_to_last_goal(spark):
    pse = [{"pse_id": 1, "name": "Garden", "site_id": 7, "total_reach": 100, "snap_goal_diet": 1, "snap_goal_food_access": 1,
            "created": TS, "modified": TS, "assessments": [], "changes": []}]
    t = tables(spark, pse_activities=pse)
    out = {(r.quarter, r.goal): r.reach for r in evaluation.reach_by_goal(t, CFG).collect()}
    assert out == {(q, "increase_food_access"): 100 for q in (2, 3, 4)}


def test_direct_participants_count_each_goal(spark):
    pa = [{"program_id": 1, "name": "Cooking", "program_areas": "SNAP-Ed", "site_id": 7, "participants_total": 10,
           "snap_goal_diet": 1, "snap_goal_activity": 1, "created": TS, "modified": TS}]
    t = tables(spark, program_activities=pa)
    assert {r.quarter: r.participants for r in evaluation.direct_participants(t, CFG).collect()} == {2: 20, 3: 20, 4: 20}


def test_demographic_percents_round_half_even(spark):
    pa = [{"program_id": 1, "name": "Cooking", "program_areas": "SNAP-Ed", "participants_total": 40,
           "participants_race_asian": 1, "participants_race_black": 3, "created": TS, "modified": TS}]
    t = tables(spark, program_activities=pa)
    out = {r.grp: r.percent for r in evaluation.demographics(t, CFG).collect() if r.quarter == 2}
    assert out["asian"] == 2.0 and out["black"] == 8.0


def test_one_draft_per_site_prefers_program_activity(spark):
    pa = [{"program_id": 5, "name": "Cooking", "program_areas": "SNAP-Ed", "site_id": 7, "site_name": "Hall",
           "created": TS, "modified": TS}]
    ia = [{"activity_id": 3, "title": "Flyers", "program_area": "SNAP-Ed", "created": TS, "modified": TS}]
    ch = [{"channel_id": 30, "activity_id": 3, "site_id": 7, "site_name": "Hall"}]
    t = tables(spark, program_activities=pa, indirect_activities=ia, channels=ch)
    rows = [(r.site_id, r.draft_id, r.is_direct_education, r.kind) for r in partnership_gaps.gaps(t, CFG).collect()]
    assert rows == [(7, "pa5", 1, "new")]


def test_sites_of_one_parent_name_count_once_at_each_child(spark):
    site = {"created": TS, "is_active": 1}
    sites = [site | {"site_id": i, "site_name": "District"} for i in (1, 2, 3)]
    sites += [site | {"site_id": i, "site_name": f"School {i}", "parent_site_name": "District"} for i in (11, 12)]
    pa = [{"program_id": 10 - i, "name": "Cooking", "program_areas": "SNAP-Ed", "unit": f"Unit {i}", "site_id": i, "site_name": "District",
           "created": TS, "modified": TS} for i in (1, 2, 3)]
    t = tables(spark, sites=sites, program_activities=pa)
    found = [(r.site_id, r.site_name, r.source_id, r.unit_label) for r in partnership_gaps.activity_sites(t, CFG).collect()]
    assert sorted(found) == [(11, "School 11", 7, "Unit 3"), (12, "School 12", 7, "Unit 3")]


def test_mismatch_skips_program_activity_test_unless_asked(spark):
    p = [{"partnership_id": 1, "fiscal_year": 2024, "program_area": "SNAP-Ed", "is_direct_ed_intervention": 0,
          "is_pse_intervention": 1, "site_id": 7, "created": TS, "modified": TS}]
    pa = [{"program_id": 5, "name": "Cooking", "program_areas": "SNAP-Ed", "site_id": 7, "created": TS, "modified": TS}]
    t = tables(spark, partnerships=p, program_activities=pa)
    assert mismatch.intervention_mismatch(t, CFG).count() == 0
    assert mismatch.intervention_mismatch(t, CFG, test_direct_education=True).count() == 1


def test_sessions_of_one_program_and_time_are_counted_without_copies(spark):
    at = dt.datetime(2024, 5, 2, 9)
    rows = [(1, 7, at), (1, 7, at), (2, 7, at), (3, 7, at + dt.timedelta(hours=1)), (4, 8, at)]
    t = tables(spark, sessions=[{"session_id": s, "program_id": p, "start_date_with_time": w} for s, p, w in rows])
    found = program_activities.sessions_with_same_time(t)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.session_id, r["__same_time"]) for r in found.collect()) == [(1, 2), (2, 2), (3, 1), (4, 1)]
