"""Follow-up jobs, worked out by hand or by brute force for people and places made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fieldaudit import jobs
from fieldaudit.plans import evaluation
from fieldaudit.plans.duplicate_sites import duplicate_sites
from fieldaudit.streaming.sessions import landed_sessions, monthly_attendance, start_session_landing
from tests.frames import TS, frame, tables


def test_duplicate_sites_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        name = rnd.choice([None, " ", *[" ".join(rnd.choices(["Oak", "oak", "Elm", "School", "East", "Hall", "Park"], k=rnd.randint(1, 6))) for _ in range(12)]])
        rows.append({"site_id": i, "site_name": name, "city": rnd.choice([None, "", "Rome", " rome "]), "is_active": 1,
                     "created": dt.datetime(2024, rnd.choice([7, 8, 9, 9, 10]), rnd.randint(1, 3))})
    words = lambda r: set((r["site_name"] or "").lower().split())
    city = lambda r: (r["city"] or "").strip().lower()
    expected = {}
    for s in (r for r in rows if r["created"].month == 9 and city(r)):
        alike = [(-len(words(s) & words(o)) / len(words(s) | words(o)), o["created"], o["site_id"]) for o in rows
                 if words(s) and words(o) and city(o) == city(s) and (o["created"], o["site_id"]) < (s["created"], s["site_id"])]
        alike = [a for a in alike if a[0] <= -0.75]
        if alike:
            expected[s["site_id"]] = (min(alike)[2], -min(alike)[0])
    got = {r.site_id: (r.original_site_id, r.similarity) for r in duplicate_sites(tables(spark, sites=rows), jobs.CFG).collect()}
    assert len(expected) > 20 and got == expected


def test_sessions_land_once_however_they_arrive(spark, tmp_path):
    row = lambda i, month, n: {"session_id": i, "program_id": 1, "start_date_with_time": month and dt.datetime(2024, month, 5, 9), "num_participants": n}
    arrivals = [[row(1, 3, 5), row(2, 3, None), row(1, 3, 5), row(5, None, 3)], [row(3, 4, 7), row(1, 3, 5)],
                [row(4, 3, 2), row(3, 4, 7), row(5, None, 3)], [row(4, 3, 2), row(1, 4, 5), row(5, 4, 3)]]
    incoming, target = f"{tmp_path}/incoming", f"{tmp_path}/landed"
    for part in (arrivals[:2], arrivals[2:]):  # the second run resumes where the first stopped
        for rows in part:
            frame(spark, "sessions", rows).coalesce(1).write.mode("append").parquet(incoming)
        start_session_landing(spark, incoming, target, max_files_per_trigger=1).awaitTermination()
    got = {str(r.month): (r.sessions, r.attendance) for r in monthly_attendance(spark, target).collect()}
    assert got == {"2024-03-01": (3, 7), "2024-04-01": (1, 7), "None": (1, 3)}
    assert sorted(r.session_id for r in landed_sessions(spark, target).collect()) == [1, 2, 3, 4, 5]


def test_exact_metrics_remove_the_known_miscounts(spark):
    pa = lambda i, site, n, *goals: {"program_id": i, "program_areas": "SNAP-Ed", "name": "A", "site_id": site, "participants_total": n, "created": TS, "modified": TS, **{f"snap_goal_{g}": 1 for g in goals}}
    t = tables(spark, program_activities=[pa(1, 1, 10, "diet"), pa(2, 1, 5, "diet", "activity"), pa(3, None, 4)],
               pse_activities=[{"pse_id": 9, "name": "P", "site_id": 1, "total_reach": 40, "created": TS, "modified": TS, "assessments": [], "changes": [], "snap_goal_diet": 1, "snap_goal_activity": 1}])
    got = {(r.metric, r.goal): (r.reported, r.exact) for r in evaluation.metric_restatement(t, jobs.CFG).filter(F.col("quarter") == 4).collect()}
    diet, activity = "improve_diet_quality", "increase_physical_activity_opportunities"
    assert got == {("sites_by_goal", diet): (2, 1), ("sites_by_goal", activity): (1, 1), ("reach_by_goal", diet): (15, 40),
                   ("reach_by_goal", activity): (40, 40), ("direct_participants", ""): (20, 19)}
