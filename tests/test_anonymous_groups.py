"""Groups of activities against cutting one sorted list after the other; places and counts are made up for the test."""

import datetime as dt
import random

import pytest

from fieldaudit.jobs import anonymous_groups as job
from fieldaudit.plans.anonymous_groups import anonymous_groups, grouped_activities, write_group_means
from fieldaudit.sources.tables import Tables
from tests.frames import TS, tables


def by_sorting(rows, k, cell=""):
    """rows: (program_id, (latitude, longitude, created), participants); yields (cell, rows)."""
    if len(rows) < 2 * k:
        return [(cell, rows)] if len(rows) >= k else []
    axis = len(cell) % 3
    rows = sorted(rows, key=lambda r: (r[1][axis] is not None, r[1][axis] or 0, r[0]) if axis < 2 else (r[1][2], r[0]))
    half = len(rows) // 2
    return by_sorting(rows[:half], k, cell + "0") + by_sorting(rows[half:], k, cell + "1")


def expected(rows, k):
    out = set()
    for cell, group in by_sorting(rows, k):
        ends = []
        for axis in range(3):
            values = [r[1][axis] for r in group if r[1][axis] is not None]
            ends += [min(values, default=None), max(values, default=None)]
        out.add((cell, len(group), sum(r[2] or 0 for r in group), *ends))
    return out


@pytest.mark.parametrize("n, task_rows", [(700, 50), (333, 1000), (9, 50), (0, 50)])
def test_groups_equal_sorting(spark, tmp_path, n, task_rows):
    rng = random.Random(n)
    sites = [{"site_id": i, "latitude": rng.choice([None, 1.5, 2.5, rng.random()]), "longitude": rng.choice([None, rng.random()])} for i in range(30)]
    rows = [{"program_id": i, "site_id": rng.choice([None, 99, *range(30), 3, 3, 3, 3, 3]), "created": TS + dt.timedelta(days=rng.randrange(40)), "modified": TS,
             "participants_total": rng.choice([None, 5, 90])} for i in range(n)]
    t = tables(spark, sites=sites, program_activities=rows)
    where = {s["site_id"]: (s["latitude"], s["longitude"]) for s in sites}
    want = expected([(r["program_id"], (*where.get(r["site_id"], (None, None)), r["created"]), r["participants_total"]) for r in rows], 10)
    got = [tuple(r) for r in anonymous_groups(grouped_activities(t, 10, task_rows), 10).collect()]
    assert len(got) == len(want) and set(got) == want
    if n == 333:
        write_group_means(t, f"{tmp_path}/means")
        means = spark.read.parquet(f"{tmp_path}/means").collect()
        assert len(means) == n and round(sum(r.participants_mean for r in means)) == sum(r["participants_total"] or 0 for r in rows)


def test_job_on_the_export(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    where = {r.site_id: (r.latitude, r.longitude) for r in t.sites.collect()}
    rows = [(r.program_id, (*where.get(r.site_id, (None, None)), r.created), r.participants_total) for r in t.program_activities.collect()]
    assert {tuple(r) for r in job(spark, root).collect()} == expected(rows, 10)
