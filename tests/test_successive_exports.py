"""Reminders, upkeep of findings and record history over successive exports made up for the tests."""

import datetime as dt
import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from fieldaudit.jobs import CFG
from fieldaudit.operators import joins
from fieldaudit.plans.upkeep import changed_keys, findings_changes, records_of
from fieldaudit.sources import history
from tests.frames import TS, frame, tables

RUNS = [dt.date(2024, month, 12) for month in (1, 2, 3, 4)]
# Finding (record, session or none) by the runs that have it.
FOUND = {(1, None): [0, 1, 2, 3], (2, None): [0, 2], (2, 5): [1], (3, None): [3]}
ROSTER = [{"roster": "snap_ed", "name": "Doe, Jo", "email": "a@ext.example.edu"}, {"roster": "supervisor", "name": "Roe, Al", "email": "sup@ext.example.edu", "unit": "7"}]


def expected_reminders():
    """From each finding's runs: (record, child, reminded, copied, closed) for every stretch of successive runs."""
    out = set()
    for key, runs in FOUND.items():
        for start in runs:
            if start - 1 not in runs:
                end = next(r for r in range(start, len(RUNS) + 1) if r not in runs)
                copied = next((RUNS[r] for r in range(start, end) if (RUNS[r] - RUNS[start]).days >= 28), None)
                out.add((*key, RUNS[start], copied, RUNS[end] if end < len(RUNS) else None))
    return out


def records(rng):
    own = lambda: {"created": TS, "modified": TS, "reported_by_email": rng.choice(["a@x.org", "b@x.org", None]), "snap_goal_diet": rng.choice([0, 1])}
    base = lambda: own() | {"program_area": "SNAP-Ed"}
    return {
        "coalitions": lambda i: base() | {"coalition_id": i, "action_plan_name": rng.choice([None, "p"]), "members": [(1, rng.choice(["Jo Club", "Jo Doe"]), None, None, "s", "z")]},
        "indirect_activities": lambda i: base() | {"activity_id": i, "type": rng.choice(["x", "y", None]), "unit": rng.choice(["7", "Alder (County)"])},
        "partnerships": lambda i: base() | {"partnership_id": i, "fiscal_year": 2024, "relationship_depth": rng.choice([None, "Network"])},
        "program_activities": lambda i: own() | {"program_id": i, "program_areas": rng.choice(["SNAP-Ed", "Family Consumer Science"]), "fcs_team_snap_ed": 1, "participants_total": 4},
        "pse_activities": lambda i: base() | {"pse_id": i, "site_id": rng.choice([1, 2, None]), "assessments": [], "changes": [(1, 1)], "total_reach": rng.choice([None, 3])},
        "channels": lambda i: {"channel_id": i, "activity_id": i % 7, "activity": "A", "description": rng.choice(["May", "soon"]), "reach": rng.choice([0, 5])},
        "sessions": lambda i: {"session_id": i, "program_id": i % 7, "start_date": dt.date(2024, 2, 1), "start_date_with_time": TS, "length": rng.choice([5, 60]), "num_participants": rng.choice([None, 0, 2])},
    }


def as_set(df):
    return {(r.module, r.record_id, r.child_id, r.flag, r.owner_email, r.unit) for r in df.collect()}


def test_children_are_left_out_beforehand_only_if_most_of_them_go(spark):
    t = tables(spark, program_activities=[{"program_id": i, "created": TS, "modified": TS} for i in range(9)],
               sessions=[{"session_id": i, "program_id": i, "start_date_with_time": TS} for i in range(9)])
    ids = lambda n: spark.range(n).select(F.col("id").alias("record_id"))
    few, most = records_of(t, "Program Activities", ids(3)), records_of(t, "Program Activities", ids(6))
    assert {name: df.count() for name, df in few.items()} == {"program_activities": 3, "sessions": 3}
    assert {name: df.count() for name, df in most.items()} == {"program_activities": 6}


def test_changed_keys_compare_all_rows_of_a_key(spark):
    rows = lambda *values: spark.createDataFrame(values, "k bigint, a string, b string")
    before = rows((1, "x", None), (1, "y", None), (2, "x", None), (3, "x", None), (None, "x", None), (4, None, None), (5, "x", "x"))
    after = rows((1, "y", None), (1, "x", None), (2, "x", None), (2, "x", None), (3, "z", None), (None, "y", None), (4, None, None), (6, None, None))
    found = changed_keys(before, after, "k")
    assert {r.k for r in found.collect()} == {2, 3, None, 5, 6}
    # A key's rows meet as one number and one sum.
    assert len(re.findall(r"partial_\w+\(", found._jdf.queryExecution().sparkPlan().toString())) == 2


def test_upkeep_gets_partitions_by_the_number_of_findings(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3)
    t = tables(spark)
    found = spark.range(30).selectExpr("'Coalitions' module", "id record_id", "id child_id", "'rule' flag", "'a@x.org' owner_email", "'7' unit")
    changes = findings_changes(t, t, found, CFG)
    lines = changes._jdf.queryExecution().sparkPlan().toString().splitlines()
    first = next(i for i, line in enumerate(lines) if "partial_max(struct(is" in line)
    assert re.search(r"hashpartitioning\(record_id#\w+, child_id#\w+, 10\)", lines[first + 1])
    assert {r.change for r in changes.collect()} == {"kept"}


def test_history_rebuilds_every_export(spark, tmp_path):
    rng, path = random.Random(2), str(tmp_path / "history")
    days = [dt.date(2024, 1, d) for d in (1, 5, 9, 20)]
    new = lambda i: {"partnership_id": i, "partnership_name": rng.choice(["a", "A ", None]), "modified": TS, "collaborators": rng.choice([["x", "y"], ["y", "x"], None])}
    exports = [frame(spark, "partnerships", [new(i) for i in range(9) if rng.random() < 0.8]) for _ in days]
    schema = exports[0].schema
    content = lambda df: sorted(map(str, df.select(*schema.names).collect()))
    for at, (day, export) in enumerate(zip(days, exports)):
        history.load_export(export, path, day, first=not at)
    history.load_export(exports[1], path, days[1])  # again
    history.load_export(exports[3], path, days[3])
    found = history.versions(spark, path, schema)
    for day, export in [*zip(days, exports), (dt.date(2024, 1, 8), exports[1]), (dt.date(2025, 1, 1), exports[3])]:
        valid = found.filter((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert content(valid) == content(history.table_on(spark, path, schema, day)) == content(export)
    assert found.groupBy("partnership_id", "valid_from").count().filter("count > 1").isEmpty()
    with pytest.raises(ValueError):
        history.load_export(exports[0].limit(1), path, dt.date(2024, 1, 3))
    dated = spark.createDataFrame([(1, dt.date(2024, 1, 6)), (1, dt.date(2023, 1, 1))], "partnership_id bigint, day date")
    got = {str(r.day): r.record for r in history.as_of(dated, "day", found, "partnership_id").collect()}
    assert got["2023-01-01"] is None
    assert [got["2024-01-06"]] == (exports[1].filter("partnership_id = 1").collect() or [None])
