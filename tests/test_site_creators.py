"""Reminders to site creators, worked out by hand for people made up for the test."""

import datetime as dt

from fieldaudit import jobs
from fieldaudit.plans.sites_report import creator_outbox, write_creator_outbox
from tests.frames import tables

SEPTEMBER = dt.datetime(2024, 9, 10)


def test_one_reminder_per_email(spark, tmp_path):
    site = lambda i, name, email, created=SEPTEMBER: {"site_id": i, "is_active": 1, "created": created, "created_by": name, "created_by_email": email}
    t = tables(spark, staff_roster=[{"roster": "state_office", "email": " Boss@ext.example.edu"}], sites=[
        site(3, "Bo <B>", "bo@ext.example.edu"), site(1, "Al", " BO@ext.example.edu "), site(2, None, "cy@cphp.example.org"),
        site(4, "Boss", "boss@ext.example.edu"), site(5, "Out", "out@vendor.example"), site(6, "Al", "bo@ext.example.edu", dt.datetime(2024, 10, 1)), site(7, "No", None)])
    got = {r.recipient: (r.name, r.site_ids) for r in creator_outbox(t, jobs.CFG).collect()}
    assert got == {"bo@ext.example.edu": ("Al", [1, 3]), "cy@cphp.example.org": (None, [2])}
    write_creator_outbox(t, str(tmp_path), jobs.CFG)
    assert spark.read.parquet(f"{tmp_path}/site_creator_outbox").count() == 2
