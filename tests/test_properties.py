"""Properties of the jobs over the sample exports: plan shape, stability and laws."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldaudit import jobs
from fieldaudit.plans import compare, masking
from fieldaudit.sources.ingest import land_export, read_landed
from fieldaudit.sources.tables import Tables
from tests.compare import norm

SCALE = "sf0.01"
PLAN_CHECKED = ["monthly_corrections_findings", "quarterly_evaluation", "staff_scorecard", "partnership_gaps",
                "owner_outbox", "deidentify_dataset", "collapse_child_rows", "export_ingest"]


def root(data_dir):
    return f"{data_dir}/{SCALE}"


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_without_products(name, spark, data_dir):
    plan = getattr(jobs, name)(spark, root(data_dir))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_year_to_date_counts_never_fall(spark, data_dir):
    df = jobs.quarterly_evaluation(spark, root(data_dir))
    rows = df.filter(~F.col("metric").isin("reach_by_goal", "demographics.percent", "change_adoption_rate.percent")).collect()
    series = {}
    for r in rows:
        series.setdefault((r.metric, r.label), {})[r.quarter] = r.value
    for key, by_q in series.items():
        qs = sorted(by_q)
        assert all(by_q[a] <= by_q[b] for a, b in zip(qs, qs[1:])), key


def test_summary_totals_bound_flag_counts(spark, data_dir):
    rows = jobs.monthly_corrections_summary(spark, root(data_dir)).collect()
    by_module = {}
    for r in rows:
        by_module.setdefault(r.module, {})[r.flag] = r.findings
    for module, counts in by_module.items():
        total = counts.pop("Total")
        assert max(counts.values()) <= total <= sum(counts.values()), module


def test_each_gap_site_is_new_or_copied_once(spark, data_dir):
    df = jobs.partnership_gaps(spark, root(data_dir))
    assert df.count() == df.select("site_id").distinct().count()
    assert {r.kind for r in df.select("kind").distinct().collect()} <= {"new", "copy_forward"}
    assert df.filter((F.col("kind") == "copy_forward") != F.col("prior_partnership_id").isNotNull()).count() == 0


def test_table_has_no_diff_with_itself(spark, data_dir):
    p = Tables(spark, root(data_dir)).partnerships
    assert compare.table_diff(p, p, "partnership_id").count() == 0


def test_table_diff_finds_planted_changes(spark, data_dir):
    p = Tables(spark, root(data_dir)).partnerships
    changed = p.withColumn("action_plan_name", F.when(F.col("partnership_id") % 10 == 0, F.lit("Changed plan"))
                           .otherwise(F.col("action_plan_name")))
    right = changed.filter(F.col("partnership_id") % 7 != 0)
    diff = compare.table_diff(p, right, "partnership_id")
    removed = diff.filter(F.col("change") == "removed").count()
    assert removed == p.filter(F.col("partnership_id") % 7 == 0).count()
    cells = diff.filter(F.col("change") == "changed").select("column_name").distinct().collect()
    assert [r.column_name for r in cells] == ["action_plan_name"]


def test_masking_keeps_join_counts_and_hides_identities(spark, data_dir):
    t = Tables(spark, root(data_dir))
    masked = masking.deidentify_dataset(t, "s1")
    assert masked["partnerships"].count() == t.partnerships.count()
    assert masked["sessions"].join(masked["program_activities"], "program_id").count() == \
        t.sessions.join(t.program_activities, "program_id").count()
    leaks = masking.leak_report(t, masked).agg(F.sum("identity_leaks")).first()[0]
    assert leaks == 0


def test_user_pseudonyms_are_stable_and_unique(spark, data_dir):
    users = Tables(spark, root(data_dir)).users
    a = masking.pseudonymize_users(users, "s1")
    b = masking.pseudonymize_users(users.repartition(7), "s1")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("fake_email").distinct().count() == a.count()
    assert a.join(users, a.fake_full_name == users.full_name).count() == 0
    assert a.filter(~F.col("fake_email").startswith(F.lower("fake_first"))).count() == 0


def test_site_pseudonyms_fit_class_and_box(spark, data_dir):
    s = masking.pseudonymize_sites(Tables(spark, root(data_dir)).sites, "s1")
    assert s.filter((F.col("site_class") == "school") & ~F.col("fake_name").endswith("School")).count() == 0
    assert s.filter((F.col("site_class") == "district") & ~F.col("fake_name").endswith("District")).count() == 0
    assert s.filter(~F.col("fake_latitude").between(37.720129, 41.92947)
                    | ~F.col("fake_longitude").between(-91.407676, -87.591379)).count() == 0


def test_landing_rerun_replaces_only_its_date(spark, data_dir):
    out = tempfile.mkdtemp(prefix="fieldaudit-landing-")
    tables = ("sessions", "partnerships")
    d1, d2 = dt.date(2024, 10, 24), dt.date(2024, 10, 25)
    land_export(spark, root(data_dir), out, d1, tables)
    first = land_export(spark, root(data_dir), out, d2, tables).collect()
    again = land_export(spark, root(data_dir), out, d2, tables).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    counts = {r.table_name: r for r in again}
    for name in tables:
        assert read_landed(spark, out, name, d2).count() == counts[name].rows_accepted
        assert read_landed(spark, out, name, d1).count() == counts[name].rows_accepted
        assert counts[name].rows_accepted + counts[name].rows_quarantined <= counts[name].rows_read


@pytest.mark.parametrize("name,pushed", [
    ("program_activity_rules", "StringContains(program_areas,SNAP-Ed)"),
    ("indirect_rules", "EqualTo(program_area,SNAP-Ed)"),
    ("partner_count", "EqualTo(fiscal_year,2024)"),
    ("grace_window_filter", "GreaterThanOrEqual(created,2024-09-01T00"),
    ("new_sites_report", "LessThan(created,2024-10-01T00"),
    ("survey_unknown_coalition", "EqualTo(survey_quarter,Quarter 4"),
])
def test_scope_filters_reach_the_parquet_scan(name, pushed, spark, data_dir):
    plan = getattr(jobs, name)(spark, root(data_dir))._jdf.queryExecution().executedPlan().toString()
    assert pushed in plan, name
