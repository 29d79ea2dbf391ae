"""Report writers: each lands its tables under the report period, read back equal to the jobs, and a
rerun of the period replaces only that period."""

import dataclasses
import datetime as dt
import os

from pyspark.sql import functions as F

from fieldaudit import jobs
from fieldaudit.plans import evaluation, partnership_gaps, scorecard, surveys
from fieldaudit.sources.tables import Tables
from tests.compare import norm

SCALE = "sf0.01"


def _rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_evaluation_lands_five_tables_by_year_and_quarter(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/{SCALE}")
    out = str(tmp_path)
    evaluation.write_evaluation(t, out, jobs.CFG)
    names = ["sites_and_reach", "demographics", "reach", "adoption", "implementation"]
    assert sorted(os.listdir(out)) == sorted(names)
    landed = None
    for name in names:
        df = spark.read.parquet(f"{out}/{name}")
        assert {r.fiscal_year for r in df.select("fiscal_year").distinct().collect()} == {jobs.CFG.fiscal_year}
        landed = df if landed is None else landed.unionByName(df)
    cols = ["metric", "quarter", "label", "value"]
    assert _rows(landed, cols) == _rows(jobs.quarterly_evaluation(spark, f"{data_dir}/{SCALE}"), cols)
    # Landing another fiscal year leaves this one in place.
    evaluation.write_evaluation(t, out, dataclasses.replace(jobs.CFG, fiscal_year=jobs.CFG.fiscal_year + 1))
    again = spark.read.parquet(f"{out}/reach")
    assert again.filter(F.col("fiscal_year") == jobs.CFG.fiscal_year).count() == \
        again.filter(F.col("fiscal_year") == jobs.CFG.fiscal_year + 1).count() > 0


def test_scorecards_land_one_per_agency_with_every_scored_person(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/{SCALE}")
    card = scorecard.staff_scorecard(t, jobs.CFG)
    scorecard.write_scorecards(t, card, str(tmp_path), jobs.CFG)
    totals = jobs.scorecard_totals(spark, f"{data_dir}/{SCALE}")
    for agency in ("Extension", "CPHP"):
        df = spark.read.parquet(f"{tmp_path}/staff_scorecard/agency={agency}")
        want = totals.filter(F.col("agency") == agency)
        assert sorted(r.email for r in df.select("email").collect()) == sorted(r.email for r in want.select("email").collect())
        assert df.filter(F.col("zero_entries").isNull()).count() == 0


def test_drafts_land_per_agency_and_kind(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/{SCALE}")
    partnership_gaps.write_drafts(t, str(tmp_path), jobs.CFG)
    df = spark.read.parquet(f"{tmp_path}/partnership_drafts")
    assert {r.agency for r in df.select("agency").distinct().collect()} <= {"CPHP", "Extension"}
    cols = ["site_id", "draft_id", "kind", "agency", "collaborators"]
    assert _rows(df, cols) == _rows(jobs.partnership_drafts(spark, f"{data_dir}/{SCALE}"), cols)


def test_survey_tables_land_under_the_quarter(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/{SCALE}")
    surveys.write_compliance(spark, t, str(tmp_path), jobs.CFG)
    root = f"{data_dir}/{SCALE}"
    owing = spark.read.parquet(f"{tmp_path}/owing_coalitions")
    assert _rows(owing, ["coalition_id"]) == _rows(jobs.survey_compliance(spark, root), ["coalition_id"])
    unmatched = spark.read.parquet(f"{tmp_path}/unmatched_responses")
    assert _rows(unmatched, ["response_id"]) == _rows(jobs.survey_unknown_coalition(spark, root), ["response_id"])
    summary = spark.read.parquet(f"{tmp_path}/survey_summary")
    assert "Total" not in {r.flag for r in summary.collect()}
    assert {r.period for r in summary.collect()} == {f"{jobs.CFG.fiscal_year}Q{jobs.CFG.survey_quarter}"}
