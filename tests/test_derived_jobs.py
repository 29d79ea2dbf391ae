"""Jobs whose result SQL cannot state exactly, checked against brute-force versions in pandas and
against the jobs they are built from, over the sample and odd exports."""

import pytest
from pyspark.sql import functions as F

from fieldaudit import jobs
from fieldaudit.plans import masking
from fieldaudit.sources.tables import Tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_masked_metric_stays_in_observed_range(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    src = Tables(spark, root).program_activities.select("program_id", "participants_total").toPandas()
    out = jobs.mask_metric(spark, root).toPandas()
    assert sorted(out["program_id"]) == sorted(src["program_id"])
    lo, hi = src["participants_total"].min(), src["participants_total"].max()
    if src["participants_total"].isna().all():
        assert out["masked"].isna().all()
    else:
        assert out["masked"].notna().all()
        assert out["masked"].between(lo, hi).all()


def test_masked_metric_depends_on_salt_and_id_only(spark, data_dir):
    pa = Tables(spark, f"{data_dir}/sf0.01").program_activities.select("program_id", "participants_total")
    base = masking.mask_metric(pa, "participants_total", "program_id", "s1")
    # Same bounds, different values in between: the masked values must not change.
    bounds = pa.agg(F.min("participants_total").alias("lo"), F.max("participants_total").alias("hi")).first()
    shuffled = pa.withColumn("participants_total", F.when(F.col("program_id") % 2 == 0, F.lit(bounds.lo))
                             .otherwise(F.col("participants_total")))
    shuffled = shuffled.unionByName(spark.createDataFrame(
        [(-1, bounds.lo), (-2, bounds.hi)], "program_id long, participants_total long")).repartition(5)
    other = masking.mask_metric(shuffled, "participants_total", "program_id", "s1").filter(F.col("program_id") > 0)
    a = {r.program_id: r.participants_total for r in base.collect()}
    b = {r.program_id: r.participants_total for r in other.collect()}
    assert a == b
    salted = {r.program_id: r.participants_total
              for r in masking.mask_metric(pa, "participants_total", "program_id", "s2").collect()}
    assert salted != a


@pytest.mark.parametrize("scale", SCALES)
def test_propagated_names_equal_a_lookup_of_the_fake_sites(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    t = Tables(spark, root)
    fake = {r.site_id: r.fake_name for r in masking.pseudonymize_sites(t.sites, "fieldaudit").collect()}
    partnerships = t.partnerships.select("partnership_id", "site_id").collect()
    out = jobs.propagate_pseudonyms(spark, root).collect()
    assert len(out) == len(partnerships)
    want = sorted(((r.partnership_id, r.site_id, fake.get(r.site_id)) for r in partnerships), key=repr)
    assert sorted(((r.partnership_id, r.site_id, r.site_name) for r in out), key=repr) == want


@pytest.mark.parametrize("scale", SCALES)
def test_survey_summary_counts_the_rule_rows(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {(r.module, r.flag): r.findings for r in jobs.survey_summary(spark, root).collect()}
    assert got == {
        ("Coalitions", "coalition_survey_missing"): jobs.survey_compliance(spark, root).count(),
        ("Program Activities", "survey_unknown_coalition"): jobs.survey_unknown_coalition(spark, root).count(),
    }


@pytest.mark.parametrize("scale", SCALES)
def test_drafts_are_the_gaps_with_names_agency_and_collaborators(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    drafts = {r.site_id: r for r in jobs.partnership_drafts(spark, root).collect()}
    gaps = {r.site_id: r for r in jobs.partnership_gaps(spark, root).collect()}
    assert set(drafts) == set(gaps) and len(drafts) == jobs.partnership_drafts(spark, root).count()
    agency = {r.site_id: r.agency for r in jobs.agency_split(spark, root).collect()}
    collab = {r.site_id: r.collaborators for r in jobs.unit_collaborators(spark, root).collect()}
    names = {r.site_id: r.site_name for r in Tables(spark, root).sites.select("site_id", "site_name").collect()}
    for site, d in drafts.items():
        g = gaps[site]
        assert (d.draft_id, d.kind, d.is_direct_education) == (g.draft_id, g.kind, g.is_direct_education)
        assert d.agency == agency[site]
        assert d.collaborators == collab[site]
        assert d.partnership_name == names.get(site)
        for k, v in jobs.CFG.draft_defaults.items():
            assert d[k] == v


# Each evaluation metric: the job it comes from, its measure columns and its label column.
EVALUATION_PARTS = [
    ("sites_by_goal", ["sites"], "goal"), ("coalition_goal", ["coalitions", "members"], "goal"),
    ("reach_by_goal", ["reach"], "goal"), ("demographics", ["participants", "percent"], "grp"),
    ("direct_participants", ["participants"], None), ("direct_contacts", ["contacts"], None),
    ("lessons", ["lessons"], None), ("indirect_contacts", ["contacts"], None), ("pse_reach", ["reach"], None),
    ("partner_count", ["partners"], None), ("zip_coverage", ["zips"], None),
    ("partner_geography", ["cities", "counties"], None), ("sites_with_change", ["sites"], None),
    ("sites_assessed", ["sites"], None), ("change_adoption_rate", ["with_change", "total", "percent"], None),
]
