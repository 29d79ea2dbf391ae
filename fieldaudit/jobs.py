"""Runnable jobs: one function per report table, each taking ``(spark, root)`` where ``root`` is an
export folder holding one Parquet file per table. Every job uses the default ``ReportConfig``
(fiscal year 2024, monthly run on 13 October 2024); call the plan functions directly for other
periods.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.periods import day_between
from fieldaudit.operators.lists import ordered_distinct_list
from fieldaudit.operators.multiselect import fold_multiselect as _fold_multiselect
from fieldaudit.operators.names import explode_coverage as _explode_coverage
from fieldaudit.operators.names import staff_directory as _staff_directory
from fieldaudit.operators.names import supervisor_lookup as _supervisor_lookup
from fieldaudit.operators.related import related_counts as _related_counts
from fieldaudit.operators.scope import area_or_staff_owner
from fieldaudit.operators.scope import exclude_test_records as _exclude_test_records
from fieldaudit.operators.similar import similar_texts
from fieldaudit.operators.sites import expand_parent_sites as _expand_parent_sites
from fieldaudit.operators.units import county_to_unit as _county_to_unit
from fieldaudit.plans import anonymous_groups as anonymous
from fieldaudit.plans import attendance, compare, corrections, evaluation, masking, mismatch, outbox, partnership_gaps as gaps_plan
from fieldaudit.plans import progress, scorecard, site_spans, sites_report, surveys
from fieldaudit.plans.duplicate_sites import duplicate_sites as _duplicate_sites
from fieldaudit.plans.misplaced_sites import misplaced_sites as _misplaced_sites
from fieldaudit.plans.rules import coalitions, indirect, partnerships, program_activities, pse
from fieldaudit.session import shared_folder
from fieldaudit.sources import history
from fieldaudit.sources.ingest import ingest_counts
from fieldaudit.sources.schemas import EXPORT_TABLES
from fieldaudit.sources.sinks import stored
from fieldaudit.sources.tables import Tables
from fieldaudit.streaming.sessions import monthly_attendance, start_session_landing

CFG = ReportConfig()
DEFAULT_SALT = "fieldaudit"
RULE_COLUMNS = ["record_id", "child_id", "flag"]


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---- rule findings -------------------------------------------------------------------------------

def coalition_rules(spark, root) -> DataFrame:
    return coalitions.findings(_t(spark, root), CFG).select(*RULE_COLUMNS)


def indirect_rules(spark, root) -> DataFrame:
    return indirect.findings(_t(spark, root), CFG).select(*RULE_COLUMNS)


def partnership_rules(spark, root) -> DataFrame:
    return partnerships.findings(_t(spark, root), CFG).select(*RULE_COLUMNS)


def program_activity_rules(spark, root) -> DataFrame:
    return program_activities.findings(_t(spark, root), CFG).select(*RULE_COLUMNS)


def fcs_activity_rules(spark, root) -> DataFrame:
    return program_activities.fcs_findings(_t(spark, root), CFG).select(*RULE_COLUMNS)


def pse_rules(spark, root) -> DataFrame:
    return pse.findings(_t(spark, root), CFG).select(*RULE_COLUMNS)


def flagged_rows(spark, root) -> DataFrame:
    return partnerships.flagged_rows(_t(spark, root), CFG)


def collapse_child_rows(spark, root) -> DataFrame:
    return program_activities.collapse_child_rows(_t(spark, root), CFG)


def monthly_corrections_findings(spark, root) -> DataFrame:
    return corrections.monthly_findings(_t(spark, root), CFG)


def monthly_corrections_summary(spark, root) -> DataFrame:
    return corrections.summary(corrections.monthly_findings(_t(spark, root), CFG), spark)


def survey_compliance(spark, root) -> DataFrame:
    return surveys.owing(_t(spark, root), CFG)


def survey_outbox(spark, root) -> DataFrame:
    return outbox.survey_outbox(_t(spark, root), CFG)


def correction_progress(spark, root) -> DataFrame:
    """Partnership findings of the earlier export (``partnerships_previous``) against the current one."""
    t = _t(spark, root)
    return progress.correction_progress(t, t.partnerships_previous, CFG)


def duplicate_sites(spark, root) -> DataFrame:
    return _duplicate_sites(_t(spark, root), CFG)


def session_stream(spark, root) -> DataFrame:
    """Land the export's sessions through the stream into a new shared folder; gives the monthly attendance."""
    target = f"{shared_folder(spark)}/sessions-{uuid.uuid4().hex}"
    # A file stream takes a single file only by way of a pattern.
    start_session_landing(spark, f"{root}/{{sessions}}.parquet", target).awaitTermination()
    return monthly_attendance(spark, target)


def partnership_history(spark, root) -> DataFrame:
    """Every version of each partnership over the exports of 13 and 25 October 2024."""
    t, path = _t(spark, root), f"{shared_folder(spark)}/history-{uuid.uuid4().hex}"
    history.load_export(t.partnerships_previous, path, dt.date(2024, 10, 13), first=True)
    history.load_export(t.partnerships, path, dt.date(2024, 10, 25))
    found = history.versions(spark, path, t.partnerships.schema)
    return found.select("partnership_id", "valid_from", "valid_to", *t.partnerships.columns[1:])


def implausible_attendance(spark, root) -> DataFrame:
    sessions = stored(attendance.settled_sessions(_t(spark, root)))
    return attendance.implausible_attendance(sessions, stored(attendance.attendance_summary(sessions)))


def anonymous_groups(spark, root) -> DataFrame:
    return anonymous.anonymous_groups(anonymous.grouped_activities(_t(spark, root)))


def misplaced_sites(spark, root) -> DataFrame:
    return _misplaced_sites(_t(spark, root))


def similar_accounts(spark, root) -> DataFrame:
    """Accounts whose names differ by at most two typing errors; case and spacing don't matter."""
    name = F.lower(F.trim(F.regexp_replace("full_name", r"(?U)\s+", " ")))
    users = _t(spark, root).users.select("user_id", name.alias("name"))
    return similar_texts(users, "user_id", "name").withColumnRenamed("similar_id", "similar_user_id")


def survey_unknown_coalition(spark, root) -> DataFrame:
    return surveys.unknown_coalition(_t(spark, root), CFG)


# ---- routing ------------------------------------------------------------------------------------

def recipient_primary_unit(spark, root) -> DataFrame:
    return outbox.recipient_primary_unit(monthly_corrections_findings(spark, root))


def escalation_routing(spark, root) -> DataFrame:
    t = _t(spark, root)
    return outbox.escalation_routing(corrections.monthly_findings(t, CFG), t.staff_roster, CFG).select("owner_email", "cc")


def former_staff_findings(spark, root) -> DataFrame:
    t = _t(spark, root)
    return outbox.former_staff_findings(corrections.monthly_findings(t, CFG), t.staff_roster)


def owner_outbox(spark, root) -> DataFrame:
    t = _t(spark, root)
    return outbox.owner_outbox(corrections.monthly_findings(t, CFG), t.staff_roster, CFG)


# ---- evaluation ---------------------------------------------------------------------------------

def cumulative_quarters(spark, root) -> DataFrame:
    return evaluation.cumulative_program_quarters(_t(spark, root), CFG)


def sites_by_goal(spark, root) -> DataFrame:
    return evaluation.sites_by_goal(_t(spark, root), CFG)


def coalition_goal(spark, root) -> DataFrame:
    return evaluation.coalition_goal(_t(spark, root), CFG)


def reach_by_goal(spark, root) -> DataFrame:
    return evaluation.reach_by_goal(_t(spark, root), CFG)


def demographics(spark, root) -> DataFrame:
    return evaluation.demographics(_t(spark, root), CFG)


def direct_participants(spark, root) -> DataFrame:
    return evaluation.direct_participants(_t(spark, root), CFG)


def direct_contacts(spark, root) -> DataFrame:
    return evaluation.direct_contacts(_t(spark, root), CFG)


def lessons(spark, root) -> DataFrame:
    return evaluation.lessons(_t(spark, root), CFG)


def indirect_contacts(spark, root) -> DataFrame:
    return evaluation.indirect_contacts(_t(spark, root), CFG)


def pse_reach(spark, root) -> DataFrame:
    return evaluation.pse_reach(_t(spark, root), CFG)


def partner_count(spark, root) -> DataFrame:
    return evaluation.partner_count(_t(spark, root), CFG)


def zip_coverage(spark, root) -> DataFrame:
    return evaluation.zip_coverage(_t(spark, root), CFG)


def sites_with_change(spark, root) -> DataFrame:
    return evaluation.sites_with_change(_t(spark, root), CFG)


def sites_assessed(spark, root) -> DataFrame:
    return evaluation.sites_assessed(_t(spark, root), CFG)


def partner_geography(spark, root) -> DataFrame:
    return evaluation.partner_geography(_t(spark, root), CFG)


def change_adoption_rate(spark, root) -> DataFrame:
    return evaluation.change_adoption_rate(_t(spark, root), CFG)


def metric_restatement(spark, root) -> DataFrame:
    return evaluation.metric_restatement(_t(spark, root), CFG)


def unit_breakdown(spark, root) -> DataFrame:
    return evaluation.unit_breakdown(_t(spark, root), CFG)


def sites_by_span(spark, root) -> DataFrame:
    """Store the sites of each month of the fiscal year in a new shared folder, then count them for every span."""
    t, folder, months = _t(spark, root), f"{shared_folder(spark)}/month-sites-{uuid.uuid4().hex}", site_spans.year_months(CFG)
    for month in months:
        site_spans.write_month(t, folder, month, CFG)
    return site_spans.sites_by_span(spark, folder, months)


def quarterly_evaluation(spark, root) -> DataFrame:
    return evaluation.quarterly_evaluation(_t(spark, root), CFG)


# ---- operators on single tables -----------------------------------------------------------------

def activity_session_rollup(spark, root) -> DataFrame:
    return program_activities.session_rollup(_t(spark, root))


def related_counts(spark, root) -> DataFrame:
    t = _t(spark, root)
    pse_rows = t.pse_activities.select("site_id", "pse_id")
    out = _related_counts(t.partnerships.select("partnership_id", "site_id"), pse_rows, "site_id", "pse_id",
                          "pse_count", "has_pse")
    return out.select("partnership_id", F.col("pse_count").cast("bigint"), "has_pse")


def exclude_test_records(spark, root) -> DataFrame:
    t = _t(spark, root)
    return _exclude_test_records(t.program_activities, "name", CFG).select("program_id", "name", "site_name")


def county_to_unit(spark, root) -> DataFrame:
    t = _t(spark, root)
    return _county_to_unit(t.partnerships.select("partnership_id", "partnership_unit"), "partnership_unit",
                           t.county_units, "unit")


def expand_parent_sites(spark, root) -> DataFrame:
    t = _t(spark, root)
    pa = t.program_activities.select("program_id", "site_id", "site_name", "site_zip")
    return _expand_parent_sites(pa, t.sites).select("program_id", "site_id", "site_name", "site_zip")


def person_name_match(spark, root) -> DataFrame:
    return coalitions.person_names(_t(spark, root), CFG)


def mark_duplicates(spark, root) -> DataFrame:
    return indirect.duplicate_types(_t(spark, root))


def keep_first_site_draft(spark, root) -> DataFrame:
    """Per site, the earliest program activity, else the earliest channel's indirect activity."""
    t = _t(spark, root)
    pa = t.program_activities.select("site_id", F.col("program_id").alias("pa_id"), F.lit(None).cast("bigint").alias("ia_id"))
    ia = t.channels.select("site_id", F.lit(None).cast("bigint").alias("pa_id"), F.col("activity_id").alias("ia_id"))
    firsts = pa.unionByName(ia).groupBy("site_id").agg(F.min("pa_id").alias("pa"), F.min("ia_id").alias("ia"))
    return firsts.select("site_id", F.when(F.col("pa").isNotNull(), F.concat(F.lit("pa"), F.col("pa").cast("string")))
                         .otherwise(F.concat(F.lit("ia"), F.col("ia").cast("string"))).alias("source_id"))


def fold_multiselect(spark, root) -> DataFrame:
    t = _t(spark, root)
    return _fold_multiselect(t.program_activities).select(
        "program_id", "snap_ed_grant_goals", "snap_ed_special_projects", "fcs_program_team", "fcs_grant_goals")


def extract_numeric_id(spark, root) -> DataFrame:
    return surveys.typed_ids(_t(spark, root))


def staff_directory(spark, root) -> DataFrame:
    return _staff_directory(_t(spark, root).staff_roster, CFG)


def supervisor_lookup(spark, root) -> DataFrame:
    return _supervisor_lookup(_t(spark, root).staff_roster)


def explode_coverage(spark, root) -> DataFrame:
    return _explode_coverage(_t(spark, root).users).select("user_id", "unit")


def roster_scope(spark, root) -> DataFrame:
    t = _t(spark, root)
    return area_or_staff_owner(t.partnerships, t.staff_roster, CFG).select(
        "partnership_id", F.col("scope_reason").alias("reason"))


def grace_window_filter(spark, root) -> DataFrame:
    t = _t(spark, root)
    return t.program_activities.filter(day_between("created", CFG.window_start, CFG.window_end)).select(
        "program_id", "created")


def distinct_list(spark, root) -> DataFrame:
    t = _t(spark, root)
    p = t.partnerships.filter((F.col("fiscal_year") == CFG.fiscal_year) & F.col("partnership_name").isNotNull())
    entries = p.select("partnership_name", "partnership_id", F.posexplode_outer("collaborators").alias("pos", "collaborator"))
    return ordered_distinct_list(entries, ["partnership_name"], "collaborator", ["partnership_id", "pos"], "collaborators")


# ---- reports ------------------------------------------------------------------------------------

def staff_scorecard(spark, root) -> DataFrame:
    return scorecard.staff_scorecard(_t(spark, root), CFG).select(
        "email", "module", "role", "created_window", "modified_window", "ytd")


def scorecard_totals(spark, root) -> DataFrame:
    return scorecard.scorecard_totals(scorecard.staff_scorecard(_t(spark, root), CFG))


def partnership_gaps(spark, root) -> DataFrame:
    return gaps_plan.gaps(_t(spark, root), CFG).select(
        "site_id", "draft_id", "is_direct_education", "kind", "prior_partnership_id")


def agency_split(spark, root) -> DataFrame:
    return gaps_plan.agency_split(gaps_plan.gaps(_t(spark, root), CFG), CFG).select("site_id", "agency")


def unit_collaborators(spark, root) -> DataFrame:
    t = _t(spark, root)
    return gaps_plan.unit_collaborators(t, gaps_plan.gaps(t, CFG))


def new_sites_report(spark, root) -> DataFrame:
    return sites_report.new_sites(_t(spark, root), CFG)


def unauthorized_creators(spark, root) -> DataFrame:
    return sites_report.unauthorized_creators(_t(spark, root), CFG)


def site_creator_outbox(spark, root) -> DataFrame:
    return sites_report.creator_outbox(_t(spark, root), CFG)


def intervention_mismatch(spark, root) -> DataFrame:
    return mismatch.intervention_mismatch(_t(spark, root), CFG)


def export_ingest(spark, root) -> DataFrame:
    return ingest_counts(_t(spark, root))


# ---- de-identification --------------------------------------------------------------------------

def pseudonymize_users(spark, root) -> DataFrame:
    return masking.pseudonymize_users(_t(spark, root).users, DEFAULT_SALT).select(
        "user_id", "fake_first", "fake_last", "fake_full_name", "fake_email", "fake_username")


def pseudonymize_sites(spark, root) -> DataFrame:
    return masking.pseudonymize_sites(_t(spark, root).sites, DEFAULT_SALT)


def mask_text(spark, root) -> DataFrame:
    t = _t(spark, root)
    return masking.mask_text(t.program_activities.select("program_id", "comments"), "Program Activities",
                             "program_id", "comments", "Comments")


def mask_metric(spark, root) -> DataFrame:
    t = _t(spark, root)
    out = masking.mask_metric(t.program_activities.select("program_id", "participants_total"), "participants_total",
                              "program_id", DEFAULT_SALT)
    return out.select("program_id", F.col("participants_total").alias("masked"))


def propagate_pseudonyms(spark, root) -> DataFrame:
    t = _t(spark, root)
    fake = masking.pseudonymize_sites(t.sites, DEFAULT_SALT)
    return masking.propagate_site_names(t.partnerships, fake).select("partnership_id", "site_id", "site_name")


def masked_export(spark, root) -> DataFrame:
    """Write a masked copy of the export to a new shared folder and report per identity column."""
    return masking.masked_export(_t(spark, root), f"{shared_folder(spark)}/masked-{uuid.uuid4().hex}", DEFAULT_SALT)


def deidentify_dataset(spark, root) -> DataFrame:
    t = _t(spark, root)
    return masking.leak_report(t, masking.deidentify_dataset(t, DEFAULT_SALT))



def workbook_ingest(spark, root) -> DataFrame:
    """Data rows of all spreadsheets in the export archive, by column name."""
    from fieldaudit.sources.workbooks import land_archive
    return land_archive(spark.read.parquet(f"{root}/workbooks.parquet"))


def partnership_drafts(spark, root) -> DataFrame:
    return gaps_plan.drafts(_t(spark, root), CFG)


def survey_summary(spark, root) -> DataFrame:
    return surveys.summary(spark, _t(spark, root), CFG)


def export_completeness(spark, root) -> DataFrame:
    """The export folder's files against the twelve table files an export holds."""
    return compare.export_completeness(spark, [root], [f"{n}.parquet" for n in EXPORT_TABLES])
