"""Partnership gaps: sites with current SNAP-Ed activity but no current SNAP-Ed partnership, drafted
as new partnerships or as copy-forwards of last year's, with default fields, unit collaborators and
the reporting agency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.text import clean_email
from fieldaudit.operators.joins import key_marker, lookup
from fieldaudit.operators.lists import ordered_distinct_list
from fieldaudit.operators.names import explode_coverage
from fieldaudit.operators.scope import area_is, exclude_test_records
from fieldaudit.operators.sites import expand_parent_sites


def activity_sites(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """(site_id, site_name, kind, source_id, unit_label) of the earliest SNAP-Ed program activity and
    indirect activity per site, moved from parent sites to their active child sites.

    Each recorded site is reduced to its earliest records before parents are expanded, and all sites of a parent's
    name to one, as their activities count at the same children. So the rows grow with sites, also where many sites
    and many children share a name."""
    pa = exclude_test_records(t.program_activities.filter(area_is("program_areas", cfg.snap_area)), "name", cfg, site_col=None)
    pa = pa.select("site_id", "site_name", F.lit("pa").alias("kind"), F.col("program_id").alias("source_id"),
                   F.col("unit").alias("unit_label"))
    ia = exclude_test_records(t.indirect_activities.filter(area_is("program_area", cfg.snap_area)), "title", cfg, site_col=None)
    ch = t.channels.join(ia.select("activity_id", F.col("unit").alias("unit_label")), "activity_id").select(
        "site_id", "site_name", F.lit("ia").alias("kind"), F.col("activity_id").alias("source_id"), "unit_label")
    parents = key_marker(t.sites.filter("is_active = 1 and parent_site_name is not null"), "parent_site_name", "__parent")
    earliest = F.min(F.struct("source_id", "unit_label")).alias("first")
    first = pa.unionByName(ch).groupBy("site_id", "site_name", "kind").agg(earliest).select("site_id", "site_name", "kind", "first.*")
    # A parent's own id gives way to its children's.
    own = F.when(F.col("__parent").isNull(), F.col("site_id")).alias("site_id")
    first = first.join(parents, F.col("site_name") == F.col("parent_site_name"), "left").groupBy(own, "site_name", "kind").agg(earliest)
    rows = expand_parent_sites(first.select("site_id", "site_name", "kind", "first.*"), t.sites, site_zip=None)
    return rows.filter(F.col("site_id").isNotNull() & ~F.coalesce(F.col("site_name").isin(*cfg.placeholder_sites), F.lit(False)))


def gaps(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per gap site: draft id, direct-education flag, kind, prior partnership, source unit label."""
    current = t.partnerships.filter((F.col("fiscal_year") == cfg.fiscal_year) & area_is("program_area", cfg.snap_area))
    rows = activity_sites(t, cfg).join(current.select("site_id"), "site_id", "left_anti")
    firsts = rows.groupBy("site_id").agg(
        F.min(F.when(F.col("kind") == "pa", F.struct("source_id", "unit_label"))).alias("pa"),
        F.min(F.when(F.col("kind") == "ia", F.struct("source_id", "unit_label"))).alias("ia"))
    prior = t.partnerships.filter(F.col("fiscal_year") == cfg.fiscal_year - 1).filter(F.col("site_id").isNotNull()) \
        .groupBy("site_id").agg(F.min("partnership_id").alias("prior_partnership_id"))
    is_pa = F.col("pa").isNotNull()
    out = firsts.join(prior, "site_id", "left")
    return out.select(
        "site_id",
        F.when(is_pa, F.concat(F.lit("pa"), F.col("pa.source_id").cast("string")))
        .otherwise(F.concat(F.lit("ia"), F.col("ia.source_id").cast("string"))).alias("draft_id"),
        F.when(is_pa, F.lit(1)).otherwise(F.lit(0)).alias("is_direct_education"),
        F.when(F.col("prior_partnership_id").isNotNull(), F.lit("copy_forward")).otherwise(F.lit("new")).alias("kind"),
        "prior_partnership_id",
        F.when(is_pa, F.col("pa.unit_label")).otherwise(F.col("ia.unit_label")).alias("unit_label"),
    )


def agency_split(drafts: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """CPHP when the source record's raw unit label is the partner label exactly, else Extension."""
    return drafts.withColumn("agency", F.when(F.coalesce(F.col("unit_label") == cfg.partner_unit_label, F.lit(False)),
                                              F.lit("CPHP")).otherwise(F.lit("Extension")))


def covering_staff(t) -> DataFrame:
    """(unit, user_id, full_name) of EPC and UE staff with a user account, per covered unit."""
    staff = t.staff_roster.filter(F.col("job_class").isin("EPC", "UE")).select(clean_email("email").alias("email")).distinct()
    return explode_coverage(t.users).join(staff, "email", "left_semi").select("unit", "user_id", "full_name")


def unit_collaborators(t, drafts: DataFrame) -> DataFrame:
    """Per draft, the distinct covering staff names ordered by user id, joined by ', '.

    The list depends only on the draft's unit, so it is built once per unit and joined to the drafts:
    no draft is paired with every staff member of its unit.
    """
    units = lookup(t.county_units.select(F.col("unit_label").alias("__label"), F.col("unit").alias("unit"))
                   .dropDuplicates(["__label"]), t.county_units)
    d = drafts.select("site_id", "unit_label").join(units, F.col("unit_label") == F.col("__label"), "left")
    per_unit = ordered_distinct_list(covering_staff(t), ["unit"], "full_name", ["user_id"], "collaborators")
    out = d.join(per_unit, "unit", "left")
    return out.select("site_id", F.coalesce(F.col("collaborators"), F.lit("")).alias("collaborators"))


def drafts(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Full draft rows: gap fields, default texts, the site's name as partnership name, agency and
    unit collaborators."""
    g = agency_split(gaps(t, cfg), cfg)
    names = t.sites.select("site_id", F.col("site_name").alias("partnership_name"))
    out = g.join(names, "site_id", "left").join(unit_collaborators(t, g), "site_id", "left")
    return out.withColumns({k: F.lit(v) for k, v in cfg.draft_defaults.items()})


def write_drafts(t, out_root: str, cfg: ReportConfig = ReportConfig()) -> None:
    from fieldaudit.sources.sinks import write_period
    write_period(drafts(t, cfg), f"{out_root}/partnership_drafts", {"fiscal_year": cfg.fiscal_year}, ("agency", "kind"))
