"""New-site review: last month's new sites with their creator's program area, and agency staff
creating sites without being on the allow-list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.periods import in_month
from fieldaudit.functions.text import clean_email, escape_html
from fieldaudit.operators.joins import lookup

NEW_SITE_COLUMNS = ["site_id", "site_name", "created_by", "created_by_email", "created", "program_area", "address",
                    "city", "city__county", "zip_code", "setting"]


def month_sites(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return t.sites.filter(in_month("created", cfg.month_start, cfg.month_end))


def new_sites(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per new site and creator namesake among users (no match keeps the site once)."""
    users = t.users.select(F.col("full_name").alias("__creator"), "program_area")
    out = month_sites(t, cfg).join(users, F.col("created_by") == F.col("__creator"), "left")
    return out.select(*NEW_SITE_COLUMNS)


def unauthorized_sites(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Last month's sites whose creator is off the allow-list and has an agency email (``__clean``).

    The allow-list is the state-office roster, broadcast once the roster's size is checked."""
    allowed = lookup(t.staff_roster.filter(F.col("roster") == "state_office")
                     .select(clean_email("email").alias("__email")).distinct(), t.staff_roster)
    s = month_sites(t, cfg).withColumn("__clean", clean_email("created_by_email"))
    agency = F.coalesce(F.col("__clean").contains(cfg.agency_domain) | F.col("__clean").contains(cfg.partner_domain), F.lit(False))
    return s.filter(agency).join(allowed, F.col("__clean") == F.col("__email"), "left_anti")


def unauthorized_creators(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct (created_by, created_by_email) of last month's unauthorized sites."""
    return unauthorized_sites(t, cfg).select("created_by", "created_by_email").distinct()


def creator_outbox(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One reminder per person who created sites last month without being allowed to.

    The recipient is the cleaned email; the name to greet is the smallest that was recorded with it."""
    people = unauthorized_sites(t, cfg).groupBy(F.col("__clean").alias("recipient")).agg(
        F.min("created_by").alias("name"), F.array_sort(F.collect_set("site_id")).alias("site_ids"))
    count = F.size("site_ids")
    greeting = F.concat(F.lit("<p>Hello"), F.coalesce(F.concat(F.lit(" "), escape_html("name")), F.lit("")), F.lit(",</p>"))
    text = F.format_string("<p>you created %d site(s) in %s (%s). Please ask the state office to add new sites.</p>",
                           count, F.lit(cfg.month_start.strftime("%B %Y")), F.array_join(F.transform("site_ids", lambda i: i.cast("string")), ", "))
    return people.select("recipient", "name", "site_ids", F.lit("New sites are added by the state office").alias("subject"),
                         F.concat(greeting, text).alias("body_html"))


def write_creator_outbox(t, out_root: str, cfg: ReportConfig = ReportConfig()) -> None:
    """Write the month's reminders; nothing is sent."""
    from fieldaudit.sources.sinks import write_period
    write_period(creator_outbox(t, cfg), f"{out_root}/site_creator_outbox", {"report_month": cfg.report_month})
