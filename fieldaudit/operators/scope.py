"""Record scoping: test records, placeholder sites, program areas and staff ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.text import clean_email, is_test_name, not_equal_null_safe
from fieldaudit.operators.joins import LOOKUP_MAX_ROWS, lookup


def exclude_test_records(df: DataFrame, name_col: str, cfg: ReportConfig = ReportConfig(),
                         site_col: str | None = "site_name", name_placeholder: bool = False) -> DataFrame:
    """Drop records whose name contains the test marker (any case) and, when ``site_col`` is a column,
    records at a placeholder site. Null names and null site names are kept.

    ``name_placeholder`` also drops records whose *name* is a placeholder site name.
    """
    cond = ~is_test_name(name_col, cfg.test_pattern)
    if site_col is not None and site_col in df.columns:
        cond = cond & ~F.coalesce(F.col(site_col).isin(*cfg.placeholder_sites), F.lit(False))
    if name_placeholder:
        cond = cond & ~F.coalesce(F.col(name_col).isin(*cfg.placeholder_sites), F.lit(False))
    return df.filter(cond)


def staff_emails(roster: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Emails of current and former staff: every roster except supervisors, trimmed and lower-cased,
    plus the agency address built from each former staff member's netid. One column ``email``."""
    current = roster.filter(F.col("roster") != "supervisor").select(clean_email("email").alias("email"))
    former = roster.filter(F.col("roster") == "former").select(
        F.lower(F.concat(F.trim("netid"), F.lit(cfg.former_staff_domain))).alias("email"))
    return current.unionByName(former).filter(F.col("email").isNotNull()).distinct()


def area_or_staff_owner(df: DataFrame, roster: DataFrame, cfg: ReportConfig = ReportConfig(),
                        area_col: str = "program_area", owner_col: str = "reported_by_email") -> DataFrame:
    """Keep records whose area is the SNAP-Ed area or whose owner is current or former staff.

    Adds ``scope_reason``: 'area' when the area matches, else 'owner'. The staff list holds at most
    two emails per roster row, so it is broadcast once the roster's size is checked.
    """
    staff = lookup(staff_emails(roster, cfg).withColumnRenamed("email", "__staff_email")
                   .withColumn("__is_staff", F.lit(True)), roster, LOOKUP_MAX_ROWS // 2)
    joined = df.join(staff, clean_email(owner_col) == F.col("__staff_email"), "left")
    area = F.coalesce(F.col(area_col) == cfg.snap_area, F.lit(False))
    return (joined.filter(area | F.col("__is_staff").isNotNull())
            .withColumn("scope_reason", F.when(area, F.lit("area")).otherwise(F.lit("owner")))
            .drop("__staff_email", "__is_staff"))


# Scope predicates for ``filter``: a null area drops the row, as it would with a null-safe test, so
# they are plain comparisons that Parquet scans receive as pushed filters (row groups and files whose
# statistics rule the area out are skipped). Rules wrap every predicate so null reads as false.

def areas_contain(area_col: str, area: str):
    """The area text names ``area`` (multi-area fields hold several names)."""
    return F.col(area_col).contains(area)


def area_is(area_col: str, area: str):
    """The area equals ``area``."""
    return F.col(area_col) == area


def area_is_not(area_col: str, area: str):
    return not_equal_null_safe(area_col, area)
