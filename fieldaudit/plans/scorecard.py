"""Staff scorecard: per rostered staff member, records owned and collaborated on, created and
modified in the grace window and year to date, for each module."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.periods import day_between
from fieldaudit.functions.text import clean_email

# Modules counted on the scorecard, with their record tables.
SCORED_MODULES = (
    ("Program Activities", "program_activities"),
    ("Indirect Activities", "indirect_activities"),
    ("Coalitions", "coalitions"),
    ("Partnerships", "partnerships"),
    ("PSE Site Activities", "pse_activities"),
)
ROLES = ("owner", "collaborator")
COUNTERS = ("created_window", "modified_window", "ytd")


def scored_staff(roster: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """snap_ed and partner roster rows with a name and an email, vacancies dropped, one row per
    cleaned email; ``agency`` is CPHP for partner-roster emails, else Extension."""
    rows = roster.filter(F.col("roster").isin("snap_ed", "partner") & F.col("name").isNotNull()
                         & F.col("email").isNotNull() & ~F.trim("name").isin(*cfg.vacancy_names))
    return rows.groupBy(clean_email("email").alias("email")).agg(
        F.max(F.col("roster") == "partner").alias("__partner")).select(
        "email", F.when(F.col("__partner"), F.lit("CPHP")).otherwise(F.lit("Extension")).alias("agency"))


def _counters(lo, hi) -> list:
    return [F.count_if(day_between("created", lo, hi)).alias("created_window"),
            F.count_if(day_between("modified", lo, hi)).alias("modified_window"),
            F.count(F.lit(1)).alias("ytd")]


def record_counts(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """(email, module, role, created_window, modified_window, ytd): records owned, and records
    collaborated on by each active user, counted in the window and in the whole export.

    Collaborator names are counted per (name, module) before they are resolved to users, so the join
    to users sees one row per distinct name rather than one per record and collaborator; a user's
    namesakes each receive the name's counts, as a join by name implies.
    """
    lo, hi = cfg.window_start, cfg.window_end
    users = t.users.filter(F.col("is_active") == 1).select(
        F.col("full_name").alias("__name"), clean_email("email").alias("email"))
    parts = []
    for module, table in SCORED_MODULES:
        df = t.table(table)
        owned = df.groupBy(clean_email("reported_by_email").alias("email")).agg(*_counters(lo, hi)).select(
            "email", F.lit(module).alias("module"), F.lit("owner").alias("role"), *COUNTERS)
        names = df.select("created", "modified", F.explode(F.array_distinct("collaborators")).alias("__name"))
        per_name = names.groupBy("__name").agg(*_counters(lo, hi))
        collab = per_name.join(users, "__name").select(
            "email", F.lit(module).alias("module"), F.lit("collaborator").alias("role"), *COUNTERS)
        parts += [owned, collab]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("email", "module", "role").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def staff_scorecard(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per (staff email, module, role) with window and year-to-date counts, zeros included."""
    counts = record_counts(t, cfg)
    grid_items = F.array(*[F.struct(F.lit(m).alias("module"), F.lit(r).alias("role"))
                           for m, _ in SCORED_MODULES for r in ROLES])
    grid = scored_staff(t.staff_roster, cfg).select("email", "agency", F.inline(grid_items))
    out = grid.join(counts, ["email", "module", "role"], "left")
    return out.select("email", "agency", "module", "role",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])


def scorecard_totals(card: DataFrame) -> DataFrame:
    """Per staff email: the six cross-module totals and whether the four window totals are all 0."""
    sums = []
    for role, prefix in (("owner", "owned"), ("collaborator", "collab")):
        for c, suffix in (("created_window", "created"), ("modified_window", "modified"), ("ytd", "ytd")):
            sums.append(F.sum(F.when(F.col("role") == role, F.col(c)).otherwise(0)).cast("bigint").alias(f"{prefix}_{suffix}"))
    out = card.groupBy("email", "agency").agg(*sums)
    window = ["owned_created", "owned_modified", "collab_created", "collab_modified"]
    zero = F.lit(True)
    for c in window:
        zero = zero & (F.col(c) == 0)
    return out.withColumn("zero_entries", zero)


def agency_scorecard(t, card: DataFrame, agency: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The wide scorecard of one agency: identity, zero-entries flag, six totals and the per-module
    counters, ordered for reading (Extension by unit then name, CPHP by name). One row per person,
    so the final ordering sorts a roster-sized table."""
    from fieldaudit.functions.text import name_parts
    first, last = name_parts("name")
    people = t.staff_roster.filter(F.col("roster").isin("snap_ed", "partner") & F.col("email").isNotNull()) \
        .groupBy(clean_email("email").alias("email")).agg(
            F.min("unit").alias("unit"), F.min(F.concat(first, F.lit(" "), last)).alias("name"))
    totals = scorecard_totals(card).filter(F.col("agency") == agency)
    wide = card.filter(F.col("agency") == agency).groupBy("email").pivot("module", [m for m, _ in SCORED_MODULES]).agg(
        *[F.sum(F.when(F.col("role") == r, F.col(c))).alias(f"{r}_{c}") for r in ROLES for c in COUNTERS])
    out = totals.join(people, "email", "left").join(wide, "email", "left")
    order = [F.asc_nulls_last("name")] if agency == "CPHP" else [
        F.asc_nulls_last(F.col("unit").try_cast("int")), F.asc_nulls_last("unit"), F.asc_nulls_last("name")]
    return out.orderBy(*order)


def write_scorecards(t, card: DataFrame, out_root: str, cfg: ReportConfig = ReportConfig()) -> None:
    """One ordered scorecard per agency under the window's end date."""
    from fieldaudit.sources.sinks import write_period
    for agency in ("Extension", "CPHP"):
        df = agency_scorecard(t, card, agency, cfg)
        write_period(df.coalesce(1), f"{out_root}/staff_scorecard/agency={agency}", {"window_end": cfg.window_end})
