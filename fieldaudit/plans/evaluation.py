"""Quarterly program evaluation: year-to-date metrics per cumulative fiscal quarter.

Every metric places each record in the quarter of its date (the parent's ``created`` unless noted)
and counts it in that and every later quarter. Sums and distinct counts are reduced to one row per
(group, first quarter) before being spread over later quarters, so no metric copies fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.options import GOAL_COLUMNS, count_selected, goal_list, n_items
from fieldaudit.functions.periods import quarter_of
from fieldaudit.operators.quarters import cumulative_quarters, spread, ytd_count, ytd_distinct, ytd_sum, ytd_top
from fieldaudit.operators.scope import area_is, areas_contain, exclude_test_records
from fieldaudit.operators.units import county_to_unit
from fieldaudit.plans.rules import program_activities as pa_rules
from fieldaudit.sources.sinks import stored

COLLABORATION_GOAL = "create_community_collaborations"
# Race and ethnicity groups of program-activity participants and the column holding each.
DEMOGRAPHIC_GROUPS = (
    ("amerind", "participants_race_amerind"),
    ("asian", "participants_race_asian"),
    ("black", "participants_race_black"),
    ("hawpac", "participants_race_hawpac"),
    ("white", "participants_race_white"),
    ("hispanic", "participants_hispanic"),
    ("non_hispanic", "participants_non_hispanic"),
)


def _q(c: str, cfg: ReportConfig) -> Column:
    return quarter_of(c, cfg.bounds)


def _in_year(c: str, cfg: ReportConfig) -> Column:
    """Dated within the report's quarter bounds: exactly the rows that get a quarter. Every metric
    drops rows without one, so filtering them first changes no result, and as a timestamp range the
    filter reaches the Parquet scan, which then skips other years' row groups."""
    b = cfg.bounds
    # Date literals: Spark folds their cast for timestamp columns and compares date columns directly.
    return (F.col(c) >= F.lit(b[0])) & (F.col(c) < F.lit(b[-1]))


def _placed(df: DataFrame, c: str, cfg: ReportConfig) -> DataFrame:
    return df.filter(_in_year(c, cfg)).withColumn("q", _q(c, cfg))


# ---- scoped inputs -------------------------------------------------------------------------------

def _program_scope(t, cfg: ReportConfig) -> DataFrame:
    df = t.program_activities.filter(areas_contain("program_areas", cfg.snap_area))
    return exclude_test_records(df, "name", cfg, site_col=None)


def program_activities(t, cfg: ReportConfig) -> DataFrame:
    return _placed(_program_scope(t, cfg), "created", cfg)


def _pse_scope(t, cfg: ReportConfig) -> DataFrame:
    return exclude_test_records(t.pse_activities, "name", cfg, site_col=None)


def pse_activities(t, cfg: ReportConfig) -> DataFrame:
    return _placed(_pse_scope(t, cfg), "created", cfg)


def goal_scope(t, cfg: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """Program and PSE activities of any date whose sites count towards the grant goals."""
    return _program_scope(t, cfg), _pse_scope(t, cfg)


def coalitions(t, cfg: ReportConfig) -> DataFrame:
    df = t.coalitions.filter(area_is("program_area", cfg.snap_area))
    return _placed(exclude_test_records(df, "coalition_name", cfg, site_col=None), "created", cfg)


def indirect_activities(t, cfg: ReportConfig) -> DataFrame:
    df = t.indirect_activities.filter(area_is("program_area", cfg.snap_area))
    return _placed(exclude_test_records(df, "title", cfg, site_col=None), "created", cfg)


def channels(t, cfg: ReportConfig) -> DataFrame:
    """Channels of scoped indirect activities, in their parent's quarter."""
    return t.channels.join(indirect_activities(t, cfg).select("activity_id", "q"), "activity_id")


def partnerships(t, cfg: ReportConfig) -> DataFrame:
    df = t.partnerships.filter((F.col("fiscal_year") == cfg.fiscal_year) & area_is("program_area", cfg.snap_area))
    return _placed(exclude_test_records(df, "partnership_name", cfg, site_col=None), "created", cfg)


def sessions(t, cfg: ReportConfig) -> DataFrame:
    """Distinct sessions of scoped program activities (created in any year), in the quarter of their
    own start date."""
    s = pa_rules.distinct_sessions(t, "program_id", "start_date", "num_participants").filter(_in_year("start_date", cfg))
    return s.join(_program_scope(t, cfg).select("program_id"), "program_id", "left_semi").withColumn(
        "q", _q("start_date", cfg))


# ---- metrics ---------------------------------------------------------------------------------------

def cumulative_program_quarters(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every program activity with its first quarter, repeated for each later report quarter."""
    df = t.program_activities.select("program_id", _q("created", cfg).alias("first_quarter"))
    return cumulative_quarters(df).select("program_id", "first_quarter", "report_quarter")


def sites_by_goal(t, cfg: ReportConfig = ReportConfig(), exact: bool = False) -> DataFrame:
    """Sites per grant goal: distinct (goal list, site) over program activities and PSE work.

    A site with several goal lists counts once for each; ``exact`` counts it once per goal."""
    rows = program_activities(t, cfg).select(goal_list().alias("goals"), "site_id", "q").unionByName(
        pse_activities(t, cfg).select(goal_list().alias("goals"), "site_id", "q"))
    rows = rows.filter(F.col("site_id").isNotNull() & (F.size("goals") > 0) & F.col("q").isNotNull())
    if exact:
        return ytd_distinct(rows.withColumn("goal", F.explode("goals")), ["goal"], "site_id", "sites")
    firsts = rows.groupBy("goals", "site_id").agg(F.min("q").alias("q"))
    per_q = firsts.select(F.explode("goals").alias("goal"), "q").groupBy("goal", "q").agg(F.count(F.lit(1)).alias("n"))
    return spread(per_q).groupBy("quarter", "goal").agg(F.sum("n").cast("bigint").alias("sites"))


def coalition_goal(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Coalitions and their member entries under the community-collaboration goal."""
    co = coalitions(t, cfg)
    n_co = ytd_distinct(co, [], "coalition_id", "coalitions")
    mem = co.select("coalition_id", "q", F.explode("members").alias("m")).select(
        "q", F.struct("coalition_id", F.col("m.member_id").alias("member_id")).alias("entry"))
    n_mem = ytd_distinct(mem, [], "entry", "members")
    out = n_co.join(n_mem, "quarter", "left")
    return out.select("quarter", F.lit(COLLABORATION_GOAL).alias("goal"), "coalitions",
                      F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"))


def _pa_site_goal_reach(pa: DataFrame) -> DataFrame:
    """Program-activity participants per (quarter, goal, site), cumulative."""
    rows = pa.filter(F.col("site_id").isNotNull()).select(
        "site_id", "q", F.explode(goal_list()).alias("goal"),
        F.coalesce(F.col("participants_total"), F.lit(0)).alias("p"))
    return ytd_sum(rows, ["goal", "site_id"], "p", "pa_reach")


def _pse_site_top(pse: DataFrame) -> DataFrame:
    """Per (quarter, site) the PSE activity with the greatest reach so far (null lowest, ties to the
    larger id), with the last goal of its list."""
    last_goal = F.get(F.reverse(goal_list()), 0)
    rank = F.struct(F.col("total_reach").isNotNull().alias("has"), F.coalesce(F.col("total_reach"), F.lit(0)).alias("r"),
                    F.col("pse_id").alias("id"), F.col("total_reach").alias("reach"), last_goal.alias("goal"))
    rows = pse.filter(F.col("site_id").isNotNull() & F.col("q").isNotNull())
    per_q = rows.groupBy("site_id", "q").agg(F.max(rank).alias("top"))
    tops = spread(per_q).groupBy("site_id", "quarter").agg(F.max("top").alias("top"))
    return tops.select("quarter", "site_id", F.col("top.goal").alias("goal"), F.col("top.reach").alias("pse_reach")) \
        .filter(F.col("goal").isNotNull() & F.col("pse_reach").isNotNull())


def _pse_site_goal_reach(pse: DataFrame) -> DataFrame:
    """Greatest PSE reach so far per (quarter, goal, site), for every goal of a record."""
    rows = pse.filter(F.col("site_id").isNotNull()).select(
        "site_id", "q", F.explode(goal_list()).alias("goal"), F.coalesce("total_reach", F.lit(0)).alias("r"))
    return ytd_top(rows, ["goal", "site_id"], F.col("r"), "pse_reach")


def reach_by_goal(t, cfg: ReportConfig = ReportConfig(), exact: bool = False) -> DataFrame:
    """Reach per grant goal: per site the greater of summed program-activity participants and the top
    PSE record's reach (credited to that record's last goal), summed over sites.

    ``exact`` takes the greatest PSE reach of each goal instead, for every goal of a record."""
    pa = _pa_site_goal_reach(program_activities(t, cfg))
    pse = (_pse_site_goal_reach if exact else _pse_site_top)(pse_activities(t, cfg))
    both = pa.join(pse, ["quarter", "goal", "site_id"], "full")
    return both.groupBy("quarter", "goal").agg(
        F.sum(F.greatest("pa_reach", "pse_reach")).cast("bigint").alias("reach"))


def demographics(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Participants by race and ethnicity group with whole-number percents of all participants."""
    pa = program_activities(t, cfg)
    measures = [F.coalesce(F.col(c), F.lit(0)).alias(g) for g, c in DEMOGRAPHIC_GROUPS]
    rows = pa.select("q", F.coalesce(F.col("participants_total"), F.lit(0)).alias("total"), *measures)
    per_q = rows.filter(F.col("q").isNotNull()).groupBy("q").agg(
        F.sum("total").alias("total"), *[F.sum(g).alias(g) for g, _ in DEMOGRAPHIC_GROUPS])
    ytd = spread(per_q).groupBy("quarter").agg(
        F.sum("total").alias("total"), *[F.sum(g).alias(g) for g, _ in DEMOGRAPHIC_GROUPS])
    long = ytd.select("quarter", "total", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grp"), F.col(g).alias("participants")) for g, _ in DEMOGRAPHIC_GROUPS])).alias("x"))
    pct = F.bround(F.try_divide(F.col("x.participants") * F.lit(100.0), F.col("total").cast("double")), 0)
    return long.select("quarter", F.col("x.grp").alias("grp"), F.col("x.participants").cast("bigint").alias("participants"),
                       F.when(F.col("total") != 0, pct).cast("double").alias("percent"))


def unit_breakdown(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Activities, sites and participants by unit, setting and quarter of creation, with all subtotals.

    ``level`` names the columns a row is broken down by; the others are null, as are unknown units and settings.
    """
    keys = ["unit", "setting", "quarter"]
    pa = program_activities(t, cfg).select("unit", "setting", F.col("q").alias("quarter"), "site_id", "participants_total")
    pa = county_to_unit(pa, "unit", t.county_units, "unit")
    # One row per site and cell before the levels are spread out.
    sites = pa.groupBy(*keys, "site_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("participants_total", F.lit(0))).alias("p"))
    rolled = sites.cube(*keys).agg(F.grouping_id().alias("gid"), F.sum("n").alias("activities"), F.count_distinct("site_id").alias("sites"), F.sum("p").alias("participants"))
    level = F.concat_ws(",", *(F.when(F.col("gid").bitwiseAND(4 >> i) == 0, F.lit(k)) for i, k in enumerate(keys)))
    return rolled.filter("activities > 0").select(level.alias("level"), *keys, "activities", "sites", "participants")


def direct_participants(t, cfg: ReportConfig = ReportConfig(), exact: bool = False) -> DataFrame:
    """Direct-education participants counted once per goal of each activity with a site; ``exact`` counts
    every activity's participants once, with or without goals and site."""
    if exact:
        return ytd_sum(program_activities(t, cfg), [], "participants_total", "participants")
    pa = program_activities(t, cfg).filter(F.col("site_id").isNotNull())
    v = F.coalesce(F.col("participants_total"), F.lit(0)) * count_selected([c for _, c in GOAL_COLUMNS])
    return ytd_sum(pa.withColumn("v", v), [], "v", "participants")


def direct_contacts(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return ytd_sum(sessions(t, cfg), [], "num_participants", "contacts")


def lessons(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return ytd_distinct(sessions(t, cfg), [], "session_id", "lessons")


def indirect_contacts(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return ytd_sum(channels(t, cfg), [], "reach", "contacts")


def pse_reach(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per site (null sites as one group) the greatest reach so far, summed over sites."""
    per_q = pse_activities(t, cfg).filter(F.col("q").isNotNull()).groupBy("site_id", "q").agg(
        F.max("total_reach").alias("r"))
    per_site = spread(per_q).groupBy("site_id", "quarter").agg(F.max("r").alias("r"))
    return per_site.groupBy("quarter").agg(F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("reach"))


def partner_count(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return ytd_count(partnerships(t, cfg), [], "partners")


def zip_coverage(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct ZIP codes over members, channels, program activities, partnerships and PSE work."""
    members = coalitions(t, cfg).select("q", F.explode("members").alias("m")).select(
        "q", F.col("m.site_zip").alias("zip"))
    parts = [members,
             channels(t, cfg).select("q", F.col("site_zip").alias("zip")),
             program_activities(t, cfg).select("q", F.col("site_zip").alias("zip")),
             partnerships(t, cfg).select("q", F.col("site_zip").alias("zip")),
             pse_activities(t, cfg).select("q", F.col("site_zip").alias("zip"))]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return ytd_distinct(rows, [], "zip", "zips")


def sites_with_change(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    rows = pse_activities(t, cfg).select("q", F.explode("changes").alias("c")).select("q", F.col("c.site_id").alias("site_id"))
    return ytd_distinct(rows, [], "site_id", "sites")


def sites_assessed(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct assessed sites of all PSE records (no scope), in the quarter of the baseline date."""
    rows = t.pse_activities.select(F.explode("assessments").alias("a")).select(
        _q(F.col("a.baseline_date"), cfg).alias("q"), F.col("a.site_id").alias("site_id"))
    return ytd_distinct(rows, [], "site_id", "sites")


def partner_geography(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct cities and distinct counties with a partnership, from one pass: each partnership gives
    a (kind, place) pair per kind, counted per kind and pivoted back to two columns."""
    kinds = F.array(F.struct(F.lit("cities").alias("kind"), F.col("site_city").alias("place")),
                    F.struct(F.lit("counties").alias("kind"), F.col("site_county").alias("place")))
    places = partnerships(t, cfg).select("q", F.inline(kinds))
    per_kind = ytd_distinct(places, ["kind"], "place", "n")
    wide = per_kind.groupBy("quarter").pivot("kind", ["cities", "counties"]).agg(F.first("n"))
    return wide.select("quarter", F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
                       F.coalesce("counties", F.lit(0)).cast("bigint").alias("counties"))


def change_adoption_rate(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """PSE activities with an adopted change among all counted, per quarter that has a change."""
    p = pse_activities(t, cfg).filter(F.col("q").isNotNull())
    per = p.groupBy("pse_id").agg(F.min("q").alias("q"),
                                  F.min(F.when(n_items("changes") > 0, F.col("q"))).alias("qc"))
    total = ytd_count(per, [], "total")
    with_change = ytd_count(per.filter(F.col("qc").isNotNull()).select(F.col("qc").alias("q")), [], "with_change")
    out = with_change.join(total, "quarter")
    return out.select("quarter", "with_change", "total",
                      (F.col("with_change") * F.lit(100.0) / F.col("total")).alias("percent"))


def metric_restatement(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Reported site counts, reach and participants beside their exact values, per quarter and goal."""
    out = None
    for metric, value in ((sites_by_goal, "sites"), (reach_by_goal, "reach"), (direct_participants, "participants")):
        rows = None
        for exact in (False, True):
            df = metric(t, cfg, exact)
            goal = F.col("goal") if "goal" in df.columns else F.lit("")
            side = df.select(F.col("quarter").cast("int").alias("quarter"), goal.alias("goal"), F.lit(exact).alias("exact"), F.col(value).alias("n"))
            rows = side if rows is None else rows.unionByName(side)
        total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
        both = rows.groupBy(F.lit(metric.__name__).alias("metric"), "quarter", "goal").agg(
            total(~F.col("exact")).alias("reported"), total(F.col("exact")).alias("exact"))
        out = both if out is None else out.unionByName(both)
    return out


# ---- the report ----------------------------------------------------------------------------------

def _long(df: DataFrame, metric: str, measures: list[str], label: Column | None = None) -> DataFrame:
    """One row per (measure, row) of a metric table, unpivoted in a single pass so a metric with
    several measures is computed once, not once per measure."""
    lab = label if label is not None else F.lit("")
    cells = F.array(*[F.struct(F.lit(metric if len(measures) == 1 else f"{metric}.{m}").alias("metric"),
                               F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(F.col("quarter").cast("int").alias("quarter"), lab.alias("label"), F.explode(cells).alias("__c")) \
        .select(F.col("__c.metric").alias("metric"), "quarter", "label", F.col("__c.value").alias("value"))


def report_year(t, cfg: ReportConfig = ReportConfig()):
    """``t`` with only the report year's scoped program and PSE activities and the columns that metrics read.

    Both are stored, so the large tables are filtered once for the whole report instead of once per metric."""
    goals = [c for _, c in GOAL_COLUMNS]
    pa = program_activities(t, cfg).select("program_id", "name", "program_areas", "created", "site_id", "site_zip",
                                           "participants_total", *[c for _, c in DEMOGRAPHIC_GROUPS], *goals)
    pse = pse_activities(t, cfg).select("pse_id", "name", "created", "site_id", "site_zip", "total_reach", "changes", *goals)
    return t.replaced(program_activities=stored(pa), pse_activities=stored(pse))


def metric_tables(t, cfg: ReportConfig = ReportConfig()) -> dict[str, DataFrame]:
    """The report's five tables: sites and reach, demographics, reach, adoption, implementation.

    Sessions and assessments are placed by their own dates, so their metrics read the activities of all years."""
    every, t = t, report_year(t, cfg)
    return {
        "sites_and_reach": _long(sites_by_goal(t, cfg), "sites_by_goal", ["sites"], F.col("goal"))
        .unionByName(_long(coalition_goal(t, cfg), "coalition_goal", ["coalitions", "members"], F.col("goal")))
        .unionByName(_long(reach_by_goal(t, cfg), "reach_by_goal", ["reach"], F.col("goal"))),
        "demographics": _long(demographics(t, cfg), "demographics", ["participants", "percent"], F.col("grp")),
        "reach": _long(direct_participants(t, cfg), "direct_participants", ["participants"])
        .unionByName(_long(direct_contacts(every, cfg), "direct_contacts", ["contacts"]))
        .unionByName(_long(lessons(every, cfg), "lessons", ["lessons"]))
        .unionByName(_long(indirect_contacts(t, cfg), "indirect_contacts", ["contacts"]))
        .unionByName(_long(pse_reach(t, cfg), "pse_reach", ["reach"])),
        "adoption": _long(partner_count(t, cfg), "partner_count", ["partners"])
        .unionByName(_long(zip_coverage(t, cfg), "zip_coverage", ["zips"]))
        .unionByName(_long(partner_geography(t, cfg), "partner_geography", ["cities", "counties"])),
        "implementation": _long(sites_with_change(t, cfg), "sites_with_change", ["sites"])
        .unionByName(_long(sites_assessed(every, cfg), "sites_assessed", ["sites"]))
        .unionByName(_long(change_adoption_rate(t, cfg), "change_adoption_rate", ["with_change", "total", "percent"])),
    }


def quarterly_evaluation(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """All metrics in one long table (metric, quarter, label, value), quarters 1..report_quarter."""
    tables = list(metric_tables(t, cfg).values())
    out = tables[0]
    for x in tables[1:]:
        out = out.unionByName(x)
    return out.filter(F.col("quarter") <= cfg.report_quarter)


def write_evaluation(t, out_root: str, cfg: ReportConfig = ReportConfig()) -> None:
    """Write the five report tables partitioned by fiscal year and quarter."""
    from fieldaudit.sources.sinks import write_period
    for name, df in metric_tables(t, cfg).items():
        df = df.filter(F.col("quarter") <= cfg.report_quarter)
        write_period(df, f"{out_root}/{name}", {"fiscal_year": cfg.fiscal_year}, ("quarter",))
