"""Keep the stored monthly findings up to date: after edits, only what they touch is judged again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.operators.joins import join_null_safe, together
from fieldaudit.plans.corrections import FINDING_COLUMNS, monthly_findings
from fieldaudit.sources.sinks import stored, write_period
from fieldaudit.sources.tables import Tables

# Per module: its table and key, its child table, and the columns by which rules compare records with each other.
RECORDS = {
    "Coalitions": ("coalitions", "coalition_id", None, []),
    "Indirect Activities": ("indirect_activities", "activity_id", "channels", ["reported_by_email", "type"]),
    "Partnerships": ("partnerships", "partnership_id", None, []),
    "Program Activities": ("program_activities", "program_id", "sessions", []),
    "PSE Site Activities": ("pse_activities", "pse_id", None, ["site_id"]),
}
# Tables that any record's findings may depend on.
LOOKUPS = ("staff_roster", "users", "county_units")


def _row_hash(df: DataFrame):
    return F.xxhash64(*df.columns).cast("decimal(20,0)")


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ in any column or number between the two tables, one column ``key``.

    Earlier rows count against later ones, so a key without changes comes to nothing.
    """
    old = before.select(key, F.lit(-1).alias("n"), (-_row_hash(before)).alias("h"))
    new = after.select(key, F.lit(1).alias("n"), _row_hash(after).alias("h"))
    return old.unionAll(new).groupBy(key).agg(F.sum("n").alias("n"), F.sum("h").alias("h")).filter("n <> 0 or h <> 0").select(key)


def touched(before: Tables, after: Tables, module: str) -> DataFrame:
    """Ids of the module's records that must be judged again (``record_id``).

    These are records that changed, came or went, parents of such children, and all records that a rule compares with
    one of them, as it was or as it is.
    """
    table, key, children, group = RECORDS[module]
    ids = changed_keys(before.table(table), after.table(table), key)
    if children:
        ids = ids.unionAll(changed_keys(before.table(children), after.table(children), key)).distinct()
    if group:
        ids = stored(ids)
        groups = before.table(table).select(key, *group).unionAll(after.table(table).select(key, *group)).join(ids, key, "left_semi").select(*group).distinct()
        mates = join_null_safe(after.table(table).select(key, *group), groups, group, "left_semi").select(key)
        ids = ids.unionAll(mates).distinct()
    return ids.select(F.col(key).alias("record_id"))


def records_of(t: Tables, module: str, ids: DataFrame) -> dict[str, DataFrame]:
    """The module's tables with only the records ``ids`` (``record_id``), and with their children if these are few.

    The rules drop children without a record. Leaving them out beforehand moves all children once more, which pays off
    only if most of them go.
    """
    table, key, children, _ = RECORDS[module]
    few = ids.withColumnRenamed("record_id", key)
    names = [table, children] if children and 2 * ids.count() <= t.table(table).count() else [table]
    return {name: t.table(name).join(few, key, "left_semi") for name in names}


def _lookups_differ(before: Tables, after: Tables) -> bool:
    def sums(t: Tables, name: str):
        df = t.table(name)
        return df.agg(F.count(F.lit(1)), F.sum(_row_hash(df))).first()
    return any(before.table(n) is not after.table(n) and sums(before, n) != sums(after, n) for n in LOOKUPS)


def findings_changes(before: Tables, after: Tables, findings: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Findings of either state with their ``change``: kept, added or removed.

    ``findings`` are those of ``before``. Kept and added rows are the findings of ``after``, with their owner and unit.
    A change of the rosters, accounts or county map may concern every record: then all are judged again.
    """
    everything = _lookups_differ(before, after)
    part, again = after, []
    for module in RECORDS:
        ids = findings.filter(F.col("module") == module).select("record_id").distinct() if everything else touched(before, after, module)
        ids = stored(ids)
        again.append(ids.select(F.lit(module).alias("module"), "record_id"))
        if not everything:
            part = part.replaced(**records_of(after, module, ids))
    judged = again[0]
    for ids in again[1:]:
        judged = judged.unionAll(ids)
    old = findings.join(judged.withColumn("again", F.lit(True)), ["module", "record_id"], "left")
    new = monthly_findings(part, cfg)
    rows = old.select(*FINDING_COLUMNS, F.lit(True).alias("was"), F.col("again").isNull().alias("is")).unionAll(
        new.select(*FINDING_COLUMNS, F.lit(False), F.lit(True)))
    # Brought together first, so that findings are sorted once and no task's share grows with the table.
    both = together(rows, "record_id", "child_id", like=findings).groupBy("module", "record_id", "child_id", "flag").agg(F.max("was").alias("was"), F.max(F.struct("is", "owner_email", "unit")).alias("last"))
    change = F.when(~F.col("last.is"), "removed").when(F.col("was"), "kept").otherwise("added")
    return both.select("module", "record_id", "child_id", "flag", change.alias("change"), "last.owner_email", "last.unit")


def update_monthly(before: Tables, after: Tables, out_root: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Bring the month's landed findings (see ``corrections.write_monthly``) up to date; returns the changes."""
    month = {"report_month": cfg.report_month}
    landed = before.spark.read.parquet(f"{out_root}/findings").filter(F.col("report_month") == cfg.report_month)
    changes = stored(findings_changes(before, after, landed, cfg))
    write_period(changes.filter("change <> 'removed'").select(*FINDING_COLUMNS), f"{out_root}/findings", month, ("module",))
    return changes
