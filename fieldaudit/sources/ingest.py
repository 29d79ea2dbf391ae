"""Validated landing of one day's export.

Each table is read with its declared schema. A row is quarantined when its first column is null,
when a column the export promises to fill is null, or when it repeats the value of a column promised
unique (every row sharing that value is quarantined). Tables whose repeated rows are copies of one
record (sessions) keep one copy of each exact repeat; rows sharing the copy key but differing
elsewhere are quarantined. Accepted rows land partitioned by export date; quarantined rows land with
their reason. Rerunning a date overwrites only that date's partition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldaudit.sources.schemas import COPIES_BY, EXPORT_TABLES, REQUIRED, SCHEMAS, UNIQUE_FIRST_COLUMN
from fieldaudit.sources.sinks import write_period
from fieldaudit.sources.tables import Tables


def validate(df: DataFrame, table: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` with ``_copies`` (how many input rows they stand for) and ``reject_reason``
    (null for accepted rows). ``within`` names columns (such as the export date) inside which
    uniqueness and copies are judged."""
    data_cols = [c for c in df.columns if c not in within]
    first = data_cols[0]
    copy_key = COPIES_BY.get(table)
    if copy_key:
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        unique_key = copy_key
    else:
        rows = df.withColumn("_copies", F.lit(1).cast("bigint"))
        unique_key = first if table in UNIQUE_FIRST_COLUMN else None
    reason = F.when(F.col(first).isNull(), F.lit(f"null {first}"))
    for c in REQUIRED.get(table, ()):
        if c != first:
            reason = reason.when(F.col(c).isNull(), F.lit(f"null {c}"))
    if unique_key:
        # Sizes per key come from a partial aggregate joined back, so hot keys stay parallel.
        keys = [*within, unique_key]
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        rows = rows.join(sizes, keys, "left")
        reason = reason.when(F.col("__n") > 1, F.lit(f"repeated {unique_key}"))
        rows = rows.withColumn("reject_reason", reason).drop("__n")
    else:
        rows = rows.withColumn("reject_reason", reason)
    return rows.select(*df.columns, "_copies", "reject_reason")


def count_rows(validated: DataFrame, table: str) -> DataFrame:
    """Rows read, accepted and quarantined of one validated table (exact copies dropped are in neither)."""
    return validated.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("rows_accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("rows_quarantined"),
    ).select(F.lit(table).alias("table_name"), "*")


def ingest_counts(t: Tables, tables=EXPORT_TABLES) -> DataFrame:
    """The counts of every table of an export."""
    return reduce(DataFrame.unionByName, [count_rows(validate(t.table(name), name), name) for name in tables])


def land(rows: DataFrame, table: str, landing_root: str, export_date: dt.date) -> tuple:
    """Validate one table's rows of one date, replace that date's accepted and quarantined rows, and return the counts."""
    checked = validate(rows, table).persist()  # validated once for both writes and the counts
    day = {"export_date": export_date}
    write_period(checked.filter(F.col("reject_reason").isNull()).drop("_copies", "reject_reason"), f"{landing_root}/{table}", day)
    write_period(checked.filter(F.col("reject_reason").isNotNull()), f"{landing_root}/_quarantine/{table}", day)
    counts = tuple(count_rows(checked, table).first())
    checked.unpersist()
    return counts


def land_export(spark: SparkSession, export_root: str, landing_root: str, export_date: dt.date,
                tables=EXPORT_TABLES) -> DataFrame:
    """Validate and land every table of one export; returns the per-table counts of that date.

    Accepted rows go to ``<landing_root>/<table>/export_date=<date>``; quarantined rows with their
    reason to ``<landing_root>/_quarantine/<table>/export_date=<date>``.
    """
    t = Tables(spark, export_root)
    counts = [land(t.table(name), name, landing_root, export_date) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_accepted bigint, rows_quarantined bigint")


def read_landed(spark: SparkSession, landing_root: str, table: str, export_date: dt.date) -> DataFrame:
    """One date's accepted rows of a landed table (partition pruned)."""
    schema = T.StructType(list(SCHEMAS[table].fields) + [T.StructField("export_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(f"{landing_root}/{table}") \
        .filter(F.col("export_date") == F.lit(export_date))
