"""History of a table over successive exports: every version of every record, with the days it was valid.

Each export adds one folder that holds only what changed: the versions it shows first and those it no longer shows.
Versions are told apart by all their columns, nulls being equal, so a silent edit makes a new one too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldaudit.sources.sinks import write_period


def _changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Versions with the ``day`` of a change: ``shown`` for the first time or again, or no longer."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("shown", T.BooleanType()), T.StructField("day", T.DateType())])).parquet(path)


def _valid(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Versions whose last change is that they were shown."""
    return changes.groupBy(*columns).agg(F.max_by("shown", "day").alias("shown")).filter("shown").select(*columns)


def load_export(export: DataFrame, path: str, day: dt.date, first: bool = False) -> None:
    """Add the export of ``day`` to the history at ``path``; ``first`` starts a new history.

    Exports are loaded in the order of their days. One that is loaded already may be loaded again, which changes nothing.
    """
    spark, columns, here = export.sparkSession, export.columns, F.lit(day)
    rows = export.distinct().withColumn("now", F.lit(True))
    later = False
    if not first:
        changes = _changes(spark, path, export.schema)
        days = {r.day for r in changes.select("day").distinct().collect()}
        later = day not in days and any(d > day for d in days)
        rows = rows.unionByName(_valid(changes.filter(F.col("day") < here), columns).withColumn("now", F.lit(False)))
    # A version on both sides is unchanged.
    changed = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("sides"), F.first("now").alias("shown")).filter("sides = 1").drop("sides")
    if later and not changed.isEmpty():
        raise ValueError(f"exports later than {day} are loaded already")
    if not later:
        write_period(changed, path, {"day": day})


def versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``, the first export without it; null while it is shown."""
    # The next change of a version that is shown is that it goes.
    following = F.lead("day").over(Window.partitionBy(*schema.names).orderBy("day"))
    return _changes(spark, path, schema).withColumns({"valid_from": F.col("day"), "valid_to": following}).filter("shown").drop("shown", "day")


def table_on(spark: SparkSession, path: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """The table as the latest export up to ``day`` has it."""
    return _valid(_changes(spark, path, schema).filter(F.col("day") <= F.lit(day)), schema.names)


def as_of(rows: DataFrame, day: str, history: DataFrame, key: str) -> DataFrame:
    """``rows`` with the version of their record (``key``) that was valid on their ``day``, if any; for ``versions``.
    The version's columns come as the struct ``record``."""
    then = history.select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
                          F.struct(*[c for c in history.columns if c not in ("valid_from", "valid_to")]).alias("record"))
    valid = (F.col("__from") <= F.col(day)) & (F.col("__to").isNull() | (F.col("__to") > F.col(day)))
    return rows.join(then, (F.col(key) == F.col("__key")) & valid, "left").drop("__key", "__from", "__to")
