"""Comparisons: cell-level table diffs, column drift against a baseline layout, data-dictionary
drift, and export-folder completeness."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIFF_COLUMNS = ["key", "column_name", "change", "left_value", "right_value"]


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def table_diff(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Differences between two snapshots keyed by ``key``: one row per changed cell ('changed'), and
    one per row only on the left ('removed') or only on the right ('added').

    Both sides are joined once (full outer, null-safe key); each matched row's columns are compared
    null-safely in one projection.
    """
    cols = [c for c in left.columns if c != key and c in right.columns]
    ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
    l = left.select(F.col(key).alias("__k"), *[F.col(c).alias(f"l__{c}") for c in cols], F.lit(True).alias("__l"))
    r = right.select(F.col(key).alias("__rk"), *[F.col(c).alias(f"r__{c}") for c in cols], F.lit(True).alias("__r"))
    j = l.join(r, F.col("__k").eqNullSafe(F.col("__rk")), "full")
    k = F.coalesce(F.col("__k"), F.col("__rk")).cast("string")
    text = F.lit(None).cast("string")
    change = lambda kind, column, left, right: F.struct(column.alias("column_name"), F.lit(kind).alias("change"), left.alias("left_value"), right.alias("right_value"))
    cells = F.array_compact(F.array(*[
        F.when(~F.col(f"l__{c}").eqNullSafe(F.col(f"r__{c}")),
               change("changed", F.lit(c), _as_text(F.col(f"l__{c}"), ltypes[c]), _as_text(F.col(f"r__{c}"), ltypes[c])))
        for c in cols]))
    found = (F.when(F.col("__r").isNull(), F.array(change("removed", text, text, text)))
             .when(F.col("__l").isNull(), F.array(change("added", text, text, text))).otherwise(cells))
    return j.select(k.alias("key"), F.explode(found).alias("x")).select("key", "x.*")


def file_layout(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """(table_name, position, column_name, data_type) of a Parquet table as its files state them.

    Only file metadata is read, and no declared schema stands between, so new and missing columns show.
    """
    fields = spark.read.option("mergeSchema", "true").parquet(path).schema.fields
    return spark.createDataFrame([(table_name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
                                 "table_name string, position int, column_name string, data_type string")


def schema_drift(layout: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare current columns (``file_layout``) with a baseline (table_name, position, column_name):
    'added', 'removed' or 'moved'. A column has moved if its place among the columns that both layouts
    have differs, so one new column doesn't move all that follow it. Unchanged columns are not reported."""
    b = baseline.select("table_name", "column_name", F.col("position").alias("baseline_position"))
    j = layout.join(b, ["table_name", "column_name"], "full")
    shared = F.col("position").isNotNull() & F.col("baseline_position").isNotNull()
    place = lambda c: F.row_number().over(Window.partitionBy("table_name", shared).orderBy(c))
    status = (F.when(F.col("baseline_position").isNull(), F.lit("added"))
              .when(F.col("position").isNull(), F.lit("removed"))
              .when(place("position") != place("baseline_position"), F.lit("moved")))
    return j.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "table_name", "column_name", "status", "baseline_position", "position")


def codebook(df: DataFrame, module: str, exported_at) -> DataFrame:
    """A data dictionary of one module as rows (module, _row, field, attribute, value): first an
    'export_timestamp' cell, then each column's type and each distinct value of its text columns."""
    head = df.sparkSession.createDataFrame([(module, 0, "", "export_timestamp", str(exported_at))],
                                           "module string, _row int, field string, attribute string, value string")
    types = df.sparkSession.createDataFrame(
        [(module, i + 1, f.name, "type", f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)], head.schema)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    values = None
    if texts:
        vals = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in texts])).alias("x")) \
            .select("x.field", "x.value").filter(F.col("value").isNotNull()).distinct()
        values = vals.select(F.lit(module).alias("module"), F.lit(None).cast("int").alias("_row"), "field",
                             F.lit("value").alias("attribute"), "value")
    out = head.unionByName(types)
    return out.unionByName(values) if values is not None else out


def codebook_drift(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows only in one dictionary ('left_only' / 'right_only'), ignoring the export timestamp cell."""
    def clean(x):
        return x.withColumn("value", F.when(F.col("attribute") == "export_timestamp", F.lit(None)).otherwise(F.col("value")))
    a, b = clean(a), clean(b)
    return a.exceptAll(b).withColumn("side", F.lit("left_only")).unionByName(
        b.exceptAll(a).withColumn("side", F.lit("right_only")))


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, size) of everything in an export folder; no rows if it is empty or absent.

    A table stored as a folder is one entry. File contents are not read, and hidden files are left out."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_name string, size bigint")
    own = "^.*/" + re.escape(folder.rsplit("/", 1)[-1]) + "/([^/]+)"
    return files.groupBy(F.regexp_extract("path", own, 1).alias("file_name")).agg(F.sum("length").alias("size"))


def export_completeness(spark: SparkSession, folders: list[str], expected_names: list[str]) -> DataFrame:
    """Per export folder and file: 'ok' (expected and present), 'unexpected' (present, not expected)
    or 'missing' (expected, absent). An empty or absent folder misses all ``expected_names``."""
    expected = spark.createDataFrame([(n, True) for n in expected_names], "file_name string, expected boolean")
    status = (F.when(F.col("size").isNull(), "missing").when(F.col("expected"), "ok").otherwise("unexpected"))
    out = None
    for folder in (f.rstrip("/") for f in folders):
        rows = list_export_files(spark, folder).join(expected, "file_name", "full").select(
            F.lit(folder).alias("export_folder"), "file_name", status.alias("status"), "size")
        out = rows if out is None else out.unionByName(rows)
    return out
