"""Report sinks: one dataset per report table, with a folder for every period.

A write replaces its period's folder as a whole, so a rerun leaves nothing of the earlier run behind,
also where it has fewer partitions or no rows, and never touches another period.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.session import shared_folder


def write_period(df: DataFrame, path: str, period: dict[str, object], partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write ``df`` as the given period (``{column: value}``) of the dataset at ``path``.

    Readers of ``path`` see the period's columns as partition columns. ``partition_by`` splits the rows further.
    """
    folder = "/".join([path.rstrip("/"), *(f"{column}={value}" for column, value in period.items())])
    (df.drop(*period).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).format(fmt).save(folder))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


_made: list[tuple[SparkSession, str]] = []


@atexit.register
def _remove_stored() -> None:
    """Remove the tables that ``stored`` wrote in this process, if its session still runs."""
    for spark, path in _made:
        with contextlib.suppress(Exception):
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, for steps that read it several times.

    This cuts its lineage, and a lost executor takes no data with it. The table is removed when the process ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    _made.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
