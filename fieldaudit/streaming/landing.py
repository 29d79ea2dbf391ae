"""Stream new export folders into the validated landing tables.

Exports arrive as ``<incoming>/export_date=<YYYY-MM-DD>/<table>.parquet``. One file-source stream per
table picks up new files. Every date that a micro-batch touches is landed anew from all files that have
arrived for it, so a date may come in several files and batches, late ones included, and a batch replayed
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldaudit.session import checkpoint_dir
from fieldaudit.sources.ingest import land
from fieldaudit.sources.schemas import EXPORT_TABLES, SCHEMAS


def _landing_batch(table: str, incoming: str, landing_root: str):
    def land_dates(batch: DataFrame, batch_id: int) -> None:
        for day in [r.export_date for r in batch.select("export_date").distinct().collect()]:
            arrived = batch.sparkSession.read.schema(SCHEMAS[table]).parquet(f"{incoming}/export_date={day}/{table}.parquet")
            land(arrived, table, landing_root, day)
    return land_dates


def start_landing(spark: SparkSession, incoming: str, landing_root: str, tables=EXPORT_TABLES,
                  checkpoint_root: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start one landing stream per table; returns the running queries.

    The stream checkpoints go under ``checkpoint_root``, by default the session's
    ``spark.checkpoint.dir`` (a shared folder on a cluster). ``available_now`` processes what has
    arrived and stops; otherwise the streams keep watching ``incoming``.
    """
    ckpt = checkpoint_root or checkpoint_dir(spark)
    if not ckpt:
        raise ValueError("set spark.checkpoint.dir or pass checkpoint_root")
    queries = []
    for table in tables:
        schema = T.StructType(list(SCHEMAS[table].fields) + [T.StructField("export_date", T.DateType(), True)])
        reader = spark.readStream.schema(schema).option("basePath", incoming)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(f"{incoming.rstrip('/')}/export_date=*/{table}.parquet")
        writer = stream.writeStream.foreachBatch(_landing_batch(table, incoming.rstrip('/'), landing_root)).option(
            "checkpointLocation", f"{ckpt.rstrip('/')}/landing/{table}").queryName(f"landing_{table}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries
