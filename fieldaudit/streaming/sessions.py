"""Land session exports as they arrive, each session once, with monthly attendance kept beside them.

Every micro-batch writes its unseen sessions and their monthly sums to folders of its own. A batch that is
repeated after a failure replaces just those, so nothing is lost or counted twice. A session is known by its id
alone: copies that arrive later don't count, whatever month or none they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldaudit.sources.schemas import SCHEMAS

LANDED = SCHEMAS["sessions"].simpleString()[len("struct<"):-1].replace(":", " ") + ", batch bigint, month date"
ATTENDANCE = "month date, sessions bigint, attendance bigint, batch bigint"


def landed_sessions(spark: SparkSession, target: str) -> DataFrame:
    """All sessions landed so far, partitioned by ``batch`` and ``month``."""
    return spark.read.schema(LANDED).parquet(f"{target}/sessions")


def monthly_attendance(spark: SparkSession, target: str) -> DataFrame:
    """Sessions and summed attendance per calendar month over everything landed so far."""
    sums = spark.read.schema(ATTENDANCE).parquet(f"{target}/attendance")
    return sums.groupBy("month").agg(F.sum("sessions").alias("sessions"), F.sum("attendance").alias("attendance"))


def _land(target: str):
    def land_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Of copies in one batch the same one counts whenever the batch is run.
        rows = batch.groupBy("session_id").agg(F.min(F.struct(*batch.columns)).alias("first")).select("first.*")
        rows = rows.withColumn("month", F.trunc("start_date_with_time", "month"))
        if number > 0:
            earlier = landed_sessions(spark, target).filter(F.col("batch") < number).select("session_id")
            rows = rows.join(earlier, "session_id", "left_anti")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{target}/sessions/batch={number}")
        landed = landed_sessions(spark, target).filter(F.col("batch") == number)
        sums = landed.groupBy("month").agg(F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("num_participants"), F.lit(0)).alias("attendance"))
        sums.coalesce(1).write.mode("overwrite").parquet(f"{target}/attendance/batch={number}")
    return land_batch


def start_session_landing(spark: SparkSession, incoming: str, target: str, available_now: bool = True,
                          max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Stream the Parquet files at ``incoming`` into ``target``, a folder that all executors reach.

    Progress is kept in ``target`` too: starting again with the same folder resumes where the last run stopped.
    ``available_now`` lands what has arrived and stops; otherwise the stream keeps watching.
    """
    stream = spark.readStream.schema(SCHEMAS["sessions"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(incoming)
    writer = stream.writeStream.foreachBatch(_land(target)).option("checkpointLocation", f"{target}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
