"""Unduplicated sites per grant goal for any span of months, from one stored result per month.

A month's result is the set of its sites as bitmaps. Sets of several months are joined by a bitwise or, which counts
a site once however many months it appears in, so no span reads the records again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.options import GOAL_COLUMNS, goal_list
from fieldaudit.plans.evaluation import goal_scope
from fieldaudit.sources.sinks import write_period

MONTH = "goal string, bucket bigint, sites binary, month date"


def year_months(cfg: ReportConfig = ReportConfig()) -> list[dt.date]:
    """First days of the fiscal year's months."""
    return [dt.date(cfg.fiscal_year - (m > 9), m, 1) for m in (10, 11, 12, *range(1, 10))]


def month_sites(t, month: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Sites of the records created in ``month``, as bitmaps per ``goal`` and ``bucket``; goal '' holds those of all records."""
    after = (month + dt.timedelta(days=31)).replace(day=1)
    rows = None
    for records in goal_scope(t, cfg):
        part = records.filter((F.col("created") >= F.lit(month)) & (F.col("created") < F.lit(after)) & F.col("site_id").isNotNull())
        part = part.select("site_id", F.explode(F.array_append(goal_list(), F.lit(""))).alias("goal"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("goal", F.bitmap_bucket_number("site_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("site_id")).alias("sites"))


def write_month(t, folder: str, month: dt.date, cfg: ReportConfig = ReportConfig()) -> None:
    """Store one month's sites; other months stay as they are."""
    write_period(month_sites(t, month, cfg), folder, {"month": month})


def sites_by_span(spark: SparkSession, folder: str, months: list[dt.date]) -> DataFrame:
    """Distinct sites for each goal and each span of successive ``months``, from the stored results in ``folder``."""
    n, place = len(months), F.array_position(F.array(*map(F.lit, months)), F.col("month")).cast("int")
    found = spark.read.schema(MONTH).parquet(folder).filter(F.col("month").isin(months)).select("goal", "bucket", "sites", place.alias("first"))
    # A bucket gets a row for each month, so that spans may begin in months without its sites.
    starts = found.select("goal", "bucket").distinct().select("goal", "bucket", F.lit(None).cast("binary").alias("sites"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("first"), F.lit(True).alias("start"))
    ahead = lambda more: Window.partitionBy("goal", "bucket").orderBy("first").rangeBetween(0, more)
    sizes = F.array(*(F.bitmap_count(F.bitmap_or_agg("sites").over(ahead(more))) for more in range(n)))
    counts = found.withColumn("start", F.lit(False)).unionByName(starts).withColumn("sizes", sizes).filter("start").select(
        "goal", "first", F.posexplode("sizes").alias("more", "sites")).groupBy("goal", "first", "more").agg(F.sum("sites").alias("sites"))
    spans = spark.createDataFrame([(goal, first + 1, more, months[first], months[first + more]) for goal in ["", *(g for g, _ in GOAL_COLUMNS)]
                                   for first in range(n) for more in range(n - first)], "goal string, first int, more int, first_month date, last_month date")
    return spans.join(counts, ["goal", "first", "more"], "left").select("goal", "first_month", "last_month", F.coalesce("sites", F.lit(0)).cast("bigint").alias("sites"))
