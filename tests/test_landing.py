"""Landing and comparisons with small inputs made up for the tests."""

import datetime as dt

from fieldaudit.plans import compare
from fieldaudit.sources.ingest import land, read_landed
from fieldaudit.sources.sinks import write_period
from fieldaudit.streaming.landing import start_landing
from tests.frames import TS, frame

DAY = dt.date(2024, 10, 25)


def sessions(spark, ids, program=1):
    return frame(spark, "sessions", [{"session_id": i, "program_id": program, "start_date_with_time": TS} for i in ids])


def test_rerun_leaves_nothing_of_a_period_that_became_smaller(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "module string, n int")
    for month, part in (("2024-08", rows), ("2024-09", rows), ("2024-09", rows.filter("module = 'a'"))):
        write_period(part, f"{tmp_path}/t", {"month": month}, ("module",))
    assert {(r.month, r.module) for r in spark.read.parquet(f"{tmp_path}/t").collect()} == {("2024-08", "a"), ("2024-08", "b"), ("2024-09", "a")}


def test_corrected_export_empties_the_quarantine(spark, tmp_path):
    assert land(sessions(spark, [1, 2, None]), "sessions", str(tmp_path), DAY) == ("sessions", 3, 2, 1)
    quarantine = f"{tmp_path}/_quarantine/sessions/export_date={DAY}"
    assert spark.read.parquet(quarantine).count() == 1
    assert land(sessions(spark, [1, 2, 3]), "sessions", str(tmp_path), DAY) == ("sessions", 3, 3, 0)
    assert spark.read.parquet(quarantine).count() == 0


def test_stream_lands_dates_that_come_in_several_files(spark, tmp_path):
    incoming, landing = f"{tmp_path}/in", f"{tmp_path}/out"

    def arrive(ids):
        sessions(spark, ids).coalesce(1).write.mode("append").parquet(f"{incoming}/export_date={DAY}/sessions.parquet")
        for query in start_landing(spark, incoming, landing, ("sessions",), checkpoint_root=f"{tmp_path}/c", max_files_per_trigger=1):
            query.awaitTermination(120)

    sessions(spark, range(10)).coalesce(1).write.mode("append").parquet(f"{incoming}/export_date={DAY}/sessions.parquet")
    arrive(range(10, 20))
    assert read_landed(spark, landing, "sessions", DAY).count() == 20
    arrive(range(20, 25))  # a late file
    assert sorted(r.session_id for r in read_landed(spark, landing, "sessions", DAY).collect()) == list(range(25))


def test_schema_drift_sees_the_files_own_columns(spark, tmp_path):
    path = f"{tmp_path}/sessions.parquet"
    sessions(spark, [1]).selectExpr("program_id", "session_id", "start_date", "'x' brand_new", "start_date_with_time", "num_participants").write.parquet(path)
    declared = [("sessions", i + 1, c) for i, c in enumerate(sessions(spark, []).columns)]
    baseline = spark.createDataFrame(declared, "table_name string, position int, column_name string")
    drift = {r.column_name: r.status for r in compare.schema_drift(compare.file_layout(spark, path, "sessions"), baseline).collect()}
    assert drift == {"program_id": "moved", "session_id": "moved", "brand_new": "added", "length": "removed"}


def test_table_diff_reports_each_kind_of_change(spark):
    left = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1)], "k int, x string, y int")
    right = spark.createDataFrame([(1, "a", 5), (2, "b", 1), (4, None, None)], "k int, x string, y int")
    assert {tuple(r) for r in compare.table_diff(left, right, "k").collect()} == {
        ("1", "y", "changed", None, "5"), ("3", None, "removed", None, None), ("4", None, "added", None, None)}
