"""The completeness check over export folders made up for the test."""

from fieldaudit.plans.compare import export_completeness


def test_each_day_is_held_against_the_expected_files(spark, tmp_path):
    full, part, empty, absent = (tmp_path / day for day in ("2024-10-01", "2024-10-02", "2024-10-03", "2024-10-04"))
    for day in (full, part, empty):
        day.mkdir()
    (full / "sites.parquet").write_bytes(b"12")
    spark.range(10).repartition(2).write.parquet(str(full / "users.parquet"))  # a table stored as a folder is one entry
    (part / "users.parquet").write_bytes(b"1")
    (part / "notes.txt").write_bytes(b"123")
    rows = export_completeness(spark, [str(d) for d in (full, part, empty, absent)], ["sites.parquet", "users.parquet"]).collect()
    got = {(r.export_folder[-2:], r.file_name): r.status for r in rows}
    assert len(rows) == len(got) and got == {
        ("01", "sites.parquet"): "ok", ("01", "users.parquet"): "ok",
        ("02", "sites.parquet"): "missing", ("02", "users.parquet"): "ok", ("02", "notes.txt"): "unexpected",
        ("03", "sites.parquet"): "missing", ("03", "users.parquet"): "missing",
        ("04", "sites.parquet"): "missing", ("04", "users.parquet"): "missing"}
