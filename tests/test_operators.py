"""Hand-computed cases for the building-block operators."""

import datetime as dt

from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.text import first_digits
from fieldaudit.operators.names import first_name_lexicon, person_name_match
from fieldaudit.operators.quarters import cumulative_quarters
from fieldaudit.operators.related import related_counts
from fieldaudit.operators.scope import exclude_test_records
from fieldaudit.plans import compare
from fieldaudit.functions.periods import day_between, quarter_of
from tests.frames import frame


def test_test_names_are_substrings_and_nulls_stay(spark):
    df = frame(spark, "program_activities", [
        {"program_id": 1, "name": "Taste Test"}, {"program_id": 2, "name": "Contest"},
        {"program_id": 3, "name": "Pantry"}, {"program_id": 4, "name": None},
        {"program_id": 5, "name": "Pantry", "site_name": "abc placeholder"}])
    kept = {r.program_id for r in exclude_test_records(df, "name").collect()}
    assert kept == {3, 4}


def test_grace_window_is_inclusive_by_day(spark):
    cfg = ReportConfig(scorecard_as_of=dt.date(2024, 10, 11))
    rows = [(dt.datetime(2024, 8, 31, 12),), (dt.datetime(2024, 9, 1),), (dt.datetime(2024, 10, 10, 23, 59),),
            (dt.datetime(2024, 10, 11),)]
    df = spark.createDataFrame(rows, "created timestamp_ntz")
    kept = [r.created for r in df.filter(day_between("created", cfg.window_start, cfg.window_end)).collect()]
    assert sorted(kept) == [dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 10, 23, 59)]


def test_related_counts_match_null_sites(spark):
    p = spark.createDataFrame([(1, None), (2, 5)], "partnership_id long, site_id long")
    pse = spark.createDataFrame([(10, None), (11, 6)], "pse_id long, site_id long")
    out = {r.partnership_id: (r.n, r.b) for r in related_counts(p, pse, "site_id", "pse_id", "n", "b").collect()}
    assert out == {1: (1, 1), 2: (0, 0)}


def test_person_name_match(spark):
    users = frame(spark, "users", [{"user_id": 1, "full_name": "Ann Smith", "email": "a@x", "username": "a", "is_active": 1}])
    names = ["Ann Lee", "JoAnn Lee", "Ann Center", "Ann B Lee", "ann Lee", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "member_id long, name string")
    out = {r.member_id: r.is_person for r in person_name_match(df, "name", ["member_id"], first_name_lexicon(users)).collect()}
    assert out == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}


def test_cumulative_quarters(spark):
    cfg = ReportConfig()
    days = [dt.date(2023, 9, 30), dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 10, 17),
            dt.date(2024, 10, 18), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, d date")
    df = cumulative_quarters(df.withColumn("first_quarter", quarter_of("d", cfg.bounds)))
    got = {}
    for r in df.collect():
        got.setdefault(r.id, []).append(r.report_quarter)
    assert {k: sorted(v, key=lambda x: (x is None, x)) for k, v in got.items()} == {
        0: [None], 1: [1, 2, 3, 4], 2: [2, 3, 4], 3: [4], 4: [None], 5: [None]}


def test_typed_ids_keep_leading_zeros(spark):
    df = spark.createDataFrame([("123",), ("ID 45 or 46",), ("unknown",), ("0123",), (" 123 ",), (None,)], "c string")
    assert [r.d for r in df.select(first_digits("c").alias("d")).collect()] == ["123", "45", None, "0123", "123", None]


def test_survey_quarter_falls_back_to_q4():
    assert ReportConfig(as_of=dt.date(2024, 1, 13)).survey_quarter == 1
    assert ReportConfig(as_of=dt.date(2024, 4, 13)).survey_quarter == 2
    assert ReportConfig(as_of=dt.date(2024, 2, 13)).survey_quarter == 4
    assert ReportConfig(as_of=dt.date(2024, 10, 13)).survey_quarter_label == "Quarter 4 (July-September)"


def test_name_file_lexicon(spark):
    import tempfile

    from fieldaudit.sources.lexicon import read_first_names
    d = tempfile.mkdtemp(prefix="fieldaudit-names-")
    # Made-up name-file rows for the test.
    with open(f"{d}/names.txt", "w") as fh:
        fh.write("IL,F,1990,Ann,120\nIL,F,1991,Ann,110\nIL,M,1990,Omar,90\n")
    words = sorted(r.word for r in read_first_names(spark, d).collect())
    assert words == ["Ann", "Omar"]
    df = spark.createDataFrame([(1, "JoAnn Lee"), (2, "Omar Center")], "member_id long, name string")
    out = {r.member_id: r.is_person for r in person_name_match(df, "name", ["member_id"], read_first_names(spark, d)).collect()}
    assert out == {1: True, 2: False}


def test_agency_scorecards_are_ordered(spark, data_dir):
    from fieldaudit.plans import scorecard
    from fieldaudit.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/sf0.01")
    card = scorecard.staff_scorecard(t)
    cphp = [r.name for r in scorecard.agency_scorecard(t, card, "CPHP").collect()]
    assert cphp == sorted(cphp, key=lambda n: (n is None, n))
    ext = scorecard.agency_scorecard(t, card, "Extension").collect()
    assert len(ext) + len(cphp) == scorecard.scorecard_totals(card).count()


def _join_strategy(spark, left, right):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        left.join(right, "k").explain()
    plan = buf.getvalue()
    return "BroadcastHashJoin" if "BroadcastHashJoin" in plan else "SortMergeJoin" if "SortMergeJoin" in plan else plan


def test_lookup_broadcasts_only_within_its_row_bound(spark):
    from fieldaudit.operators.joins import lookup, within_rows
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k long, v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert within_rows(right, 5) and not within_rows(right, 4)
        assert _join_strategy(spark, left, lookup(right, max_rows=5)) == "BroadcastHashJoin"
        assert _join_strategy(spark, left, lookup(right, max_rows=4)) == "SortMergeJoin"
        # A frame derived from a bounded source is judged by the source's size.
        derived = right.filter(F.col("k") > 2)
        assert _join_strategy(spark, left, lookup(derived, right, max_rows=4)) == "SortMergeJoin"
        assert _join_strategy(spark, left, lookup(derived, right, max_rows=5)) == "BroadcastHashJoin"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_codebook_drift_names_new_types_and_values(spark):
    old = spark.createDataFrame([(1, "red"), (2, "red"), (3, None)], "n int, colour string")
    new = spark.createDataFrame([(1, "red", 1.5), (2, "blue", None)], "n bigint, colour string, size double")
    drift = compare.codebook_drift(compare.codebook(old, "M", "May"), compare.codebook(new, "M", "June"))
    assert {(r.side, r.field, r.attribute, r.value) for r in drift.collect()} == {
        ("left_only", "n", "type", "int"), ("right_only", "n", "type", "bigint"), ("right_only", "size", "type", "double"), ("right_only", "colour", "value", "blue")}


def test_similar_names_are_joined_without_sending_the_index_to_every_task(spark):
    from fieldaudit.operators.similar import similar_texts
    names = spark.createDataFrame([(1, "vera torfen"), (2, "vera torfem"), (3, "luis holzel"), (4, "lui holze")], "id long, name string")
    found = similar_texts(names, "id", "name")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 1, 1), (3, 4, 2), (4, 3, 2)]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
