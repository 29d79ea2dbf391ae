"""Repair of conversations; all turns are made up for the tests."""

import itertools
import random
import time

from pyspark.sql import functions as F

from fieldaudit.llm.conversation_repair import cheapest_edits, repairs

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def by_search(codes):
    """Cheapest edits by trying every string of letters, shortest first."""
    best = None
    for length in range(len(codes) + 4):
        for edits in map("".join, itertools.product("DIKR", repeat=length)):
            if length - edits.count("I") != len(codes):
                continue
            at, cost, out = 0, 0, ""
            for edit in edits:
                code = codes[at] if edit != "I" else ""
                at += edit != "I"
                due = "a" if out[-1:] == "u" else "u"
                if edit in "KR" and (code == "." or edit == "K" and code == "x"):
                    break
                cost += {"D": 2, "I": 5, "K": 0, "R": 1}[edit] + 5 * (edit in "KR" and code.isupper())
                out += {"D": "", "I": due, "K": code.lower(), "R": due}[edit]
            else:
                pairs = out.removeprefix("s")
                if (pairs or not out) and pairs == "ua" * (len(pairs) // 2):
                    best = min(best or (cost, edits), (cost, edits))
    return best


def test_edits_equal_exhaustive_search():
    for codes in ["", *map("".join, itertools.product("suaxU.", repeat=2)), *map("".join, itertools.product("suA.", repeat=3))]:
        assert cheapest_edits(codes) == by_search(codes), codes


def test_long_conversation_takes_time_in_proportion():
    codes = "".join(random.Random(1).choices("suaxUA.", k=100_000))
    began = time.time()
    cost, edits = cheapest_edits(codes)
    assert len(edits) - edits.count("I") == 100_000 and cost > 0
    assert time.time() - began < 30


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 1, "user", "Hello there."), (1, 4, "assistant", "Good day!"),
            (2, None, "user", None), (2, 3, None, "Well?"), (None, 1, "user", "Lost."), (3, 1, "assistant", "I see.")]
    turns = spark.createDataFrame(rows, COLUMNS).withColumns({"place": F.lit("x"), "fault": F.lit(1), "cost": F.lit(2)})
    report, repaired = repairs(turns)
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == {1, 2, 3}
    assert tuple(got[1]) == (1, 2, 0, 1, 0, 1, 2, "KKDK")
    # One turn is left, which no pair can be made of for less than its deletion.
    assert tuple(got[2]) == (2, 0, 1, 0, 0, 1, 4, "DD")
    assert got[3].audit == "D"
    assert [tuple(r) for r in repaired.orderBy("conv_id", "place").collect()] == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello there."), (1, 3, "assistant", "Good day!")]


def test_no_turns(spark):
    report, repaired = repairs(spark.createDataFrame([], COLUMNS))
    assert report.count() == repaired.count() == 0
