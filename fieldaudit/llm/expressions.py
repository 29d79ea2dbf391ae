"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, and only where the result is needed."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Arrays that grow entry by entry are copied each time, so long ones are put together from stretches of this length.
STRETCH = 256


def stretches(items: Column) -> Column:
    """The array cut into arrays of ``STRETCH`` entries."""
    cut = lambda x: F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / STRETCH).cast("int")), lambda b: F.slice(x, b * STRETCH + 1, F.lit(STRETCH)))
    return bound(items, cut)


def matches(text: Column, pattern: str | Column, size: Callable[[Column], Column] = F.length) -> Column:
    """All matches of ``pattern``, left to right: array of ``start``, ``end`` (exclusive) and ``match``.

    Places are counted by ``size``: code points unless told otherwise. The text between matches and the
    matches themselves are measured, as Spark has no function that gives the places of all matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    none = "cast(array() as array<{}>)".format
    kind = "struct<start:int,end:int,match:string>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + size(pair["gap"])
        end = start + size(pair["found"])
        row = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(row)).alias("out"))

    def stretch(done: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(done["at"].alias("at"), F.expr(none(kind)).alias("out")), step)
        return bound(own, lambda x: F.struct(x["at"].alias("at"), F.concat(done["out"], F.array(x["out"])).alias("out")))

    first = F.struct(F.lit(0).alias("at"), F.expr(none(f"array<{kind}>")).alias("out"))
    return F.aggregate(stretches(F.filter(pairs, lambda p: p["found"].isNotNull())), first, stretch, lambda done: F.flatten(done["out"]))
