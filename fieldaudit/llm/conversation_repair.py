"""Repair of conversations whose turns were lost, cut, repeated or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant turns.
The cheapest edits that lead there are a shortest path through a small lattice: one layer per turn, four states
per layer (what the repaired turns so far end with), and an arc for every edit. An auction finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.storage import stored
from fieldaudit.llm.turns import placed

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT = (2, 2, 3, 2)
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SPEAKER = {2: "user", 3: "assistant"}
# One letter a turn: its role's initial, in upper case if it is truncated; turns that must go are a dot.
MUST_GO = "."


def _arcs(code: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open in a state before the turn ``code`` (empty: after the last): letter, cost, layers on, next state.
    In the order of their letters."""
    arcs = [("I", INSERT, 0, NEXT[state])]
    if code:
        arcs.insert(0, ("D", DELETE, 1, state))
    if code and code != MUST_GO:
        extra = TRUNCATED if code.isupper() else 0
        kept = KEPT[state].get(code.lower())
        arcs += [("K", extra, 1, kept)] if kept else []
        arcs += [("R", REROLE + extra, 1, NEXT[state])]
    return arcs


_arcs = lru_cache(None)(_arcs)


def _prices(codes: str) -> list[list[int]]:
    """Cost of the cheapest way from every node to the end, by auction.

    A path grows from its origin along the arc with the least cost plus price at its far end, while that equals the
    price of the path's last node. Otherwise that node's price rises to it, and the path steps back. A path that
    reaches a node of known price is a shortest one, and settles all its nodes. Origins are taken from the last
    layer to the first, and a layer's prices start at the least of the next, which no way from it can undercut: a
    path stays within its layer, and time grows with the number of turns.
    """
    end = len(codes)
    prices = [[0] * 4 for _ in range(end + 1)]
    settled = [[False] * 4 for _ in range(end + 1)]
    settled[end][0] = settled[end][3] = True
    for layer in range(end, -1, -1):
        if layer < end:
            prices[layer] = [min(prices[layer + 1])] * 4
        arcs = [_arcs(codes[layer:layer + 1], state) for state in range(4)]
        for origin in range(4):
            path = [] if settled[layer][origin] else [origin]
            while path:
                state = path[-1]
                least, on, to = min((cost + prices[layer + on][to], on, to) for _, cost, on, to in arcs[state])
                if prices[layer][state] < least:
                    prices[layer][state] = least
                    if len(path) > 1:
                        path.pop()
                elif settled[layer + on][to]:
                    for state in path:
                        settled[layer][state] = True
                    path = []
                else:
                    path.append(to)
    return prices


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost and its edits for one conversation, a letter each: (D)elete, (I)nsert, (K)eep, (R)erole.

    Of several cheapest ways the one with the smallest letters, first to last: it follows the arcs whose cost
    is just the fall in price.
    """
    prices = _prices(codes)
    layer, state, edits = 0, 0, []
    while layer < len(codes) or state not in (0, 3):
        edit, _, on, to = next(arc for arc in _arcs(codes[layer:layer + 1], state)
                               if prices[layer][state] == arc[1] + prices[layer + arc[2]][arc[3]])
        edits.append(edit)
        layer, state = layer + on, to
    return prices[0][0], "".join(edits)


def _planned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    known = lru_cache(100_000)(cheapest_edits)
    for codes in batches:
        yield pd.DataFrame([known(x) if len(x) < 50 else cheapest_edits(x) for x in codes], columns=["cost", "audit"])


def _repaired(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for audits in batches:
        yield pd.Series([_steps(audit) for audit in audits])


def _steps(coded: str) -> list[dict]:
    """What becomes of each turn, from ``codes:audit``: the turn's place (null: inserted) and its new role (null: as it was)."""
    codes, _, audit = coded.partition(":")
    steps, place, state = [], 0, 0
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            state = KEPT[state][codes[place - 1].lower()] if edit == "K" else NEXT[state]
            steps.append({"place": None if edit == "I" else place, "new_role": None if edit == "K" else SPEAKER[state]})
    return steps


def _filled(text: Column) -> Column:
    """Whether the text has any character but white space."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order (see ``placed``) with their first ``fault``: blank, duplicate, truncated or null.

    Blank: nothing but white space. Duplicate: an earlier turn has the same role and text. Truncated: the last
    character, white space aside, is not one of ``.!?``. A null role or text counts as one space.
    """
    rows = placed(turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")))
    rows = stored(rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", "role")}))
    first = rows.groupBy("conv_id", "h1", "h2").agg(F.min("place").alias("first"))
    fault = (F.when(~_filled(F.col("text")), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.join(first, ["conv_id", "h1", "h2"]).select("conv_id", "turn", "place", "role", "text", fault.alias("fault"))


def repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Keeping a turn costs 0, giving it to the user or the
    assistant 1, deleting it 2 and inserting an empty one 5; a truncated turn that stays costs 5 more, and blank
    and duplicate turns must go. Roles are told by their first letter.

    The report has one row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that are not system-user, user-assistant
    or assistant-user), ``cost`` and ``audit`` (the edits' initials). Repaired turns have ``conv_id``, ``place`` (from
    1), ``role`` and ``text``. An edit is one letter in the report, and a turn one letter on the way there: that
    is all that a long conversation gathers in one row. No turns give no rows; for nulls and repeated rows see
    ``placed`` and ``with_faults``.
    """
    rows = stored(with_faults(turns))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), F.lit(MUST_GO)).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    ordered = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), initial.alias("initial"))))
    letters = lambda name: F.array_join(F.col("ordered")[name], "")
    turn_numbers = rows.filter("turn is not null").groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    convs = rows.groupBy("conv_id").agg(count("blank"), count("duplicate"), count("truncated"), ordered.alias("ordered")).select(
        "conv_id", "blank", "duplicate", "truncated", letters("code").alias("codes"), letters("initial").alias("initials"))
    # Each place but the last starts a pair; legal ones are taken off.
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    plan = F.pandas_udf(_planned, "cost bigint, audit string")
    convs = stored(convs.withColumn("plan", plan("codes")).join(turn_numbers, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        (F.length("initials") - 1 - legal).cast("bigint").alias("illegal"), "plan.cost", "plan.audit", "codes"))
    steps = F.pandas_udf(_repaired, "array<struct<place:bigint,new_role:string>>")
    edited = convs.select("conv_id", steps(F.concat_ws(":", "codes", "audit")).alias("steps")).select(
        "conv_id", F.posexplode("steps").alias("at", "step")).select("conv_id", (F.col("at") + 1).cast("bigint").alias("at"), "step.*")
    repaired = edited.join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", F.col("at").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return convs.drop("codes"), repaired
