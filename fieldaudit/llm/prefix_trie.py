"""Prefix trie of conversations: how many start alike, where they part, and what a shared prefix saves.

A node is a distinct sequence of first turns. Conversations are laid out in rows of ``WIDTH`` turn columns; a longer
one goes on in further rows, each headed by the node that the row before ended in. One ROLLUP over the head and the
turn columns then aggregates all prefixes of all rows together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.llm.storage import stored
from fieldaudit.llm.turns import ordered_digests, placed

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
# Conversation ids per line of a node's digest.
IDS_PER_LINE = 65_536
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _lanes(place: Column, turn: Column) -> tuple[Column, Column]:
    """128 bits for a turn at its place. A prefix's key is the exclusive or of those of its turns."""
    return F.xxhash64(place, turn["a"], turn["b"]), F.xxhash64(turn["b"], turn["a"], place)


def _laid_out(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: the key (``k1``, ``k2``) and text bytes (``before``) of the
    turns before, the turns, and the conversation's whole length, bytes and key (``e1``, ``e2``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = placed(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))).select(
        "conv_id", F.col("place").cast("bigint").alias("place"),
        F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), F.octet_length("text").cast("bigint").alias("size")).alias("t"))
    x, y = _lanes(F.col("place"), F.col("t"))
    block = F.floor((F.col("place") - 1) / WIDTH).alias("block")
    rows = turn.groupBy("conv_id", block).agg(
        F.array_sort(F.collect_list(F.struct("place", "t")))["t"].alias("ts"), F.bit_xor(x).alias("x"), F.bit_xor(y).alias("y"),
        F.sum("t.size").alias("size"), F.count(F.lit(1)).alias("n"))
    conv = Window.partitionBy("conv_id")
    before = conv.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    rows = rows.select(
        "conv_id", "block", F.coalesce(F.bit_xor("x").over(before), zero).alias("k1"), F.coalesce(F.bit_xor("y").over(before), zero).alias("k2"),
        F.coalesce(F.sum("size").over(before), zero).alias("before"), *(F.get("ts", F.lit(i)).alias(t) for i, t in enumerate(TURNS)),
        F.sum("n").over(conv).alias("length"), F.sum("size").over(conv).alias("bytes"), F.bit_xor("x").over(conv).alias("e1"), F.bit_xor("y").over(conv).alias("e2"))
    if conversations is None:
        return rows
    turnless = conversations.select("conv_id").filter("conv_id is not null").distinct().join(rows.select("conv_id").distinct(), "conv_id", "left_anti")
    return rows.unionByName(turnless.select("conv_id", *(zero.alias(c) for c in ("block", "k1", "k2", "before", "length", "bytes", "e1", "e2"))), allowMissingColumns=True)


def _nodes(rows: DataFrame, *sums: Column) -> DataFrame:
    """Every node with its key, its parent's (``p1``, ``p2``), ``depth``, text bytes (``size``), those of the turns
    before its last (``above``), smallest member, number of members, and ``sums`` over the members' rows."""
    head = F.struct("block", "k1", "k2", "before").alias("head")
    rolled = rows.select(head, *(c for c in rows.columns if c not in ("block", "k1", "k2", "before"))).rollup("head", *TURNS).agg(
        F.grouping_id().alias("gid"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *sums)
    level = F.lit(WIDTH) - F.bit_count("gid")
    rolled = rolled.filter(f"gid < {1 << WIDTH}").withColumns({"level": level, "last": F.get(F.array(*TURNS), level - 1)})
    # A group without a last turn is of conversations that ended before; a head alone is a node of the row before.
    rolled = rolled.filter("last is not null or (level = 0 and head.block = 0)")
    start = F.col("head.block") * WIDTH
    zero = F.lit(0).cast("bigint")
    lanes = [_lanes((start + i).cast("bigint"), F.col(t)) for i, t in enumerate(TURNS, 1)]
    used = lambda i, lane: F.when(F.col(TURNS[i]).isNotNull(), lane).otherwise(zero)
    keys = [reduce(lambda k, i: k.bitwiseXOR(used(i, lanes[i][side])), range(WIDTH), F.col(f"head.k{side + 1}")) for side in (0, 1)]
    sizes = reduce(lambda s, t: s + F.coalesce(F.col(t)["size"], zero), TURNS, F.col("head.before"))
    size = F.coalesce(F.col("last.size"), zero)
    depth = (start + F.col("level")).cast("bigint")
    last = _lanes(depth, F.col("last"))
    return rolled.withColumns({"c1": keys[0], "c2": keys[1]}).select(
        "c1", "c2", *(F.when(depth > 0, F.col(f"c{i + 1}").bitwiseXOR(last[i])).alias(f"p{i + 1}") for i in (0, 1)),
        depth.alias("depth"), size.alias("size"), (sizes - size).alias("above"), "conv_id", "n_convs", *[c for c in rolled.columns if c.startswith("sum_")])


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node. Ids are first joined in bounded lines."""
    line = F.floor(F.col("conv_id") / IDS_PER_LINE).alias("line")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lines = rows.filter("block = 0").groupBy("e1", "e2", line).agg(ids.alias("ids"))
    return ordered_digests(lines, ["e1", "e2"], "line", "ids", ",").select(F.col("e1").alias("c1"), F.col("e2").alias("c2"), F.col("sha256").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the root included.

    ``conversations`` may name further conversations (``conv_id``) that have no turns; they end at the root. A node is
    named by its smallest member ``conv_id`` and ``depth``. ``parent_conv_id`` is its parent's (null for the root).
    ``n_leaves`` counts the childless nodes of its subtree, ``saved_tokens`` sums over the subtree what storing each
    node once saves: its text's bytes for all members but one. ``ends_sha256`` is the digest of the ids that end there.

    The sums over subtrees need no climbing. Of a conversation's nodes, those whose smallest member it is are the
    last ones; what stands before is stored already, and counts as saved for every node up to there.

    Null roles and texts count as empty; for the order of turns, ties, repeated rows and null ids see ``placed``.
    No conversations give no rows.
    """
    rows = stored(_laid_out(turns, conversations))
    nodes = stored(_nodes(rows, F.max("length").alias("sum_longest")))
    own = nodes.groupBy("conv_id").agg(F.sum("size").alias("own"), F.count_if(F.col("depth") == F.col("sum_longest")).alias("leaf"))
    shared = F.col("bytes") - F.coalesce("own", F.lit(0))
    members = rows.join(own, "conv_id", "left").select(*rows.columns, shared.alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    whole = _nodes(members, F.sum("leaf").alias("sum_leaves"), (F.sum("shared") - F.min_by("shared", "conv_id")).alias("sum_shared"))
    parents = nodes.select(F.col("c1").alias("p1"), F.col("c2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").groupBy(F.col("p1").alias("c1"), F.col("p2").alias("c2")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = F.col("sum_shared") - (F.col("n_convs") - 1) * F.col("above")
    return (whole.join(parents, ["p1", "p2"], "left").join(children, ["c1", "c2"], "left").join(_ends(rows), ["c1", "c2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("sum_leaves").alias("n_leaves"), saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
