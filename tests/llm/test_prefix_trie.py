"""The prefix trie against one that is built node by node; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fieldaudit.llm.prefix_trie import prefix_trie
from fieldaudit.llm.turns import placed

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def node_by_node(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(ids) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(ids) if convs[c] == node)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_long_conversations_with_long_shared_beginnings(spark):
    rng = random.Random(5)
    texts = ["", "ja", "naïve", "ok"]
    lines = [tuple(("user", rng.choice(texts)) for _ in range(40)) for _ in range(3)]
    convs = {c: rng.choice(lines)[:rng.randint(0, 40)] + tuple(("user", rng.choice(texts)) for _ in range(rng.choice([0, 0, 1, 9]))) for c in range(1, 120)}
    convs[500_000] = convs[7]
    rows = [(c, 3 * i, *turn) for c, turns in convs.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, COLUMNS).withColumns({"level": F.lit("x"), "block": F.lit(1)})
    got = [tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id bigint")).collect()]
    want = node_by_node(convs)
    assert len(got) == len(want) and set(got) == want


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "a"), (1, 5, "user", "a"), (2, 1, "", ""), (None, 1, "user", "a")]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_places_over_many_stretches(spark):
    numbers = [None, -70_000, -1, 0, 4_095, 4_096, 4_096, 9_000_000_000]
    turns = spark.createDataFrame([(1, n, "user", str(i)) for i, n in enumerate(numbers)], COLUMNS)
    assert [r.text for r in placed(turns).orderBy("place").collect()] == [str(i) for i in range(8)]
