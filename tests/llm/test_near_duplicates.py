"""SimHash groups against a brute-force version over rows made up for the test."""

import random

import xxhash
from pyspark.sql import functions as F

from fieldaudit.llm.components import component_labels
from fieldaudit.llm.near_duplicates import links, near_duplicate_groups, without_near_duplicates


def simhash(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    k = min(3, len(words))
    h = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), seed=42) for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(rows):
    prints = [(d, simhash(t)) for d, t in rows]
    low = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3 and low[b] < low[a]:
                    low[a], changed = low[b], True
    return {(d, f"{x:016x}", low[d]) for d, x in prints}


def test_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocabulary) for _ in range(250)]
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \t\n", "One", "one two", "É é", "x " * 5000]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randint(1, 3)):
            near[rng.randrange(250)] = "new"
        texts.append(" ".join(near))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(30)) for _ in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1, None) for d, t in rows], "doc_id long, text string, component_id int, fingerprint string")
    expected = groups(rows)
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in expected}


def test_crowded_buckets_lose_no_link(spark):
    values = sorted({0x1234 ^ (1 << a) ^ (1 << b) for a in range(0, 63, 3) for b in range(0, 63, 4)})
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in links(nodes, dense=20).distinct().collect()} == expected


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "z")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicate_groups(docs).collect()) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in component_labels(edges).collect()} == {(i, 0) for i in range(200)}
