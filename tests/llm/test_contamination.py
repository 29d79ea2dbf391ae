"""Benchmark overlap against a brute-force version over rows made up for the test."""

import hashlib
import random
import re

from fieldaudit.llm.contamination import benchmark_overlap, without_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(docs, items, size=13):
    out = {}
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            if not n:
                continue
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)}
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add("" if item is None else str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[d] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: rng.choice(" .-\n").join(rng.choice(["Ab", "cd", "é", "F1", "gh", "ij", "ß"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 12, 5, 5, 60, 30])] + [(7, text(20)), (8, None), (9, "..."), (None, text(15))]
    passages = [t for _, t in items if t]
    docs = [text(rng.randint(0, 60)) + " " + rng.choice(passages) + "|" + text(rng.randint(0, 400)) for _ in range(60)]
    docs = list(enumerate(docs + [None, "", "cd", text(5000), *passages, items[0][1][:70]]))
    table = spark.createDataFrame([(d, t, d, "x") for d, t in docs], "doc_id long, text string, n_words long, items string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = brute(docs, items)
    for part in (2 << 20, 200):  # the small bound holds several parts of the benchmark against the documents
        got = benchmark_overlap(table, bench, part_bytes=part).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    kept = without_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in expected.items() if not r[-1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in benchmark_overlap(docs, none).collect()] == [False, False]
    assert benchmark_overlap(docs.limit(0), none).count() == 0
