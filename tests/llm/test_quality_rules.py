"""Quality statistics against a brute-force version over rows made up for the test."""

import random
import re

from pyspark.sql import functions as F

from fieldaudit.llm.quality_rules import cheapest_first, quality_report, repeated_words, without_low_quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again), failed


def test_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a", "😀 é x\n\n😀 é x\n", "x y\n" * 40, "# " * 60]
    for size in (3, 30, 3000):
        texts += ["".join(rng.choice(["a", "bb", "ç#", "d\n", "e!!"]) + rng.choice([" ", "  ", "\n"]) for _ in range(rng.randint(1, 400)))
                  for _ in range(15)] + [" ".join(f"w{rng.randrange(size)}" for _ in range(200))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, words int, n_words string")
    got = {r.doc_id: r for r in quality_report(docs).collect()}
    assert {d: tuple(r)[1:7] for d, r in got.items()} == {d: brute(t) for d, t in rows}
    assert not any(r.kept for r in got.values() if r.base_failed) and any(r.kept for r in got.values())
    kept = without_low_quality(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {d for d, r in got.items() if r.kept}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_report(docs).count() == 0 and without_low_quality(docs).count() == 0


def test_the_fast_one_of_two_rules_that_reject_alike_comes_first(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i % 7}{k % 90}" for k in range(400))) for i in range(300)], "doc_id long, text string")
    alike = lambda text, words: {"slow": repeated_words(words) > 0, "fast": F.length(text) > 1}
    for _ in range(3):
        assert cheapest_first(docs, conditions=alike) == ["fast", "slow"]
