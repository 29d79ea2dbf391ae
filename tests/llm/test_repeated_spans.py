"""Removal of repeated byte spans against a brute-force version, and suffix sorting against sorting."""

import hashlib
import random

import numpy as np

from fieldaudit.llm.repeated_spans import repeated_spans
from fieldaudit.llm.suffixes import suffix_order


def brute(rows, span=50):
    seen, out = {}, {}
    data = [(d, (t or "").encode()) for d, t in rows]
    for d, b in data:
        for i in range(len(b) - span + 1):
            seen[b[i:i + span]] = min(d, seen.get(b[i:i + span], d))
    for d, b in data:
        covered = [False] * len(b)
        for i in range(len(b) - span + 1):
            if seen[b[i:i + span]] < d:
                covered[i:i + span] = [True] * span
        runs = sum(c and (i == 0 or not covered[i - 1]) for i, c in enumerate(covered))
        kept = bytes(x for x, c in zip(b, covered) if not c)
        out[d] = (len(b), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    return out


def sample_rows():
    """Texts made up for the test: copies, edits, shared passages, runs of one byte, empty, null and long ones."""
    rng = random.Random(3)
    words = ["ab", "cde", "fgh", "été", "i", "jkl", "mnop"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = text(25), text(200)
    texts = [base, base, base[:300] + "#" + base[301:], text(40) + shared + text(30), shared, text(20) + shared, "", None, "x" * 49, "x" * 50,
             "x" * 400, " " * 120 + base[:80], text(3000), text(15), "ab" * 60, "ab" * 61, *(text(12) + shared + text(12) for _ in range(30))]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_brute_force(spark):
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for crowd in (500, 3):  # the lower bound sends the passage that many documents share window by window
        got = repeated_spans(docs, block_bytes=2000, shard_bytes=3000, crowd=crowd).collect()
        assert {r.doc_id: tuple(r)[1:5] for r in got} == brute(rows)


def test_empty_table_clashing_columns_and_missing_ids(spark):
    schema = "doc_id long, text string, block long, size string"
    assert repeated_spans(spark.createDataFrame([], schema)).count() == 0
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    rows = [(1, text, None, "a"), (1, text, 2, None), (None, text, None, None)]
    got = sorted((r.doc_id or 9, r.n_removed, bytes(r.kept)) for r in repeated_spans(spark.createDataFrame(rows, schema), keep_bytes=True).collect())
    assert got == [(1, 0, text.encode()), (1, 0, text.encode()), (9, len(text), b"")]


def test_suffix_order_groups_equal_prefixes():
    rng = np.random.default_rng(5)
    for held in (8, 1 << 20):  # the small bound moves the queues to disk
        for size in (0, 1, 2, 50, 400):
            for letters in (1, 2, 5):
                text = (rng.integers(0, letters, size) * 40).astype(np.uint8)
                raw, order = text.tobytes(), suffix_order(text, 50, held)
                assert sorted(order.tolist()) == list(range(size))
                prefixes = [raw[i:i + 50] for i in order]
                assert prefixes == sorted(prefixes)
