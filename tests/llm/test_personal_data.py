"""Personal data against a brute-force version. All identifiers here are made up for the test."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from fieldaudit.llm import personal_data as module
from fieldaudit.llm.personal_data import base_spans, confident_cues, personal_data


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    spans = [(m.start(), k, name, m.end()) for k, (name, pattern, ok) in enumerate(kinds) for m in re.finditer(pattern, text) if ok(m[0])]
    joined = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(spans))
    return *(sum(s[1] == k for s in spans) for k in range(4)), hashlib.sha256(joined.encode()).hexdigest(), joined


def test_fixed_formats_match_brute_force(spark):
    rng = random.Random(6)
    parts = ["a@b.co", "@", ".", "x_y%z@q-r.st.uv", "1.2.3.4", "256.1.1.1", "001.2.3.255", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112",
             "+1 (212) 555-0100", "+49.30.123", "+", "12-34", "é", "😀", " ", "\n", "word", "-", "7" * 15, "a@b.cc_d@e.ff"]
    texts = [None, "", "1" * 20000, "a" * 20000, "+" + "1 " * 9000, "a@b." * 3000, *parts]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", "x"]) for _ in range(rng.randint(1, 30))) for _ in range(200)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, base int, row string")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    expected = {d: brute(t) for d, t in rows}
    assert {d: tuple(r)[1:6] for d, r in got.items()} == {d: e[:5] for d, e in expected.items()}
    assert all(set(filter(None, expected[d][5].split(","))) <= set(r.spans.split(",")) for d, r in got.items())


def test_contexts_of_seeds_find_unknown_identifiers(spark):
    rows = [(i, f"Some words. Reach me at user{i}@mail.example or later") for i in range(40)]
    rows += [(100, "Hello. Reach me at zx-81-spectrum today"), (101, "We sold 4000 units at 20 euros"), (None, "reach me at zx-81-spectrum")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    at = rows[40][1].index("zx")
    assert got[100] == f"context:{at}:{at + 14}" and got[101] == "" and got[None] == "context:12:26"


def test_seeds_and_identifiers_need_no_digit(spark):
    names = [a + b for a in ("ann", "bob", "cleo", "dora") for b in "klmnopqrst"]
    rows = [(i, f"Some words.\nPlease write to {name}@mail.example or later") for i, name in enumerate(names)]
    rows += [(100, "Please write to zxspectrum today"), (101, "Please write\nto everyone, write to\nnobody")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == "context:16:26" and got[101] == "" and got[0] == "email:28:45"


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ruling_out_chance_cues_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARES", (4, 2))
    rng = random.Random(8)
    words, cues = ["to", "the", "at", "we", "it"], ["reach me at", "login name is", "my handle is", "ask for", "the to"]
    name = lambda: f"{rng.choice('abcdefgh')}{rng.choice('klmn')}{rng.randrange(60)}"
    rows = []
    for _ in range(1500):
        who = name()
        rows.append((" ".join(rng.choices(words, k=5)) + f" {rng.choice(cues)} " + rng.choice([who, f"{who}@mail.example", f"{who}@mail.example", rng.choice(words)]),))
    rows += [(f"reach me at {name()}@mail.example",) for _ in range(400)] + [(f"login name is u{i % 30}",) for i in range(60)] + [(f"reach me at u{i}",) for i in range(30)]
    docs = spark.createDataFrame(rows, "text string")
    found = docs.select("text", base_spans(F.col("text")).alias("base")).cache()
    for confidence in (0.3, 0.5, 0.7, 0.9):
        cues = confident_cues(found, confidence=confidence, prune=False)
        assert cues == confident_cues(found, confidence=confidence)
        assert cues or confidence > 0.5


def test_long_text_with_many_identifiers(spark):
    rows = [(1, "Reach me at ann7@mail.example or 10.0.0.1 any day.\n" * 8_000), *((i, f"Reach me at u{i}@mail.example") for i in range(2, 60))]
    began = time.time()
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_email, got[1].n_ip) == (8_000, 8_000)
    assert time.time() - began < 90
