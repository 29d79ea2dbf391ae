"""License mentions against a brute-force version over rows made up for the test."""

import random
import re

from fieldaudit.llm.licenses import BASE, GATES, license_mentions, signature_rules


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    at = sorted((i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))


def test_phrases_match_brute_force(spark):
    rng = random.Random(8)
    parts = ["CC", "by", "General", "PUBLIC", "license", "all", "rights", "reserved", "é", "x1", "ccé", "\x7f"]
    texts = [None, "", "cc_by", "cc by", "ccby", "Écc by", "all  rights\nreserved.", "word " * 3000 + "CC-BY"]
    texts += ["".join(rng.choice(parts) + rng.choice(" -_\n") for _ in range(40)) for _ in range(100)]
    texts += [" ".join(rng.choice([*BASE, "by", "cc"]) for _ in range(30)) for _ in range(20)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, words string, base int")
    got = license_mentions(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {d: brute(t) for d, t in rows}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got if r.n_base)


def test_specific_rules_suppress_the_ones_they_contain(spark):
    assert len(signature_rules()) > 200
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0", "Released under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0", "GNU General Public License, version 3": "gpl,gpl-3.0", "GPLv2 or later": "gpl-2.0",
        "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "All rights reserved.": "reserved",
        "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0", "He admitted that he has the right to permit it.": "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.labels for r in license_mentions(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_empty_table(spark):
    assert license_mentions(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_signature_passes_the_gate():
    for rule in signature_rules():
        assert any(g in rule.words.replace("[cs]", "c") for g in GATES) or re.search(r"\bcc0?\b", rule.words), rule
