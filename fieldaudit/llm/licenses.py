"""License mentions, found by ordered signature rules.

Texts are first reduced to lower-case words. A cheap keyword search decides whether a text is looked at
and which rules apply to it. Rules are ordered: a detection inside one of an earlier rule is dropped, so
"GNU General Public License, version 3" yields the version and not also the bare name.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.expressions import ascii_lower, bound, matches

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
ALONE = r"(?<![0-9A-Za-z\x{80}-\x{10FFFF}])%s(?![0-9A-Za-z\x{80}-\x{10FFFF}])"

# Any text that a rule or phrase fits contains one of these, or the word "cc" or "cc0".
GATES = ["licen", "reserved", "copyright", "domain", "permi", "confidential", "creativecommons",
         "commons", "gpl", "spdx", "bsd", "apache", "wtfpl", "cecill"]


class Rule(NamedTuple):
    """A signature over lower-case words that single spaces separate; ``keyword`` must occur in the text."""

    label: str
    keyword: str
    words: str
    weight: float


def signature_rules() -> list[Rule]:
    """All rules, most specific first."""
    exact, named, loose = [], [], []
    version = r"(?: version| v)?(?: |(?<= v))"
    later = "(?: or(?: any)? later(?: version)?)?"
    number = lambda v: v.replace(".", " ") if not v.endswith(".0") else v[:-2] + "(?: 0(?= )|(?! [0-9] ))"

    # Creative Commons: short name, web address and full name of every kind and version
    terms = {"nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
    for kind, v in product(["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"], ["4.0", "3.0", "2.5", "2.0", "1.0", ""]):
        short, dotted = kind.replace("-", " "), v.replace(".", " ")
        full = " ".join(["attribution", *(terms[t] for t in kind.split("-")[1:])])
        label, group, end = (f"cc-{kind}-{v}", exact, f" {dotted}") if v else (f"cc-{kind}", named, "")
        weight = 1.0 if v else 0.8
        group += [Rule(label, "cc", f"cc {short}{end}", weight), Rule(label, "creativecommons", f"creativecommons org licenses {short}{end}", weight),
                  Rule(label, "commons", f"creative commons {full}{end}(?: international| unported| generic)?(?: license)?", weight)]
    exact += [Rule("cc0-1.0", "cc0", "cc0(?: 1 0)?", 1.0), Rule("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0", 1.0)]

    # GNU licenses with and without a version
    gnu = {"gpl": ("", ["3.0", "2.0", "1.0"]), "lgpl": ("(?:lesser|library) ", ["3.0", "2.1", "2.0"]), "agpl": ("affero ", ["3.0", "1.0"])}
    for name, (adjective, versions) in gnu.items():
        for v in versions:
            exact += [Rule(f"{name}-{v}", "public", f"{adjective}general public license{version}{number(v)}{later}", 1.0),
                      Rule(f"{name}-{v}", name, f"{name}(?: v)? ?{number(v)}{later}", 1.0), Rule(f"{name}-{v}", f"{name}v{v[0]}", f"{name}v{number(v)}{later}", 1.0)]
        named += [Rule(name, "public", f"{adjective}general public license", 0.8), Rule(name, name, name, 0.7)]
    exact += [Rule(f"gfdl-{v}", "documentation", f"free documentation license{version}{number(v)}{later}", 1.0) for v in ("1.3", "1.2", "1.1")]

    # licenses known by a name and a version
    families = {
        "apache": ("apache", "apache(?: software)?(?: license)?", ["2.0", "1.1", "1.0"]),
        "mpl": ("mozilla", "mozilla public license", ["2.0", "1.1", "1.0"]),
        "epl": ("eclipse", "eclipse public license", ["2.0", "1.0"]),
        "cddl": ("distribution", "common development and distribution license", ["1.1", "1.0"]),
        "eupl": ("european", "european union public licen[cs]e", ["1.2", "1.1", "1.0"]),
        "artistic": ("artistic", "artistic license", ["2.0", "1.0"]),
        "osl": ("open", "open software license", ["3.0", "2.1", "2.0", "1.0"]),
        "afl": ("academic", "academic free license", ["3.0", "2.1", "2.0", "1.2"]),
        "ofl": ("font", "(?:sil )?open font license", ["1.1", "1.0"]),
        "bsl": ("boost", "boost software license", ["1.0"]),
        "odbl": ("database", "open (?:data commons open )?database license", ["1.0"]),
        "lppl": ("latex", "latex project public license", ["1.3", "1.2", "1.1", "1.0"]),
        "upl": ("universal", "universal permissive license", ["1.0"]),
        "cecill": ("cecill", "cecill(?: free software license(?: agreement)?)?", ["2.1", "2.0", "1.1"]),
    }
    for name, (keyword, words, versions) in families.items():
        exact += [Rule(f"{name}-{v}", keyword, f"{words}{version}{number(v)}", 1.0) for v in versions]
        named.append(Rule(name, keyword, words if "license" in words.split("(?:")[0] or "licen[" in words else f"{words} license", 0.8))
        exact += [Rule(f"{name}-{v}", "spdx", f"spdx license identifier {name} {v.replace('.', ' ')}", 1.0) for v in versions]

    # licenses known by a name or a telling sentence
    plain = {
        "mit": ("mit", "(?:the )?mit license"), "isc": ("isc", "isc license"), "zlib": ("zlib", "zlib(?: libpng)? license"),
        "unlicense": ("unlicense", "(?:the )?unlicense"), "wtfpl": ("wtfpl", "wtfpl"), "beerware": ("beer", "beer ?ware license"),
        "bsd-2-clause": ("bsd", "(?:bsd 2 clause|simplified bsd|2 clause bsd)(?: license)?"), "bsd-3-clause": ("bsd", "(?:bsd 3 clause|new bsd|modified bsd|3 clause bsd)(?: license)?"),
        "bsd-4-clause": ("bsd", "(?:bsd 4 clause|original bsd|4 clause bsd)(?: license)?"), "bsd": ("bsd", "bsd license"),
        "ms-pl": ("microsoft", "microsoft public license"), "ms-rl": ("microsoft", "microsoft reciprocal license"), "python-2.0": ("python", "python software foundation license"),
        "postgresql": ("postgresql", "postgresql license"), "openssl": ("openssl", "openssl license"), "public-domain": ("domain", "(?:in|into|to) the public domain"),
    }
    named += [Rule(label, keyword, words, 0.9) for label, (keyword, words) in plain.items()]
    exact += [Rule(label, "spdx", f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}", 1.0) for label in plain]
    named += [Rule("mit", "charge", "permission is hereby granted free of charge to any person obtaining a copy", 0.9),
              Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 0.9),
              Rule("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose", 0.9)]
    loose += [Rule("reserved", "reserved", "all rights reserved", 0.5), Rule("confidential", "confidential", "(?:proprietary and confidential|confidential and proprietary)", 0.5),
              Rule("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9][0-9]", 0.3)]
    return exact + named + loose


def license_mentions(docs: DataFrame) -> DataFrame:
    """License mentions in every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases in ``BASE``), ``first_word`` and
    ``last_word`` (their smallest and largest place, from 0), ``base_labels``, ``labels`` (with those of the
    signature rules; both sorted and comma-joined) and ``score``, the weight of the surest rule. Null texts
    have no words, repeated rows stay, and other columns are ignored.
    """
    rules = signature_rules()
    text = F.coalesce("text", F.lit(""))
    mentions = lambda low: reduce(Column.__or__, [F.contains(low, F.lit(g)) for g in GATES]) | (F.contains(low, F.lit("cc")) & low.rlike(ALONE % "cc0?"))
    lowered = F.concat(F.lit(" "), F.regexp_replace(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))
    words = F.when(bound(F.lower(text), mentions), F.regexp_replace(lowered, " {2,}", " "))
    found = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), words.alias("words"))

    spaces = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    table = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.lit(f" {r.keyword}").alias("keyword"),
                               F.lit(f" (?:{r.words})(?= )").alias("pattern"), F.lit(r.weight).alias("weight")) for i, r in enumerate(rules)])

    def detections(words: Column) -> Column:
        apply = lambda r: F.transform(matches(words, r["pattern"], spaces), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), r["rank"].alias("rank"), r["label"].alias("label"), r["weight"].alias("weight")))
        return F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), apply))

    def sweep(done: Column, a: Column) -> Column:
        # What holds a detection stands before it in this order and has not ended yet.
        def judged(over: Column) -> Column:
            shadowed = F.exists(over, lambda b: (b["end"] >= a["end"]) & (b["rank"] < a["rank"]))
            return F.struct(F.concat(over, F.array(F.struct(a["end"].alias("end"), a["rank"].alias("rank")))).alias("open"),
                            F.when(shadowed, done["labels"]).otherwise(F.array_union(done["labels"], F.array(a["label"]))).alias("labels"),
                            F.when(shadowed, done["weight"]).otherwise(F.greatest(done["weight"], a["weight"])).alias("weight"))
        return bound(F.filter(done["open"], lambda b: b["end"] > a["start"]), judged)

    order = lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), d["rank"].alias("rank"), d["end"].alias("end"), d["label"].alias("label"), d["weight"].alias("weight"))
    first = F.expr("struct(cast(array() as array<struct<end:int,rank:int>>) as open, cast(array() as array<string>) as labels, cast(0 as double) as weight)")
    unshadowed = F.aggregate(F.array_sort(F.transform(detections(F.col("words")), order)), first, sweep)
    base = matches(F.col("words"), f" (?:{'|'.join(BASE)})(?= )", spaces)
    found = found.select("doc_id", "n_words", base.alias("base"), F.when(F.col("words").isNotNull(), unshadowed).alias("more"))
    names = F.create_map(*[F.lit(x) for phrase, label in BASE.items() for x in (f" {phrase}", label)])
    none = F.array().cast("array<string>")
    labels = F.coalesce(F.transform("base", lambda m: names[m["match"]]), none)
    all_labels = F.concat(labels, F.coalesce(F.col("more.labels"), none))
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return found.select("doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
                        F.get("base", F.lit(0))["start"].cast("long").alias("first_word"), F.get("base", F.size("base") - 1)["start"].cast("long").alias("last_word"),
                        joined(labels).alias("base_labels"), joined(all_labels).alias("labels"),
                        F.coalesce("more.weight", F.lit(0.0)).alias("score"))
