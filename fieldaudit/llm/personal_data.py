"""Personal data: fixed formats, and further identifiers found by bootstrapping.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised by their format. They
then serve as seeds: the words before them form lexical patterns ("reach me at ..."), patterns are scored
by how surely they introduce personal data, and confident patterns mark identifiers of unknown format,
user names without a digit too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.expressions import STRETCH, ascii_lower, bound, matches, stretches
from fieldaudit.llm.storage import stored

KINDS = ["email", "ip", "card", "phone", "context"]
# A match starts where a run of its characters starts or where the match before it ended. This finds the
# same as a plain search from left to right, without trying every place of a long run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Cues are first tried on one in so many texts.
SHARES = (1024, 32)
FEW_CUES = 100
SPACE = r"\x20\x09-\x0D"
WORD = rf"[{SPACE}]*+[^{SPACE}]++"


def base_spans(text: Column) -> Column:
    """Spans of the fixed formats: array of ``start``, ``kind`` (place in ``KINDS``) and ``end``, in order."""
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    valid = [
        (EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), lambda m: F.length(digits(m)).between(14, 19) & F.call_function("luhn_check", digits(m))),
        (PHONE, F.contains(text, F.lit("+")), lambda m: F.length(digits(m)).between(10, 15)),
    ]
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")

    def of_kind(kind: int, pattern: str, gate: Column, ok) -> Column:
        real = F.filter(matches(text, pattern), lambda m: ok(m["match"]))
        span = F.transform(real, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
        return F.when(gate, span).otherwise(none)

    spans = [of_kind(kind, *row) for kind, row in enumerate(valid)]
    return F.array_sort(F.concat(*spans))


def _words(text: Column) -> Column:
    """Words in lower case, each with the white space before it."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def _bare(word: Column) -> Column:
    return F.ltrim(word, F.lit(" \t\n\x0b\x0c\r"))


def _seeds(text: Column, base: Column) -> Column:
    """Every span of a fixed format: ``match``, and ``cue``, the two words before it on its line in lower case."""
    def cue(b: Column) -> Column:
        before = F.substring(text, F.greatest(b["start"] - 255, F.lit(1)), F.least(b["start"], F.lit(256)))
        return ascii_lower(F.regexp_extract(before, rf"([^{SPACE}]++[\x20\t]++[^{SPACE}]++)[\x20\t]++[^{SPACE}]*+$", 1))
    return F.transform(base, lambda b: F.struct(cue(b).alias("cue"), F.substring(text, b["start"] + 1, b["end"] - b["start"]).alias("match")))


def _introduced(text: Column, base: Column, cues: list[str]) -> Column:
    """What follows ``cues``: ``start``, ``end``, ``cue``, ``match`` (a word, or the span of a fixed format it is part of) and ``seed``."""
    def of_words(words: Column) -> Column:
        cue = lambda i: F.concat(_bare(F.get(words, i - 2)), F.get(words, i - 1))
        places = F.filter(F.sequence(F.lit(2), F.greatest(F.size(words), F.lit(2))),
                          lambda i: cue(i).isin(cues) & ~F.get(words, i).rlike(r"^[\x20\t]*+[\x0A-\x0D]"))
        length = lambda part: F.length(F.array_join(part, ""))

        def found(i: Column, before: Column) -> Column:
            whole = F.floor((i + 1) / STRETCH).cast("int")
            end = F.get(before, whole) + length(F.slice(words, whole * STRETCH + 1, i + 1 - whole * STRETCH))
            return F.struct((end - F.length(_bare(F.get(words, i)))).alias("start"), end.alias("end"), cue(i).alias("cue"), _bare(F.get(words, i)).alias("word"))

        def placed(places: Column) -> Column:
            # Characters before each stretch of words; counted only in texts that have a cue.
            sums = F.aggregate(stretches(words), F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + length(part))))
            return F.when(F.size(places) > 0, bound(sums, lambda before: F.transform(places, lambda i: found(i, before)))).otherwise(
                F.expr("cast(array() as array<struct<start:int,end:int,cue:string,word:string>>)"))
        return bound(places, placed)

    def judged(t: Column, parts: Column) -> Column:
        near = F.flatten(F.transform(F.filter(parts, lambda p: (p["start"] < t["end"]) & (p["end"] > t["start"])), lambda p: p["spans"]))
        span = F.get(F.filter(near, lambda b: (b["start"] < t["end"]) & (b["end"] > t["start"])), F.lit(0))
        match = lambda span: F.coalesce(F.substring(text, span["start"] + 1, span["end"] - span["start"]), t["word"])
        return bound(span, lambda span: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["cue"].alias("cue"), match(span).alias("match"), span.isNotNull().alias("seed")))

    # Stretches of spans with what they cover, so that few spans are compared with a word.
    parts = F.transform(stretches(base), lambda p: F.struct(F.array_min(p["start"]).alias("start"), F.array_max(p["end"]).alias("end"), p.alias("spans")))
    found = bound(parts, lambda parts: F.transform(bound(_words(text), of_words), lambda t: judged(t, parts)))
    if len(cues) > FEW_CUES:
        return found
    # Looking for few cues as plain text is faster than cutting every text into words.
    none = F.expr("cast(array() as array<struct<start:int,end:int,cue:string,match:string,seed:boolean>>)")
    return F.when(bound(ascii_lower(text), lambda low: reduce(Column.__or__, [F.contains(low, F.lit(cue)) for cue in cues])), found).otherwise(none)


def _introductions(instances: DataFrame) -> DataFrame:
    """Number ``n`` of different instances after each cue."""
    return instances.filter("cue <> ''").distinct().groupBy("cue").agg(F.count(F.lit(1)).alias("n"))


def _open_cues(found: DataFrame, cues: dict[str, int], believed: DataFrame | None, confidence: float) -> list[str]:
    """The cues that may still reach ``confidence``; ``cues`` has how many instances after each can be believed in.

    Most word pairs that stand before some seeds do so by chance, and far more often before other words. A few texts
    show enough of these to rule a cue out for good, as further texts can only add to them. So what is left has few
    instances, and searching all texts for it finds rows in proportion to the seeds, however large the corpus.
    """
    for share in SHARES:
        if not cues:
            break
        some = found.filter(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
        others = some.select(F.inline(_introduced(F.col("text"), F.col("base"), sorted(cues)))).filter("not seed").select("cue", "match")
        others = others if believed is None else others.join(believed, "match", "left_anti")
        known = {r["cue"]: r["n"] for r in _introductions(others).collect()}
        cues = {cue: n for cue, n in cues.items() if n >= confidence * (n + known.get(cue, 0)) - 1e-9}
    return sorted(cues)


def confident_cues(found: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.9, prune: bool = True) -> list[str]:
    """Score cues and instances against each other and return the cues to trust.

    ``found`` has ``text`` and ``base``. A cue's score is the mean belief in the different instances it
    introduces, whatever they look like, if at least ``support`` are believed in; an instance is believed as
    much as its best cue, seeds fully. Beliefs spread from seeds for ``rounds`` rounds. Only cues of enough
    believed instances can pass, so the texts are searched for what these introduce and no other word is kept.
    ``prune`` spares searching for cues that can't pass; it changes no result.
    """
    seeds = _introductions(found.filter(F.size("base") > 0).select(F.inline(_seeds(F.col("text"), F.col("base")))))
    seeds = stored(seeds)
    cues = {r["cue"]: r["n"] for r in seeds.filter(F.col("n") >= support).collect()}
    trusted, believed = [], None
    for left in reversed(range(rounds)):
        searched = _open_cues(found, cues, believed, confidence) if prune else sorted(cues)
        if not searched:
            return []
        graph = stored(found.select(F.inline(_introduced(F.col("text"), F.col("base"), searched)))
                       .groupBy("cue", "match").agg(F.max(F.col("seed").cast("double")).alias("belief")))
        if believed is not None:
            graph = graph.join(believed, "match", "left").select("cue", "match", F.greatest("belief", F.coalesce("score", F.lit(0.0))).alias("belief"))
        scores = (graph.groupBy("cue").agg(F.avg("belief").alias("score"), F.count_if(F.col("belief") >= confidence).alias("n"))
                  .filter((F.col("score") >= confidence) & (F.col("n") >= support)).select("cue", "score"))
        scores = stored(scores)
        before, trusted = trusted, sorted(r["cue"] for r in scores.select("cue").collect())
        if not left or trusted == before:
            break
        believed = stored(graph.filter("belief < 1").join(scores, "cue").groupBy("match").agg(F.max("score").alias("score")))
        if believed.isEmpty():
            break
        words = F.col("words")
        triples = found.select(_words(F.col("text")).alias("words")).select(F.inline(F.arrays_zip(
            words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"), F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("c"))))
        again = triples.select(F.concat(_bare(F.col("a")), "b").alias("cue"), _bare(F.col("c")).alias("match")).join(believed, "match")
        again = _introductions(again.select("cue", "match")).withColumnRenamed("n", "more")
        # New instances may lift cues that were ruled out before, so all with enough support are looked at again.
        both = seeds.join(again, "cue", "full").select("cue", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("more", F.lit(0)).alias("more"))
        cues = {r["cue"]: r["n"] + r["more"] for r in both.filter((F.col("n") >= support) | (F.col("more") >= support)).collect()}
    return trusted


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (digest of the fixed
    formats' ``kind:start:end``, comma-joined) and ``spans``, the same list with the identifiers found by
    context. Places are code points, ends exclusive. Null texts are empty, repeated rows stay, and other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", text.alias("text"), base_spans(text).alias("base")))
    cues = confident_cues(found)
    spans = F.col("base")
    if cues:
        new = F.filter(_introduced(F.col("text"), spans, cues), lambda t: ~t["seed"])
        spans = F.array_sort(F.concat("base", F.transform(new, lambda t: F.struct(t["start"].alias("start"), F.lit(4).alias("kind"), t["end"].alias("end")))))
    names = F.array(*map(F.lit, KINDS))
    written = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(spans).alias("spans"))
