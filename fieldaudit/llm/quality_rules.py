"""Quality rules applied as a short-circuit cascade.

Each rule's cost and rejections are measured on a small sample. Rules then run in the order of most
rejections per second, and a text that one of them rejects is not looked at by the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.expressions import bound
from fieldaudit.llm.storage import stored

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK), "")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bound(ordered, lambda o: F.filter(o, lambda x, k: F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
                                                  | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.transform(again, lambda x: x["i"])), start,
                           lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("long")


def rules(text: Column, words: Column) -> dict[str, Column]:
    """Conditions under which a text is rejected."""
    n = F.size(words)
    return {
        "too_short": n < 50,
        "repetitive": 100 * repeated_words(words) > 50 * n,
        "symbols": 2 * symbols(text) > n,
        "shouting": 2 * F.regexp_count(text, F.lit("!!")) > n,
        "separators": 5 * F.regexp_count(text, F.lit(r" \| ")) > n,
        "repeated_lines": 2 * duplicate_lines(text) > F.size(F.split(text, "\n")),
        "glued_words": word_chars(words) > 40 * n,
    }


def _seconds(sample: DataFrame, rejects: Column, times: int) -> tuple[float, int]:
    """How long it takes to judge every sample text ``times`` times, and how many are rejected."""
    again = sample.select("text", "words", F.explode(F.sequence(F.lit(1), F.lit(times))))
    began = time.perf_counter()
    rejected = again.agg(F.count_if(rejects)).first()[0]
    return time.perf_counter() - began, rejected // times


def cheapest_first(docs: DataFrame, sample_rows: int = 300, sample_chars: int = 100_000, conditions: Callable[[Column, Column], dict[str, Column]] = rules) -> list[str]:
    """Names of the ``conditions`` by rejections per second on a sample; decides speed, never results.

    The sample is the first ``sample_rows`` texts of at most ``sample_chars`` characters. It is judged over and over
    until a rule's own time stands out from that of starting a job, which a condition that does nothing shows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(text.alias("text")).filter(F.length("text") <= sample_chars).take(sample_rows)
    names = conditions(F.col("text"), F.col("words"))
    if not rows:
        return list(names)
    # Stored, as texts inside query plans would fill the driver's memory.
    sample = stored(docs.sparkSession.createDataFrame(rows, "text string").coalesce(1).withColumn("words", words_of(F.col("text"))))
    nothing = F.length("text") < 0
    _seconds(sample, nothing, 1)
    start = min(_seconds(sample, nothing, 1)[0] for _ in range(3))
    gain = {}
    for name, rejects in names.items():
        times = 1
        taken, rejected = _seconds(sample, rejects, times)
        while taken < 3 * start and times < 256:
            times *= 4 if times > 1 else 8
            taken, rejected = _seconds(sample, rejects, times)
        gain[name] = rejected * times / max(taken - start, 1e-6)
    return sorted(gain, key=gain.get, reverse=True)


def _cascade(text: Column, words: Column, order: list[str]) -> Column:
    """True where any rule rejects; rules after the first that does are not evaluated."""
    conditions = rules(text, words)
    return reduce(lambda done, name: done.when(conditions[name], True), order[1:], F.when(conditions[order[0]], True)).otherwise(False)


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text and the verdict of the rules.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word windows) and ``kept``.
    Null and blank texts have no words and fail. Repeated rows stay; other columns are ignored.
    """
    order = [r for r in cheapest_first(docs) if r not in ("too_short", "repetitive")]
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words_of(F.col("text")))
    n = F.size("words").cast("long")
    found = found.select("doc_id", "text", "words", n.alias("n_words"), repeated_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", word_chars(F.col("words")).alias("word_chars"), symbols(F.col("text")).alias("n_symbols"),
                        duplicate_lines(F.col("text")).alias("n_dup_lines"), "n_repeat_words", failed.alias("base_failed"),
                        (~F.when(failed, True).otherwise(_cascade(F.col("text"), F.col("words"), order))).alias("kept"))


def without_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, unchanged. Null and blank texts are rejected; repeated rows stay or go together."""
    order = cheapest_first(docs)
    text = F.coalesce("text", F.lit(""))
    return docs.filter(~bound(words_of(text), lambda words: _cascade(text, words, order)))
