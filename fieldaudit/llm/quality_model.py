"""Text quality classifier: a sparse ensemble of rules.

Small decision trees over text statistics are grown on a sample of labelled documents. Every path from a
root is a rule, a conjunction of thresholds. Logistic regression with an L1 penalty weights the rules and
drops most of them; the rest become one Spark expression that scores all documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import quality_rules as q
from fieldaudit.llm.storage import stored


class Condition(NamedTuple):
    """``feature`` at most ``threshold``, or above it."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a text; finite for empty ones too."""
    n = F.greatest(F.size(words), F.lit(1))
    chars = F.greatest(F.length(text), F.lit(1))
    return {
        "n_words": F.size(words), "word_length": q.word_chars(words) / n, "symbols": q.symbols(text) / n, "different_words": F.size(F.array_distinct(words)) / n,
        "exclamations": F.regexp_count(text, F.lit("!!")) / n, "separators": F.regexp_count(text, F.lit(r" \| ")) / n,
        "capitals": F.regexp_count(text, F.lit("[A-Z]")) / chars, "digits": F.regexp_count(text, F.lit("[0-9]")) / chars,
        "repeated_lines": q.duplicate_lines(text) / F.size(F.split(text, "\n")),
    }


def grow_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, seed: int = 1) -> list[Rule]:
    """All paths of small trees, each grown on a random part of the rows and features."""
    draw, found = np.random.default_rng(seed), {}

    def split(rows: np.ndarray, path: Rule) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if len(path) == depth or len(rows) < 20 or y[rows].min() == y[rows].max():
            return
        best = (1e-9, None)
        for f in draw.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False):
            for t in np.unique(np.quantile(x[rows, f], np.linspace(0.02, 0.98, 25))):
                left = x[rows, f] <= t
                a = left.mean()
                if 0 < a < 1:
                    gain = a * (1 - a) * (y[rows][left].mean() - y[rows][~left].mean()) ** 2
                    best = max(best, (gain, (int(f), float(t))), key=lambda b: b[0])
        if best[1]:
            f, t = best[1]
            left = x[rows, f] <= t
            split(rows[left], (*path, Condition(f, False, t)))
            split(rows[~left], (*path, Condition(f, True, t)))

    for _ in range(trees):
        split(draw.choice(len(y), min(len(y), 2000)), ())
    return list(found)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, c.feature] > c.threshold) == c.above for c in rule])


def lasso_logistic(r: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights, by accelerated proximal gradient steps."""
    z = np.hstack([np.ones((len(r), 1)), r])
    rate = 4 * len(z) / np.linalg.norm(z, 2) ** 2
    w = np.zeros(z.shape[1])
    ahead, momentum = w, 1.0
    for _ in range(steps):
        new = ahead - rate * z.T @ (1 / (1 + np.exp(-z @ ahead)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    return float(w[0]), w[1:]


def score_expression(intercept: float, rules: list[Rule], weights: np.ndarray, features: list[str]) -> Column:
    """The ensemble as a Spark column between 0 and 1."""
    total = F.lit(intercept)
    for rule, weight in zip(rules, weights):
        if weight:
            test = F.lit(True)
            for c in rule:
                test &= F.col(features[c.feature]) > c.threshold if c.above else F.col(features[c.feature]) <= c.threshold
            total += F.when(test, float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def _first_by_hash(rows: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The ``n`` rows with the smallest hash of their ``doc_id``.

    A row far above the place where the n-th is expected is dropped before sorting, as each task sends up to ``n`` rows.
    """
    share = min(1.0, 2 * n / max(rows.count(), 1))
    few = rows.filter(F.xxhash64("doc_id") <= int(-(1 << 63) + share * ((1 << 64) - 2048)))
    return few.orderBy(F.xxhash64("doc_id"), *order).limit(n)


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, threshold: float = 0.3) -> DataFrame:
    """Score every whole text as the ``quality`` column of ``labels`` marks it.

    Returns ``doc_id``, ``held_out`` (a fifth of the ids, whose labels are never learnt from), ``score`` (0 to 1,
    higher for label 1) and ``predicted`` (1 from ``threshold`` on). At most ``sample_rows`` labelled documents,
    picked by a hash of their id, are used for learning. Null texts are empty, null labels are skipped, and
    without labels of both kinds every score is the smoothed share of label 1. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), q.words_of(text).alias("words"))
    columns = statistics(F.col("text"), F.col("words"))
    found = stored(words.select("doc_id", *[c.cast("double").alias(name) for name, c in columns.items()]))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = found.filter(~held_out).join(labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    known = _first_by_hash(stored(known), sample_rows, ["doc_id", *columns, "label"]).select(*columns, "label").collect()
    rows = np.array(known, float).reshape(-1, len(columns) + 1)
    x, y = rows[:, :-1], rows[:, -1]
    if len(y) and y.min() < y.max():
        rules = grow_rules(x, y)
        intercept, weights = lasso_logistic(np.column_stack([holds(r, x) for r in rules]).astype(float), y)
        score = score_expression(intercept, rules, weights, list(columns))
    else:
        score = F.lit(float((y.sum() + 1) / (len(y) + 2)))
    return found.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
