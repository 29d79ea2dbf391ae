"""Texts that differ by a typing error or two, found through an index instead of comparing all pairs.

If two texts are at most d edits apart, deleting at most d characters from each can make them equal. So each text is
indexed by what is left after such deletions. Long texts would have too many; of them, one of three pieces must be
whole in the other text, at nearly the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Texts up to this length are indexed by deletions, and those above it, less the edits, by pieces.
SHORT = 40


def _shorter(text: Column) -> Column:
    """All texts with one character less."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
                  ).otherwise(F.expr("cast(array() as array<string>)"))


def _deletions(text: Column, edits: int) -> Column:
    left = F.array(text)
    for _ in range(edits):
        left = F.array_distinct(F.concat(F.array(text), F.flatten(F.transform(left, _shorter))))
    return left


def _pieces(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """One third of a text of ``length``, as it would stand in ``text`` moved by ``shift``, with what tells it apart."""
    size = F.floor(length / (MAX_EDITS + 1)).cast("int")
    start = size * part + 1
    return F.when(start + shift > 0, F.concat_ws(":", length.cast("string"), F.lit(str(part)), F.substring(text, start + shift, size)))


def _keys(text: Column, edits: int, asking: bool) -> Column:
    """Index keys of a text. Texts at most ``edits`` apart share one of the keys of the asking and the other side."""
    shifts = range(-edits, edits + 1) if asking else [0]
    pieces = F.array_compact(F.array(*(_pieces(text, F.length(text) + more, part, shift) for more in shifts for part in range(MAX_EDITS + 1) for shift in shifts)))
    none = F.expr("cast(array() as array<string>)")
    short = F.when(F.length(text) <= SHORT, F.transform(_deletions(text, edits), lambda x: F.concat(F.lit("="), x))).otherwise(none)
    return F.concat(short, F.when(F.length(text) > SHORT - MAX_EDITS, pieces).otherwise(none))


def _nearest(asking: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """For each asking text the other one within ``edits``: fewest edits first, then the smallest id."""
    index = lambda df, side, asks: df.select(F.col("text").alias(f"{side}_text"), F.col("id").alias(f"{side}_id"), F.explode(_keys(F.col("text"), edits, asks)).alias("key")).withColumn("key", F.xxhash64("key"))
    # An index has up to several hundred rows a text, which size estimates don't show: it must not be broadcast.
    pairs = index(asking, "a", True).join(index(texts, "b", False).hint("merge"), "key").filter("a_text <> b_text")
    apart = F.levenshtein("a_text", "b_text", edits)
    return pairs.withColumn("edits", apart).filter("edits >= 0").groupBy(F.col("a_text").alias("text")).agg(F.min(F.struct("edits", F.col("b_id").alias("id"))).alias("nearest"))


def similar_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with another row whose text is at most ``MAX_EDITS`` edits away: ``id_col``, ``similar_id``, ``edits``.

    The nearest row is named, and of equally near ones that with the smallest id. An edit inserts, deletes or replaces
    a character. Null and empty texts are similar to nothing. Equal texts are compared only once, and a text is looked
    up at two edits only where none is nearer.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null and text <> ''")
    # The two smallest ids of each text: any row's nearest twin is one of them.
    first = rows.groupBy("text").agg(F.min("id").alias("id"))
    second = rows.join(first.withColumnRenamed("id", "first"), "text").filter("id > first").groupBy("text").agg(F.min("id").alias("second"))
    texts = first.join(second, "text", "left")
    alone = texts.filter("second is null").select("text", "id")
    near = _nearest(alone, first, 1)
    far = _nearest(alone.join(near, "text", "left_anti"), first, MAX_EDITS)
    twins = texts.filter("second is not null").select("text", F.col("id").alias("first"), "second")
    equal = rows.join(twins, "text").select("id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("similar_id"), F.lit(0).alias("edits"))
    others = alone.join(near.unionAll(far), "text").select("id", F.col("nearest.id").alias("similar_id"), F.col("nearest.edits").alias("edits"))
    return equal.unionAll(others).select(F.col("id").alias(id_col), "similar_id", "edits")
