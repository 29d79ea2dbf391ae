"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.storage import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``) to the smallest node it is connected with.

    Each pass hangs the neighbours of a node under their common minimum, first the larger ones, then
    the smaller ones, until every component is a star. The edge table never grows, a node of any
    degree is only aggregated, and each pass is written to the shared folder. Loops, repeated edges
    and edges with a null end have no effect. Returns ``node``, ``label``; roots are included.
    """
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(current)
    while mark[0]:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(low, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionAll(low.select("a", F.col("m").alias("b"))).distinct())
        current = stored(smaller)
        previous, mark = mark, _mark(current)
        if mark == previous:
            break
    return (current.select(F.col("a").alias("node"), F.col("b").alias("label"))
            .unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()))


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free hash sum: equal for two passes only when the edges are the same."""
    h = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("a"), F.sum(h)).first())
