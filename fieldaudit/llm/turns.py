"""Turns of conversations in order, and digests of ordered lines."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Turn numbers are ordered in stretches of 2 ** STRETCH_BITS.
STRETCH_BITS = 12


def placed(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` of every turn with its ``place`` in the conversation, from 1.

    Turns go by ``turn``, null first, then by role and text, null first too. Each stretch of turn numbers is
    ordered by itself and then moved by the number of turns before it, so a very long conversation is spread over
    tasks. Repeated rows all stay, side by side. Rows without ``conv_id`` belong to no conversation and are left
    out. Other columns are dropped.
    """
    rows = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null").withColumn(
        "stretch", F.coalesce(F.shiftright("turn", STRETCH_BITS), F.lit(-(1 << 60))))
    within = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.withColumn("rank", F.row_number().over(within)).join(before, ["conv_id", "stretch"]).select(
        "conv_id", "turn", "role", "text", (F.col("before") + F.col("rank")).alias("place"))


def ordered_digests(lines: DataFrame, keys: list[str], order: str, line: str, separator: str) -> DataFrame:
    """SHA-256 (``sha256``, lowercase hex) of each key's lines, joined by ``separator`` in ascending ``order``.

    The hash needs a key's lines one after the other. They pass through one task as a sorted stream that Spark can
    spill; only the state of the hash is kept. Keys must not be null; null lines count as empty.
    """
    joint = separator.encode()
    kinds = {f.name: f.dataType for f in lines.schema}
    schema = T.StructType([T.StructField(k, kinds[k]) for k in keys] + [T.StructField("sha256", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(i).to_pylist() for i in range(len(keys) + 1)), strict=True):
                if key == current:
                    digest.update(joint)
                else:
                    done += [(*current, digest.hexdigest())] if digest else []
                    current, digest = key, hashlib.sha256()
                digest.update((text or "").encode())
            yield rows(done)
        if digest:
            yield rows([(*current, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema=arrow)

    arrow = pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in schema])
    ordered = lines.select(*keys, line, order).repartition(*keys).sortWithinPartitions(*keys, order)
    return ordered.mapInArrow(digests, schema)


_ARROW = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string()}
