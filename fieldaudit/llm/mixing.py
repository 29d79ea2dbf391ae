"""Mixing sources to target weights with proportionate-fair scheduling.

Documents of a source are shuffled and cut into blocks. In an ideal mix all sources flow at once, each at the
rate of its weight until it runs out; a source owes its k-th block (from 0) after the slot where k blocks of it
have flowed, and before the slot where k + 1 have. Serving the earliest deadline among the released blocks
keeps every source less than one block away from its share at every point of the mix.

Sources of equal weight and size are scheduled as one group and take turns in the group's slots. That adds less
than a turn to the group's own distance, so the bound holds for every source, however many there are.
"""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldaudit.llm.storage import stored

OTHER = "(other)"
CLOSE = 1e-6  # slots closer than this to a whole number are that number
PART = 1 << 22


def fair_order(weights: Sequence[float], blocks: Sequence[int]) -> array:
    """For every slot of the mix, the place in ``weights`` of the one it belongs to."""
    by_end = sorted(range(len(blocks)), key=lambda i: blocks[i] / weights[i])
    ends = [blocks[i] / weights[i] for i in by_end]
    gone = [0, *accumulate(blocks[i] for i in by_end)]
    rates = [*accumulate((weights[i] for i in reversed(by_end)), initial=0.0)][::-1]

    def flowed(time: float) -> float:
        n = bisect_right(ends, time)
        return gone[n] + time * rates[n]

    order, taken = array("i"), [0] * len(blocks)
    waiting, ready = [(0, i) for i, n in enumerate(blocks) if n], []
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil(flowed((taken[i] + 1) / weights[i]) - CLOSE), i))
        _, i = heapq.heappop(ready)
        order.append(i)
        taken[i] += 1
        if taken[i] < blocks[i]:
            heapq.heappush(waiting, (math.floor(flowed(taken[i] / weights[i]) + CLOSE), i))
    return order


def fair_slots(weights: dict[str, float], blocks: dict[str, int] | None = None) -> dict[str, list[int]]:
    """Slots of every source; without ``blocks``, whole-numbered weights say how many each has."""
    blocks = weights if blocks is None else blocks
    slots = {name: [] for name in weights}
    names = list(weights)
    for slot, i in enumerate(fair_order([weights[n] for n in names], [blocks[n] for n in names])):
        slots[names[i]].append(slot)
    return slots


def _targets(sources: DataFrame, weights: dict[str, float] | None, temperature: float = 2.0) -> Column:
    """Weight of every source: as given, or its size to the power of one over ``temperature``, which lifts small ones."""
    if not weights:
        return F.pow(F.col("mix_size").cast("double"), F.lit(1 / temperature))
    named = F.col("mix_source").isin(list(weights))
    rest = sources.filter(~named).agg(F.sum("mix_size")).first()[0] or 1
    given = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (name, float(w))])
    return F.when(named, given[F.col("mix_source")]).otherwise(F.col("mix_size") * F.lit(min(weights.values()) / rest))


def _offsets(counts: DataFrame, key: str, bucket: str) -> DataFrame:
    """``counts`` of hash buckets, with the ``mix_offset`` at which each bucket's numbers begin within its ``key``."""
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("mix_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))


def _slots(spark: SparkSession, order: array) -> DataFrame:
    """The schedule as a table: slot of every turn (from 0) of every group."""
    group = np.frombuffer(order, dtype=np.int32)
    slot = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    turn = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = pa.table({"mix_group": group[slot], "mix_turn": turn, "mix_slot": slot})
    return reduce(DataFrame.union, [stored(spark.createDataFrame(whole.slice(at, PART))) for at in range(0, len(group), PART)])


def _turns(sources: DataFrame, groups: DataFrame, bucket_docs: int) -> DataFrame:
    """Each source's group, the group's number of members, and the source's place among them."""
    order = F.xxhash64("mix_source")
    members = sources.join(F.broadcast(groups), ["mix_weight", "mix_size"])
    members = members.withColumn("mix_part", F.pmod(order, F.floor(F.col("mix_members") / bucket_docs) + 1))
    offsets = _offsets(members.groupBy("mix_group", "mix_part").count(), "mix_group", "mix_part").drop("count")
    within = Window.partitionBy("mix_group", "mix_part").orderBy(order, "mix_source")
    return (members.withColumn("mix_member", F.row_number().over(within) - 1).join(offsets, ["mix_group", "mix_part"])
            .select("mix_source", "mix_group", "mix_members", (F.col("mix_member") + F.col("mix_offset")).alias("mix_member")))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = 16, seed: int = 1, bucket_docs: int = 1000,
          schedule_blocks: int = 1 << 20) -> DataFrame:
    """Every row of ``docs`` once, with its place in the mix.

    Adds ``mix_source``, ``mix_block`` (number within the source), ``mix_slot`` (place of the block in the mix)
    and ``mix_position`` (order of the rows; unique, with gaps after short last blocks); columns of these names
    are replaced. ``weights`` gives the target share of each source, above zero; by default the row counts are
    tempered. Sources that ``weights`` leaves out share its smallest weight by their row counts. Rows without a
    source are one source, ``(other)``. A source that runs out leaves the mix, and the others keep their
    proportions. Rows are shuffled by ``doc_id`` and ``seed``, so repeated runs agree.

    Blocks have ``block_docs`` rows, or more where there would be over ``schedule_blocks`` of them: the mix is then
    scheduled in steps of a millionth of its length, and the schedule doesn't grow with the table.

    Numbers within a source come from counts of hash buckets that grow in number with the table, so no task
    sorts a whole source.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_source", "mix_block", "mix_slot", "mix_position")
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    total = docs.count()
    block_docs = max(block_docs, -(-total // schedule_blocks))
    bucket = F.pmod(order, F.lit(total // bucket_docs + 1))
    source = F.coalesce(F.col("source").cast("string"), F.lit(OTHER))
    counts = stored(docs.select(source.alias("mix_source"), bucket.alias("mix_bucket")).groupBy("mix_source", "mix_bucket").count())
    sources = counts.groupBy("mix_source").agg(F.sum("count").alias("mix_size"))
    sources = stored(sources.withColumn("mix_weight", _targets(sources, weights)))
    groups = sources.groupBy("mix_weight", "mix_size").agg(F.count("*").alias("mix_members")).orderBy("mix_weight", "mix_size").toArrow()
    if not groups.num_rows:
        return docs.selectExpr("*", "'' mix_source", "0L mix_block", "0L mix_slot", "0L mix_position")
    rows = groups.to_pylist()
    slots = _slots(spark, fair_order([r["mix_weight"] * r["mix_members"] for r in rows],
                                     [-(-r["mix_size"] // block_docs) * r["mix_members"] for r in rows]))
    numbered_groups = spark.createDataFrame(groups.append_column("mix_group", pa.array(range(len(rows)), pa.int32())))

    first = F.floor(F.col("mix_offset") / block_docs)
    last = F.floor((F.col("mix_offset") + F.col("count") - 1) / block_docs)
    blocks = (_offsets(counts, "mix_source", "mix_bucket").join(_turns(sources, numbered_groups, bucket_docs), "mix_source")
              .withColumn("mix_block", F.explode(F.sequence(first, last)))
              .withColumn("mix_turn", F.col("mix_block") * F.col("mix_members") + F.col("mix_member")))
    places = stored(blocks.join(slots, ["mix_group", "mix_turn"]).groupBy("mix_source", "mix_bucket", "mix_offset")
                    .agg(F.sort_array(F.collect_list("mix_slot")).alias("mix_slots")))

    within = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_order", "mix_id")
    out = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("mix_id"), source.alias("mix_source"), order.alias("mix_order"), bucket.alias("mix_bucket"))
    out = (out.withColumn("mix_row", F.row_number().over(within)).join(places, ["mix_source", "mix_bucket"])
           .withColumn("mix_row", F.col("mix_row") - 1 + F.col("mix_offset"))
           .withColumn("mix_block", F.floor(F.col("mix_row") / block_docs))
           .withColumn("mix_slot", F.get("mix_slots", (F.col("mix_block") - first).cast("int"))))
    return out.select("row.*", "mix_source", "mix_block", "mix_slot", (F.col("mix_slot") * block_docs + F.col("mix_row") % block_docs).alias("mix_position"))
