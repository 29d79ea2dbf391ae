"""SimHash near-duplicate groups.

Every text becomes a 64-bit fingerprint of its word shingles. Fingerprints that differ in few bits
are linked, and linked documents form a group named after its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.components import component_labels
from fieldaudit.llm.storage import stored

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: a bit is set when over half of the shingle hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, at = b" ".join(words), 0
    starts = [0]
    for w in words:
        at += len(w) + 1
        starts.append(at)
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[k:])], np.uint64)
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row's whole ``text``."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def finer_masks(fixed: int, max_distance: int) -> list[int]:
    """Bit masks extending ``fixed`` so that any two fingerprints equal on ``fixed`` and within
    ``max_distance`` bits of each other agree on at least one of them.

    The free bits are cut into twice as many blocks as bits may differ; half of the blocks stay untouched.
    """
    free = [b for b in range(64) if not fixed >> b & 1]
    blocks = [sum(1 << b for b in free[i::2 * max_distance]) for i in range(2 * max_distance)]
    return sorted({fixed | sum(chosen) for chosen in combinations(blocks, max_distance)})


def links(nodes: DataFrame, max_distance: int = 3, dense: int = 1000) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``nodes`` holds distinct values in column ``fingerprint``. Fingerprints meet on equal blocks and are
    then compared. A bucket of over ``dense`` members is not compared but cut again on its free bits,
    until no free bits are left, so crowded groups cost more keys instead of all their pairs.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    spread = lambda masks: F.explode(F.array(*[F.lit(signed(m)) for m in masks]))
    members = nodes.select("fingerprint", spread(finer_masks(0, max_distance)).alias("mask"))
    found = []
    while True:
        members = stored(members.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        crowded = stored(members.groupBy("mask", "block").count().filter(F.col("count") > dense).select("mask", "block"))
        masks = [r.mask for r in crowded.select("mask").distinct().collect() if r.mask != -1]
        calm = members.join(crowded, ["mask", "block"], "left_anti") if masks else members
        other = calm.withColumnRenamed("fingerprint", "other")
        near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
        found.append(calm.join(other, (calm.mask == other.mask) & (calm.block == other.block)
                               & (F.col("fingerprint") < F.col("other")) & near)
                     .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))
        if not masks:
            break
        finer = F.create_map(*[x for m in masks for x in (F.lit(m), F.array(*[
            F.lit(signed(s)) for s in finer_masks(m % (1 << 64), max_distance)]))])
        members = (members.join(crowded, ["mask", "block"], "left_semi")
                   .select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).distinct())
    return reduce(DataFrame.unionAll, found)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable
    over links of at most ``max_distance`` differing bits. Null, empty and blank texts share fingerprint
    zero. Rows without an id keep their fingerprint and take the smallest id of their group, if any.
    Repeated rows stay; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(links(nodes.select("fingerprint"), max_distance))
    linked = nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("label", F.coalesce("label", "fingerprint"))
    lowest = stored(linked.groupBy("label").agg(F.min("first_id").alias("component_id")))
    member = stored(linked.join(lowest, "label").select("fingerprint", "component_id"))
    return prints.join(member, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents that are the first of their near-duplicate group; rows without an id all stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    later = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
