"""Benchmark decontamination by winnowed fingerprints.

Long passages shared with benchmark items are found through the smallest shingle hash of every window:
a shared run of words of the window's length always shares such a hash. Hits are then extended and
compared word by word.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.llm import wordhash

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
SHINGLE = 7


@dataclass
class PassageIndex:
    """Windows of some benchmark items, and the fingerprints by which documents meet them."""

    size: int
    windows: dict[bytes, list[int]] = field(default_factory=lambda: defaultdict(list))
    items: list[str] = field(default_factory=list)
    prints: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[str, str]], size: int) -> PassageIndex:
        index, prints = cls(size), defaultdict(list)
        for item, text in rows:
            words = WORDS.findall(text.encode("utf-8", "surrogatepass").lower())
            if not words:
                continue
            n, number = min(size, len(words)), len(index.items)
            index.items.append(item)
            for key in {b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)}:
                index.windows[key].append(number)
            data = np.frombuffer(b" ".join(words), np.uint8)
            _, _, hashes, _ = wordhash.words(data, np.array([0, len(data)]))
            prints[n].append(cls.chosen(hashes, n, size)[1])
        index.windows = dict(index.windows)
        index.prints = {n: np.unique(np.concatenate(v)) for n, v in prints.items()}
        return index

    @staticmethod
    def chosen(hashes: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and values of the fingerprints that runs of ``n`` words are looked up by."""
        if n < size or size <= SHINGLE:
            values = wordhash.shingles(hashes, n)
            return np.arange(len(values)), values
        values = wordhash.shingles(hashes, SHINGLE)
        at = wordhash.winnowed(values, size - SHINGLE + 1)
        return at, values[at]

    def candidates(self, hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """For each window length, the word positions where a window may overlap a benchmark passage."""
        out = []
        for n, known in self.prints.items():
            at, values = self.chosen(hashes, n, self.size)
            slot = np.minimum(np.searchsorted(known, values), len(known) - 1)
            out.append((n, at[known[slot] == values]))
        return out

    def hits(self, words: list[bytes], found: list[tuple[int, np.ndarray]]) -> tuple[set[int], set[int]]:
        """Words covered by benchmark windows, and the items these belong to, compared exactly."""
        covered, items = set(), set()
        for n, at in found:
            back = n - SHINGLE if n == self.size and n > SHINGLE else 0
            for s in {s for p in at.tolist() for s in range(max(0, p - back), min(p, len(words) - n) + 1)}:
                if own := self.windows.get(b" ".join(words[s:s + n])):
                    covered.update(range(s, s + n))
                    items.update(own)
        return covered, items


FOUND = pa.struct([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
FOUND_TYPE = "n_words long, hit_words array<int>, items array<string>"


def _scan(spark: SparkSession, text: Column, before: Column, index: PassageIndex) -> Column:
    """What was found ``before``, with the word positions and items of one more part of the benchmark."""
    shared = spark.sparkContext.broadcast(index)

    def of_texts(texts: pa.Array, before: pa.Array) -> pa.Array:
        index, parts = shared.value, []
        for row, end, data, offsets in wordhash.text_slices(texts):
            done = before.slice(row, end - row)
            starts, ends, hashes, first = wordhash.words(data, offsets)
            hit, items = done.field("hit_words").to_pylist(), done.field("items").to_pylist()
            found = index.candidates(hashes)
            owner = [np.searchsorted(first, at, "right") - 1 for _, at in found]
            for r in np.unique(np.concatenate(owner)) if owner else ():
                a, b = first[r], first[r + 1]
                words = [data[s:e].tobytes().lower() for s, e in zip(starts[a:b], ends[a:b])]
                covered, own = index.hits(words, [(n, at[of == r] - a) for (n, at), of in zip(found, owner)])
                hit[r] = sorted(covered.union(hit[r]))
                items[r] = items[r] + [index.items[i] for i in own]
            columns = [pa.array(np.diff(first)), pa.array(hit, FOUND[1].type), pa.array(items, FOUND[2].type)]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(FOUND)))
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    return F.arrow_udf(of_texts, FOUND_TYPE)(text, before)


def _overlap(text: Column, benchmark: DataFrame, window: int, part_bytes: int) -> Column:
    """Words of the text, positions of those in benchmark passages, and the items these belong to."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    found = F.struct(F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<int>)").alias("hit_words"), F.expr("cast(array() as array<string>)").alias("items"))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = _scan(benchmark.sparkSession, text, found, PassageIndex.of([tuple(r) for r in own.collect()], window))
    return found


def _contaminated(found: Column, one_in: int) -> Column:
    n_hit = F.size(found["hit_words"])
    return (n_hit > 0) & (n_hit.cast("long") * one_in >= found["n_words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, part_bytes: int = 2 << 20) -> DataFrame:
    """How much of every document lies in passages of ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside occurrences of a window), ``n_items``,
    ``items_sha256`` (of the sorted item ids) and ``contaminated`` (hits, and at least one in ``one_in``
    words). The benchmark is sent to the tasks in parts of at most about ``part_bytes`` of text, each held
    against all documents, so a benchmark of any size works. Null texts have no words, repeated items count
    once per id, items without an id are named by the empty string, and other columns are ignored.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _overlap(F.col("text"), benchmark, window, part_bytes).alias("found"))
    ids = F.array_sort(F.array_distinct("found.items"))
    return found.select("doc_id", "found.n_words", F.size("found.hit_words").cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), _contaminated(F.col("found"), one_in).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, part_bytes: int = 2 << 20) -> DataFrame:
    """The documents that are not contaminated, see ``benchmark_overlap``, unchanged.

    Each row is judged by its text alone, with or without an id. Null texts stay, and so do repeated rows.
    """
    return docs.filter(~_contaminated(_overlap(F.col("text"), benchmark, window, part_bytes), one_in))
