"""Removal of byte spans that repeat across documents.

Every byte covered by a ``span``-byte string that also starts in a document with a smaller id is
removed. Strings are found with suffix sorting, spread over the cluster in shards:

1. Texts are packed into compressed blocks and stored once.
2. Every ``span``-byte window has an anchor, the smallest shingle hash inside it, so equal windows have
   equal anchors. Shards compare the anchors of all blocks; only text around anchors that occur in
   more than one document goes on.
3. Each shard sorts the suffixes of its pieces and finds equal windows as neighbours that share their
   first ``span`` bytes.
4. Blocks take the answers and cut the covered bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import wordhash
from fieldaudit.llm.storage import stored
from fieldaudit.llm.suffixes import VALUES_EXACT, suffix_order
from fieldaudit.llm.wordhash import BACK, STEP

GRAM = 24
NO_DOC = np.iinfo(np.int64).max
MORE = np.uint64(0xC2B2AE3D27D4EB4F)


def pack(x: np.ndarray) -> bytes:
    return len(x).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(x).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    n = int.from_bytes(data[:8], "little") * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(data[8:], n, codec="zstd", asbytes=True), dtype)


class Windows:
    """The ``span``-byte windows of a block's texts, in runs that share an anchor.

    ``first`` and ``count`` give a run's first window and number of windows, ``doc`` its text, ``key`` its
    anchor and ``content`` the hash of all bytes its windows cover.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, span: int):
        parts, row = [], 0
        while row < len(offsets) - 1:  # a few texts at a time stay in the processor's cache
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (1 << 18), "right")) - 1)
            at = offsets[row]
            first, count, doc, key, content = _runs(data[at:offsets[end]], offsets[row:end + 1] - at, span)
            parts.append((first + at, count, doc + row, key, content))
            row = end
        self.first, self.count, self.doc, self.key, self.content = (np.concatenate(x) for x in zip(*parts))


def _runs(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    if len(data) < span:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    m = len(data) - GRAM + 1
    eight = eight_bytes(data)
    gram = wordhash.mix(eight[:m] * STEP ^ eight[8:8 + m] * BACK ^ (eight[16:16 + m] + STEP) * MORE)
    place = np.uint64(m.bit_length())
    keyed = (gram >> place << place) | np.arange(m, dtype=np.uint64)
    anchor = (wordhash.running(keyed, span - GRAM + 1, np.minimum) & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    inside = np.diff(offsets) >= span  # windows that would leave their text don't count
    doc = np.flatnonzero(inside)
    new = np.zeros(len(anchor) + 1, bool)
    new[1:-1] = anchor[1:] != anchor[:-1]
    stop = offsets[1:][inside] - span + 1
    new[offsets[:-1][inside]] = True
    new[stop] = True
    edge = np.flatnonzero(new)
    own = np.searchsorted(stop, edge[:-1], "right")
    own = np.minimum(own, len(doc) - 1)
    real = (edge[:-1] >= offsets[:-1][inside][own]) & (edge[:-1] < stop[own]) if len(doc) else np.zeros(len(edge) - 1, bool)
    first, count = edge[:-1][real], np.diff(edge)[real]
    # anchors are minima: hash them anew, so that shards stay even
    key = wordhash.mix(gram[anchor[first]] + STEP)
    return first, count, doc[own[real]] if len(doc) else first, key, content_hash(data, first, first + count + span - 1)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(15, np.uint8)])
    out = np.empty(len(data), np.uint64)
    for r in range(min(8, len(data))):
        part = out[r::8]
        part[:] = np.frombuffer(padded, "<u8", len(part), r)
    return out


def content_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES_EXACT[data] * wordhash.powers(STEP, len(data)), out=total[1:])
    return wordhash.mix((total[end] - total[start]) * wordhash.powers(BACK, len(data) + 1)[start]) + (end - start).astype(np.uint64)


def shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def split_sorted(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array, with its slice."""
    at = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield int(shard[a]), slice(a, b)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Consecutive rows packed together: ids, offsets and compressed UTF-8 bytes."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, end, data, offsets in wordhash.text_slices(batch.column(1), block_bytes):
                yield pa.RecordBatch.from_pydict({"block": [number], "size": [len(data)], "ids": [pack(batch.column(0)[row:end].to_numpy(zero_copy_only=False))],
                                                  "offsets": [pack(offsets)], "data": [pack(data)]})
                number += 1

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(of_batches, "block long, size long, ids binary, offsets binary, data binary")


class Block:
    """One stored block and the selection of its runs that every step repeats."""

    def __init__(self, row: dict, span: int):
        self.number, self.ids = row["block"], unpack(row["ids"], np.int64)
        self.offsets, self.data = unpack(row["offsets"], np.int64), unpack(row["data"], np.uint8)
        self.span, self.runs = span, Windows(unpack(row["data"], np.uint8), self.offsets, span)

    def anchors(self, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """By shard: the distinct anchors' lower halves, whether several documents have them, and the number of contents."""
        runs = self.runs
        order = np.lexsort((runs.content, runs.key))
        key, content, doc = runs.key[order], runs.content[order], self.ids[runs.doc[order]]
        new = np.diff(key, prepend=~key[:1]) != 0
        at = np.flatnonzero(new)
        if not len(at):
            return
        other = np.logical_or.reduceat(doc != np.repeat(doc[at], np.diff(at, append=len(key))), at)
        contents = np.add.reduceat(new | (np.diff(content, prepend=~content[:1]) != 0), at, dtype=np.int64)
        for shard, part in split_sorted(shards_of(key[at], shards)):
            yield shard, key[at][part].astype(np.uint32), other[part], np.minimum(contents[part], 255).astype(np.uint8)

    def pieces(self, flags: list[dict], shards: int) -> tuple[np.ndarray, ...]:
        """Runs whose anchor is shared: run number, first window, window count, id, key, content; sorted by shard, key, content and id."""
        runs, state = self.runs, np.zeros(len(self.runs.key), np.uint8)
        order = np.argsort(runs.key, kind="stable")
        distinct = np.cumsum(np.diff(runs.key[order], prepend=~runs.key[order][:1]) != 0) - 1
        per_key = np.zeros(distinct[-1] + 1 if len(distinct) else 0, np.uint8)
        at, sizes = 0, {f["shard"]: f for f in flags}
        keys = runs.key[order][np.flatnonzero(np.diff(distinct, prepend=-1))]
        for shard, part in split_sorted(shards_of(keys, shards)):
            if shard in sizes:
                per_key[part] = unpack(sizes[shard]["flags"], np.uint8)
        state[order] = per_key[distinct]
        plain, busy = np.flatnonzero(state == 1), np.flatnonzero(state == 2)
        each = np.repeat(busy, runs.count[busy])  # windows of crowded anchors go one by one, spread by their own content
        step = np.arange(len(each)) - np.repeat(np.cumsum(runs.count[busy]) - runs.count[busy], runs.count[busy])
        own = content_hash(self.data, runs.first[each] + step, runs.first[each] + step + self.span)
        run = np.concatenate([plain, each])
        first, count = np.concatenate([runs.first[plain], runs.first[each] + step]), np.concatenate([runs.count[plain], np.ones(len(each), np.int64)])
        key, content = np.concatenate([runs.key[plain], own]), np.concatenate([runs.content[plain], own])
        doc = self.ids[runs.doc[run]]
        order = np.lexsort((doc, content, key))
        return first[order], count[order], doc[order], key[order], content[order]


def _first_of(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's key columns change."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _compare_anchors(shard: pa.Table, crowd: int) -> pa.Table:
    """Flag each block's anchors: 1 for those that several documents have, 2 where very many contents surround them."""
    rows = shard.to_pylist()
    tags = [np.cumsum(unpack(r["tags"], np.uint32), dtype=np.uint32) for r in rows]
    known, place = np.unique(np.concatenate(tags), return_inverse=True)
    blocks = np.bincount(place)
    several = np.bincount(place, np.concatenate([unpack(r["several"], np.uint8) for r in rows])) > 0
    contents = np.bincount(place, np.concatenate([unpack(r["contents"], np.uint8) for r in rows]))
    flag = np.where(several | (blocks > 1), np.where(contents > crowd, 2, 1), 0).astype(np.uint8)
    out = [(r["block"], r["shard"], pack(f)) for r, f in zip(rows, np.split(flag[place], np.cumsum([len(t) for t in tags])[:-1])) if f.any()]
    return pa.table({"block": pa.array([o[0] for o in out], pa.int64()), "shard": pa.array([o[1] for o in out], pa.int64()),
                     "flags": pa.array([o[2] for o in out], pa.binary())})


def _compare_windows(shard: pa.Table, span: int) -> pa.Table:
    """For each piece of each block, which of its windows start in a document with a smaller id, anywhere."""
    rows = shard.to_pylist()
    tag = np.concatenate([np.cumsum(unpack(r["tags"], np.uint32), dtype=np.uint32) for r in rows])
    doc, count = (np.concatenate([unpack(r[c], t) for r in rows]) for c, t in (("docs", np.int64), ("counts", np.int32)))
    text = np.concatenate([unpack(r["data"], np.uint8) for r in rows])
    start = np.cumsum(count + span - 1) - (count + span - 1)
    content = content_hash(text, start, start + count + span - 1)
    order = np.lexsort((doc, content, tag))  # equal pieces first become one, of the smallest document
    new = _first_of(tag[order], content[order])
    kept = order[new]
    same = np.zeros(len(order), np.int64)
    same[order] = np.cumsum(new) - 1
    lowest = np.repeat(doc[kept], count[kept])
    at = np.cumsum(count[kept]) - count[kept]
    _, of_tag, pieces = np.unique(tag[kept], return_inverse=True, return_counts=True)
    open_ = np.flatnonzero(pieces[of_tag] > 1)
    if len(open_):  # pieces that differ may still share windows: sort their suffixes
        size = count[kept][open_] + span - 1
        here = np.cumsum(size) - size
        inner = np.arange(size.sum()) - np.repeat(here, size)
        joined = text[np.repeat(start[kept][open_], size) + inner]
        window = np.where(inner < np.repeat(count[kept][open_], size), np.repeat(at[open_], size) + inner, -1)
        suffixes = suffix_order(joined, span)
        suffixes = suffixes[window[suffixes] >= 0]
        group = np.cumsum(~_equal_neighbours(joined, suffixes, span)) - 1
        windows = window[suffixes]
        lowest[windows] = np.minimum.reduceat(lowest[windows], np.flatnonzero(np.diff(group, prepend=-1)))[group]
    shift = np.repeat(at[same] - (np.cumsum(count) - count), count)
    earlier = lowest[np.arange(count.sum()) + shift] < np.repeat(doc, count)
    sizes = [int(unpack(r["counts"], np.int32).sum()) for r in rows]
    return pa.table({"block": pa.array([r["block"] for r in rows], pa.int64()), "shard": pa.array([r["shard"] for r in rows], pa.int64()),
                     "found": pa.array([pack(x.astype(np.uint8)) for x in np.split(earlier, np.cumsum(sizes)[:-1])], pa.binary())})


def _equal_neighbours(text: np.ndarray, suffixes: np.ndarray, span: int) -> np.ndarray:
    """Whether each suffix shares its first ``span`` bytes with the one before it."""
    eight, equal = eight_bytes(text), np.zeros(len(suffixes), bool)
    at = np.arange(1, len(suffixes))
    for depth in [*range(0, span - 8, 8), span - 8]:
        at = at[eight[suffixes[at] + depth] == eight[suffixes[at - 1] + depth]]
    equal[at] = True
    return equal


def repeated_spans(docs: DataFrame, span: int = 50, block_bytes: int = 8 << 20, shard_bytes: int = 4 << 20, crowd: int = 500,
                   keep_bytes: bool = False) -> DataFrame:
    """Cut every byte covered by a ``span``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and,
    if asked for, the ``kept`` bytes. Strings are judged on the input and never cross documents. Null texts
    are empty. Rows that share an id don't remove from each other; those without an id count as last.
    Other columns are ignored. ``span`` is at least 32.
    """
    blocks = stored(_blocks(docs, block_bytes))
    total = blocks.agg(F.sum("size")).first()[0] or 0
    shards = total // shard_bytes + 1
    spread = min(int(shards), 20_000)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch.slice(i, 1).to_pylist()[0], span)
                out = [(block.number, s, pack(np.diff(t, prepend=np.uint32(0))), pack(o.astype(np.uint8)), pack(c)) for s, t, o, c in block.anchors(shards)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["block", "shard", "tags", "several", "contents"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, span)
                first, count, doc, key, content = block.pieces(row["flags"], shards)
                one = np.flatnonzero(_first_of(key, content))
                out = []
                for shard, part in split_sorted(shards_of(key[one], shards)):
                    pick = one[part]
                    size = count[pick] + span - 1
                    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    out.append((block.number, shard, pack(np.diff(key[pick].astype(np.uint32), prepend=np.uint32(0))), pack(doc[pick]),
                                pack(count[pick].astype(np.int32)), pack(block.data[np.repeat(first[pick], size) + inner])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["block", "shard", "tags", "docs", "counts", "data"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield _cut(Block(row, span), row["flags"] or [], row["found"] or [], shards, span, keep_bytes)

    tags = blocks.mapInArrow(anchors, "block long, shard long, tags binary, several binary, contents binary")
    flags = (tags.repartition(spread, "shard").groupBy("shard")
             .applyInArrow(lambda t: _compare_anchors(t, crowd), "block long, shard long, flags binary"))
    flags = stored(flags.groupBy("block").agg(F.collect_list(F.struct("shard", "flags")).alias("flags")))
    found = (blocks.join(flags, "block").mapInArrow(pieces, "block long, shard long, tags binary, docs binary, counts binary, data binary")
             .repartition(spread, "shard").groupBy("shard").applyInArrow(lambda t: _compare_windows(t, span), "block long, shard long, found binary"))
    found = stored(found.groupBy("block").agg(F.collect_list(F.struct("shard", "found")).alias("found")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    return blocks.join(flags.join(found, "block"), "block", "left").mapInArrow(cut, schema)


def _cut(block: Block, flags: list[dict], found: list[dict], shards: int, span: int, keep_bytes: bool) -> pa.RecordBatch:
    """Cover the windows that were found, and measure and digest what is left of each text."""
    n, edge = len(block.data), np.zeros(len(block.data) + 1, np.int32)
    if found:
        first, count, doc, key, content = block.pieces(flags, shards)
        new = _first_of(key, content)
        one = np.flatnonzero(new)
        answers = {f["shard"]: f["found"] for f in found}
        earlier = np.concatenate([unpack(answers[s], np.uint8) for s, _ in split_sorted(shards_of(key[one], shards))])
        same = np.cumsum(new) - 1
        at = (np.cumsum(count[one]) - count[one])[same]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hit = (earlier[np.repeat(at, count) + inner] > 0) | np.repeat(doc > doc[one][same], count)
        window = (np.repeat(first, count) + inner)[hit]
        edge += np.bincount(window, minlength=n + 1).astype(np.int32) - np.bincount(window + span, minlength=n + 1).astype(np.int32)
    covered = np.cumsum(edge[:-1]) > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    inside = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[inside] = covered[inside]
    removed, spans = (np.concatenate([[0], np.cumsum(x)])[block.offsets] for x in (covered, begins))
    kept = block.data[~covered].tobytes()
    at = (block.offsets - removed).tolist()
    texts = [kept[a:b] for a, b in zip(at, at[1:])]
    ids = pa.array(block.ids, mask=block.ids == NO_DOC)
    columns = {"doc_id": ids, "n_bytes": np.diff(block.offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans),
               "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts]} | ({"kept": texts} if keep_bytes else {})
    return pa.RecordBatch.from_pydict(columns)
