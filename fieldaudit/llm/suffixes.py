"""Suffix sorting of byte strings by induced sorting.

The leftmost smaller suffixes ("turning points") are sorted first; all others follow from them by
induction: scanning suffixes in order and queueing each one's predecessor under its first byte. The
queues pop in byte order, hold suffix numbers only, and move to disk when they outgrow memory.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from fieldaudit.llm.wordhash import BACK, STEP, VALUES, powers


class ByteQueues:
    """One first-in-first-out queue of suffix numbers per first byte, spilled to a temporary file.

    ``held`` suffixes at most stay in memory; the file vanishes with the object.
    """

    def __init__(self, held: int = 1 << 24):
        self.chunks: dict[int, list] = defaultdict(list)
        self.held, self.size, self.file = held, 0, None

    def push(self, first_bytes: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(first_bytes, kind="stable")
        suffixes, ends = suffixes[order], np.cumsum(np.bincount(first_bytes, minlength=1))
        for byte in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
            self.chunks[byte].append(suffixes[ends[byte - 1] if byte else 0:ends[byte]])
        self.size += len(suffixes)
        if self.size > self.held:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile(prefix="suffixes-")
        self.file.seek(0, 2)
        for chunks in self.chunks.values():
            for i, chunk in enumerate(chunks):
                if isinstance(chunk, np.ndarray):
                    chunks[i] = (self.file.tell(), len(chunk))
                    self.file.write(np.ascontiguousarray(chunk, np.int32).tobytes())
        self.size = 0

    def scan(self, byte: int) -> Iterator[np.ndarray]:
        """The queue's suffixes in order, in runs of chunks, including those pushed meanwhile."""
        done = 0
        while done < len(self.chunks[byte]):
            run, size = [], 0
            for chunk in self.chunks[byte][done:]:
                if run and size + (len(chunk) if isinstance(chunk, np.ndarray) else chunk[1]) > self.held:
                    break
                run.append(self._load(chunk))
                size += len(run[-1])
            done += len(run)
            yield np.concatenate(run)

    def _load(self, chunk) -> np.ndarray:
        if isinstance(chunk, np.ndarray):
            return chunk
        self.file.seek(chunk[0])
        return np.frombuffer(self.file.read(4 * chunk[1]), np.int32)

    def all(self, byte: int) -> np.ndarray:
        return np.concatenate([*self.scan(byte), np.zeros(0, np.int32)])


def _induce(text: np.ndarray, wanted: np.ndarray, known: ByteQueues, rising: bool, held: int) -> ByteQueues:
    """Queue the predecessors that are ``wanted``, scanning first bytes upwards or downwards.

    In each byte the induced suffixes come first, then the ``known`` ones; when falling, queues run backwards.
    """
    found = ByteQueues(held)
    if rising:  # the last suffix follows from the end of the text
        found.push(text[-1:], np.array([len(text) - 1], np.int32))
    for byte in range(256) if rising else range(255, -1, -1):
        for source in (found, known):
            chunks = source.scan(byte) if source is found or rising else iter([source.all(byte)[::-1]])
            for chunk in chunks:
                before = chunk[chunk > 0] - 1
                before = before[wanted[before]]
                if len(before):
                    found.push(text[before], before)
    return found


def _ranks(names: np.ndarray, names_needed: int) -> np.ndarray:
    """Rank the suffixes of a string of names by their first ``names_needed`` names, pairing names recursively."""
    have = 1
    while have < names_needed and names.max(initial=0) + 1 < len(names):
        after = np.zeros(len(names), np.int64)
        after[:-have] = names[have:] + 1
        _, names = np.unique(names * (len(names) + 1) + after, return_inverse=True)
        have *= 2
    return names


def suffix_order(text: np.ndarray, depth: int, held: int = 1 << 24) -> np.ndarray:
    """Suffixes of ``text`` (bytes) in the order of at least their first ``depth`` bytes.

    Suffixes that agree on ``depth`` bytes stand together. ``held`` bounds the suffix numbers that a
    queue keeps in memory.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int32)
    step = np.zeros(n, np.int8)  # 1: the next byte is larger, -1: smaller; equal bytes take what follows them
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    turn = np.flatnonzero(step)
    smaller = np.repeat(step[turn] > 0, np.diff(turn, prepend=-1))
    points = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1

    def induced(seeds: np.ndarray) -> list[np.ndarray]:
        known = ByteQueues(held)
        if len(seeds):
            known.push(text[seeds], seeds)
        larger = _induce(text, ~smaller, known, True, held)
        lesser = _induce(text, smaller, larger, False, held)
        return [part for b in range(256) for part in (larger.all(b), lesser.all(b)[::-1])]

    if len(points) > 1:
        number = np.full(n, -1, np.int32)
        number[points] = np.arange(len(points))
        number = np.concatenate([of[of >= 0] for of in (number[part] for part in induced(points))])
        order, end = points[number], np.append(points[1:] + 1, n)[number]  # a piece reaches to the next point
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(VALUES_EXACT[text] * powers(STEP, n), out=total[1:])
        piece = (total[end] - total[order]) * powers(BACK, n)[order]
        new = np.ones(len(order), np.int64)
        new[1:] = (piece[1:] != piece[:-1]) | (end[1:] - order[1:] != end[:-1] - order[:-1]) | (end[1:] == n) | (end[:-1] == n)
        names = np.zeros(len(points), np.int64)
        names[number] = np.cumsum(new) - 1
        points = points[np.argsort(_ranks(names, depth // 2 + 1), kind="stable")]
    return np.concatenate(induced(points))


VALUES_EXACT = VALUES.copy()
VALUES_EXACT[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1] ^ np.uint64(0x5DEECE66D)
