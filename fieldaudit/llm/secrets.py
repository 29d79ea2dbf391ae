"""Secrets in texts, also under layers of encoding.

A worklist holds the text and everything decoded from it. Each layer is scanned, then searched for URL
escapes, character escapes, Base64 runs and, among decoded bytes, compressed data. What they hold joins the
list unless the same text was seen at the same place before. Findings in a layer are reported at the place in
the original text they came from. Layers are decoded one at a time, and large ones in pieces.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "api")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,5});|&#([0-9]{1,6});")
# Base64 characters, also over line breaks as long as the next line has nothing else but what closes a quotation.
BASE64 = re.compile(r"""(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{19}|[A-Za-z0-9+/_-]++[\x20\t]*+[\r\n])[A-Za-z0-9+/_-]++
    (?:[\x20\t]*+(?:\r\n?|\n)[\x20\t]*+[A-Za-z0-9+/_-]++(?==*+[\x20\t]*+(?:[\r\n"'`<>)\]},;]|\Z)))*+""", re.VERBOSE)
SHORTEST = 19  # characters of an encoded name of five letters, a sign and a value of eight
COMPRESSED = re.compile("\x1f\x8b\x08|x[\x01^\x9c\xda]")  # as bytes read one to a character
REPORT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
PIECE, OVERLAP = 8 << 20, 1 << 16


class Layer(NamedTuple):
    """A text, where the source of each character begins and ends in the original, and whether characters are decoded bytes."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    is_bytes: bool = False


def _scan(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of the secrets written openly in ``text``."""
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text))
    if _longest_word(text) >= 32:
        yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


def _longest_word(text: str) -> int:
    return max(map(len, text.split()), default=0)


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The layer with every match of an escape pattern decoded, if there is one."""
    text, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new = decode(m)
        text += [layer.text[at:m.start()], new]
        step = (m.end() - m.start()) / max(1, len(new))
        i = np.arange(len(new))
        starts += [layer.starts[at:m.start()], layer.starts[m.start() + (i * step).astype(int)]]
        ends += [layer.ends[at:m.start()], layer.ends[np.minimum(m.end(), m.start() + ((i + 1) * step + 0.999).astype(int)) - 1]]
        at = m.end()
    if at:
        yield Layer("".join([*text, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _character(m: re.Match) -> str:
    code = int(m[4]) if m[4] else int(m[1] or m[2] or m[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def _inflated(data: bytes) -> Iterator[tuple[bytes, int]]:
    """What compressed data holds, in parts, each with the number of bytes read so far; damaged data up to the damage."""
    reader, at, step = zlib.decompressobj(47), 0, 1024
    while at < len(data) and not reader.eof:
        before = reader.copy()
        try:
            new = reader.decompress(data[at:at + step])
        except zlib.error:
            if step == 1:
                return
            reader, step = before, 1
            continue
        at += step
        yield new, min(at, len(data)) - len(reader.unused_data)


def _from_compressed(layer: Layer, at: int) -> Iterator[Layer]:
    """What the compressed data at ``at`` holds, in overlapping pieces; all of it comes from the whole of the data."""
    size, read = 1 << 12, 0
    while True:  # take in more bytes only while the data goes on
        data = layer.text[at:at + size].encode("latin-1")
        read = max((n for _, n in _inflated(data)), default=0)
        if read < len(data) or at + size >= len(layer.text):
            break
        size *= 4
    if read:
        place = layer.starts[at], layer.ends[at + read - 1]
        held = bytearray()
        for new, _ in _inflated(data):
            held += new
            if len(held) > PIECE:
                yield _all_from(place, held)
                del held[:-OVERLAP]
        yield _all_from(place, held)


def _all_from(place: tuple[int, int], data: bytearray) -> Layer:
    return Layer(data.decode("latin-1"), np.broadcast_to(place[0], len(data)), np.broadcast_to(place[1], len(data)), True)


def _from_base64(layer: Layer, places: np.ndarray, firsts: Sequence[int]) -> Iterator[Layer]:
    """Contents of the Base64 characters at ``places``, read from each of ``firsts``.

    Secrets and escapes are ASCII, so bytes become one character each, whatever the encoding of the rest.
    """
    run = layer.text[places[0]:places[-1] + 1]
    run = run if len(run) == len(places) else "".join(run.split())
    run = run.translate({45: 43, 95: 47})
    for first in firsts:
        part = run[first:len(run) - ((len(run) - first) % 4 == 1)]
        inner = base64.b64decode(part + "=" * (-len(part) % 4)).decode("latin-1")
        i = np.arange(len(inner))
        yield Layer(inner, layer.starts[places[first + i * 4 // 3]], layer.ends[places[first + ((i + 1) * 4 + 2) // 3 - 1]], True)


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    text = layer.text
    if layer.is_bytes:
        for m in COMPRESSED.finditer(text):
            yield from _from_compressed(layer, m.start())
    if "%" in text:
        yield from _replaced(layer, PERCENT, lambda m: bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace"))
    if "\\" in text or "&#" in text:
        yield from _replaced(layer, ESCAPE, _character)
    for m in BASE64.finditer(text):
        if m.end() - m.start() < SHORTEST:
            continue
        lines = [np.arange(m.start() + w.start(), m.start() + w.end()) for w in re.finditer(r"[^\s]+", m[0])]
        places = np.concatenate(lines)
        # Words may stand before the encoded text, so it can begin at any of four characters.
        yield from _from_base64(layer, places, range(min(4, len(places))))
        for line in lines if len(lines) > 1 else ():
            if len(line) >= SHORTEST:
                yield from _from_base64(layer, line, [0])


def secrets_in(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Start, kind and end of the open secrets, and of all secrets with those found in decoded layers."""
    base = sorted(_scan(text))
    places = np.arange(len(text) + 1)
    hidden, seen = {}, {(hash(text), 0, len(text))}
    work = [_unwrapped(Layer(text, places[:-1], places[1:]))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text:
            key = (hash(layer.text), int(layer.starts[0]), int(layer.ends[-1]))
            if key not in seen:
                seen.add(key)
                work.append(_unwrapped(layer))
                for a, kind, b in _scan(layer.text):  # a line alone may hold only the beginning of a secret
                    place = int(layer.starts[a]), kind
                    hidden[place] = max(hidden.get(place, 0), int(layer.ends[b - 1]))
    return base, sorted({*base, *((a, kind, b) for (a, kind), b in hidden.items())})


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def _report(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base, found = secrets_in(text or "")
        kinds = [kind for _, kind, _ in base]
        rows.append((*map(kinds.count, range(3)), hashlib.sha256(_written(base).encode()).hexdigest(), _written(found)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text.

    Returns ``doc_id``, ``n_assign`` (named values), ``n_access`` (access key ids), ``n_hex`` (long hexadecimal
    strings), ``base_sha256`` (digest of these as ``kind:start:end``, comma-joined) and ``spans``, the same
    list with what decoded layers hide. Places are code points, ends exclusive. Null texts are empty,
    repeated rows stay, and other columns are ignored.
    """
    return docs.select("doc_id", F.pandas_udf(_report, REPORT)("text").alias("found")).select("doc_id", "found.*")


def masked(text: str | None, mask: str = "[secret]") -> str | None:
    """``text`` with every secret, encoded ones too, replaced by ``mask``."""
    if not text:
        return text
    out, at = [], 0
    for a, _, b in secrets_in(text)[1]:
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join([*out, text[at:]]) if at else text


def _mask(texts: pd.Series) -> pd.Series:
    return texts.map(masked, na_action="ignore")


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with the secrets in ``text`` masked and ``n_chars`` (if there) counted anew."""
    masked_docs = docs.withColumn("text", F.pandas_udf(_mask, "string")("text"))
    return masked_docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked_docs
