"""Main text of web pages, by a recurrent network that labels blocks.

A page is cut into blocks of text. For each block the network sees hashed names of the tags around it
(with classes and ids), hashed words and a few measures; reading the sequence in both directions gives
every block the context of the whole page. The network is small, written in numpy, and trained on layouts
made up from common building blocks of pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = "script|style|noscript|template|svg|math|iframe|object|select|textarea|title|canvas|audio|video"
# Attributes up to the end of the tag. A quotation counts only as a whole value; the pattern never goes back.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?+|[^>=]++)*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b{ATTRIBUTES}(?<=/)>|<({HIDDEN})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
                   rf"|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PATH, WORDS, HIDDEN_UNITS = 192, 48, 12
INPUTS = PATH + WORDS + 5


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks in page order: names of the tags around the text, the text in single spaces, and its characters in links."""
    out, parts, linked = [], [], 0
    # Open tags, each with the different names up to there and whether it lies in a link, and how many there are of each.
    stack, opened = [("", (), False)], Counter()

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((stack[-1][1], text, linked))
        parts, linked = [], 0

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    for m in TOKEN.finditer(html):
        tag = m[3]
        if not tag:
            if not m[1] and (m[0][0] != "<" or m[0] == "<"):
                parts.append(m[0])
                linked += len(m[0]) if stack[-1][2] else 0
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            if opened[tag] and tag not in INLINE:
                while stack[-1][0] != tag:
                    close()
                close()
            elif opened[tag]:
                # An inline tag is closed only within its block.
                at = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag or stack[i][0] not in INLINE)
                for _ in range(len(stack) - at if stack[at][0] == tag else 0):
                    close()
            continue
        if tag not in INLINE:
            ends = CLOSES_ITSELF.get(tag, set()) | {"p"}
            while stack[-1][0] in ends or stack[-1][0] in INLINE and any(opened[t] for t in ends):
                close()
        if tag not in VOID:
            names, (_, path, link) = [], stack[-1]
            if tag not in INLINE:
                names = [tag] + [w for a in NAMES.findall(m[4]) for w in re.findall("[a-z]+", "".join(a).lower())]
            path += tuple(n for n in dict.fromkeys(names) if n not in path)
            stack.append((tag, path, link or tag == "a"))
            opened[tag] += 1
    flush()
    return out


@lru_cache(1 << 16)
def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def vectors(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    out = np.zeros((len(page), INPUTS), np.float32)
    for row, (path, text, linked) in zip(out, page):
        for name in path:
            row[_slot(name, PATH)] = 1
        words = text.split(" ")
        for word in words if len(words) <= 12 else ():  # words tell short notices and buttons; long texts are told by their place
            row[PATH + _slot(word.lower().strip(".,:!?"), WORDS)] = 0.3
        row[-5:] = 1, min(len(words), 60) / 60, linked / max(len(text), linked, 1), len(words) <= 3, text[-1] in ".!?"
    return out


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        draw, h = np.random.default_rng(seed), HIDDEN_UNITS
        self.w = [draw.normal(0, 0.1, (INPUTS + h, 4 * h)).astype(np.float32) for _ in range(2)]
        for w in self.w:
            w[INPUTS - 5, h:2 * h] += 1  # remember by default; the fifth last input is always 1
        self.out = draw.normal(0, 0.1, 2 * h + 1).astype(np.float32)

    def _read(self, w: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step; ``x`` is steps by pages by inputs."""
        steps, pages, size = x.shape
        h = c = np.zeros((pages, HIDDEN_UNITS), np.float32)
        given, states, memory = (x.reshape(-1, size) @ w[:size]).reshape(steps, pages, -1), np.zeros((steps, pages, HIDDEN_UNITS), np.float32), []
        for t in range(steps):
            g = given[t] + h @ w[size:]
            gates, new = 1 / (1 + np.exp(-g[:, :3 * HIDDEN_UNITS])), np.tanh(g[:, 3 * HIDDEN_UNITS:])
            i, f, o = np.split(gates, 3, axis=1)
            memory.append((h, c, i, f, o, new))
            c = f * c + i * new
            h = states[t] = o * np.tanh(c)
        return states, memory

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds of every block being main text; ``x`` is padded after each page's length."""
        back = _turned(x, lengths)
        both = self._read(self.w[0], x)[0], _turned(self._read(self.w[1], back)[0], lengths)
        return np.concatenate(both, axis=2) @ self.out[:-1] + self.out[-1]

    def learn(self, x: np.ndarray, lengths: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss for the two readers and the output."""
        h, sides = HIDDEN_UNITS, (x, _turned(x, lengths))
        read = [self._read(w, s) for w, s in zip(self.w, sides)]
        both = np.concatenate([read[0][0], _turned(read[1][0], lengths)], axis=2)
        real = np.arange(len(x))[:, None] < lengths
        error = (1 / (1 + np.exp(-(both @ self.out[:-1] + self.out[-1]))) - y) * real / real.sum()
        grads = [np.append(np.tensordot(error, both, 2), error.sum())]
        down = error[..., None] * self.out[:-1]
        for w, s, (_, memory), d in zip(self.w, sides, read, (down[..., :h], _turned(down[..., h:], lengths))):
            change, dh, dc = np.zeros((*x.shape[:2], 4 * h), np.float32), 0, 0
            for t in range(len(x) - 1, -1, -1):
                before, c0, i, f, o, new = memory[t]
                bent = np.tanh(f * c0 + i * new)
                dh = dh + d[t]
                dc = dc + dh * o * (1 - bent ** 2)
                change[t] = np.hstack([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new ** 2)])
                dh, dc = change[t] @ w[INPUTS:].T, dc * f
            past = np.stack([m[0] for m in memory])
            grads.append(np.vstack([np.tensordot(s, change, ([0, 1], [0, 1])), np.tensordot(past, change, ([0, 1], [0, 1]))]))
        return grads


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's steps in reverse, padding left in place."""
    t = np.arange(len(x))[:, None]
    return x[np.where(t < lengths, lengths - 1 - t, t), np.arange(x.shape[1])]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), INPUTS), np.float32)
    for i, p in enumerate(pages):
        x[:len(p), i] = p
    return x, lengths


# Names that pages give to the containers of their parts, and short texts found in them.
MAIN = ["article", "main", "div class=content", "div class=post-content", "div class=entry-content", "div class=article-body", "div id=content", "div class=story", "section class=text", "div itemprop=articleBody"]
ASIDE = {
    "nav": ["Home", "About", "Contact", "Products", "Next", "Previous"], "div class=menu": ["Home", "News", "Sport"], "ul class=breadcrumb": ["Home", "Archive"],
    "header": ["My site", "Search", "Menu"], "div class=header": ["Welcome"], "footer": ["All rights reserved.", "Privacy", "Imprint"], "div class=footer": ["Terms of use"],
    "aside": ["Related articles", "Most read"], "div class=sidebar": ["Popular", "Tags"], "div class=related": ["Read more", "You may also like"], "div class=widget": ["Archive"],
    "div class=ad": ["Buy now!", "Advertisement"], "div class=advert": ["Sponsored"], "div class=ads": ["Special offer"], "div class=banner": ["Sale"], "div class=promo": ["Only today"], "div class=sponsored": ["Sponsored"],
    "div class=cookie-notice": ["We use cookies.", "Accept"], "div class=notice": ["Please enable JavaScript."], "div id=consent": ["Accept all"], "div class=popup": ["Close"], "div class=modal": ["Sign in"], "div role=alert": ["This page has moved."],
    "form": ["Name", "E-mail", "Send"], "div class=newsletter": ["Subscribe to our newsletter"], "div class=login": ["Password"], "div class=search": ["Search"], "button": ["Send"],
    "div class=comments": ["Leave a comment", "Reply", "Great article!"], "section id=comments": ["3 comments", "Thanks!"], "div class=comment": ["I agree."], "ol class=comment-list": ["Reply"],
    "div class=share": ["Share", "Tweet"], "div class=social": ["Follow us"], "div class=pagination": ["1", "2"], "div class=hidden": ["Skip to content"], "div class=disqus": ["Reply"],
}
MARK = "␟"


def layout(draw: random.Random) -> str:
    """A made-up page; blocks of its main text begin with ``MARK``."""
    word = lambda: "".join(draw.choice("aeioubcdfglmnprst") for _ in range(draw.randint(1, 10)))
    prose = lambda: (" ".join(word() for _ in range(draw.choice([1, 2, 5, 12, 40, 80]))).capitalize() + draw.choice([".", ".", ".", "", "?"]))

    def box(name: str, inside: str) -> str:
        tag, _, more = name.partition(" ")
        return f"<{tag}{' ' * bool(more)}{more.replace('=', '=' + chr(34)) + chr(34) if more else ''}>{inside}</{tag}>"

    def noise() -> str:
        name = draw.choice(list(ASIDE))
        texts = [draw.choice(ASIDE[name]) if draw.random() < 0.4 else prose() for _ in range(draw.randint(1, 6))]
        wrap = draw.choice(["<p>{}</p>", "<li><a href=x>{}</a></li>", "<div>{}</div>", "<h3>{}</h3>", "<span>{}</span>", "<article><p>{}</p></article>"])
        return box(name, "".join(wrap.format(t) for t in texts))

    def main() -> str:
        parts = [f"<h1>{MARK}{prose()}</h1>"] * (draw.random() < 0.8)
        for _ in range(draw.randint(1, 12)):
            parts.append(draw.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<p><a href=x>{}</a></p>",
                                      "<figure><figcaption>{}</figcaption></figure>"]).format(MARK + prose()))
            parts += [noise()] * (draw.random() < 0.08)
        return box(draw.choice(MAIN[:2] * 4 + MAIN), "".join(parts))

    around = lambda: "".join(noise() for _ in range(draw.randint(0, 4)))
    page = around() + main() + around()
    for _ in range(draw.randint(0, 2)):
        page = box(draw.choice(["div", "div class=page", "div id=wrapper", "div class=container", "section"]), page)
    return f"<html><body>{page}</body></html>"


@lru_cache(1)
def trained(pages: int = 1600, passes: int = 8, seed: int = 1) -> Labeller:
    """A labeller trained on made-up layouts; the same for every call."""
    draw, model = random.Random(seed), Labeller(seed)
    made = sorted((blocks(layout(draw)) for _ in range(pages)), key=len)
    batches = []
    for i in range(0, pages, 32):
        own = made[i:i + 32]
        x, lengths = padded([vectors([(path, text.lstrip(MARK) or "-", linked) for path, text, linked in p]) for p in own])
        y = np.zeros(x.shape[:2], np.float32)
        for k, p in enumerate(own):
            y[:len(p), k] = [text[0] == MARK for _, text, _ in p]
        batches.append((x, lengths, y))
    weights = [model.out, *model.w]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(passes):
        draw.shuffle(batches)
        for batch in batches:
            step += 1
            for w, g, m, v in zip(weights, model.learn(*batch), mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (1 - turn / passes) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: Labeller, cells: int = 4096) -> list[str]:
    """Main text of each page; pages of similar length are read together, ``cells`` blocks at a time."""
    cut = [blocks(p) for p in pages]
    texts, order, at = [""] * len(pages), sorted((i for i, b in enumerate(cut) if b), key=lambda i: len(cut[i])), 0
    while at < len(order):
        end = at + 1
        while end < len(order) and len(cut[order[end]]) * (end + 1 - at) <= cells:
            end += 1
        x, lengths = padded([vectors(cut[i]) for i in order[at:end]])
        for i, odds in zip(order[at:end], model.scores(x, lengths).T):
            texts[i] = "\n".join(text for (_, text, _), odd in zip(cut[i], odds) if odd > 0)
        at = end
    return texts


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one per line, white space inside a block
    reduced to single spaces; empty if there is none) and ``n_chars``. Null pages are empty, repeated rows
    stay, and other columns are ignored.
    """
    model = trained()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                texts = main_texts([h or "" for h in rows.column(2).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(of_batches, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
