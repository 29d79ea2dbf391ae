"""Main text of pages: accuracy on unseen layouts, and exact texts of pages made up for the test."""

import random
import time

import numpy as np

from fieldaudit.llm.page_text import HIDDEN_UNITS, INPUTS, MARK, Labeller, blocks, layout, padded, page_texts, trained, vectors


def test_blocks_decode_and_join_inline_markup():
    page = "<title>T</title><p>a <b>b</b>&amp;c\n d<br>e<p class='x y'>f<script>var t='</p>';</script>g</p>h<!-- i --><style>p</style> < 3"
    assert [(path, text) for path, text, _ in blocks(page)] == [(("p",), "a b&c d e"), (("p", "x", "y"), "fg"), ((), "h < 3")]


def test_broken_tags_cost_no_text():
    texts = lambda page: [text for _, text, _ in blocks(page)]
    assert texts("<p title=it's>Hello there</p><p>we don't go</p><p>End</p>") == ["Hello there", "we don't go", "End"]
    assert texts('<p class="a>One</p><p>Two</p>') == ["One", "Two"]
    assert texts('<p title="a > b" x = \'<i>\'>One</p><svg a="1"/><p>Two</p><svg><p>x</p></svg>Three') == ["One", "Two", "Three"]
    assert texts("<b>One <div>two</b> three</div> four</b>") == ["One", "two three", "four"]


def test_time_grows_with_the_length_of_broken_pages():
    for page in ("<a " * 350_000, "<div>x" * 150_000, '<p a="' * 170_000, "<b>x" * 100_000 + "<div>y</div>" * 40_000, "<p title=it's>x" * 60_000):
        began = time.time()
        blocks(page)
        assert time.time() - began < 20, page[:20]


def test_unseen_layouts():
    draw, model, wrong, total = random.Random(77), trained(), 0, 0
    for _ in range(200):
        page = blocks(layout(draw))
        x, lengths = padded([vectors([(path, text.lstrip(MARK) or "-", linked) for path, text, linked in page])])
        found = model.scores(x, lengths)[:, 0] > 0
        wrong += sum(f != (text[0] == MARK) for f, (_, text, _) in zip(found, page))
        total += len(page)
    assert wrong < 0.02 * total


def test_gradients_match_differences():
    draw, model = np.random.default_rng(2), Labeller()
    x, lengths = draw.normal(size=(4, 2, INPUTS)).astype(np.float32), np.array([4, 2])
    y = draw.integers(0, 2, (4, 2)).astype(np.float32)
    real = np.arange(4)[:, None] < lengths
    loss = lambda: float((np.logaddexp(0, (1 - 2 * y) * model.scores(x, lengths).astype(float)) * real).sum() / real.sum())
    for w, g in zip([model.out, *model.w], model.learn(x, lengths, y)):
        for at in (0, w.size // 2, w.size - HIDDEN_UNITS):
            kept = w.flat[at]
            w.flat[at] = kept + 0.05
            high = loss()
            w.flat[at] = kept - 0.05
            assert abs((high - loss()) / 0.1 - g.flat[at]) < 2e-3
            w.flat[at] = kept


def test_pages(spark):
    body = "<article><h1>Title here</h1><p>First &eacute; paragraph\n of text.</p><p>Second one.</article>"
    full = f"<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy now!</div>{body}<div class=comments><p>Nice article!</p></div><footer>&copy; us</footer></body></html>"
    rows = [(1, "u", full, "x"), (2, None, None, None), (3, "u", "", "x"), (3, "u", "", "x"), (None, "u", "<nav>Home</nav>", "x")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    text = "Title here\nFirst é paragraph of text.\nSecond one."
    assert sorted(map(tuple, got), key=repr) == sorted([(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0), (None, "u", "", 0)], key=repr)
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
