"""Secrets, open and encoded. All credentials here are made up for the test."""

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
import zlib
from urllib.parse import quote

from fieldaudit.llm.secrets import masked, secret_report, secrets_in, without_secrets

KEY = "password=hunter2hunter2"


def brute(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(
        r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text)
        if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [sum(k == i for _, k, _ in spans) for i in range(3)], ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_open_secrets_match_brute_force(spark):
    rng = random.Random(9)
    parts = ["token", "ToKen", "toKen", "api_key", "APIKEY", " = ", ":", '"', "'", "=", "abcdefgh", "abc", "AKIA", "A1B2C3D4E5F6", "0123456789abcdef", " ", "é", "😀", "."]
    texts = [None, "", "token = " + "f" * 40, "a" * 50000, "%" * 100, "\\u12", "&#99999999;"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, spans int")
    for r in secret_report(docs).collect():
        counts, spans = brute(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == counts and r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(r.spans.split(","))


def test_layers_are_unwrapped_to_the_original_place():
    b64 = lambda b: base64.b64encode(b).decode()
    layers = {"url": quote(KEY, safe="").replace("p", "%70"), "unicode": "".join(f"\\u{ord(c):04x}" for c in KEY), "base64": b64(KEY.encode()),
              "twice": b64(b64(KEY.encode()).encode()), "gzip": b64(gzip.compress(KEY.encode() * 3)), "mixed": quote(b64(f"x {KEY} y".encode()), safe="").replace("c", "%63")}
    for name, hidden in layers.items():
        text = f"Öäh see {hidden} there"
        base, found = secrets_in(text)
        assert not base and found and found[0][1] == 0, name
        assert 8 <= found[0][0] and found[-1][2] <= 8 + len(hidden), name
        assert "hunter2" not in masked(text) and masked(text).startswith("Öäh see ") and masked(text).endswith(" there")
    assert secrets_in(f"a {layers['url']} b")[1] == [(2, 0, 2 + len(layers["url"]))]


def test_equal_encoded_secrets_are_found_at_every_place():
    hidden = [base64.b64encode(KEY.encode()).decode(), base64.b64encode(gzip.compress(KEY.encode())).decode()]
    for one in hidden:
        text = f"{one} and %41 {one}, {base64.b64encode(one.encode()).decode()}"
        assert len(secrets_in(text)[1]) == 3
        assert masked(text).count("[secret]") == 3 and one[:20] not in masked(text)


def test_base64_of_any_bytes_and_over_line_breaks():
    def wrapped(data, width=76, end="\n"):
        one = base64.b64encode(data).decode()
        return end.join(one[i:i + width] for i in range(0, len(one), width))

    odd = [b"\xef\xbb\xbf", "\u00a0".encode(), b"\0", b"\f", b"\xff\xfe\x80"]  # made-up text with bytes that don't print or aren't UTF-8
    hidden = [wrapped(before + KEY.encode() + after) for before in odd for after in (b"", b" \xff")]
    hidden += [wrapped(b"x" * n + b" " + KEY.encode() + b" " + b"y" * 90, width, end) for n in range(30, 60) for width, end in ((76, "\n"), (64, "\r\n"), (17, "\n  "))]
    noise = random.Random(5).randbytes(300).hex()[:599]
    hidden += [wrapped(gzip.compress(f"{noise} {KEY}".encode())), base64.b64encode(b"token=hunter22").decode().rstrip("=")]
    for one in hidden:
        for text in (f"see {one}", f'Key\n{one}\nThe rest "{one}"'):
            found = secrets_in(text)[1]
            places = [text.index(one) + i * (text.rindex(one) - text.index(one)) for i in range(text.count(one))]
            assert all(any(p <= a < b <= p + len(one) for a, kind, b in found if kind == 0) for p in places), text
            assert all(any(p <= a < b <= p + len(one) for p in places) for a, _, b in found), text
            assert not secrets_in(masked(text, "*"))[1]


def test_compressed_secrets_are_found_anywhere():
    b64, key = lambda b: base64.b64encode(b).decode(), KEY.encode()
    hidden = {"path": "https://h.io/d/" + b64(gzip.compress(key)), "prefix": "v1-" + b64(zlib.compress(key)), "inside": b64(b"made up bytes" + gzip.compress(key) + b"and more"),
              "twice": b64(gzip.compress(zlib.compress(key))), "in turn": b64(gzip.compress(b64(gzip.compress(key)).encode()))}
    for name, one in hidden.items():
        text = f"Öäh see {one} there"
        found = secrets_in(text)[1]
        assert found and all(8 <= a < b <= 8 + len(one) for a, _, b in found), name
        assert not secrets_in(masked(text))[1], name


def test_large_compressed_text_stays_small_in_memory():
    text = base64.b64encode(zlib.compress(b"a b " * 60_000_000 + KEY.encode(), 9)).decode()
    tracemalloc.start()
    assert secrets_in(text)[1]
    assert tracemalloc.get_traced_memory()[1] < 900 << 20
    tracemalloc.stop()


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, f"a {KEY} b", 25, "s"), (2, None, None, None), (3, "", 0, "s"), (3, "", 0, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, source string")
    out = without_secrets(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "a [secret] b", 12, "s"), *rows[1:]], key=repr)
    assert secret_report(docs.limit(0)).count() == 0
