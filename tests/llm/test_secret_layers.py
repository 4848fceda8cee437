"""Secrets inside encodings that are long, joined or nested. All credentials are made up for the tests."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib

import pytest

from cartscope.llm import secret_scan

SECRET = "password=hunter2hunter2"
NOTE = secret_scan.REDACTED
PACKERS = (gzip.compress, bz2.compress, lzma.compress, zlib.compress)


def encoded(data):
    return base64.b64encode(data).decode()


def prose(size, seed=1):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randint(0, 10**6)}," for _ in range(size // 11))


def found(hidden):
    return secret_scan.redacted(f"see {hidden} there") == f"see {NOTE} there"


def plain_base_spans(text):
    """Each kind by its pattern alone."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(*m.span(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return spans + [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_base_spans_against_plain_patterns():
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "ABCD1234", "EFGH5678WXYZ", "deadbeef", "0123456789abcdef" * 2, "é", "ſecret", "\n", ".", "short"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert secret_scan.all_spans(text)[0] == plain_base_spans(text)


@pytest.mark.parametrize("pack", PACKERS)
def test_streams_with_several_members(pack):
    if pack is not zlib.compress:
        assert found(encoded(pack(b"first member. ") + pack(SECRET.encode())))
        assert found(encoded(pack(prose(3 << 20).encode()) + pack(SECRET.encode())))
    assert found(encoded(pack(SECRET.encode())))


def test_large_nested_layers():
    noise = random.Random(2).randbytes(5 << 18)
    for pack in PACKERS:
        inner = pack(encoded(noise).encode() + b" " + SECRET.encode())
        assert len(inner) > secret_scan.UNPACK_STEP
        assert found(encoded(gzip.compress(inner)))


def test_stretches_across_steps():
    hidden = encoded((prose(9000, 3) + " " + SECRET + " " + prose(9000, 4)).encode())
    wrapped = "\r\n  ".join(hidden[i : i + 76] for i in range(0, len(hidden), 76))
    for shift in range(4):
        for stretch in (hidden, wrapped):
            before = prose(secret_scan.UNPACK_STEP - 12000)
            text = before + "." * (shift + 1) + "\n" + stretch + " end. " + prose(5000)
            assert found(encoded(gzip.compress(text.encode())))


def test_base64_behind_paths_and_names():
    packed = encoded(gzip.compress(SECRET.encode()))
    for hidden in (encoded(SECRET.encode()), packed, base64.urlsafe_b64encode(("~~~??? " + SECRET).encode()).decode()):
        for before in ("https://a.example/", "key_", "a/b/", "some-long-name-", "x/"):
            assert secret_scan.redacted(f"see {before}{hidden} there") == f"see {before}{NOTE} there"
    assert secret_scan.redacted(f"/files/{encoded(b'token=abcdefgh1234')}/edit") == f"/files/{NOTE}/edit"
    address = "https://a.example/articles/how-to-cook-the-best_pasta/2024/page-12"
    assert secret_scan.redacted(address) == address


def test_more_escapes():
    for escape in ("\\u{%x}", "&#%d;", "&#x%X;", "\\U%08x"):
        hidden = "".join(escape % ord(c) for c in SECRET)
        assert found(hidden)
        assert found(SECRET.replace("=", escape % ord("=")))
    assert found("password&equals;hunter2hunter2") and secret_scan.redacted("a &unknown; &amp; b") == "a &unknown; &amp; b"
    assert secret_scan.redacted("\\u{ffffff} and &#9999999; stay") == "\\u{ffffff} and &#9999999; stay"
