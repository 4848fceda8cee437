"""Secret scan that looks through encodings.

Every text is scanned as it is. Stretches that look encoded (URL escapes,
Unicode escapes, character references, base64, hexadecimal dumps, compressed bytes inside them) are
unwrapped and put on a worklist as new layers, which are scanned and unwrapped
in turn until nothing new comes out. A layer seen before at the same place is
not followed again. What is found in a layer is reported at the place in the original text
that the layer came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartscope.llm.common import map_columns, share_code, whole_text
from cartscope.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16
REDACTED = "[secret removed]"

# Escapes of URLs and of program text, and stretches long enough to be base64 with a secret inside.
URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\(?:u\{([0-9A-Fa-f]{1,6})\}|u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2})|U([0-9A-Fa-f]{8}))")
HTML_ESCAPE = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The next line of a wrapped stretch, and the least width at which encoders wrap.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
LEAST_WIDTH = 40
NOT_BLANK = re.compile(r"\S+")
# What base64 may follow in a path or a name, though it may also be part of it; and how much of it shows whether it is text.
SEPARATOR = re.compile("[/_-]")
HEAD = 24
# First bytes of zlib/gzip, bzip2 and xz streams.
_PACKED = ((b"\x1f\x8b", lambda: zlib.decompressobj(47)), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor), (b"\x78", lambda: zlib.decompressobj(47)))
_MAGIC = tuple(magic for magic, _ in _PACKED)
# A compressed layer is unpacked in steps of this size, so a small text cannot fill the memory. A step begins with the last
# characters of the one before it, and with all of an encoded stretch that reaches into them.
UNPACK_STEP, OVERLAP = 1 << 20, 4096
STRETCH_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-%\\"

Span = tuple[int, int, str]
Place = Callable[[int, int], tuple[int, int]]  # from offsets in a layer to those in the text around it
Layer = tuple[str, Place]


def plain_spans(text: str) -> list[Span]:
    """Secrets visible in ``text`` itself, as (start, end, kind)."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def unpacked(data: bytes) -> Iterator[str]:
    """The text in ``data``, through any compression around it, in overlapping parts if it is large.

    Text may begin like a compressed stream, so it is also read as it is.
    """
    yield from _texts_in(lambda: iter([data]))
    with suppress(UnicodeDecodeError):
        yield data.decode("utf-8")


def _texts_in(parts: Callable[[], Iterator[bytes]]) -> Iterator[str]:
    """Texts of the compressed stream that comes in ``parts``, and of those packed inside it."""
    start = next(parts(), b"")
    for magic, opener in _PACKED:
        if start.startswith(magic):
            inner = lambda opener=opener, magic=magic: _decompressed(parts(), opener, magic)
            yield from _texts_in(inner)
            text = b""
            for part in inner():
                text += part
                if len(text) >= UNPACK_STEP:
                    yield text.decode("utf-8", "replace")
                    text = text[_next_step(text) :]
            if text:
                yield text.decode("utf-8", "replace")


def _decompressed(parts: Iterator[bytes], opener: Callable, magic: bytes) -> Iterator[bytes]:
    """A compressed stream of one or several members, step by step, as far as it can be read."""
    stream, fresh = opener(), True
    with suppress(zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
        for rest in parts:
            while rest or not fresh:
                if stream.eof:
                    rest = stream.unused_data + rest if fresh else stream.unused_data
                    if not rest.startswith(magic):
                        return
                    stream = opener()
                out = stream.decompress(rest, UNPACK_STEP)
                if out:
                    yield out
                rest = getattr(stream, "unconsumed_tail", b"")
                # More may come out without new input.
                fresh = not stream.eof and not rest and (getattr(stream, "needs_input", True) and len(out) < UNPACK_STEP)
                if stream.eof and not stream.unused_data:
                    fresh = True
                    break


def _next_step(text: bytes) -> int:
    """Where the next part has to begin so that no secret or encoded stretch is cut."""
    at = len(text) - OVERLAP
    while at > 0:
        start = len(text[:at].rstrip(STRETCH_BYTES))
        before = text[:start].rstrip(b" \t")
        if start == at or not before.endswith(b"\n"):
            return start
        at = len(before.rstrip(b"\r\n"))  # the stretch may be wrapped over lines
    return 0


def url_characters(escapes: str) -> Iterator[tuple[str, int]]:
    """Characters that a run of URL escapes stands for, each with the length of its escapes."""
    for char in unquote_to_bytes(escapes).decode("utf-8", "surrogateescape"):
        stray = "\udc80" <= char <= "\udcff"  # a byte that belongs to no character
        yield ("\ufffd", 3) if stray else (char, 3 * len(char.encode()))


def unicode_characters(escape: str) -> Iterator[tuple[str, int]]:
    """The character that a Unicode escape stands for, with the escape's length."""
    code = int(escape[2:].strip("{}"), 16)
    yield chr(code) if code <= 0x10FFFF else "\ufffd", len(escape)


def html_characters(escape: str) -> Iterator[tuple[str, int]]:
    """What a character reference stands for, with its length; unknown names stand for themselves."""
    for i, char in enumerate(html.unescape(escape)):
        yield char, 0 if i else len(escape)


def unescaped(text: str, escapes: re.Pattern, characters: Callable[[str], Iterator[tuple[str, int]]]) -> Layer:
    """``text`` with its escapes decoded, and where each part of it stands in ``text``."""
    # Pieces are either text without escapes or one decoded character; by piece, where it begins here and there.
    pieces, here, there, at, length = [], [], [], 0, 0

    def add(piece: str, size: int) -> None:
        nonlocal at, length
        pieces.append(piece)
        here.append(length)
        there.append((at, size))
        at, length = at + size, length + len(piece)

    for m in escapes.finditer(text):
        if m.start() > at:
            add(text[at : m.start()], m.start() - at)
        for char, size in characters(m[0]):
            add(char, size)
    if at < len(text):
        add(text[at:], len(text) - at)

    def place(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(here, start) - 1, bisect_right(here, end - 1) - 1
        begin, size = there[last]
        past = end - here[last]  # characters of the last piece that belong to the part
        return there[first][0] + start - here[first], begin + (size if past == len(pieces[last]) else past)

    return "".join(pieces), place


def whole(start: int, end: int) -> Place:
    """For layers whose parts have no place of their own."""
    return lambda _start, _end: (start, end)


def layers_of(text: str) -> Iterator[Layer]:
    """What ``text`` holds in encoded form: decoded text, and a function from its offsets to those in ``text``."""
    if URL_ESCAPES.search(text):
        yield unescaped(text, URL_ESCAPES, url_characters)
        for m in NOT_BLANK.finditer(text):
            if URL_ESCAPES.search(m[0]):
                data = unquote_to_bytes(m[0].encode("utf-8", "replace"))
                if data.startswith(_MAGIC) and not _is_text(data):
                    yield from ((t, whole(*m.span())) for t in unpacked(data))
    if UNICODE_ESCAPE.search(text):
        yield unescaped(text, UNICODE_ESCAPE, unicode_characters)
    if "&" in text and HTML_ESCAPE.search(text):
        yield unescaped(text, HTML_ESCAPE, html_characters)
    joined = 0  # end of the last wrapped stretch
    for m in BASE64.finditer(text):
        if m.start() < joined:
            continue
        for stretch, end in wrapped(text, m):
            if layers := list(decoded(stretch)):
                yield from ((t, whole(m.start(), end)) for t in layers)
                joined = end
                break
        else:
            yield from parts_of(m)


def parts_of(stretch: re.Match) -> Iterator[Layer]:
    """Base64 that begins behind a slash, dash or underscore of a stretch, such as the last part of an address.

    These characters may be base64 themselves, so each is tried; a few bytes
    show whether text or a compressed stream begins there. It may end before
    the stretch does.
    """
    body, first = stretch[0], stretch.start()
    for m in SEPARATOR.finditer(body):
        start, size = m.end(), HEAD
        data = _bytes_of(body[start : start + size])
        if data.startswith(_MAGIC):
            whole_data = _bytes_of(body[start:])
            yield from ((text, whole(first + start, stretch.end())) for text in _texts_in(lambda data=whole_data: iter([data])))
        # Only as much is decoded as there is text, so a long stretch of other bytes costs little.
        while len(text := _valid_start(data)) >= 8 and len(text.encode()) > len(data) - 4 and start + size < len(body):
            size *= 4
            data = _bytes_of(body[start : start + size])
        if len(text) >= 8:
            used = len(text.encode())
            yield text, whole(first + start, stretch.end() if used == len(data) else first + start - (-used * 4 // 3))


def wrapped(text: str, first: re.Match) -> Iterator[tuple[str, int]]:
    """The stretch that begins with ``first``, joined over line ends, and its end; the longest reading comes first.

    Encoders break lines at a fixed width, so all lines but the last are as
    long as the first. The last may also be text that merely follows.
    """
    lines, end, width = [first[0]], first.end(), len(first[0])
    if width >= LEAST_WIDTH and width % 4 == 0:
        while m := NEXT_LINE.match(text, end):
            if len(m[1]) == width and not lines[-1].endswith("="):
                lines.append(m[1])
                end = m.end()
                continue
            if len(m[1]) < width and not lines[-1].endswith("=") and (len(m[1]) % 4 == 0 or text[m.end() : m.end() + 1] in ("", "\r", "\n")):
                yield "".join([*lines, m[1]]), m.end()
            break
    yield "".join(lines), end
    if len(lines) > 1:
        yield first[0], first.end()


def _bytes_of(stretch: str) -> bytes:
    """Bytes that so much of a stretch of base64 stands for as has whole bytes."""
    stretch = stretch.rstrip("=").replace("-", "+").replace("_", "/")
    stretch = stretch[: len(stretch) - (len(stretch) % 4 == 1)]
    return base64.b64decode(stretch + "=" * (-len(stretch) % 4))


def _valid_start(data: bytes) -> str:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError as error:
        return data[: error.start].decode("utf-8")


def _is_text(data: bytes) -> bool:
    try:
        return bool(data.decode("utf-8"))
    except UnicodeDecodeError:
        return False


def decoded(stretch: str) -> Iterator[str]:
    """Texts that a stretch of base64 or hexadecimal digits may stand for."""
    body = stretch.rstrip("=")
    if body.isalpha() and (body.islower() or body.istitle()):
        return  # a long word
    with_padding = body.replace("-", "+").replace("_", "/")
    with_padding += "=" * (-len(body) % 4)
    try:
        data = base64.b64decode(with_padding, validate=True)
    except binascii.Error:
        return
    yield from unpacked(data)
    if len(body) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", body):
        yield from unpacked(bytes.fromhex(body))


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans seen in the text itself, and those with the decoded layers' added.

    A secret inside a layer is reported where it came from: its own characters
    and escapes, or the whole stretch of base64 or compressed bytes around it.
    The number of steps stands in front: ``1-assign`` lay one layer deep. What
    an outer layer already shows at a place is not repeated.
    """
    base = plain_spans(text)
    known, found, seen = set(base), set(base), {(0, len(text), text)}
    work = deque((layer, place, 1) for layer, place in layers_of(text))
    while work:
        layer, place, depth = work.popleft()
        if not layer or (*place(0, len(layer)), layer) in seen:
            continue
        seen.add((*place(0, len(layer)), layer))
        for start, end, kind in plain_spans(layer):
            span = (*place(start, end), kind)
            if span not in known:
                known.add(span)
                found.add((*span[:2], f"{depth}-{kind}"))
        work.extend((inner, _through(place, inner_place), depth + 1) for inner, inner_place in layers_of(layer))
    return base, list(found)


def _through(outer: Place, inner: Place) -> Place:
    return lambda start, end: outer(*inner(start, end))


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` joined by commas, by start, then in the order of :data:`KINDS`."""
    rank = {kind: i for i, kind in enumerate(KINDS)}
    ordered = sorted(spans, key=lambda s: (s[0], rank.get(s[2], len(KINDS)), s[2], s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def redacted(text: str) -> str:
    """``text`` with every stretch that holds a secret replaced by a fixed note."""
    out, at = [], 0
    for start, end, _ in sorted(all_spans(text)[1]):
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _scan_all():
    def work(ids, texts):
        rows = []
        for doc_id, text in zip(ids, texts):
            base, every = all_spans(text)
            kinds = [kind for _, _, kind in base]
            sha = hashlib.sha256(listed(base).encode()).hexdigest()
            rows.append((doc_id, *map(kinds.count, KINDS), sha, listed(every)))
        return zip(*rows) if rows else [[]] * 6

    return work


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets per document: ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    The counts and the digest cover what the text shows as it is; ``spans``
    also lists what its decoded layers hold. Offsets are code points, ends
    exclusive. A missing text is scanned as an empty one; repeated rows give
    repeated results; an empty table gives an empty result.
    """
    picked = docs.select(F.col(id_column).cast("long"), whole_text(text_column))
    return map_columns(picked, _scan_all, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


@F.pandas_udf(T.StringType())
def _redact(texts: pd.Series) -> pd.Series:
    return texts.map(redacted, na_action="ignore")


def without_secrets(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with secrets cut out of the text and its length column brought up to date.

    A missing text stays missing.
    """
    share_code(docs.sparkSession)
    clean = docs.withColumn(text_column, _redact(F.col(text_column).cast("string")))
    if length_column in docs.columns:
        clean = clean.withColumn(length_column, F.char_length(text_column).cast(docs.schema[length_column].dataType))
    return clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_table(spark, data_dir, "documents"))
