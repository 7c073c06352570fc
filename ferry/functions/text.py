"""Worker-side text helpers: streaming decode, line splitting and encoding.

Line rules used across the library: LF, CR and CRLF each end a line and are
stripped; blank lines and an unterminated last line are kept; an empty input
gives no lines.  A leading byte-order mark is dropped, undecodable bytes become
U+FFFD, and names ending in ``.gz`` are gunzipped (all members).
"""

from __future__ import annotations

import codecs
import gzip
import re
from collections.abc import Iterator

CHUNK = 8 << 20  # bytes read per call

_BREAK = re.compile(r"\r\n|\r|\n")


def canonical_encoding(name: str | None) -> str:
    if name is None or name.strip() == "":
        return "utf-8"
    n = name.strip().lower().replace("_", "-")
    aliases = {
        "utf8": "utf-8",
        "latin1": "iso-8859-1",
        "latin-1": "iso-8859-1",
        "iso8859-1": "iso-8859-1",
        "utf16": "utf-16",
    }
    return aliases.get(n, n)


class _Utf16Decoder:
    """UTF-16 whose byte order comes from a leading BOM (dropped); big-endian
    without one."""

    def __init__(self):
        self._head = b""
        self._dec = None

    def decode(self, data: bytes, final: bool = False) -> str:
        if self._dec is None:
            self._head += data
            if len(self._head) < 2 and not final:
                return ""
            head = self._head
            self._head = b""
            if head[:2] == b"\xff\xfe":
                enc, head = "utf-16-le", head[2:]
            elif head[:2] == b"\xfe\xff":
                enc, head = "utf-16-be", head[2:]
            else:
                enc = "utf-16-be"
            self._dec = codecs.getincrementaldecoder(enc)(errors="replace")
            data = head
        return self._dec.decode(data, final)


def _decoder(encoding: str):
    enc = canonical_encoding(encoding)
    if enc == "utf-16":
        return _Utf16Decoder()
    return codecs.getincrementaldecoder(enc)(errors="replace")


def iter_chunks(stream, gunzip: bool) -> Iterator[bytes]:
    if gunzip:
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while True:
        b = stream.read(CHUNK)
        if not b:
            break
        yield b


def line_start(f, at: int) -> int:
    """Where the first line that begins at byte ``at`` or later begins; the size of the file if none does."""
    size = f.size()
    if at <= 0 or at >= size:
        return max(0, min(at, size))
    f.seek(at - 1)  # if that byte ends a line, the next one begins at `at`
    place = at - 1
    while chunk := f.read(64 << 10):
        ends = [i for i in (chunk.find(b"\n"), chunk.find(b"\r")) if i >= 0]
        if ends:
            place += min(ends)
            return place + (2 if f.read_at(2, place) == b"\r\n" else 1)
        place += len(chunk)
    return size


def range_chunks(f, low: int, high: int) -> Iterator[bytes]:
    """The bytes of all lines that begin from ``low`` to before ``high``.

    Neighbouring ranges share no line and leave none out.  Only for encodings
    in which the bytes of CR and LF stand for nothing else."""
    at, end = line_start(f, low), line_start(f, high)
    f.seek(at)
    while at < end and (chunk := f.read(min(CHUNK, end - at))):
        at += len(chunk)
        yield chunk


def count_lines(chunks: Iterator[bytes]) -> int:
    """Number of lines in the bytes, by the rules above."""
    n, last = 0, b"\n"
    for chunk in chunks:
        n += chunk.count(b"\n") + chunk.count(b"\r") - chunk.count(b"\r\n") - (last == b"\r" and chunk[:1] == b"\n")
        last = chunk[-1:]
    return n + (last not in (b"\r", b"\n"))


def iter_lines(chunks: Iterator[bytes], encoding: str = "utf-8",
               strip_bom: bool = True) -> Iterator[str]:
    """Decode byte chunks and yield lines, in constant memory per line."""
    dec = _decoder(encoding)
    carry = ""
    first = True
    for chunk in chunks:
        text = dec.decode(chunk, False)
        if not text:
            continue
        if first:
            first = False
            if strip_bom and text.startswith("\ufeff"):
                text = text[1:]
        text = carry + text
        # hold back a trailing CR: it may be the first half of CRLF
        hold = text.endswith("\r")
        body = text[:-1] if hold else text
        parts = _BREAK.split(body)
        carry = parts.pop()
        if hold:
            carry += "\r"
        yield from parts
    text = dec.decode(b"", True)
    if first and strip_bom and text.startswith("\ufeff"):
        text = text[1:]
    text = carry + text
    if text:
        parts = _BREAK.split(text)
        last = parts.pop()
        yield from parts
        if last:
            yield last


def split_lines(text: str) -> list[str]:
    """Split a decoded text by the line rules above."""
    if not text:
        return []
    parts = _BREAK.split(text)
    if parts[-1] == "":
        parts.pop()
    return parts


def encode_replacing(text: str, encoding: str) -> bytes:
    """Encode, turning every character the charset lacks into one '?'."""
    enc = canonical_encoding(encoding)
    return text.encode(enc, errors="replace")
