import gzip
import io

from ferry.functions import text


def lines(data: bytes, enc="utf-8", chunk=None, gz=False):
    stream = io.BytesIO(gzip.compress(data) if gz else data)
    if chunk:
        old = text.CHUNK
        text.CHUNK = chunk
        try:
            return list(text.iter_lines(text.iter_chunks(stream, gz), enc))
        finally:
            text.CHUNK = old
    return list(text.iter_lines(text.iter_chunks(stream, gz), enc))


def test_mixed_line_ends_and_blank_lines():
    assert lines(b"a\nb\r\nc\rd") == ["a", "b", "c", "d"]
    assert lines(b"a\n\nb\n") == ["a", "", "b"]
    assert lines(b"\n") == [""]
    assert lines(b"") == []


def test_crlf_split_across_chunks():
    for size in range(1, 8):
        assert lines(b"ab\r\ncd\r\r\nx", chunk=size) == ["ab", "cd", "", "x"]


def test_bom_and_bad_bytes():
    assert lines(b"\xef\xbb\xbfhi\n") == ["hi"]
    assert lines(b"a\xffb") == ["a�b"]


def test_latin1_and_utf16():
    assert lines("é\n".encode("latin-1"), "ISO-8859-1") == ["é"]
    assert lines(b"\xff\xfe" + "x\ny".encode("utf-16-le"), "UTF-16") == ["x", "y"]
    assert lines("x\r\ny".encode("utf-16-be"), "UTF-16") == ["x", "y"]
    assert lines(b"\x00a\x00", "UTF-16") == ["a�"]


def test_gzip_members():
    data = gzip.compress(b"a\n") + gzip.compress(b"b\n")
    stream = io.BytesIO(data)
    assert list(text.iter_lines(text.iter_chunks(stream, True))) == ["a", "b"]


def test_encode_replacing():
    assert text.encode_replacing("a€é", "ISO-8859-1") == b"a?\xe9"
