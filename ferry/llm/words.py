"""Words of many texts at once, as 64-bit numbers, with numpy.

A word is a run of bytes other than space and 0x09-0x0D.  Texts arrive as an
Arrow string or binary array; every word becomes one unsigned 64-bit hash, so
that n-grams, sets and counts are array work instead of Python loops.  Equal
words have equal hashes; two different ones meet with probability 2**-64.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPAN = 1 << 18
#: Powers of an odd number and of its inverse modulo 2**64, one for each place in a span of bytes.
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_SPAN + 1, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_SPAN + 1, pow(_BASE, -1, 2**64), np.uint64))
_BYTES = np.random.Generator(np.random.PCG64(20260302)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Stands for the end of a text wherever a model counts it as a token.
END = np.uint64(0x5851F42D4C957F2D)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch in text order: text i owns words first[i] to first[i + 1]."""

    data: np.ndarray    # all bytes of the batch
    offsets: np.ndarray  # text i owns bytes offsets[i] to offsets[i + 1]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary array; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split every text into words and hash them; `lower` folds A-Z first."""
    data, offsets = buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    joined = cut[inside[cut] & inside[cut + 1]]  # a word ends and another starts where two texts touch
    places = np.flatnonzero(edge)
    if len(joined):
        places = np.sort(np.concatenate([places, joined, joined]), kind="stable")
    starts, ends = places[0::2], places[1::2]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; spans are sorted, not empty and don't overlap.

    One running sum over all bytes gives the polynomial hash of any span, so
    the cost does not depend on how many spans there are.
    """
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _SPAN, "right"))
        if j == i:  # one word longer than a whole span
            digest = hashlib.blake2b(data[base:int(ends[i])].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        stop = int(ends[j - 1])
        run = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(_BYTES[data[base:stop]] * _POWERS[:stop - base], out=run[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (run[b] - run[a]) * _INVERSES[a]
        i = j
    return mix(out ^ mix((ends - starts).astype(np.uint64)))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n neighbours (len(hashes) - n + 1 of them), text borders ignored."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def pack(numbers: np.ndarray) -> bytes:
    """Store integers byte plane by byte plane: small numbers leave whole planes of zeros, which compress to nothing."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(blob: bytes) -> np.ndarray:
    """The unsigned 64-bit integers that `pack` stored."""
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).reshape(-1).view("<u8")


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
