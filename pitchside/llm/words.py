"""Whole texts as arrays of word hashes.

The operators on words run inside Spark tasks over Arrow batches. This
module cuts a batch into slices of bounded size and hashes every word of a
slice at once, so no Python code runs per word. A word is a maximal run of
bytes other than space and the five ASCII control characters tab to carriage
return; UTF-8 never uses those bytes inside a longer character.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text that are hashed at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20
#: Odd bases of the two polynomial hashes (bytes in a word, words in a run).
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
SAME = np.arange(256, dtype=np.uint8)
#: Lower-cases A to Z and leaves every other byte alone.
LOWER = SAME.copy()
LOWER[65:91] += 32

ASCII_LETTERS = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: First and last characters of scripts that put no spaces between words.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
            (0x2E80, 0x2FDF), (0x3005, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF),
            (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF)]
LETTER, MARK, ALONE = 1, 2, 4


@cache
def _characters() -> np.ndarray:
    """LETTER (or digit), MARK or 0 of each character, and ALONE in unspaced scripts; the last stands for all beyond."""
    kinds = {"L": LETTER, "N": LETTER, "M": MARK}
    found = np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x40000)] + [0], dtype=np.uint8)
    for first, last in UNSPACED:
        part = found[first:last + 1]
        part[part > 0] |= ALONE
    return found


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Which bytes of a UTF-8 text belong to words, and which begin one right after another.

    Words are runs of letters, digits and the marks on them. In scripts without
    spaces each letter is a word.
    """
    inside = ASCII_LETTERS[data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return inside, None
    code = data[lead].astype(np.int32)
    width = 2 + (code >= 0xE0) + (code >= 0xF0)
    code &= 0x7F >> width
    places = [lead]
    for k in range(1, 4):
        more = width > k
        places.append(np.minimum(lead[more] + k, len(data) - 1))
        code[more] = code[more] << 6 | data[places[-1]] & 0x3F
    table = _characters()
    kind = table[np.minimum(code, len(table) - 1)]
    alone = np.zeros(len(data), dtype=bool)
    for k, at in enumerate(places):
        own = kind[width > k]
        inside[at] = own > 0
        alone[at] = own >= ALONE
    if not alone.any():
        return inside, None
    begins = inside & ~alone
    begins[0] = False
    begins[1:] &= alone[:-1]
    begins[lead[kind & MARK > 0]] = False
    begins[lead[kind == LETTER | ALONE]] = True
    return inside, begins


def _powers(base: int) -> np.ndarray:
    steps = np.full(SLICE_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS: dict[str, np.ndarray] = {}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        _POWERS["up"] = _powers(BYTE_BASE)
        _POWERS["down"] = _powers(pow(BYTE_BASE, -1, 1 << 64))
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    up, down = _tables()
    out = np.empty(len(begins), dtype=np.uint64)
    i = 0
    while i < len(begins):
        base = begins[i]
        j = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if j <= i:
            out[i] = xxhash.xxh64_intdigest(data[base:ends[i]].tobytes())
            i += 1
            continue
        part = data[base:ends[j - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[:len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        b = begins[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[b]) * down[b]
        i = j
    return mix(out)


@dataclass
class Slice:
    """Consecutive documents of one Arrow batch and their words."""

    first: int  #: index in the batch of the slice's first document
    bounds: np.ndarray  #: word index at which each document begins, and the end
    begins: np.ndarray  #: byte at which each word begins
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  #: byte at which each document begins, and the end

    @property
    def documents(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """The document (counted in the slice) of each word."""
        return np.repeat(np.arange(self.documents), np.diff(self.bounds))

    def runs(self, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Word index and hash of every run of k words inside one document."""
        h = self.hashes
        n = len(h) - k + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        total = np.full(n, seed, dtype=np.uint64)
        for j in range(k):
            total *= np.uint64(WORD_BASE)
            total += h[j:n + j]
        room = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n] - np.arange(n)
        at = np.flatnonzero(room >= k)
        return at, mix(total[at])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = (np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
               if offsets is not None and offsets.size else np.zeros(len(texts) + 1, dtype=kind))
    return offsets.astype(np.int64), (np.frombuffer(data, dtype=np.uint8) if data is not None
                                      else np.empty(0, dtype=np.uint8))


def slices(texts: pa.Array, table: np.ndarray = SAME,
           is_word: np.ndarray | Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | None]] = IS_WORD) -> Iterator[Slice]:
    """Cut a string column into slices; table maps bytes before they are hashed.

    is_word tells which bytes belong to words: a table, or a function like letters.
    """
    offsets, data = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        own = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if table is not SAME:
            part = table[part]
        inside, more = is_word(part) if callable(is_word) else (is_word[part], None)
        starts, stops = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        if more is not None:
            starts |= more
            stops[:-1] |= inside[:-1] & more[1:]
        cuts = own[:-1][own[:-1] < len(part)]
        starts[cuts] = inside[cuts]
        cuts = cuts[cuts > 0] - 1
        stops[cuts] = inside[cuts]
        begins, ends = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        yield Slice(first, np.searchsorted(begins, own), begins, ends,
                    span_hashes(part, begins, ends), part, own)
        first = last
