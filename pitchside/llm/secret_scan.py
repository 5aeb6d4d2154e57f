"""Secrets in texts, also behind layers of encoding.

A worklist starts with the text itself. Each layer is scanned, then decoded in
every way that applies: URL escapes, Unicode escapes, UTF-16, base64, and
compressed data inside base64. What comes out is a new layer, until nothing new
appears; a layer that was seen before at the same place is not opened again.
Bytes that aren't UTF-8 become one character each: secrets are ASCII, and so are
found in binary data too. Every
layer knows which characters of the original text each of its own came from,
so all spans refer to the original.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pattern, group whose length counts, and least length, by kind of secret.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: The same matches as "hex", found faster: only long runs are of interest.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A base64 run that is wrapped over lines: its lines, those after a long one, and a short first one.
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
LINES_AFTER = re.compile(r"(?:[\x20\t]*\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)+")
LINE_BEFORE = re.compile(r"[A-Za-z0-9+/_-]{1,15}[\x20\t]*\r?\n[\x20\t]*\Z")
#: ASCII text in UTF-16, of either byte order.
WIDE = re.compile(r"(?:[\x01-\x7f]\x00){8,}[\x01-\x7f]?|(?:\x00[\x01-\x7f]){8,}")
#: What any layer with a secret, or with a layer in it that may have one, holds.
HINT = re.compile(rf"[A-Za-z0-9+/_-]{{16}}|%[0-9A-Fa-f]{{2}}|\\[ux]|(?:[\x01-\x7f]\x00){{8}}|{KINDS['assign'][0].pattern}",
                  re.IGNORECASE | re.ASCII)
#: Bytes that are unpacked at once, and those that two pieces share. What a layer unpacks to has no limit.
PIECE = 1 << 20
SHARED = 1 << 16
#: Bytes of a base64 run inside packed data that are kept together.
LONGEST_RUN = 1 << 24
IN_RUN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-\r\n"

Layer = tuple[str, "np.ndarray | range", "np.ndarray | range"]


def _scan(text: str) -> Iterator[tuple[int, int, int]]:
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for match in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield match.start(), order, match.end()


def _replace(layer: Layer, found: list[tuple[int, int, str, np.ndarray, np.ndarray]]) -> Layer:
    """The layer with parts decoded: (start, end, text, first and last character used)."""
    text, starts, ends = layer
    pieces, begin, stop, done = [], [], [], 0
    for a, b, decoded, first, last in [*found, (len(text), len(text), "", np.empty(0, int), np.empty(0, int))]:
        pieces += [text[done:a], decoded]
        begin += [np.asarray(starts[done:a]), np.asarray(starts)[first]]
        stop += [np.asarray(ends[done:a]), np.asarray(ends)[last]]
        done = b
    return "".join(pieces), np.concatenate(begin).astype(np.int64), np.concatenate(stop).astype(np.int64)


def _characters(raw: bytes) -> tuple[str, np.ndarray]:
    """raw as text, and how many bytes each character takes."""
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        text = raw.decode("latin-1")
        return text, np.ones(len(text), dtype=int)
    return text, np.ones(len(text), dtype=int) if len(text) == len(raw) else np.array([len(c.encode()) for c in text])


def _url(layer: Layer) -> Layer | None:
    found = []
    for match in URL_ESCAPES.finditer(layer[0]):
        decoded, widths = _characters(bytes.fromhex(match[0].replace("%", "")))
        widths = 3 * widths
        last = match.start() + np.cumsum(widths) - 1
        found.append((match.start(), match.end(), decoded, last - widths + 1, last))
    return _replace(layer, found) if found else None


def _unicode(layer: Layer) -> Layer | None:
    found = []
    for match in UNICODE_ESCAPE.finditer(layer[0]):
        code = int(match[1] or match[2], 16)
        if not 0xD800 <= code < 0xE000:
            found.append((match.start(), match.end(), chr(code), np.array([match.start()]), np.array([match.end() - 1])))
    return _replace(layer, found) if found else None


def _utf16(layer: Layer) -> Layer | None:
    found = []
    for match in WIDE.finditer(layer[0]):
        at = match.start() + np.array([i for i, c in enumerate(match[0]) if c != "\0"])
        found.append((match.start(), match.end(), match[0].replace("\0", ""), at, at))
    return _replace(layer, found) if found else None


def _opener(raw: bytes):
    """What unpacks gzip, zlib, bzip2 or xz data; None if it is none of them."""
    if raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78":
        return zlib.decompressobj(wbits=47)
    if raw[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor(memlimit=1 << 27) if raw[:6] == b"\xfd7zXZ\x00" else None


def _members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of all members of packed data, in pieces; what can't be unpacked stays as it is."""
    opened, rest = None, b""
    for chunk in chunks:
        rest += chunk
        while rest:
            if opened is None and (opened := _opener(rest)) is None:
                yield rest
                yield from chunks
                return
            data, full = rest, True
            while full and not opened.eof:
                try:
                    content = opened.decompress(data, PIECE)
                except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                    yield rest
                    yield from chunks
                    return
                if content:
                    yield content
                data = getattr(opened, "unconsumed_tail", b"")
                full = bool(data) or len(content) == PIECE
            rest = b""
            if opened.eof:
                # Members may be padded with zeros.
                rest, opened = opened.unused_data.lstrip(b"\0"), None


def _unpack(raw: bytes) -> Iterator[bytes] | None:
    """The content of packed data, also if packed several times, in pieces; None if raw isn't packed."""
    head, stream, packed = raw, iter(()), False
    while _opener(head):
        stream = _members(chain([head], stream))
        content = next(stream, b"")
        if content == head:
            break
        head, packed = content, True
    return chain([head], stream) if packed else None


def _windows(pieces: Iterator[bytes]) -> Iterator[str]:
    """Overlapping parts of unpacked data. A base64 run at the end of a part waits for its rest."""
    held = b""
    for piece in pieces:
        held += piece
        cut = len(held.rstrip(IN_RUN))
        if len(held) - cut > LONGEST_RUN:
            cut = len(held) - (len(held) - cut) % 4
        if cut > 2 * SHARED:
            yield held[:cut].decode("latin-1")
            held = held[cut - SHARED:]
    yield held.decode("latin-1")


def _wrapped(lines: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Lines that may be one run: a first one, any number of equal length, and a shorter last one."""
    sizes = [b - a for a, b in lines]
    for i in range(len(lines) - 1):
        if i and sizes[i] == sizes[i - 1] or max(sizes[i:i + 2]) < 16:
            continue
        j = i + 1
        while j < len(lines) and sizes[j] == sizes[i + 1]:
            j += 1
        yield lines[i:j + (j < len(lines) and sizes[j] < sizes[i + 1])]


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The parts (start, end) of each base64 run: every long line alone, and lines that belong together."""
    done = 0
    for match in BASE64_RUN.finditer(text):
        a, b = match.start(), match.start() + len(match[0].rstrip("="))
        yield [(a, b)]
        if a < done:
            continue
        before = LINE_BEFORE.search(text, max(done, a - 80), a)
        after = LINES_AFTER.match(text, b)
        if before or after:
            done = after.end() if after else b
            yield from _wrapped([x.span() for x in BASE64_LINE.finditer(text, before.start() if before else a, done)])


def _base64(layer: Layer) -> Iterator[Layer]:
    text, starts, ends = layer
    for parts in _runs(text):
        run = "".join(text[a:b] for a, b in parts).translate({45: 43, 95: 47})
        run = run[:len(run) - (len(run) % 4 == 1)]
        raw = base64.b64decode(run + "=" * (-len(run) % 4))
        first, last = parts[0][0], parts[-1][1]
        if pieces := _unpack(raw):
            for part in _windows(pieces):
                yield part, np.broadcast_to(starts[first], len(part)), np.broadcast_to(ends[last - 1], len(part))
            continue
        if not HINT.search(raw.decode("latin-1")):
            continue
        decoded, widths = _characters(raw)
        # Three bytes come from four characters.
        stop = np.cumsum(widths)
        start = np.concatenate([[0], stop[:-1]])
        at = np.concatenate([np.arange(a - first, b - first) for a, b in parts])
        yield (decoded, np.asarray(starts[first:last])[at[start * 4 // 3]],
               np.asarray(ends[first:last])[at[np.minimum((stop * 4 + 2) // 3, len(at)) - 1]])


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, kind's place in KINDS, end) of the text itself, and of all layers."""
    base = sorted(_scan(text))
    spans, seen = set(base), set()
    # Layers are made one by one, so that few are held at a time.
    work: list[Iterator[Layer]] = [iter([(text, range(len(text)), range(1, len(text) + 1))])]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        body, starts, ends = layer
        if not body:
            continue
        key = (hashlib.sha256(body.encode()).digest(), int(starts[0]), int(ends[-1])) if body is not text else None
        if key in seen:
            continue
        seen.add(key)
        if key:
            spans.update((int(starts[a]), kind, int(ends[b - 1])) for a, kind, b in _scan(body))
        ways = (("%", _url), ("\\", _unicode), ("\0", _utf16))
        more = [found for mark, decode in ways if mark in body and (found := decode(layer))]
        work.append(chain(more, _base64(layer)))
    return base, sorted(spans)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = list(KINDS)
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def told(spans):
        return [{"kind": kinds[k], "start": a, "end": b} for a, k, b in spans]

    for batch in batches:
        found = [find_secrets(text.as_py() or "") for text in batch["text"]]
        yield pa.record_batch([batch["id"], pa.array([told(x) for x, _ in found], shape),
                               pa.array([told(x) for _, x in found], shape)], ["id", "base", "spans"])


SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, base and spans.

    base has the secrets that stand in the text as they are, spans those of all
    layers, both ordered by start. Spans count characters, and their end is
    exclusive. A null text has none. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_spans, f"id {kind}, base {SPANS}, spans {SPANS}").withColumnRenamed("id", id_column)


def _redact(at: int, mark: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text in batch.column(at).to_pylist():
            if text:
                pieces, done = [], 0
                for start, _, end in find_secrets(text)[1]:
                    if start >= done:
                        pieces += [text[done:start], mark]
                    done = max(done, end)
                text = "".join(pieces) + text[done:]
            texts.append(text)
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def redact(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """docs with every secret in a text replaced by mark. A null text stays null."""
    return docs.mapInArrow(partial(_redact, docs.columns.index(text_column), mark), docs.schema)
