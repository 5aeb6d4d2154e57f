"""Removal of passages that repeat across or inside documents.

A window of `window` consecutive words is a repeat if the same words also
start earlier: in a document with a smaller id, or before it in the same
document. All words under a repeated window go.

The method is that of fixed-block anchors. Each text is cut into
non-overlapping blocks of half a window; any window holds at least one whole
block of its own text, so two equal windows always share an anchor.

1. The blocks are indexed, and every rolling run of the same length probes
   the index. Blocks with more than one hit are the anchors.
2. Neighbouring anchors are joined into stretches, which are cut into pieces
   at places that the words themselves name. Equal pieces are settled as one:
   all but the earliest are repeats from end to end. So a text with a million
   copies costs a few rows per copy, never pairs of copies.
3. The earliest pieces, and the edges of all stretches, are extended word by
   word: their windows are grouped by content, and the earliest one stays.

Steps 1 and 2 only pick candidates. Each is compared with the others by a
96-bit hash of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.bitmap import Bitmap, broadcast_bitmap
from pitchside.llm.words import Slice, mix, slices

#: Mean distance in words between the cuts of a stretch.
CUT_EVERY = 16


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _blocks(s: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of the non-overlapping blocks of each document."""
    at, hashes = s.runs(size)
    own = (at - s.bounds[s.owners()[at]]) % size == 0
    return at[own], hashes[own]


def _stretches(s: Slice, size: int, window: int, anchors: Bitmap) -> list[tuple]:
    """Stretches of joined anchors, cut where the text itself says so.

    Returns document, first window, end of windows, hi and lo of the content
    for each piece. The cuts depend on the words around them alone, so two
    texts that differ in places have equal pieces in between.
    """
    at, hashes = _blocks(s, size)
    at = at[anchors.holds(hashes)]
    if not len(at):
        return []
    owners = s.owners()[at]
    breaks = np.flatnonzero((np.diff(at) != size) | (np.diff(owners) != 0)) + 1
    firsts, lasts = at[np.r_[0, breaks]], at[np.r_[breaks - 1, len(at) - 1]] + size - window + 1
    places, runs = s.runs(size)
    cuts = places[runs % np.uint64(CUT_EVERY) == 0]
    inner = np.searchsorted(cuts, firsts, "right"), np.searchsorted(cuts, lasts)
    found = []
    for doc, a, b, i, j in zip(owners[np.r_[0, breaks]], firsts, lasts, *inner, strict=True):
        if b <= a:
            continue
        edges = [a, *cuts[i:j], b]
        for begin, end in pairwise(edges):
            content = xxhash.xxh3_128_intdigest(s.hashes[begin:end + window - 1].tobytes())
            found.append((doc, begin, end, content >> 96, content & (1 << 64) - 1))
    return found


def _tags(keys: np.ndarray, starts: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Name a stretch by its document, place and content."""
    return mix(keys.astype(np.uint64) + mix(starts.astype(np.uint64) + hi))


def _second_hash(s: Slice, starts: np.ndarray, words: int) -> np.ndarray:
    """32 more bits for runs of words, from another recurrence."""
    value = np.zeros(len(starts), dtype=np.uint64)
    for k in range(words):
        value = mix(value + s.hashes[starts + k])
    return value >> np.uint64(32)


class _Search:
    """The passes over the texts; each goes to the tasks with its bitmaps."""

    def __init__(self, window: int) -> None:
        self.window, self.size = window, (window + 1) // 2

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch["text"]):
                yield pa.record_batch([_signed(np.unique(_blocks(s, self.size)[1]))], ["h"])

    def probe(self, indexed: Broadcast, batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for s in slices(batch["text"]):
                _, hashes = s.runs(self.size)
                found, n = np.unique(hashes[indexed.value.holds(hashes)], return_counts=True)
                yield pa.record_batch([_signed(found), pa.array(n.astype(np.int64))], ["h", "n"])

    def _rows(self, batch, docs, starts, stops, hi, lo, last):
        at = pa.array(docs)
        return pa.record_batch([
            batch["id"].take(at), batch["key"].take(at), pa.array(starts.astype(np.int32)),
            pa.array(stops.astype(np.int32)), pa.array(hi.astype(np.uint32).view(np.int32)), _signed(lo),
            pa.array(last)], ["id", "key", "start", "stop", "hi", "lo", "last"])

    def _tagged(self, batch, s: Slice, anchors: Bitmap):
        found = _stretches(s, self.size, self.window, anchors)
        if not found:
            return None
        docs, a, b = np.array([x[:3] for x in found], dtype=np.int64).T
        hi, lo = np.array([x[3:] for x in found], dtype=np.uint64).T.copy()
        starts = a - s.bounds[docs]
        return docs, a, b, hi, lo, _tags(batch["key"].to_numpy()[docs + s.first], starts, hi)

    def stretch(self, anchors: Broadcast, batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for s in slices(batch["text"]):
                if found := self._tagged(batch, s, anchors.value):
                    docs, a, b, hi, lo, tags = found
                    base = s.bounds[docs]
                    yield self._rows(batch, docs + s.first, a - base, b - base + self.window - 1, hi, lo,
                                     tags.view(np.int64))

    def extend(self, anchors: Broadcast, earliest: Broadcast, batches: Iterator[pa.RecordBatch]):
        """Windows made of anchors only, without those inside settled pieces."""
        for batch in batches:
            found = []
            for s in slices(batch["text"]):
                starts, lo = s.runs(self.window)
                if not len(starts):
                    continue
                at, hashes = _blocks(s, self.size)
                single = np.zeros(len(s.hashes) + 1, dtype=np.int32)
                single[at[~anchors.value.holds(hashes)] + 1] = 1
                np.cumsum(single, out=single)
                base = s.bounds[s.owners()[starts]]
                first = base + -((base - starts) // self.size) * self.size
                last = base + ((starts + self.window - base) // self.size - 1) * self.size
                wanted = single[last + 1] == single[first]
                if pieces := self._tagged(batch, s, anchors.value):
                    _, a, b, _, _, tags = pieces
                    settled = ~earliest.value.holds(tags)
                    for i, j in zip(np.searchsorted(starts, a[settled]),
                                    np.searchsorted(starts, b[settled]), strict=True):
                        wanted[i:j] = False
                docs = s.owners()[starts[wanted]]
                found.append((docs + s.first, starts[wanted] - s.bounds[docs], lo[wanted],
                              _second_hash(s, starts[wanted], self.window)))
            if found:
                yield self._settle(batch, *(np.concatenate(x) for x in zip(*found, strict=True)))

    def _settle(self, batch, docs, starts, lo, hi):
        """Of equal windows in a batch, only the earliest has to meet other batches."""
        order = pc.sort_indices(pa.table([batch["id"], batch["key"]], ["id", "key"]), null_placement="at_start",
                                sort_keys=[("id", "ascending"), ("key", "ascending")]).to_numpy()
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        by = np.lexsort((starts, rank[docs], hi, lo))
        repeated = np.zeros(len(by), dtype=bool)
        repeated[by[1:]] = (lo[by[1:]] == lo[by[:-1]]) & (hi[by[1:]] == hi[by[:-1]])
        return self._rows(batch, docs, starts, starts + self.window, hi, lo, repeated)


def find_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Spans of words (id, key, start, stop) that repeat earlier text.

    docs has the columns id, key (an int) and text. (id, key) names a
    document and gives the order of documents. Spans may overlap.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    search, texts = _Search(window), docs.select("text")
    schema = (f"id {docs.schema['id'].dataType.simpleString()}, key int, start int, stop int, "
              "hi int, lo long, last ")
    place, span = F.struct("id", "key", "start"), ["id", "key", "start", "stop"]

    indexed = broadcast_bitmap(texts.mapInArrow(search.index, "h long"))
    hits = texts.mapInArrow(partial(search.probe, indexed), "h long, n long")
    anchors = broadcast_bitmap(hits.groupBy("h").agg(F.sum("n").alias("n")).where("n > 1"))
    indexed.unpersist()

    pieces = docs.mapInArrow(partial(search.stretch, anchors), schema + "long").checkpoint()
    earliest = (pieces.groupBy("hi", "lo")
                .agg(F.min(F.struct(place.alias("place"), "last")).alias("first"), F.count("*").alias("n")))
    opened = broadcast_bitmap(earliest.select(F.col("first.last").alias("h")))
    later = (pieces.join(earliest.where("n > 1"), ["hi", "lo"])
             .where(place > F.col("first.place")).select(span))

    windows = docs.mapInArrow(partial(search.extend, anchors, opened), schema + "boolean")
    # One row per batch and content at most, so no content gathers many rows in a task.
    met = windows.where("not last").withColumn("first", F.min(place).over(Window.partitionBy("lo", "hi")))
    return (later.unionAll(windows.where("last").select(span))
            .unionAll(met.where(place > F.col("first")).select(span)))


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([_signed(mix(batch["of_key"].to_numpy().astype(np.uint64)))], ["h"])


def _tell(spanned: Broadcast, wanted: bool, batches: Iterator[pa.RecordBatch]):
    """Rows whose key may have spans, or those that have none for sure."""
    for batch in batches:
        perhaps = spanned.value.holds(mix(batch["key"].to_numpy().astype(np.uint64)))
        yield batch.filter(pa.array(perhaps == wanted))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            totals, removed, kept = [], [], []
            for text, spans in zip(part["text"], part["spans"], strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if spans.is_valid and len(spans):
                    keep = np.ones(len(words), dtype=bool)
                    a, b = (spans.values.field(x).to_numpy() for x in ("start", "stop"))
                    for i, j in zip(a, b, strict=True):
                        keep[i:j] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([part["id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each document's id, n_words, n_removed and kept_text.

    kept_text holds the words that stay, joined by one space. A null text has
    no words. Texts shorter than a window are kept whole. Ids should be
    unique: rows that share an id are told apart by their text, and equal rows
    count as one document and get equal results. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.hash(id_column, text_column).alias("key"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    spans = (find_repeats(docs, window).groupBy(F.col("id").alias("of"), F.col("key").alias("of_key"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))).checkpoint()
    spanned = broadcast_bitmap(spans.mapInArrow(_mixed, "h long"))
    # Only texts that lose words are shuffled to meet their spans.
    own = docs.mapInArrow(partial(_tell, spanned, True), docs.schema)
    joined = own.join(spans, (own.key == spans.of_key) & own.id.eqNullSafe(spans["of"]), "left")
    whole = docs.mapInArrow(partial(_tell, spanned, False), docs.schema)
    shape = f"id {kind}, n_words long, n_removed long, kept_text string"
    return (joined.select("id", "text", "spans").mapInArrow(_cut, shape)
            .unionAll(whole.select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
                      .mapInArrow(_cut, shape))
            .withColumnRenamed("id", id_column))
