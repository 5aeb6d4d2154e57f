"""Benchmark items that leaked into documents, also in reordered parts.

Greedy string tiling covers an item with passages that a document shares with
it. Documents and items meet on runs of `seed_words` equal words, found by a
rolling (Karp-Rabin) hash. Neighbouring seeds make matches; the longest match
whose words are still free on both sides becomes a tile, until none of
`seed_words` words is left. An item whose words are covered to `coverage` or
more has leaked, in whatever order its parts stand.

An item shorter than a seed has leaked where all its words stand in a row.

Words are runs of letters and digits, in lower case. In scripts that put no
spaces between words, such as Chinese or Thai, each letter counts as a word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.bitmap import broadcast_bitmap
from pitchside.llm.words import SAME, letters, slices


def _item_seeds(seed_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each seed of an item; a shorter item is one seed as a whole."""
    for batch in batches:
        for s in slices(pc.utf8_lower(batch["text"]), SAME, letters):
            sizes, owners = np.diff(s.bounds), s.owners()
            for k in range(1, seed_words + 1):
                at, hashes = s.runs(k)
                if k < seed_words:
                    whole = sizes[owners[at]] == k
                    at, hashes = at[whole], hashes[whole]
                own = owners[at]
                rows = pa.array(own + s.first)
                yield pa.record_batch([batch["item"].take(rows), batch["item_key"].take(rows), pa.array(hashes.view(np.int64)),
                                       pa.array(at - s.bounds[own]), pa.array(sizes[own])],
                                      ["item", "item_key", "h", "place", "words"])


def _shared_seeds(sent: Broadcast, sizes: list[int], seed_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each run of words in a document that items perhaps hold as well."""
    for batch in batches:
        for s in slices(pc.utf8_lower(batch["text"]), SAME, letters):
            owners = s.owners()
            for k in sizes:
                at, hashes = s.runs(k)
                hit = np.flatnonzero(sent.value.holds(hashes))
                if k < seed_words:
                    # A short item has leaked once it occurs, so one place in each document is enough.
                    hit = hit[np.unique(np.stack([owners[at[hit]], hashes[hit].view(np.int64)]), axis=1, return_index=True)[1]]
                own = owners[at[hit]]
                rows = pa.array(own + s.first)
                yield pa.record_batch([batch["id"].take(rows), batch["doc_key"].take(rows), pa.array(hashes[hit].view(np.int64)),
                                       pa.array(at[hit] - s.bounds[own])], ["id", "doc_key", "h", "at"])


def tile(doc_at: np.ndarray, item_at: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the document, place in the item, words) from shared seeds."""
    order = np.lexsort((doc_at, doc_at - item_at))
    a, b = doc_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
    firsts, lasts = np.r_[0, breaks], np.r_[breaks, len(a)] - 1
    matches = [(int(i - j) - seed_words, int(y), int(x)) for i, j, x, y in
               zip(firsts, lasts, a[firsts], b[firsts], strict=True)]
    heapq.heapify(matches)
    doc_used, item_used, tiles = set(), set(), []
    while matches:
        length, y, x = heapq.heappop(matches)
        free = [x + k not in doc_used and y + k not in item_used for k in range(-length)]
        if all(free):
            tiles.append((x, y, -length))
            doc_used.update(range(x, x - length))
            item_used.update(range(y, y - length))
            continue
        start = 0
        for k, open_here in enumerate([*free, False]):
            if not open_here:
                if k - start >= seed_words:
                    heapq.heappush(matches, (start - k, y + start, x + start))
                start = k + 1
    return tiles


def _tiles(seed_words: int, coverage: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tile each document and item that share enough seeds, and keep what is covered enough."""
    for batch in batches:
        rows, shares, counts = [], [], []
        bounds, pairs = batch["met"].offsets.to_numpy(), batch["met"].flatten()
        pairs = np.stack([pc.struct_field(pairs, i).to_numpy() for i in (0, 1)], axis=1)
        for row, words in enumerate(batch["words"].to_pylist()):
            # A row that is there twice brings each pair of places twice.
            doc_at, item_at = np.unique(pairs[bounds[row] - bounds[0]:bounds[row + 1] - bounds[0]], axis=0).T
            seed = min(seed_words, words)
            if seed * len(np.unique(item_at)) < coverage * words:
                continue
            tiles = tile(doc_at, item_at, seed)
            covered = sum(length for _, _, length in tiles)
            if covered >= coverage * words:
                rows.append(row)
                shares.append(covered / words)
                counts.append(len(tiles))
        at = pa.array(rows, pa.int64())
        yield pa.record_batch([batch["id"].take(at), batch["item"].take(at), pa.array(shares, pa.float64()), pa.array(counts, pa.int32())],
                              ["id", "item", "coverage", "n_tiles"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.8,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item that leaked into it.

    Columns: the document's id, the item's id, coverage (share of the item's
    words under tiles) and n_tiles. Null texts match nothing, nor do items
    without words. Items of fewer than `seed_words` words match as a whole.
    Rows that are repeated count once; rows that share an id but not the text
    count each. Texts may have any length. Other columns are ignored.

    Documents and items meet in a join on the hashes of their seeds. A bitmap of
    fixed size keeps most words of the documents out of its shuffle.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("doc_key"),
                       F.col(text_column).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_column).alias("item"), F.xxhash64("text").alias("item_key"), "text").where("text is not null")
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((rows, "id"), (items, "item")))
    seeds = items.mapInArrow(partial(_item_seeds, seed_words),
                             f"item {item_kind}, item_key long, h long, place long, words long").checkpoint()
    sizes = sorted(r[0] for r in seeds.select(F.least("words", F.lit(seed_words))).distinct().collect())
    shared = rows.mapInArrow(partial(_shared_seeds, broadcast_bitmap(seeds), sizes, seed_words),
                             f"id {kind}, doc_key long, h long, at long")
    # Places that repeat only raise the count, so no item that may be covered is lost here.
    met = (shared.join(seeds, "h").groupBy("id", "doc_key", "item", "item_key", "words")
           .agg(F.collect_list(F.struct("at", "place")).alias("met"))
           .where(F.least("words", F.lit(seed_words)) * F.size("met") >= coverage * F.col("words")))
    return (met.select("id", "item", "words", "met")
            .mapInArrow(partial(_tiles, seed_words, coverage), f"id {kind}, item {item_kind}, coverage double, n_tiles int")
            .withColumnsRenamed({"id": id_column, "item": item_column}))
