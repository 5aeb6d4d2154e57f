"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern, and each piece is merged on its
own: the adjacent pair of lowest rank, leftmost first, becomes one token until
no pair has a rank. A segment tree over the byte positions of a piece holds
the lowest (rank, position) of each stretch. Its root names the next merge,
and a merge updates three leaves and the nodes above them. Pieces of similar
length go through their trees side by side, one merge each per step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's training text was split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tree nodes that are worked on at once, text that is encoded at once, pieces that a task remembers.
NODES_AT_ONCE = 1 << 19
PART_BYTES = 1 << 22
REMEMBERED = 200_000
#: With fewer pieces than this side by side, plain numbers are faster than arrays.
FEW = 12
#: The rank of two neighbours that make no token.
NONE = 1 << 30


class Vocabulary:
    """Token ranks of a .tiktoken file and the merges that they allow."""

    def __init__(self, ranks_file: bytes) -> None:
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        held = dict.fromkeys(range(max(self.ranks.values()) + 1), b"") | {r: t for t, r in self.ranks.items()}
        self.tokens = pa.array(held.values(), pa.binary())
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = {(self.ranks[t[:i]] << 32) + self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.merges = merges
        merges[1 << 62] = NONE
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[x] for x in self.pairs.tolist()], dtype=np.int64)
        self.known: dict[str, tuple[int, ...]] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, or NONE."""
        wanted = (left << 32) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of pieces that fit trees of one size.

        All trees lie in one array, as do the tokens with their links to the
        live neighbours. Each row of tokens has an empty place at both ends.
        """
        n, depth = len(pieces), max(1, (max(map(len, pieces)) - 1).bit_length())
        size = 1 << depth
        width, none = size + 2, NONE * size
        token = np.full((n, width), -1, dtype=np.int64)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        token[:, 1:-1][np.arange(size) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((n, 2 * size), none, dtype=np.int64)
        tree[:, size:] = self.rank(token[:, 1:-1], token[:, 2:]) * size + np.arange(size)
        for level in range(depth - 1, -1, -1):
            a = 1 << level
            tree[:, a:2 * a] = np.minimum(tree[:, 2 * a:4 * a:2], tree[:, 2 * a + 1:4 * a:2])
        token, tree = token.ravel(), tree.ravel()
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        rows = np.arange(n)
        while True:
            best = tree[rows * (2 * size) + 1]
            live = best < none
            rows, best = rows[live], best[live]
            if not len(rows):
                break
            place, made = best & size - 1, best >> depth
            at = rows * width + 1 + place
            gone, left = after[at], before[at]
            right = after[gone]
            token[at], token[gone] = made, -1
            after[at], before[right] = right, at
            k = len(rows)
            ranks = self.rank(np.concatenate([made, token[left]]), np.concatenate([token[right], made]))
            # The leaves of the merged token, of its left neighbour and of the token that is gone.
            leaf = np.concatenate([place, left - rows * width - 1, gone - rows * width - 1])
            value = np.concatenate([ranks, np.full(k, NONE)]) * size + leaf
            trees = np.concatenate([rows, rows, rows]) * (2 * size)
            inside = leaf >= 0
            node, trees = leaf[inside] + size, trees[inside]
            tree[trees + node] = value[inside]
            for _ in range(depth):
                node >>= 1
                child = trees + 2 * node
                tree[trees + node] = np.minimum(tree[child], tree[child + 1])
        ids = token[token >= 0].tolist()
        ends = np.cumsum((token.reshape(n, width) >= 0).sum(axis=1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def merge_alone(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece, by the same tree in plain numbers."""
        depth = max(1, (len(piece) - 1).bit_length())
        size = 1 << depth
        none, mask, merges = NONE * size, size - 1, self.merges
        token = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        tree = [none] * (2 * size)
        for i, (a, b) in enumerate(zip(token, token[1:], strict=False)):
            tree[size + i] = merges.get((a << 32) + b, NONE) * size + i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(leaf: int, rank: int) -> None:
            node = leaf + size
            tree[node] = rank * size + leaf
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                least = a if a < b else b
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] < none:
            at, made = tree[1] & mask, tree[1] >> depth
            gone, left = after[at], before[at]
            right = after[gone]
            token[at], token[gone], after[at] = made, -1, right
            update(gone, NONE)
            if right < len(token):
                before[right] = at
                update(at, merges.get((made << 32) + token[right], NONE))
            else:
                update(at, NONE)
            if left >= 0:
                update(left, merges.get((token[left] << 32) + made, NONE))
        return tuple(t for t in token if t >= 0)

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge the pieces that are not yet known."""
        by_depth: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = (self.ranks[raw],)
            else:
                by_depth.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for depth, found in by_depth.items():
            step = max(1, NODES_AT_ONCE >> depth + 1)
            for i in range(0, len(found), step):
                part = found[i:i + step]
                if len(part) < FEW:
                    self.known.update((p, self.merge_alone(r)) for p, r in part)
                    continue
                self.known.update(zip([p for p, _ in part], self.merge([r for _, r in part]), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. New pieces of all texts are merged together."""
        split = [_split(text) for text in texts]
        pieces = set().union(*split)
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known.clear()
        self.learn(pieces.difference(self.known))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, x)), dtype=np.int32) for x in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        ends = ids.offsets.to_numpy()
        tokens = pa.ListArray.from_arrays(pa.array(ends - ends[0]), self.tokens.take(ids.flatten()))
        return pc.binary_join(tokens, pa.scalar(b"", pa.binary()))


_split = regex.compile(PATTERN).findall
#: A task's process keeps the vocabulary, and the pieces it has met, for later tasks.
vocabulary = lru_cache(maxsize=2)(Vocabulary)


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about PART_BYTES in a column, or a single row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]) if column == "text"
                                       else pc.list_value_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + PART_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def _encode(ranks: Broadcast, decoded: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks.value)
    for part in _parts(batches, "text"):
        ids = pa.array(words.encode([text or "" for text in part["text"].to_pylist()]), pa.list_(pa.int32()))
        columns = {"row": part["row"], "ids": ids} | ({"decoded": words.decode(ids)} if decoded else {})
        yield pa.record_batch(list(columns.values()), list(columns))


def _decode(ranks: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks.value)
    for part in _parts(batches, "ids"):
        yield pa.record_batch([part["row"], part["ids"], words.decode(part["ids"])], ["row", "ids", "decoded"])


def _ranks(docs: DataFrame, ranks_file: str) -> Broadcast:
    with open(ranks_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_file: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """The rows of docs with the text's token ids (array of int) in place of the text.

    The new column is named ids and stands last; a column of that name is
    replaced. A null or empty text has no tokens. ranks_file is a .tiktoken
    file that the driver can open. Special tokens are read as plain text. With
    decoded, a column of that name has the bytes that the ids stand for, made in
    the same pass.
    """
    made = ["ids", "decoded"] if decoded else ["ids"]
    other = [c for c in docs.columns if c not in (text_column, *made)]
    rows = docs.select(F.struct(*other).alias("row"), F.col(text_column).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    shape = f"row {kind}, ids array<int>" + ", decoded binary" * decoded
    return rows.mapInArrow(partial(_encode, _ranks(docs, ranks_file), decoded), shape).select("row.*", *made)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of encode with the bytes that their ids stand for, as decoded."""
    other = [c for c in encoded.columns if c not in ("ids", "decoded")]
    rows = encoded.select(F.struct(*other).alias("row"), "ids")
    kind = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(partial(_decode, _ranks(encoded, ranks_file)),
                            f"row {kind}, ids array<int>, decoded binary").select("row.*", "ids", "decoded"))
