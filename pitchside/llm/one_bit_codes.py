"""The nearest vectors by cosine, found through randomly rotated one-bit codes.

Each vector is scaled to length 1 and turned by a random rotation into more
dimensions. Only the signs are kept, packed into bits, and one number: how well
the signs match the vector they stand for. From these, the inner product with a
query is estimated:

    estimate = (signs . rotated query) / match

The rotation is random, so the error is close to a normal variable whose spread
follows from the match. A vector is only multiplied out if its estimate plus a
few spreads reaches the query's k-th best score so far. Scores are therefore
exact, and a near vector is missed only if its error is beyond these spreads.

Vectors are packed into blocks, and each block of queries meets each block of
vectors. A first look at one block gives every query a score to beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.top_products import _matrix

#: Numbers in a block of vectors and in a block of queries: 8 MiB and 256 KiB, whatever the width.
BLOCK, QUERY_BLOCK = 1 << 20, 1 << 15
SEED = 20_240_501


def rotation(width: int, bits: int) -> np.ndarray:
    """A random turn of width dimensions into bits (width x bits); the same for all tasks."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, width)))[0].T


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of each vector, and how well they match it (1: fully)."""
    turned = vectors / lengths(vectors)[:, None] @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


def at_most(queries: np.ndarray, signs: np.ndarray, match: np.ndarray, turn: np.ndarray, spreads: float) -> np.ndarray:
    """Upper bounds of the cosines (queries x vectors), from the codes alone."""
    bits = turn.shape[1]
    turned = (queries / lengths(queries)[:, None] @ turn).astype(np.float32)
    sign = np.unpackbits(signs, axis=1, count=bits).astype(np.float32) * 2 - 1
    found = turned @ sign.T
    found *= (1 / (match * np.sqrt(bits))).astype(np.float32)
    found += (spreads * np.sqrt(np.maximum(1 - match ** 2, 0) / (bits - 1)) / match + 1e-5).astype(np.float32)
    return found


def nearest(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            signs: np.ndarray, match: np.ndarray, turn: np.ndarray, k: int, spreads: float):
    """(query, id, cosine) of each query's k best vectors of a block, if they reach the query's floor."""
    bounds, sizes = at_most(queries, signs, match, turn, spreads), lengths(vectors)
    own_sizes = lengths(queries)
    for i, q in enumerate(queries):
        bound = bounds[i]
        bound[ids == own[i]] = -np.inf
        least, some = floor[i], np.empty(0, dtype=np.int64)
        if len(bound) > k:
            # The vectors that look best come first, so that few others are left to multiply out.
            some = np.argpartition(-bound, k)[:k]
            first = (vectors[some] * q).sum(axis=1) / (own_sizes[i] * sizes[some])
            least = max(least, first.min())
        some = np.flatnonzero((bound >= least) & (bound > -np.inf))
        scores = (vectors[some] * q).sum(axis=1) / (own_sizes[i] * sizes[some])
        best = np.lexsort((ids[some], -scores))[:k]
        best = best[scores[best] >= floor[i]]
        yield own[i], ids[some[best]], scores[best]


def _blocks(batches: Iterator[pa.RecordBatch], width: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of up to most rows at a time; each vector is scaled by a power of two to sizes that can be squared."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[np.ndarray, np.ndarray]:
        part = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        held.clear()
        x = _matrix(part["v"], width)
        return part["id"].to_numpy(), np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])

    for batch in batches:
        at = 0
        while at < batch.num_rows:
            held.append(batch.slice(at, most - sum(b.num_rows for b in held)))
            at += held[-1].num_rows
            if sum(b.num_rows for b in held) == most:
                yield joined()
    if held:
        yield joined()


def _index(turn: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(turn.value)
    for ids, vectors in _blocks(batches, width, max(1, BLOCK // width)):
        signs, match = encode(vectors, turn.value)
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, signs, match)],
                              ["ids", "vectors", "signs", "match"])


def _unpacked(row: dict, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    width, bits = turn.shape
    return (np.frombuffer(row["vectors"]).reshape(-1, width), np.frombuffer(row["ids"], dtype=np.int64),
            np.frombuffer(row["signs"], dtype=np.uint8).reshape(-1, (bits + 7) // 8), np.frombuffer(row["match"]))


def _first_look(turn: Broadcast, seen: Broadcast, k: int, spreads: float, batches: Iterator[pa.RecordBatch]):
    """Blocks of queries with a score that the k-th best of each can't be below."""
    width = len(turn.value)
    for own, queries in _blocks(batches, width, max(1, QUERY_BLOCK // width)):
        floor = np.full(len(own), -np.inf)
        for row in seen.value:
            found = nearest(queries, own, floor, *_unpacked(row, turn.value), turn.value, k, spreads)
            floor = np.array([scores[-1] if len(scores) == k else -np.inf for _, _, scores in found])
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (own, queries, floor)],
                              ["own", "queries", "floor"])


def _meet(turn: Broadcast, k: int, spreads: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            own, floor = np.frombuffer(row["own"], dtype=np.int64), np.frombuffer(row["floor"])
            queries = np.frombuffer(row["queries"]).reshape(-1, len(turn.value))
            found = list(nearest(queries, own, floor, *_unpacked(row, turn.value), turn.value, k, spreads))
            ids, scores = (np.concatenate([f[x] for f in found]) for x in (1, 2))
            yield pa.record_batch([pa.array(np.repeat(own, [len(f[1]) for f in found])), pa.array(ids), pa.array(scores)],
                                  ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5, bits: int | None = None, spreads: float = 3.5,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors other than itself, by cosine.

    is_query is a condition on the column id. bits is the length of a code: 256, or
    one bit a dimension for wider vectors, if not given. With more bits or fewer
    spreads, fewer vectors are multiplied out; fewer spreads also miss more.

    Ties go to the smaller id, and ranks start at 1. Ids are whole numbers and
    unique. Rows without an id, a vector, a finite value in each component or a
    component other than 0 take no part. Vectors of different lengths meet as if
    filled up with zeros.
    """
    sent = vectors.sparkSession.sparkContext.broadcast
    x = F.col(vector_column)
    usable = (F.col(id_column).isNotNull() & x.isNotNull() & F.exists(x, lambda c: c != 0)
              & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c)))
    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"),
                                        F.transform(x, lambda c: c.cast("double") + 0.0).alias("v"))
    # Of equal vectors, only the k + 1 with the smallest ids can be among the nearest of any query.
    copies = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    wanted = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).select("id", "v").checkpoint()
    n, width = wanted.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 1, 1)
    turn = sent(rotation(width, max(bits or 256, width)))

    blocks = (wanted.repartition(n * width // BLOCK + 1, "id")
              .mapInArrow(partial(_index, turn), "ids binary, vectors binary, signs binary, match binary")
              .select(F.spark_partition_id().alias("lane"), "*").checkpoint())
    lanes = (blocks.agg(F.max("lane")).first()[0] or 0) + 1
    # One block has 8 MiB of vectors and less of codes.
    seen = sent([row.asDict() for row in blocks.drop("lane").limit(1).collect()])
    queries = rows.where(is_query).mapInArrow(partial(_first_look, turn, seen, k, spreads),
                                              "own binary, queries binary, floor binary")
    everywhere = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    found = (everywhere.join(blocks, "lane").drop("lane")
             .mapInArrow(partial(_meet, turn, k, spreads), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
