"""The vectors with the highest inner products with each query, exactly.

Vectors are rounded to whole numbers first, so scores are exact. They are
dealt out by falling length and packed into blocks; each block of queries
meets each block of vectors. Inside a pair of blocks:

- vectors come by falling length, and a query stops once the product of the
  lengths can't reach its k-th best score;
- a rotation by the singular vectors of all data moves most of the weight to
  the first coordinates. The partial sum over those, plus the product of the
  lengths of what is left (Cauchy-Schwarz), bounds the score, and only
  vectors whose bound reaches the k-th best score are multiplied out.

The block of longest vectors goes first and gives every query a score to beat.
A block of queries is sent only to blocks whose longest vector can reach one of
these scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
QUERY_BLOCK = 512
STEP = 512
LOWEST = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, v, size): floor(scale * x) of each component; vectors with a gap are left out."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    return (vectors.where(usable & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("v"))
            .withColumn("size", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; a short one is filled up with zeros."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        x = _matrix(batch["v"], width)
        total += x.T @ x
    i, j = np.indices(total.shape)
    yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "x"])


def _longest(part: pa.RecordBatch) -> float:
    return part["size"].to_numpy().max()


def _least_length(part: pa.RecordBatch) -> float:
    """Length that a vector needs to reach the floor of any of these queries."""
    size, floor = part["size"].to_numpy(), part["floor"].to_numpy().astype(float)
    return np.where(size > 0, floor / np.maximum(size, 1), -np.inf).min()


def _pack(width: int, block: int, columns: list[str], length: Callable[[pa.RecordBatch], float], batches: Iterator[pa.RecordBatch]):
    """Blocks of vectors by falling length: the matrix and further columns as bytes, and a length of the block."""
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        part = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        order = np.argsort(-part["size"].to_numpy(), kind="stable")
        arrays = [_matrix(part["v"], width)[order].tobytes()]
        arrays += [part[c].to_numpy()[order].astype(np.int64).tobytes() for c in columns]
        held.clear()
        return pa.record_batch([*[pa.array([x], pa.binary()) for x in arrays], pa.array([length(part)], pa.float64())],
                               ["m", *columns, "length"])

    for batch in batches:
        at = 0
        while at < batch.num_rows:
            held.append(batch.slice(at, block - sum(b.num_rows for b in held)))
            at += held[-1].num_rows
            if sum(b.num_rows for b in held) == block:
                yield packed()
    if held:
        yield packed()


def best(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
         k: int, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best vectors among those given (score LOWEST: none).

    vectors come by falling length. floor has a score for each query that the
    results have to reach.
    """
    head = max(1, rotation.shape[1] // 4)
    q, v = queries @ rotation, vectors @ rotation
    q_rest, v_rest = (np.linalg.norm(x[:, head:], axis=1) for x in (q, v))
    q_size, v_size = (np.linalg.norm(x, axis=1) for x in (q, v))
    top = np.full((len(q), k), LOWEST), np.full((len(q), k), LOWEST)
    for a in range(0, len(v), STEP):
        b = min(a + STEP, len(v))
        least = np.maximum(floor, top[1][:, -1]).astype(float)
        # Room for the rounding of the rotated sums; the scores themselves are exact.
        slack = 1e-9 * q_size * v_size[a] + 1e-6
        live = np.flatnonzero(q_size * v_size[a] + slack >= least)
        if not len(live):
            break
        bound = q[live, :head] @ v[a:b, :head].T + np.outer(q_rest[live], v_rest[a:b])
        wanted = (bound + slack[live, None] >= least[live, None]) & (own[live, None] != ids[None, a:b])
        some, each = wanted.any(axis=1), wanted.any(axis=0)
        live, wanted = live[some], wanted[some][:, each]
        if not len(live):
            continue
        x, y = queries[live], vectors[a:b][each]
        if q_size[live].max() * v_size[a] >= 2.0 ** 52:
            x, y = x.astype(np.int64), y.astype(np.int64)
        scores = np.where(wanted, (x @ y.T).astype(np.int64), LOWEST)
        scores[scores < floor[live, None]] = LOWEST
        scores = np.hstack([top[1][live], scores])
        found = np.hstack([top[0][live], np.broadcast_to(ids[a:b][each], wanted.shape)])
        order = np.lexsort((found, ~scores), axis=1)[:, :k]
        top[0][live] = np.take_along_axis(found, order, axis=1)
        top[1][live] = np.take_along_axis(scores, order, axis=1)
    return top


def _meet(k: int, width: int, rotation: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            q, v = (np.frombuffer(row[x]).reshape(-1, width) for x in ("m", "vm"))
            own, floor, ids = (np.frombuffer(row[x], dtype=np.int64) for x in ("id", "floor", "vid"))
            found, scores = best(q, own, floor, v, ids, k, rotation.value)
            real = scores > LOWEST
            yield pa.record_batch([pa.array(np.repeat(own, real.sum(axis=1))), pa.array(found[real]),
                                   pa.array(scores[real])], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors other than itself.

    is_query is a condition on the column id. Ties go to the smaller id, and
    ranks start at 1. Ids are whole numbers and unique. Rows without an id, a
    vector or a finite value in each component take no part. Vectors of
    different lengths meet as if filled up with zeros.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_column, vector_column, scale).checkpoint()
    n, width = whole.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 1, 1)
    sums = whole.mapInArrow(partial(_products, width), "i long, j long, x double").groupBy("i", "j").agg(
        F.sum("x").alias("x")).toArrow()
    gram = np.zeros((width, width))
    gram[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["x"].to_numpy()
    rotation = spark.sparkContext.broadcast(np.linalg.eigh((gram + gram.T) / 2)[1][:, ::-1])

    dealt = whole.repartitionByRange(n // BLOCK + 1, F.desc("size"), "id")
    blocks = (dealt.mapInArrow(partial(_pack, width, BLOCK, ["id"], _longest), "m binary, id binary, length double")
              .select(F.spark_partition_id().alias("lane"), F.monotonically_increasing_id().alias("number"),
                      F.col("m").alias("vm"), F.col("id").alias("vid"), F.col("length").alias("longest")).checkpoint())
    queries = whole.where(is_query)
    meet = partial(_meet, k, width, rotation)
    shape = "query_id long, vec_id long, score long"

    def packed(queries: DataFrame) -> DataFrame:
        return queries.mapInArrow(partial(_pack, width, QUERY_BLOCK, ["id", "floor"], _least_length),
                                  "m binary, id binary, floor binary, length double")

    def run(pairs: DataFrame) -> DataFrame:
        return pairs.select("m", "id", "floor", "vm", "vid").mapInArrow(meet, shape)

    # One block, so at most BLOCK vectors, goes to all queries.
    first = run(packed(queries.withColumn("floor", F.lit(LOWEST))).withColumn("number", F.lit(0).cast("long"))
                .join(F.broadcast(blocks.where("number = 0")), "number")).checkpoint()
    found = first
    others = blocks.where("number > 0")
    # Spark may deal out more parts than asked for; each has to be met.
    lanes = others.agg(F.max("lane")).first()[0]
    if lanes is not None:
        floors = first.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(LOWEST)).alias("floor"))
        known = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
        # One number for each part, that is for about BLOCK vectors.
        longest = others.groupBy("lane").agg(F.max("longest").alias("longest"))
        hopeful = (packed(known).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes))))
                   .join(F.broadcast(longest), "lane")
                   # Room for rounding, as in best().
                   .where(F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("length")).drop("longest", "length"))
        found = first.unionAll(run(hopeful.join(others, "lane")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
