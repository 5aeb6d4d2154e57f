"""A bitmap of fixed size that tells tasks which hashes are worth a shuffle.

Every task gets the bitmap, so it must not grow with the data: it has 2**28
bits (32 MiB) whatever is put in. A set bit means "perhaps", a clear one
"surely not". Users of the bitmap check each "perhaps" exactly, so a bitmap
that fills up costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 28


class Bitmap:
    """Bits that travel compressed; a task unpacks them on first use."""

    def __init__(self, words: np.ndarray) -> None:
        self.packed = pa.compress(words, codec="zstd", asbytes=True)

    @cached_property
    def words(self) -> np.ndarray:
        return np.frombuffer(pa.decompress(self.packed, 1 << (BITS - 3), codec="zstd"), dtype=np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash has its bit set."""
        found = self.words[(hashes >> np.uint64(64 - BITS + 6)).astype(np.int64)]
        found >>= hashes & np.uint64(63)
        return (found & np.uint64(1)).astype(bool)


def broadcast_bitmap(hashes: DataFrame, column: str = "h") -> Broadcast:
    """Broadcast the bitmap of a column of 64-bit hashes."""
    words = (hashes
             .select(F.shiftrightunsigned(column, 64 - BITS + 6).alias("slot"),
                     F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bits"))
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    bitmap[words["slot"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(Bitmap(bitmap))


def _sift(sent: Broadcast, then: Callable | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            perhaps = sent.value.holds(batch.column(-1).to_numpy().view(np.uint64))
            yield batch.filter(pa.array(perhaps)).select(batch.schema.names[:-1])

    return then(found()) if then else found()


def sift(rows: DataFrame, sent: Broadcast, column: str = "id", then: Callable | None = None,
         schema: str | None = None) -> DataFrame:
    """The rows whose id the bitmap of ids may hold. then works on their batches in
    the same Python process, which saves a second one; schema is that of its result."""
    return rows.select("*", F.xxhash64(column).alias("h")).mapInArrow(partial(_sift, sent, then), schema or rows.schema)


def id_bitmap(ids: DataFrame, column: str = "id") -> Broadcast:
    return broadcast_bitmap(ids.select(F.xxhash64(column).alias("h")))


def perhaps_in(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The rows whose id occurs in ids, and perhaps a few more, without a shuffle of rows."""
    return sift(rows, id_bitmap(ids, column), column)
