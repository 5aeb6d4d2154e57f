"""Toxic documents, by words and pairs of words that give them away.

One insult in a long text hardly moves a score that sums over all words, so
the strongest sign alone decides. A sign's strength is how many more toxic than
clean texts hold it. Half of the labelled texts give the signs; the other half
shows how strong a sign must be to tell toxic texts from clean ones best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.words import SAME, letters, slices

#: Labelled texts in the sample, of toxic and of clean ones.
TEXTS = 10_000
#: Toxic texts that must hold a sign; fewer may share a word by chance.
LEAST_TEXTS = 5


def _signs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice, the place in texts and the hash of every word and pair of words."""
    for s in slices(pc.utf8_lower(texts), SAME, letters):
        owners = s.owners() + s.first
        for k in (1, 2):
            at, hashes = s.runs(k)
            yield owners[at], hashes.view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts of each batch that hold a sign."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for owners, hashes in _signs(batch["text"]):
            order = np.lexsort((owners, hashes))
            owners, hashes = owners[order], hashes[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (np.diff(hashes) != 0) | (np.diff(owners) != 0)
            found, place = np.unique(hashes[new], return_inverse=True)
            both = np.bincount(place, minlength=len(found))
            bad = np.bincount(place[toxic[owners[new]]], minlength=len(found))
            yield pa.record_batch([pa.array(found), pa.array(bad), pa.array(both - bad)], ["sign", "toxic", "clean"])


def strongest(texts: pa.Array, signs: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """The strength of the strongest sign in each text, 0 without any. signs are in order."""
    most = np.zeros(len(texts))
    if len(signs):
        for owners, hashes in _signs(texts):
            at = np.minimum(np.searchsorted(signs, hashes), len(signs) - 1)
            hit = signs[at] == hashes
            np.maximum.at(most, owners[hit], strengths[at[hit]])
    return most


def _try(sent: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch["toxic"], pa.array(strongest(batch["text"], *sent.value))], ["toxic", "strength"])


def least_strength(toxic: np.ndarray, strengths: np.ndarray) -> float:
    """The strength from which on the shares of toxic and clean texts differ most."""
    steps = np.unique(strengths[strengths > 0])
    if not len(steps) or toxic.all() or not toxic.any():
        return float("inf")
    below = [np.searchsorted(np.sort(strengths[own]), steps) / own.sum() for own in (toxic, ~toxic)]
    return float(steps[np.argmax(below[1] - below[0])])


def learn(rows: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The signs of toxic texts, in order, and their strengths.

    rows has id and text, labels id and toxic (0 or 1). An id with both labels
    is toxic. Without toxic or without clean texts there are no signs.
    """
    known = labels.where("id is not null and toxic is not null").groupBy("id").agg((F.max("toxic") == 1).alias("toxic"))
    toxic, clean = (known.where(kind).orderBy(F.xxhash64("id"), "id").limit(TEXTS) for kind in ("toxic", "not toxic"))
    chosen = toxic.unionAll(clean).withColumn("first", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0)
    marked = rows.join(F.broadcast(chosen), "id").select("text", "toxic", "first")
    counts = (marked.where("first").mapInArrow(_count, "sign long, toxic long, clean long")
              .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= LEAST_TEXTS)
              .select("sign", (F.col("toxic") / (F.col("clean") + 1)).alias("strength")).toArrow())
    signs, strengths = counts["sign"].to_numpy(), counts["strength"].to_numpy()
    order = np.argsort(signs)
    signs, strengths = signs[order], strengths[order]
    sent = rows.sparkSession.sparkContext.broadcast((signs, strengths))
    tried = marked.where("not first").mapInArrow(partial(_try, sent), "toxic boolean, strength double").toArrow()
    strong = strengths >= least_strength(tried["toxic"].to_numpy(), tried["strength"].to_numpy())
    return signs[strong], strengths[strong]
