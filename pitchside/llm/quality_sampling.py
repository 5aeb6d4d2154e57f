"""Selection of documents that look like known good text, by importance resampling.

Two generative models over hashed n-grams are fitted, one on texts labelled
good and one on all texts. A document's log weight is the log ratio of its
probabilities under the two. Gumbel noise is added and the k highest stay,
which draws k documents in proportion to their weights without replacement.

The n-grams are single words, pairs of words, and pairs of word shapes. A
shape tells letter case, punctuation, digits, length and whether the word
repeats the one before it. Each family has its own 65,536 buckets.

k can be given. The k-th highest score is then found by counting scores in ever
narrower ranges, so nothing has to be sorted as a whole. Without k, it is the
number of documents that score at least as high as `keep` of the known good ones
do, which makes the k-th highest score a quantile over a bounded sample. Half of
that sample fits the target model and the other half gives the quantile, so good
texts that the model never saw are not held to a higher standard.

A good text can still be toxic. With labels for that, documents that show signs
of toxicity go, however good they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm import toxicity
from pitchside.llm.words import Slice, mix, slices
from pitchside.sources.storage import ensure_checkpoint_dir

BUCKETS = 1 << 16
#: Ranges that scores are counted in at once, and scores few enough to be looked at one by one.
RANGES, FEW = 1024, 10_000
#: Labelled good texts in the sample.
GOOD_TEXTS = 10_000
#: Weight of all texts in the target model, in n-grams for each bucket in use, by family. There are
#: countless words, and a sample says little about each; shapes are few and well counted.
PRIORS = (100, 100, 1)

UPPER = np.array([65 <= b < 91 for b in range(256)])
DIGIT = np.array([48 <= b < 58 for b in range(256)])
MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _in_words(s: Slice, table: np.ndarray) -> np.ndarray:
    """How many bytes of a class each word has."""
    total = np.zeros(len(s.data) + 1, dtype=np.int32)
    np.cumsum(table[s.data], out=total[1:])
    return total[s.ends] - total[s.begins]


def _features(texts: pa.Array) -> Iterator[tuple[Slice, np.ndarray]]:
    """For each slice, one bucket of each family for every word."""
    for s in slices(texts):
        n = len(s.hashes)
        if not n:
            yield s, np.empty((3, 0), dtype=np.int64)
            continue
        first = np.zeros(n, dtype=bool)
        first[s.bounds[:-1][np.diff(s.bounds) > 0]] = True
        length, upper = s.ends - s.begins, _in_words(s, UPPER)
        marks, digits = _in_words(s, MARK), _in_words(s, DIGIT)
        case = np.where(upper == 0, 0, np.where(upper + marks + digits == length, 2 - (upper == 1), 3 - 2 * (upper == 1)))
        before = np.where(first, np.uint64(0), np.roll(s.hashes, 1))
        shape = (case + 4 * np.minimum(marks, 3) + 16 * (digits > 0)
                 + 32 * np.searchsorted([3, 7, 15], length, "right") + 128 * (before == s.hashes))
        shapes = shape + 256 * np.where(first, 0, np.roll(shape, 1))
        pair = mix(before * np.uint64(3) + s.hashes) >> np.uint64(48)
        yield s, np.stack([(s.hashes >> np.uint64(48)).astype(np.int64), pair.astype(np.int64) + BUCKETS,
                           shapes + 2 * BUCKETS])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each bucket in a task's texts, and in the good ones among them."""
    total = np.zeros((2, 3 * BUCKETS), dtype=np.int64)
    for batch in batches:
        good = batch["good"].to_numpy(zero_copy_only=False)
        for s, buckets in _features(batch["text"]):
            total[0] += np.bincount(buckets.ravel(), minlength=3 * BUCKETS)
            own = np.repeat(good[s.first:s.first + s.documents], np.diff(s.bounds))
            total[1] += np.bincount(buckets[:, own].ravel(), minlength=3 * BUCKETS)
    at = np.flatnonzero(total[0])
    yield pa.record_batch([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["bucket", "n", "good"])


def log_ratios(counts: pa.Table) -> np.ndarray:
    """Log of target over raw probability of each bucket."""
    both = np.zeros((2, 3 * BUCKETS))
    both[:, counts["bucket"].to_numpy()] = counts["n"].to_numpy(), counts["good"].to_numpy()
    ratios = np.zeros(3 * BUCKETS)
    for a, prior in zip(range(0, 3 * BUCKETS, BUCKETS), PRIORS, strict=True):
        raw, good = both[:, a:a + BUCKETS]
        if not good.sum():
            continue
        share = raw / raw.sum()
        seen = raw > 0
        weight = prior * seen.sum()
        target = (good + weight * share) / (good.sum() + weight)
        ratios[a:a + BUCKETS][seen] = np.log(target[seen] / share[seen])
    return ratios


def _weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    weights = np.zeros(len(texts))
    for s, buckets in _features(texts):
        total = np.concatenate([[0], np.cumsum(ratios[buckets].sum(axis=0))])
        weights[s.first:s.first + s.documents] = np.diff(total[s.bounds])
    return weights


def _weigh(sent: Broadcast, signs: Broadcast | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch["id"], pa.array(_weights(batch["text"], sent.value)),
                               pa.array(_toxic(batch["text"], signs))], ["id", "log_weight", "toxic"])


def _toxic(texts: pa.Array, signs: Broadcast | None) -> np.ndarray:
    return toxicity.strongest(texts, *signs.value) > 0 if signs else np.zeros(len(texts), dtype=bool)


def _select(at: int, sent: Broadcast, signs: Broadcast | None, lowest: float, batches: Iterator[pa.RecordBatch]):
    """Rows that score high enough and aren't toxic; the last column is the noise, and is dropped."""
    for batch in batches:
        texts = batch.column(at).fill_null("")
        scores = _weights(texts, sent.value) + batch.column(-1).to_numpy()
        yield batch.filter(pa.array((scores >= lowest) & ~_toxic(texts, signs))).select(list(range(batch.num_columns - 1)))


def _noise(column: str) -> Column:
    """Gumbel noise that depends on an id alone."""
    even = (F.pmod(F.xxhash64(column, F.lit("noise")), F.lit(1 << 40)) + 0.5) / (1 << 40)
    return -F.log(-F.log(even))


def _scored(rows: DataFrame, sent: Broadcast, signs: Broadcast | None = None) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.select("id", "text").mapInArrow(partial(_weigh, sent, signs), f"id {kind}, log_weight double, toxic boolean")
            .withColumn("score", F.col("log_weight") + _noise("id")))


def fit(rows: DataFrame, good: DataFrame, keep: float) -> tuple[Broadcast, float]:
    """The log ratios of all buckets, and the score of the last document that stays."""
    ids = good.where("id is not null").distinct()
    chosen = (ids.orderBy(F.xxhash64("id"), "id").limit(GOOD_TEXTS)
              .withColumn("good", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0))
    marked = rows.join(F.broadcast(chosen), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = (marked.mapInArrow(_count, "bucket long, n long, good long")
              .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow())
    sent = rows.sparkSession.sparkContext.broadcast(log_ratios(counts))
    others = rows.join(F.broadcast(chosen.where("not good").select("id")), "id", "left_semi")
    lowest = _scored(others, sent).agg(F.percentile("score", F.lit(1 - keep))).first()[0]
    return sent, float("-inf") if lowest is None else lowest


def kth_highest(scores: DataFrame, k: int) -> float:
    """A bound with exactly k of the column `score` at or above it, halfway to the next
    lower score. Equal scores stay together, so they can make it more than k; with k
    rows or fewer, the bound is below all. Each step reads scores once."""
    low, high, rows = scores.agg(F.min("score"), F.max("score"), F.count("score")).first()
    if k >= rows:
        return float("-inf")
    if k <= 0:
        return float("inf")
    above = 0  # scores over the range that is still looked at
    while rows > FEW and (high - low) / RANGES > abs(high) * 1e-12:
        width = (high - low) / RANGES
        at = F.least(F.floor((F.col("score") - low) / width), F.lit(RANGES - 1))
        counted = (scores.where(F.col("score").between(low, high)).groupBy(at.alias("at"))
                   .agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
                   .orderBy(F.desc("at")).collect())
        for part in counted:
            if above + part["n"] >= k:
                low, high, rows = part["low"], part["high"], part["n"]
                break
            above += part["n"]
    for score, n in scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy(F.desc("score")).collect():
        above += n
        if above >= k:
            below = scores.where(F.col("score") < score).agg(F.max("score")).first()[0]
            return float("-inf") if below is None else (score + below) / 2
    raise AssertionError("scores changed while they were counted")


def expected_good(docs: DataFrame, good: Column, labels: DataFrame) -> int | None:
    """How many documents are good, if as many of them are as of the labelled ones for
    which `good` is known. None if no label is good."""
    share = labels.agg(F.avg(good.cast("int"))).first()[0]
    return round(share * docs.count()) if share else None


def _signs(rows: DataFrame, labels: DataFrame | None, id_column: str) -> Broadcast | None:
    if labels is None:
        return None
    found = toxicity.learn(rows, labels.select(F.col(id_column).alias("id"), "toxic"))
    return rows.sparkSession.sparkContext.broadcast(found)


def resample(docs: DataFrame, good: DataFrame, keep: float = 0.999, id_column: str = "doc_id",
             text_column: str = "text", labels: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """Each document's id, log_weight, score (with noise) and kept.

    good has the ids of documents known to be good; GOOD_TEXTS of them, picked
    by a hash, are used. Without any, all documents stay. A null or empty text
    has log weight 0. The noise of a document depends on its id alone, so runs
    agree. labels has ids and toxic (0 or 1); with it, documents that show signs
    of toxicity are not kept. With k, exactly k of the other documents stay, or
    all if there are fewer; rows equal in id and text stay or go together. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sent, lowest = fit(rows, good.select(F.col(id_column).alias("id")), keep)
    signs = _signs(rows, labels, id_column)
    scored = _scored(rows, sent, signs)
    if k is not None:
        ensure_checkpoint_dir(rows.sparkSession)
        scored = scored.checkpoint()
        lowest = kth_highest(scored.where("not toxic").select("score"), k)
    return (scored.withColumn("kept", (F.col("score") >= lowest) & ~F.col("toxic")).drop("toxic").withColumnRenamed("id", id_column))


def keep_good(docs: DataFrame, good: DataFrame, keep: float = 0.999, id_column: str = "doc_id",
              text_column: str = "text", labels: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """The rows of docs that resample keeps, with all their columns."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sent, lowest = fit(rows, good.select(F.col(id_column).alias("id")), keep)
    signs = _signs(rows, labels, id_column)
    if k is not None:
        ensure_checkpoint_dir(rows.sparkSession)
        lowest = kth_highest(_scored(rows, sent, signs).where("not toxic").select("score").checkpoint(), k)
    noise = "noise".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other name, so it is new
    return (docs.select("*", _noise(id_column).alias(noise))
            .mapInArrow(partial(_select, docs.columns.index(text_column), sent, signs, lowest), docs.schema))
