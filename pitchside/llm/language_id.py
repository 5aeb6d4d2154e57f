"""Language of a text, by prediction by partial matching.

For each language, a tree of byte contexts of up to `order` bytes holds how
often each byte followed. A byte that a context has not seen is coded by an
escape and the next shorter context (escape method C, without exclusion). The
statistics are frozen after training, so each text has an exact code length
under every language, and the language with the shortest code is its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.words import LOWER

ORDER = 3
#: Labelled texts of each language that the trees are built from.
TRAINING_TEXTS = 400
#: Parts of each language that are ranked on their own first, so that the last ranking sees few rows.
PARTS = 32
CODED_AT_ONCE = 1 << 19
_letter = regex.compile(r"\p{L}").search


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, itself and the `order` bytes before it as one number; where texts begin.

    Line ends stand before each text.
    """
    lead = b"\n" * order
    data = LOWER[np.frombuffer(lead + lead.join(texts), dtype=np.uint8)].astype(np.int64)
    value = np.zeros(len(data) - order, dtype=np.int64)
    for k in range(order + 1):
        value = (value << 8) + data[k:len(value) + k]
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + order) - sizes - order
    own = np.ones(len(value), dtype=bool)
    for k in range(order):
        own[(starts[1:] - order + k)] = False
    return value[own], np.cumsum(sizes) - sizes


def _count(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if text:
                found, n = np.unique(_grams([text.encode()], order)[0], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                                      ["lang", "gram", "n"])


class ContextTrees:
    """Code lengths in bits, for every language at once."""

    def __init__(self, counts: pa.Table, order: int) -> None:
        self.languages = sorted(set(counts["lang"].to_pylist()))
        self.order = order
        place = {x: i for i, x in enumerate(self.languages)}
        lang = np.array([place[x] for x in counts["lang"].to_pylist()], dtype=np.int64)
        gram, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
        self.grams, self.costs, self.contexts, self.escapes = [], [], [], []
        for k in range(order + 1):
            grams, at = np.unique(gram & (1 << 8 * (k + 1)) - 1, return_inverse=True)
            seen = np.zeros((len(grams), len(self.languages)))
            np.add.at(seen, (at, lang), n)
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            total, distinct = (np.zeros((len(contexts), len(self.languages))) for _ in range(2))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                # A context that a language never met costs nothing to leave.
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
                known = -np.log2(seen / (total + distinct)[of])
            shorter = self._code(grams & (1 << 8 * k) - 1, k - 1) if k else np.full(seen.shape, 8.0)
            self.contexts.append(contexts)
            self.escapes.append(escape)
            self.grams.append(grams)
            self.costs.append(np.where(seen > 0, known, escape[of] + shorter))

    def _code(self, gram: np.ndarray, k: int) -> np.ndarray:
        """Bits of the last byte of each gram after the k bytes before it."""
        if k < 0:
            return np.full((len(gram), len(self.languages)), 8.0)
        at = np.minimum(np.searchsorted(self.grams[k], gram), len(self.grams[k]) - 1)
        out = self.costs[k][at]
        new = np.flatnonzero(self.grams[k][at] != gram)
        if len(new):
            context = gram[new] >> 8
            at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
            left = np.where((self.contexts[k][at] == context)[:, None], self.escapes[k][at], 0)
            out[new] = left + self._code(gram[new] & (1 << 8 * k) - 1, k - 1)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each non-empty text under each language."""
        gram, starts = _grams(texts, self.order)
        bits = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(gram), CODED_AT_ONCE):
            part = self._code(gram[a:a + CODED_AT_ONCE], self.order)
            first, j = int(np.searchsorted(starts, a, "right")) - 1, int(np.searchsorted(starts, a + len(part)))
            bits[first:j] += np.add.reduceat(part, np.maximum(starts[first:j] - a, 0), axis=0)
        return bits


def train(labelled: DataFrame, order: int = ORDER, texts: int = TRAINING_TEXTS) -> ContextTrees | None:
    """Build the trees from (id, text, lang); None if no row has both a text and a language.

    At most `texts` texts of each language are used, picked by a hash of their
    ids, so what reaches the driver is bounded.
    """
    rows = labelled.where("lang is not null and length(text) > 0")
    chosen = rows.select("id", "lang", F.xxhash64("id").alias("h")).withColumn("part", F.pmod(F.hash("id"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("h", "id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= texts)
    chosen = chosen.select("id").distinct()
    counts = (rows.join(F.broadcast(chosen), "id").select("lang", "text")
              .mapInArrow(partial(_count, order), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    return ContextTrees(counts, order) if counts.num_rows else None


def _predict(trees: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = trees.value
    for batch in batches:
        best, score = ["und"] * batch.num_rows, [0.0] * batch.num_rows
        pending: list[tuple[int, bytes]] = []

        def settle() -> None:
            bits = model.code_lengths([raw for _, raw in pending])
            share = np.exp2(bits.min(axis=1, keepdims=True) - bits)
            share /= share.sum(axis=1, keepdims=True)
            for (row, _), lang, likely in zip(pending, bits.argmin(axis=1), share.max(axis=1), strict=True):
                best[row], score[row] = model.languages[lang], float(likely)
            pending.clear()

        size = 0
        for row, text in enumerate(batch["text"]):
            text = text.as_py()
            if model and text and _letter(text):
                pending.append((row, text.encode()))
                size += len(pending[-1][1])
                if size > CODED_AT_ONCE:
                    settle()
                    size = 0
        if pending:
            settle()
        yield pa.record_batch([batch["id"], pa.array(best), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])


def predict(docs: DataFrame, trees: ContextTrees | None, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Each document's id, lang_pred and score, from its whole text alone.

    score is the share of the chosen language if all are equally likely at
    first. Texts without a letter, and all texts if nothing was learned, are
    `und` with score 0. Ties go to the first language by name. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(trees)
    return (rows.mapInArrow(partial(_predict, sent), f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
