"""Phrases whose words occur together more often than apart, by language.

Word runs are counted in weighted acyclic automata: a state stands for a run of
words, and its weight is the number of places where the run occurs.

1. Each slice of text (a shard) gives an automaton. It is built state by state
   from the sorted runs, and written out as its paths with their weights.
2. The paths of all shards are dealt out by ranges of prefixes. Each range is one
   automaton, in which equal paths are united and their weights add up.
3. A phrase is scored by the weights of its parts. These are found by running
   the parts through the united automaton, which is a join on their words.

A phrase is never more frequent than two neighbouring words of it. So a first
pass counts hashes of neighbours, and only runs whose neighbours may be frequent
enough are written out. This saves work and never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.bitmap import broadcast_bitmap
from pitchside.llm.words import LOWER, WORD_BASE, Slice, mix, slices
from pitchside.sources.storage import fresh_folder

#: Bytes that end a piece of text; no phrase goes beyond them.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[list(b" \t")] = False
#: Paths that a task unites at once.
UNITED_ROWS = 1 << 16


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[Slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices with their words' languages (as places in the batch's list of languages), the hashes of
    words and of neighbours by language, and which words have a neighbour to their right in their piece."""
    langs = batch["lang"].dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    of_document = langs.indices.to_numpy()
    for s in slices(batch["text"], LOWER, IN_WORD):
        if not len(s.begins):
            continue
        lang = of_document[s.first + s.owners()]
        piece = np.cumsum(ENDS_PIECE[s.data])[s.begins] + s.owners()
        own = s.hashes ^ seeds[lang]
        yield s, lang, mix(own), mix(own[:-1] * np.uint64(WORD_BASE) + s.hashes[1:]), piece[1:] == piece[:-1]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each pair of neighbours occurs, by hash."""
    for batch in batches:
        for _, _, words, pairs, linked in _shards(batch):
            hashes, n = np.unique(np.concatenate([words, pairs[linked]]), return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], ["h", "n"])


def _paths(longest: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's automaton as rows (lang, w0, w1, …, n), and a row without words for the number of all words.

    A run begins at every word that may be frequent, and goes on as far as neighbours
    may be and longest allows. It is counted once, at the state where it ends.
    """
    names = ["lang", *(f"w{i}" for i in range(longest)), "n"]
    for batch in batches:
        langs = batch["lang"].dictionary_encode().dictionary
        for s, lang, words, pairs, linked in _shards(batch):
            total = np.bincount(lang, minlength=len(langs))
            yield pa.record_batch([langs, *[pa.nulls(len(langs), pa.string())] * longest, pa.array(total)], names)
            known = frequent.value.holds(words)
            goes_on = np.zeros(len(words) + longest, dtype=bool)
            goes_on[:len(words) - 1] = linked & known[1:] & frequent.value.holds(pairs)
            at = np.flatnonzero(known)
            if not len(at):
                continue
            _, first, label = np.unique(s.hashes[at], return_index=True, return_inverse=True)
            spelled = pa.array([s.data[a:b].tobytes() for a, b in zip(s.begins[at[first]], s.ends[at[first]], strict=True)],
                               pa.binary())
            order = pc.sort_indices(spelled)
            vocabulary = spelled.take(order).cast(pa.string())
            rank = np.empty(len(order), dtype=np.int64)
            rank[order.to_numpy()] = np.arange(len(order))
            labels = np.zeros(len(words) + longest, dtype=np.int64)
            labels[at] = rank[label]
            state = lang[at].astype(np.int64)
            for depth in range(longest):
                _, first, state = np.unique(state << 32 | labels[at + depth], return_index=True, return_inverse=True)
                ends = ~goes_on[at + depth] if depth < longest - 1 else np.ones(len(at), dtype=bool)
                n = np.bincount(state[ends], minlength=len(first))
                place = at[first[n > 0]]
                run = [vocabulary.take(pa.array(labels[place + i])) for i in range(depth + 1)]
                run += [pa.nulls(len(place), pa.string())] * (longest - depth - 1)
                yield pa.record_batch([langs.take(pa.array(lang[place])), *run, pa.array(n[n > 0])], names)
                at, state = at[~ends], state[~ends]


def _unite(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of the states on sorted paths: where a path leaves the one before, new states begin.

    States on the first and last path may go on in another part. They are always
    written, others only if their weight is the least or more.
    """
    def united(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        weights, names = paths["n"].to_numpy(), paths.schema.names
        new = np.zeros(len(weights), dtype=bool)
        new[0] = True
        for depth, name in enumerate(names[:-1]):
            code = pc.fill_null(paths[name].dictionary_encode().indices, -1).to_numpy()
            new[1:] |= code[1:] != code[:-1]
            if not depth:
                continue
            begins = np.flatnonzero(new)
            n = np.add.reduceat(weights, begins)
            wanted = n >= least
            wanted[[0, -1]] = True
            # The row without words has its own state; deeper down, nothing follows where a run has ended.
            wanted &= (code[begins] >= 0) | (depth == 1)
            if depth == 1:
                wanted |= code[begins] < 0
            rows = paths.take(pa.array(begins[wanted]))
            columns = [rows[c] if i <= depth else pa.nulls(len(rows), pa.string()) for i, c in enumerate(names[:-1])]
            yield pa.record_batch([*columns, pa.array(n[wanted])], names)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= UNITED_ROWS:
            yield from united(held)
            held = []
    if held:
        yield from united(held)


def count_runs(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """(lang, words, n): exact counts of all runs of one to longest words that occur least times.

    docs has the columns lang and text, without nulls. The row of a language whose
    words are empty has the number of all its words.
    """
    hashes = docs.mapInArrow(_neighbours, "h long, n long")
    frequent = broadcast_bitmap(hashes.groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    run = [f"w{i}" for i in range(longest)]
    shape = ", ".join(["lang string", *(f"{w} string" for w in run), "n long"])
    # Sorted paths take far less room in columns than as checkpointed rows.
    folder = fresh_folder(docs.sparkSession, "word-runs")
    docs.mapInArrow(partial(_paths, longest, frequent), shape).write.parquet(folder)
    paths = docs.sparkSession.read.schema(shape).parquet(folder)
    united = (paths.repartitionByRange("lang", *run).sortWithinPartitions("lang", *run)
              .mapInArrow(partial(_unite, least), shape))
    return (united.groupBy("lang", *run).agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | F.col("w0").isNull())
            .select("lang", F.array_compact(F.array(*run)).alias("words"), "n"))


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z only) and cut into pieces at .,;:!? and line
    ends, and pieces into words at spaces and tabs. A phrase has two to longest
    words and occurs a times, which is least or more. Cut in two parts that occur
    l and r times, it scores 2,000,000 * a / (l + r), rounded down; the cut with
    the lowest score counts, the first one on ties. n is the number of all words
    of the language. Phrases go that lie inside a longer one with at least
    covered percent of their count. The top ones of each language remain, ties by
    a (more first) and then by the phrase.

    A null language is und, a null text is empty. Repeated rows count each time.
    Very long texts are one shard of their own. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(lang_column, F.lit("und")).cast("string").alias("lang"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    runs = count_runs(docs, longest, least).checkpoint()
    size = F.size("words")
    phrases = runs.where(size > 1).withColumnRenamed("n", "a")

    def weight(of: str, name: str) -> DataFrame:
        return runs.select("lang", F.col("words").alias(of), F.col("n").alias(name))

    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                    F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
            .join(weight("left", "l"), ["lang", "left"]).join(weight("right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")))
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (phrases.where(size > 2)
             .select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
             .select("lang", "a", "k", "words", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("at"))
             .groupBy("lang", F.slice("words", F.col("at"), F.col("k")).alias("words"))
             .agg((F.max("a").cast("decimal(20, 0)") * 100).alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(inner, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < F.col("a").cast("decimal(20, 0)") * covered))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    totals = runs.where(size == 0).select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            "n", "score")
