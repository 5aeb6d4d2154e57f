"""Groups of documents with nearly the same text.

A document stands for its set of word shingles, and two documents are linked
if their sets overlap enough (Jaccard similarity). A group is all documents
that links connect.

Signatures are circulant MinHash: one permutation scatters the shingles, and
a second one, shifted by one place for each coordinate, gives all
coordinates. Two documents are compared if a band of coordinates agrees; at
the threshold a pair is missed less than once in a million.

- Documents with equal sets are one from the start.
- In each bucket of a band, the member with the smallest id is compared with
  the others on their full sets. So a million copies take a million
  comparisons and not their square, and end up in one group.
- Buckets that still hold several groups are crowded by texts that share a
  common passage and little else. Their members meet again on rare shingles:
  sets that are similar enough share one of the few rarest shingles of each
  (prefix filter), and the smaller set one that a merely common passage can't
  provide. Ever more of the sets that lead in this way are compared with the rest.
- Large buckets of rare shingles hold a crowd of texts that are all nearly, or
  just about, similar enough. Such a crowd shares many buckets, so those with the
  same smallest id are put together, and their members are compared once, block
  by block, as matrix products.

So every pair that agrees in a band is compared, joined by others, or ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.bitmap import id_bitmap, perhaps_in, sift
from pitchside.llm.components import connected_components
from pitchside.llm.session import free_shuffles
from pitchside.llm.words import LOWER, mix, slices

BAND_ROWS = 5
#: Chance of missing a pair right at the threshold.
MISS = 1e-6
#: How many times more pivots each pass takes from a bucket that is still open.
PIVOT_GROWTH = 8
#: Buckets with more members than this are compared block by block.
CROWD = 32
#: Members of a crowd that are compared at once, all their shingles, and shingles in a matrix.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 18
COLUMNS_AT_ONCE = 2048
#: Shingles are told apart in this many bits when it is counted which ones are common.
COUNTER_BITS = 20


def bands_for(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with a chance below MISS."""
    return int(np.ceil(np.log(MISS) / np.log1p(-(percent / 100) ** BAND_ROWS)))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text.

    A text with fewer words has its whole sequence as its one shingle.
    """
    for s in slices(texts, LOWER):
        at, hashes = s.runs(words)
        edges = np.searchsorted(at, s.bounds)
        for doc, n in enumerate(np.diff(s.bounds)):
            if n >= words:
                yield np.unique(hashes[edges[doc]:edges[doc + 1]])
            elif n:
                own = s.hashes[s.bounds[doc]:s.bounds[doc + 1]]
                yield np.array([xxhash.xxh64_intdigest(own.tobytes(), seed=int(n))], dtype=np.uint64)
            else:
                yield np.empty(0, dtype=np.uint64)


def _permuted(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets: one row a set, size coordinates."""
    scattered = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), size), dtype=np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(_permuted(scattered + np.uint32(k)), starts)
    return out


def _sign(words: int, bands: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and band hashes of each document's set."""
    for batch in batches:
        sizes, digests, hashes = [], [], []
        pending: list[np.ndarray] = []

        def sign(pending: list[np.ndarray], hashes: list) -> None:
            full = [x for x in pending if len(x)]
            rows = iter(())
            if full:
                folded = np.zeros((len(full), bands), dtype=np.uint64)
                own = signatures(full, bands * BAND_ROWS).reshape(len(full), bands, BAND_ROWS)
                for k in range(BAND_ROWS):
                    folded = mix(folded + own[:, :, k])
                rows = iter((folded + np.arange(bands, dtype=np.uint64)).view(np.int64))
            hashes.extend(next(rows) if len(x) else None for x in pending)
            pending.clear()

        for own in shingle_sets(batch["text"], words):
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
            pending.append(own)
            if sum(map(len, pending[-1:])) > 1 << 17 or len(pending) == 256:
                sign(pending, hashes)
        sign(pending, hashes)
        yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                               pa.array(hashes, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])


def _compare(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        similar = []
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            for a, b in zip(shingle_sets(part["a_text"], words), shingle_sets(part["b_text"], words), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _common(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's sets hold a shingle of each class."""
    total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for own in shingle_sets(batch["text"], words):
            np.add.at(total, (own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
    at = np.flatnonzero(total)
    yield pa.record_batch([pa.array(at), pa.array(total[at])], ["class", "n"])


def _rarest(words: int, percent: int, counts: Broadcast, batches: Iterator[pa.RecordBatch]):
    """The shingles of each text of which similar texts share at least one."""
    for batch in batches:
        rows, sizes, found, short = [], [], [], []
        for row, own in enumerate(shingle_sets(batch["text"], words)):
            n = len(own)
            if n:
                often = counts.value[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                rare = own[np.lexsort((own, often))[:n + percent * -n // 100 + 1]]
                rows += [row] * len(rare)
                sizes += [n] * len(rare)
                found.append(rare)
                # The smaller of two similar sets has their first common shingle among these.
                short.append((n - np.arange(len(rare))) * (100 + percent) >= 2 * percent * n)
        if found:
            yield pa.record_batch([batch["id"].take(pa.array(rows)), pa.array(sizes, pa.int64()),
                                   pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(short))],
                                  ["id", "n_shingles", "bucket", "leads"])


def _rare_buckets(docs: DataFrame, ids: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents with some ids by their rarest shingles; of two similar ones, one at least leads in a common bucket."""
    wanted = id_bitmap(ids)
    told = sift(docs, wanted, then=partial(_common, words), schema="class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counts[told["class"].to_numpy()] = told["n"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(counts)
    kind = docs.schema["id"].dataType.simpleString()
    return sift(docs, wanted, then=partial(_rarest, words, percent, sent),
                schema=f"id {kind}, n_shingles long, bucket long, leads boolean")


def _sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            own = pa.array([x.view(np.int64) for x in shingle_sets(part["text"], words)], pa.list_(pa.int64()))
            yield pa.record_batch([part["id"], own], ["id", "own"])


def spanning_links(sets: list[np.ndarray], groups: list, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets of different groups, as few as connect them all.

    Sets become rows of zeros and ones, and a matrix product gives all
    intersections at once. Shingles of one set alone can't matter.
    """
    values, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    column = (np.cumsum(count > 1) - 1)[at]
    shared = count[at] > 1
    rows, column = rows[shared], column[shared]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for a in range(0, int((count > 1).sum()), COLUMNS_AT_ONCE):
        part = (column >= a) & (column < a + COLUMNS_AT_ONCE)
        matrix = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
        matrix[rows[part], column[part] - a] = 1
        both += matrix @ matrix.T
    # 100 * both >= percent * (a + b - both), with whole numbers that a float32 holds up to sets of 80,000.
    similar = both.astype(np.int64) * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    codes = np.unique(np.array(groups), return_inverse=True)[1]
    similar &= codes[:, None] != codes[None, :]
    parent = {g: g for g in groups}

    def root(g):
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    links = []
    for i, j in np.argwhere(np.triu(similar, 1)):
        a, b = root(groups[i]), root(groups[j])
        if a != b:
            parent[a] = b
            links.append((i, j))
    return links


def _meet(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            rows = [x for side in ("left", "right") for x in batch[side][at].as_py() or ()]
            links = spanning_links([np.array(x["own"], dtype=np.int64) for x in rows], [x["group"] for x in rows], percent)
            ids = batch.schema.field("left").type.value_type.field("id").type
            yield pa.record_batch([pa.array([rows[i]["id"] for i, _ in links], ids),
                                   pa.array([rows[j]["id"] for _, j in links], ids)], ["a", "b"])


def _compare_crowds(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links in crowds: every member against every other, in blocks of about BLOCK."""
    kind = docs.schema["id"].dataType.simpleString()
    sets = sift(docs, id_bitmap(members), then=partial(_sets, words), schema=f"id {kind}, own array<long>")
    sizes = members.groupBy("crowd").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    blocks = (members.join(sizes, "crowd").join(sets, "id")
              .groupBy("crowd", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("id", "group", "own")).alias("held")).checkpoint())
    pairs = blocks.select("crowd", "block", F.col("held").alias("left"),
                          F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"))
    others = blocks.where("blocks > 1").select("crowd", F.col("block").alias("other"), F.col("held").alias("right"))
    return (pairs.join(others, ["crowd", "other"], "left")
            .select("left", F.when(F.col("block") < F.col("other"), F.col("right")).alias("right"))
            .mapInArrow(partial(_meet, percent), f"a {kind}, b {kind}"))


def _open(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their group, of buckets that have a leader and two groups or more."""
    columns = ["id", "n_shingles", "bucket", "leads"]
    grouped = (members.select(columns).join(groups.withColumnRenamed("component", "group"), "id", "left")
               .withColumn("group", F.coalesce("group", "id")))
    several = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                               F.bool_or("leads").alias("led")).where("low < high and led")
    return grouped.join(several.select("bucket"), "bucket").select(*columns, "group").checkpoint()


def link_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Each document's id, n_shingles, component_id and kept.

    component_id is the smallest id of the document's group, and kept tells
    whether that is the document itself. A null or empty text has no shingles
    and stays alone, as does a row without an id. Ids should be unique; rows
    that share one belong to one group. A to Z count as lower case. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    signed = docs.mapInArrow(partial(_sign, words, bands_for(percent)),
                             f"id {kind}, n_shingles long, digest binary, bands array<long>").checkpoint()
    linked = signed.where("id is not null and n_shingles > 0")
    classes = linked.groupBy("digest").agg(F.min("id").alias("first"))
    equal = linked.join(classes, "digest").where("id != first").select("id", "first").checkpoint()

    firsts = linked.join(equal, "id", "left_anti")
    # Equal sets already point to the smallest id among them.
    own = equal.select("id", F.col("first").alias("component"))
    links, groups, pivots = equal, own.unionAll(equal.select("first", "first").distinct()), 1
    members = _open(firsts.select("id", "n_shingles", F.explode("bands").alias("bucket"), F.lit(True).alias("leads")),
                    groups)
    on_bands = True
    while not members.isEmpty():
        free_shuffles(docs.sparkSession)
        lane = F.pmod(F.xxhash64("id"), F.lit(pivots))
        chosen = members.where("leads").groupBy("bucket", lane.alias("lane")).agg(
            F.min(F.struct("id", "n_shingles", "group")).alias("pivot"))
        pairs = (members.join(chosen, "bucket").where("group != pivot.group and id != pivot.id")
                 .where(f"100 * least(n_shingles, pivot.n_shingles) >= {percent} * greatest(n_shingles, pivot.n_shingles)")
                 .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b"))
                 .distinct().checkpoint())
        texts = perhaps_in(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        met = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
               .join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
               .select("a", "b", "a_text", "b_text")
               .mapInArrow(partial(_compare, words, percent), f"a {kind}, b {kind}").checkpoint())
        if not met.isEmpty():
            links = links.unionAll(met)
            groups = connected_components(links)
        if on_bands:
            crowded = _open(members, groups)
            members = _open(_rare_buckets(docs, crowded, words, percent), groups)
            crowds = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("crowd"))
                      .where(F.col("n") > CROWD).select("bucket", "crowd").checkpoint())
            if not crowds.isEmpty():
                gathered = members.join(crowds, "bucket").select("crowd", "id", "n_shingles", "group").distinct().checkpoint()
                links = links.unionAll(_compare_crowds(gathered, docs, words, percent).checkpoint())
                groups = connected_components(links)
                members = _open(members.join(crowds, "bucket", "left_anti"), groups)
            on_bands = False
        else:
            done = chosen.select("bucket", F.col("pivot.id").alias("id"))
            members = _open(members.join(done, ["bucket", "id"], "left_anti"), groups)
            pivots *= PIVOT_GROWTH
    return (signed.join(groups, "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
