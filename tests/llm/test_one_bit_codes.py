"""Nearest vectors by one-bit codes against all cosines."""

import numpy as np
import pytest

from pitchside.llm import one_bit_codes
from pitchside.llm.session import prepare

SHAPE = "vec_id long, embedding array<float>, id int, v string"


def expected(rows, every, k):
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable], dtype=np.float32).astype(float)
    sizes = np.sqrt((x * x).sum(axis=1))
    found = {}
    for at in np.flatnonzero(ids % every == 0):
        scores = (x * x[at]).sum(axis=1) / (sizes * sizes[at])
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
        found[int(ids[at])] = [(int(ids[j]), scores[j]) for j in order]
    return found


@pytest.mark.parametrize("block", [one_bit_codes.BLOCK, 4096])
def test_recall_scores_and_ties(spark, block, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(one_bit_codes, "BLOCK", block)
    pick = np.random.default_rng(5)
    x = pick.standard_normal((3000, 24)).astype(np.float32)
    x[1000:1600] = x[7]
    x[1600:1700] = x[9] + 0.01 * pick.standard_normal((100, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(4000, None), (4050, [0.0] * 24), (4100, [float("nan")] * 24), (4150, [None] + [1.0] * 23), (None, [1.0] * 24)]
    found = one_bit_codes.nearest_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], SHAPE), "id % 50 = 0", k=5)
    got = {}
    for query, rank, other, score in sorted(map(tuple, found.collect())):
        got.setdefault(query, []).append((other, score))
        assert rank == len(got[query])
    want = expected(rows, 50, 5)
    assert got.keys() == want.keys() and all(len(got[q]) == 5 for q in got)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.99 * 5 * len(want)
    scores = {(q, i): s for q in want for i, s in want[q]}
    assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q in got for i, s in got[q])
    # Of many equal vectors, those with the smallest ids are named.
    assert [i for i, _ in got[1000]] == [7, 1001, 1002, 1003, 1004]


def test_few_or_no_vectors(spark):
    prepare(spark)
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (3, [1.0], 1, "x"), (5, [0.0, 2.0], 1, "x")], SHAPE)
    found = one_bit_codes.nearest_vectors(few, "id % 5 = 0")
    assert sorted(map(tuple, found.collect())) == [(0, 1, 3, 1.0), (0, 2, 5, 0.0), (5, 1, 0, 0.0), (5, 2, 3, 0.0)]
    assert one_bit_codes.nearest_vectors(few.limit(0), "id % 5 = 0").count() == 0
