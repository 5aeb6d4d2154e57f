"""Drawing exactly k documents by importance resampling."""

import random

import pytest

import corpus_pipeline
from pitchside.llm import quality_sampling, queries
from pitchside.llm.session import prepare


def test_bound_has_k_scores_above_it(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(quality_sampling, "FEW", 5)
    monkeypatch.setattr(quality_sampling, "RANGES", 50)
    pick = random.Random(3)
    values = [pick.gauss(0, 1) for _ in range(300)] + [1e6, -1e6, 0.5, 0.5 + 1e-9]
    scores = spark.createDataFrame([(v,) for v in values], "score double").checkpoint()
    for k in (2, 150, 303):
        bound = quality_sampling.kth_highest(scores, k)
        assert sum(v >= bound for v in values) == k
    assert quality_sampling.kth_highest(scores, 304) == float("-inf") and quality_sampling.kth_highest(scores, 0) == float("inf")
    assert quality_sampling.kth_highest(scores.limit(0), 3) == float("-inf")
    # Equal scores stay together, however many they are.
    ties = spark.createDataFrame([(1.0,)] * 50 + [(2.0,), (0.0,)], "score double").checkpoint()
    assert quality_sampling.kth_highest(ties, 3) == 0.5


@pytest.mark.parametrize("k", [1, 40, 500])
def test_k_documents_stay(spark, k):
    prepare(spark)
    pick = random.Random(5)
    # Made up for the test; a column named as the operator's own noise must not disturb it.
    rows = [(i, " ".join(pick.choices(["ball", "goal", "pass", "wing"], k=50)) if i % 4 else "BUY!! NOW!! " * 25, "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, "x")], "doc_id long, text string, noise string")
    good = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    kept = {r.doc_id: r.score for r in quality_sampling.resample(docs, good, k=k).where("kept").collect()}
    scores = sorted((r.score for r in quality_sampling.resample(docs, good).collect()), reverse=True)
    assert len(kept) == min(k, 201) and sorted(kept.values(), reverse=True) == pytest.approx(scores[:k])
    stayed = quality_sampling.keep_good(docs, good, k=k)
    assert stayed.columns == docs.columns and {r.doc_id for r in stayed.collect()} == set(kept)


def test_as_many_stay_as_labels_say_are_good(spark, tmp_path):
    pick = random.Random(8)
    # Made up for the test: all texts are alike, and 3 of 5 labelled ones are called good.
    docs = spark.createDataFrame([(i, " ".join(pick.choices(["ball", "goal", "pass", "wing"], k=50))) for i in range(200)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 5 < 3), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in queries.quality_selection(spark, str(tmp_path)).where("kept").collect()}
    assert len(kept) == 120
    assert {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()} == kept
