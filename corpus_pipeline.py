"""From raw documents to token ids for training a language model.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns
what it keeps; folder holds the labels and the benchmark. All but the last
return the columns of docs. run() applies them to the folder's documents and
stores each step's result as Parquet, so a step that fails can start again
from the one before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import byte_bpe, decontamination, near_duplicates, quality_sampling, secret_scan
from pitchside.llm.session import prepare
from pitchside.sources.storage import fresh_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw as many documents as should be good, by their likeness to the ones labelled good, and no toxic ones."""
    prepare(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = F.expr("quality = 1 and toxic = 0")
    k = quality_sampling.expected_good(docs, good, labels)
    return quality_sampling.keep_good(docs, labels.where(good), labels=labels, k=k)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest id."""
    prepare(spark)
    copies = near_duplicates.link_groups(docs, words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    prepare(spark)
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords and keys in the texts, and count their characters anew."""
    prepare(spark)
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into the ids of a byte-level vocabulary in $TOKENIZER_DIR."""
    prepare(spark)
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    prepare(spark)
    stored = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{place}")
        docs = spark.read.parquet(f"{stored}/{place}")
    return docs
