"""The text operators applied to whole tables.

Each query takes (spark, folder), reads the tables of the folder and returns
its operator's full result with short digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import (
    byte_bpe, chat_perspectives, collocations, decontamination, language_id, near_duplicates, one_bit_codes,
    quality_sampling, secret_scan, substring_dedup, top_products, warc,
)
from pitchside.llm.session import prepare
from pitchside.sources.storage import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 20 words seen earlier are gone."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.link_groups(_table(spark, folder, "documents"), words=3, percent=85)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of each document, and the text that they give back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = language_id.train(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return language_id.predict(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hex strings in each document."""
    found = secret_scan.scan(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """As many documents as should be good, drawn by their likeness to good text, without toxic ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    good = F.expr("quality = 1 and toxic = 0")
    k = quality_sampling.expected_good(docs, good, labels)
    return quality_sampling.resample(docs, labels.where(good), labels=labels, k=k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every 20th vector."""
    return top_products.top_products(_table(spark, folder, "embeddings"), "id % 20 = 0", k=20)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, check every stored payload and list what the archives hold."""
    path = fresh_folder(spark, "archives")
    warc.write_pages(_table(spark, folder, "pages"), path)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return warc.read_archives(spark, path, payload=False, check=True).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def chat_perspectives_of_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, told once for each speaker."""
    return chat_perspectives.rotate(_table(spark, folder, "conversations"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.mine_phrases(_table(spark, folder, "documents"))


def vectors_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every 50th vector."""
    return one_bit_codes.nearest_vectors(_table(spark, folder, "embeddings"), "id % 50 = 0", k=5)
