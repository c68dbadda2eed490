"""The operators applied to whole tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import collocations, contamination, digests, packing, passages, privacy, quality, repeats, simhash, urls
from courtline.session import scratch_folder

URL_RULES = [
    urls.Rule("allow", "com/"),
    urls.Rule("block", "example.com/en/"),
    urls.Rule("allow", "www.example.com/en/"),
    urls.Rule("block", "net/es/"),
    urls.Rule("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by rule or by the URL language model."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data, and of terms that reveal it, in every document."""
    return privacy.span_digests(privacy.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a third of the ids, by checksum, is held out of training."""
    documents, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality.fit_quality(documents, labels.where(~held_out))
    score = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents, one row per document and question."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_leaks(documents, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer, length=2048, end_id=1)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), least=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unseen_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages of documents before it."""
    cleaned = passages.remove_seen_passages(_table(spark, folder, "documents").select("doc_id", "text"), length=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with its text, by an index that starts empty."""
    index = digests.DigestIndex(spark, scratch_folder(spark, "digests"))
    added = index.add(_table(spark, folder, "documents").select("doc_id", "text"))
    return added.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.mine_collocations(_table(spark, folder, "documents").select("lang", "text"), longest=3, least=10, inside_percent=50, top=2000)
