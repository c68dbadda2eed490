"""Exact deduplication against a lasting index of text digests.

The index is a Parquet table with one row per distinct text: its digest and
the document that stays for it.  Its files are bucketed and sorted by digest,
so new documents are compared with it by a sort-merge anti-join that moves
only the new digests, however large the index has grown.
"""

from __future__ import annotations

import re
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import settle_table


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # then lower() changes nothing but A-Z
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


class DigestIndex:
    """The digest index in ``folder``, which must be storage that all executors share.

    A new index gets ``buckets`` buckets; an existing one keeps its number.
    One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.buckets = self._stored_buckets() or buckets
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{self.buckets}-buckets'"
        )

    def _stored_buckets(self) -> int | None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return next((int(m[1]) for n in names if (m := re.fullmatch(r"(\d+)-buckets", n))), None)

    def rows(self) -> DataFrame:
        """``digest`` and ``keep_id`` of every distinct text seen so far."""
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Deduplicate ``documents`` (``doc_id``, ``text``) by the index and enter their new texts.

        Texts are equal when they are identical after A-Z is lower-cased; null
        counts as empty.  Of the documents with a text that the index lacks,
        the one with the largest ``doc_id`` stays; a text that the index has
        keeps its earlier document.  Returns one row per row of ``documents``:
        ``doc_id``, ``digest`` (SHA-256), ``keep_id``, ``group_size`` (rows of
        this batch with the text) and ``kept``.  Repeated rows of the document
        that stays are all kept.  Other columns are ignored.

        Adding the same documents again changes neither the index nor the
        answer, so a run that was stopped is mended by running it again.
        """
        digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
        digests = settle_table(documents.select("doc_id", digest.alias("digest")))
        groups = settle_table(digests.groupBy("digest").agg(F.max("doc_id").cast("long").alias("newest"), F.count("*").alias("group_size")))
        new = groups.hint("merge").join(self.rows(), "digest", "left_anti")
        new.select("digest", F.col("newest").alias("keep_id")).repartition(self.buckets, "digest").write.insertInto(self.table)
        known = groups.join(self.rows(), "digest").select("digest", "keep_id", "group_size")
        # A text may have a large part of all rows: read as plain files, both sides are shuffled and Spark splits such a key.
        return digests.join(settle_table(known), "digest").select("doc_id", "digest", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))
