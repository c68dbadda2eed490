"""Ordered rankings without funnelling all rows into one task.

``top_k`` keeps the first ``n`` rows (Spark's take-ordered: a top-n per
partition, then a merge of at most n rows per partition) and numbers them.
``ranked`` numbers every row of a global order: rows are range-partitioned
on the order, the partitioned result is checkpointed to the shared
checkpoint folder so the partition bounds are fixed, each partition numbers
its rows locally and adds the total of all earlier partitions.  Only one
count per partition ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their position from 1 in ``rank``."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def ranked(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row of ``df`` with its position from 1 in ``order`` (which must be a strict order)."""
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    parts = parts.withColumn("_pid", F.spark_partition_id())
    local = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = parts.groupBy("_pid").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition: small by construction, so it is broadcast.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_offset")
