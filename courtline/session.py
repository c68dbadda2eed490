"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every courtline session wants: adaptive execution (runtime
# coalescing, skew-join splitting, runtime broadcast from measured sizes),
# UTC timestamps, ANSI arithmetic, and joins that accept inputs partitioned
# by the game alone when they join on the game and more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# So many rows of the play-by-play share a partition at most, on average.  Sorting them takes about 100 MB.
ROWS_TOGETHER = 300_000


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "courtline") -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("COURTLINE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set as the context's checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context.  Only a local session
    without one gets a fresh folder of its own; a cluster session must name a
    shared folder, because a machine-local folder is not visible to other
    executors.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="courtline-checkpoint-")
    context.setCheckpointDir(root)
    return context._jsc.sc().getCheckpointDir().get()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder, removed when this process ends."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    atexit.register(_remove, jvm, conf, folder)
    return folder


def _remove(jvm, conf, folder: str) -> None:
    with suppress(Py4JError, OSError):  # Spark's process may have ended first
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """How many partitions to shuffle ``n_rows`` rows into: the session's usual number, or more, so that each fits into a task's memory."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_TOGETHER))


def settle_table(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Cuts the lineage, survives lost executors, computes an input of several
    consumers once, and tells Spark the true size, by which it picks joins.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def static_planning(spark: SparkSession):
    """Plan and run the enclosed actions without adaptive execution, then restore the setting.

    Used around checkpoints whose partitioning later plans rely on: an
    adaptive plan reports no output partitioning, so its checkpoint would
    forget that the rows are hash-partitioned.
    """
    with _setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


@contextmanager
def open_partitions(spark: SparkSession, most: int):
    """Write the enclosed partitioned tables with a file open for each partition, up to ``most`` in one task.

    Otherwise Spark sorts all rows of a task by their partition first, which
    takes memory, and disk once the memory is full, for each of them.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most + 1)):  # at that number Spark begins to sort
        yield


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)
