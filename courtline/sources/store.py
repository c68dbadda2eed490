"""Stored tables as folders of committed Parquet writes.

A stored table lives under ``{root}/{table}/`` as a sequence of write
folders, each written by one Spark job.  A folder counts only once Spark's
job commit has written its ``_SUCCESS`` marker, so a job stopped mid-write
leaves nothing that a later read sees, and a rerun simply writes again.
Nothing is ever deleted or rewritten in place:

* :meth:`TableStore.append_new` writes the batch rows whose natural key is
  not stored yet (repeats inside the batch count once);
* :meth:`TableStore.add` writes rows that are known to be new;
* :meth:`TableStore.replace` writes a new base; reads ignore every earlier
  folder of the table;
* :meth:`TableStore.replace_keys` writes new rows for some keys together
  with one marker row per key; reads drop the older rows of exactly those
  keys.  :meth:`TableStore.upsert_latest` uses it to keep the latest version
  of each key;
* :meth:`TableStore.replace_games` does the same for whole games, with one
  marker row per game.

Tables with a game id are partitioned by game: ids that follow each other
share a partition, so the games of one day lie in one or two of them, and
reads and appends that concern some games scan only their partitions.

Folder names are ``_write={seq:08d}-{kind}-{id}``, which Spark reads as a
partition column; ``seq`` orders the writes.  One
writer per table at a time is assumed.  Old folders stay on disk until a
retention job of the operator's choosing removes them; :meth:`compact`
writes a new base so that reads touch one folder again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from courtline.session import checkpoint_root, open_partitions, partitions_for, settle_table
from courtline.sources.schemas import NATURAL_KEYS, STORED_SCHEMAS

_FOLDER = re.compile(r"^_write=(\d{8})-(base|add|keys|games)-[0-9a-f]+$")
_MARKER = "_marker"
_PART = "_games"
_NEAR = "_near"
_WRITE = "_write"

# So many ids that follow each other share a partition, and there are so many partitions.
# Stored files rely on both: a store written with other numbers must be written anew.
GAMES_TOGETHER = 100
GAME_PARTITIONS = 64


def game_partition(game_id: Column) -> Column:
    """The partition of a game, given its id as a number or as text; -1 without one."""
    return F.coalesce(F.pmod(F.floor(game_id.try_cast("long") / GAMES_TOGETHER), F.lit(GAME_PARTITIONS)).cast("int"), F.lit(-1))


def near_games(rows: DataFrame, game_id: Column, n_rows: int = 0) -> DataFrame:
    """``rows`` partitioned so that only games of one stored partition meet, with the partition's number as ``_near``.

    Rows that follow each other in a feed mostly stay together, which makes
    them far smaller to move than rows spread by their keys.  Written in this
    order they need no further shuffle (``TableStore.add``).  ``n_rows`` is
    their number, if known: many rows get more partitions.
    """
    finer = -(-partitions_for(rows.sparkSession, n_rows) // GAME_PARTITIONS)
    turn = F.pmod(F.floor(game_id.try_cast("long") / (GAMES_TOGETHER * GAME_PARTITIONS)), F.lit(finer))
    near = game_partition(game_id) + GAME_PARTITIONS * F.coalesce(turn, F.lit(0)).cast("int")
    return rows.withColumn(_NEAR, near).repartitionById(GAME_PARTITIONS * finer, F.col(_NEAR))


@dataclass
class Appended:
    """Outcome of one append: rows written, batch rows skipped and the written rows."""

    added: int
    skipped: int
    rows: DataFrame


class TableStore:
    """The stored tables under one root folder (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(STORED_SCHEMAS if schemas is None else schemas)
        self.keys = dict(NATURAL_KEYS)
        checkpoint_root(spark)

    # ---- folders ---------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _folders(self, table: str) -> list[tuple[int, str, str, bool]]:
        """(seq, kind, path, committed) of every write folder of ``table``, in write order."""
        fs, p = self._fs_path(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            m = _FOLDER.match(name)
            if status.isDirectory() and m:
                path = f"{self.root}/{table}/{name}"
                marker_fs, marker = self._fs_path(f"{path}/_SUCCESS")
                out.append((int(m.group(1)), m.group(2), path, bool(marker_fs.exists(marker))))
        return sorted(out)

    def _live(self, table: str) -> list[tuple[int, str, str]]:
        """Committed folders from the latest committed base on."""
        committed = [(s, k, p) for s, k, p, ok in self._folders(table) if ok]
        bases = [i for i, (_, k, _) in enumerate(committed) if k == "base"]
        return committed[bases[-1]:] if bases else committed

    def _write(self, table: str, kind: str, rows: DataFrame, in_place: bool = False) -> str:
        folders = self._folders(table)
        seq = (folders[-1][0] + 1) if folders else 1
        path = f"{self.root}/{table}/{_WRITE}={seq:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        if _PART in rows.columns:
            # Rebalancing gives each partition few, large files and splits a full one.
            with open_partitions(self.spark, GAME_PARTITIONS + 1):
                (rows if in_place else rows.hint("rebalance", _PART)).write.partitionBy(_PART).parquet(path)
        else:
            rows.write.parquet(path)
        return path

    # ---- schema ----------------------------------------------------------
    def schema(self, table: str) -> StructType:
        return self.schemas[table]

    def game_column(self, table: str) -> str | None:
        """The column with the game id, by which the table is partitioned."""
        return next((f.name for f in self.schema(table).fields if f.name.lower().replace("_", "") == "gameid"), None)

    def _stored_schema(self, table: str) -> StructType:
        part = [StructField(_PART, IntegerType(), True)] if self.game_column(table) else []
        return StructType([*self.schema(table).fields, StructField(_MARKER, BooleanType(), True), StructField(_WRITE, StringType(), True), *part])

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(table)).option("basePath", f"{self.root}/{table}").parquet(*paths)

    def _conform(self, table: str, rows: DataFrame, marker: bool = False, keep: Sequence[str] = ()) -> DataFrame:
        """``rows`` in the table's column order and types, then the columns ``keep``; columns it lacks are stored as NULL."""
        have = set(rows.columns)
        cols = [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema(table).fields
        ]
        game = self.game_column(table)
        part = [game_partition(F.col(game)).alias(_PART)] if game else []
        return rows.select(*cols, F.lit(marker).alias(_MARKER), *keep).select("*", *part)

    def register(self, table: str, schema: StructType, key: Sequence[str] | None = None) -> None:
        """Declare a table that is not one of the standard stored tables.

        ``key`` is the unit that appends dedupe on and that
        :meth:`replace_keys` replaces (a game, say, for tables rebuilt per game).
        """
        self.schemas[table] = schema
        if key is not None:
            self.keys[table] = list(key)

    # ---- reads -----------------------------------------------------------
    def read(self, table: str, games: DataFrame | None = None) -> DataFrame:
        """The table's current rows (an empty DataFrame when nothing is committed).

        With ``games``, whose game id column is named like the table's, only
        the rows of these games, from a scan of their partitions.
        """
        names = [f.name for f in self.schema(table).fields]
        live = self._live(table)
        if not live:
            return self.spark.createDataFrame([], self.schema(table))
        rows = self._scan(table, [p for _, _, p in live])
        game = self.game_column(table)
        if games is not None:
            ids = games.select(F.col(game).alias("_id")).distinct()
            parts = [r[0] for r in ids.select(game_partition(F.col("_id"))).distinct().collect()]  # at most one number per partition
            rows = rows.where(F.col(_PART).isin(parts)).join(ids, F.col(game).eqNullSafe(F.col("_id")), "left_semi")
        kinds = {k for _, k, _ in live}
        current = rows.where(~F.col(_MARKER))
        for kind, key in (("keys", self.keys.get(table)), ("games", [game])):
            if kind in kinds:
                replaced = rows.where(F.col(_MARKER) & F.col(_WRITE).contains(f"-{kind}-")).groupBy(*key).agg(F.max(_WRITE).alias("_replaced"))
                current = current.join(replaced, key, "left").where(F.col("_replaced").isNull() | (F.col(_WRITE) >= F.col("_replaced"))).drop("_replaced")
        return current.select(*names)

    def exists(self, table: str) -> bool:
        return bool(self._live(table))

    # ---- writes ----------------------------------------------------------
    def _near(self, table: str, batch: DataFrame, key: list[str]) -> tuple[DataFrame, list[str]]:
        """``batch`` in the table's columns, partitioned by :func:`near_games` if ``key`` has the game, and the column to group by before the key."""
        game = self.game_column(table)
        if game not in key:
            return self._conform(table, batch), []
        if _NEAR in batch.columns:
            return self._conform(table, batch, keep=[_NEAR]), [_NEAR]
        return near_games(self._conform(table, batch), F.col(game)), [_NEAR]

    def append_new(self, table: str, batch: DataFrame, key: Sequence[str] | None = None, prefer: str | None = None) -> Appended:
        """Append the rows of ``batch`` whose natural key is not stored yet.

        Repeated keys inside the batch count once: the copy with the greatest
        ``prefer`` is kept, without that column any copy.  Keys
        are compared null-safely.  Safe to rerun after a stop: a rerun adds
        exactly the keys that did not get committed.  A batch that comes from
        :func:`near_games` and still has its ``_near`` is not shuffled again.
        """
        key = list(key or self.keys[table])
        near, together = self._near(table, batch, key)
        rest = [c for c in near.columns if c not in (*key, *together, prefer)]
        kept = F.max(F.struct(prefer, *rest)) if prefer else F.first(F.struct(*rest))
        by_game = self.game_column(table) in key
        fresh = settle_table(near.groupBy(*together, *key).agg(kept.alias("_kept"), F.count("*").alias("_copies")))
        n_batch = fresh.agg(F.sum("_copies")).first()[0] or 0
        fresh = fresh.select(*key, "_kept.*")
        if self.exists(table):
            stored = self.read(table, fresh if by_game else None).select(*[F.col(k).alias(f"_s_{k}") for k in key])
            new = fresh.join(stored, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in key], "left_anti")
            path = self._write(table, "add", new)
        else:
            path = self._write(table, "add", fresh, in_place=by_game)
        written = self._scan(table, [path])
        added = written.count()
        return Appended(added, n_batch - added, written.drop(_MARKER, _PART, _WRITE))

    def add(self, table: str, rows: DataFrame) -> None:
        """Add ``rows`` in the order of :func:`near_games` as they are: none of their natural keys may be stored yet or occur twice."""
        self._write(table, "add", self._conform(table, rows), in_place=True)

    def replace(self, table: str, rows: DataFrame) -> int:
        """Make ``rows`` the table's whole content; returns the row count."""
        return self._scan(table, [self._write(table, "base", self._conform(table, rows))]).count()

    def replace_keys(self, table: str, rows: DataFrame, covered: DataFrame) -> None:
        """Replace all stored rows of the keys in ``covered`` by ``rows`` (which may lack some keys)."""
        self._replace(table, "keys", self.keys[table], rows, covered)

    def replace_games(self, table: str, rows: DataFrame, games: DataFrame, in_place: bool = False) -> None:
        """Replace all stored rows of ``games`` by ``rows`` (which may lack some of them).

        ``in_place`` says that ``rows`` are in the order of :func:`near_games` and need no shuffle.
        """
        self._replace(table, "games", [self.game_column(table)], rows, games, in_place)

    def _replace(self, table: str, kind: str, key: list[str], rows: DataFrame, covered: DataFrame, in_place: bool = False) -> None:
        markers = self._conform(table, covered.select(*key).distinct(), marker=True)
        if in_place:
            markers = markers.hint("rebalance", _PART)
        self._write(table, kind, self._conform(table, rows).unionByName(markers), in_place)

    def upsert_latest(self, table: str, batch: DataFrame, order: str) -> DataFrame:
        """Merge ``batch`` so that each natural key holds its row with the greatest ``order``.

        Keys new to the table are inserted, keys whose batch row is newer
        replace the stored row, older or equal rows change nothing; merging
        the same batch twice is a no-op.  Returns the rows that were written.
        """
        key = self.keys[table]
        names = [f.name for f in self.schema(table).fields]
        rest = [c for c in names if c not in key]
        near, together = self._near(table, batch, key)
        latest = (
            near.groupBy(*together, *key)
            .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_v"))
            .select(*key, "_v.*")
        )
        latest = settle_table(latest)
        stored = self.read(table, latest if self.game_column(table) in key else None).select(*key, F.col(order).alias("_stored"))
        newer = latest.join(stored, key, "left").where(F.col("_stored").isNull() | (F.col(order) > F.col("_stored")))
        newer = newer.select(*names).checkpoint()
        self.replace_keys(table, newer, newer)
        return newer

    def compact(self, table: str) -> int:
        """Rewrite the current rows as a new base, so that reads touch one folder."""
        return self.replace(table, self.read(table).checkpoint())
