"""Structured Streaming jobs over landing play-by-play and rotation files.

Each job reads a landing folder as a file stream and hands every
micro-batch to ``foreachBatch``, which merges it into the table store by
natural key.  The merges are idempotent, so a micro-batch that Spark replays
after a restart changes nothing, and the stream's checkpoint folder makes a
restart resume after the last committed batch.  Late rows are merged when
they land: the latest ``landedAt`` of an action wins whatever the arrival
order.

Work per batch is bounded by the games the batch touches: the scores and the
stint statistics of exactly those games are recomputed from everything
landed for them so far and replace those games' earlier rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType, TimestampType

from courtline.functions.columns import game_id_int, game_id_text
from courtline.plans.analysis import LineupAnalysis
from courtline.sources.feeds import LandedFeeds, OverlayFeeds
from courtline.sources.schemas import PLAYBYPLAY_FEED, ROTATIONS_FEED
from courtline.sources.store import TableStore, near_games

LIVE_ACTIONS = (
    StructType()
    .add("game_id", IntegerType())
    .add("action_id", IntegerType())
    .add("team_id", LongType())
    .add("shot_value", IntegerType())
    .add("shot_result", StringType())
    .add("landed_at", TimestampType())
)

LIVE_SCORES = (
    StructType()
    .add("game_id", IntegerType())
    .add("team_id", LongType())
    .add("points", LongType())
    .add("last_action_id", IntegerType())
)

LIVE_STINT_STATS = (
    StructType()
    .add("stint_id", LongType())
    .add("game_id", IntegerType())
    .add("team_id", LongType())
    .add("lineup_hash", StringType())
    .add("duration_secs", IntegerType())
    .add("points_scored", LongType())
    .add("points_allowed", LongType())
    .add("plus_minus", LongType())
    .add("possessions", LongType())
    .add("net_rating", DoubleType())
)


@dataclass(frozen=True)
class Landing:
    """Where a feed lands: a folder and a file-name glob (``*.parquet`` for a folder of part files)."""

    folder: str
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None

    @classmethod
    def of_feed(cls, spark: SparkSession, root: str, name: str) -> Landing:
        """The feed ``root/name``, which is one file or a folder of part files; a missing one is an error."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(path):
            raise FileNotFoundError(f"no feed at {root}/{name}")
        return cls(f"{root}/{name}") if files.getFileStatus(path).isDirectory() else cls(root, name)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    """Start ``handler`` on every micro-batch; with ``once`` process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _event_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        game_id_int(F.col("gameId")).alias("game_id"),
        F.col("actionId").alias("action_id"),
        F.col("shotValue").alias("shot_value"),
        F.col("shotResult").alias("shot_result"),
        "description",
        F.col("landedAt").alias("landed_at"),
    )


def land_events(spark: SparkSession, landing: Landing, store: TableStore, checkpoint: str, once: bool = True):
    """Keep the stored ``events`` table at the latest landed version of every action."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert_latest("events", _event_rows(batch), "landed_at")

    return _run(landing.stream(spark, PLAYBYPLAY_FEED), merge, checkpoint, once)


def game_scores(actions: DataFrame) -> DataFrame:
    """Points per (game, non-neutral team) and the game's greatest action id, from latest actions."""
    last = actions.groupBy("game_id").agg(F.max("action_id").alias("last_action_id"))
    made = F.when(F.col("shot_result") == "Made", F.col("shot_value"))
    pts = (
        actions.where(F.col("team_id").isNotNull() & (F.col("team_id") != 0))
        .groupBy("game_id", "team_id")
        .agg(F.coalesce(F.sum(made), F.lit(0)).cast("long").alias("points"))
    )
    return pts.join(last, "game_id").select("game_id", "team_id", "points", "last_action_id")


def live_scores(spark: SparkSession, landing: Landing, store: TableStore, checkpoint: str, once: bool = True):
    """Keep ``live_scores`` current: each batch re-scores the games it touches."""
    store.register("live_actions", LIVE_ACTIONS, key=["game_id", "action_id"])
    store.register("live_scores", LIVE_SCORES, key=["game_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            game_id_int(F.col("gameId")).alias("game_id"),
            F.col("actionId").alias("action_id"),
            F.col("teamId").alias("team_id"),
            F.col("shotValue").alias("shot_value"),
            F.col("shotResult").alias("shot_result"),
            F.col("landedAt").alias("landed_at"),
        )
        touched = rows.select("game_id").distinct().checkpoint()
        store.upsert_latest("live_actions", rows, "landed_at")
        actions = store.read("live_actions", touched)
        store.replace_keys("live_scores", game_scores(actions), touched)

    return _run(landing.stream(spark, PLAYBYPLAY_FEED), merge, checkpoint, once)


def _envelope(playbyplay: DataFrame, rotations: DataFrame) -> DataFrame:
    """Both feeds in one stream: the game id text, the feed name and the row as a struct."""
    p = playbyplay.select(
        F.col("gameId").alias("_game"), F.lit("playbyplay").alias("_feed"), F.struct(*playbyplay.columns).alias("_p")
    )
    r = rotations.select(
        F.col("GAME_ID").alias("_game"), F.lit("rotations").alias("_feed"), F.struct(*rotations.columns).alias("_r")
    )
    return p.unionByName(r, allowMissingColumns=True)


def live_stint_stats(
    spark: SparkSession,
    feeds: LandedFeeds,
    playbyplay: Landing,
    rotations: Landing,
    store: TableStore,
    checkpoint: str,
    once: bool = True,
):
    """Keep ``live_stint_stats`` equal to the stint statistics over everything landed so far.

    Landed rows are appended to ``landed_playbyplay`` and ``landed_rotations``
    (repeats dropped by key); each batch then rebuilds the stints and their
    statistics of the games it touches, reading the box scores from
    ``feeds``.  A game whose landed rows fail a check has no rows.
    """
    store.register("landed_playbyplay", PLAYBYPLAY_FEED, key=["gameId", "actionId", "landedAt"])
    store.register("landed_rotations", ROTATIONS_FEED, key=[f.name for f in ROTATIONS_FEED.fields])
    store.register("live_stint_stats", LIVE_STINT_STATS, key=["game_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        is_action = F.col("_feed") == "playbyplay"
        touched = batch.groupBy(game_id_int(F.col("_game")).alias("game_id")).agg(F.count_if(is_action).alias("n_actions")).checkpoint()
        n_actions = touched.agg(F.sum("n_actions")).first()[0] or 0
        store.append_new("landed_playbyplay", near_games(batch.where(is_action).select("_p.*"), F.col("gameId"), n_actions))
        store.append_new("landed_rotations", batch.where(F.col("_feed") == "rotations").select("_r.*"))
        ids = touched.select(game_id_text("game_id").alias("gameId"))
        landed = OverlayFeeds(
            feeds,
            {
                "playbyplay": store.read("landed_playbyplay", ids),
                "rotations": store.read("landed_rotations", ids.withColumnRenamed("gameId", "GAME_ID")),
            },
        )
        a = LineupAnalysis(landed.for_games(games=touched))
        rows = a.stint_stats.select(*LIVE_STINT_STATS.fieldNames())
        store.replace_keys("live_stint_stats", rows, touched)

    stream = _envelope(playbyplay.stream(spark, PLAYBYPLAY_FEED), rotations.stream(spark, ROTATIONS_FEED))
    return _run(stream, merge, checkpoint, once)
