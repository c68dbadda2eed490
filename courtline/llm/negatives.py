"""Hard negatives for training embeddings: the rows that score almost as high as a true match but are none.

Scores are exact integer inner products, found by table lookups (the method
of the Four Russians).  For every eight dimensions of an anchor a table holds
the sums of all 256 subsets of its components.  A candidate is stored as bit
planes: one byte says, for eight of its components, which have a certain bit
set.  That byte picks a sum from the table; shifting and adding the sums of
all planes gives the whole score.

Anchors are the stated queries.  They go out in blocks of a fixed size, and
every block is scored against all candidates where these lie, so candidates
are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import scratch_folder, settle_table

_LOWEST = np.iinfo(np.int64).min
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``: every component times ``scale``, rounded down.

    Rows without an id or a label, or with a vector that is null or has a
    component that is null, infinite or not a number, are left out.  A
    repeated id counts once, with its least label and vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("whole"))
    return good.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Numbers of 0 or more as bytes: [row, plane, group of eight columns], the highest plane first."""
    shifts = np.arange(planes - 1, -1, -1)[:, None]
    return np.packbits((values[:, None, :] >> shifts) & 1, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every group of eight columns the sums of all subsets of them: [group, subset, anchor]."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    sums = np.zeros((padded.shape[1] // 8, 1, len(anchors)), anchors.dtype)
    for i in range(8):
        sums = np.concatenate([sums, sums + padded.T[i::8][:, None, :]], axis=1)
    return sums


def scores_of(codes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of candidates, given as bit planes, with the anchors of ``sums``: [candidate, anchor]."""
    total = np.zeros((len(codes), sums.shape[2]), sums.dtype)
    for plane in range(codes.shape[1]):
        total <<= 1
        for group in range(len(sums)):
            total += sums[group][codes[:, plane, group]]
    return total


class Leaders:
    """The ``size`` best rows seen so far for each of several slots: highest score first, then smallest id."""

    def __init__(self, slots: int, size: int, floor: np.ndarray):
        self.size, self.floor = size, floor.astype(np.int64)
        self.slot = self.score = self.row = np.empty(0, np.int64)

    def offer(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        slot, score, row = np.append(self.slot, slot), np.append(self.score, score), np.append(self.row, row)
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        heads = np.searchsorted(slot, slot)
        place = np.arange(len(slot)) - heads
        first = place < self.size
        self.slot, self.score, self.row = slot[first], score[first], row[first]
        full = place == self.size - 1
        self.floor[slot[full]] = score[full]


class AnchorBlock:
    """Some anchors with their labels, in groups small enough for their tables to stay in a processor's cache."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, whole: np.ndarray, low: int, planes: int, group: int = 128):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, whole = ids[order], labels[order], whole[order]
        self.low, self.planes, self.group = low, planes, group
        most = int(np.abs(whole).sum(axis=1).max(initial=0)) << (planes + 1)
        self.whole = whole.astype(np.int32 if most < 2**31 else np.int64)

    def score(self, codes: np.ndarray, first: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of candidates with the anchors from ``first`` up to ``last``, some anchors at a time."""
        for a in range(first, last, self.group):
            some = self.whole[a : min(a + self.group, last)]
            yield a, scores_of(codes, subset_sums(some)).astype(np.int64) + self.low * some.sum(axis=1, dtype=np.int64)


def _candidates(batches: Iterator[pa.RecordBatch], planes: int, rows: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint8)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), codes.reshape(part.num_rows, planes, -1)


def _rows(best: Leaders, ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids[best.slot]), pa.array(best.slot), pa.array(best.row), pa.array(best.score)], names=["anchor_id", "slot", "row_id", "score"])


def _ranked(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _positives(packed: DataFrame, block: AnchorBlock, most: int) -> DataFrame:
    """The best other rows with the label of each anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Leaders(len(block.ids), most, np.full(len(block.ids), _LOWEST))
        for ids, labels, codes in _candidates(batches, block.planes):
            for label in np.unique(labels):
                first, last = np.searchsorted(block.labels, [label, label + 1])
                same = labels == label
                for a, scores in block.score(codes[same], first, last):
                    anchors = slice(a, a + scores.shape[1])
                    row, slot = np.nonzero((scores >= best.floor[anchors]) & (ids[same][:, None] != block.ids[anchors]))
                    best.offer(slot + a, scores[row, slot], ids[same][row])
        yield _rows(best, block.ids)

    found = packed.mapInArrow(search, "anchor_id long, slot long, row_id long, score long")
    return _ranked(found, ["anchor_id"], most)


def _negatives(packed: DataFrame, block: AnchorBlock, positives: pa.Table, most: int, least_percent: int) -> DataFrame:
    """For each positive the best rows of other labels that score no higher, but not much lower."""
    anchor = positives["slot"].to_numpy()
    rank = positives["rank"].to_numpy() - 1
    positive_id, limit = positives["row_id"].to_numpy(), positives["score"].to_numpy()
    ranks = int(rank.max(initial=-1)) + 1
    slots = np.full((ranks, len(block.ids)), -1)
    slots[rank, anchor] = np.arange(len(anchor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Leaders(len(anchor), most, -(-least_percent * limit // 100))
        for ids, labels, codes in _candidates(batches, block.planes):
            for a, scores in block.score(codes, 0, len(block.ids)):
                other = labels[:, None] != block.labels[a : a + scores.shape[1]]
                for of_rank in slots[:, a : a + scores.shape[1]]:
                    known = of_rank >= 0
                    low = np.where(known, best.floor[of_rank], 0)
                    high = np.where(known, limit[of_rank], -1)
                    row, column = np.nonzero((scores >= low) & (scores <= high) & other)
                    if len(row):
                        best.offer(of_rank[column], scores[row, column], ids[row])
        out = _rows(best, block.ids[anchor])
        yield out.append_column("positive_id", pa.array(positive_id[best.slot])).append_column("positive_score", pa.array(limit[best.slot]))

    found = packed.mapInArrow(search, "anchor_id long, slot long, row_id long, score long, positive_id long, positive_score long")
    ranked = _ranked(found, ["anchor_id", "positive_id"], most)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, block: int = 8192
) -> DataFrame:
    """Hard negatives of every anchor, one row per anchor, positive and negative.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    marks the rows to search for.  A score is the inner product of two
    vectors whose components were multiplied by ``scale`` and rounded down;
    it must fit 64 bits.  An anchor's positives are the best ``positives``
    other rows of its label.  The negatives of a positive are the best
    ``negatives`` rows of other labels that score at most as high as it and
    at least ``least_percent`` of that; so a positive that scores below zero
    has none.  Equal scores go by the smaller id.

    Rows that :func:`usable_vectors` leaves out take no part; a vector that
    is shorter than others counts as ending in zeros.  Other columns are
    ignored, and without anchors the result is empty.  Each block of about
    ``block`` anchors passes through the driver and is searched before the
    next one.
    """
    spark = vectors.sparkSession
    marked = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    whole = settle_table(usable_vectors(marked, scale))
    size = whole.agg(F.max(F.size("whole")), F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    width, low, high = max(size[0] or 0, 1), size[1] or 0, size[2] or 0
    low, planes = min(low, 0), max(high - min(low, 0), 1).bit_length()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = bit_planes(_matrix(batch.column("whole"), width) - low, planes)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary())], names=["vec_id", "label", "codes"])

    packed = settle_table(whole.mapInArrow(pack, "vec_id long, label long, codes binary"))
    anchors = settle_table(whole.join(marked.where("anchor").select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi"))
    blocks = -(-anchors.count() // block)
    folder = scratch_folder(spark, "negatives")
    spark.createDataFrame([], _RESULT).write.parquet(folder)
    for i in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        if some.num_rows:
            matrix = _matrix(some["whole"].combine_chunks(), width)
            queries = AnchorBlock(some["vec_id"].to_numpy(), some["label"].to_numpy(), matrix, low, planes)
            best = _positives(packed, queries, positives).toArrow()
            _negatives(packed, queries, best, negatives, least_percent).write.mode("append").parquet(folder)
    return spark.read.schema(_RESULT).parquet(folder)
