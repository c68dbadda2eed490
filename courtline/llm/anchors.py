"""Content-chosen anchors: bring all copies of a passage to the same place without comparing documents.

Every window of ``window`` symbols (bytes or words) is assigned the smallest
hash among the ``gram``-symbol spans inside it, its anchor.  Equal windows
have equal anchors, so grouping by anchor meets every pair of equal windows,
while neighbouring windows mostly share an anchor and travel as one segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.textarrays import SpanHashes, bytes_of, slices
from courtline.session import settle_table


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(hashes: SpanHashes, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Cut texts into segments whose windows share one anchor.

    ``bounds`` are the texts' limits in symbols.  Returned arrays, one entry
    per segment: ``text`` (index), ``start`` and ``end`` (symbols from the
    start of the batch; a segment holds every window that starts in
    ``start .. end - window``), ``anchor`` and ``content`` (hashes).  Texts
    shorter than a window have no segment.
    """
    total = int(bounds[-1])
    if total < window:
        empty = np.empty(0, np.int64)
        return {"text": empty, "start": empty, "end": empty, "anchor": empty, "content": empty}
    grams = hashes.rolling(gram)
    place_bits = np.uint64(max(total.bit_length(), 1))
    # Ties go to the leftmost span, which the position in the low bits decides.
    keys = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_minimum(keys, window - gram + 1)
    lengths = np.diff(bounds)
    inside = np.zeros(total + 1, np.int32)
    long = lengths >= window
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[: len(least)]) > 0)
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(new)
    first = starts[heads]
    last = starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else first
    place = (least[heads] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    return {
        "text": np.searchsorted(bounds, first, side="right") - 1,
        "start": first,
        "end": last + window,
        "anchor": grams[place].view(np.int64),
        "content": hashes.of(first, last + window).view(np.int64),
    }


# Parts of a segment that a verdict covers, in symbols from its start.  ``first``
# limits it to documents with a greater id; null covers all occurrences.
SPANS = "array<struct<start:bigint,end:bigint,first:bigint>>"


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        yield batch.set_column(2, "text", pa.array([compress(t.as_buffer()) for t in batch.column(2)], pa.binary()))


def whole_text(packed: pa.BinaryScalar) -> bytes:
    """A text as it was before :class:`SharedSegments` compressed it."""
    return zstandard.decompress(packed.as_buffer())


MOST_PLACES = 2_000  # of an anchor whose segments are compared in one task; beyond, their windows are dealt out
SLOT_BITS = 28  # anchors are counted by so many bits of their hash: 32 MB at any corpus size
BLOCK_BITS = 16


def _slots(anchors: np.ndarray) -> np.ndarray:
    return anchors & (2**SLOT_BITS - 1)  # the high bits of smallest hashes are mostly 0


class SharedSegments:
    """Segments that may occur more than once in a table of texts, and the way back from them to the texts.

    ``documents`` has ``doc_id`` and ``text``; null texts are empty.  ``find``
    turns the bytes and bounds of a batch of texts into :func:`segments`, with
    positions from the start of each text.

    A first pass only marks which parts of the anchors' hash range are hit
    more than once.  Most segments of a corpus are unique and go no further;
    the marks have a fixed size, so on a very large corpus they let more
    unique segments pass, which costs time but changes no result.
    """

    def __init__(self, documents: DataFrame, find: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]):
        text = F.coalesce("text", F.lit("")).cast("binary")
        # Rows with the same id and text have the same key and the same result.
        self.documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), text.alias("text"))
        # Whole texts are the largest part of what is shuffled, so they travel compressed.
        self.packed = self.documents.mapInArrow(_compressed, self.documents.schema)
        marks = documents.sparkSession.sparkContext.broadcast(self._repeated_slots(find))

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in slices(batch.column(2)):
                    part = batch.slice(first, last - first)
                    found = find(*bytes_of(part.column(2)))
                    slot = _slots(found["anchor"])
                    again = (marks.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                    found = {k: v[again] for k, v in found.items()}
                    text = pa.array(found.pop("text"))
                    yield pa.record_batch({"doc_id": part.column(0).take(text), "row": part.column(1).take(text)} | {k: pa.array(v) for k, v in found.items()})

        schema = "doc_id long, row long, start long, end long, anchor long, content long"
        self.places = settle_table(self.documents.mapInArrow(locate, schema))
        crowded = settle_table(self.places.groupBy("anchor").count().where(F.col("count") > MOST_PLACES).select("anchor", F.lit(True).alias("crowded")))
        # Copies of a segment count once from here on, with one place to read it from: in the document with the smallest id.
        contents = self.places.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "start", "end")).alias("place")
        )
        contents = contents.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        # ``contents`` counts the different segments of an anchor; one that occurs once repeats nothing.
        # Those of a crowded anchor are not counted, as they would all have to meet for it.
        apart = F.when(F.col("crowded"), F.col("content"))
        contents = contents.withColumn("contents", F.count("*").over(Window.partitionBy("anchor", apart)))
        contents = settle_table(contents.where("crowded or contents > 1 or copies > 1"))
        self.contents, self.crowded = contents.where("not crowded"), contents.where("crowded")

    def _repeated_slots(self, find: Callable) -> np.ndarray:
        """One bit per slot: whether at least two segments' anchors fall into it."""

        def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in slices(batch.column(0)):
                    slot, count = np.unique(_slots(find(*bytes_of(batch.column(0).slice(first, last - first)))["anchor"]), return_counts=True)
                    slot = np.repeat(slot, np.minimum(count, 2))
                    block, limits = np.unique(slot >> BLOCK_BITS, return_index=True)
                    low = (slot & (2**BLOCK_BITS - 1)).astype(np.uint16).tobytes()
                    ends = np.append(limits[1:], len(slot))
                    yield pa.record_batch({"block": pa.array(block), "hits": pa.array([low[2 * a : 2 * b] for a, b in zip(limits, ends, strict=True)], pa.binary())})

        def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, hit in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    counts = seen.setdefault(block, np.zeros(2**BLOCK_BITS, np.uint8))
                    slot, count = np.unique(np.frombuffer(hit, np.uint16), return_counts=True)
                    counts[slot] = np.minimum(counts[slot] + count, 2)
            bits = [np.packbits(c > 1, bitorder="little").tobytes() for c in seen.values()]
            yield pa.record_batch({"block": pa.array(list(seen), pa.int64()), "bits": pa.array(bits, pa.binary())})

        dealt = self.documents.select("text").mapInArrow(hits, "block long, hits binary").repartition("block")
        marks = np.zeros((2 ** (SLOT_BITS - BLOCK_BITS), 2**BLOCK_BITS // 8), np.uint8)
        for row in dealt.mapInArrow(twice, "block long, bits binary").toLocalIterator():
            marks[row["block"]] = np.frombuffer(row["bits"], np.uint8)
        return marks.ravel()

    def texts(self, contents: DataFrame, columns: list[str | Column]) -> DataFrame:
        """The documents with a representative of a row of ``contents``: all places to cut out are in ``cuts``; see :func:`whole_text`."""
        cuts = contents.select("place.row", F.struct("place.start", "place.end", *columns).alias("cut")).groupBy("row").agg(F.collect_list("cut").alias("cuts"))
        # The same columns as in covered(), so that Spark deals the texts out once for both.
        return self.packed.join(cuts, "row").select("doc_id", "row", "text", "cuts")

    def crowded_verdicts(self, crowded: DataFrame, symbols: Callable[[np.ndarray], SpanHashes], length: int, first: Column) -> DataFrame:
        """Verdicts on segments of anchors that are too frequent for one task, as :meth:`covered` takes them.

        Every window of ``length`` symbols goes its own way: equal ones meet by
        their hash and are counted before they travel.  ``symbols`` hashes the
        bytes of a text; ``first``, over the column ``doc_id``, becomes the
        ``first`` of a window that occurs more than once.
        """

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
                    hashes = symbols(np.frombuffer(whole_text(text), np.uint8)).rolling(length).view(np.int64)
                    for cut in cuts.as_py():
                        own = hashes[cut["start"] : cut["end"] - length + 1]
                        same = {k: pa.repeat(pa.scalar(cut[k], pa.int64()), len(own)) for k in ("anchor", "content", "doc_id", "copies")}
                        yield pa.record_batch(same | {"at": pa.array(np.arange(len(own))), "window": pa.array(own)})

        def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first", pa.int64())]))
            for batch in batches:
                spans = []
                for found in batch.column(2):
                    runs: list[dict] = []
                    for window in found.as_py():
                        if runs and runs[-1]["first"] == window["first"] and runs[-1]["end"] == window["at"] + length - 1:
                            runs[-1]["end"] += 1
                        else:
                            runs.append({"start": window["at"], "end": window["at"] + length, "first": window["first"]})
                    spans.append(runs)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(spans, kind)], names=["anchor", "content", "spans"])

        cuts = self.texts(crowded, ["anchor", "content", "place.doc_id", "copies"])
        windows = settle_table(cuts.mapInArrow(deal, "anchor long, content long, doc_id long, copies long, at long, window long"))
        again = windows.groupBy("window").agg(F.sum("copies").alias("n"), F.min("doc_id").alias("doc_id")).where("n > 1").select("window", first.cast("long").alias("first"))
        found = windows.join(again, "window").groupBy("anchor", "content").agg(F.array_sort(F.collect_list(F.struct("at", "first"))).alias("found"))
        return found.mapInArrow(join_up, f"anchor long, content long, spans {SPANS}")

    def covered(self, verdicts: DataFrame) -> DataFrame:
        """``doc_id``, ``row``, ``text`` and ``covered`` (ranges of symbols, in any order) of every document; see :func:`whole_text`.

        ``verdicts`` has ``anchor``, ``content`` and ``spans`` (see :data:`SPANS`).
        """
        spans = F.filter("spans", lambda s: s["first"].isNull() | (s["first"] < F.col("doc_id")))
        ranges = F.transform(spans, lambda s: F.struct((F.col("start") + s["start"]).alias("start"), (F.col("start") + s["end"]).alias("end")))
        found = self.places.join(verdicts, ["anchor", "content"]).select("row", ranges.alias("ranges")).where(F.size("ranges") > 0)
        by_row = found.groupBy("row").agg(F.flatten(F.collect_list("ranges")).alias("covered"))
        return self.packed.join(by_row, "row", "left").select("doc_id", "row", "text", "covered")


def mask_of(ranges: list[dict] | None, length: int) -> np.ndarray:
    """True for every symbol inside a range."""
    if not ranges:
        return np.zeros(length, bool)
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, [r["start"] for r in ranges], 1)
    np.add.at(steps, [r["end"] for r in ranges], -1)
    return np.cumsum(steps[:-1]) > 0


def whole_anchors(batches: Iterator[pa.RecordBatch], most_rows: int = 8_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``anchor`` so that no anchor is split, about ``most_rows`` rows at a time."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, batch.num_rows, most_rows):
            part = batch.slice(first, most_rows)
            anchors = part.column("anchor").to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last or (rest and rest[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield pa.Table.from_batches([*rest, part.slice(0, last)])
                rest = []
            rest.append(part.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)
