"""Substring deduplication with an FM-index: find word passages that an earlier document already has.

Passages are dealt to shards by content, so that all copies meet (see
:mod:`courtline.llm.anchors`).  A shard keeps its segments as an FM-index: the
Burrows-Wheeler transform of their words in a wavelet tree.  Every segment is
then streamed against the index; backward search gives, for each position, the
interval of suffixes that start with the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.anchors import SPANS, SharedSegments, mask_of, segments, whole_anchors, whole_text
from courtline.llm.textarrays import SpanHashes, byte_hashes, bytes_of, words_of


class WaveletTree:
    """Occurrences of a symbol before a position, from one bit per symbol and level and a count per 64 bits."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(max(int(largest).bit_length(), 1) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(words: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        block, low = at >> 6, (at & 63).astype(np.uint64)
        return counts[block] + np.bitwise_count(words[block] & ((np.uint64(1) << low) - np.uint64(1)))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each pair how often the symbol occurs before the position."""
        begin = np.zeros(len(at), np.int64)
        for bit, words, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            a, b = self._ones(words, counts, begin), self._ones(words, counts, at)
            begin, at = np.where(one, zeros + a, begin - a), np.where(one, zeros + b, at - b)
        return at - begin


class FmIndex:
    """Index over word sequences, each closed by a mark of its own."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        """``words`` are codes of all sequences, ``bounds`` the limits of the sequences."""
        n = len(bounds) - 1
        self.alphabet, ranks = np.unique(words, return_inverse=True)
        # Marks are smaller than all words, and each differs from the others.
        text = np.insert(ranks + n, bounds[1:], np.arange(n))
        self.order = _suffix_array(text)
        before = text[self.order - 1]
        self.counts = np.append(0, np.cumsum(np.bincount(text, minlength=len(self.alphabet) + n)))
        # Marks never occur in a pattern, so the tree holds them as one symbol.
        self.tree = WaveletTree(np.maximum(before - n + 1, 0), len(self.alphabet))
        self.text, self.marks = text, n

    def search(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the ``length`` words at each of the index's own ``places``, by backward search.

        A search ends early, with both limits 0, once only the place itself is left.
        """
        low, high = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        open_, a, b = np.arange(len(places)), low, np.full(len(places), len(self.text))
        for step in range(length - 1, -1, -1):
            symbols = self.text[places[open_] + step]
            begin, symbols = self.counts[symbols], symbols - self.marks + 1
            a, b = begin + self.tree.rank(symbols, a), begin + self.tree.rank(symbols, b)
            several = b - a > 1
            open_, a, b = open_[several], a[several], b[several]
        low[open_], high[open_] = a, b
        return low, high


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length that ranks stand for until all differ."""
    _, rank = np.unique(text, return_inverse=True)
    step = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        keys = (rank.astype(np.int64) << 32) | following
        order = np.argsort(keys, kind="stable")
        new = np.append(0, np.cumsum(keys[order][1:] != keys[order][:-1]))
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


def earliest_owners(words: np.ndarray, bounds: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place where ``length`` words of one sequence start, and the smallest owner of a sequence with the same words."""
    index = FmIndex(words, bounds)
    starts = bounds[:-1] + np.arange(len(bounds) - 1)  # in the text with marks
    windows = np.maximum(np.diff(bounds) - length + 1, 0)
    places = np.repeat(starts - np.append(0, np.cumsum(windows)[:-1]), windows) + np.arange(windows.sum())
    low, high = index.search(places, length)
    first = np.repeat(owners, windows)
    shared = np.flatnonzero(high)
    if len(shared):
        # Equal words have equal intervals, and different ones intervals that don't overlap.
        found, at, which = np.unique(low[shared], return_index=True, return_inverse=True)
        limits = np.stack([found, high[shared][at]], axis=1).ravel()
        sequence = np.searchsorted(starts, index.order, side="right") - 1
        first[shared] = np.minimum.reduceat(np.append(owners[sequence], np.iinfo(np.int64).max), limits)[::2][which]
    return places, first


def _seen_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For every segment the ranges of words that an earlier document has, with the smallest id of such a document.

    Ranges that only the segment's own document has are left out, unless the segment has copies.
    """
    for table in whole_anchors(batches):
        data, offsets = bytes_of(table["words"].combine_chunks())
        starts, ends, bounds = words_of(data, offsets)
        owner = table["first"].to_numpy()
        _, first = earliest_owners(byte_hashes(data).of(starts, ends), bounds, owner, length)
        windows = np.maximum(np.diff(bounds) - length + 1, 0)
        segment = np.repeat(np.arange(len(windows)), windows)
        start = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
        new = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (first[1:] != first[:-1]))) if len(segment) else start
        end = start[np.append(new[1:], len(segment)) - 1] + length if len(segment) else start
        covers = (first[new] < owner[segment[new]]) | table["copied"].to_numpy()[segment[new]]
        new, end = new[covers], end[covers]
        spans = pa.StructArray.from_arrays([pa.array(start[new]), pa.array(end), pa.array(first[new])], names=["start", "end", "first"])
        limits = pa.array(np.searchsorted(segment[new], np.arange(len(windows) + 1)), pa.int32())
        columns = [table["anchor"].combine_chunks(), table["content"].combine_chunks(), pa.ListArray.from_arrays(limits, spans)]
        found = pa.record_batch(columns, names=["anchor", "content", "spans"])
        yield found.filter(pa.array(np.diff(limits.to_numpy()) > 0))


def remove_seen_passages(documents: DataFrame, length: int = 13, gram: int = 5) -> DataFrame:
    """Remove every word of ``text`` in a run of ``length`` words that a document with a smaller id also has.

    Words stand between white space and count as they are.  Runs are judged
    on the given texts.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces (binary).  Null
    texts have no words; rows with the same id never remove each other's
    words, and rows without an id neither lose words nor take any.
    """

    def word_hashes(data: np.ndarray) -> SpanHashes:
        starts, ends, _ = words_of(data, np.array([0, len(data)]))
        return SpanHashes(byte_hashes(data).of(starts, ends))

    def find(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        starts, ends, firsts = words_of(data, bounds)
        found = segments(SpanHashes(byte_hashes(data).of(starts, ends)), firsts, length, gram)
        begin = firsts[found["text"]]
        return found | {"start": found["start"] - begin, "end": found["end"] - begin}

    shared = SharedSegments(documents, find)
    contents = shared.contents
    # All occurrences of an anchor may have one content: then the first of them owns every word.
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("place.end") - F.col("place.start")).alias("end"), F.col("place.doc_id").alias("first")))
    copied = contents.where("contents = 1 and copies > 1 and place.doc_id is not null").select("anchor", "content", whole.cast(SPANS).alias("spans"))

    def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
                data = whole_text(text)
                starts, ends, _ = words_of(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                rows = [(c["anchor"], c["content"], c["doc_id"], c["copied"], data[starts[c["start"]] : ends[c["end"] - 1]]) for c in cuts.as_py()]
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["anchor", "content", "first", "copied", "words"])

    cuts = shared.texts(contents.where("contents > 1 and place.doc_id is not null"), ["anchor", "content", "place.doc_id", (F.col("copies") > 1).alias("copied")])
    words = cuts.mapInArrow(cut_words, "anchor long, content long, first long, copied boolean, words binary").repartition("anchor").sortWithinPartitions("anchor")
    verdicts = words.mapInArrow(lambda batches: _seen_parts(batches, length), f"anchor long, content long, spans {SPANS}").union(copied)
    verdicts = verdicts.union(shared.crowded_verdicts(shared.crowded.where("place.doc_id is not null"), word_hashes, length, F.col("doc_id")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("covered"), strict=True):
                words = whole_text(text).split()
                gone = mask_of(ranges.as_py(), len(words))
                rows.append((len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return shared.covered(verdicts).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept binary")
