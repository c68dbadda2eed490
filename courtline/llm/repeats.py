"""Suffix-array deduplication: maximal repeated byte strings with all their occurrences.

Texts are dealt to shards by content, so that all copies of a long enough
string meet (see :mod:`courtline.llm.anchors`).  A shard sorts its suffixes,
finds the longest common prefixes of neighbours and scans them with a stack:
every interval of the resulting tree is a string with all its occurrences.
Only suffixes whose occurrences are preceded by different bytes can start a
maximal repeat, so the others are left out of the sorted array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.anchors import SPANS, SharedSegments, mask_of, segments, whole_anchors, whole_text
from courtline.llm.textarrays import byte_hashes, bytes_of


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
    return int((x != y).argmax())


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of the tree over sorted suffixes: length, first and last suffix (inclusive).

    ``common[i]`` is the common prefix of suffixes ``i`` and ``i + 1``; only
    lengths of ``least`` or more are given, longer ones inside shorter ones first.
    """
    stack: list[tuple[int, int]] = []
    for i, now in enumerate([*common, 0]):
        start = i
        while stack and stack[-1][0] > now:
            length, start = stack.pop()
            yield length, start, i
        if now >= least and (not stack or stack[-1][0] < now):
            stack.append((now, start))


def maximal_repeats(texts: pa.Array, least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``least`` bytes: length and all occurrences as (text, position in it)."""
    data, bounds = bytes_of(texts)
    raw = data.tobytes()
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), np.maximum(lengths - least + 1, 0))
    if not len(text):
        return
    firsts = np.append(0, np.cumsum(np.maximum(lengths - least + 1, 0)))
    places = np.arange(len(text)) - firsts[text] + bounds[text]
    # Suffixes that share their first bytes are neighbours in any order of those bytes' hashes.
    starts = byte_hashes(data).rolling(least)[places]
    order = np.argsort(starts, kind="stable")
    starts, places, text = starts[order], places[order], text[order]
    heads = np.flatnonzero(np.append(True, starts[1:] != starts[:-1]))
    before = np.where(places == bounds[text], -1, data[places - 1].astype(np.int64))
    diverse = (np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads)) | (np.minimum.reduceat(before, heads) < 0)
    sizes = np.diff(np.append(heads, len(starts)))
    for k in np.flatnonzero(diverse & (sizes > 1)):
        group = range(heads[k], heads[k] + sizes[k])
        suffixes = sorted((raw[places[i] : bounds[text[i] + 1]], i) for i in group)
        common = [common_prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:], strict=False)]
        for length, low, high in prefix_intervals(common, least):
            members = [i for _, i in suffixes[low : high + 1]]
            if len(set(before[members].tolist())) > 1 or before[members[0]] < 0:
                yield length, [(int(text[i]), int(places[i] - bounds[text[i]])) for i in members]


def _repeated_parts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first", pa.int64())]))
    for table in whole_anchors(batches):
        texts = table["text"].combine_chunks()
        reach: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for length, places in maximal_repeats(texts, least):
            for text, start in places:
                reach[text][start] = max(reach[text].get(start, 0), start + length)
        for i, copies in enumerate(table["copies"].to_pylist()):
            if copies > 1:  # a copied segment repeats as a whole
                reach[i] = {0: len(texts[i].as_py())}
        spans = [[{"start": a, "end": b, "first": None} for a, b in r.items()] for r in reach]
        yield pa.record_batch([table["anchor"].combine_chunks(), table["content"].combine_chunks(), pa.array(spans, kind)], names=["anchor", "content", "spans"])


def remove_repeats(documents: DataFrame, least: int = 400, gram: int = 100) -> DataFrame:
    """Remove every byte of ``text`` that lies in a string of ``least`` bytes which also starts anywhere else.

    Repeats are judged on the given texts, inside one document too, and never
    cross documents.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (binary, as a cut may fall inside
    a character).  Null texts are empty; repeated rows are copies of each
    other.
    """

    def find(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        found = segments(byte_hashes(data), bounds, least, gram)
        begin = bounds[found["text"]]
        return found | {"start": found["start"] - begin, "end": found["end"] - begin}

    shared = SharedSegments(documents, find)
    contents = shared.contents
    # All occurrences of an anchor may have one content: then nothing is left to compare.
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("place.end") - F.col("place.start")).alias("end"), F.lit(None).alias("first")))
    copied = contents.where("contents = 1 and copies > 1").select("anchor", "content", whole.cast(SPANS).alias("spans"))

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
                data = whole_text(text)
                rows = [(c["anchor"], c["content"], c["copies"], data[c["start"] : c["end"]]) for c in cuts.as_py()]
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["anchor", "content", "copies", "text"])

    cuts = shared.texts(contents.where("contents > 1"), ["anchor", "content", "copies"])
    texts = cuts.mapInArrow(cut_texts, "anchor long, content long, copies long, text binary").repartition("anchor").sortWithinPartitions("anchor")
    verdicts = texts.mapInArrow(lambda batches: _repeated_parts(batches, least), f"anchor long, content long, spans {SPANS}").union(copied)
    verdicts = verdicts.union(shared.crowded_verdicts(shared.crowded, byte_hashes, least, F.lit(None)))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("covered"), strict=True):
                data = np.frombuffer(whole_text(text), np.uint8)
                gone = mask_of(ranges.as_py(), len(data))
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)] if rows else []
            if columns:
                yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return shared.covered(verdicts).mapInArrow(cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
