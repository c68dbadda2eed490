"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits, linked without comparing all pairs.

Fingerprints are embedded as the bit counts of their 32 two-bit segments.  The
Manhattan distance of two such vectors never exceeds the number of differing
bits, so fingerprints within ``d`` bits lie within ``d`` steps of each other.
The segments are dealt into ``d + k`` blocks; within ``d`` steps at least
``k`` whole blocks agree.  So every choice of ``k`` blocks makes a grid whose
cells bring together all candidates, which are then compared bit by bit.

Large families of near copies overfill cells.  Their fingerprints are dealt
again, by midpoints: two fingerprints lie within ``2 * r`` bits of each other
exactly when some value lies within ``r`` bits of both.  So each one goes to
all values within ``r`` bits, and the work grows with the family's size, not
with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.textarrays import mix
from courtline.session import settle_table

SEED = 42
SEGMENTS = 32


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles, repeats included."""
    out = np.zeros(len(texts), np.uint64)
    hashes, ids, sizes, pending = [], [], [], 0

    def flush() -> None:
        if ids:
            bits = np.unpackbits(np.concatenate(hashes).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            firsts = np.append(0, np.cumsum(sizes)[:-1])
            set_bits = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
            out[ids] = np.packbits(set_bits * 2 > np.array(sizes)[:, None], axis=1).view(">u8").ravel()

    for i, text in enumerate(texts):
        words = text.lower().split()  # of bytes: A-Z and ASCII white space only
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.append(0, ends[:-1])
        n = max(len(words) - shingle + 1, 1)
        last = ends[min(shingle, len(words)) - 1 :] - 1
        spans = [joined[a:b] for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)]
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, spans, repeat(SEED)), np.uint64, n))
        ids.append(i)
        sizes.append(n)
        pending += n
        if pending > 200_000:
            flush()
            hashes, ids, sizes, pending = [], [], [], 0
    flush()
    return out


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Fingerprint of a whole text as a long; null and texts without words have 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts.to_pylist(), shingle).view(np.int64))

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _blocks(count: int, distance: int) -> int:
    """Blocks such that a cell holds few fingerprints; a block's share of the 1.5 bits per segment tells them apart."""
    blocks = distance + 1
    while blocks < 2 * distance + 4 and count / 2 ** (1.5 * SEGMENTS * (blocks - distance) / blocks) > 16:
        blocks += 1
    return blocks


def _cells(prints: np.ndarray, blocks: int, distance: int) -> Iterator[np.ndarray]:
    """For every choice of blocks the cells of all fingerprints."""
    low = np.uint64(0x5555555555555555)
    counts = (prints & low) + ((prints >> np.uint64(1)) & low)  # two bits per segment hold its bit count
    limits = [2 * (SEGMENTS * i // blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(limits, limits[1:], strict=False)]
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        yield mix((counts & np.uint64(sum(chosen))) * np.uint64(2 * number + 1) + np.uint64(number))


def _midpoints(prints: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """All values within half the distance, rounded up, of the fingerprints."""
    for size in range((distance + 1) // 2 + 1):
        for flipped in combinations(range(64), size):
            yield prints ^ np.uint64(sum(1 << bit for bit in flipped))


def _join_trees(root: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """``root`` after the trees of each pair were joined; every node points straight to its tree's smallest."""
    while True:
        tops = root[pairs]
        apart = tops[0] != tops[1]
        if not apart.any():
            return root
        pairs, tops = pairs[:, apart], tops[:, apart]
        np.minimum.at(root, tops.max(axis=0), tops.min(axis=0))
        while (root[root] != root).any():
            root = root[root]


def _links_in_cells(cells: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of sorted cells to the smallest place within reach, cell by cell.

    A group of n sends n links on, not n * n; pairs are folded into the
    groups as they are found, so that few are in memory at a time.
    """
    root = np.arange(len(prints))
    active, step, found, waiting = np.arange(len(prints) - 1), 1, [], 0
    while len(active):
        active = active[active + step < len(prints)]
        active = active[cells[active] == cells[active + step]]
        near = active[np.bitwise_count(prints[active] ^ prints[active + step]) <= distance]
        found.append(np.stack([near, near + step]))
        waiting += len(near)
        if waiting > 1_000_000:
            root, found, waiting = _join_trees(root, np.concatenate(found, axis=1)), [], 0
        step += 1
    if found:
        root = _join_trees(root, np.concatenate(found, axis=1))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def _dealt(prints: DataFrame, cells_of: Callable[[np.ndarray], Iterator[np.ndarray]], copies: int) -> DataFrame:
    """Every fingerprint once for each of its ``copies`` cells."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = max(500_000 // copies, 1)
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in (own[first : first + some] for first in range(0, len(own), some)):
                cells = np.concatenate(list(cells_of(part)))
                yield pa.record_batch({"cell": cells.view(np.int64), "fingerprint": np.tile(part, copies).view(np.int64)})

    return prints.select("fingerprint").mapInArrow(deal, "cell long, fingerprint long")


def _linked(dealt: DataFrame, distance: int, full: float = inf) -> DataFrame:
    """Links ``a``, ``b`` within each cell.

    Cells of more than ``full`` fingerprints are not compared: each of theirs
    comes out as a link to itself.  Their rows pass through without being
    gathered.
    """

    def record(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, cell, sizes = np.unique(rows[0], return_inverse=True, return_counts=True)
        crowded = sizes[cell] > full
        yield record(rows[1, crowded], rows[1, crowded])
        rows = rows[:, ~crowded]
        yield record(*_links_in_cells(rows[0], rows[1].view(np.uint64), distance))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, passing = np.empty((2, 0), np.int64), None
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if passing is not None:  # more of a full cell
                more = int(np.searchsorted(new[0], passing, side="right"))
                yield record(new[1, :more], new[1, :more])
                new = new[:, more:]
            rows = np.concatenate([rest, new], axis=1)
            if not rows.shape[1]:
                continue
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0, -1]))
            yield from links(rows[:, :whole])
            rest, passing = rows[:, whole:], None
            if rest.shape[1] > full:
                yield record(rest[1], rest[1])
                rest, passing = rest[:, :0], rest[0, 0]
        yield from links(rest)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def similar_fingerprints(prints: DataFrame, distance: int, full: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fingerprint`` that join all within ``distance`` bits.

    Chains of links connect the same fingerprints as all pairs within the
    distance would.  A cell holds distinct fingerprints only, however many
    documents share them, and is compared in one task.  The fingerprints of
    cells with more than ``full`` are linked by midpoints instead; by default
    that is where comparing would cost more.  Both ways find every link.
    """
    blocks = _blocks(prints.count(), distance)
    midpoints = sum(comb(64, size) for size in range((distance + 1) // 2 + 1))
    cells = _dealt(prints, partial(_cells, blocks=blocks, distance=distance), comb(blocks, distance))
    found = settle_table(_linked(cells, distance, full or 10 * midpoints))
    crowded = found.where("a = b").select(F.col("a").alias("fingerprint"))
    again = _dealt(crowded, partial(_midpoints, distance=distance), midpoints)
    return found.where("a <> b").unionByName(_linked(again, distance)).distinct()


def _grouped(documents: DataFrame, text: str, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``row`` (hash of id and text), ``fingerprint`` and ``component`` (a fingerprint) of every document."""
    marked = documents.select("doc_id", F.xxhash64("doc_id", text).alias("row"), fingerprint(F.col(text), shingle).alias("fingerprint"))
    marked = settle_table(marked)
    prints = marked.select("fingerprint").distinct()
    nodes = components(similar_fingerprints(prints, distance)).select(F.col("node").alias("fingerprint"), "component")
    reached = settle_table(prints.join(nodes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    return marked.join(reached, "fingerprint")


def near_duplicate_groups(documents: DataFrame, text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that links reach.  Exact
    copies, repeated rows and texts without words share a fingerprint and so
    a group.  Rows without an id join groups but never name one, unless no
    row of the group has an id.
    """
    grouped = _grouped(documents, text, shingle, distance)
    named = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(named, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group: the one with the smallest id, rows without an id last.

    Columns and texts stay as they are.
    """
    grouped = _grouped(documents, text, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kept = settle_table(grouped.groupBy("component").agg(F.min(order).alias("kept")).select(F.col("kept.row").alias("_row")))
    return documents.withColumn("_row", F.xxhash64("doc_id", text)).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
