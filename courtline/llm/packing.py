"""Packing: fill fixed-length training sequences with tokenised documents, as a cutting-stock problem.

A document gives full sequences and one remainder.  Only the number of pieces
of each length matters for how they fit, so a linear program over that small
histogram chooses patterns of lengths; new patterns are priced by knapsack
dynamic programming.  Rounded patterns are then dealt to the pieces by their
rank within each length, which Spark computes over the whole corpus.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.textarrays import slices
from courtline.session import settle_table

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The linear program works on lengths rounded up to a multiple of some number of tokens: the coarsest of these, but
# finer ones where rounding would waste more than this share of all tokens.
GRAINS = (16, 8, 4, 2, 1)
MOST_ROUNDING = 0.04


def byte_level_encoding(tokenizer_file: str):
    """An encoder for a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Such vocabularies write printable bytes as themselves and the others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}
    ranks.pop(b"<|endoftext|>", None)  # the strings of special tokens are ordinary text inside a document
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class TokenCache(dict):
    """Ids, as little-endian 32-bit integers, of what stands between two spaces of a text, with the space before it.

    No token of a byte-level vocabulary continues over a space between two
    other characters, so a text's ids are those of its parts.
    """

    def __init__(self, encode, lead: str = " ", most: int = 500_000):
        self.encode, self.lead, self.most = encode, lead, most

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise ValueError("white space of several characters")
        ids = array("I", self.encode(self.lead + part)).tobytes()
        if len(self) >= self.most:
            self.clear()
        if len(part) < 40:
            self[part] = ids
        return ids


def token_bytes(text: str, cache: TokenCache) -> bytes:
    first, *rest = text.split(" ")
    try:
        if first and first[-1].isspace():
            raise ValueError("white space of several characters")
        return array("I", cache.encode(first)).tobytes() + b"".join(map(cache.__getitem__, rest))
    except ValueError:
        return array("I", cache.encode(text)).tobytes()


def cut_documents(documents: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Tokenise ``text`` and cut every document, with ``end_id`` after it, into pieces of ``length`` and a remainder."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(byte_level_encoding(tokenizer_file).encode_ordinary)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            texts = batch.column(1)
            for first, last in slices(texts):
                rows = []
                ids = batch.column(0).slice(first, last - first).to_pylist()
                for doc_id, text in zip(ids, texts.slice(first, last - first).to_pylist(), strict=True):
                    tokens = token_bytes(text, cache) + end
                    n = len(tokens) // 4
                    for start in range(0, n, length):
                        piece = tokens[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, len(piece) // 4, crc32(piece), n))
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: how many pieces of each size are worth most within the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fit = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if fit:
            totals = best[room - sizes[:fit]] + values[:fit]
            i = int(totals.argmax())
            if totals[i] > best[room] + 1e-12:
                best[room], choice[room] = totals[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def cut_patterns(demand: dict[int, int], capacity: int, most_rounds: int = 3000) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by size) and how often to use each, so that every piece is used once.

    Column generation: starting from patterns of one size, the pattern worth
    most at the current prices enters the basis, until the program needs at
    most 0.2% more sequences than any solution must: no fewer than hold all
    pieces, and no fewer than their value / the best pattern's value.  Rounded down, the patterns leave a few
    pieces per size, which are placed by best fit.
    """
    sizes = np.array(sorted(demand))
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], float)
    basis = np.diag((capacity // sizes).astype(float))  # one pattern per column
    inverse = np.diag(1.0 / (capacity // sizes))
    # Sums of products instead of the @ operator: on so small a matrix the threads of a linear-algebra library only wait.
    times_vector = lambda matrix, vector: (matrix * vector).sum(axis=1)
    least = float((sizes * wanted).sum()) / capacity
    for _ in range(most_rounds):
        amounts = times_vector(inverse, wanted)
        prices = inverse.sum(axis=0)
        pattern = _best_pattern(prices, sizes, capacity)
        least = max(least, (prices * wanted).sum() / (prices * pattern).sum())
        if amounts.sum() <= 1.002 * least:
            break
        change = times_vector(inverse, pattern)
        usable = np.flatnonzero(change > 1e-6)
        ratios = np.maximum(amounts[usable], 0) / change[usable]
        # Of equally tight patterns the one with the largest pivot leaves, for stable inverses.
        ties = usable[ratios <= ratios.min() + 1e-9]
        out = int(ties[change[ties].argmax()])
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    times = np.floor(np.maximum(times_vector(inverse, wanted), 0) + 1e-9)
    # Rounding errors may leave a pattern once too often.
    while ((left := wanted - times_vector(basis, times)) < 0).any():
        times[(basis[int(left.argmin())] > 0) & (times > 0)] -= 1
    used = [({int(s): int(n) for s, n in zip(sizes, basis[:, p], strict=True) if n}, int(t)) for p, t in enumerate(times) if t]
    return used + [(pattern, 1) for pattern in _best_fit({int(s): int(n) for s, n in zip(sizes, left, strict=True)}, capacity)]


def _best_fit(pieces: dict[int, int], capacity: int) -> list[dict[int, int]]:
    """Largest pieces first, each into the fullest sequence that still holds it."""
    room: list[tuple[int, int]] = []
    filled: list[Counter] = []
    for size in sorted(pieces, reverse=True):
        for _ in range(pieces[size]):
            k = bisect_left(room, (size, -1))
            free, i = room.pop(k) if k < len(room) else (capacity, len(filled))
            if i == len(filled):
                filled.append(Counter())
            filled[i][size] += 1
            insort(room, (free - size, i))
    return [dict(f) for f in filled]


def choose_grain(lengths: dict[int, int]) -> int:
    """The multiple to which lengths are rounded up, given how many pieces have each length."""
    tokens = sum(length * n for length, n in lengths.items())
    waste = {g: sum(-length % g * n for length, n in lengths.items()) for g in GRAINS}
    return next(g for g in GRAINS if waste[g] <= MOST_ROUNDING * tokens)


def _slots(patterns: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """For each size, runs of ranks: size, first rank, first sequence and pieces per sequence, in order."""
    runs, ranks, sequence = [], Counter(), 0
    for pattern, times in patterns:
        for size, n in pattern.items():
            runs.append((size, ranks[size], sequence, n))
            ranks[size] += n * times
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Assign every token of ``doc_id``, ``text`` to one place in a sequence of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit
    integers, ``doc_tokens`` with the end token, ``sequence_id`` and
    ``offset`` in the sequence, gapless from 0.  Null texts are empty and
    consist of the end token; repeated rows are packed each.  ``length`` is a
    multiple of 16.
    """
    pieces = settle_table(cut_documents(documents, tokenizer_file, length, end_id))
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each possible length at most
    grain = choose_grain(lengths)
    sized = pieces.withColumn("size", F.ceil(F.col("length") / grain))
    demand: Counter[int] = Counter()
    for piece, n in lengths.items():
        demand[-(-piece // grain)] += n
    runs = _slots(cut_patterns(demand, length // grain))
    # Ranks within a size: a size that very many pieces share is counted in parts.
    parts = max(sum(demand.values()) // 100_000, 1)
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    counts = dealt.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.join(counts, ["size", "part"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)

    @F.arrow_udf("long")
    def sequence(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = runs[np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (size << 48) + rank, side="right") - 1]
        return pa.array(run[:, 2] + (rank - run[:, 1]) // run[:, 3])

    placed = ranked.withColumn("sequence_id", sequence(F.col("size").cast("long"), F.col("rank").cast("long")))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
