"""Phrases whose words keep company: counted by sorting suffixes, scored by how much they stick together.

Every word of a corpus begins a suffix of up to ``longest`` words.  A multikey
quicksort orders pointers to these suffixes word by word: it splits them three
ways around a pivot's word, and the middle part, whose suffixes agree in that
word, goes on with the next one.  The size of such a part is the count of the
phrase that its suffixes share, and a part smaller than the least count is
left unsorted.

Each task first counts the suffixes of its own texts.  These counts are then
routed by their leading two words, so that all suffixes with a common
beginning meet, and sorted again; there, rare parts are given up.  Suffixes
take far more room than the texts they come from, so those that go the same
way travel as one compressed block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.textarrays import byte_hashes, bytes_of, mix, slices, words_of
from courtline.session import settle_table

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True

# Parts of this size are sorted at once instead of being split further.
SMALL_PART = 2048

_BLOCKS = "lang string, part int, phrases binary, size long, counts binary, n_phrases long"


def equal_parts(keys: np.ndarray, weights: np.ndarray, pointers: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort suffixes by multikey quicksort; yields their common beginnings as (depth, one suffix of each, counts).

    ``keys[d]`` holds the number of every suffix's word at depth ``d``, -1
    beyond its end, and ``weights`` how often the suffix occurs.  The end
    counts as a word of its own.  Beginnings that occur less than ``least``
    times are left out.
    """
    parts = [(pointers, 0)]
    while parts:
        pointers, depth = parts.pop()
        if len(pointers) == 0 or weights[pointers].sum() < least:
            continue
        if len(pointers) <= SMALL_PART:
            yield from _small_part(keys, weights, pointers, depth, least)
            continue
        words = keys[depth][pointers]
        pivot = np.partition(words[:: len(words) // 99], 50)[50]
        middle = pointers[words == pivot]
        parts += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        count = weights[middle].sum()
        if count >= least:
            yield depth, middle[:1], np.array([count])
            if depth + 1 < len(keys):
                parts.append((middle, depth + 1))


def _small_part(keys: np.ndarray, weights: np.ndarray, pointers: np.ndarray, depth: int, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    pointers = pointers[np.lexsort(keys[depth:, pointers][::-1])]
    differs = np.zeros(len(pointers), bool)
    differs[0] = True
    for d in range(depth, len(keys)):
        words = keys[d][pointers]
        differs[1:] |= words[1:] != words[:-1]
        heads = np.flatnonzero(differs)
        counts = np.add.reduceat(weights[pointers], heads)
        frequent = counts >= least
        yield d, pointers[heads[frequent]], counts[frequent]


class Suffixes:
    """The suffixes that begin at each word of some texts: up to ``longest`` words, not beyond the end of their piece.

    ``first`` has the number of each text's first word, and of the last
    text's end.
    """

    def __init__(self, texts: pa.Array, longest: int):
        data, bounds = bytes_of(texts)
        data = _LOWER[data]
        starts, ends, self.first = words_of(data, bounds, _ENDS_WORD)
        n = len(starts)
        letters, offsets = data[~_ENDS_WORD[data]], np.append(0, np.cumsum(ends - starts))
        words = pa.Array.from_buffers(pa.large_utf8(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
        self.dictionary, self.words = words.dictionary, words.indices.to_numpy()
        pieces = np.append(0, np.cumsum(_ENDS_PIECE[data], dtype=np.int64))[starts] + np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.keys = np.full((longest, n), -1, np.int32)
        for d in range(min(longest, n)):
            inside = pieces[: n - d] == pieces[d:]
            self.keys[d, : n - d][inside] = self.words[d:][inside]

    def phrases(self, pointers: np.ndarray, length: int) -> pa.Array:
        """The first ``length`` words of suffixes, fewer where they end, joined by spaces."""
        keys = self.keys[:length, pointers]
        words = [self.dictionary.take(pa.array(k, mask=k < 0)) for k in keys]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_utf8()), null_handling="skip").cast(pa.string())

    def parts(self, first: np.ndarray, second: np.ndarray, n_parts: int) -> np.ndarray:
        """One of ``n_parts`` numbers for each pair of leading words, told by the words' letters alone; -1 stands for no second word."""
        data, bounds = bytes_of(self.dictionary)
        words = np.append(byte_hashes(data).of(bounds[:-1], bounds[1:]), np.uint64(0))
        return (mix(words[first] * np.uint64(3) + words[second]) % np.uint64(n_parts)).astype(np.int32)


def _by_language(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[str, pa.Table]]:
    table = pa.table(batch)
    for lang in pc.unique(table["lang"]).to_pylist():
        yield lang, table.filter(pc.equal(table["lang"], lang))


def _counted(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def _distinct(found: Suffixes, weights: np.ndarray, pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of each distinct suffix of two words or more among ``pointers``, with their counts."""
    longest = len(found.keys)
    parts = [(p, n) for depth, p, n in equal_parts(found.keys, weights, pointers[found.keys[1, pointers] >= 0], 1) if depth == longest - 1]
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 2


def _blocks(lang: str, phrases: pa.Array, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Counted phrases as one compressed block for each part; line ends, which no phrase has, separate them."""
    order = np.argsort(parts, kind="stable")
    names, sizes = np.unique(parts, return_counts=True)
    bounds = np.append(0, np.cumsum(sizes))
    joined = pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), phrases.take(pa.array(order))), "\n").cast(pa.binary())
    texts, counts = [t.as_buffer() for t in joined], counts[order].astype(np.int64)
    columns = {
        "lang": pa.array([lang] * len(names), pa.string()),
        "part": pa.array(names, pa.int32()),
        "phrases": pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()),
        "size": pa.array([t.size for t in texts], pa.int64()),
        "counts": pa.array([pa.compress(counts[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(bounds, bounds[1:])], pa.binary()),
        "n_phrases": pa.array(sizes, pa.int64()),
    }
    return pa.record_batch(columns)


def _opened(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The counted phrases of every block."""
    for b in blocks.to_pylist():
        text = pa.array([pa.decompress(b["phrases"], b["size"], "zstd", asbytes=True)], pa.large_binary()).cast(pa.large_string())
        counts = np.frombuffer(pa.decompress(b["counts"], 8 * b["n_phrases"], "zstd"), np.int64)
        yield _counted(b["lang"], pc.split_pattern(text, "\n").flatten().cast(pa.string()), counts)


def _own_suffixes(batches: Iterator[pa.RecordBatch], longest: int, n_parts: int = 1) -> Iterator[pa.RecordBatch]:
    """Counts of the words and of the distinct longer suffixes of a task's texts, in blocks for ``n_parts`` parts."""
    for batch in batches:
        for lang, rows in _by_language(batch):
            texts = rows["text"].combine_chunks()
            for first, last in slices(texts, 3_000_000):
                found = Suffixes(texts.slice(first, last - first), longest)
                if not len(found.words):
                    continue
                heads, counts = _distinct(found, np.ones(len(found.words), np.int64), np.arange(len(found.words)))
                if len(heads):
                    yield _blocks(lang, found.phrases(heads, longest), counts, found.parts(*found.keys[:2, heads], n_parts))
                single = np.arange(len(found.dictionary))
                counts = np.bincount(found.words, minlength=len(single))
                yield _blocks(lang, found.dictionary.cast(pa.string()), counts, found.parts(single, np.full(len(single), -1), n_parts))


def _frequent_phrases(batches: Iterator[pa.RecordBatch], longest: int, least: int, most_rows: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Phrases that occur ``least`` times, from all counted suffixes with the same leading words; the phrase "" counts all words."""
    held, n_held, limit = [], 0, most_rows

    def suffixes(rows: pa.Table) -> tuple[Suffixes, np.ndarray, np.ndarray, np.ndarray]:
        found = Suffixes(rows["phrase"].combine_chunks(), longest)
        weights = np.zeros(len(found.words), np.int64)
        heads = found.first[:-1]
        weights[heads] = rows["n"].to_numpy()
        single = found.keys[1, heads] < 0
        return found, weights, heads[single], heads[~single]

    for batch in (opened for blocks in batches for opened in _opened(blocks)):
        held.append(batch)
        n_held += batch.num_rows
        if n_held > limit:  # many tasks send the same suffixes: hold each one once
            merged = []
            for lang, rows in _by_language(pa.Table.from_batches(held)):
                found, weights, single, longer = suffixes(rows)
                heads, counts = _distinct(found, weights, longer)
                merged += [_counted(lang, found.phrases(single, 1), weights[single]), _counted(lang, found.phrases(heads, longest), counts)]
            held, n_held = merged, sum(b.num_rows for b in merged)
            limit = max(most_rows, 2 * n_held)
    for lang, rows in _by_language(pa.Table.from_batches(held)) if held else ():
        found, weights, single, longer = suffixes(rows)
        yield _counted(lang, pa.array([""]), weights[single].sum(keepdims=True))
        for _, heads, counts in equal_parts(found.keys[:1], weights, single, least):
            yield _counted(lang, found.phrases(heads, 1), counts)
        for depth, heads, counts in equal_parts(found.keys, weights, longer, least):
            whole = found.keys[depth, heads] >= 0
            if depth and whole.any():
                yield _counted(lang, found.phrases(heads[whole], depth + 1), counts[whole])


def count_phrases(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for every phrase of up to ``longest`` words that occurs ``least`` times or more.

    The phrase "" has the number of all words, in several rows to be added up.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Suffixes are far larger than the texts, so they go to more parts than a usual shuffle.
    parts = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = texts.mapInArrow(lambda batches: _own_suffixes(batches, longest, parts), _BLOCKS)
    routed = own.repartitionById(parts, F.col("part"))
    return routed.mapInArrow(lambda batches: _frequent_phrases(batches, longest, least), "lang string, phrase string, n long")


def mine_collocations(documents: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language among phrases of 2 to ``longest`` words.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: empty);
    repeated rows count again, other columns are ignored.  A-Z are
    lower-cased; spaces and tabs separate words, and ``.,;:!?`` and line ends
    separate pieces, which no phrase crosses.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and
    ``r`` times, scores ``a * a / (l * r)`` in millionths, rounded down; its
    weakest cut counts, of equal ones the first.  Phrases inside a longer one
    that has ``inside_percent`` of their occurrences or more are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``; equal scores go by the larger
    ``a``, then by the phrase.
    """
    counted = settle_table(count_phrases(documents, longest, least))
    counts = counted.where("phrase <> ''").withColumn("length", F.size(F.split("phrase", " ")))
    totals = counted.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    candidates = counts.where("length > 1").withColumnRenamed("n", "a")

    def words(start, size):
        return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: words(start, size)))))
    longer = candidates.where("length > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = candidates.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside_percent, F.lit(True)))

    cuts = alone.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": words(F.lit(1), F.col("cut")), "right": words(F.col("cut") + 1, F.col("length"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}  # products reach beyond 64 bits
    whole = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    weakest = cuts.withColumn("score", whole).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    scored = weakest.select("lang", "phrase", "a", "weakest.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
