"""Benchmark decontamination by templates: find test questions in documents even with other numbers or names.

Texts become templates: numbers, names and units are replaced by typed
placeholders, a name of several words by one.  Spark joins the hashes of the
benchmark's template windows with those of all documents' windows.  A
document then meets only the questions that share enough windows with it: the
values behind the placeholders must correspond one to one over all matching
windows.  A question too short or too full of placeholders for such windows
is joined by its whole template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from courtline.llm.textarrays import SpanHashes, byte_hashes, bytes_of, slices, words_of
from courtline.session import settle_table

WINDOW = 8  # tokens
LEAST_WORDS = 5  # tokens of a window that must be plain words
LEAST_TOKENS = 5  # of a question that is looked up as a whole
UNITS = "mm cm m km g kg t s ms min h ml l w kw v hz kb mb gb in ft yd mi oz lb mph kmh eur usd percent degrees".split()

_bytes = np.arange(256)
_DIGIT = (_bytes >= 48) & (_bytes <= 57)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
# Everything but ASCII letters, digits and the bytes of other letters separates tokens.
_SEPARATES = ~(_DIGIT | _UPPER | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128))
_ENDS_SENTENCE = np.isin(_bytes, [*b".!?:\n"])
_LOWER = np.where(_UPPER, _bytes + 32, _bytes).astype(np.uint8)
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def _hash_all(words: list[str]) -> np.ndarray:
    data = "".join(words).encode()
    ends = np.cumsum([len(w) for w in words])
    return byte_hashes(np.frombuffer(data, np.uint8)).of(np.append(0, ends[:-1]), ends)


_UNIT_HASHES = _hash_all(UNITS)


def templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts as template codes and as their own hashes, and each text's first token.

    The code of a placeholder is its type, that of a plain word its hash.
    Names are capitalised tokens inside a sentence; units follow a number.
    """
    starts, ends, firsts = words_of(data, bounds, _SEPARATES)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), firsts
    lower = _LOWER[data]
    after_c3 = np.flatnonzero(data[:-1] == 0xC3) + 1  # capital letters with accents
    lower[after_c3] |= np.where((data[after_c3] >= 0x80) & (data[after_c3] <= 0x9E), 0x20, 0).astype(np.uint8)
    own = byte_hashes(lower).of(starts, ends)
    number = _DIGIT[data[starts]]
    # The decimals of a number belong to it.
    tail = np.zeros(len(starts), bool)
    tail[1:] = number[1:] & number[:-1] & (starts[1:] == ends[:-1] + 1) & np.isin(data[ends[:-1]], [*b".,"])
    ended = np.append(0, np.cumsum(_ENDS_SENTENCE[data]))
    inside = np.zeros(len(starts), bool)
    inside[1:] = ended[starts[1:]] == ended[ends[:-1]]
    inside[firsts[:-1][firsts[:-1] < len(starts)]] = False
    capital = lower[starts] != data[starts]
    second = np.minimum(starts + 1, len(data) - 1)
    capital |= (data[starts] == 0xC3) & (lower[second] != data[second])
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & np.isin(own[1:], _UNIT_HASHES)
    codes = np.where(number, NUMBER, np.where(unit, UNIT, np.where(capital & inside, NAME, own)))
    tail[1:] |= (codes[1:] == NAME) & (codes[:-1] == NAME)
    kept = ~tail
    last = np.append(np.flatnonzero(kept)[1:], len(kept)) - 1
    return codes[kept], byte_hashes(lower).of(starts[kept], ends[last]), np.append(0, np.cumsum(kept))[firsts]


def windows(data: np.ndarray, bounds: np.ndarray):
    """Hash of each window's template, its first token and its text, for all texts; and the token arrays."""
    codes, own, firsts = templates(data, bounds)
    grams = SpanHashes(codes).rolling(WINDOW)
    plain = np.append(0, np.cumsum(codes > UNIT))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))[: len(grams)]
    places = np.arange(len(grams))
    usable = (places + WINDOW <= firsts[1:][text]) & (plain[WINDOW:][: len(grams)] - plain[: len(grams)] >= LEAST_WORDS)
    places = places[usable]
    return grams[places], places, text[places], codes, own, firsts


class Benchmark:
    """All template windows of some questions, sorted by hash."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        data, bounds = bytes_of(texts)
        grams, places, text, self.codes, self.own, firsts = windows(data, bounds)
        order = np.argsort(grams, kind="stable")
        self.grams, self.places, self.items = grams[order], places[order], text[order]
        self.item_ids = item_ids
        self.sizes = np.bincount(text, minlength=len(item_ids))
        # By length: template hash, question and first token of the questions without windows.
        self.whole: dict[int, dict[int, list[tuple[int, int]]]] = {}
        spans = SpanHashes(self.codes)
        for item in np.flatnonzero((self.sizes == 0) & (np.diff(firsts) >= LEAST_TOKENS)):
            first, end = int(firsts[item]), int(firsts[item + 1])
            template = int(spans.of(np.array([first]), np.array([end]))[0])
            self.whole.setdefault(end - first, {}).setdefault(template, []).append((int(item), first))

    def _whole_questions(self, codes: np.ndarray, own: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, bool]]:
        """Text, question and whether values differ, for questions that stand in a text as a whole.

        With few plain words only the very same values count.
        """
        spans = SpanHashes(codes)
        for length, questions in self.whole.items():
            found = spans.rolling(length)
            for place in np.flatnonzero(np.isin(found, np.array(list(questions), np.uint64))):
                text = int(np.searchsorted(firsts, place, side="right")) - 1
                for item, first in questions[int(found[place])]:
                    consistent, changed = self._slots(own, [(int(place), first)], length)
                    plain = (self.codes[first : first + length] > UNIT).sum()
                    if place + length <= firsts[text + 1] and consistent and (plain >= LEAST_WORDS or not changed):
                        yield text, item, changed

    def leaks(self, texts: pa.Array, least_share: float, least_run: int) -> list[list[dict]]:
        """For every text the questions that it holds: id, share of their windows found, whether values differ."""
        data, bounds = bytes_of(texts)
        grams, places, text, codes, own, firsts = windows(data, bounds)
        low = np.searchsorted(self.grams, grams)
        hit = low < len(self.grams)
        hit[hit] = self.grams[low[hit]] == grams[hit]
        pairs: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
        for i in np.flatnonzero(hit):
            k = low[i]
            while k < len(self.grams) and self.grams[k] == grams[i]:
                # Windows of one copy have the same distance between both texts.
                pairs[int(text[i]), int(self.items[k]), int(places[i] - self.places[k])].append((int(places[i]), int(self.places[k])))
                k += 1
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for (document, item, _), matches in pairs.items():
            share = len(matches) / int(self.sizes[item])
            if share < least_share and _longest_run([m[0] for m in matches]) < least_run:
                continue
            consistent, changed = self._slots(own, matches)
            best = found[document].get(item)
            if consistent and (best is None or share > best["share"]):
                found[document][item] = {"item_id": self.item_ids[item], "share": share, "changed": changed}
        for document, item, changed in self._whole_questions(codes, own, firsts):
            best = found[document].get(item)
            if best is None or not changed:
                found[document][item] = {"item_id": self.item_ids[item], "share": 1.0, "changed": changed}
        return [[x[i] for i in sorted(x)] for x in found]

    def _slots(self, own: np.ndarray, matches: list[tuple[int, int]], length: int = WINDOW) -> tuple[bool, bool]:
        """Whether values correspond one to one over all matching windows, and whether any differs."""
        here = np.unique(np.add.outer([m[0] for m in matches], np.arange(length)))
        there = here - (matches[0][0] - matches[0][1])
        slots = self.codes[there] <= UNIT
        values = set(zip(self.codes[there][slots].tolist(), self.own[there][slots].tolist(), own[here][slots].tolist(), strict=True))
        one_way = len({(kind, a) for kind, a, _ in values}) == len(values)
        other_way = len({(kind, b) for kind, _, b in values}) == len(values)
        return one_way and other_way, any(a != b for _, a, b in values)


def _longest_run(places: list[int]) -> int:
    """The largest number of windows that follow each other without a gap."""
    breaks = np.flatnonzero(np.diff(np.unique(places)) > 1)
    return int(np.diff(np.concatenate([[-1], breaks, [len(np.unique(places)) - 1]])).max())


LEAKS = "array<struct<item_id:bigint,share:double,changed:boolean>>"


def _window_hashes(lengths: tuple[int, ...] = ()):
    """The hashes of a text's template windows, and of all its runs of tokens of the given lengths."""

    def hashes(texts: pa.Array) -> pa.Array:
        data, bounds = bytes_of(texts)
        grams, _, text, codes, _, firsts = windows(data, bounds)
        found, owners = [grams], [text]
        for length in lengths:
            runs = SpanHashes(codes).rolling(length)
            owner = np.repeat(np.arange(len(texts)), np.diff(firsts))[: len(runs)]
            inside = np.arange(len(runs)) + length <= firsts[1:][owner]
            found.append(runs[inside])
            owners.append(owner[inside])
        grams, text = np.concatenate(found), np.concatenate(owners)
        ends = np.cumsum(np.bincount(text, minlength=len(texts)))
        values = grams[np.argsort(text, kind="stable")].view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))

    def of(texts: pa.Array) -> pa.Array:
        parts = [hashes(texts.slice(first, last - first)) for first, last in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return of


def _with_windows(texts: DataFrame, lengths: tuple[int, ...] = ()) -> DataFrame:
    """Replace the last column, a text, by ``windows``, its window hashes.

    The other columns are computed once a row before, not again for every window of an explode that follows.
    """
    of = _window_hashes(lengths)
    names = [*texts.columns[:-1], "windows"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], of(batch.columns[-1])], names)

    return texts.mapInArrow(add, StructType([*texts.schema.fields[:-1], StructField("windows", ArrayType(LongType()))]))


def _whole_template():
    """Number of tokens and hash of a question's whole template."""

    @F.arrow_udf("struct<length:int,hash:long>")
    def of(texts: pa.Array) -> pa.Array:
        codes, _, firsts = templates(*bytes_of(texts))
        hashes = SpanHashes(codes).of(firsts[:-1], firsts[1:]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(np.diff(firsts), pa.int32()), pa.array(hashes)], ["length", "hash"])

    return of


def _question_windows(questions: DataFrame) -> tuple[DataFrame, tuple[int, ...]]:
    """``window``, ``n_windows`` and ``question`` of all questions, and the lengths of those that are joined whole."""
    question = F.struct("item_id", "text").alias("question")
    marked = settle_table(_with_windows(questions.select(question, _whole_template()("text").alias("whole"), "text")))
    short = marked.where((F.size("windows") == 0) & (F.col("whole.length") >= LEAST_TOKENS))
    lengths = tuple(sorted(r.length for r in short.select("whole.length").distinct().collect()))
    whole = short.select("question", F.array("whole.hash").alias("windows"))
    both = marked.select("question", "windows").where(F.size("windows") > 0).unionByName(whole)
    return both.select(F.explode("windows").alias("window"), F.size("windows").alias("n_windows"), F.xxhash64("question").alias("question_key")), lengths


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", least_share: float = 0.3, least_run: int = 24) -> DataFrame:
    """Add ``leaks``: the benchmark questions (``item_id``, ``text``) found in each document.

    A question counts when at least ``least_share`` of its windows, or
    ``least_run`` windows on end, stand in the document in their order with
    consistent values; one without windows when all of it does.  ``changed`` tells
    that some values differ.  The benchmark may have any size: Spark
    broadcasts its windows only while they are small.  Questions of less than
    five tokens match nothing; null texts are empty; an existing column
    ``leaks`` is replaced.
    """
    questions = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna().distinct()
    asked, lengths = _question_windows(questions)
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Two hashes, so that different texts never share a key even among billions.
    keys = [F.xxhash64(whole).alias("key"), F.xxhash64(F.lit(1), whole).alias("key2")]
    spread = _with_windows(documents.select(*keys, whole.alias("text")), lengths).select("key", "key2", F.explode("windows").alias("window"))
    # Copies of a text and repeated windows raise the counts, which lets more questions through to the exact comparison, never fewer.
    shared = spread.join(settle_table(asked), "window").groupBy("key", "key2", "question_key", "n_windows").count()
    enough = (F.col("count") >= F.col("n_windows") * least_share) | (F.col("count") >= least_run)
    texts = questions.select(F.struct("item_id", "text").alias("question")).withColumn("question_key", F.xxhash64("question"))
    met = shared.where(enough).join(texts, "question_key").groupBy("key", "key2").agg(F.collect_set("question").alias("questions"))
    rows = documents.drop("leaks").select(F.struct("*").alias("document"), whole.alias("text"), *keys)
    rows = rows.join(settle_table(met), ["key", "key2"], "left")
    compared = _compare(least_share, least_run)(F.when(F.col("questions").isNotNull(), F.col("text")), F.col("questions"))
    return rows.select("document.*", compared.alias("leaks"))


def _compare(least_share: float, least_run: int):
    """Which of the questions beside a text it really holds."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("changed", pa.bool_())]))

    @F.arrow_udf(LEAKS)
    def compare(texts: pa.Array, questions: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        met = np.flatnonzero(questions.is_valid().to_numpy(zero_copy_only=False))
        if len(met):
            item_ids, asked = questions.flatten().flatten()
            table = pa.table({"item_id": item_ids, "text": asked}).group_by(["item_id", "text"]).aggregate([]).sort_by("item_id").combine_chunks()
            benchmark = Benchmark(table["item_id"].to_pylist(), table["text"].combine_chunks())
            texts = texts.take(pa.array(met))
            for first, last in slices(texts):
                for row, leaks in zip(met[first:last], benchmark.leaks(texts.slice(first, last - first), least_share, least_run), strict=True):
                    found[row] = leaks
        return pa.array(found, kind)

    return compare
