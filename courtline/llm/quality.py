"""Quality classifier: learned vectors of hashed words and character n-grams, averaged per document.

A document's vector is the mean of the vectors of all its words, pairs of
neighbouring words and character n-grams, each found by hash in one table.  A
softmax layer turns it into the probability of good quality.  Vectors and
layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.textarrays import byte_hashes, bytes_of, mix, slices, words_of

SLOT_BITS = 17
GRAMS = (3, 5)  # bytes


def _features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature the slots of all texts, and where each text's slots begin and end.

    Slots in between belong to features that run over into the next text.
    """
    top = np.uint64(64 - SLOT_BITS)
    hashes = byte_hashes(data)
    starts, ends, firsts = words_of(data, bounds)
    words = hashes.of(starts, ends)
    # The difference is 0 for a repeated word, so repetition is one feature whatever the word.
    pairs = mix(np.diff(words)) if len(words) > 1 else words[:0]
    found = [(words >> top, firsts, 0), (pairs >> top, firsts, 1)]
    for n in GRAMS:
        grams = hashes.rolling(n)
        found.append((grams >> top, bounds, n - 1))
    spans = [(slots.astype(np.int32), np.minimum(limits, len(slots)), limits[1:] - over) for slots, limits, over in found]
    return [(slots, limits[:-1], np.maximum(limits[:-1], ends)) for slots, limits, ends in spans]


@dataclass(frozen=True)
class QualityModel:
    """What a trained table and layer amount to for two classes: one weight per slot, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for first, last in slices(texts):
            data, bounds = bytes_of(texts.slice(first, last - first))
            total, n = np.zeros(last - first), np.zeros(last - first)
            for slots, begins, ends in _features(data, bounds):
                sums = np.append(0.0, np.cumsum(self.weights[slots], dtype=np.float64))
                total += sums[ends] - sums[begins]
                n += ends - begins
            out[first:last] = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -30, 30)))
        return out

    def score(self, text: Column) -> Column:
        """Probability of good quality, from the whole text; null counts as empty, which gets the prior."""
        shared = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(shared.scores(texts))

        return score(F.coalesce(text, F.lit("")).cast("binary"))


def train(texts: list[bytes], labels: list[int], dim: int = 16, epochs: int = 3, rate: float = 4.0, seed: int = 1) -> QualityModel:
    """Stochastic gradient descent over single documents; ``labels`` are 1 for good quality, else 0."""
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / dim, 1 / dim, (2**SLOT_BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        slots, counts = np.unique(np.concatenate([s for s, _, _ in _features(data, np.array([0, len(data)]))]), return_counts=True)
        documents.append((slots, (counts / max(counts.sum(), 1)).astype(np.float32)))
    steps, step = max(epochs * len(documents), 1), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            slots, shares = documents[i]
            now = rate * (1 - step / steps)
            vector = np.einsum("i,ij->j", shares, table[slots])
            odds = np.exp((z := vector @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= now * np.outer(vector, error)
            bias -= 0.05 * now * error
            table[slots] -= now * np.outer(shares, back)
            step += 1
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Train on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1).  Rows with nulls and ids with contradicting labels
    are not learnt from.  With no example at all every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where(F.col("quality") == F.col("other"))
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    examples = documents.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    # ``rows`` bounds what is broadcast and what reaches the driver.
    table = examples.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    return train(table["text"].to_pylist(), table["quality"].to_pylist())
