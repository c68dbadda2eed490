"""Document fingerprints (I-Match): hashes of a document's telling terms under several random lexicons.

Words that very many documents use say nothing about a document, so a lexicon
keeps only terms above a chosen inverse document frequency.  The lexicon is
split at random into 32 parts.  A fingerprint holds, for each part, the hash
of the document's sorted distinct terms in it: an edit changes the parts whose
terms it touches and leaves the others equal.  For a long document the parts
are those of a smaller random lexicon, chosen by the terms' own hashes so that
a part holds one term at most, mostly: an edit of a given share then touches
about as many parts at any length.  One more hash covers the document's terms
in the whole lexicon, so that no change of a telling term goes unnoticed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 32
MOST_TERMS = 24  # the smaller lexicon is one that has at most so many of a document's terms
LEVELS = 10  # each keeps a quarter of the terms of the one before
NO_TERM = "...."


def _terms(text: Column) -> Column:
    """Distinct terms of a text as hashes."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the terms below the band; their number is bounded by the terms of a mean document / ``max_share``."""

    common: list[int]

    def keep(self, terms: Column) -> Column:
        return F.filter(terms, lambda t: ~t.isin(self.common)) if self.common else terms


def build_lexicon(documents: DataFrame, text: str = "text", max_share: float = 0.05) -> Lexicon:
    """Band of inverse document frequency from ``log(1 / max_share)`` up, counted over all documents."""
    terms = documents.select(F.explode(_terms(F.coalesce(F.col(text), F.lit("")))).alias("term"))
    least = max(documents.count() * max_share, 2)
    return Lexicon(sorted(r["term"] for r in terms.groupBy("term").count().where(F.col("count") > least).select("term").collect()))


def _part_hashes(terms: Column) -> Column:
    def part(k: Column) -> Column:
        own = F.filter(terms, lambda t: F.pmod(t, F.lit(PARTS)) == k)
        return F.when(F.size(own) > 0, F.right(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), F.lit(4))).otherwise(NO_TERM)

    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part)


def add_fingerprint(documents: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add a fingerprint column.

    ``whole`` is the hash of all telling terms.  ``level`` tells how small the
    random lexicon is, ``parts`` has the hashes of its parts and ``next``
    those of the following level.

    Equal texts have equal fingerprints.  A text without telling terms is
    described by all its terms, one without any term by its whole content;
    null counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    thin = lambda terms, level: F.filter(terms, lambda t: F.pmod(F.shiftright(t, 8), F.pow(F.lit(4), level).cast("long")) == 0)
    sizes = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: F.size(thin(F.col("_kept"), k)))
    level = F.size(F.filter(F.slice("_sizes", 1, LEVELS), lambda n: n > MOST_TERMS))
    return (
        documents.withColumn("_terms", _terms(whole))
        .withColumn("_kept", lexicon.keep(F.col("_terms")))
        .withColumn(
            "_kept",
            F.sort_array(F.when(F.size("_kept") > 0, F.col("_kept")).when(F.size("_terms") > 0, F.col("_terms")).otherwise(F.array(F.xxhash64(whole)))),
        )
        .withColumn("_sizes", sizes)
        .withColumn("_level", level)
        .withColumn("_thin", thin(F.col("_kept"), F.col("_level")))
        .withColumn(
            name,
            F.struct(
                F.lpad(F.hex(F.xxhash64("_kept")), 16, "0").alias("whole"),
                F.col("_level").alias("level"),
                _part_hashes(F.col("_thin")).alias("parts"),
                _part_hashes(thin(F.col("_thin"), F.col("_level") + 1)).alias("next"),
            ),
        )
        .drop("_terms", "_kept", "_sizes", "_level", "_thin")
    )


def as_text(fingerprint: Column) -> Column:
    return F.concat_ws(":", fingerprint["whole"], fingerprint["level"], F.array_join(fingerprint["parts"], ""), F.array_join(fingerprint["next"], ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts, of those in which either document has terms: 1 for the same telling terms, else below 1.

    When all parts are equal though the telling terms differ, it stays a little below 1.

    Documents are compared at a level that both fingerprints hold; without
    one, their numbers of terms differ so much that they are not alike.
    """

    def share(x: Column, y: Column) -> Column:
        pairs = F.filter(F.arrays_zip(x.alias("x"), y.alias("y")), lambda p: (p["x"] != NO_TERM) | (p["y"] != NO_TERM))
        equal = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
        return F.coalesce(F.try_divide(equal, F.size(pairs)), F.lit(0.0)) * (PARTS / (PARTS + 1))

    return (
        F.when(a["whole"] == b["whole"], 1.0)
        .when(a["level"] == b["level"], share(a["parts"], b["parts"]))
        .when(a["level"] + 1 == b["level"], share(a["next"], b["parts"]))
        .when(b["level"] + 1 == a["level"], share(a["parts"], b["next"]))
        .otherwise(0.0)
    )
