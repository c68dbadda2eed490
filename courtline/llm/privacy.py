"""Personal data: find identifiers by pattern, then terms that reveal them, and sanitise texts.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
What stands next to an identifier can give it away even after the identifier
itself is masked: a name that only ever appears beside one address reveals it.
So the corpus is asked how much of an identifier's information a term carries:
the pointwise mutual information of both, as a share of the identifier's own
information content.  Terms above one threshold are generalised, above a
higher one removed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import settle_table as settle

# The patterns never give back what they have taken, which finds the same
# matches in time linear in the text.  A match starts where a run of its
# characters starts or where the last match ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Characters without which a pattern can't match.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

TERM = r"(?<![\p{L}\p{N}])[\p{L}\p{N}]{3,40}(?![\p{L}\p{N}])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 0, n).otherwise(F.when(n > 4, n * 2 - 9).otherwise(n * 2))

    # Only up to 19 digits reach the sum.
    each = F.filter(F.split(F.reverse(F.substring(digits, 1, 19)), ""), lambda d: d != "")
    return F.aggregate(F.transform(each, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    text = span["value"]
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        n = F.length(_digits(text))
        return n.between(13, 19) & _luhn(_digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"
BASE_KINDS = list(PATTERNS)
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "reveals": ""}


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """All leftmost non-overlapping matches as :data:`SPANS`, in code points, end exclusive.

    The pieces between the matches give the positions: a match starts after
    all pieces and matches before it.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).cast("long").alias("gap"), value.alias("value")),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(acc: Column, step: Column) -> Column:
        begin = acc["at"] + step["gap"]
        end = begin + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span).cast(SPANS)).alias("spans"))

    return F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), start, add, lambda acc: acc["spans"])


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, cards and phone numbers of a text, by kind, then start."""
    found = []
    for kind, pattern in PATTERNS.items():
        may_match = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else text.rlike("[0-9]")
        spans = F.filter(_matches(text, F.lit(pattern), kind), partial(_valid, kind))
        found.append(F.when(may_match, spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _units(span: Column) -> Column:
    """What evidence is pooled over: the identifier, then its mailbox name and domain, or its number without the last digits."""
    value = F.lower(span["value"])
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    parts = F.when(span["kind"] == "email", F.array(F.concat(name, F.lit("@")), F.concat(F.lit("@"), domain))).otherwise(
        F.array(F.concat(F.regexp_replace(value, "[0-9]{1,4}$", ""), F.lit("*")))
    )
    return F.transform(F.concat(F.array(value), parts), lambda unit: F.concat_ws(":", span["kind"], unit))


def term_evidence(found: DataFrame, reach: int = 80) -> DataFrame:
    """What is known of each identifier and each term beside it: ``entity``, ``term``, ``n_entity``, ``n_near`` and ``weight``.

    ``weight``, divided by the number of texts with the term, estimates how
    likely such a text has the identifier.  Contexts are counted less a
    discount, the usual one for rare events: it is near 1 where pairs seen
    once are hardly ever seen again, so that chance neighbours weigh little.
    An identifier seen once or twice also has its share of what is known of
    others with the same mailbox name, domain or leading digits.  A mailbox
    name that spells the term counts as one more context.
    """
    spans = found.where(F.size("spans") > 0).select("text", F.explode("spans").alias("span"))
    before = F.substring(F.col("text"), F.greatest(F.col("span.start") - reach + 1, F.lit(1)).cast("int"), F.least(F.col("span.start"), F.lit(reach)).cast("int"))
    after = F.substring(F.col("text"), (F.col("span.end") + 1).cast("int"), F.lit(reach))
    # The words cut at the outer edges don't count.
    near = F.concat_ws(" ", F.regexp_replace(before, r"^[\p{L}\p{N}]+", ""), F.regexp_replace(after, r"[\p{L}\p{N}]+$", ""))
    contexts = settle(spans.select(_units(F.col("span")).alias("units"), near.alias("near"), F.xxhash64("text").alias("text_key")).distinct())
    sizes = contexts.select(F.explode("units").alias("unit"), "text_key").groupBy("unit").agg(F.count_distinct("text_key").alias("n_unit"))
    beside = contexts.select("units", F.xxhash64("near").alias("context"), "text_key", F.explode(_terms(F.col("near"))).alias("term"))
    seen = (
        beside.select(F.explode("units").alias("unit"), "term", "context", "text_key")
        .groupBy("unit", "term")
        .agg(F.count_distinct("context").alias("n_contexts"), F.count_distinct("text_key").alias("n_both"))
    )
    seen = settle(seen.join(sizes, "unit"))
    pairs = beside.select(F.col("units")[0].alias("entity"), F.explode("units").alias("unit"), "term").distinct()
    whole = seen.join(pairs.where("unit = entity").select("unit", "term"), ["unit", "term"], "left_semi")
    once, twice = whole.agg(F.count_if(F.col("n_contexts") == 1), F.count_if(F.col("n_contexts") == 2)).first()
    discount = once / max(once + 2 * twice, 1)
    mailbox = F.regexp_extract("entity", "^email:(.*)@", 1)
    spelt = (F.length("term") > 3) & F.contains(mailbox, F.col("term")) & ~F.startswith("unit", F.lit("email:@"))
    n_contexts = F.col("n_contexts") + spelt.cast("int")
    n_entity = sizes.select(F.col("unit").alias("entity"), F.col("n_unit").alias("n_entity"))
    weight = F.col("n_both") * (1 - discount / n_contexts) * F.col("n_entity") / F.col("n_unit")
    return pairs.join(seen, ["unit", "term"]).join(n_entity, "entity").groupBy("entity", "term", "n_entity").agg(F.max("n_both").alias("n_near"), F.max(weight).alias("weight"))


def revealing_terms(found: DataFrame, reach: int = 80, general: float = 0.7, remove: float = 0.9) -> DataFrame:
    """Terms that disclose an identifier: ``entity``, ``term``, ``share`` and ``kind`` (general or reveals).

    ``found`` has ``text`` and its ``spans``.  Every term within ``reach``
    characters of an identifier is judged by :func:`term_evidence`, however
    rare the identifier; copies of one document are one context.  ``share``
    is the mutual information of term and identifier over all documents,
    divided by the identifier's information content: near 1 when the term
    occurs nowhere else.
    """
    total = float(max(found.count(), 2))
    content = F.log(F.lit(total) / F.col("n_entity"))
    share = lambda n_term: F.when(content > 0, 1 + F.log(F.least(F.col("weight") / n_term, F.lit(1.0))) / content).otherwise(0.0)
    # A term is in all texts where it stands by the identifier; pairs that fall short even if it is in no others need no count.
    pairs = settle(term_evidence(found, reach).where(share(F.col("n_near")) >= general))
    words = found.select(F.explode(_terms(F.col("text"))).alias("term"))
    frequency = words.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term"))
    return (
        pairs.join(frequency, "term")
        .select("entity", "term", share(F.greatest("n_term", "n_near")).alias("share"))
        .where(F.col("share") >= general)
        .withColumn("kind", F.when(F.col("share") >= remove, "reveals").otherwise("general"))
    )


def find_personal_data(documents: DataFrame, text: str = "text", **thresholds: float) -> DataFrame:
    """Add ``spans`` (see :data:`SPANS`) to every row: identifiers by kind and start, then terms that reveal them.

    Positions are code points, ends exclusive.  Terms have the kind
    ``general`` or ``reveals``; ``thresholds`` go to :func:`revealing_terms`.
    Null texts have no spans, repeated rows the same ones, and an existing
    column ``spans`` is replaced.
    """
    key = "_text_key"
    whole = F.coalesce(F.col(text), F.lit(""))
    based = documents.withColumn("spans", base_spans(whole)).withColumn(key, F.xxhash64(whole))
    found = based.select(whole.alias("text"), "spans")
    terms = revealing_terms(found, **thresholds)
    carriers = found.where(F.size("spans") > 0).select(
        F.xxhash64("text").alias(key), F.explode(F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))))).alias("entity")
    )
    # One row per text that holds a revealed identifier; its terms are letters and digits, safe inside a pattern.
    revealed = settle(
        carriers.distinct()
        .join(terms, "entity")
        .groupBy(key)
        .agg(*(F.array_join(F.collect_set(F.when(F.col("kind") == k, F.col("term"))), "|").alias(f"_{k}") for k in ("general", "reveals")))
    )
    joined = based.join(revealed, key, "left")
    extra = []
    for kind in ("general", "reveals"):
        words = F.col(f"_{kind}")
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), words, F.lit(r")(?![\p{L}\p{N}])"))
        extra.append(F.when(F.length(words) > 0, _matches(whole, pattern, kind)).otherwise(F.array().cast(SPANS)))
    return joined.withColumn("spans", F.concat("spans", *extra)).drop(key, "_general", "_reveals")


def sanitise(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``text`` by its kind's mask and drop ``spans``; null texts stay null."""
    mask = F.create_map(*(F.lit(x) for pair in MASKS.items() for x in pair))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(acc: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), (acc["at"] + 1).cast("int"), F.greatest(span["start"] - acc["at"], F.lit(0)).cast("int"))
        # Where spans of two kinds overlap, the first one's mask stands for both.
        put = F.when(span["start"] >= acc["at"], F.concat(gap, F.element_at(mask, span["kind"]))).otherwise("")
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.concat(acc["out"], put).alias("out"))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda acc: F.concat(acc["out"], F.substring(F.col(text), (acc["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate(ordered, start, add, rest)).otherwise(F.col(text))
    return found.withColumn(text, clean).drop("spans")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the identifiers' places and all spans as text, one row per document."""
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )
