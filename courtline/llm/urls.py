"""URL filters: explicit host and path rules, then a character language model for all other URLs.

The rules decide the URLs that they fit.  Those URLs also train two smoothed
Markov models of variable order, one of accepted and one of rejected URLs; a
URL that no rule fits is judged by the difference of the two log-likelihoods
per character against a threshold calibrated on held-out URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that the models tell apart; digits count as one, and all others as the last one.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&%#"
BASE = len(SYMBOLS) + 1
ORDER = 2  # characters of context at most


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``where``: a host with its subdomains, then the start of a path."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.where.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def match_rules(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    where, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.where), r.where)):
        fits = rule.fits(host, path)
        where = F.when(fits, rule.where).otherwise(where)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return where, verdict


def _codes(url: Column) -> Column:
    """A URL without its scheme as numbers of symbols, from 0."""
    text = F.regexp_replace(F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")), "[0-9]", "0")
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.transform(chars, lambda c: F.coalesce(F.nullif(F.instr(F.lit(SYMBOLS), c), F.lit(0)) - 1, F.lit(BASE - 1)))


def _gram(codes: Column, i: Column) -> Column:
    """Number of the symbol at ``i`` together with the ``ORDER`` symbols before it (the last symbol before the start)."""
    at = lambda k: F.coalesce(F.get(codes, i - k), F.lit(BASE - 1))
    number = F.lit(0)
    for k in range(ORDER, -1, -1):
        number = number * BASE + at(k)
    return number



@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood ratios by gram, ``BASE ** (ORDER + 1)`` of them at any corpus size, and the threshold."""

    ratios: list[float]
    threshold: float

    def score(self, url: Column) -> Column:
        """Mean log-likelihood difference per character; positive favours accepted URLs, 0 for an empty URL."""
        # A constant that Spark parses once for the whole plan.
        table = F.split(F.lit(",".join(f"{r:.4g}" for r in self.ratios)), ",").cast("array<double>")
        return _mean_ratio(url, table)


def _mean_ratio(url: Column, table: Column) -> Column:
    step = BASE**ORDER
    start = F.struct(F.lit(BASE**ORDER - 1).alias("context"), F.lit(0.0).alias("sum"), F.lit(0).alias("n"))

    def add(acc: Column, code: Column) -> Column:
        gram = acc["context"] * BASE + code
        return F.struct((gram % step).alias("context"), (acc["sum"] + F.get(table, gram)).alias("sum"), (acc["n"] + 1).alias("n"))

    return F.aggregate(_codes(url), start, add, lambda acc: F.when(acc["n"] > 0, acc["sum"] / acc["n"]).otherwise(0.0))


def train_url_model(labelled: DataFrame, smoothing: float = 4.0, held_out: int = 5) -> UrlModel:
    """Learn from ``url`` and ``accepted`` (boolean); rows with a null in either are ignored.

    Counts of all URLs are gathered by Spark per gram, so what reaches the
    driver has a fixed size.  Each order is smoothed towards the next shorter
    one.  Every ``held_out``-th URL by hash only calibrates the threshold: the
    one with the best mean of both classes' accuracies.  Without URLs of both
    classes every URL is accepted.
    """
    rows = labelled.select("url", F.col("accepted").cast("boolean").alias("accepted")).dropna()
    rows = rows.withColumn("calibrates", F.pmod(F.xxhash64("url"), F.lit(held_out)) == 0)
    codes = rows.where(~F.col("calibrates")).select("accepted", _codes(F.col("url")).alias("codes"))
    grams = codes.select("accepted", F.explode(F.transform("codes", lambda _, i: _gram(F.col("codes"), i))).alias("gram"))
    counts = {True: [0.0] * BASE ** (ORDER + 1), False: [0.0] * BASE ** (ORDER + 1)}
    for row in grams.groupBy("accepted", "gram").count().collect():
        counts[row["accepted"]][row["gram"]] = float(row["count"])
    if not any(counts[True]) or not any(counts[False]):
        return UrlModel([0.0] * BASE ** (ORDER + 1), -1.0)
    likely = {k: _smoothed(v, smoothing) for k, v in counts.items()}
    from math import log

    ratios = [log(a / b) for a, b in zip(likely[True], likely[False], strict=True)]
    model = UrlModel(ratios, 0.0)
    # Scores fall into at most a few thousand steps, so the histogram is small.
    step = F.round(model.score(F.col("url")), 2).alias("step")
    held = rows.where("calibrates").select("accepted", step).groupBy("step").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    return UrlModel(ratios, _best_threshold(sorted((r["step"], r["good"], r["bad"]) for r in held.collect())))


def _smoothed(counts: list[float], smoothing: float) -> list[float]:
    """P(symbol | context) for every gram, interpolated over context lengths 0 .. ORDER."""
    likely = [1.0 / BASE] * BASE
    for order in range(ORDER + 1):
        size = BASE ** (order + 1)
        own = [0.0] * size
        for gram, n in enumerate(counts):
            own[gram % size] += n
        shorter = BASE**order
        totals = [sum(own[c * BASE : (c + 1) * BASE]) for c in range(size // BASE)]
        likely = [(own[g] + smoothing * likely[g % max(shorter, BASE)]) / (totals[g // BASE] + smoothing) for g in range(size)]
    return likely


def _best_threshold(steps: list[tuple[float, int, int]]) -> float:
    good, bad = sum(s[1] for s in steps), sum(s[2] for s in steps)
    best, threshold, below_good, below_bad = -1.0, 0.0, 0, 0
    for step, g, b in steps:
        value = (good - below_good) / max(good, 1) + below_bad / max(bad, 1)
        if value > best:
            best, threshold = value, step - 0.005
        below_good, below_bad = below_good + g, below_bad + b
    return threshold


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row.

    Columns of those names are replaced.  ``rule`` is null where the model
    decides; ``score`` is the model's log-likelihood difference per character.
    Null and malformed URLs have an empty host and path and are judged by the
    model like any other.
    """
    host, path = split_url(F.col(url))
    where, verdict = match_rules(F.col("host"), F.col("path"), rules)
    ruled = pages.withColumns({"host": host, "path": path}).withColumns({"rule": where, "verdict": verdict})
    known = ruled.where(F.col("verdict").isNotNull())
    model = train_url_model(known.select(F.col(url).alias("url"), (F.col("verdict") == "allow").alias("accepted")))
    scored = ruled.withColumn("score", model.score(F.col(url)))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= model.threshold, "allow").otherwise("block")))
