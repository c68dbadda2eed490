"""Exact deduplication, collocations and hard negatives against brute-force versions on small made-up rows."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.llm import collocations, digests, negatives

RANDOM = np.random.default_rng(11)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---- exact deduplication ----------------------------------------------------


def expected_groups(rows, known=None):
    groups = defaultdict(list)
    for i, t in rows:
        groups[lowered(t)].append(i)
    keep = {t: max(ids) for t, ids in groups.items()} | {lowered(t): i for t, i in (known or {}).items()}
    return sorted((i, keep[lowered(t)], len(groups[lowered(t)]), i == keep[lowered(t)], sha256(lowered(t).encode()).hexdigest()) for i, t in rows)


def found_groups(frame):
    return sorted(tuple(r) for r in frame.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest"))).collect())


def test_exact_copies_over_several_batches(spark, tmp_path):
    first = [(1, "Same text"), (2, "same TEXT"), (3, "ÄRGER"), (4, "ärger"), (5, None), (6, ""), (7, "x" * 300_000), (8, "Ärger"), (9, "same  text")]
    second = [(10, "same text"), (11, "new"), (12, "NEW"), (13, None), (13, None), (0, "x" * 300_000)]
    folder = str(tmp_path / "index")
    named = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").withColumns({"digest": F.lit("x"), "keep_id": F.lit("y")})
    index = digests.DigestIndex(spark, folder, buckets=4)
    assert found_groups(index.add(named(first))) == expected_groups(first)
    # Opened again, the index keeps its buckets and knows the earlier texts.
    again = digests.DigestIndex(spark, folder, buckets=16)
    assert again.buckets == 4
    known = {t: keep for (i, t), (_, keep, *_) in zip(sorted(first, key=lambda r: r[0]), expected_groups(first))}
    answer = expected_groups(second, known)
    assert found_groups(again.add(named(second))) == answer
    size = again.rows().count()
    assert found_groups(again.add(named(second))) == answer and again.rows().count() == size == len({lowered(t) for _, t in first + second})
    assert again.add(named(first).limit(0)).count() == 0


def test_comparing_with_the_index_does_not_shuffle_it(spark, tmp_path):
    index = digests.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    index.add(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    new = spark.range(8).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    plan = new.hint("merge").join(index.rows(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


# ---- collocations -------------------------------------------------------------


def expected_collocations(rows, longest, least, inside, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            text = f" {' '.join(p)} "
            if any(len(q) > len(p) and 100 * b >= inside * a and text in f" {' '.join(q)} " for q, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_prose() -> list[tuple]:
    vocabulary = ["New", "york", "city", "of", "the", "é", "日本", "a1", "b-c", "_"]
    weights = np.array([9, 8, 4, 9, 9, 2, 1, 1, 1, 1]) / 45
    prose = lambda n: "".join(w + str(RANDOM.choice([" ", " ", " ", "\t", ", ", ".\n", "  "])) for w in RANDOM.choice(vocabulary, n, p=weights))
    rows = [(str(RANDOM.choice(["en", "fr"])), prose(int(RANDOM.integers(1, 200)))) for _ in range(60)]
    return rows + [(None, "hot pair " * 400), ("en", None), ("en", ""), ("fr", " .,; "), ("de", "only once"), ("en", "word" * 50_000)] + [rows[0]] * 5


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_match_brute_force(spark, longest):
    rows = made_up_prose()
    documents = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit(1), "phrase": F.lit("x")}).repartition(3)
    found = collocations.mine_collocations(documents, longest=longest, least=10, inside_percent=50, top=40)
    assert sorted(map(tuple, found.collect())) == expected_collocations(rows, longest, 10, 50, 40)
    assert collocations.mine_collocations(documents.limit(0)).count() == 0


@pytest.mark.parametrize("small_part, most_rows", [(100, 50), (2048, 50), (100, 10**6)])
def test_phrases_are_counted_alike_in_parts_of_any_size(monkeypatch, small_part, most_rows):
    monkeypatch.setattr(collocations, "SMALL_PART", small_part)
    texts = [t or "" for _, t in made_up_prose()]
    batches = [pa.record_batch([pa.array(["en"] * 8), pa.array(texts[i : i + 8])], names=["lang", "text"]) for i in range(0, 56, 8)]
    own = list(collocations._own_suffixes(iter(batches), 3))
    found = pa.Table.from_batches(collocations._frequent_phrases(iter(own), 3, 10, most_rows)).to_pylist()
    expected = Counter()
    for text in texts[:56]:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
            expected[""] += len(words)
    assert {r["phrase"]: r["n"] for r in found} == {p: n for p, n in expected.items() if n >= 10} and len(found) == len({r["phrase"] for r in found})


def test_counted_suffixes_take_little_more_room_than_their_texts():
    # Made-up words, few of which follow each other twice.
    random = np.random.default_rng(3)
    letters = random.choice(list("abcdefghij"), (3000, 6))
    vocabulary = np.array(["".join(w) for w in letters])
    texts = [" ".join(random.choice(vocabulary, 500)) for _ in range(200)]
    batch = pa.record_batch([pa.array(["en"] * 200), pa.array(texts)], names=["lang", "text"])
    own = list(collocations._own_suffixes(iter([batch]), 3))
    assert sum(b.nbytes for b in own) < 1.5 * sum(map(len, texts))


def test_suffixes_with_equal_leading_words_meet_in_one_part():
    # The same made-up phrases, met in another order, go to the same parts.
    def parts(texts):
        batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
        opened = [(r["part"], p) for b in collocations._own_suffixes(iter([batch]), 3, 16) for r in b.to_pylist() for o in collocations._opened(pa.RecordBatch.from_pylist([r], b.schema)) for p in o["phrase"].to_pylist()]
        return {(p, " ".join(phrase.split(" ")[:2])) for p, phrase in opened}

    texts = ["one two three four", "two three five", "six", "one two six, é 日本 one"]
    found = parts(texts)
    assert found == parts(texts[::-1]) and len({p for p, _ in found}) > 4 and len(found) == len({phrase for _, phrase in found})


def test_scores_beyond_64_bits(spark, monkeypatch):
    rows = [("en", "a b", 4 * 10**12 + 7), ("en", "a", 5 * 10**12), ("en", "b", 6 * 10**12 + 1), ("en", "", 10**13)]
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, n long"))
    a, l, r = rows[0][2], rows[1][2], rows[2][2]
    assert collocations.mine_collocations(None).first()["score"] == 10**6 * a * a // (l * r)


# ---- hard negatives -------------------------------------------------------------


def expected_negatives(rows, anchors, width, positives=5, negatives=5, least=80, scale=256):
    usable = {i: (l, v) for i, l, v in sorted(rows, key=repr) if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: (l, [math.floor(scale * x) for x in v] + [0] * (width - len(v))) for i, (l, v) in usable.items()}
    out = []
    for a in sorted(set(anchors) & set(whole)):
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][0] == whole[a][0]][:positives]:
            hard = [i for i in order if whole[i][0] != whole[a][0] and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("width, spread, block", [(64, 0.2, 8192), (5, 0.02, 3), (13, 4000.0, 7)])
def test_hard_negatives_match_brute_force(spark, width, spread, block):
    centres = RANDOM.normal(size=(4, width))
    rows = []
    for i in range(400):
        vector = (centres[i % 4] + RANDOM.normal(size=width) * 0.7) * spread
        rows.append((i, int(i % 4 if i % 7 else 9), [float(np.float32(x)) for x in vector]))
    rows += [(500 + i, i % 3, rows[0][2]) for i in range(40)]  # many equal scores
    rows += [(600, None, rows[0][2]), (601, 1, None), (602, 1, [None] * width), (603, 1, [math.nan] * width), (604, 1, [math.inf] * width)]
    rows += [(605, 1, [1.0]), (606, 77, rows[3][2]), (607, 2, []), rows[10], rows[100]]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumns({"rank": F.lit("x"), "anchor_id": F.lit(1)}).repartition(3)
    found = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, block=block)
    expected = expected_negatives(rows, [r[0] for r in rows if r[0] % 20 == 0], width)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_no_anchors_and_no_rows(spark):
    vectors = spark.createDataFrame([(1, 1, [0.5]), (2, 2, [0.4])], "vec_id long, label int, embedding array<float>")
    assert negatives.mine_hard_negatives(vectors, F.lit(False)).count() == 0
    assert negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
