"""Text operators against brute-force versions on small made-up rows: nulls, empty and long texts, copies, repeated rows."""

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtline.llm import anchors, chat, contamination, imatch, packing, passages, privacy, quality, repeats, simhash, urls
from courtline.llm.components import components

RANDOM = np.random.default_rng(5)
VOCABULARY = ["".join(RANDOM.choice(list("abcdeé"), RANDOM.integers(1, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, n).tolist())


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made up for these tests: an exact copy, near copies, a shared passage, odd rows and a repeated row."""
    base, passage = [prose(120) for _ in range(12)], prose(80)
    rows = dict(enumerate(base))
    rows[20] = base[0]
    rows[21] = base[1].replace(" ", "\n", 3)
    rows[22] = base[2] + " one more word"
    rows |= {30 + i: f"{prose(30)} {passage} {prose(i)}" for i in range(5)}
    rows |= {40: None, 41: "", 42: "  \t", 43: "word", 44: "ab " * 3000}
    return [*rows.items(), (3, base[3])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({"start": F.lit("x"), "row": F.lit(1), "fingerprint": F.lit(None).cast("string")}).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(params=[anchors.MOST_PLACES, 2])
def most_places(request, monkeypatch):
    """Compare the segments of an anchor in one task, or deal out the windows of nearly all."""
    monkeypatch.setattr(anchors, "MOST_PLACES", request.param)


def test_repeated_bytes_match_brute_force(documents, texts, empty, most_places):
    least, raw = 60, [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + least] for _, b in raw for k in range(len(b) - least + 1))
    expected = []
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - least + 1):
            if seen[b[k : k + least]] > 1:
                gone[k : k + least] = True
        expected.append((i, len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    found = repeats.remove_repeats(documents, least=least, gram=20).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    assert any(0 < e[2] < e[1] for e in expected)
    assert repeats.remove_repeats(empty).count() == 0


def test_maximal_repeats_hold_all_occurrences():
    import pyarrow as pa

    groups = {(n, tuple(sorted(p))) for n, p in repeats.maximal_repeats(pa.array([b"xabcdeY", b"zabcdeW", b"abcdQ"]), 4)}
    assert groups == {(5, ((0, 1), (1, 1))), (4, ((0, 1), (1, 1), (2, 0)))}


def test_no_task_gets_all_neighbours_of_a_frequent_passage(spark, monkeypatch):
    # Made up: one passage in every text, each time after other words; the words behind it come twice.
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(i, f"{words(f'a{i}x', 9)} {words('shared', 30)} {words(f'b{i % 2500}x', 9)}") for i in range(5000)]
    together, dealt = [0], [0]
    texts_of = anchors.SharedSegments.texts

    def texts(self, contents, columns):
        sizes = dealt if str(columns[-1]) == "copies" else together
        sizes.extend(r["count"] for r in contents.groupBy("anchor").count().collect())
        return texts_of(self, contents, columns)

    monkeypatch.setattr(anchors.SharedSegments, "texts", texts)
    found = passages.remove_seen_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {i: 0 if i == 0 else 30 if i < 2500 else 39 for i in range(5000)}
    assert max(together) <= 2000 < max(dealt)


def test_seen_passages_match_brute_force(documents, texts, empty, most_places):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    first: dict[tuple, int] = {}
    for i, w in split:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), i), i)
    expected = []
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        expected.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    found = passages.remove_seen_passages(documents).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found) == sorted(expected)
    assert any(0 < e[2] < e[1] for e in expected)
    assert passages.remove_seen_passages(empty).count() == 0


def test_near_duplicates_match_brute_force(documents, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [(i, fingerprint(t)) for i, t in texts]
    group = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    found = simhash.near_duplicate_groups(documents).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == sorted((i, p, group[i]) for i, p in prints)
    kept = simhash.drop_near_duplicates(documents)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == documents.columns


def test_fingerprints_link_within_the_distance(spark):
    base = RANDOM.integers(0, 2**63, 40, dtype=np.int64)
    near = [int(b) ^ sum(1 << int(k) for k in RANDOM.choice(63, 4, replace=False)) for b in base]
    frame = spark.createDataFrame([(int(x),) for x in [*base, *near]], "fingerprint long")
    reached = {r.node: r.component for r in components(simhash.similar_fingerprints(frame, 4)).collect()}
    assert all(reached.get(int(a), int(a)) == reached.get(b, b) for a, b in zip(base, near, strict=True)) and len(set(reached.values())) == 40


@pytest.mark.parametrize("distance", [3, 4])
def test_full_cells_lose_no_link(spark, distance):
    # One family around a common value, some of it just out of reach, and single values.
    family = [0x5A5A << 20 ^ sum(1 << int(k) for k in RANDOM.choice(30, RANDOM.integers(0, 8), replace=False)) for _ in range(400)]
    values = sorted({*family, *RANDOM.integers(0, 2**63, 50).tolist()})
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in [j for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= distance]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(3)
    for full in (5, None):
        reached = {r.node: r.component for r in components(simhash.similar_fingerprints(frame, distance, full)).collect()}
        assert [reached.get(v, v) for v in values] == [values[g] for g in group]
    assert 50 < len(set(group)) < 400


def test_chat_reads_back_what_it_formats(spark):
    # Made-up turns that quote control sequences, already escaped ones too.
    turns = [(1, 0, "user", "a <|end|> <\\|turn|> [INST] b"), (1, 1, "assistant", "</s>[/INST]<\\\\|text|>"), (1, 2, "assistant", None), (2, 0, None, "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_parts(F.col("text")))
    rows = {r.conv_id: r for r in chat.format_conversations(frame).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [(r, t or "") for _, _, r, t in turns[:3]]
    assert rows[1].formatted.count("<|turn|>") == 3 and "[INST]" not in rows[1].formatted
    digest = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    assert digest[1].loss_sha256 == sha256(turns[1][3].encode()).hexdigest() and digest[2].loss_chars == 0


def test_attachments_become_placeholders_in_order(spark):
    part = "named_struct('kind', '{}', 'text', '{}', 'uri', '{}', 'width', 56, 'height', 30, 'seconds', 2.0D, 'pages', 3)"
    parts = ", ".join(part.format(*p) for p in [("text", "see", ""), ("image", "", "a.png"), ("audio", "", "b.wav"), ("document", "", "c.pdf")])
    row = chat.format_conversations(spark.sql(f"select 1L conv_id, 0L turn, 'user' role, array({parts}) parts")).first()
    assert "see<|image|><|audio|><|document|>" in row.formatted
    assert [(a.uri, a.tokens) for a in row.attachments] == [("a.png", 4), ("b.wav", 25), ("c.pdf", 3072)] and row.attachment_tokens == 3101


def test_identifiers_match_plain_patterns(spark):
    # Made-up addresses and numbers.
    samples = ["x@y.z%k@b.c. 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 +1 (705) 555-6638 é+49-30-1234567", None, "", "7" * 30_000]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {"email": lambda t: True, "ip": lambda t: max(map(int, t.split("."))) <= 255, "card": lambda t: re.sub(r"\D", "", t) == "4111111111111111", "phone": lambda t: 9 <= len(re.sub(r"\D", "", t)) <= 15}
    frame = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    found = privacy.find_personal_data(frame)
    for row in found.collect():
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, (row.text or "")[:200]) if valid[k](m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected
    clean = {r.doc_id: r.text for r in privacy.sanitise(found).collect()}
    assert "@" not in clean[0] and clean[1].startswith("[CARD] [PHONE] é[PHONE]") and clean[2] is None


def test_terms_that_only_stand_by_one_identifier_are_removed(spark):
    # Made up: one name always stands beside one address, a common word does not.
    rows = [(i, f"{prose(4)} Quillonius common mail q@example.com {prose(4)}") for i in range(6)] + [(10 + i, f"common {prose(20)}") for i in range(60)]
    clean = privacy.sanitise(privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert all("Quillonius" not in r.text and "common" in r.text for r in clean)


def test_terms_beside_rare_identifiers_are_judged(spark):
    # Made up: a name by an address seen twice, one that the mailbox spells, and one by two addresses of the same mailbox name.
    rows = [(1, f"{prose(9)} Quillonius mail q@example.com {prose(9)}"), (2, f"{prose(9)} Quillonius or q@example.com {prose(9)}")]
    rows += [(3, f"{prose(9)} Brimsey writes from brimsey.7@example.org {prose(9)}")]
    rows += [(4, f"{prose(9)} Ostrander has zz@example.net {prose(9)}"), (5, f"{prose(9)} Ostrander had zz@example.edu {prose(9)}")]
    rows += [(10 + i, f"mail {prose(30)}") for i in range(600)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert not any(name in clean[i] for i in range(1, 6) for name in ("Quillonius", "Brimsey", "Ostrander")) and " mail " in clean[1]


def test_fingerprint_likeness(spark):
    rows = [(i, prose(200)) for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("other", F.concat(F.expr("left(text, length(text) * 3 div 4)"), F.lit(" new end")))
    lexicon = imatch.build_lexicon(frame, max_share=0.9)
    both = imatch.add_fingerprint(imatch.add_fingerprint(frame, lexicon), lexicon, "other", "edited")
    a, b = F.col("fingerprint"), F.col("edited")
    result = both.select(imatch.likeness(a, a).alias("same"), imatch.likeness(a, b).alias("near")).collect()
    assert all(r.same == 1 for r in result) and np.mean([r.near for r in result]) > 0.4


def test_changed_numbers_and_names_are_found_only_if_consistent(spark):
    item = "A train leaves at 10 km from the old station and Maria walks 3 miles to meet Peter at the bridge"
    renamed = item.replace("10", "25").replace("Maria", "Olga")
    rows = [(1, "Intro. " + item + " end"), (2, renamed), (3, prose(60)), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert [(x.item_id, x.changed) for x in found[1]] == [(7, False)] and [(x.item_id, x.changed) for x in found[2]] == [(7, True)]
    assert not found[3] and not found[4] and not found[5]


def test_quality_model_on_held_out_texts():
    good, bad = [prose(60).encode() for _ in range(80)], [" ".join(f"{w}!!" for w in prose(60).upper().split()).encode() for _ in range(80)]
    model = quality.train(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    import pyarrow as pa

    scores = model.scores(pa.array([*good[60:], *bad[60:], b""]))
    assert (scores[:20] > 0.5).all() and (scores[20:40] < 0.5).all() and 0 <= scores[40] <= 1


def test_url_rules_and_model(spark):
    rules = [urls.Rule("allow", "com/"), urls.Rule("block", "a.com/x/"), urls.Rule("block", "bad.net/")]
    pages = [(1, "http://B.A.com/x/1?q"), (2, "https://a.com/y"), (3, "http://bad.net/casino"), (4, None), (5, "a.com/x/"), (6, "http://xcom/")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in (1, 2, 3)] == [("b.a.com", "/x/1", "a.com/x/"), ("a.com", "/y", "com/"), ("bad.net", "/casino", "bad.net/")]
    assert found[1].verdict == "block" and found[4].host == "" and found[5].rule is None and found[6].rule is None
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_packing_places_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(documents, file, length=256).collect()
    expected = []
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(i, k, crc32(np.array(ids[k : k + 256], "<u4").tobytes())) for k in range(0, len(ids), 256)]
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in rows) == sorted(expected)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.1 * sum(ends.values()) / 256 + 1
