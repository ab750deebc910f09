"""Text operators against brute force, exact round trips and odd rows, on small made-up inputs."""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airwave.llm import (
    bpe, chat, decontaminate, licenses, near_duplicates, repeated_bytes, repeated_lines, toxicity)

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, fp long, row string"


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 7, "x") for i, t in rows], DOCS)


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.mark.parametrize("limit", [None, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, limit):
    if limit is not None:
        # A benchmark beyond both limits is joined by a shuffle, without the test of known fingerprints.
        monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", limit)
        monkeypatch.setattr(decontaminate, "MAX_TESTED_FINGERPRINTS", limit)
    shared = prose(1, 30)
    rows = [(1, "Start " + shared.upper() + " end"), (2, None), (3, ""), (4, prose(2, 300)),
            (5, "x " * 40 + "y"), (6, "say Hello, world!"), (7, shared[:20])]
    items = [(1, shared), (1, shared), (2, "hello world"), (3, "x " * 12), (4, None), (None, "y")]
    found = decontaminate.contamination(docs(spark, rows), spark.createDataFrame(
        items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    windows = {}
    for item, text in items:
        words = tuple(WORDS.findall((text or "").lower()))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(words[i:i + n], set()).add(item)
    for doc, text in rows:
        words, hit, held = tuple(WORDS.findall((text or "").lower())), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    held |= owners
        assert got[doc] == (len(words), len(hit), sorted(str(x) for x in held if x is not None))


def test_contamination_with_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    twice = docs(spark, [(1, "a b"), (1, "a b")])
    assert [r.n_hit for r in decontaminate.contamination(twice, none).collect()] == [0, 0]
    assert decontaminate.contamination(docs(spark, []), none).count() == 0


def test_license_places_and_own_labels(spark):
    rows = [(1, "MIT license. The mit License!"), (2, "Apache License, Version 2.0"), (3, None),
            (4, "license mit"), (5, "GNU General Public License"), (6, "license " * 500 + "mit license")]
    got = {r.doc_id: [(p.label, p.start) for p in r.places]
           for r in licenses.license_places(docs(spark, rows)).collect()}
    assert got == {1: [("mit", 0), ("mit", 3)], 2: [("apache", 0), ("apache-2.0", 0)], 3: [], 4: [],
                   5: [("gpl", 1)], 6: [("mit", 500)]}


def test_license_places_keep_columns_of_any_name(spark):
    table = spark.createDataFrame([("MIT license", 1, 2, 3, 4)],
                                  "text string, words int, rare int, row int, places int")
    row = licenses.license_places(table).first()
    assert (row.text, row.words, row.rare, row.row, row.places[0].label, row.n_words) == (
        "MIT license", 1, 2, 3, "mit", 2)


def test_license_places_match_brute_force(spark):
    notices = licenses.FAMILIES + licenses.NOTICES
    draw, rows = random.Random(5), [(0, "license"), (1, ""), (2, notices[-2].text.upper())]
    for i in range(3, 60):
        # Phrases, cut phrases and whole notices in any order, so that rare words stand in wrong places too.
        parts = [draw.choice([n.text, n.phrase, " ".join(n.phrase.split()[draw.randrange(3):])])
                 for n in draw.choices(notices, k=draw.randrange(1, 9))]
        rows.append((i, ", ".join(parts)))
    got = {r.doc_id: {(p.label, p.start, round(p.score, 9)) for p in r.places}
           for r in licenses.license_places(docs(spark, rows)).collect()}
    for doc, text in rows:
        words, want = WORDS.findall(text.lower()), set()
        for label, phrase, whole in notices:
            phrase, whole = phrase.split(), whole.split()
            lead = " ".join(whole).split(" ".join(phrase))[0].count(" ")
            for at in range(len(words)):
                if words[at:at + len(phrase)] == phrase:
                    same = sum(0 <= at - lead + i < len(words) and words[at - lead + i] == w
                               for i, w in enumerate(whole))
                    want.add((label, at, round(same / len(whole), 9)))
        assert got[doc] == want


def test_chat_examples_restore_forged_marks(spark):
    # Made-up turns that imitate the marks of the template.
    turns = [(1, 0, "user", "a <|turn|> b <\\| c <"), (1, 1, "assistant", "$1 \\ <\\|end|>"),
             (1, 2, "user", None), (1, 3, "assistant", "<|end|>"), (1, 4, "user", "last"),
             (2, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.reply_examples(table).select(
        "*", chat.read_turns(chat.F.col("formatted")).alias("read")).orderBy("conv_id", "example").collect()
    one = [r for r in rows if r.conv_id == 1]
    assert [len(r.read) for r in one] == [2, 4, 5]
    assert [(t.role, t.text) for t in one[-1].read] == [(r, t or "") for _, _, r, t in turns[:5]]
    trained = [r.formatted[r.loss_start:r.loss_start + r.loss_length] for r in one]
    assert trained == ["$1 \\ <\\\\|end|>", "<\\|end|>", ""]
    assert [(t.role, t.text) for t in rows[-1].read] == [("", "")]


@pytest.fixture(scope="module")
def codec():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return bpe.Codec(lines.read(), bpe.SPLIT_PATTERN)


def test_bpe_equals_the_reference_encoder(codec):
    tiktoken = pytest.importorskip("tiktoken")
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks,
                              special_tokens={})
    draw = random.Random(3)
    parts = ["a", "aa", "ab", "the", "an", "ha", "é", "ß", " ", "\n", "!!", "1", "中", "'s", "🙂"]
    texts = ["", "aha" * 3000, *["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(500)]]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_workers_forget_words_after_their_tasks(spark, tmp_path):
    texts = docs(spark, [(i, f"plain words with wordmadeup {i}") for i in range(40)]).repartition(8)
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    network = toxicity._start(np.ones((2, 2 * toxicity.BUCKETS)), np.array([1, 1]))
    for made in (near_duplicates._described(texts, "doc_id", "text"), toxicity.score(texts, network),
                 bpe.encode(texts, str(ranks))):
        made.write.format("noop").mode("overwrite").save()

    def held(frames):
        list(frames)
        caches = [near_duplicates._codes, toxicity._met,
                  *(o.kept for o in gc.get_objects() if isinstance(o, bpe.Codec))]
        yield pa.RecordBatch.from_pydict({"n": [sum("wordmadeup" in "".join(cache) for cache in caches)]})

    assert {r.n for r in spark.range(0, 16, 1, 16).mapInArrow(held, "n long").collect()} == {0}


def test_repeated_lines_keep_first_copies(spark):
    rows = [(1, "a b c d e f\nhi\nu v w x y"), (2, "q\nhi\nz"), (3, "new\na b c d e f\nhi\nend"),
            (4, "hi\nu v w x y"), (5, None), (6, ""), (6, "")]
    got = repeated_lines.delete_repeated_lines(docs(spark, rows))
    assert sorted((r.doc_id, r.text or "", r.n_deleted) for r in got.collect()) == [
        (1, rows[0][1], 0), (2, rows[1][1], 0), (3, "new\nend", 2), (4, "", 2), (5, "", 0),
        (6, "", 0), (6, "", 0)]


def test_repeated_lines_match_brute_force(spark):
    """Menus of short lines, blank lines and repeated rows; every run is compared with all before it."""
    draw = random.Random(40)
    lines = ["Menu", "Home", "two words", "two others", "", " ", "one line of five words", "more\twords here", "end"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.choice([1, 3, 6, 12])))) for i in range(60)]
    menu = "Menu\nHome\na long line of text\nanother long line of text"
    rows += [(90, "first\n" + menu), (91, "second\n" + menu), (92, "x x\ny y\nz z"), (93, "new\nx x\ny y\nz z\n"),
             (94, "\n" * 40), (95, "\n" * 40), (95, "\n" * 40), (96, menu), (96, menu)]
    seen, want = set(), {}
    for doc, text in sorted(set(rows)):
        own, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(own) if line.split()]
        for a, start in enumerate(filled):
            found = {tuple(line if line.split() else "" for line in own[start:end + 1]): end for end in filled[a:]
                     if sum(len(line.split()) for line in own[start:end + 1]) >= 5}
            gone |= {i for run, end in found.items() if run in seen for i in range(start, end + 1)}
            seen |= set(found)
        want[doc] = ("\n".join(line for i, line in enumerate(own) if i not in gone), len(own), len(gone))
    table = docs(spark, rows).withColumn("n_lines", repeated_lines.F.lit("x"))
    got = repeated_lines.delete_repeated_lines(table).collect()
    assert want[91][0] == "second" and want[93][0] == "new\n" and len(got) == len(rows)
    assert {(r.doc_id, r.text, r.n_lines, r.n_deleted) for r in got} == {(doc, *found) for doc, found in want.items()}


def test_near_duplicates_match_brute_force(spark):
    base = prose(5, 200, 5000).split()
    rows = [(i, " ".join(base[:150] + [f"v{i}"] + base[151:])) for i in range(1, 6)]
    rows += [(10, " ".join(base)), (11, " ".join(base).upper()), (12, prose(6, 200)), (13, "two words"),
             (14, "Two, words"), (15, None), (16, ""), (17, " ".join(base[:120]) + prose(7, 100))]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs(spark, rows)).collect()}
    assert got == {**{i: 1 for i in (1, 2, 3, 4, 5, 10, 11)}, 12: 12, 13: 13, 14: 13, 15: 15, 16: 16,
                   17: 17}
    assert near_duplicates.near_duplicates(docs(spark, [])).count() == 0


def test_near_duplicate_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    base, draw = prose(20, 150, 5000).split(), random.Random(21)
    rows = []
    for i in range(40):
        words = list(base)
        for place in draw.sample(range(150), draw.randrange(1, 5)):
            words[place] = f"v{i}"
        rows.append((i, " ".join(words)))
    rows += [(40, rows[0][1]), (41, prose(22, 150))]
    held = []
    for _, text in rows:
        words = text.split()
        held.append(frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)))
    want = {i: held.count(a) - 1 + sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in set(held))
            for i, a in enumerate(held)}
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(docs(spark, rows)).collect()}
    assert 0 < sum(want.values()) < 41 * 40 and got == want


def test_near_duplicates_with_missing_and_shared_ids(spark):
    base = prose(30, 150, 5000).split()
    near = [" ".join(base[:100 + i] + [f"v{i}"] + base[101 + i:]) for i in range(4)]
    other = prose(31, 100, 5000)
    rows = [(None, near[0]), (None, near[1]), (5, near[2]), (5, other), (5, near[2]), (None, other + " more"),
            (8, None), (8, None), (None, None), (None, "alone here")]
    found = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in found), key=str) == sorted([
        (None, 5, 2), (None, 5, 2), (5, 5, 3), (5, 5, 1), (5, 5, 3), (None, 5, 1), (8, 8, 0), (8, 8, 0),
        (None, None, 0), (None, None, 0)], key=str)
    kept = near_duplicates.keep_first_of_each(docs(spark, rows))
    assert kept.columns == docs(spark, rows).columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(5, near[2]), (5, other), (8, None), (8, None), (None, None), (None, "alone here")], key=str)


def test_texts_below_the_threshold_stay_apart(spark, monkeypatch):
    """Texts that share one long passage promise a link but have none; their number must not matter."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 9)
    passage = prose(33, 150, 5000)
    rows = [(i, f"{passage} {prose(100 + i, 25, 5000)}") for i in range(60)]
    found = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert {(r.class_id == r.doc_id, r.n_links) for r in found} == {(True, 0)}


def test_equal_strings_select_equal_seeds():
    seeds, passage = repeated_bytes.Seeds(60), prose(12, 30).encode()
    raws = [prose(n, 50).encode() + passage + prose(n + 1, 50).encode() for n in (13, 15)]
    for i in range(len(passage) - 59):
        held = []
        for raw in raws:
            start = raw.index(passage) + i
            at, codes = seeds.of(raw)
            inside = (at >= start) & (at <= start + 60 - seeds.seed)
            held.append(set(zip((at[inside] - start).tolist(), codes[inside].tolist())))
        assert held[0] & held[1]
    assert len(seeds.of(prose(14, 20_000, 10**6).encode())[0]) < 10_000


@pytest.mark.parametrize("sampled", [400, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, sampled):
    """With one sampled text there are more ranges than bounds, so ranges are cut into slices."""
    monkeypatch.setattr(repeated_bytes, "SAMPLED_TEXTS", sampled)
    monkeypatch.setattr(repeated_bytes, "RANGE_BYTES", 1 << 23 if sampled > 1 else 256)
    length, passage = 20, "é repeated passage of some length "
    rows = [(1, "one " + passage + "x"), (2, passage * 2), (3, None), (4, "short"), (5, "a" * 60),
            (6, prose(8, 40)), (7, "own"), (7, "own"), (8, prose(9, 60, 6)), (9, prose(10, 60, 6)),
            (10, prose(8, 40)[5:90] + "!" + prose(8, 40)[91:]), (11, prose(11, 30_000, 10**6) + passage),
            (None, passage[3:] + "end")]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           repeated_bytes.without_repeated_bytes(docs(spark, rows), length=length).collect()}
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for doc, raw in texts.items():
        gone = {j for i in range(len(raw) - length + 1) if seen[raw[i:i + length]] > 1
                for j in range(i, i + length)}
        spans = sum(j - 1 not in gone for j in gone)
        kept = bytes(b for j, b in enumerate(raw) if j not in gone)
        assert got[doc] == (len(raw), len(gone), spans, kept)
    assert hashlib.sha256(got[4][3]).digest() == hashlib.sha256(b"short").digest()
