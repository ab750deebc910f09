"""Fill-in-the-middle texts against plain slicing, and read back exactly."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from airwave.llm import fill_in_middle as fim

DOCS = "doc_id long, text string, form string, lang string"


def sliced(doc_id, text):
    """Units, form, sizes and training text by slicing the text's own units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts_match_slicing_and_read_back(spark):
    draw = random.Random(2)
    signs = ["<", ">", "P", "S", "M", "P>", "<S", "word", " ", "é", "赛", "😀", "\n", "\x00", "[", "`", "{"]
    rows = [(i, "".join(draw.choices(signs, k=draw.choice([1, 2, 5, 30]))), "x", "en") for i in range(400)]
    rows += [(1000, None, "x", "en"), (1001, "", None, None), (1002, "a <M> b", "x", "en"),
             (None, "no id here", "x", "en"), (5, "again", "x", "en"), (5, "again", "x", "en"),
             (1003, "long " * 50_000, "x", "en")]
    made = fim.fill_in_middle(spark.createDataFrame(rows, DOCS)).cache()
    assert made.columns == ["doc_id", "lang", "n_units", "form", "prefix_chars", "middle_chars",
                            "formatted", "formatted_sha256"]
    key = lambda row: tuple(str(value) for value in row)
    got = [(r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.formatted) for r in made.collect()]
    assert sorted(got, key=key) == sorted(((i, *sliced(i, text or "")) for i, text, *_ in rows), key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    for row in made.collect():
        assert row.formatted_sha256 == hashlib.sha256(row.formatted.encode()).hexdigest()
    back = [(r.doc_id, r.text) for r in fim.restore(made).collect()]
    assert sorted(back, key=key) == sorted(((i, text or "") for i, text, *_ in rows), key=key)
    assert fim.restore(fim.fill_in_middle(spark.createDataFrame([], DOCS))).count() == 0


@pytest.mark.parametrize("rate, suffix_first, form", [(0, 50, "plain"), (100, 0, "psm"), (100, 100, "spm")])
def test_shares_of_the_forms(spark, rate, suffix_first, form):
    docs = spark.createDataFrame([(i, f"text {i}", None, None) for i in range(50)], DOCS)
    made = fim.fill_in_middle(docs, seed=7, rate=rate, suffix_first=suffix_first)
    assert {r.form for r in made.collect()} == {form}


def test_pieces_are_cut_without_copying():
    table = fim.PieceTable("abcdef").cut(2, 2).cut(4)
    assert [tuple(p) for p in table.pieces] == [(0, 0, 2), (0, 2, 0), (0, 2, 2), (0, 4, 2)]
    assert str(table) == "abcdef" and table.buffers[0] == "abcdef"
