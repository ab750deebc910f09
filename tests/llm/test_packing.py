"""Packing: ids equal to the tokenizers library's, every piece placed once, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np
import pytest

from airwave.llm import packing, queries

DOCS = "doc_id long, text string, piece string, sequence_id string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def texts():
    draw = random.Random(5)
    words = ["time", "größe", "比赛", "  ", "\n", "it's", "2024", "<|endoftext|>", "😀", "..."]
    sizes = [0, 1, 3, 40, 40, 300, 2000, 5000]
    return [None, "", "a" * 3000] + [" ".join(draw.choices(words, k=n)) for n in sizes]


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [(i, text, "x", "y", "en") for i, text in enumerate(texts())] + [(1, "", "x", "y", None)] * 2
    pieces = packing.token_pieces(spark.createDataFrame(rows, DOCS),
                                  queries.rank_file(queries.ENGLISH_RANK_FILE))
    packed = packing.pack(pieces)
    assert packed.columns == ["doc_id", "lang", "piece", "start", "length", "ids", "sequence_id", "offset"]
    got = packed.collect()
    whole = {}
    for row in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        if row.doc_id != 1:
            assert row.start == len(whole.get(row.doc_id, b"")) // 4 and row.length == len(row.ids) // 4
            assert row.piece == 0 or row.length == 1024
            whole[row.doc_id] = whole.get(row.doc_id, b"") + row.ids
    for i, text in enumerate(texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert i == 1 or whole[i] == array("I", ids).tobytes()
    assert sum(r.doc_id == 1 for r in got) == 3
    places = {}
    for row in got:
        places.setdefault(row.sequence_id, []).append((row.offset, row.ids))
    for held in places.values():
        end = 0
        for offset, ids in sorted(held):
            assert offset == end
            end += len(ids) // 4
        assert end <= 1024
    read = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    assert {s: (r.starts, bytes(r.ids)) for s, r in read.items()} == {
        s: ([o for o, _ in sorted(held)], b"".join(ids for _, ids in sorted(held)))
        for s, held in places.items()}


def test_no_documents_give_no_sequences(spark, vocabulary):
    pieces = packing.token_pieces(spark.createDataFrame([], DOCS), queries.rank_file())
    assert packing.pack(pieces).count() == 0


def best_fit_decreasing(lengths):
    """Number of sequences by the plain method, one document at a time."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, space in enumerate(room) if space >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(1024 - length)
    return len(room)


@pytest.mark.parametrize("low, high, count", [(1, 1023, 3000), (1, 40, 2000), (400, 700, 900),
                                              (341, 343, 50), (1023, 1024, 3), (1, 2, 2050)])
def test_plan_places_all_and_needs_no_more_than_best_fit(low, high, count):
    lengths = np.random.default_rng(count).integers(low, high, count)
    histogram = np.bincount(lengths, minlength=1025)
    plan = packing.plan_packing(histogram)
    assert (plan.taken == histogram).all()
    size = np.repeat(np.arange(1025), histogram)
    number = np.concatenate([np.arange(n) for n in histogram])
    sequence, offset = plan.find(size, number)
    ends = {}
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), size.tolist())):
        assert o == ends.get(s, 0)
        ends[s] = o + n
    assert max(ends.values()) <= 1024 and len(ends) == plan.sequences
    assert plan.sequences <= best_fit_decreasing(lengths.tolist()) * 1.002 + 1


def test_plan_does_not_grow_with_the_documents():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 1024, 5000), minlength=1025)
    small, large = (packing.plan_packing(histogram * times) for times in (1, 1_000_000))
    assert sum(map(len, large.runs.values())) < 3 * sum(map(len, small.runs.values())) + 5000
    assert large.sequences <= small.sequences * 1_000_000 * 1.005


def test_digests_of_the_packed_documents(spark, small_tables, vocabulary):
    rows = queries.packed_documents(spark, small_tables).collect()
    text = {r.doc_id: r.text for r in
            spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()}
    assert {r.doc_id for r in rows} == set(text)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    for row in rows[::20]:
        ids = tokenizer.encode(text[row.doc_id] or "", add_special_tokens=False).ids + [2]
        part = array("I", ids[row.start:row.start + row.length])
        assert len(part) == row.length and zlib.crc32(part.tobytes()) == row.ids_crc32
    assert len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) / 1024 * 1.01 + 1
