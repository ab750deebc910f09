"""Periodic word runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from airwave.llm import periodic_runs
from airwave.llm.queries import periodic_run_digests


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating(draw, size, vocabulary):
    words = [draw.randrange(vocabulary) + 1 for _ in range(size)]
    for _ in range(draw.randrange(4)):
        start = draw.randrange(size)
        period = draw.randrange(1, max(2, (size - start) // 3 + 1))
        for i in range(start, draw.randrange(start, size + 1)):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("cells", [1, 1 << 19])
def test_runs_match_brute_force(monkeypatch, cells):
    monkeypatch.setattr(periodic_runs, "CELLS_TOGETHER", cells)
    draw = random.Random(cells)
    for _ in range(400):
        words = repeating(draw, draw.choice([1, 5, 6, 7, 20, 60, 250]), draw.choice([1, 2, 3, 60]))
        assert periodic_runs.find_runs(np.array(words)) == every_run(words)


def test_occurrences_are_exact_for_large_word_numbers():
    words = np.random.default_rng(3).integers(1, 1 << 30, 64)
    words[20:28] = words[8:16]
    # One whole prime apart: equal to the others only modulo that prime.
    words[8] = words[20] + periodic_runs.PRIMES[0]
    assert not periodic_runs.occurrences(words, np.array([8]), 8).any()
    words[8] = words[20]
    found = periodic_runs.occurrences(words, np.array([8]), 8)
    assert np.flatnonzero(found[0]).tolist() == [4]


def test_documents_and_digests(spark):
    draw = random.Random(9)
    texts = [None, "", " \t\n", "a a a a a", "ha ha ha ha ha ha", "x\x1cy " * 7,
             "           "]
    texts += ["  ".join(f"w{w}" for w in repeating(draw, 300, 4)) + "\n" for _ in range(40)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(3, texts[4], "x", 1), (None, "b " * 9, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, best long")
    found = {r.doc_id: r for r in periodic_run_digests(docs.filter("doc_id != 3")).collect()}
    for i, text in enumerate(texts):
        if i == 3:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        row = found[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert sorted(r.n_runs for r in periodic_run_digests(docs.filter("doc_id = 3")).collect()) == [0, 1]
    assert periodic_run_digests(docs.filter("doc_id is null")).collect()[0].period == 1
    assert periodic_run_digests(docs.filter("false")).count() == 0
    assert periodic_runs.periodic_runs(docs).columns == ["doc_id", "best", "n_words", "runs", "collapsed"]
