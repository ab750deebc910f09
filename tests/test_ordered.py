"""Carrying a value forward across position blocks, checked against a plain loop."""

from __future__ import annotations

import random

import pytest

from airwave.operators.ordered import carry_forward


def brute_force(rows):
    out, last = {}, None
    for pos, value in sorted(rows):
        if value is not None:
            last = value
        out[pos] = last
    return out


@pytest.mark.parametrize("block_rows", [1, 3, 7, 1 << 16])
def test_carry_forward_matches_a_loop(spark, block_rows):
    rng = random.Random(7)
    positions = rng.sample(range(0, 500), 120)
    # A null first value, gaps in positions and long null runs.
    rows = [(p, None if p == min(positions) or rng.random() < 0.7 else f"v{p}") for p in positions]
    df = spark.createDataFrame(rows, "pos long, value string")
    got = {r.pos: r.out for r in carry_forward(df, "pos", "value", "out", block_rows).collect()}
    assert got == brute_force(rows)
