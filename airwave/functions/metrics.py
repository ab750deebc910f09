"""The nested metric block: ``ARRAY<STRUCT<target, name, value DECIMAL(18,6)>>``.

Exports carry one metric per cell, in target-major order.  Keeping the block
as one array lets every league share a schema and keeps an airing on one row
through every join; the wide layout is produced only at the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airwave.schemas import METRIC

HEADLINE_TARGET = "All 4 years +"   # the audience group the summaries use
TVR = "TVR(000)"                    # average audience, thousands
REACH = "Rch(000)"                  # reach, thousands
MAX_DIGITS = 6                      # the decimal scale of metric values


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_metric(text) -> Column:
    """Export metric text: '.' is zero, '*' and any other non-number are null."""
    t = _col(text)
    return (F.when(t == ".", F.lit(0).cast(METRIC["value"].dataType))
            .otherwise(t.try_cast(METRIC["value"].dataType)))


def metric_block(cells, names, first_cell: int) -> Column:
    """Pair metric cells from ``first_cell`` on with their (target, name) header.

    ``names`` is the per-file array of ``struct(target, name)`` for those
    positions; a row shorter than the header gives null values.
    """
    c = _col(cells)
    return F.transform(
        _col(names),
        lambda h, i: F.struct(h["target"].alias("target"), h["name"].alias("name"),
                              decode_metric(F.get(c, i + first_cell)).alias("value")))


def metric_value(metrics, target: str = HEADLINE_TARGET, name: str = TVR) -> Column:
    """The value of one (target, name) metric, or null."""
    hit = F.filter(_col(metrics), lambda m: (m["target"] == target) & (m["name"] == name))
    return F.get(hit, 0)["value"]


def round_half_even(value, digits) -> Column:
    """Round a decimal half-even to a per-row number of digits (0 to 6)."""
    v, d = _col(value), _col(digits)
    out = F.when(d.isNull(), v)
    for k in range(MAX_DIGITS + 1):
        out = out.when(d == k, F.bround(v, k).cast(METRIC["value"].dataType))
    return out.otherwise(v)


def round_metrics(metrics, digits) -> Column:
    """Round each metric to its own digits.

    ``digits`` is an array with one digit count per metric name, in metric
    order; the list repeats for each target.  Nulls stay null and a null
    ``digits`` leaves the values unrounded.
    """
    m, d = _col(metrics), _col(digits)
    n = F.size(d)
    return F.when(d.isNull() | (n == 0), m).otherwise(F.transform(
        m, lambda x, i: F.struct(
            x["target"].alias("target"), x["name"].alias("name"),
            round_half_even(x["value"], F.get(d, F.pmod(i, n))).alias("value"))))
