"""Keys and request lines for the external ratings tool.

A request line is ``yyyyMMdd CCCC HHmmss HHmmss KEY``: broadcast date, the
channel code zero-padded to four digits, start and end clocks without colons,
and a free key the tool echoes back.  A span's 26:00:00 end is written 255959.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airwave.functions.clock import seconds_to_clock

END_OF_DAY = 26 * 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_clock(seconds_col, end: bool = False) -> Column:
    """Seconds as ``HHmmss``; with ``end``, 26:00:00 is written ``255959``."""
    s = _col(seconds_col)
    text = seconds_to_clock(s, sep="")
    if end:
        text = F.when(s == END_OF_DAY, F.lit("255959")).otherwise(text)
    return text


def slot_key(channel, date_col, start_seconds) -> Column:
    """``<channel> <yyyy-MM-dd> <HH:MM:SS>``: identifies one slot of a channel."""
    return F.concat(_col(channel), F.lit(" "), F.date_format(_col(date_col), "yyyy-MM-dd"),
                    F.lit(" "), seconds_to_clock(start_seconds))


def span_key(date_col, channel) -> Column:
    """``<yyyy-MM-dd> <channel>``: identifies a programme cut at the day boundary."""
    return F.concat(F.date_format(_col(date_col), "yyyy-MM-dd"), F.lit(" "), _col(channel))


def request_line(date_col, code, start_seconds, end_seconds, key) -> Column:
    """One request line; null when any part is missing (no code: no line)."""
    c = _col(code)
    return F.concat(F.date_format(_col(date_col), "yyyyMMdd"), F.lit(" "),
                    F.when(c.isNotNull(), F.format_string("%04d", c)), F.lit(" "),
                    compact_clock(start_seconds), F.lit(" "),
                    compact_clock(end_seconds, end=True), F.lit(" "), _col(key))
