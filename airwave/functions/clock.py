"""The 26-hour broadcast clock as Spark Column expressions.

A broadcast day runs from 02:00:00 to 26:00:00: 01:30 on Tuesday is 25:30:00
on Monday.  Clock texts are parsed to integer seconds, all arithmetic is done
on TIMESTAMP_NTZ values, and texts are formatted last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400
DAY_START = 2 * 3600          # 02:00:00 opens a broadcast day
BARE_CLOCK_PIVOT = 2 * 3600 + 5 * 60   # bare clocks below 02:05:00 belong after midnight
CLOCK_PATTERN = r"^[0-9]+:[0-9]+:[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hms(c) -> Column:
    """True when the text is H:M:S with numeric parts."""
    return F.coalesce(_col(c).rlike(CLOCK_PATTERN), F.lit(False))


def clock_to_seconds(c, pivot: int | None = None) -> Column:
    """``H:M:S`` (hour may exceed 23) to seconds; null when it does not parse.

    With ``pivot`` (seconds), values below it gain 24 hours, which places bare
    after-midnight clocks on the broadcast day they belong to.
    """
    c = _col(c)
    parts = F.split(c, ":")
    secs = (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))
    secs = F.when(c.rlike(CLOCK_PATTERN), secs)
    if pivot is not None:
        secs = F.when(secs < F.lit(pivot), secs + F.lit(DAY)).otherwise(secs)
    return secs


def hm_to_seconds(c) -> Column:
    """``H:MM`` (guide listings) to seconds; null when it does not parse."""
    c = _col(c)
    parts = F.split(c, ":")
    return F.when(c.rlike(r"^[0-9]{1,2}:[0-9]{2}$"),
                  parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60)


def seconds_to_clock(c, sep: str = ":") -> Column:
    """Seconds to zero-padded ``HH:MM:SS`` without wrapping at 24 hours."""
    s = _col(c)
    text = F.format_string(f"%02d{sep}%02d{sep}%02d", F.floor(s / 3600).cast("int"),
                           F.pmod(F.floor(s / 60), F.lit(60)).cast("int"),
                           F.pmod(s, F.lit(60)).cast("int"))
    return F.when(s.isNotNull(), text)


def at_seconds(date_col, seconds_col) -> Column:
    """Midnight of ``date`` plus a number of seconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(seconds_col), _col(date_col).cast("timestamp_ntz"))


def broadcast_date(ts, edge: str = "start") -> Column:
    """Broadcast date of an instant.

    A start belongs to the day whose window [02:00, 26:00) holds it; an end to
    the day whose window (02:00, 26:00] holds it, so 02:00:00 ends the day before.
    """
    ts = _col(ts)
    shift = DAY_START if edge == "start" else DAY_START + 1
    return F.to_date(F.timestamp_add("SECOND", F.lit(-shift), ts))


def broadcast_seconds(ts, edge: str = "start") -> Column:
    """Seconds since midnight of the instant's broadcast date (02:00 to 26:00)."""
    ts = _col(ts)
    return F.timestamp_diff("SECOND", broadcast_date(ts, edge).cast("timestamp_ntz"), ts).cast("int")


def broadcast_clock(ts, edge: str = "start") -> Column:
    """Broadcast clock text ``HH:MM:SS`` of an instant."""
    return seconds_to_clock(broadcast_seconds(ts, edge))


def day_fraction(seconds_col) -> Column:
    """Seconds as a fraction of a day, as spreadsheets store times (may exceed 1)."""
    return _col(seconds_col).cast("double") / F.lit(float(DAY))


def hm_unpadded(seconds_col) -> Column:
    """Seconds to ``H:MM`` with an unpadded hour."""
    s = _col(seconds_col)
    return F.format_string("%d:%02d", F.floor(s / 3600).cast("int"),
                           F.pmod(F.floor(s / 60), F.lit(60)).cast("int"))


def live_timeslot(kickoff, length_seconds: int = 7200) -> Column:
    """Two-hour match window as ``H:MM-H:MM``; each side's hour below 2 gains 24."""
    k = _col(kickoff)

    def side(ts):
        secs = F.hour(ts) * 3600 + F.minute(ts) * 60
        return hm_unpadded(F.when(F.hour(ts) < 2, secs + DAY).otherwise(secs))

    end = F.timestamp_add("SECOND", F.lit(length_seconds), k)
    return F.when(k.isNotNull(), F.concat(side(k), F.lit("-"), side(end)))


def fixture_date(kickoff) -> Column:
    """Kickoff's date, one day earlier when the kickoff is before 02:00."""
    k = _col(kickoff)
    return F.when(F.hour(k) < 2, F.date_sub(F.to_date(k), 1)).otherwise(F.to_date(k))
