"""Text rules for markets, programme titles, rounds and team names.

All are built-in Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBTOTAL = "摘要"          # subtotal marker in export title cells
DUMMY_MARKET = "DUMMY"     # placeholder market row of every export
LIVE_MARKER = "直播"        # "live" in descriptions
LIVE_SUFFIX = "(直播)"      # "(live)" appended to a description
NO_SCHEDULE = "当前没有节目安排"  # guide placeholder: "no programmes scheduled"
SEASON = "2024/2025"       # the season of a run that names no other

# Leading/trailing white space, including ideographic and non-breaking spaces.
_EDGE_SPACE = r"^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$"

CHINESE_DIGITS = "一二三四五六七八九"   # Chinese numerals one to nine
ARABIC_DIGITS = "123456789"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c) -> Column:
    """Trim every kind of white space from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_market(c) -> Column:
    """Text before '(' with the first character kept and the rest lower-cased.

    ``GUANGDONG(all)`` becomes ``Guangdong``.  No trimming, and not ``initcap``:
    only the first character keeps its case.
    """
    head = F.substring_index(_col(c), "(", 1)
    return F.concat(F.substring(head, 1, 1), F.lower(F.substring(head, 2, 1 << 30)))


def home_market_ok(market, text, extra_national: tuple[str, ...] = ()) -> Column:
    """A channel is kept only in its own market.

    The market name occurs in the channel text, or the market is National and
    the text contains CCTV (or one of ``extra_national``), or the market is
    Fujian and the text contains FJ.
    """
    m, t = _col(market), _col(text)
    national = t.contains("CCTV")
    for word in extra_national:
        national = national | t.contains(word)
    rule = (F.instr(t, m) > 0) | ((m == "National") & national) | ((m == "Fujian") & t.contains("FJ"))
    return F.coalesce(rule, F.lit(False))


def has_season(title, season: str = SEASON) -> Column:
    """Title names the season in one of its forms: 2024/2025, 24/25 or 24-25."""
    first, second = [year[-2:] for year in season.split("/")]
    return F.coalesce(_col(title).rlike(f"{season}|{first}/{second}|{first}-{second}"), F.lit(False))


def split_title(title) -> Column:
    """Split a raw guide title into ``struct(programme, description)``.

    ``?)`` becomes ``)``, the text is split on ``?``, empty parts are dropped and
    a part starting ``第<digits>轮`` joins the part before.  The first part is the
    programme; the rest, joined by spaces, is the description (null if none).
    """
    t = F.regexp_replace(_col(title), r"\?\)", ")")
    t = F.regexp_replace(t, r"\?+(?=第[0-9]+轮)", "")
    parts = F.filter(F.split(t, r"\?"), lambda p: p != "")
    n = F.size(parts)
    programme = F.when(n > 0, F.get(parts, 0))
    description = F.when(n > 1, F.array_join(F.slice(parts, 2, 1 << 30), " "))
    return F.struct(programme.alias("programme"), description.alias("description"))


_BRACKET = r"[(（]([^)）]*)[)）]"
_ANY_BRACKET = r"[(（][^)）]*[)）]"


def _dash_to_vs(c: Column) -> Column:
    return (F.when(c.contains("VS"), c)
            .when(c.contains("—"), F.regexp_replace(c, "—", "VS"))
            .otherwise(F.regexp_replace(c, "-", "VS")))


def extract_matchup(programme, description) -> Column:
    """Matchup text from a split guide title, as ``struct(programme, description)``.

    With no description, the programme's first bracket content becomes the
    description and all bracketed text leaves the programme.  Otherwise a
    description's first bracket content replaces it unless that is 直播 (live).
    Unless the result already has ``VS``, dashes become ``VS``: every '—' if
    there is one, else every '-'.
    """
    p, d = _col(programme), _col(description)
    p_has = F.coalesce(p.rlike(_BRACKET), F.lit(False))
    d_inner = F.regexp_extract(d, _BRACKET, 1)
    d_has = F.coalesce(d.rlike(_BRACKET), F.lit(False))
    new_p = F.when(d.isNull() & p_has, F.regexp_replace(p, _ANY_BRACKET, "")).otherwise(p)
    new_d = (F.when(d.isNull(), F.when(p_has, F.regexp_extract(p, _BRACKET, 1)))
             .when(d_has & (d_inner != LIVE_MARKER), d_inner)
             .otherwise(d))
    return F.struct(new_p.alias("programme"), _dash_to_vs(new_d).alias("description"))


def parse_round(title) -> Column:
    """Round number written between the first 第 and the next 轮.

    Accepts digits or Chinese numerals from one to ninety-nine (十一 = 11,
    二十 = 20); anything else gives null.
    """
    r = F.regexp_extract(_col(title), r"^[^第]*第([^轮]*)轮", 1)
    def digit(x):
        return F.translate(x, CHINESE_DIGITS, ARABIC_DIGITS).cast("int")

    tens = F.regexp_extract(r, r"^(.?)十", 1)
    ones = F.regexp_extract(r, r"十(.?)$", 1)
    chinese_tens = (F.coalesce(F.when(tens != "", digit(tens)), F.lit(1)) * 10
                    + F.coalesce(F.when(ones != "", digit(ones)), F.lit(0)))
    return (F.when(r.rlike(r"^[0-9]{1,9}$"), r.cast("int"))
            .when(r.rlike(f"^[{CHINESE_DIGITS}]$"), digit(r))
            .when(r.rlike(f"^[{CHINESE_DIGITS}]?十[{CHINESE_DIGITS}]?$"), chinese_tens))


def round_label(round_col) -> Column:
    """``Round NN`` with a two-digit number."""
    r = _col(round_col)
    return F.when(r.isNotNull(), F.format_string("Round %02d", r))


def split_teams(description) -> Column:
    """Home and away team texts of a description, as ``struct(home, away)``.

    Split on the first upper-case ``VS``; parts are trimmed of all white space
    and ``(直播)`` is removed from the away side.  Without ``VS`` the whole
    trimmed description is the home side and away is null.
    """
    d = _col(description)
    parts = F.split(d, "VS", 2)
    home = trim_all(F.get(parts, 0))
    away = trim_all(F.replace(trim_all(F.get(parts, 1)), F.lit(LIVE_SUFFIX), F.lit("")))
    return F.struct(home.alias("home"), away.alias("away"))


def is_live_text(description) -> Column:
    """Description carries the live marker; a null description is not live."""
    return F.coalesce(_col(description).contains(LIVE_MARKER), F.lit(False))
