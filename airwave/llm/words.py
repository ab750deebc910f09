"""Word splitting shared by the text operators, as native column expressions.

A word is a longest run of characters other than ASCII punctuation, white
space and control characters, with A-Z lower-cased and every other letter left
as it is.  ``split`` is used rather than a repeated match because its cost
stays linear in the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column, lowered: bool = False) -> Column:
    """The words of a text in order; a null text has none.  ``lowered``: it has no capitals left."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_remove(F.split(whole if lowered else ascii_lower(whole), SEPARATORS), "")


def joined_to_small(df: DataFrame, small: DataFrame, on: str, how: str, max_rows: int) -> DataFrame:
    """Join ``small`` by broadcast only after counting it; beyond ``max_rows`` both sides shuffle."""
    counted = small.limit(max_rows + 1).count()
    return df.join(F.broadcast(small) if counted <= max_rows else small.hint("merge"), on, how)
