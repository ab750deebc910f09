"""Fill-in-the-middle training texts, arranged with a piece table.

A document is one descriptor over its immutable text.  Cutting splits descriptors, and an
arrangement permutes them between descriptors over a second buffer that holds the sentinels;
text is copied only when the result is written.  Reading back cuts the written text at its
sentinels and applies the inverse permutation.  Digests stream over the descriptors.

Cuts fall between units, a longest run of A-Z and a-z or any other single character, at places
drawn from a hash of the seed and the document's id, so a rerun gives the same result.

Defined results: a null text is an empty one; empty texts and texts that hold a sentinel stay
plain, so every result can be read back; repeated rows get equal results, and rows without an id
share the draws of an empty one; an empty table gives an empty result; other columns pass
through, and those named like an added column are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = SENTINELS = "<P>", "<S>", "<M>"
SENTINEL_BUFFER = "".join(SENTINELS)
# The parts (0 prefix, 1 middle, 2 suffix) in written order, each behind its sentinel.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
SENTINEL_OF_PART = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    """``length`` characters from ``start`` of a buffer: 0 the text, 1 the sentinels."""
    buffer: int
    start: int
    length: int


class PieceTable:
    """A text as a sequence of pieces over buffers that never change."""

    def __init__(self, text: str, pieces: Iterable[Piece] | None = None) -> None:
        self.buffers = (text, SENTINEL_BUFFER)
        self.pieces = list(pieces) if pieces is not None else [Piece(0, 0, len(text))]

    def cut(self, *places: int) -> PieceTable:
        """Split the pieces at character positions, in ascending order."""
        pieces, passed = [], 0
        waiting = list(places)
        for piece in self.pieces:
            while waiting and waiting[0] <= passed + piece.length:
                size = waiting.pop(0) - passed
                pieces.append(piece._replace(length=size))
                piece = piece._replace(start=piece.start + size, length=piece.length - size)
                passed += size
            pieces.append(piece)
            passed += piece.length
        return PieceTable(self.buffers[0], pieces)

    def arranged(self, form: str) -> PieceTable:
        """Prefix, middle and suffix in the order of a form, each behind its sentinel."""
        pieces = []
        for part in ARRANGEMENTS[form]:
            mark = SENTINEL_OF_PART[part]
            pieces += [Piece(1, SENTINEL_BUFFER.index(mark), len(mark)), self.pieces[part]]
        return PieceTable(self.buffers[0], pieces)

    def parts(self) -> Iterable[str]:
        return (self.buffers[b][start:start + length] for b, start, length in self.pieces)

    def digest(self) -> str:
        found = hashlib.sha256()
        for part in self.parts():
            found.update(part.encode())
        return found.hexdigest()

    def __str__(self) -> str:
        return "".join(self.parts())


def read_back(written: str, form: str) -> PieceTable:
    """The document behind a written text, as pieces of that text."""
    if form not in ARRANGEMENTS:
        return PieceTable(written)
    order = ARRANGEMENTS[form]
    marks = [SENTINEL_OF_PART[part] for part in order]
    begins, place = [], 0
    for mark in marks:
        place = written.index(mark, place) + len(mark)
        begins.append(place)
    ends = [begin - len(mark) for begin, mark in zip(begins[1:], marks[1:])] + [len(written)]
    pieces = [Piece(0, begin, end - begin) for begin, end in zip(begins, ends)]
    return PieceTable(written, (pieces[order.index(part)] for part in range(3)))


def unit_starts(text: str) -> np.ndarray:
    """First character of every unit, and the end of the text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = (codes | 32) - np.uint32(ord("a")) < 26
    first = ~letter
    first[1:] |= ~letter[:-1]
    first[:1] = True
    return np.append(np.flatnonzero(first), len(codes))


def _formatted(text: str, draws: str, rate: int, suffix_first: int):
    """Units, form, characters of prefix and middle, and the arranged text."""
    starts = unit_starts(text)
    count = len(starts) - 1
    one, two, three, four = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or three % 100 >= rate or any(mark in text for mark in SENTINELS):
        return count, "plain", None, None, PieceTable(text)
    low, high = sorted((one % (count + 1), two % (count + 1)))
    low, high = int(starts[low]), int(starts[high])
    form = "spm" if four % 100 < suffix_first else "psm"
    return count, form, low, high - low, PieceTable(text).cut(low, high).arranged(form)


def _mapped(source: DataFrame, inputs: int, added: dict[str, T.DataType], row: Callable) -> DataFrame:
    """Replace the first ``inputs`` columns by what ``row`` makes of their values."""
    schema = T.StructType([*source.schema.fields[inputs:],
                           *[T.StructField(name, kind) for name, kind in added.items()]])

    def batches(frames):
        for batch in frames:
            made = [row(*(value.as_py() for value in values)) for values in zip(*batch.columns[:inputs])]
            columns = zip(*made) if made else [()] * len(added)
            kinds = (pa.int64() if kind == T.LongType() else pa.string() for kind in added.values())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[inputs:], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                schema.names)

    return source.mapInArrow(batches, schema)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Replace each text by its training text ``formatted``, with its ``form`` and digest.

    ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix first); ``rate``
    per cent of the documents are rearranged, and ``suffix_first`` per cent of these suffix first.
    ``n_units`` counts the document's units; ``prefix_chars`` and ``middle_chars`` are the sizes
    of its parts, null for plain ones.
    """
    added = {"n_units": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(),
             "middle_chars": T.LongType(), "formatted": T.StringType(),
             "formatted_sha256": T.StringType()}
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    source = docs.select(docs[text_col].alias("_text"), draws.alias("_draws"),
                         *[c for c in docs.columns if c != text_col and c not in added])

    def row(text, drawn):
        *sizes, table = _formatted(text or "", drawn, rate, suffix_first)
        return *sizes, str(table), table.digest()

    return _mapped(source, 2, added, row)


def restore(formatted: DataFrame) -> DataFrame:
    """Replace ``formatted`` by the document's own ``text``, read back, with its digest."""
    added = {"text": T.StringType(), "text_sha256": T.StringType()}
    source = formatted.select(F.col("formatted").alias("_written"), F.col("form").alias("_form"),
                              *[c for c in formatted.columns if c != "formatted" and c not in added])

    def row(written, form):
        table = read_back(written, form)
        return str(table), table.digest()

    return _mapped(source, 2, added, row)
