"""Detection of periodic word runs by block convolution.

A run is a stretch of consecutive words that repeats with a smallest period q, is at least
four periods and six words long, and cannot be extended on either side.

At scale B, a power of two, the words are cut into blocks of B and every run with a period
from B to 2B - 1 holds two neighbouring blocks that occur again one period later.  The sum of
squared differences between a block and each place of the window behind it is a convolution,
computed exactly with number-theoretic transforms; it is zero only where the block occurs.
Neighbouring blocks that occur at one distance form a chain, the seed of a run, which then
extends by less than a block on each side.  Blocks with a word that does not come back within
2B words occur nowhere and are left out of the transform.

Texts are searched together, with a word of its own after each, so no run crosses texts.

Defined results: a null text has no words and no runs; repeated rows each get their own
result; an empty table gives an empty result; other columns pass through, and those named like
an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LEAST_WORDS = 6
LEAST_PERIODS = 4
WORDS_TOGETHER = 200_000
# Primes of the form k * 2^m + 1, all with the primitive root 3.
PRIMES = (998244353, 469762049, 167772161)
ROOT = 3
CELLS_TOGETHER = 1 << 19

RUNS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                 T.StructField("length", T.LongType()),
                                 T.StructField("period", T.LongType())]))


def _powers(prime: int, size: int, inverse: bool) -> np.ndarray:
    """The first half of the ``size``-th roots of unity."""
    root = pow(ROOT, (prime - 1) // size, prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % prime])
    return powers


def _transform(rows: np.ndarray, prime: int) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % prime,
                         (low + prime - high) % prime * _powers(prime, 2 * half, False) % prime], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _restore(rows: np.ndarray, prime: int) -> np.ndarray:
    """The inverse of ``_transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _powers(prime, 2 * half, True) % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, prime)) % prime


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Where each block of ``size`` words occurs again, ``size`` to 2 * ``size`` - 1 words later.

    One row per block start, one column per distance.  Enough primes are used for their
    product to exceed any sum of squared differences, so a sum is zero if all remainders are.
    """
    found = np.ones((len(starts), size), bool)
    bound, product = size * int(words.max()) ** 2 + 1, 1
    for prime in PRIMES:
        if product > bound:
            break
        product *= prime
        values = words.astype(np.uint64) % prime
        squares = np.concatenate([[0], np.cumsum(values * values % prime)]).astype(np.uint64)
        block = np.zeros((len(starts), 2 * size), np.uint64)
        block[:, :size] = values[starts[:, None] + np.arange(size)[::-1]]
        window = values[starts[:, None] + size + np.arange(2 * size)]
        product_sum = _restore(_transform(block, prime) * _transform(window, prime) % prime,
                               prime)[:, size - 1:2 * size - 1]
        later = starts[:, None] + size + np.arange(size)
        total = (squares[starts + size] - squares[starts])[:, None] + squares[later + size] - squares[later]
        found &= total % prime == 2 * product_sum % prime
    return found


def _chains(words: np.ndarray, blocks: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First words, ends and distances of neighbouring blocks, two at least, that occur again together."""
    together = max(2, CELLS_TOGETHER // size)
    for first in range(0, len(blocks), together):
        # One block more on each side shows whether a chain goes on there.
        some = blocks[max(0, first - 1):first + together + 1]
        found = np.zeros((len(some) + 2, size), bool)
        found[1:-1] = occurrences(words, some * size, size)
        joined = np.zeros(len(some) + 1, bool)
        joined[1:-1] = np.diff(some) == 1
        follows = found[1:] & found[:-1] & joined[:, None]
        distance, opens = np.nonzero((follows[1:] & ~follows[:-1]).T)
        closes = np.nonzero((follows[:-1] & ~follows[1:]).T)[1]
        yield some[opens] * size, (some[closes] + 1) * size, size + distance


def _extended(words: np.ndarray, first: int, end: int, distance: int) -> tuple[int, int]:
    """The whole stretch around [first, end) whose words stand again ``distance`` later."""
    step = distance
    while True:
        low = max(0, first - step)
        differs = np.flatnonzero(words[low:first] != words[low + distance:first + distance])
        first = low + int(differs[-1]) + 1 if len(differs) else low
        if len(differs) or low == 0:
            break
    while True:
        high = min(len(words) - distance, end + step)
        differs = np.flatnonzero(words[end:high] != words[end + distance:high + distance])
        end = end + int(differs[0]) if len(differs) else high
        if len(differs) or high == len(words) - distance:
            return first, end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in an array of word numbers."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    comes_back = np.full(count, count)                  # distance to the word's next occurrence
    comes_back[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs: dict[tuple[int, int], int] = {}
    size = 1
    while LEAST_PERIODS * size <= count:
        whole = count // size
        blocks = np.flatnonzero(
            comes_back[:whole * size].reshape(whole, size).max(axis=1) < 2 * size)
        near = np.diff(blocks) == 1                      # a chain takes neighbours
        blocks = blocks[np.r_[near, False] | np.r_[False, near]] if len(blocks) else blocks
        if len(blocks):
            # A stretch inside a run of a smaller period belongs to that run.
            reach = np.zeros(count, np.int64)
            for (start, end) in runs:
                reach[start] = max(reach[start], end)
            reach = np.maximum.accumulate(reach)
            padded = np.concatenate([words, np.zeros(3 * size, words.dtype)])
            for chains in _chains(padded, blocks, size):
                new = chains[1] + chains[2] > reach[chains[0]]
                for first, end, distance in zip(*(side[new].tolist() for side in chains)):
                    first, end = _extended(words, first, end, distance)
                    length = end - first + distance
                    if length >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                        known = runs.get((first, first + length), distance)
                        runs[first, first + length] = min(known, distance)
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _together(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of the texts of roughly ``WORDS_TOGETHER`` words, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) // 6)
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, before + WORDS_TOGETHER)))
        yield texts.slice(first, end - first)
        first = end


def _searched(texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Number of words, runs and collapsed text of each text."""
    split = [(text.as_py() or "").encode().split() for text in texts]
    ends = np.cumsum([len(words) + 1 for words in split])
    begins = ends - [len(words) + 1 for words in split]
    marks = ends - 1                                     # a word of its own after each text
    every = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    numbers = np.empty(int(ends[-1]), np.int64)
    inside = np.ones(len(numbers), bool)
    inside[marks] = False
    numbers[inside] = every.indices.to_numpy() + 1
    numbers[marks] = len(every.dictionary) + 1 + np.arange(len(split))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in find_runs(numbers):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(begins[text]), length, period))
    for words, own in zip(split, runs):
        count = len(words)
        if own:
            kept = np.ones(count, bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield count, own, b" ".join(words)


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to each document, in place of its text.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` is ordered by
    start, then period.  ``collapsed`` is the text with one space between words and only the
    first period of every run.
    """
    added = {"n_words": T.LongType(), "runs": RUNS, "collapsed": T.StringType()}
    source = docs.select(docs[text_col].alias("collapsed"),
                         *[c for c in docs.columns if c != text_col and c not in added])

    def search(batches):
        for batch in batches:
            found = [row for texts in _together(batch.column(0)) for row in _searched(texts)]
            counts, runs, collapsed = zip(*found) if found else ((), (), ())
            named = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(counts, pa.int64()),
                 pa.array(named, pa.list_(pa.struct([(n, pa.int64()) for n in
                                                     ("start", "length", "period")]))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                [*batch.schema.names[1:], *added])

    return source.mapInArrow(search, T.StructType([
        *source.schema.fields[1:], *[T.StructField(n, t) for n, t in added.items()]]))
