"""Remove byte strings of a given length that occur more than once in a corpus.

Suffixes of all texts are sorted by a distributed merge sort that never compares a
known common prefix again.  Each task sorts the suffixes of its texts into runs and
front-codes them: a suffix is stored as the length it shares with the one before and
the bytes that follow.  Runs are exchanged by range and each range is merged by a
loser tree, in which a string carries the length it shares with the last one put out.
Strings with different shared lengths are ordered by these alone; only equal lengths
need a look at the bytes after them.

Not every suffix has to travel.  Two equal strings hold equal seeds (shorter strings),
and both select the same of them, the one with the smallest hash code.  So only suffixes
that begin with such a seed are sorted, and only if the seed occurs more than once.
Each carries the bytes before it, so neighbours that share a seed show every string
around it that they have in common.  Equal ones of one run travel once with all their
positions, so a passage that many texts share gathers one entry per run.

Defined results: a null text is empty; texts shorter than ``length`` keep every
byte; a repeated row repeats all its strings; an empty table gives an empty
result; other columns than id and text are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 200
# A task holds about so many bytes of suffixes in one run, and a range is meant for so many of texts.
RUN_BYTES, RANGE_BYTES = 1 << 24, 1 << 23
# About so many texts give the seeds that bound the exchanged ranges; they only balance the work.
SAMPLED_TEXTS = 400
CHUNK = 1 << 16
BASE = 0x9E3779B97F4A7C15
CODED = {"part": pa.int32(), "shared": pa.binary(), "sizes": pa.binary(), "before": pa.binary(),
         "rest": pa.binary(), "counts": pa.binary(), "places": pa.binary()}


def _seed(length: int) -> int:
    return max(1, length // 3)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod()


def _sliding(pick: np.ufunc, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values, in linear time."""
    blocks = np.concatenate([values, np.full(-len(values) % width, fill, np.uint64)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, 1).ravel()
    back = pick.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(back[:n], ahead[width - 1:width - 1 + n])


class Seeds:
    """Select the seeds of a text: of each ``length`` bytes, the seed with the smallest code."""

    def __init__(self, length: int) -> None:
        self.length, self.seed = length, _seed(length)
        self.up = _powers(BASE, CHUNK + length)
        self.down = _powers(pow(BASE, -1, 1 << 64), CHUNK + length)

    def of(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes."""
        found = [self._piece(raw[i:i + CHUNK + self.length - 1], i)
                 for i in range(0, len(raw) - self.length + 1, CHUNK)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
        return at, np.concatenate([f[1] for f in found])[first].view(np.int64)

    def _piece(self, raw: bytes, start: int) -> tuple[np.ndarray, np.ndarray]:
        terms = (np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[:len(raw)]
        total = np.concatenate([np.zeros(1, np.uint64), terms.cumsum(dtype=np.uint64)])
        codes = (total[self.seed:] - total[:-self.seed]) * self.down[:len(raw) - self.seed + 1]
        codes = (codes ^ codes >> np.uint64(32)) * np.uint64(BASE)
        codes ^= codes >> np.uint64(29)
        width = self.length - self.seed + 1
        least = _sliding(np.minimum, codes, width, (1 << 64) - 1)
        edge = np.zeros(width - 1, np.uint64)
        reach = _sliding(np.maximum, np.concatenate([edge, least, edge]), width, 0)
        at = np.flatnonzero(reach == codes)
        return at + start, codes[at]


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    end = min(len(a), len(b))
    step = 16
    while known < end and a[known:known + step] == b[known:known + step]:
        known += step
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


class LoserTree:
    """Merge sorted runs of ``(string, length shared with the one before, places)``."""

    def __init__(self, runs: list) -> None:
        self.runs = [iter(run) for run in runs]
        self.now = [next(run, None) for run in self.runs]
        self.known = [0] * len(runs)
        self.losers = [-1] * len(runs)
        self.top = self._build(1)

    def _build(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        winner, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def _play(self, x: int, y: int) -> tuple[int, int]:
        """Winner and loser; the loser's known length then counts from the winner."""
        if self.now[x] is None or self.now[y] is None:
            return (y, x) if self.now[x] is None else (x, y)
        if self.known[x] != self.known[y]:
            return (x, y) if self.known[x] > self.known[y] else (y, x)
        a, b = self.now[x][0], self.now[y][0]
        both = shared(a, b, self.known[x])
        winner, loser = (x, y) if a[both:both + 1] <= b[both:both + 1] else (y, x)
        self.known[loser] = both
        return winner, loser

    def __iter__(self):
        """In order: the length a string shares with the one before, the string, and its places."""
        while self.now[self.top] is not None:
            run = self.top
            yield self.known[run], self.now[run][0], self.now[run][2]
            self.now[run] = next(self.runs[run], None)
            if self.now[run] is not None:
                self.known[run] = self.now[run][1]
            node = (run + len(self.runs)) // 2
            while node:
                run, self.losers[node] = self._play(run, self.losers[node])
                node //= 2
            self.top = run


def _front_coded(run: list, bounds: list[bytes], seed: int):
    """One row per range of a sorted run of ``((string, bytes before), places)``."""
    at = 0
    while at < len(run):
        part = bisect_right(bounds, run[at][0][0][:seed])
        last, lengths, sizes, before, rest, counts, places = b"", [], [], [], [], [], []
        while at < len(run) and (part == len(bounds) or run[at][0][0][:seed] < bounds[part]):
            (string, left), own = run[at]
            lengths.append(shared(last, string, 0))
            sizes.append(len(string))
            before.append(left)
            rest.append(string[lengths[-1]:])
            counts.append(len(own))
            places += own
            last, at = string, at + 1
        yield [part, *[np.array(x, "<i4").tobytes() for x in (lengths, sizes, before)],
               b"".join(rest), np.array(counts, "<i4").tobytes(), np.array(places, "<i8").tobytes()]


def _decoded(coded):
    places = np.frombuffer(coded.places, "<i8").reshape(-1, 3)
    string, at, first = b"", 0, 0
    for known, size, left, count in zip(*[np.frombuffer(x, "<i4").tolist() for x in (
            coded.shared, coded.sizes, coded.before, coded.counts)]):
        string = string[:known] + coded.rest[at:at + size - known]
        at += size - known
        yield string, known, (left, places[first:first + count])
        first += count


def _repeated(group: dict, length: int):
    """Places of each string of a group that share a seed, and the span around it that is repeated."""
    items = []
    for (string, left), places in group.items():
        right = len(string) - left
        items.append((string[right:][::-1] + string[:right], left, max(0, length - right)))
    places = [np.concatenate(p) for p in group.values()]
    low = [least if len(p) > 1 else length for (_, _, least), p in zip(items, places)]
    high = [left if len(p) > 1 else -1 for (_, left, _), p in zip(items, places)]
    if len(items) > 1:
        for back in range(length - _seed(length) + 1):
            met: dict[bytes, int] = {}
            for i, (text, left, least) in enumerate(items):
                if least <= back <= left:
                    other = met.setdefault(text[left - back:left - back + length], i)
                    if other != i:
                        for j in (i, other):
                            low[j], high[j] = min(low[j], back), max(high[j], back)
    for own, nearest, farthest in zip(places, low, high):
        if nearest <= farthest:
            yield np.column_stack([own[:, :2], own[:, 2] - farthest, own[:, 2] - nearest + length])


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``key`` and ``spans`` (begin, end, begin, ...) of the repeated bytes of ``texts``."""
    seed = _seed(length)
    size = F.octet_length("raw")
    total = texts.agg(F.sum(size).alias("bytes"), F.count_if(size >= length).alias("long")).first()
    ranges = max(1, -(-(total.bytes or 0) // RANGE_BYTES))
    # Keys are hash codes, so their remainder picks texts evenly; equal rows count once.
    sample = texts.filter((size >= length) & (F.pmod("key", F.lit(max(1, total.long // SAMPLED_TEXTS))) == 0)) \
        .groupBy("key").agg(F.first(F.substring("raw", 1, CHUNK)).alias("raw")) \
        .select("raw").limit(2 * SAMPLED_TEXTS).collect()
    seeds = Seeds(length)
    cuts = sorted(bytes(r.raw[i:i + seed]) for r in sample for i in seeds.of(bytes(r.raw))[0].tolist())
    bounds = sorted({cuts[len(cuts) * i // ranges] for i in range(1, ranges)}) if cuts else []
    # Where the sampled seeds bound too few ranges, each is dealt into slices by the code of the seed.
    slices = -(-ranges // (len(bounds) + 1))

    def select(frames):
        own = Seeds(length)
        for batch in frames:
            found = [own.of(raw.as_py()) for raw in batch.column("raw")]
            counts = [len(at) for at, _ in found]
            if sum(counts):
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(np.repeat(batch.column(c).to_numpy(), counts)) for c in ("id", "key")],
                     *[pa.array(np.concatenate(x).astype(kind)) for x, kind in zip(
                         zip(*found), (np.int32, np.int64))]], ["id", "key", "at", "code"])

    def to_runs(frames):
        found, held = {}, 0
        for batch in frames:
            for row, key, raw, starts in zip(*[batch.column(c) for c in ("id", "key", "raw", "starts")]):
                row, key, raw = row.as_py(), key.as_py(), raw.as_py()
                for at in starts.as_py():
                    before = raw[max(at - length + seed, 0):at]
                    string = raw[at:at + length] + before[::-1]
                    found.setdefault((string, len(before)), []).append((row, key, at))
                    held += len(string)
                if held >= RUN_BYTES:
                    yield from coded(found)
                    found, held = {}, 0
        yield from coded(found)

    def coded(found):
        runs: dict[int, list] = {}
        for item in sorted(found.items()):
            runs.setdefault(crc32(item[0][0][:seed]) % slices, []).append(item)
        for cut, run in runs.items():
            for part, *row in _front_coded(run, bounds, seed):
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(
                    [part * slices + cut, *row], CODED.values())], list(CODED))

    def merge(block: pd.DataFrame) -> pd.DataFrame:
        spans, group = [np.zeros((0, 4), np.int64)], {}
        for known, string, (left, places) in LoserTree([_decoded(r) for r in block.itertuples()]):
            if known < seed:
                spans += _repeated(group, length)
                group = {}
            group.setdefault((string, left), []).append(places)
        spans += _repeated(group, length)
        return pd.DataFrame(np.concatenate(spans), columns=["id", "key", "begin", "stop"])

    selected = texts.mapInArrow(select, "id long, key long, at int, code long")
    again = selected.groupBy("code").count().filter("count > 1").select("code")
    marked = selected.join(again, "code").groupBy("id", "key").agg(F.collect_set("at").alias("starts"))
    # Reads all columns of ``texts``, so a later join on the same keys can reuse their shuffle.
    return texts.join(marked, ["id", "key"]) \
        .mapInArrow(to_runs, "part int, shared binary, sizes binary, before binary, rest binary, "
                             "counts binary, places binary") \
        .groupBy("part").applyInPandas(merge, "id long, key long, begin long, stop long") \
        .groupBy("id", "key").agg(F.flatten(F.collect_set(F.array("begin", "stop"))).alias("spans"))


def without_repeated_bytes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = LENGTH) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each document."""
    # A null id counts as -1 inside; the key, which covers the id too, tells them apart.
    own = F.col(id_col).cast("long")
    texts = documents.select(
        own.alias("own"), F.coalesce(own, F.lit(-1)).alias("id"), F.xxhash64(own, text_col).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("raw"))
    found = repeated_spans(texts, length)

    def cut(frames):
        for batch in frames:
            out = {"id": batch.column("own").to_pylist(), "n_bytes": [], "n_removed": [],
                   "n_spans": [], "kept": []}
            for raw, spans in zip(batch.column("raw"), batch.column("spans")):
                raw = np.frombuffer(raw.as_py(), np.uint8)
                begin, stop = np.array(spans.as_py() or [], np.int64).reshape(-1, 2).T
                edge = np.bincount(begin, minlength=len(raw) + 1) - np.bincount(stop, minlength=len(raw) + 1)
                gone = edge.cumsum()[:-1] > 0
                out["n_bytes"].append(len(raw))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                out["kept"].append(raw[~gone].tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("id", pa.int64()), *[(c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")],
                ("kept", pa.binary())]))

    return texts.join(found, ["id", "key"], "left").select("own", "raw", "spans").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("id", id_col)
