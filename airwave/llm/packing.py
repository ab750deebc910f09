"""Packing of tokenized documents into sequences of a fixed capacity, by length patterns.

Only the histogram of lengths decides how documents share sequences, so the plan is made
once for any number of documents.  Patterns are the ways in which up to three lengths fill
a sequence exactly.  How often each is used comes from a non-negative least-squares fit to
the histogram, rounded down; what the rounded patterns leave over is packed by best fit,
longest first.  The plan numbers the places for every length, and a document takes the place
of its own number among the documents of its length.

A document's ids end with ``END_ID``.  A longer document is cut into pieces of full capacity,
of which only the first may be shorter, and every full piece is a sequence of its own.

Defined results: a null text is an empty one, a single piece holding just the end id; text that
spells a special token is ordinary text; repeated rows and rows without an id are each packed;
an empty table gives an empty result; other columns pass through, and those named like an added
column are replaced.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airwave.llm.bpe import SPLIT_PATTERN
from airwave.session import run_folder

CAPACITY = 1024
END_ID = 2
FIT_STEPS = 400
MOVES_PER_STEP = 400
FIT_SHARES = (1, 0.75, 0.5, 0.25)
ROWS_TOGETHER = 500


@lru_cache(maxsize=2)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY,
                 text_col: str = "text") -> DataFrame:
    """One row per piece of a document, in place of its text.

    ``piece`` counts from 0, ``start`` is the number of the document's ids before the piece,
    ``length`` its own number of ids and ``ids`` holds them as packed little-endian unsigned
    32-bit integers.  ``rank_file`` lists the byte-level BPE vocabulary with its ranks.
    """
    with open(rank_file, "rb") as lines:
        shared = docs.sparkSession.sparkContext.broadcast(lines.read())
    added = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(),
             "ids": T.BinaryType()}
    source = docs.select(F.col(text_col).alias("ids"),
                         *[c for c in docs.columns if c != text_col and c not in added])

    def cut(batches):
        encode = _encoding(shared.value).encode_ordinary
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_TOGETHER):
                some = batch.slice(first, ROWS_TOGETHER)
                owner, piece, start, ids = [], [], [], []
                for row, text in enumerate(some.column(0)):
                    whole = memoryview(array("I", [*encode(text.as_py() or ""), END_ID]))
                    ends = range((len(whole) - 1) % capacity + 1, len(whole) + 1, capacity)
                    begins = [0, *ends[:-1]]
                    owner += [row] * len(ends)
                    piece += range(len(ends))
                    start += begins
                    ids += [whole[a:b].tobytes() for a, b in zip(begins, ends)]
                kept = some.take(pa.array(owner, pa.int64())).columns[1:]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(packed) // 4 for packed in ids], pa.int64()),
                     pa.array(ids, pa.binary())], [*some.schema.names[1:], *added])

    return source.mapInArrow(cut, T.StructType([
        *source.schema.fields[1:], *[T.StructField(n, t) for n, t in added.items()]]))


class Plan:
    """Places for every length: runs of sequences that hold it at the same offset."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.taken = np.zeros(capacity + 1, np.int64)
        # Per length: number of the first place in a run, its first sequence, and the offset.
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def open(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def place(self, length: int, first: int, count: int, offset: int) -> None:
        self.runs[length].append((int(self.taken[length]), first, offset))
        self.taken[length] += count

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``number``-th document of each length."""
        sequence, offset = np.zeros_like(number), np.zeros_like(number)
        for size in np.unique(length):
            mine = length == size
            begins, firsts, offsets = np.array(self.runs[int(size)], np.int64).T
            run = np.searchsorted(begins, number[mine], side="right") - 1
            sequence[mine] = firsts[run] + number[mine] - begins[run]
            offset[mine] = offsets[run]
        return sequence, offset


def _patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Triples of occurring lengths that fill a sequence, longest first; 0 stands for none."""
    present = np.flatnonzero(histogram)
    long, middle = (side.ravel() for side in np.meshgrid(present, present, indexing="ij"))
    short = capacity - long - middle
    fits = (long >= middle) & (middle >= short) & (short >= 0)
    triples = np.stack([long, middle, short], axis=1)[fits]
    return triples[(triples[:, 2] == 0) | (histogram[triples[:, 2]] > 0)]


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to the histogram.

    Least squares by coordinate descent: each step moves the patterns that lower the error
    most and share no length, each to its own optimum.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    left = histogram.astype(float)
    left[0] = 0
    long, middle, short = patterns.T
    norm = (2 + (short > 0) + 2 * (long == middle) + 2 * ((middle == short) & (short > 0))
            + 2 * ((long == short)))
    top = min(MOVES_PER_STEP, len(patterns))
    for _ in range(FIT_STEPS):
        slope = left[patterns].sum(axis=1)
        move = np.maximum(slope / norm, -repeats)
        gain = move * (2 * slope - norm * move)
        best = np.argpartition(-gain, top - 1)[:top]
        best = best[np.argsort(-gain[best], kind="stable")]
        if gain[best[0]] < 1e-3:
            break
        claimed = np.full(len(histogram), top)
        np.minimum.at(claimed, patterns[best].ravel(), np.repeat(np.arange(top), 3))
        free = (claimed[patterns[best]] == np.arange(top)[:, None]) | (patterns[best] == 0)
        best = best[free.all(axis=1)]
        repeats[best] += move[best]
        np.subtract.at(left, patterns[best].ravel(), np.repeat(move[best], 3))
        left[0] = 0
    return repeats


def _best_fit(plan: Plan, left: np.ndarray) -> None:
    """Pack the remaining lengths, longest first, each into the fullest sequences with room."""
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)     # space: runs of sequences
    for length in range(plan.capacity - 1, 0, -1):
        count = int(left[length])
        for space in range(length, plan.capacity):
            while count and room[space]:
                first, many = room[space].pop()
                used = min(count, many)
                plan.place(length, first, used, plan.capacity - space)
                if used < many:
                    room[space].append((first + used, many - used))
                # Fuller now, so if they still have room they are the next to take this length.
                rest = space - length
                while rest >= length and count - used >= used:
                    count -= used
                    plan.place(length, first, used, plan.capacity - rest)
                    rest -= length
                room[rest].append((first, used))
                count -= used
        each = plan.capacity // length
        for many, copies in ((count // each, each), (1, count % each)):
            if many and copies:
                first = plan.open(many)
                for copy in range(copies):
                    plan.place(length, first, many, copy * length)
                room[plan.capacity - copies * length].append((first, many))


def _planned(histogram: np.ndarray, capacity: int, patterns: np.ndarray, repeats: np.ndarray) -> Plan:
    """Whole repeats of the patterns, as far as documents last, and best fit for the rest."""
    plan, left = Plan(capacity), histogram.copy()
    used = np.flatnonzero(repeats >= 1)
    for k in used[np.argsort(-repeats[used], kind="stable")]:
        lengths = [int(n) for n in patterns[k] if n]
        count = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if count:
            first, offset = plan.open(count), 0
            for length in lengths:
                plan.place(length, first, count, offset)
                left[length] -= count
                offset += length
    _best_fit(plan, left)
    return plan


def plan_packing(histogram: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """The places for ``histogram[n]`` documents of each length n below the capacity.

    Few documents leave a poor mix after rounding, so smaller shares of the fitted repeats
    are tried as well and the plan with the fewest sequences is taken.
    """
    patterns = _patterns(histogram, capacity)
    repeats = fit_patterns(histogram, patterns)
    return min((_planned(histogram, capacity, patterns, repeats * share) for share in FIT_SHARES),
               key=lambda plan: plan.sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to the capacity.

    The rows are written once to the shared folder, since their numbers must not change
    when a task is repeated.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    (pieces.drop("sequence_id", "offset")
     .withColumn("_row", F.monotonically_increasing_id())
     .withColumn("_part", F.spark_partition_id()).write.parquet(folder))
    stored = spark.read.parquet(folder)
    full = F.col("length") == capacity
    shorter = stored.filter(~full)
    # Numbering in two steps: within a written part, and from the counts of the parts before.
    counts = shorter.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    before = counts.select("_part", "length", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        histogram[row.length] = row.n
    plan = plan_packing(histogram, capacity)
    shared = spark.sparkContext.broadcast(plan)
    numbered = shorter.withColumn("_nth", F.row_number().over(
        Window.partitionBy("_part", "length").orderBy("_row"))).join(before, ["_part", "length"])
    columns = [c for c in stored.columns if c not in ("_row", "_part")]
    ready = numbered.select(*columns, (F.col("_before") + F.col("_nth") - 1).alias("sequence_id"))
    schema = T.StructType([*ready.schema.fields, T.StructField("offset", T.LongType())])

    def placed(batches):
        for batch in batches:
            sequence, offset = shared.value.find(batch.column("length").to_numpy(),
                                                 batch.column("sequence_id").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names, "offset"])

    alone = stored.filter(full).select(
        *columns, (F.col("_row") + plan.sequences).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return ready.mapInArrow(placed, schema).unionByName(alone)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ``ids`` of every sequence with the start of each document in it."""
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.transform("held", lambda x: x["offset"]).alias("starts"),
        F.aggregate("held", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"])).alias("ids"))
