"""Byte-level BPE encoding and decoding with a bitmap rank queue.

A text is cut into pre-tokens by the tokenizer's split pattern, and each is
merged on its own: the adjacent pair with the lowest merge rank is joined first,
the leftmost on ties.  Pairs wait in one bucket per rank, holding positions of a
linked list of tokens.  A two-level bitmap marks the buckets in use, so the next
rank is the first set bit.  A merge leaves the entries of its old neighbours in
place; they are recognised as stale and skipped when their turn comes.  Work per
merge does not depend on a pre-token's length, which keeps very long ones linear.

Workers keep the ids of pre-tokens they have met, up to ``MAX_KEPT`` of them.

Defined results: a null text is an empty one and has no ids; repeated rows each
get their own result; an empty table gives an empty result; other columns pass
through, and two named ``ids`` or ``decoded`` are replaced.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
MAX_KEPT = 600_000
# Longer pre-tokens are rarely met again and would fill the memory of a worker.
MAX_KEPT_CHARS = 64
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1
# Texts are encoded together up to this many characters, so that their new pre-tokens share a queue.
CHARS_TOGETHER = 500_000


class RankQueue:
    """Positions waiting in one bucket per rank; ``pop`` empties the bucket of the lowest."""

    def __init__(self) -> None:
        self.used = 0
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
            return
        self.buckets[rank] = [position]
        leaf = rank >> LEAF_BITS
        self.used |= 1 << leaf
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & LEAF_MASK)

    def pop(self) -> tuple[int, list[int]]:
        leaf = (self.used & -self.used).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        rank = leaf << LEAF_BITS | low.bit_length() - 1
        self.leaves[leaf] = bits ^ low
        if bits == low:
            self.used ^= 1 << leaf
        return rank, self.buckets.pop(rank)


class Codec:
    """The ranks of one vocabulary and the pre-tokens already encoded with it."""

    def __init__(self, rank_lines: bytes, pattern: str) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.kept: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pre-tokens.  They share one queue but never a merge."""
        text = b"".join(pieces)
        size = len(text)
        rank_of = self.ranks.get
        # Tokens are known by their start: ``after`` is the next start, ``before`` the previous.
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        first = bytearray(size + 1)          # marks the start of each pre-token, and the end
        start = 0
        for piece in pieces:
            first[start] = 1
            start += len(piece)
        first[size] = 1
        waiting = [-1] * size                # rank of the pair that starts here, -1 if none
        queue = RankQueue()
        push = queue.push
        for i in range(size - 1):
            if not first[i + 1] and (rank := rank_of(text[i:i + 2])) is not None:
                waiting[i] = rank
                push(rank, i)
        while queue.used:
            rank, bucket = queue.pop()
            bucket.sort()                    # the leftmost of equal pairs goes first
            for turn, left in enumerate(bucket):
                if waiting[left] != rank:
                    continue                 # stale: a neighbour was merged meanwhile
                right = after[left]
                end = after[left] = after[right]
                waiting[right] = waiting[left] = -1
                lower = False
                if not first[end]:
                    before[end] = left
                    if (joined := rank_of(text[left:after[end]])) is not None:
                        waiting[left] = joined
                        push(joined, left)
                        lower = joined < rank
                if not first[left]:
                    start = before[left]
                    joined = rank_of(text[start:end])
                    if joined is None:
                        waiting[start] = -1
                    else:
                        waiting[start] = joined
                        push(joined, start)
                        lower = lower or joined < rank
                if lower:                    # a lower rank has come up and goes before the rest
                    for position in bucket[turn + 1:]:
                        push(rank, position)
                    break
        packed, out, start = self.packed, [], 0
        for piece in pieces:
            stop, ids = start + len(piece), []
            while start < stop:
                ids.append(packed[text[start:after[start]]])
                start = after[start]
            out.append(b"".join(ids))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        kept = self.kept
        if len(kept) > MAX_KEPT:
            kept.clear()
        pieces = [self.split(text) for text in texts]
        new = list({piece for some in pieces for piece in some if piece not in kept})
        kept.update(zip(new, self.merge([piece.encode() for piece in new])))
        out = [b"".join(map(kept.__getitem__, some)) for some in pieces]
        for piece in new:
            if len(piece) > MAX_KEPT_CHARS:
                del kept[piece]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def _encoded(codec: Codec, texts: pa.Array):
    together, chars = [], 0
    for text in texts:
        together.append(text.as_py() or "")
        chars += len(together[-1])
        if chars > CHARS_TOGETHER:
            yield from codec.encode(together)
            together, chars = [], 0
    yield from codec.encode(together)


def _decoded(codec: Codec, ids: pa.Array):
    return (codec.decode(packed.as_py() or b"") for packed in ids)


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes, pattern: str) -> Codec:
    return Codec(rank_lines, pattern)


def _mapped(df: DataFrame, source: str, target: str, rank_file: str, pattern: str,
            convert) -> DataFrame:
    with open(rank_file, "rb") as lines:
        shared = df.sparkSession.sparkContext.broadcast(lines.read())
    kept = df.drop(target)

    def batches(frames):
        codec = _codec(shared.value, pattern)
        for batch in frames:
            made = pa.array(convert(codec, batch.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, target])
        codec.kept.clear()      # a worker goes on to other work, which needs the memory

    return kept.mapInArrow(batches, T.StructType([*kept.schema.fields,
                                                  T.StructField(target, T.BinaryType())]))


def encode(df: DataFrame, rank_file: str, text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``: the text's token ids as packed little-endian unsigned 32-bit integers.

    ``rank_file`` lists a vocabulary's tokens (base64) with their ranks; the driver reads
    it and ships it to the executors.
    """
    return _mapped(df, text_col, "ids", rank_file, pattern, _encoded)


def decode(df: DataFrame, rank_file: str, ids_col: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``: the bytes that packed token ids stand for."""
    return _mapped(df, ids_col, "decoded", rank_file, pattern, _decoded)


def token_count(ids_col: str = "ids"):
    return (F.octet_length(ids_col) / 4).cast("long")
