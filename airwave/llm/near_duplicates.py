"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Every text gets ``HASHES`` MinHash values.  Texts that agree on all values of one
of ``BANDS`` bands are candidates; two texts at the threshold miss every band
with a probability of three in a million.  A candidate pair's values are then compared
in steps of ``STEP``.  After each step the Bayesian posterior of its similarity,
from a uniform prior, is known from the matches so far, and the pair is dropped
once reaching the threshold is less likely than ``TOLERANCE``.  The pairs left
are verified on their whole texts.

No list of all pairs is ever written.  A text is first compared with one other only, the first text
of most bands that it is in, which joins most near copies into one group.  Where a band still holds several groups,
their texts are compared with each other, and each two groups with a promising pair become one.
So every possible link lies inside a group.  In each group the stepwise comparison then picks the
pairs to verify, and a task returns only the number of each text's links and enough of them to
connect its texts.  Large groups are dealt into blocks and compared two blocks at a time, so no
task holds a whole one.  Texts with the same words count as one text with several members.

Defined results: a text of one to four words has itself as its only shingle; a
null text, or one without words, is alone in its class and has no links; rows that repeat an id,
or have none, are documents of their own; a class whose members all lack an id has none itself;
an empty table gives an empty result; columns other than id and text are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airwave.llm.components import components
from airwave.session import stored_once

SHINGLE, THRESHOLD = 5, 0.8
BANDS, BAND_HASHES = 32, 5
HASHES = BANDS * BAND_HASHES
STEP, TOLERANCE = 16, 1e-5
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CHUNK = 2048
# A block holds about so many texts, and so many shingles, at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 20
PAIRS = 1 << 16


class WordCodes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        raw = word.encode()
        self[word] = code = zlib.crc32(raw) | zlib.crc32(raw, 0x5BD1E995) << 32
        return code


_codes = WordCodes()
_draw = np.random.default_rng(17)
_factors = _draw.integers(1, 1 << 63, HASHES, np.uint64) | np.uint64(1)
_shifts = _draw.integers(0, 1 << 63, HASHES, np.uint64)
_places = _draw.integers(1, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)


def forget_words() -> None:
    """Free the codes held by this process: a worker goes on to other work, which needs the memory.

    Tasks call this function and never name ``_codes`` itself, since a task gets its own copy of such an object.
    """
    _codes.clear()


def shingles(words: list[str]) -> np.ndarray:
    """A 64-bit code for each run of ``SHINGLE`` words, in order."""
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    n = max(len(codes) - SHINGLE + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(codes))):
        total += codes[k:k + n] * _places[k]
        total ^= total >> np.uint64(29)
    return total


def signature(codes: np.ndarray) -> bytes:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(codes), CHUNK):
        mixed = codes[start:start + CHUNK, None] * _factors + _shifts
        least = np.minimum(least, mixed.min(0))
    return (least >> np.uint64(48)).astype("<u2").tobytes()


def fewest_matches() -> dict[int, int]:
    """After each number of compared values, the matches below which a pair is dropped."""
    least = {}
    for n in range(STEP, HASHES + 1, STEP):
        # With m of n matching, the posterior is Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
        tail = np.cumsum([comb(n + 1, i) * THRESHOLD ** i * (1 - THRESHOLD) ** (n + 1 - i)
                          for i in range(n + 1)])
        least[n] = int(np.argmax(tail >= TOLERANCE))
    return least


def _keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text with ``print``, which tells texts of one id apart and rows without an id as well."""
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.xxhash64(text_col).alias("print"))


def _described(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``print``, ``key`` of the words (null if there are none), ``signature`` and ``size``."""
    rows = _keyed(documents, id_col, text_col).select("text", "id", "print")

    def batches(frames):
        for batch in frames:
            keys, signatures, sizes = [], [], []
            for text in batch.column(0):
                words = WORDS.findall((text.as_py() or "").lower())
                keys.append(hashlib.md5(" ".join(words).encode()).digest() if words else None)
                codes = shingles(words)
                signatures.append(signature(codes) if words else None)
                sizes.append(len(np.unique(codes)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(sizes, pa.int32())],
                ["id", "print", "key", "signature", "size"])
        forget_words()

    return rows.mapInArrow(batches, T.StructType([
        *rows.schema.fields[1:], T.StructField("key", T.BinaryType()),
        T.StructField("signature", T.BinaryType()), T.StructField("size", T.IntegerType())]))


def alike(signatures_a: np.ndarray, signatures_b: np.ndarray, a: np.ndarray,
          b: np.ndarray) -> np.ndarray:
    """Which of the pairs of rows ``a`` and ``b`` survive the stepwise comparison."""
    fewest, kept = fewest_matches(), [np.zeros(0, int)]
    for start in range(0, len(a), PAIRS):
        alive = np.arange(start, min(start + PAIRS, len(a)))
        matches = np.zeros(len(alive), int)
        for n, least in fewest.items():
            part = slice(n - STEP, n)
            matches += (signatures_a[a[alive], part] == signatures_b[b[alive], part]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        kept.append(alive)
    return np.concatenate(kept)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


def _promising(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that survive the stepwise comparison of their MinHash values."""
    def batches(frames):
        for batch in frames:
            rows = np.arange(len(batch))
            alive = alike(_signatures(batch.column("signature_a")),
                          _signatures(batch.column("signature_b")), rows, rows)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("no").alias(side),
                                        F.col("signature").alias(f"signature_{side}")).hint("merge"), side)
    return pairs.mapInArrow(batches, "a long, b long")


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal each ``group`` into blocks, and bring the rows of every two blocks of a group together.

    ``rows`` has ``group``, ``no`` and ``size``.  Rows of blocks ``low`` and ``high`` follow one
    another in one partition; a row's own ``block`` is one of the two.
    """
    blocks = rows.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64("no"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place = ["group", "low", "high"]
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}) \
        .drop("blocks", "other").repartition(*place).sortWithinPartitions(*place)


def _block_pairs(frames: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """For each two blocks, or one with itself, their rows and which of them are on either side."""
    def whole(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        block = table["block"].to_numpy()
        return table, *(np.flatnonzero(block == table[side][0].as_py()) for side in ("low", "high"))

    held, last = [], None
    for batch in frames:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high"))))
        start = 0
        for i, place in enumerate(places):
            if place != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield whole(held)
                held, last, start = [], place, i
        if places:
            held.append(batch.slice(start))
    if held:
        yield whole(held)


def spanning(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest one it is connected to by the pairs ``a``, ``b``."""
    least = np.arange(nodes)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _fitting(rows: pa.Table, left: np.ndarray, right: np.ndarray, also=True) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two blocks whose sizes allow a link and whose MinHash values promise one."""
    sizes, signatures = rows["size"].to_numpy(), _signatures(rows["signature"])
    x, y = sizes[left][:, None], sizes[right]
    fit = (np.minimum(x, y) >= THRESHOLD * np.maximum(x, y)) & also
    if rows["low"][0] == rows["high"][0]:
        fit = np.triu(fit, 1)
    a, b = (side[i] for side, i in zip((left, right), np.nonzero(fit)))
    alive = alike(signatures, signatures, a, b)
    return a[alive], b[alive]


def _joined_classes(placed: DataFrame) -> DataFrame:
    """Pairs of classes ``(a, b)`` that a promising pair of texts in one ``group`` joins.

    A task returns as many pairs as connect its classes, not every pair.
    """
    def batches(frames):
        for rows, left, right in _block_pairs(frames):
            classes, own = np.unique(rows["class"].to_numpy(), return_inverse=True)
            a, b = _fitting(rows, left, right, own[left][:, None] != own[right])
            least = spanning(len(classes), own[a], own[b])
            moved = np.flatnonzero(least != np.arange(len(classes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes[least[moved]], pa.int64()), pa.array(classes[moved], pa.int64())], ["a", "b"])

    return _in_blocks(placed).mapInArrow(batches, "a long, b long").distinct()


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many codes each set of ``left`` shares with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Codes of one set only are in no overlap; the others are numbered anew.
    common = held_by[place] > 1
    owner, place = owner[common], (np.cumsum(held_by > 1) - 1)[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, place[-1] + 1 if len(place) else 0, CHUNK):
        part = slice(*np.searchsorted(place, [start, start + CHUNK]))
        held = np.zeros((len(sets), CHUNK), np.float32)
        held[owner[part], place[part] - start] = 1
        both += held[left] @ held[right].T
    return both


def _links_inside(members: DataFrame) -> DataFrame:
    """Links of each text with others of its ``group``: ``no``, ``links`` and ``linked_to``.

    ``links`` is a part of the text's number of links, one for each two blocks; ``linked_to`` is one
    text it is connected to, null if there is none before it.
    """
    def batches(frames):
        for rows, left, right in _block_pairs(frames):
            a, b = _fitting(rows, left, right)
            some, other = np.unique(a), np.unique(b)
            texts = np.unique(np.concatenate([a, b]))
            sets = [np.unique(shingles(WORDS.findall(t.as_py().lower()))) for t in rows["text"].take(pa.array(texts))]
            sizes = rows["size"].to_numpy()
            both = overlaps(sets, np.searchsorted(texts, some), np.searchsorted(texts, other))
            both = both[np.searchsorted(some, a), np.searchsorted(other, b)]
            linked = both / (sizes[a] + sizes[b] - both) >= THRESHOLD
            a, b = a[linked], b[linked]
            links = np.bincount(np.concatenate([a, b]), minlength=len(rows))
            least = spanning(len(rows), a, b)
            found, numbers = np.flatnonzero(links), rows["no"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[found]), pa.array(links[found], pa.int64()),
                 pa.array(numbers[least[found]], mask=least[found] == found)], ["no", "links", "linked_to"])
        forget_words()

    return _in_blocks(members).mapInArrow(batches, "no long, links long, linked_to long")


def _with_texts(members: DataFrame, documents: DataFrame, described: DataFrame, id_col: str,
                text_col: str) -> DataFrame:
    """``members``, rows of different texts, with the ``text`` itself, found by id and print."""
    wanted = stored_once(members.select("no", "group", "size", F.col("id").alias("_id"), F.col("print").alias("_print")),
                         "members")
    found = wanted.hint("merge").join(_keyed(documents, id_col, text_col), F.col("id").eqNullSafe(F.col("_id"))
                        & (F.col("print") == F.col("_print"))).select("no", "group", "size", "text")
    repeated = described.groupBy("id", "print").agg(F.count("*").alias("n")).filter("n > 1")
    return found if repeated.isEmpty() else found.dropDuplicates(["no"])


def _classified(documents: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every document's id, print and key, and the class and links of each key."""
    described = stored_once(_described(documents, id_col, text_col), "described")
    # One row stands for all with the same words.
    texts = stored_once(described.filter("key is not null").groupBy("key").agg(
        F.min(F.struct("id", "print")).alias("first"), F.count("*").alias("members"),
        F.first("signature").alias("signature"), F.first("size").alias("size")).select(
        F.monotonically_increasing_id().alias("no"), "key", "first.*", "members", "signature", "size"), "texts")
    buckets = texts.select("no", "size", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * 2 * BAND_HASHES + 1,
                                            F.lit(2 * BAND_HASHES))))).alias("group"))
    heads = buckets.groupBy("group").agg(F.min(F.struct("no", "size")).alias("head"), F.count("*").alias("n")) \
        .filter("n > 1").drop("n")
    shared = stored_once(buckets.join(heads.hint("merge"), "group"), "shared")
    near = F.least("size", "head.size") >= THRESHOLD * F.greatest("size", "head.size")
    # Each text is compared with the one head that it shares most bands with.
    pairs = shared.filter(near & (F.col("no") != F.col("head.no"))) \
        .groupBy(F.col("no").alias("b"), F.col("head.no").alias("a")).agg(F.count("*").alias("bands")) \
        .groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("a")).select("a", "b")
    joined = stored_once(_promising(pairs, texts), "joined")
    groups = components(joined)
    # Bands whose texts are in different groups so far.
    placed = shared.join(groups.withColumnRenamed("node", "no"), "no", "left").select(
        "group", "no", "size", F.coalesce("component", "no").alias("class"))
    mixed = placed.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high")) \
        .filter("low != high").select("group")
    more = stored_once(_joined_classes(placed.join(mixed, "group").join(texts.select("no", "signature"), "no")),
                       "joined")
    if not more.isEmpty():
        groups = components(joined.unionByName(more))
    members = groups.select(F.col("node").alias("no"), F.col("component").alias("group")).join(texts, "no")
    compared = _with_texts(members, documents, described, id_col, text_col).join(texts.select("no", "signature"), "no")
    found = stored_once(_links_inside(compared), "links")
    classes = components(found.filter("linked_to is not null").select(
        F.col("linked_to").alias("a"), F.col("no").alias("b")))
    links = found.groupBy("no").agg(F.sum("links").alias("links"))
    result = texts.select("no", "key", "members").join(links, "no", "left").join(
        classes.withColumnRenamed("node", "no"), "no", "left").select(
        "key", F.coalesce("component", "no").alias("class"),
        (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return described.select("id", "print", "key"), stored_once(result, "classes")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` (smallest id of its class), ``n_links``.

    ``n_links`` counts the other members with the same words and the different texts whose
    similarity to this one reaches the threshold.
    """
    described, texts = _classified(documents, id_col, text_col)
    members = described.join(texts, "key", "left")
    first = members.filter("class is not null").groupBy("class").agg(F.min("id").alias("class_id"))
    return members.join(first, "class", "left").select(
        F.col("id").alias(id_col), F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first_of_each(documents: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Documents without those that another of their class stands for: the one with the smallest id.

    Documents without an id come after all others.  Of rows that repeat both id and text one stays.
    """
    described, texts = _classified(documents, id_col, text_col)
    members = described.join(texts.select("key", "class"), "key").withColumn(
        "order", F.struct(F.col("id").isNull().alias("no_id"), "id", "print"))
    first = members.groupBy("class").agg(F.min("order").alias("first"))
    # Rows that go, and rows of which one of several equal ones stays.
    marks = stored_once(members.join(first, "class").groupBy("id", "print").agg(
        F.max(F.col("order") != F.col("first")).alias("goes"), F.count("*").alias("n"))
        .filter("goes or n > 1").select(F.col("id").alias("_id"), F.col("print").alias("_print"), "goes"), "marks")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_print"))
    kept = documents.join(marks, same, "left_anti")
    repeated = marks.filter(~F.col("goes"))
    if repeated.isEmpty():
        return kept
    once = documents.join(repeated, same).dropDuplicates(["_id", "_print"]).select(*documents.columns)
    return kept.unionByName(once)
