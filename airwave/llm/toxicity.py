"""Score toxicity with a small convolutional text classifier trained in numpy.

A word's embedding is the sum of two hashed vectors, one of the whole word and
one of its stem (the first ``STEM`` letters), so inflected forms share what is
learned.  Filters over one, two and three neighbouring words are max-pooled over
the whole text and joined by a logistic layer.  Because pooling keeps one word group per filter, a long text is
judged by its worst passage, not by its average.

The network learns from every labelled text outside the held-out fold.  In each epoch
every task trains a copy on its own texts, and the copies' changes are averaged, so the
driver holds a network and counts but never the texts.

The threshold differs by language.  A text's language group is read from the
text itself, by its most frequent marker word, and its threshold is moved to 0.5
so that one cut suits every language.

Defined results: a null or empty text pools to zero and still gets a score;
repeated rows get equal scores; an empty table gives an empty result; without any
labelled row no text is toxic; other columns pass through.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airwave.llm.labelled import all_training_texts
from airwave.session import stored_once

BUCKETS, SIZE, STEM = 1 << 16, 4, 4
WIDTHS, FILTERS = (1, 2, 3), 6
EPOCHS, BATCH, RATE = 6, 32, 0.05
# A word seen in fewer training texts says nothing about other texts.
MIN_TEXTS = 4
CHUNK = 100_000
# Log odds are counted in steps of this size when thresholds are chosen.
ODDS_STEP = 0.001
WORDS = re.compile(r"[^\W\d_]+")
# Frequent function words of English, German, French and Spanish.
MARKERS = (("the", "and", "of"), ("der", "die", "und"), ("le", "les", "et"), ("el", "los", "que"))


class Buckets(dict):
    """Buckets of each word met: the whole word's, and from bit 32 on that of its stem."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        whole, stem = zlib.crc32(word.encode()), zlib.crc32(word[:STEM].encode())
        self[word] = both = whole % BUCKETS | (BUCKETS + stem % BUCKETS) << 32
        return both


_met = Buckets()
_marked = np.array([[_met[word] for word in group] for group in MARKERS])


def forget_words() -> None:
    """Free the buckets held by this process: a worker goes on to other work, which needs the memory.

    Tasks call this function and never name ``_met`` itself, since a task gets its own copy of such an object.
    """
    _met.clear()


def word_buckets(text: str | None) -> tuple[np.ndarray, int]:
    """Bucket pairs of the words of a whole text, and its language group."""
    words = WORDS.findall((text or "").lower())
    both = np.fromiter(map(_met.__getitem__, words), np.int64, len(words))
    counts = [sum(int((both == marker).sum()) for marker in group) for group in _marked]
    pairs = both.view(np.int32).reshape(-1, 2)
    return pairs, int(np.argmax(counts)) if any(counts) else len(MARKERS)


class Network(NamedTuple):
    table: np.ndarray       # one vector per bucket
    filters: list           # per width: (width x SIZE, FILTERS)
    bias: np.ndarray        # of the filters
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray  # per language group, as log odds

    def windows(self, pairs: np.ndarray, width: int) -> np.ndarray:
        vectors = self.table[pairs[:, 0]] + self.table[pairs[:, 1]]
        n = len(pairs) - width + 1
        return np.concatenate([vectors[k:k + n] for k in range(width)], 1)

    def pooled(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of each filter, not below zero, and where it stands (-1: nowhere)."""
        best, place = np.zeros(len(self.bias)), np.full(len(self.bias), -1)
        for start in range(0, len(pairs), CHUNK):
            part = pairs[start:start + CHUNK + max(WIDTHS) - 1]
            for k, width in enumerate(WIDTHS):
                if len(part) < width:
                    continue
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                answer = self.windows(part, width) @ self.filters[k] + self.bias[own]
                top = answer.argmax(0)
                value = answer[top, np.arange(FILTERS)]
                better = value > best[own]
                best[own] = np.where(better, value, best[own])
                place[own] = np.where(better, top + start, place[own])
        return best, place

    def score(self, pairs: np.ndarray, group: int) -> float:
        odds = self.pooled(pairs)[0] @ self.weights + self.offset - self.thresholds[group]
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


    def flat(self) -> np.ndarray:
        """All that training changes, in rows of ``SIZE`` numbers; the embedding table comes first."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.bias, self.weights, [self.offset]])
        return np.concatenate([self.table, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])

    def moved(self, rows: np.ndarray, change: np.ndarray) -> Network:
        """A network with ``change`` added to the given rows of ``flat``."""
        flat = self.flat()
        flat[rows] += change
        rest = flat[len(self.table):].ravel()
        filters = []
        for old in self.filters:
            filters.append(rest[:old.size].reshape(old.shape).astype(np.float32))
            rest = rest[old.size:]
        n = len(self.bias)
        return self._replace(table=flat[:len(self.table)].astype(np.float32), filters=filters,
                             bias=rest[:n].astype(np.float32), weights=rest[n:2 * n].copy(), offset=float(rest[2 * n]))


def _start(seen: np.ndarray, n: np.ndarray) -> Network:
    """A network whose first embedding dimension is each bucket's log odds in the training texts.

    ``seen`` holds how many texts of either label have each bucket, ``n`` how many texts there are.
    """
    odds = np.log((seen[1] + 0.1) / (n[1] + 0.2)) - np.log((seen[0] + 0.1) / (n[0] + 0.2))
    odds *= seen.sum(0) / (seen.sum(0) + MIN_TEXTS)
    draw = np.random.default_rng(7)
    table = draw.normal(0, 0.05, (2 * BUCKETS, SIZE)).astype(np.float32)
    table[:, 0] = np.clip(odds, -3, 5) / 2
    table[seen.sum(0) < MIN_TEXTS] = 0
    filters = [draw.normal(0, 0.1, (width * SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for width, weights in zip(WIDTHS, filters):
        weights[0::SIZE] += 1 / width
    return Network(table, filters, np.full(len(WIDTHS) * FILTERS, -1.0, np.float32),
                   np.full(len(WIDTHS) * FILTERS, 0.1), -2.0 if n[1] else -10.0, np.zeros(len(MARKERS) + 1))


def descend(net: Network, texts: list[np.ndarray], labels: np.ndarray, rate: float, toxic_weight: float) -> Network:
    """One pass of gradient descent; the gradient of a pooled filter reaches only its best window."""
    net = net.moved(np.zeros(0, int), np.zeros((0, SIZE)))     # a copy of its own
    known = np.abs(net.table).sum(1) > 0
    offset = net.offset
    for rows in np.array_split(np.arange(len(labels)), max(1, len(labels) // BATCH)):
        change = np.zeros(len(net.weights) + 1)
        for i in rows:
            pool, place = net.pooled(texts[i])
            odds = np.clip(pool @ net.weights + offset, -30, 30)
            error = (toxic_weight if labels[i] else 1.0) * (labels[i] - 1 / (1 + np.exp(-odds))) * rate
            change += np.append(pool, 1.0) * error
            for f in np.flatnonzero(place >= 0):
                k, column = divmod(f, FILTERS)
                pairs = texts[i][place[f]:place[f] + WIDTHS[k]]
                window = (net.table[pairs[:, 0]] + net.table[pairs[:, 1]]).ravel()
                step = error * net.weights[f]
                back = (step * net.filters[k][:, column]).reshape(-1, SIZE)
                net.filters[k][:, column] += 0.1 * step * window
                net.bias[f] += 0.1 * step
                for half in (0, 1):
                    np.add.at(net.table, pairs[:, half], back * known[pairs[:, half], None])
        net.weights[:] += change[:-1] / max(1, len(rows))
        offset += change[-1] / max(1, len(rows))
    return net._replace(offset=float(offset))


def _threshold(odds: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """Middle of the gap beside the cut with the best F1; ``toxic`` of ``texts`` texts have each of the odds."""
    order = np.argsort(-odds)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    best = int(f1.argmax())
    return float(odds[order[best:best + 2]].mean())


def _pairs(column: pa.Array) -> list[np.ndarray]:
    """Bucket pairs as they were stored, in two bytes each."""
    return [np.frombuffer(p, "<u2").reshape(-1, 2) + np.array([0, BUCKETS], np.int32) for p in column.to_pylist()]


def _training_words(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """``pairs``, ``language`` and ``label`` of every training text."""
    def batches(frames):
        for batch in frames:
            made = [word_buckets(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.astype("<u2").tobytes() for p, _ in made], pa.binary()),
                 pa.array([g for _, g in made], pa.int32()), batch.column("label")],
                ["pairs", "language", "label"])
        forget_words()

    return all_training_texts(documents, labels, label_col).mapInArrow(
        batches, "pairs binary, language int, label int")


def _texts_with_bucket(words: DataFrame) -> np.ndarray:
    """How many texts of either label have each bucket."""
    def batches(frames):
        seen = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in frames:
            for pairs, label in zip(_pairs(batch.column("pairs")), batch.column("label").to_pylist()):
                seen[label, np.unique(pairs)] += 1
        label, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(seen[label, bucket])],
                                         ["label", "bucket", "n"])

    found = words.mapInArrow(batches, "label long, bucket long, n long").groupBy("label", "bucket") \
        .agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((2, 2 * BUCKETS))
    seen[found["label"].to_numpy(int), found["bucket"].to_numpy(int)] = found["n"]
    return seen


def _epoch(words: DataFrame, net: Network, rate: float, toxic_weight: float) -> Network:
    """Every task trains a copy on its own texts; a number changes by the mean over the copies that changed it."""
    shared = words.sparkSession.sparkContext.broadcast(net)
    values = [f"v{k}" for k in range(SIZE)]

    def batches(frames):
        copy = shared.value
        for batch in frames:
            copy = descend(copy, _pairs(batch.column("pairs")), batch.column("label").to_numpy(), rate, toxic_weight)
        change = copy.flat() - shared.value.flat()
        rows = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(change[rows, k].astype(float)) for k in range(SIZE))],
                                         ["row", *values])

    changes = words.mapInArrow(batches, "row long, " + ", ".join(f"{v} double" for v in values)) \
        .groupBy("row").agg(*[F.avg(v).alias(v) for v in values]).toPandas()
    return net.moved(changes["row"].to_numpy(int), changes[values].to_numpy(float))


def _thresholds(words: DataFrame, net: Network) -> np.ndarray:
    """The threshold of each language group with at least ten toxic texts, else zero."""
    shared = words.sparkSession.sparkContext.broadcast(net)

    def batches(frames):
        for batch in frames:
            odds = [shared.value.pooled(p)[0] @ shared.value.weights + shared.value.offset
                    for p in _pairs(batch.column("pairs"))]
            steps = np.round(np.clip(np.array(odds, float), -30, 30) / ODDS_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("language"), pa.array(steps), batch.column("label")],
                                             ["language", "step", "label"])

    found = words.mapInArrow(batches, "language int, step long, label int").groupBy("language", "step") \
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).toPandas()
    thresholds = np.zeros(len(MARKERS) + 1)
    for group, own in found.groupby("language"):
        if own["toxic"].sum() >= 10:
            thresholds[group] = _threshold(own["step"].to_numpy() * ODDS_STEP, own["toxic"].to_numpy(),
                                           own["texts"].to_numpy())
    return thresholds


def train(documents: DataFrame, labels: DataFrame, label_col: str = "toxic") -> Network:
    """Fit a network to every labelled document outside the held-out fold."""
    words = stored_once(_training_words(documents, labels, label_col), "training-words")
    counts = {row["label"]: row["count"] for row in words.groupBy("label").count().collect()}
    n = np.array([counts.get(0, 0), counts.get(1, 0)])
    net = _start(_texts_with_bucket(words), n)
    if not n[1]:
        return net
    for epoch in range(EPOCHS):
        net = _epoch(words, net, RATE / (1 + epoch / 4), min(5.0, n[0] / n[1]) ** 0.5)
    return net._replace(thresholds=_thresholds(words, net))


def score(documents: DataFrame, network: Network, text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """Add ``score_col``: how likely each whole text is toxic, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def batches(frames):
        for batch in frames:
            values = [shared.value.score(*word_buckets(t.as_py())) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             [*batch.schema.names, score_col])
        forget_words()

    kept = documents.drop(score_col)
    return kept.mapInArrow(batches, T.StructType([*kept.schema.fields,
                                                  T.StructField(score_col, T.DoubleType())]))


def drop_toxic(documents: DataFrame, network: Network, text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """The documents whose text scores below ``threshold``, with their own columns."""
    return score(documents, network, text_col, "_toxicity") \
        .filter(f"_toxicity < {threshold}").drop("_toxicity")
