"""Score document quality with histogram gradient-boosted trees over text statistics.

Statistics are shares and averages of characters, words and lines, so texts of
any length compare.  Training cuts every statistic into at most ``BINS`` bins
and grows each tree level by level from gradient histograms.  All trees are
perfect binary trees of one depth, laid out in flat arrays: scoring steps a whole
batch of documents down a tree with one array lookup per level.

Defined results: a null or empty text has all statistics zero and still gets a
score; repeated rows get equal scores; an empty table gives an empty result;
without any labelled row every score is 0.5; other columns pass through.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from airwave.llm.labelled import training_texts

# Bound on the labelled rows that a model is fitted to.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, RIDGE = 80, 4, 64, 0.15, 2.0
LETTERS = re.compile(r"[^\W\d_]+")
_CLASS = np.full(256, 6)
for _name, _codes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 13, 32),
                                b".,;:'\"-?()", range(128, 256))):
    _CLASS[list(_codes)] = _name


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * 17
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(_CLASS, weights=counts, minlength=7) / len(raw)
    words, lines = text.split(), text.split("\n")
    letters = LETTERS.findall(text)
    n, distinct = max(len(words), 1), len(set(words))
    ends = sum(line.rstrip()[-1:] in (".", "!", "?") for line in lines)
    return [*kinds, np.log1p(len(raw)), np.log1p(len(words)), len(raw) / n, distinct / n,
            distinct / n ** 0.7, len(set(lines)) / len(lines), ends / len(lines),
            np.log1p(n / len(lines)), counts.max() / len(raw),
            sum(map(len, letters)) / max(len(letters), 1)]


class Trees(NamedTuple):
    """Perfect trees in flat arrays: node i of a level has its children at 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for 0/1 labels under the logistic loss."""
    inner = 2 ** DEPTH - 1
    if not len(labels):
        return Trees(0.0, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    width = rows.shape[1]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], 1)
    flat = binned + np.arange(width) * BINS
    share = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(labels), start)
    features, cuts, leaves = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            where = ((node - first)[:, None] * width * BINS + flat).ravel()
            g, h = (np.bincount(where, np.repeat(x, width), nodes * width * BINS)
                    .reshape(nodes, width, BINS).cumsum(2) for x in (slope, curve))
            gain = g ** 2 / (h + RIDGE) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + RIDGE)
            best = gain.reshape(nodes, -1).argmax(1)
            for i, (column, at) in enumerate(zip(*np.divmod(best, BINS))):
                if at < len(edges[column]):
                    feature[first + i], cut[first + i] = column, edges[column][at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf = RATE * g / (h + RIDGE)
        total += leaf[node - inner]
        features.append(feature), cuts.append(cut), leaves.append(leaf)
    return Trees(start, np.array(features), np.array(cuts), np.array(leaves))


def train(documents: DataFrame, labels: DataFrame, label_col: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees fitted on the driver to the statistics of at most ``max_rows`` labelled documents."""
    sample = training_texts(documents, labels, label_col, max_rows)

    def batches(frames):
        for batch in frames:
            rows = [statistics(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column("label")],
                ["statistics", "label"])

    found = sample.mapInArrow(batches, "statistics array<double>, label int").toPandas()
    rows = np.array(found["statistics"].tolist(), float).reshape(len(found), len(statistics("")))
    return fit(rows, found["label"].to_numpy(float))


def score(documents: DataFrame, trees: Trees, text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """Replace ``text_col`` by ``score_col``: how likely the text is a good one, from 0 to 1."""
    def batches(frames):
        for batch in frames:
            rows = np.array([statistics(t.as_py()) for t in batch.column(text_col)], float)
            values = trees.scores(rows) if len(rows) else np.zeros(0)
            kept = batch.drop_columns([text_col])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(values, pa.float64())],
                                             [*kept.schema.names, score_col])

    source = documents.drop(score_col)
    fields = [f for f in source.schema.fields if f.name != text_col]
    return source.mapInArrow(batches, T.StructType([*fields, T.StructField(score_col, T.DoubleType())]))
