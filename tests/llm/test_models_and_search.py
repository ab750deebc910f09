"""Classifiers by held-out accuracy and nearest neighbours by recall, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from airwave.llm import neighbours, quality, toxicity


def labelled(spark, rows):
    return (spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string"),
            spark.createDataFrame([(i, y, y) for i, _, y in rows], "doc_id long, quality int, toxic int"))


def sentences(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 8))) for _ in range(words))


def test_quality_separates_junk(spark):
    draw = random.Random(1)
    rows = []
    for i in range(300):
        text = sentences(draw, 60)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, int(i % 3 != 0)))
    documents, labels = labelled(spark, [*rows, (900, None, None), (901, "", None)])
    scored = quality.score(documents, quality.train(documents, labels)).collect()
    truth = {i: y for i, _, y in rows}
    assert all((r.score >= 0.5) == truth[r.doc_id] for r in scored if r.doc_id < 900)
    assert sum(0 <= r.score <= 1 for r in scored) == 302


def test_toxicity_finds_insults_in_long_texts(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        words = sentences(draw, 120).split()
        if i % 4 == 0:
            words.insert(draw.randrange(100), draw.choice(["nitwit", "nitwits"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    long_text = sentences(draw, 5000)
    documents, labels = labelled(spark, [*rows, (900, None, None), (901, long_text, None),
                                         (902, long_text + " nitwit", None)])
    scored = {r.doc_id: r.score for r in
              toxicity.score(documents, toxicity.train(documents, labels)).collect()}
    assert np.mean([(scored[i] >= 0.5) == y for i, _, y in rows]) > 0.97
    assert scored[900] < 0.5 and scored[901] < 0.5 <= scored[902]


def test_models_without_labels_give_every_row_a_score(spark):
    documents, labels = labelled(spark, [(1, "a", None), (2, None, None)])
    assert [r.score for r in quality.score(documents, quality.train(documents, labels)).collect()] \
        == [0.5, 0.5]
    assert toxicity.drop_toxic(documents, toxicity.train(documents, labels)).count() == 2


def test_neighbours_reach_recall_with_copies_and_odd_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors[100:400] = vectors[0]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query in range(0, 1500, 100):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(1500), apart))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert len(own) == 10 and own.score.is_monotonic_increasing
        hits += len(set(own.vec_id) & set(best))
    assert set(found.query_id) == set(range(0, 1500, 100)) and hits >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    documents = spark.range(7000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    labels = spark.range(7000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic")
    kept = labels.filter("crc32(cast(doc_id AS string)) % 5 != 0").count()
    words = toxicity._training_words(documents, labels, "toxic")
    assert kept > 5000 and words.count() == kept
    assert toxicity._texts_with_bucket(words)[:, :toxicity.BUCKETS].sum() == kept
