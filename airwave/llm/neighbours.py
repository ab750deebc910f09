"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives a vector a string of bits, one for each random plane it lies
above, and keeps the strings in a sorted array, where vectors that share a prefix
stand together.  A query descends to its longest matches; then all trees ascend
in step, one bit at a time, until the vectors under the shared prefixes are
``SHARE`` of those searched.  Exact distances decide among them.

All vectors are indexed, in blocks of at most about ``BLOCK_ROWS`` dealt out by a
hash of their id, and every query searches each block; a last step merges the
blocks' nearest.  Equal vectors of a block are searched once and then all
considered, so copies neither crowd out others nor get lost.

Defined results: vectors that are null, empty, all zero or hold null or
non-finite components take no part, neither as queries nor as candidates; ties
go to the smaller id; a query is only compared with vectors of its own length;
rows that repeat an id are candidates each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 32, 24
# Share of a block's distinct vectors whose distance is computed.  Vectors spread evenly over
# many dimensions have neighbours scarcely nearer than the rest and need a large share.
SHARE = 0.6
BLOCK_ROWS = 8192
QUERY_ROWS = 4096


def bit_strings(vectors: np.ndarray) -> np.ndarray:
    """One integer per vector and tree, whose bits run from the tree's first plane to its last."""
    planes = np.random.default_rng(3).normal(size=(vectors.shape[1], TREES * BITS))
    above = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return above @ (1 << np.arange(BITS - 1, -1, -1))


class Forest:
    def __init__(self, vectors: np.ndarray) -> None:
        strings = bit_strings(vectors)
        self.size = len(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.sorted = np.sort(strings, axis=0).T

    def ranges(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each prefix length's matches: (length, tree, query)."""
        starts = np.empty((BITS + 1, TREES, len(strings)), np.int64)
        ends = np.empty_like(starts)
        for length in range(BITS + 1):
            rest = BITS - length
            prefix = strings >> rest
            for tree in range(TREES):
                starts[length, tree] = np.searchsorted(self.sorted[tree], prefix[:, tree] << rest)
                ends[length, tree] = np.searchsorted(self.sorted[tree],
                                                     (prefix[:, tree] + 1) << rest)
        return starts, ends

    def candidates(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions of the vectors found for one query, given its ranges by length and tree."""
        wanted = min(self.size, max(64, int(np.ceil(SHARE * self.size))))
        length = int(np.flatnonzero((ends - starts).sum(1) >= wanted).max())
        found = np.zeros(self.size, bool)
        while True:
            for tree in range(TREES):
                found[self.order[tree, starts[length, tree]:ends[length, tree]]] = True
            if np.count_nonzero(found) >= wanted:
                return np.flatnonzero(found)
            length -= 1


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query: ``query_id``, ``vec_id``, ``score``."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        rows = rows.sort_values("id", kind="stable")
        ids = rows["id"].to_numpy()
        vectors, group = np.unique(np.stack(rows["vector"]).astype(float), axis=0,
                                   return_inverse=True)
        members = np.argsort(group.ravel(), kind="stable")
        first = np.searchsorted(group.ravel()[members], np.arange(len(vectors) + 1))
        forest = Forest(vectors)
        asked = np.stack(queries["vector"]).astype(float)
        starts, ends = forest.ranges(bit_strings(asked))
        for i, (own, vector) in enumerate(zip(queries["id"], asked)):
            near = forest.candidates(starts[..., i], ends[..., i])
            apart = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
            # One more than k: the nearest vector may be the query's own row.
            edge = np.partition(apart, min(k, len(apart) - 1))[min(k, len(apart) - 1)]
            close = np.flatnonzero(apart <= edge)
            taken = [members[first[g]:first[g + 1]][:k + 1] for g in near[close]]
            at = np.concatenate(taken)
            scores = np.repeat(apart[close], [len(t) for t in taken])
            other = ids[at] != own
            at, scores = at[other], scores[other]
            best = np.lexsort((ids[at], scores))[:k]
            out["query_id"] += [own] * len(best)
            out["vec_id"] += ids[at][best].tolist()
            out["score"] += scores[best].tolist()
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and Euclidean ``score`` of each query's nearest."""
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("length"), is_query.alias("asked"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
    blocks = max(1, -(-counts.rows // BLOCK_ROWS))
    parts = max(1, -(-counts.asked // QUERY_ROWS))
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, parts)]
    dealt = rows.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(blocks))
                        .cast("int").alias("block"), every[1].alias("part"))
    asked = rows.filter("asked").select(
        "id", "vector", "length", every[0].alias("block"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))
    keys = ["length", "block", "part"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
        lambda queries, block: search_block(queries, block, k),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
