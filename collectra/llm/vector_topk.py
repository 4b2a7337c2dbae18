"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors are dealt into blocks. In a block every dimension has a list of the
vectors sorted by that component. A query walks down the lists of all its
dimensions at once, from the end that suits the sign of its own component,
and scores each vector it meets. No vector further down can score more than
the components at the current depth allow; the walk stops when that bound is
below the k-th best score. The best of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectra.session import checkpointed

VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
FIRST_DEPTH = 64


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or holds null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


class SortedLists:
    """One block of vectors with its sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.largest = float(np.abs(self.vectors).max(initial=0))
        # Products of floating-point numbers are faster, and exact while sums stay below 2 ** 53.
        self.as_float = self.vectors.astype(np.float64)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(query).sum()) < 2**53:
            return (self.as_float[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to the smaller id."""
        high, low, count = np.flatnonzero(query > 0), np.flatnonzero(query < 0), len(self.ids)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        met = self.ids == query_id
        walked, depth = 0, FIRST_DEPTH
        while not met.all():
            depth = min(depth, count) if len(high) + len(low) else count
            here = np.full(count, depth == count)
            here[self.rising[high, count - depth:count - walked]] = True
            here[self.rising[low, walked:depth]] = True
            new = np.flatnonzero(here & ~met)
            met[new] = True
            gained = self.scores(new, query)
            least = scores[-1] if len(rows) == k else np.partition(gained, -k)[-k] if len(gained) > k else gained.min(initial=0)
            good = gained >= least
            rows, scores = np.concatenate([rows, new[good]]), np.concatenate([scores, gained[good]])
            top = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
            # No vector further down any list has larger components for this query than those at this depth.
            bound = (self.vectors[self.rising[high, count - depth], high] * query[high]).sum()
            bound += (self.vectors[self.rising[low, depth - 1], low] * query[low]).sum()
            if len(rows) == k and scores[-1] > bound:
                break
            walked, depth = depth, depth * 2
        return self.ids[rows], scores


def _search_block(k: int):
    def search(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            lists = SortedLists(vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(np.int64))
            for query_id, query in zip(queries["id"], queries["vector"]):
                ids, scores = lists.best(query_id, np.asarray(query, dtype=np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs hold whole-number vectors; the score is their inner product,
    exact while it fits 64 bits. A query never finds a vector of its own id;
    fewer than ``k`` others are all returned. Null vectors take no part, and
    vectors meet only queries of their own length. Rows that repeat an id
    count once, with the smallest of their vectors; those without an id don't
    count.

    A task holds one block of vectors and one of queries, whatever the
    size of the tables.
    """
    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
            "id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
        return checkpointed(rows.withColumn("dims", F.size("vector")))

    vectors, queries = prepared(vectors), prepared(queries)
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = ["dims", "query_block", "vector_block"]
    met = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys).cogroup(
        dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys))
    found = met.applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
