"""Nearest neighbours by counting collisions in sorted projections.

Every vector is projected onto a few random lines, and each line keeps its
values sorted.  A query opens a window around its own value on every line.  A
vector collides with the query on the lines where it is inside the window, and
one with enough collisions is verified by its true distance.  The windows grow,
as if all values were hashed anew with wider buckets, until enough verified
neighbours lie within the current radius.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Random lines, and collisions that a vector needs to be verified.
LINES, COLLISIONS = 64, 44
#: Width of a window at radius 1, and the growth of the radius from one step to the next.
WIDTH, GROWTH = 2.72, 1.2
#: Vectors that are indexed together, and queries that are searched together, about.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


class ProjectionIndex:
    """Sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES):
        self.ids, self.vectors = ids, vectors
        self._lines = np.random.default_rng(7).standard_normal((vectors.shape[1], lines))
        values = vectors @ self._lines
        self._order = np.argsort(values, axis=0, kind="stable").T.astype(np.int32).copy()
        self._sorted = np.sort(values, axis=0).T.copy()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` ids and distances, nearest first, ties to the smaller id; the query's own id is left out."""
        at = query @ self._lines
        low = np.array([np.searchsorted(s, v) for s, v in zip(self._sorted, at)])
        high = low.copy()
        hits = np.zeros(len(self.ids), np.int64)
        away = np.full(len(self.ids), np.inf)  # distances of verified vectors
        done = self.ids == query_id
        radius = 0.1 * max(float(np.linalg.norm(query)), 1e-12)
        while not done.all():
            new = []
            for j, (values, order) in enumerate(zip(self._sorted, self._order)):
                a = np.searchsorted(values, at[j] - radius * WIDTH / 2)
                b = np.searchsorted(values, at[j] + radius * WIDTH / 2, side="right")
                new += [order[a:low[j]], order[high[j]:b]]
                low[j], high[j] = min(a, low[j]), max(b, high[j])
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            found = np.flatnonzero((hits >= COLLISIONS) & ~done)
            away[found] = np.sqrt(((self.vectors[found] - query) ** 2).sum(1))
            done[found] = True
            if (away <= radius).sum() >= k:
                break
            radius *= GROWTH
        best = np.lexsort((self.ids, away))[:k]
        best = best[np.isfinite(away[best])]
        return self.ids[best], away[best]


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(df: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 10,
            block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each row of ``queries``, by Euclidean distance.

    Columns: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the
    distance in double precision).  Both tables name id and vector alike; a
    row is no neighbour of its own id.  Null and zero vectors and those with a
    null or non-finite component take no part; vectors of another length than
    the query's are not compared.  Every block of vectors is indexed and meets
    every block of queries; each pair returns at most ``k`` rows for a query.
    """
    def rows(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
            _usable(F.col("vector"))).withColumn("size", F.size("vector"))

    vectors, asked = rows(df), rows(queries)
    n_vectors = max(1, -(-vectors.count() // block_vectors))
    n_queries = max(1, -(-asked.count() // block_queries))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    vectors = vectors.withColumn("v", own(n_vectors)).withColumn("q", every(n_queries))
    asked = asked.withColumn("q", own(n_queries)).withColumn("v", every(n_vectors))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(wanted):
            index = ProjectionIndex(block["id"].to_numpy(), np.stack(block["vector"].to_list()))
            for query_id, vector in zip(wanted["id"].tolist(), wanted["vector"]):
                ids, away = index.search(query_id, np.asarray(vector), k)
                out.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": away}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    key = ["v", "q", "size"]
    found = vectors.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
