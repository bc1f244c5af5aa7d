"""Exact top-k inner-product search with an impact-ordered index.

The index lists, for every dimension, the vectors by their component in that dimension. Vectors
with the same component form a segment, and a segment adds the same amount to every score in it:
its impact, the query's component times theirs. A query takes the segments of all dimensions in
descending size of impact. What is left bounds how far any score can still move, so the search
stops as soon as all but a few vectors are proven to be out of the top k; those few are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

#: Sums of integers stay exact in double precision below this.
EXACT = 2**53
#: The range of a bigint.
LEAST, MOST = -(2**63), 2**63 - 1
#: Queries that are searched for together.
BATCH = 256


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; Python integers if their products outgrow double precision."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() ** 2 * scaled.shape[1] >= EXACT:
        return np.array([[int(x) for x in row] for row in scaled], dtype=object)
    return scaled.astype(np.int64)


class ImpactIndex:
    """Posting segments of a block of integer vectors, one row per vector."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.segments: list[tuple[int, int, np.ndarray]] = []
        if vectors.dtype != object:
            dims = vectors.shape[1]
            rows, at = np.nonzero(vectors)
            values = vectors[rows, at]
            # By descending size of the component, then by dimension and sign.
            key = (-np.abs(values) * dims + at) * 2 + (values < 0)
            order = np.argsort(key, kind="stable")
            starts = np.flatnonzero(np.diff(key[order], prepend=key.min(initial=0) - 1))
            first = order[starts]
            self.segments = list(zip(values[first].tolist(), at[first].tolist(), np.split(rows[order], starts[1:]), strict=True))

    def _left(self, queries: np.ndarray, impact: int) -> np.ndarray:
        """How much the components smaller than `impact` can add to or take from each score at most."""
        rest = np.where(np.abs(self.vectors) < impact, self.vectors, 0).astype(np.float64)
        return np.linalg.norm(rest, axis=1)[:, None] * np.linalg.norm(queries.astype(np.float64), axis=1) * (1 + 1e-6)

    def candidates(self, queries: np.ndarray, k: int, few: float = 0.02) -> list[np.ndarray]:
        """For each query the vectors that may be among its k best; all others are proven not to be.

        A proof is tried each time three quarters of the remaining postings are done, and always at the end.
        """
        size = len(self.vectors)
        if not self.segments or size <= k:
            return [np.arange(size)] * len(queries)
        impact = abs(self.segments[0][0])
        most = impact * int(np.abs(queries).sum(axis=1).max())
        weights = np.ascontiguousarray(queries.T, dtype=np.float32 if most < 2**24 else np.float64)
        scores = np.zeros((size, len(queries)), dtype=weights.dtype)
        remaining = sum(len(rows) for _, _, rows in self.segments)
        due = remaining / 4
        for value, dim, rows in [*self.segments, (0, 0, np.arange(0))]:
            if abs(value) < impact and (remaining <= due or not value):
                due = remaining / 4
                left = self._left(queries, abs(value) + 1).astype(weights.dtype)
                possible = scores + left >= np.partition(scores - left, size - k, axis=0)[size - k]
                if possible.sum() <= few * possible.size:
                    break
            impact = abs(value)
            scores[rows] = scores.take(rows, axis=0) + value * weights[dim]
            remaining -= len(rows)
        return [np.flatnonzero(p) for p in possible.T]

    def top(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of the k best vectors of each query, ties to the smaller id; `own` ids are left out."""
        repeats = int(np.unique(ids, return_counts=True)[1].max(initial=0))
        found = []
        for query, mine, rows in zip(queries, own, self.candidates(queries, k + repeats), strict=True):
            rows = rows[ids[rows] != mine]
            scores = self.vectors[rows] @ query
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((rows[best], scores[best]))
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def top_k(table: DataFrame, asks: str, k: int = 20, scale: int = 64, block: int = 16384, lot: int = 1024) -> DataFrame:
    """The k vectors with the highest integer inner product with each query vector.

    `table` needs vec_id and embedding; other columns are ignored. `asks` is an SQL condition on
    vec_id that picks the queries; every row is a candidate for each of them, except rows with the
    query's own vec_id. Components count as floor(scale * x). Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id, and a query with fewer than k candidates gets all.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do rows
    without a vec_id, and vectors of different lengths are not compared. A query row that occurs
    twice is answered once. A score beyond the range of a bigint becomes the nearest bigint.

    Vectors are dealt into blocks of about `block` rows, queries into lots of about `lot`, and each
    lot meets each block in a group of its own. A group sorts its block's postings anew, which
    takes as long as a few queries.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.select(F.col("vec_id").cast("bigint"), "embedding", F.size("embedding").alias("size"), F.xxhash64("embedding").alias("ask"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.col("size") > 0) & whole)
    asked = rows.where(asks).dropDuplicates(["vec_id", "ask"])
    blocks, lots = (max(1, -(-df.count() // n)) for df, n in ((rows, block), (asked, lot)))
    dealt = F.xxhash64("vec_id", "ask")
    stock = rows.select("*", F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(lots - 1))).alias("lot")).drop("ask")
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(dealt, F.lit(lots)).cast("int").alias("lot"))

    def search(asked: pa.Table, stock: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        if len(asked) and len(stock):
            both = quantised(np.vstack([_matrix(stock), _matrix(asked)]), scale)
            index, ids, own = ImpactIndex(both[: len(stock)]), stock["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            for at in range(0, len(asked), BATCH):
                some = slice(len(stock) + at, len(stock) + at + BATCH)
                best = index.top(both[some], own[at : at + BATCH], ids, k)
                found += [(np.full(len(r), at + i), ids[r], np.clip(s, LEAST, MOST).astype(np.int64)) for i, (r, s) in enumerate(best)]
        at, near, scores = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"query_id": asked["vec_id"].take(at), "ask": asked["ask"].take(at), "vec_id": near, "score": scores})

    by = ["size", "block", "lot"]
    found = asked.groupBy(*by).cogroup(stock.groupBy(*by)).applyInArrow(search, "query_id bigint, ask bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id", "ask").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
