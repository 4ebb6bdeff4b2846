"""Nearest vectors by inner product, through the order in which they see a few pivots.

Vectors near each other see the pivots in a similar order. The index keeps a
file per pivot with the place that the pivot takes in each vector's order.
A query reads the files of its own nearest pivots only and adds up how far
the places differ from its own (the footrule distance); the vectors with the
smallest sums are compared with the query itself.

Vectors are dealt into blocks of bounded size, each with its own files, and
queries into groups; each task answers one group from one block. Every block
reranks the same number of vectors, so more data does not lower the recall.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.tables import stored

PIVOTS = 512
#: Vectors from which the pivots are taken, a bound on what the driver holds.
PIVOT_SAMPLE = 4096
#: Pivots are less similar to each other than this.
PIVOT_COSINE = 0.8
#: Pivot files that a query reads.
FILES_READ = 64
#: Vectors that a query is compared with in each block.
RERANKED = 1024
BLOCK, QUERY_GROUP = 16_384, 8192


def spread(sample: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` rows of unit vectors that are not nearly equal to an earlier one.

    Many near copies of one vector would otherwise be as many pivots that tell nothing apart.
    """
    chosen = []
    left = np.arange(len(sample))
    while len(left) and len(chosen) < count:
        chosen.append(left[0])
        left = left[sample[left] @ sample[left[0]] < PIVOT_COSINE]
    return sample[chosen]


def vectors_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in double precision, ascending by id; of rows that share an id the smallest vector counts."""
    flat = pc.list_flatten(table.column("vector")).to_numpy().astype(np.float64)
    rows = flat.reshape(table.num_rows, -1) + 0.0  # there is no negative zero after this
    ids = table.column("id").to_numpy()
    order = np.lexsort((*rows.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    ids, rows = ids[order], rows[order]
    first = np.r_[True, ids[1:] != ids[:-1]]
    return ids[first], rows[first]


class PermutationIndex:
    """The pivot files of one block of vectors. Equal vectors have one entry, which lists their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int) -> None:
        self.pivots, self.k = pivots, k
        whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))[:, 0]
        _, first, entry = np.unique(whole, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        order = np.argsort(entry, kind="stable")
        self.ids, self.start = ids[order], np.searchsorted(entry[order], np.arange(len(first) + 1))
        self.files = np.empty((len(pivots), len(first)), np.int16)
        for at in range(0, len(first), 1024):
            seen = np.argsort(-(self.vectors[at : at + 1024] @ pivots.T), axis=1, kind="stable")
            places = np.empty_like(seen)
            np.put_along_axis(places, seen, np.arange(len(pivots))[None, :], axis=1)
            self.files[:, at : at + 1024] = places.T

    def candidates(self, query: np.ndarray, files_read: int, count: int) -> np.ndarray:
        """Entries with the smallest footrule distance over the query's nearest pivots."""
        if len(self.vectors) <= count:
            return np.arange(len(self.vectors))
        apart, step = np.zeros(len(self.vectors), np.int32), np.empty(len(self.vectors), np.int16)
        for place, pivot in enumerate(np.argsort(-(self.pivots @ query), kind="stable")[:files_read]):
            np.subtract(self.files[pivot], np.int16(place), out=step)
            apart += np.abs(step, out=step)
        return np.argpartition(apart, count - 1)[:count]

    def search(self, query_id: int, query: np.ndarray, files_read: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k nearest vectors found, the query's own row left out."""
        entries = self.candidates(query, files_read, count)
        score = (self.vectors[entries] * query).sum(axis=1)
        if len(entries) > self.k + 1:  # at most one of them is the query alone
            least = np.partition(score, -self.k - 1)[-self.k - 1]
            entries, score = entries[score >= least], score[score >= least]
        # No more than k copies of a vector, besides the query, can be among the k nearest.
        ends = np.minimum(self.start[entries + 1], self.start[entries] + self.k + 1)
        ids = np.concatenate([self.ids[a:b] for a, b in zip(self.start[entries], ends, strict=True)])
        score = np.repeat(score, ends - self.start[entries])
        other = ids != query_id
        ids, score = ids[other], score[other]
        best = np.lexsort((ids, -score))[: self.k]
        return ids[best], score[best]


def _search_rows(pivots: np.ndarray, k: int, files_read: int, reranked: int) -> Callable:
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if vectors.num_rows and queries.num_rows:
            block = PermutationIndex(*vectors_of(vectors), pivots, k)
            found = [(i, *block.search(i, query, files_read, reranked)) for i, query in zip(*vectors_of(queries), strict=True)]
        return pa.table(
            {
                "query_id": np.repeat(np.array([i for i, _, _ in found], np.int64), [len(ids) for _, ids, _ in found]),
                "vec_id": np.concatenate([np.zeros(0, np.int64), *[ids for _, ids, _ in found]]),
                "score": np.concatenate([np.zeros(0), *[score for _, _, score in found]]),
            }
        )

    return run


def _nearest_of_size(vectors: DataFrame, rows: int, queries: int, k: int, files_read: int, reranked: int) -> DataFrame:
    """query_id, vec_id and score of the k nearest in every block, for vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    sample = np.stack(sample.column("vector").to_numpy()).astype(np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    pivots = spread(sample, PIVOTS)

    blocks, groups = -(-rows // BLOCK), -(-queries // QUERY_GROUP)
    own_block, own_group = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, groups))
    each = vectors.select("id", "vector", own_block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = vectors.where("is_query").select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), own_group.alias("group"))
    pairs = each.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
    return pairs.applyInArrow(_search_rows(pivots, k, files_read, reranked), "query_id long, vec_id long, score double")


def nearest(
    embeddings: DataFrame, is_query: Column, k: int = 20, files_read: int = FILES_READ, reranked: int = RERANKED
) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` picks: query_id, rank from 1, vec_id, score.

    Nearest is the largest inner product, ties go to the smaller vec_id.
    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without vec_id, take no part. Vectors of different lengths are
    not compared. Rows that share a vec_id count as one, with the smallest of
    their vectors. A query with fewer than k others gets them all.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    found = None
    for size, n, queries in rows.groupBy(F.size("vector")).agg(F.count("*"), F.count_if("is_query")).collect():
        if queries:
            part = _nearest_of_size(rows.where(F.size("vector") == size), n, queries, k, files_read, reranked)
            found = part if found is None else found.union(part)
    if found is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = stored(found, "nearest-per-block").withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
