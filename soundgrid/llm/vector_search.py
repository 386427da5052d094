"""Exact nearest vectors by inner product, pruned by segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.llm.vector_files import read_rows, same_size, stored_rows

SEGMENTS = (8, 32)
QUERIES = 256
NEAREST = "number long, query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int, *others: Column) -> DataFrame:
    """Keep (vec_id, v) and ``others``: every component x as floor(scale * x), a whole number held as double.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
    return kept.select(F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"), *others)


def _outline(x: np.ndarray, segments: int) -> np.ndarray:
    """Weighted segment means and deviations of each row.

    The squared distance of two outlines is a lower bound of that of the vectors, and an outline is as long as its
    vector; so the inner product of two outlines is an upper bound of the inner product of the vectors.
    """
    parts = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        parts += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(parts, axis=1)


def _best(queries: np.ndarray, x: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of queries and rows of ``x`` that may be among the ``k`` best of a query, and their inner products.

    The rows whose outlines are best give every query a score to reach. From coarse to fine, outlines then leave out rows
    that cannot reach it, and exact products decide.
    """
    slack = 1e-9 * np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(x, axis=1))
    outlines = [(_outline(queries, s), _outline(x, s)) for s in SEGMENTS]
    q, c = np.arange(len(queries)), np.arange(len(x))
    least = np.full(len(queries), -np.inf)
    if len(x) > 4 * k:
        guess = np.where(allowed, outlines[-1][0] @ outlines[-1][1].T, -np.inf)
        first = np.argpartition(-guess, 2 * k, axis=1)[:, : 2 * k]
        tried = np.where(np.take_along_axis(allowed, first, axis=1), np.einsum("qd,qkd->qk", queries, x[first]), -np.inf)
        least = -np.partition(-tried, k - 1, axis=1)[:, k - 1]
    open_ = allowed
    for of_queries, of_rows in outlines:
        open_ = open_ & (of_queries[q] @ of_rows[c].T + slack[np.ix_(q, c)] >= least[q, None])
        rows, columns = open_.any(axis=1), open_.any(axis=0)
        q, c, open_ = q[rows], c[columns], open_[rows][:, columns]
    # Whole numbers: the products are exact in any order of adding.
    scores = queries[q] @ x[c].T
    i, j = np.nonzero(open_ & (scores >= least[q, None]))
    return q[i], c[j], scores[i, j]


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row: query_id, rank from 1, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is the condition that picks the queries. Scores are exact whole
    numbers of the scaled and floored components (while below 2^53); ties go to the smaller vec_id. A vector is never
    its own neighbour, and only vectors of the same dimension are compared. Queries are stored in small files, which every
    task reads one after the other and compares with its own vectors.
    """
    whole = whole_vectors(vectors, scale)
    _, files = stored_rows(whole.where(is_query).withColumn("number", F.monotonically_increasing_id()))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in same_size(batch):
                ids = rows["vec_id"].to_numpy()
                for path in files:
                    for some, queries in read_rows(path, x.shape[1]):
                        own = some["vec_id"].to_numpy()
                        for i in range(0, len(own), QUERIES):
                            part = slice(i, i + QUERIES)
                            q, c, score = _best(queries[part], x, own[part, None] != ids, k)
                            # Of equal scores the smaller id comes first.
                            order = np.lexsort((ids[c], -score, q))
                            q, c, score = q[order], c[order], score[order]
                            kept = np.arange(len(q)) - np.searchsorted(q, q) < k
                            q = q[kept]
                            yield pa.record_batch({"number": some["number"].to_numpy()[part][q], "query_id": own[part][q], "vec_id": ids[c[kept]], "score": score[kept].astype(np.int64)})

    order = Window.partitionBy("query_id", "number").orderBy(F.desc("score"), "vec_id")
    found = whole.mapInArrow(nearest, NEAREST)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
