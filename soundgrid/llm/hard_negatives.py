"""Hard negatives for contrastive training: rows of another label that are almost as near to an anchor as its own label.

Vectors are read by dimension, for each anchor in the order of its largest components. What the remaining dimensions can
still add lies between bounds from the least and greatest component of each, so rows that cannot be among the wanted ones
leave the scan early, and only those that stay to the end have an exact score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.llm.vector_files import read_rows, same_size, stored_rows
from soundgrid.llm.vector_search import whole_vectors

DIMENSIONS = 8


def scan(columns: np.ndarray, bounds: np.ndarray, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that are wanted, and their inner products with ``anchor``.

    ``columns`` has a row for each dimension, and ``bounds`` the least and greatest value of each. ``wanted`` tells by lower
    and upper bounds of the products which rows to keep; at the end both are exact.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    rest = np.sort(anchor[order] * bounds[:, order], axis=0)
    low, high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in rest)
    score = np.zeros(len(rows))
    for i in range(0, len(order), DIMENSIONS):
        some = order[i : i + DIMENSIONS]
        score += anchor[some] @ columns[some[:, None], rows]
        at = min(i + DIMENSIONS, len(order))
        kept = wanted(score + low[at], score + high[at])
        if not kept.all():
            rows, score = rows[kept], score[kept]
        if not len(rows):
            break
    return rows, score


def _at_least(lower: np.ndarray, k: int) -> float:
    """A score that the ``k`` best rows reach."""
    return np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf


def _best(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels, components by dimension and their bounds of some rows of one size."""
    for batch in batches:
        for rows, vectors in same_size(batch):
            columns = np.ascontiguousarray(vectors.T)
            yield rows["vec_id"].to_numpy(), rows["label"].to_numpy(), columns, np.stack([columns.min(axis=1), columns.max(axis=1)])


def _positives(rows: DataFrame, anchors: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of the same label for every anchor: anchor_id, place (from 1), positive_id, positive_score."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, columns, bounds in _slabs(batches):
            for path in anchors:
                out = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
                for some, vectors in read_rows(path, len(columns)):
                    for own, label, anchor in zip(some["vec_id"].to_pylist(), some["label"].to_pylist(), vectors, strict=True):
                        same = np.flatnonzero((labels == label) & (ids != own))
                        kept, score = scan(columns, bounds, anchor, same, lambda low, high: high >= _at_least(low, k))
                        best = _best(ids[kept], score, k)
                        out.append((np.full(len(best), own), ids[kept][best], score[best]))
                a, b, score = map(np.concatenate, zip(*out, strict=True))
                yield pa.record_batch({"anchor_id": a, "positive_id": b, "positive_score": score.astype(np.int64)})

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return rows.mapInArrow(found, "anchor_id long, positive_id long, positive_score long").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _negatives(rows: DataFrame, anchors: list[str], k: int, percent: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of other labels in the window below every positive of every anchor."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, columns, bounds in _slabs(batches):
            for path in anchors:
                out = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
                for some, vectors in read_rows(path, len(columns)):
                    for own, label, scores, anchor in zip(*(some[c].to_pylist() for c in ("vec_id", "label", "scores")), vectors, strict=True):
                        least, most = np.array(scores)[:, None] * np.array(percent)[:, None, None]

                        def wanted(low: np.ndarray, high: np.ndarray, least=least, most=most) -> np.ndarray:
                            kept = (100 * high >= least) & (100 * low <= most)
                            for window, sure in zip(kept, (100 * low >= least) & (100 * high <= most), strict=True):
                                window &= high >= _at_least(low[sure], k)
                            return kept.any(axis=0)

                        kept, score = scan(columns, bounds, anchor, np.flatnonzero((labels != label) & (ids != own)), wanted)
                        for place, inside in enumerate((100 * score >= least) & (100 * score <= most), 1):
                            some_ids, some_scores = ids[kept[inside]], score[inside]
                            best = _best(some_ids, some_scores, k)
                            out.append((np.full(len(best), own), np.full(len(best), place), some_ids[best], some_scores[best]))
                a, place, b, score = map(np.concatenate, zip(*out, strict=True))
                yield pa.record_batch({"anchor_id": a, "place": place, "negative_id": b, "negative_score": score.astype(np.int64)})

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return rows.mapInArrow(found, "anchor_id long, place long, negative_id long, negative_score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Rows of other labels whose score with an anchor is from 30 to 90 percent of that of a row of its own label.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors. Scores are inner products of the scaled and
    floored components, exact below 2^46. For each anchor and each of its ``positives`` best rows of the same label, returns the
    ``negatives`` best rows in the window: anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.
    Of equal scores the smaller vec_id comes first. Rows with a null id or label, or with a null, empty or non-finite vector
    take no part; rows are compared with those of the same number of components. Rows that repeat a vec_id are rows of their
    own, but no match for an anchor of that id, and an anchor counts once.
    """
    rows = whole_vectors(vectors.where("label is not null"), scale, F.col("label").cast("long").alias("label"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.label", "row.v")
    anchors, files = stored_rows(anchors)
    best = stored_rows(_positives(rows, files, positives))[0]
    scores = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("scores"))
    _, files = stored_rows(anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "v", "scores"))
    found = _negatives(rows, files, negatives, percent)
    return found.join(best, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
