"""Connected groups of linked ids, joined within tasks first and between them by few shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.session import materialize

STARS = "node long, root long"
MERGED_ROWS = 1 << 20


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that each of 0 to n - 1 reaches over the links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as those between ``a`` and ``b``: each id but the smallest of a group, and that one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = roots(at[: len(a)], at[len(a) :], len(nodes))
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each id of the links in one partition, with the smallest id that it reaches there."""
    held, waiting = (np.empty(0, np.int64), np.empty(0, np.int64)), []
    for batch in batches:
        waiting.append(tuple(column.to_numpy() for column in batch.columns))
        if sum(len(a) for a, _ in waiting) > max(MERGED_ROWS, len(held[0])):
            held, waiting = stars(*map(np.concatenate, zip(held, *waiting, strict=True))), []
    node, root = stars(*map(np.concatenate, zip(held, *waiting, strict=True)))
    yield pa.record_batch({"node": node, "root": root})


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component. ``links`` holds two ids a row, in any order.

    Every task replaces its links by one for each id, so that a group of copies sends rows in proportion to its size. Ids
    that are linked to nothing else, or only to themselves, are left out.
    """
    pair = links.toDF("node", "root")
    found, before = pair.where("node <> root").mapInArrow(_joined, STARS), None
    while True:
        met = materialize(found.repartition("node").mapInArrow(_joined, STARS))
        # Links that stay the same connect each id with the smallest of its group.
        now = met.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        next_ = met.groupBy("node").agg(F.min("root").alias("next")).withColumnRenamed("node", "root")
        ahead = met.join(next_, "root", "left")
        # An id with several smallest ones keeps all of them, for these belong together as well.
        found = ahead.select("node", F.coalesce("next", "root").alias("root")).union(ahead.where("next is not null").select("root", "next"))
    return met.select(F.col("node").alias("id"), F.col("root").alias("component")).union(met.select("root", "root").distinct())
