"""Near duplicates by SimHash fingerprints, found in a grid of bit counts.

A fingerprint of 64 bits is cut into two halves and each half into segments of two bits, which are represented by how many
of their bits are set. Fingerprints that differ in at most four bits differ in two or fewer bits in the left half, or in
one or none in the right half, and the counts of that half then lie as close in Manhattan distance. So each fingerprint
goes to the cells of the grid around its counts, in which such neighbours meet, and the bits themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.llm.arrays import blanks, mixed, slices, text_bytes
from soundgrid.llm.groups import STARS, connected, roots
from soundgrid.session import materialize

SEED = 42
MOST_BITS = 4
NEXT = 64
BLOCK = 1 << 21

_PAIRS = np.uint64(0x55555555)
_ONE_IN_32 = np.uint64(0x0000000100000001)


def _shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every n-gram of words, joined by single spaces, and the number of n-grams of each row."""
    data, offsets = text_bytes(column)
    inside = ~blanks(data)
    first = inside & np.append(True, ~inside[:-1])[: len(data)]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside & np.append(~inside[1:], True)[: len(data)]
    last[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    ends = np.flatnonzero(last) + 1
    # One blank stays before each word but the first of a text.
    kept = inside.copy()
    apart = starts[~np.isin(starts, edges)] - 1
    kept[apart] = True
    place = np.cumsum(kept)
    plain = np.where(inside, data, 0x20).astype(np.uint8)[kept].tobytes().lower()
    before = np.searchsorted(starts, offsets)
    count = np.diff(before)
    grams = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    begin = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams - before[:-1], grams)
    end = np.minimum(begin + words, np.repeat(before[1:], grams)) - 1
    spans = zip((place[starts[begin]] - 1).tolist(), place[ends[end] - 1].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(plain[a:b], SEED) for a, b in spans), np.uint64, len(begin)), grams


def fingerprints(column: pa.Array, words: int = 4) -> np.ndarray:
    """The fingerprint of every text: a bit is set if it is set in over half the hashes of its n-grams.

    Words are split at blanks, with a-z for A-Z; repeated n-grams count as often as they occur. A text with fewer words has
    all of them as its only n-gram; without words, no bit is set.
    """
    hashes, grams = _shingle_hashes(column, words)
    full = np.flatnonzero(grams)
    begins = (np.cumsum(grams) - grams)[full]
    found = np.zeros(len(grams), np.uint64)
    if len(full):
        for k in range(32):
            set_ = np.add.reduceat((hashes >> np.uint64(k)) & _ONE_IN_32, begins)
            for count, bit in ((set_ & np.uint64(0xFFFFFFFF), k), (set_ >> np.uint64(32), k + 32)):
                found[full] |= (2 * count.astype(np.int64) > grams[full]).astype(np.uint64) << np.uint64(bit)
    return found


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells in which fingerprints with at most four different bits meet, and the number of the fingerprint in each.

    In the left half, the counts of two neighbours are two steps apart at most, so they meet one step from both. In the right
    half one step is left, which one of the two takes upwards.
    """
    cells, of = [], []
    every = np.arange(len(prints))
    for half, down in ((prints >> np.uint64(32), True), (prints & np.uint64(0xFFFFFFFF), False)):
        counts = half - ((half >> np.uint64(1)) & _PAIRS)  # in each segment of two bits, how many are set
        mark = np.uint64(down) << np.uint64(32)
        cells.append(counts | mark), of.append(every)
        for segment in range(0, 32, 2):
            step, value = np.uint64(1 << segment), (counts >> np.uint64(segment)) & np.uint64(3)
            up = np.flatnonzero(value < 2)
            cells.append((counts[up] + step) | mark), of.append(up)
            if down:
                low = np.flatnonzero(value > 0)
                cells.append((counts[low] - step) | mark), of.append(low)
    return np.concatenate(cells), np.concatenate(of)


def linked_in_cells(cells: np.ndarray, prints: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of the same cell with at most ``most`` different bits.

    Of a group of copies, neighbours in the order of their bits are compared first. What these connect is not compared again.
    """
    order = np.lexsort((prints, cells))
    cells, prints = cells[order], prints[order]
    known, at = np.unique(prints, return_inverse=True)
    links = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    left = np.arange(len(cells))
    for ahead in range(1, NEXT + 1):
        left = left[: np.searchsorted(left, len(cells) - ahead)]
        left = left[cells[left] == cells[left + ahead]]
        if not len(left):
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + ahead]) <= most]
        links.append((at[near], at[near + ahead]))
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    root = roots(a, b, len(known))
    begins = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    sizes = np.diff(np.append(begins, len(cells)))
    for begin, size in zip(begins[sizes > NEXT + 1].tolist(), sizes[sizes > NEXT + 1].tolist(), strict=True):
        members = at[begin : begin + size]
        groups, n = np.unique(root[members], return_counts=True)
        others = np.flatnonzero(root[members] != groups[n.argmax()])
        step = max(1, BLOCK // size)
        for i in range(0, len(others), step):
            some = members[others[i : i + step]]
            x, y = np.nonzero(np.bitwise_count(known[some][:, None] ^ known[members]) <= most)
            new = root[some[x]] != root[members[y]]
            if new.any():
                more = roots(root[some[x[new]]], root[members[y[new]]], len(known))
                root = more[root]
    linked = root != np.arange(len(known))
    return known[linked], known[root[linked]]


def _links(prints: DataFrame) -> DataFrame:
    """Pairs that connect all different fingerprints which are near each other."""
    shards = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            cells, of = grid_cells(own)
            shard = (mixed(cells) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            cells, of, shard = cells[order], of[order], shard[order]
            edges = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)])
            parts = list(zip(edges, np.append(edges[1:], len(shard)), strict=True))
            yield pa.record_batch({
                "shard": shard[edges], "cells": pa.array([cells[a:b].tobytes() for a, b in parts], pa.binary()),
                "prints": pa.array([own[of[a:b]].tobytes() for a, b in parts], pa.binary()),
            })

    def met(table: pa.Table) -> pa.Table:
        cells, prints = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint64) for c in ("cells", "prints"))
        node, root = linked_in_cells(cells, prints)
        return pa.table({"node": node.view(np.int64), "root": root.view(np.int64)})

    return prints.mapInArrow(dealt, "shard int, cells binary, prints binary").groupBy("shard").applyInArrow(met, STARS)


def near_duplicates(documents: DataFrame, words: int = 4) -> DataFrame:
    """Groups of texts whose fingerprints differ in at most four bits: doc_id, fingerprint, component_id.

    ``documents`` has doc_id and text. fingerprint has 16 hexadecimal digits; component_id is the smallest doc_id that can be
    reached over such pairs. Null texts and those without words have the fingerprint 0 and are linked like any other. Rows
    without doc_id are kept; they connect others, and their component_id is null where their group has no doc_id.
    """

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"doc_id": part["doc_id"], "print": fingerprints(part["text"], words).view(np.int64)})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = materialize(texts.mapInArrow(marked, "doc_id long, print long"))
    # Equal fingerprints are one for all further steps.
    different = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    near = connected(_links(different.select("print")))
    of = different.join(near, F.col("print") == F.col("id"), "left").select("print", F.coalesce("component", "print").alias("group"), "least")
    of = of.select("print", "group").join(of.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("print", "component_id")
    return prints.join(of, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
