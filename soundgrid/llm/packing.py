"""Packing of texts into training sequences of a fixed number of tokens.

Only the lengths matter for the packing, and there are at most as many different lengths as a sequence has tokens. So
the plan is made from the counts of lengths: a short list of blocks, each saying that so many pieces of one length, by
their number among the pieces of this length, go to so many consecutive sequences at one offset. Every piece then finds
its own place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.llm.byte_pairs import vocabulary
from soundgrid.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, vocabulary_file: str, size: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokens of every text and the id that ends it, cut into pieces of ``size`` where they are more.

    All pieces but the first of a text are full. Returns doc_id, piece (from 0), start, length and the CRC-32 of the ids
    as little-endian unsigned 32-bit numbers; with ``keep_ids`` also the ids. A null text is empty: one piece of one id.
    """
    source = documents.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = vocabulary(source.value).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            rows, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                data = memoryview(encode(text.as_py() or "") + end)
                first = (len(data) // 4 - 1) % size + 1
                edges = [0, *range(first, len(data) // 4 + 1, size)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data[4 * a : 4 * b])))
                    if keep_ids:
                        ids.append(np.frombuffer(data[4 * a : 4 * b], "<i4"))
            columns = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows, strict=True)), strict=True)) if rows else None
            if columns:
                made = {k: pa.array(v, pa.int32() if k == "piece" else pa.int64()) for k, v in columns.items()}
                yield pa.record_batch(made | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {}))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


class _Plan:
    """Blocks of a packing: (length, first number, how many, first sequence, offset)."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left, self.next, self.sequences = size, np.zeros(size + 1, np.int64), Counter(), 0
        for length, n in counts.items():
            self.left[length] = n
        self.blocks: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.blocks.append((length, self.next[length], n, sequence, offset))
        self.next[length] += n
        self.left[length] -= n

    def _single(self, gap: int, left: np.ndarray) -> tuple[int, ...]:
        return (gap,) if left[gap] else ()

    def _pair(self, gap: int, left: np.ndarray) -> tuple[int, ...]:
        """The pair with the longest piece whose lengths sum to ``gap``."""
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (left[a] > 0) & (left[gap - a] > (a == gap - a))
        return (int(a[i := int(fits.argmax())]), int(gap - a[i])) if fits.any() else ()

    def _triple(self, gap: int, left: np.ndarray) -> tuple[int, ...]:
        for a in range(gap - 2, (gap - 1) // 3, -1):
            if left[a]:
                left[a] -= 1
                pair = self._pair(gap - a, left)
                left[a] += 1
                if pair:
                    return (a, *pair)
        return ()

    def fill_exactly(self, least: int) -> None:
        """Complete lengths down to ``least``, longest first, by one to three pieces that fill the gap, as often as they last."""
        for length in range(self.size, least - 1, -1):
            while self.left[length]:
                left, gap = self.left.copy(), self.size - length
                left[length] -= 1
                group = (length,)
                if gap:
                    others = self._single(gap, left) or self._pair(gap, left) or self._triple(gap, left)
                    if not others:
                        break
                    group += others
                n = min(int(self.left[x]) // k for x, k in Counter(group).items())
                offset = 0
                for x in group:
                    self.place(x, n, self.sequences, offset)
                    offset += x
                self.sequences += n

    def fit_best(self) -> None:
        """Put what is left, longest first, into the open sequences with the smallest gap that holds it."""
        open_: dict[int, list[tuple[int, int]]] = {}
        for length in range(self.size, 0, -1):
            while self.left[length]:
                gap = min((g for g in open_ if g >= length), default=None)
                if gap is None:
                    fits = self.size // length
                    n = max(1, int(self.left[length]) // fits)
                    gap, start = self.size, self.sequences
                    self.sequences += n
                else:
                    start, n = open_[gap].pop()
                    if not open_[gap]:
                        del open_[gap]
                used = min(n, int(self.left[length]))
                self.place(length, used, start, self.size - gap)
                for rest, at, many in ((gap - length, start, used), (gap, start + used, n - used)):
                    if rest and many:
                        open_.setdefault(rest, []).append((at, many))


def packing_plan(counts: dict[int, int], size: int) -> tuple[np.ndarray, int]:
    """Blocks (length, first number, how many, first sequence, offset) by length and number, and how many sequences.

    Filling middle lengths exactly can take the short pieces that longer ones need later. How far down it pays depends on
    the lengths, so several limits are tried, which takes little time for counts, and the plan with the fewest sequences is kept.
    """
    plans = []
    for least in (1, size // 2, size * 5 // 8, size * 3 // 4, size * 7 // 8, size):
        plan = _Plan(counts, size)
        plan.fill_exactly(max(1, least))
        plan.fit_best()
        plans.append(plan)
    best = min(plans, key=lambda plan: plan.sequences)
    return np.array(sorted(best.blocks), np.int64).reshape(-1, 5), best.sequences


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length, so that few sequences hold them all.

    Pieces fill a sequence from offset 0 on without gaps. Lengths are from 1 to ``size``. ``pieces`` should be stored,
    as it is read twice.
    """
    # Pieces of one length are numbered within groups dealt by hash, so that a frequent length has many tasks.
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("length", "group").count()
    order = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.coalesce(F.sum("count").over(order), F.lit(0)))
    counts = {r["length"]: r["n"] for r in dealt.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < x <= size for x in counts):
        raise ValueError(f"lengths must be from 1 to {size}")
    blocks, _ = packing_plan(counts, size)
    numbered = dealt.withColumn("row", F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")))
    numbered = numbered.join(before.drop("count"), ["length", "group"]).withColumn("number", F.col("row") + F.col("before") - 1)
    keys = blocks[:, 0] << 44 | blocks[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        block = blocks[np.searchsorted(keys, length.to_numpy() << 44 | number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": block[:, 3] + number - block[:, 1], "offset": block[:, 4]})

    return numbered.withColumn("place", place("length", "number")).select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, vocabulary_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize, cut and pack all texts: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(materialize(token_pieces(documents, vocabulary_file, size, end_id)), size)
