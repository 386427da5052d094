"""Texts that hold benchmark items, word for word or with a few changed letters."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 40  # items of fewer letters must be there letter for letter, as words of their own
LEAKS = "doc_id long, item_id long, errors int, position long"


def plain(text: str) -> str:
    """Lower case, with one space for each stretch of blanks."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of about the same length and where they start; with no more errors, one stays whole."""
    edges = np.linspace(0, len(item), errors + 2).astype(int).tolist()
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


class Pattern:
    """Edit distance of one item to any part of a text, a column of the comparison table in one number (Myers)."""

    def __init__(self, item: str):
        self.size, self.places = len(item), {}
        for i, c in enumerate(item):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """The fewest errors of the item within ``text``, and where that match ends."""
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, errors, best, at = full, 0, self.size, self.size, 0
        for i, c in enumerate(text, 1):
            same = self.places.get(c, 0)
            vertical = same | down
            across = (((same & up) + up) ^ up) | same
            more = down | ~(across | up) & full
            less = up & across
            errors += bool(more & last) - bool(less & last)
            more, less = more << 1 & full, less << 1 & full
            up, down = (less | ~(vertical | more)) & full, more & vertical
            if errors < best:
                best, at = errors, i
        return best, at


class _Items:
    def __init__(self, items: list[tuple[int, str]], letters_per_error: int):
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        self.budgets = [len(t) // letters_per_error if len(t) >= SHORT else 0 for t in self.texts]
        self.patterns: dict[int, Pattern] = {}
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (text, budget) in enumerate(zip(self.texts, self.budgets, strict=True)):
            for start, piece in pieces(text, budget):
                found.setdefault(piece, []).append((n, start))
        self.index = ahocorasick.Automaton()
        for piece, places in found.items():
            self.index.add_word(piece, (len(piece), places))
        self.index.make_automaton()

    def within(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item, errors and position of the best match of every item found in ``text``."""
        tried: set[tuple[int, int]] = set()
        best: dict[int, tuple[int, int]] = {}
        for end, (size, places) in self.index.iter(text):
            for n, start in places:
                # Pieces of one match lie on diagonals that differ by no more than the budget.
                budget, begin = self.budgets[n], end + 1 - size - start
                if len(self.texts[n]) < SHORT:
                    around = text[max(0, begin - 1) : begin] + text[end + 1 : end + 2]
                    if n not in best and not any(map(str.isalnum, around)):
                        best[n] = 0, end + 1
                    continue
                width = budget + 1
                if (n, begin // width) in tried or best.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, begin // width))
                first = max(0, begin // width * width - budget)
                window = text[first : begin // width * width + width + len(self.texts[n]) + budget]
                if n not in self.patterns:
                    self.patterns[n] = Pattern(self.texts[n])
                errors, at = self.patterns[n].best(window)
                if errors <= budget and (errors, first + at) < best.get(n, (budget + 1, 0)):
                    best[n] = errors, first + at
        for n, (errors, at) in best.items():
            yield self.ids[n], errors, at


def find_leaks(documents: DataFrame, benchmark: DataFrame, letters_per_error: int = 16, block: int = 20_000) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text): doc_id, item_id, errors, position.

    An item is found where at most one letter in ``letters_per_error`` is inserted, dropped or changed; case and the
    kind of blanks don't count. ``errors`` and ``position`` (where the match ends in the plain text) are those of the best
    match. Items of fewer than 40 letters must be there without errors and not within a word. Null and blank items are left
    out. An item given more than once is reported under each id. Items are taken ``block`` at a time, and every block is
    compared with all documents.
    """
    spark = documents.sparkSession
    known = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-known.count() // block))
    rows = documents.where(F.length("text") > 0).select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], LEAKS)
    for i in range(blocks):
        some = [(r["item_id"], plain(r["text"])) for r in known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]
        some = [x for x in some if x[1]]
        if not some:
            continue
        sent = spark.sparkContext.broadcast(some)

        def leaks(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = _Items(sent.value, letters_per_error)
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True) for hit in items.within(plain(text.as_py()))]
                columns = zip(*hits, strict=True) if hits else ([], [], [], [])
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)], ["doc_id", "item_id", "errors", "position"])

        found = found.union(rows.mapInArrow(leaks, LEAKS))
    return found
