"""Probability of texts by an interpolated modified Kneser-Ney model of word pairs learnt from a corpus.

Spark counts words and pairs. The counts become files of sorted 64-bit numbers in the shared folder, which workers map
into memory, so no process holds them all. Counts of 1, 2 and more are discounted differently; what that leaves after a
word goes to single words. A word never seen counts as one unknown word, which gets what all discounts leave.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.llm.arrays import slices, text_bytes, word_hashes
from soundgrid.llm.letters import modified_discounts
from soundgrid.llm.stored_numbers import SortedFiles, by_shard, mapped, new_folder, shard_starts, sorted_files, store

COUNTED_BYTES = 16 << 20
BEGIN, END = np.uint64(0), np.uint64(1 << 32)
HALF = np.uint64(32)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text with its end; the token before each; the row of each."""
    hashes, before = word_hashes(*text_bytes(column))
    rows = np.arange(len(column))
    tokens = np.full(len(hashes) + len(rows), END)
    tokens[np.arange(len(hashes)) + np.repeat(rows, np.diff(before))] = hashes
    last = np.concatenate([[BEGIN], tokens[:-1]])
    last[before[:-1] + rows] = BEGIN
    return tokens, last, np.repeat(rows, np.diff(before) + 1)


def _pairs(tokens: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A pair as one number: the upper half of the word's hash, then that of the word before."""
    return tokens >> HALF << HALF | last >> HALF


@dataclass
class CorpusModel:
    """Counts of a corpus. ``words``: how often. ``kinds``: after how many different words. ``pairs``: how often.
    ``contexts``: of the pairs by first word, the sum of counts and how many are 1, 2 and more."""

    tokens: int
    different: int
    words: SortedFiles
    kinds: SortedFiles
    pairs: SortedFiles
    contexts: SortedFiles
    different_pairs: int
    pair_discounts: np.ndarray
    kind_discounts: np.ndarray
    unknown: float

    def log10(self, tokens: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each token after the one before it, and how often the token was counted."""
        words, of = np.unique(np.concatenate([tokens, last]), return_inverse=True)
        token, before = of[: len(tokens)], of[len(tokens) :]
        counts = self.words.find(words)[0]
        halves, half = np.unique(words >> HALF, return_inverse=True)
        kinds = np.where(counts > 0, self.kinds.find(halves)[0][half], 0)
        single = np.where(counts > 0, (kinds - self.kind_discounts[np.minimum(kinds, 3)]) / max(1, self.different_pairs), self.unknown)
        total, *sizes = (np.where((counts > 0) | (words == BEGIN), x[half], 0) for x in self.contexts.find(halves))
        left = np.where(total > 0, self.pair_discounts[1:] @ sizes / np.maximum(total, 1), 1.0)

        pairs, pair = np.unique(_pairs(tokens, last), return_inverse=True)
        seen = self.pairs.find(pairs)[0]
        own = (seen - np.where(seen > 0, self.pair_discounts[np.minimum(seen, 3)], 0))[pair] / np.maximum(total[before], 1)
        known = (counts[token] > 0) & (total[before] > 0)
        return np.log10(np.where(known, own, 0) + left[before] * single[token]), counts[token]


def learn_corpus(documents: DataFrame) -> CorpusModel:
    """Count the words and pairs of all ``documents`` (text; null counts as empty), with the end of a text as a word.

    Words are split at blanks, with a-z for A-Z.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "corpus-model")
    texts = documents.select("text")
    starts = shard_starts(spark)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                words, n = np.unique(np.concatenate([_tokens(some["text"])[0] for some in slices(part, "text")]), return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "n": n})

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                pairs, n = np.unique(np.concatenate([_pairs(*_tokens(some["text"])[:2]) for some in slices(part, "text")]), return_counts=True)
                full = by_shard(pairs, starts)
                yield pa.record_batch({
                    "shard": pa.array([i for i, _, _ in full], pa.int32()), "pairs": pa.array([pairs[a:b].tobytes() for _, a, b in full], pa.binary()),
                    "n": pa.array([n[a:b].astype(np.uint32).tobytes() for _, a, b in full], pa.binary()),
                })

    def summed(shard: pd.DataFrame) -> pd.DataFrame:
        """Store the counts of a range of pairs, and how many different words stand before each word."""
        keys, n = np.concatenate([np.frombuffer(x, np.uint64) for x in shard["pairs"]]), np.concatenate([np.frombuffer(x, np.uint32) for x in shard["n"]])
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, n = keys[first], np.add.reduceat(n, first)
        words, kinds = np.unique(keys >> HALF, return_counts=True)
        row = {"kinds_first": int(words[0]), "kinds": store(folder, words, kinds), "pairs_first": int(keys[:1].view(np.int64)[0]), "pairs": store(folder, keys, n), "different": len(keys)}
        row |= {f"pairs_{i}": int((n == i).sum()) for i in (1, 2, 3, 4)} | {f"kinds_{i}": int((kinds == i).sum()) for i in (1, 2, 3, 4)} | {"kinds_more": int((kinds > 2).sum())}
        return pd.DataFrame([row])

    words = texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words.write.parquet(posixpath.join(folder, "words"))
    words = spark.read.parquet(posixpath.join(folder, "words"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sizes = [f"{x}_{i}" for x in ("pairs", "kinds") for i in (1, 2, 3, 4)]
    schema = ", ".join(["kinds_first long, kinds string, pairs_first long, pairs string, different long", *(f"{x} long" for x in sizes), "kinds_more long"])
    shard = texts.mapInArrow(paired, "shard int, pairs binary, n binary").groupBy("shard").applyInPandas(summed, schema).toPandas()
    sums = {x: int(shard[x].sum()) for x in [*sizes, "different", "kinds_more"]}
    paths = shard["pairs"].tolist()

    def by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                pairs, n = mapped(path, 2)
                n = n.astype(np.int64)
                last, of = np.unique(pairs & np.uint64((1 << 32) - 1), return_inverse=True)
                yield pa.record_batch({"last": last.view(np.int64)} | {k: np.bincount(of, v).astype(np.int64) for k, v in (("total", n), ("ones", n == 1), ("twos", n == 2), ("more", n > 2))})

    listed = spark.createDataFrame([(x,) for x in paths], "path string").repartition(max(1, min(len(paths), len(starts) // 4)))
    contexts = listed.mapInArrow(by_context, "last long, total long, ones long, twos long, more long").groupBy("last").agg(*(F.sum(c).alias(c) for c in ("total", "ones", "twos", "more")))
    kind_discounts = modified_discounts([sums[f"kinds_{i}"] for i in (1, 2, 3, 4)])
    return CorpusModel(
        tokens=total[0], different=total[1], words=sorted_files(words, folder),
        kinds=SortedFiles.of(list(zip(shard["kinds_first"], shard["kinds"], strict=True)), 2),
        pairs=SortedFiles.of(list(zip(shard["pairs_first"], shard["pairs"], strict=True)), 2), contexts=sorted_files(contexts, folder),
        different_pairs=sums["different"], pair_discounts=modified_discounts([sums[f"pairs_{i}"] for i in (1, 2, 3, 4)]), kind_discounts=kind_discounts,
        unknown=float(kind_discounts[1:] @ [sums["kinds_1"], sums["kinds_2"], sums["kinds_more"]]) / sums["different"] if sums["different"] else 1.0,
    )


def score_texts(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Log10 probability of every text of ``documents`` (doc_id, text; null counts as empty).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (by word
    counts plus one) and score (by the model).
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, last, row = _tokens(part["text"])
                scores, counts = model.log10(tokens, last)
                base = np.log10((counts + 1) / (model.tokens + model.different + 1))
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_tokens": np.bincount(row), "n_known": np.bincount(row, counts > 0).astype(np.int64),
                    "train_tokens": np.full(part.num_rows, model.tokens), "base_score": np.bincount(row, base), "score": np.bincount(row, scores),
                })

    columns = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, columns)
