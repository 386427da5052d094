"""Groups of texts that share most of their word n-grams (Jaccard similarity), found without comparing all pairs.

Each set of n-grams is put in one order for all texts, rare ones first. Two sets that are similar enough then share an
n-gram among their first few; only such pairs are compared, and only if their sizes, the places of the shared n-gram and
a sketch of both sets allow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.llm.arrays import mixed, slices, text_bytes, word_hashes
from soundgrid.llm.groups import connected
from soundgrid.llm.stored_numbers import SortedFiles, by_shard, new_folder, shard_starts, store
from soundgrid.session import materialize

COUNTED_BYTES = 16 << 20
SKETCH = 16  # words of 64 bits; each n-gram of a set turns one bit over
NEAR = 4
KEY_BYTES = 5  # of a hash, for counting; n-grams that share them count as one, which only changes the order


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different n-grams of every text, by row and in rising order, and the row of each.

    A text with fewer words has all of them as its only n-gram; one without words has none.
    """
    hashes, before = word_hashes(*text_bytes(column))
    count = np.diff(before)
    grams = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), grams)
    first = np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams) + before[row]
    joined = np.zeros(len(row), np.uint64)
    for i in range(words):
        at = first + i
        inside = at < before[row + 1]
        joined[inside] = mixed(joined[inside] + hashes[at[inside]] * np.uint64(2 * i + 3))
    order = np.lexsort((joined, row))
    joined, row = joined[order], row[order]
    new = np.append(True, (joined[1:] != joined[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return joined[new], row[new]


def _frequent(texts: DataFrame, words: int) -> SortedFiles:
    """In how many texts n-grams occur that occur in several."""
    spark = texts.sparkSession
    starts, folder = shard_starts(spark), new_folder(spark, "ngram-counts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                keys = np.sort(np.concatenate([shingles(some["text"], words)[0] for some in slices(part, "text")]))
                short = keys.view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES :]
                full = by_shard(keys, starts)
                yield pa.record_batch({"shard": pa.array([i for i, _, _ in full], pa.int32()), "keys": pa.array([short[a:b].tobytes() for _, a, b in full], pa.binary())})

    def summed(shard: pd.DataFrame) -> pd.DataFrame:
        short = np.frombuffer(b"".join(shard["keys"]), np.uint8).reshape(-1, KEY_BYTES)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, 8 - KEY_BYTES :] = short
        keys, n = np.unique(keys.view(np.uint64).ravel(), return_counts=True)
        often = n > 1
        rows = [(int(keys[often][:1].view(np.int64)[0]), store(folder, keys[often], n[often]))] if often.any() else []
        return pd.DataFrame(rows, columns=["first", "path"])

    files = texts.mapInArrow(counted, "shard int, keys binary").groupBy("shard").applyInPandas(summed, "first long, path string").collect()
    return SortedFiles.of(files, 2)


def _signed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """For each text the size of its set, two sums that tell sets apart, its rare first n-grams, and its sketch."""
    sent = texts.sparkSession.sparkContext.broadcast(_frequent(texts.select("text"), words))
    cut = np.uint64((1 << 64) - (1 << 8 * (8 - KEY_BYTES)))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, row = shingles(part["text"], words)
                n = part.num_rows
                size = np.bincount(row, minlength=n)
                keys, of = np.unique(grams & cut, return_inverse=True)
                texts_with = sent.value.find(keys)[0][of]
                order = np.lexsort((grams, texts_with, row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                first = size - (percent * size + 99) // 100 + 1
                kept = (place < first[row]) & (texts_with[order] > 0)  # n-grams of one text alone lead to no other
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=n))])
                full = np.flatnonzero(size)
                sums = np.zeros((2, n), np.uint64)
                if len(full):
                    begins = np.searchsorted(row, full)
                    sums[0, full], sums[1, full] = np.add.reduceat(mixed(grams), begins), np.bitwise_xor.reduceat(mixed(~grams), begins)
                sketch = np.zeros(n * SKETCH, np.uint64)
                np.bitwise_xor.at(sketch, row * SKETCH + (grams >> np.uint64(60)).astype(np.int64), np.uint64(1) << (grams >> np.uint64(54) & np.uint64(63)))
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "size": size, "sum": sums[0].view(np.int64), "mix": sums[1].view(np.int64),
                    "first": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(place[kept]), pa.array(grams[order][kept].view(np.int64))], ["place", "gram"])),
                    "sketch": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * SKETCH, pa.int32()), pa.array(sketch.view(np.int64))),
                })

    return texts.mapInArrow(signed, "doc_id long, size long, sum long, mix long, first array<struct<place: long, gram: long>>, sketch array<long>")


def _likely(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets with a common n-gram may be similar enough, by their sizes, its places, and their sketches.

    Two sketches differ in no more bits than there are n-grams in only one of the sets.
    """
    sizes = a["size"] + b["size"]
    shared = F.least(a["size"] - a["place"], b["size"] - b["place"])
    apart = F.aggregate(F.zip_with(a["sketch"], b["sketch"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (
        (100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
        & ((100 + percent) * shared >= percent * sizes)
        & ((100 + percent) * (sizes - apart) >= 2 * percent * sizes)
    )


def _pairs(found: DataFrame) -> DataFrame:
    """Each pair once, the smaller id first."""
    ids = F.col("a.doc_id"), F.col("b.doc_id")
    return found.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def _near(rows: DataFrame, percent: int) -> DataFrame:
    """Likely pairs among the sets with one n-gram: neighbours by size, and each with those that have the fewest rarer ones.

    Copies with many changes are often further from each other than from the text that they were made of, which has no
    n-grams of its own and so the common one near its start.
    """
    sizes = Window.partitionBy("gram").orderBy("set.size", "set.doc_id")
    places = Window.partitionBy("gram").orderBy("set.place", "set.doc_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = F.array(*(F.lead("set", k).over(sizes) for k in range(1, NEAR + 1)), *(F.nth_value("set", k).over(places) for k in range(1, NEAR + 1)))
    likely = F.filter("others", lambda b: b.isNotNull() & (b["doc_id"] != F.col("a.doc_id")) & _likely(F.col("a"), b, percent))
    return _pairs(rows.select(F.col("set").alias("a"), others.alias("others")).select("a", F.explode(likely).alias("b")))


def _far(rows: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All likely pairs of sets with a common n-gram that are not in one component yet."""
    found = rows.join(components, F.col("set.doc_id") == F.col("id"), "left").select("gram", "set", F.coalesce("component", "set.doc_id").alias("component"))
    open_ = found.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    found = found.join(open_, "gram", "left_semi")
    a, b = found.toDF("gram", "a", "in_a"), found.toDF("gram", "b", "in_b")
    return _pairs(a.join(b, (a["gram"] == b["gram"]) & (F.col("in_a") < F.col("in_b")) & _likely(F.col("a"), F.col("b"), percent)))


def _links(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, by comparing the sets."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, row = shingles(part["text"], words)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))])
                yield pa.record_batch({"doc_id": part["doc_id"], "grams": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))})

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(texts.join(named, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(whole, "doc_id long, grams array<long>"))
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.where((100 + percent) * common >= percent * (F.size("grams_a") + F.size("grams_b"))).select("a", "b")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar texts among ``documents`` (doc_id, text): doc_id, n_shingles, component_id.

    Two texts are linked when the n-grams they share are at least ``percent`` of those either has; words are split at
    blanks, with a-z for A-Z. component_id is the smallest doc_id that can be reached over links. Texts with fewer than
    ``words`` words have one n-gram, all their words; null texts and those without words have none and no link.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(_signed(texts, words, percent))
    # Texts with equal sets are one for all further steps: the one with the smallest id stands for them.
    equal = signed.where("size > 0").groupBy("sum", "mix", "size").agg(F.min("doc_id").alias("same"))
    sets = signed.join(equal.select(F.col("same").alias("doc_id")).distinct(), "doc_id", "left_semi").where("size > 0")
    first = sets.select("doc_id", "size", F.inline("first"))
    shared = first.groupBy("gram").count().where("count > 1").select("gram")
    rows = first.join(shared, "gram").join(sets.select("doc_id", "sketch"), "doc_id")
    rows = materialize(rows.select("gram", F.struct("doc_id", "size", "sketch", "place").alias("set")))
    # Pairs next to each other connect most of a group of copies, so that few are left to be compared in full.
    near = materialize(_near(rows, percent))
    links = materialize(_links(texts, near, words, percent))
    far = materialize(_far(rows, connected(links), percent).join(near, ["a", "b"], "left_anti"))
    components = connected(links.union(_links(texts, far, words, percent)))
    group = signed.join(equal, ["sum", "mix", "size"], "left").join(components, F.col("same") == F.col("id"), "left")
    return group.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "same", "doc_id").alias("component_id"))
