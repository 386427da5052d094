"""Removal of long passages that occur earlier in the corpus, byte for byte.

Equal strings of the given length hold the same rarest-looking short string (the one whose hash is smallest) at the same
place. With half of what surrounds it, on the side that has more, it is the key of the string. Only strings whose key
occurs again need to be compared. Copies of a whole text repeat as a whole and take no part. They are dealt by key, copies within a slice of texts as one, and in each share a suffix
array brings equal strings side by side. A frequent line gives one key to strings of very many texts; these are dealt one by
one, by a digest of the whole string, so that only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.llm.arrays import mixed, slices, text_bytes
from soundgrid.llm.stored_numbers import SortedFiles, by_shard, new_folder, shard_starts, sorted_files, store
from soundgrid.session import materialize

ANCHOR = 32
SLICE = 1 << 20
FREQUENT = 1000
PLACE = np.uint64((1 << 28) - 1)

_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A key for each string of ``length`` bytes, by the leftmost short string in it with the smallest hash.

    The key covers the short string and half of the rest, before it where the string has that much before it, else after
    it. Neighbouring strings with the same key are taken together: where the first and last of them start, their row, and
    the hash of their key. Strings end with their row.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    h, step = _BYTE[data], 1
    while step < ANCHOR:
        h, step = h[:-step] * np.uint64(2 * step + 0x9E3779B97F4A7C15) + h[step:], 2 * step
    h = mixed(h)
    least, width = (h & ~PLACE) | np.arange(len(h), dtype=np.uint64), 1
    wide = length - ANCHOR + 1
    while 2 * width <= wide:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (wide - width)], least[wide - width :])
    place = (least & PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    valid = np.arange(len(place)) + length <= offsets[row + 1]
    half = (length - ANCHOR) // 2
    ahead = place - np.arange(len(place)) >= half
    new = valid & np.append(True, (place[1:] != place[:-1]) | (ahead[1:] != ahead[:-1]) | (row[1:] != row[:-1]))
    last = valid & np.append(new[1:] | ~valid[1:], True)
    first = np.flatnonzero(new)
    begins = place[first] - np.where(ahead[first], half, 0)
    keys = ahead[first].astype(np.uint64)
    for at in [*range(0, half, ANCHOR), half]:
        keys = mixed(keys + h[begins + at])
    return first, np.flatnonzero(last), row[first], keys


def _copied_texts(texts: DataFrame) -> SortedFiles:
    """Digests (hash, check) of texts that occur under several ids, and the smallest of these."""
    several = texts.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return sorted_files(materialize(several.drop("last")), new_folder(texts.sparkSession, "copied-texts"))


def _is_copy(batch: pa.RecordBatch, copied: SortedFiles) -> np.ndarray:
    """Whether the text of each row also stands under a smaller id."""
    hashes, check, ids = (batch[c].to_numpy() for c in ("hash", "check", "doc_id"))
    order = np.argsort(hashes.view(np.uint64))
    found, first = copied.find(hashes.view(np.uint64)[order])
    copy = np.empty(len(ids), bool)
    copy[order] = (found == check[order]) & (first < ids[order])
    return copy


def _again(texts: DataFrame, length: int, copied: SortedFiles | None = None) -> SortedFiles:
    """Keys that stand in more than one place, and in how many; copies of whole texts aside, where these are given."""
    spark = texts.sparkSession
    starts, folder = shard_starts(spark), new_folder(spark, "repeats")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if copied:
                batch = batch.filter(pa.array(~_is_copy(batch, copied)))
            keys = np.sort(np.concatenate([anchors(*text_bytes(part["text"]), length)[3] for part in slices(batch, "text", SLICE)] or [np.empty(0, np.uint64)]))
            full = by_shard(keys, starts)
            yield pa.record_batch({"shard": pa.array([i for i, _, _ in full], pa.int32()), "keys": pa.array([keys[a:b].tobytes() for _, a, b in full], pa.binary())})

    def summed(shard: pd.DataFrame) -> pd.DataFrame:
        keys, n = np.unique(np.frombuffer(b"".join(shard["keys"]), np.uint64), return_counts=True)
        keys, n = keys[n > 1], n[n > 1]
        return pd.DataFrame([(int(keys[:1].view(np.int64)[0]), store(folder, keys, n.astype(np.int64)))] if len(keys) else [], columns=["first", "path"])

    return SortedFiles.of(texts.mapInArrow(found, "shard int, keys binary").groupBy("shard").applyInPandas(summed, "first long, path string").collect(), 2)


def suffix_order(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The places from ``starts`` to before ``ends`` in the order of their suffixes, as far as ``length`` bytes tell.

    Two-stage sorting: suffixes smaller than the next one are sorted directly. All others follow from the order of their
    successors, in one scan over the first bytes from small to large.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    run_end = change[np.searchsorted(change, np.arange(n))]
    smaller = padded[run_end] < padded[run_end + 1]
    # The scan reaches a place through its successors, up to the next one that is sorted directly.
    direct = np.append(np.flatnonzero(smaller), n - 1)
    needed = np.zeros(n + 1, np.int64)
    reach = np.minimum(direct[np.minimum(np.searchsorted(direct, ends - 1), len(direct) - 1)], n - 1) + 1
    np.add.at(needed, starts, 1)
    np.add.at(needed, reach, -1)
    wanted = np.cumsum(needed)[:n] > 0
    smaller[n - 1] = True  # nothing follows the last suffix, so it starts the scan as well

    words = np.zeros(n + length, np.uint64)
    for i in range(8):
        words |= padded[i : i + n + length].astype(np.uint64) << np.uint64(56 - 8 * i)
    order = np.flatnonzero(wanted & smaller)
    group = np.zeros(len(order), np.int64)
    for at in [*range(0, length - 7, 8), length - 8]:
        # Only suffixes that are still equal to another one are sorted further.
        size = np.bincount(group, minlength=len(order) + 1)
        tied = np.flatnonzero(size[group] > 1)
        if not len(tied):
            break
        word = words[order[tied] + at]
        by = np.lexsort((word, group[tied]))
        order[tied], word, old = order[tied][by], word[by], group[tied][by]
        new = np.append(True, (old[1:] != old[:-1]) | (word[1:] != word[:-1]))
        group[tied] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]

    first = text[order]
    edges = np.searchsorted(first, np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for byte in range(256):
        induced = np.concatenate(larger[byte]) if larger[byte] else np.empty(0, np.int64)
        waves = [induced]
        while len(induced):  # runs of the same byte
            before = induced[induced > 0] - 1
            induced = before[(text[before] == byte) & wanted[before] & ~smaller[before]]
            waves.append(induced)
        bucket = np.concatenate([*waves, order[edges[byte] : edges[byte + 1]]])
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & wanted[before] & ~smaller[before]]
        by = np.argsort(text[before], kind="stable")
        before = before[by]
        for other, a in zip(*np.unique(text[before], return_index=True), strict=True):
            larger[other].append(before[a : np.searchsorted(text[before], other, "right")])
    return np.concatenate(done)


def same_as_next(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes with the next one."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    left = np.arange(max(0, len(order) - 1))
    for i in range(length - 1, -1, -1):
        left = left[padded[order[left] + i] == padded[order[left + 1] + i]]
    same = np.zeros(len(order), bool)
    same[left] = True
    return same


def _copies(code: np.ndarray, docs: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the string with the same code stands earlier as well."""
    by = np.lexsort((start, docs, code))
    first = by[np.searchsorted(code[by], code)]
    return (docs != docs[first]) | (start != start[first])


def dealt_strings(part: pa.RecordBatch, again: SortedFiles, length: int, shards: int) -> pa.RecordBatch:
    """The strings of some texts (doc_id, text) whose key occurs again, and the share in which each is compared.

    Neighbouring strings with one key go as one; those with a frequent key singly, as digests. A copy of a string in the
    same texts is known to repeat, so only its place goes on, to any share.
    """
    data, offsets = text_bytes(part["text"])
    first, last, row, keys = anchors(data, offsets, length)
    known, of = np.unique(keys, return_inverse=True)
    places = again.find(known)[0][of]
    kept = places > 0
    first, last, row, keys, frequent = first[kept], last[kept], row[kept], keys[kept], places[kept] > FREQUENT
    whole, ids = data.tobytes(), part["doc_id"].to_numpy()
    strings = pa.array([whole[a : b + length] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())
    copy = _copies(strings.dictionary_encode().indices.to_numpy(), ids[row], first - offsets[row])
    single = frequent & ~copy
    strings = pc.if_else(pa.array(copy), pa.scalar(None, pa.binary()), strings)
    if single.any():
        sizes = (last - first + 1)[single]
        at = np.repeat(first[single] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        digests = [blake2b(whole[a : a + length], digest_size=16).digest() for a in at.tolist()]
        rows = np.repeat(row[single], sizes)
        coded = pa.array(digests, pa.binary())
        again_here = _copies(coded.dictionary_encode().indices.to_numpy(), ids[rows], at - offsets[rows])
        strings = pa.concat_arrays([strings.filter(pa.array(~single)), pc.if_else(pa.array(again_here), pa.scalar(None, pa.binary()), coded)])
        first, last, row = (np.concatenate([x[~single], y]) for x, y in ((first, at), (last, at), (row, rows)))
        keys, copy = np.concatenate([keys[~single], np.frombuffer(b"".join(digests), np.uint64)[::2]]), np.concatenate([copy[~single], again_here])
    docs, start = ids[row], first - offsets[row]
    return pa.record_batch({
        "shard": np.where(copy, docs % shards, (keys % np.uint64(shards)).astype(np.int64)).astype(np.int32), "doc_id": docs, "start": start,
        "end": start + last - first + length, "string": strings,
    })


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Stretches covered by strings of ``length`` bytes that start earlier as well: doc_id, start, end (may overlap).

    Earlier is in a text with a smaller doc_id, or further left in the same text.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)).select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumns({"hash": F.xxhash64("text"), "check": F.xxhash64("text", F.lit(1))})
    spark = documents.sparkSession
    copied = _copied_texts(texts)
    again, shards = spark.sparkContext.broadcast((_again(texts, length, copied), copied)), 4 * len(shard_starts(spark))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, copied = again.value
        for batch in batches:
            copy = _is_copy(batch, copied)
            ids, sizes = batch["doc_id"].to_numpy()[copy], np.diff(text_bytes(batch["text"])[1])[copy]
            none = pa.nulls(len(ids), pa.binary())
            yield pa.record_batch({"shard": (ids % shards).astype(np.int32), "doc_id": ids, "start": np.zeros(len(ids), np.int64), "end": sizes, "string": none})
            for part in slices(batch.filter(pa.array(~copy)), "text", SLICE):
                yield dealt_strings(part, keys, length, shards)

    def repeats(table: pa.Table) -> pa.Table:
        """The stretches of a share that stand in it before. Equal strings are sorted as one, by their first place."""
        known = table.filter(pc.is_null(table["string"])).select(["doc_id", "start", "end"])
        table = table.filter(pc.is_valid(table["string"]))
        if not table.num_rows:
            return known
        coded = table["string"].combine_chunks().dictionary_encode()
        strings, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        docs, at, end = (table[c].to_numpy() for c in ("doc_id", "start", "end"))
        copy = _copies(code, docs, at)
        found = [tuple(c.to_numpy() for c in known.columns), (docs[copy], at[copy], end[copy])]
        first = np.empty(len(strings), np.int64)
        first[code[~copy]] = np.flatnonzero(~copy)
        # Digests only tell whether whole strings are equal, which is known by now.
        long = np.array([len(x) >= length for x in strings])
        first, strings = first[long], [x for x in strings if len(x) >= length]
        sizes = np.array([len(x) for x in strings], np.int64)

        if not len(strings):
            return pa.table(dict(zip(("doc_id", "start", "end"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
        text, ends = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes)
        begins = ends - sizes
        order = suffix_order(text, begins, ends - length + 1, length)
        of = np.searchsorted(ends, order, "right")
        inside = order + length <= ends[of]
        order, of = order[inside], of[inside]
        same = same_as_next(text, order, length)
        shared = np.flatnonzero(same | np.append(False, same[:-1]))
        group, order, of = np.append(0, np.cumsum(~same[:-1]))[shared], order[shared], of[shared]
        doc, start = docs[first][of], at[first][of] + order - begins[of]
        by = np.lexsort((start, doc, group))
        group, doc, start = group[by], doc[by], start[by]
        earliest = np.searchsorted(group, group)
        later = (doc != doc[earliest]) | (start != start[earliest])
        by = np.lexsort((start[later], doc[later]))
        doc, start = doc[later][by], start[later][by]
        new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length))[: len(doc)]
        last = np.append(new[1:], True)[: len(doc)]
        found.append((doc[new], start[new], start[last] + length))
        return pa.table(dict(zip(("doc_id", "start", "end"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    dealt = texts.mapInArrow(strings, "shard int, doc_id long, start long, end long, string binary")
    return dealt.groupBy("shard").applyInArrow(repeats, "doc_id long, start long, end long")


def _merged(spans: list[dict] | None) -> list[dict]:
    """Stretches in order, those that touch or overlap as one."""
    merged: list[dict] = []
    for start, end in sorted((x["start"], x["end"]) for x in spans or []):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def _without(data: bytes, removed: list[dict]) -> bytes:
    edges = [0, *(x for span in removed for x in (span["start"], span["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_spans(documents: DataFrame, length: int) -> tuple[DataFrame, str]:
    """``documents`` with the repeated stretches of each text (null if there are none), in a column of a new name."""
    name = "spans"
    while name in documents.columns:
        name += "_"
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(name))
    return documents.join(spans, documents["doc_id"] == spans["doc_id"], "left").select(*(documents[c] for c in documents.columns), name), name


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every text of ``documents`` without its repeated passages: doc_id, n_bytes, kept (bytes), spans.

    Each byte goes that is covered by a string of ``length`` bytes which also starts earlier (in a text with a smaller
    doc_id, or further left), judged on the texts as given. spans has the removed stretches, (start, end) in bytes. Matches
    do not cross texts. A null text counts as empty. Rows without doc_id have no place in that order: they stay as they are.
    """
    rows, _ = _with_spans(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, kept, spans = [], [], []
            for text, found in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                data, removed = (text.as_py() or "").encode(), _merged(found)
                sizes.append(len(data)), kept.append(_without(data, removed)), spans.append(removed)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()), "spans": pa.array(spans, pair)})

    return rows.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def cut_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``documents`` with all their columns, ``text`` without the passages that ``without_repeats`` removes.

    Of a character that is cut in two, the rest goes as well. Texts without repeats, empty and null ones included, stay as they
    are; a document of which nothing is left goes.
    """

    @F.arrow_udf("string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(text, spans.to_pylist(), strict=True)
        return pa.array([_without(x.as_py().encode(), _merged(found)).decode(errors="ignore") if found else x.as_py() for x, found in rows], pa.string())

    rows, spans = _with_spans(documents, length)
    # Spark would cut a text twice, for the filter and for the result, if it held the function for repeatable.
    left = rows.withColumn("text", cut.asNondeterministic()("text", spans)).where(F.col(spans).isNull() | (F.col("text") != ""))
    return left.select(documents.columns)
