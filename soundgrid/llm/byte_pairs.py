"""Token counts and token ids of a byte-level byte-pair vocabulary, given as the tokenizers library's JSON file.

Texts repeat their words, so each Python worker keeps what it has worked out for a word; a text then costs one
regular expression and one look-up a word.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.llm.arrays import text_bytes

KEPT_WORDS = 250_000
LONGEST_KEPT = 100

#: The split of byte-level vocabularies into contractions, letters, digits, other characters and blanks.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same in the classes of the faster standard module, which differ for some characters.
PLAIN_WORDS = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")


@functools.cache
def _differing() -> frozenset[str]:
    """Separators that only the standard module takes as blanks, and numbers other than digits."""
    odd = (chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) in ("No", "Nl"))
    return frozenset(["\x1c", "\x1d", "\x1e", "\x1f", *odd])


def split_words(text: str) -> list[str]:
    return (PLAIN_WORDS if _differing().isdisjoint(text) else WORDS).findall(text)


def _byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairMerges:
    """Counts the tokens of a word by merging its pairs."""

    def __init__(self, vocabulary: dict):
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(vocabulary["model"]["merges"])}
        self.names = _byte_names()

    def count(self, word: str) -> int:
        """Number of tokens: initial symbols less merges, always merging the leftmost pair of the lowest rank."""
        symbols = [self.names[b] for b in word.encode()]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.ranks.get
        heap = [(r, i) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or rank((symbols[i], symbols[j])) != r:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return n - merges


class _Kept(dict):
    """What ``work`` gives for each word. Of the words before the last ``KEPT_WORDS`` new ones, those not met again are forgotten."""

    def __init__(self, work: Callable):
        self.work, self.older = work, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.work(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class ByteVocabulary:
    """A vocabulary as each worker holds it."""

    def __init__(self, source: str):
        vocabulary = json.loads(source)
        if vocabulary["model"]["type"] != "BPE" or (vocabulary["pre_tokenizer"] or {}).get("type") != "ByteLevel" or vocabulary["normalizer"]:
            raise ValueError("this is no plain byte-level byte-pair vocabulary")
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.source = source

    @functools.cached_property
    def counts(self) -> _Kept:
        return _Kept(PairMerges(json.loads(self.source)).count)

    @functools.cached_property
    def ids(self) -> _Kept:
        byte = {c: b for b, c in enumerate(_byte_names())}
        ranks = {bytes(byte[c] for c in token): i for token, i in json.loads(self.source)["model"]["vocab"].items() if token not in self.special}
        encoding = tiktoken.Encoding("bytes", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        encode = encoding.encode_ordinary
        return _Kept(lambda word: struct.pack(f"<{len(ids := encode(word))}I", *ids))

    def _parts(self, text: str) -> list[str]:
        """Text between special strings at even places, special strings at odd ones."""
        return self.specials.split(text) if self.specials and any(s in text for s in self.special) else [text]

    def count(self, text: str) -> int:
        parts = self._parts(text)
        return len(parts) // 2 + sum(sum(map(self.counts.__getitem__, split_words(p))) for p in parts[::2])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.ids.__getitem__, split_words(p))) for i, p in enumerate(self._parts(text)))


@functools.lru_cache(maxsize=2)
def vocabulary(source: str) -> ByteVocabulary:
    return ByteVocabulary(source)


def count_tokens(documents: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """Length of every text in bytes and tokens, and whether it has more than ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit, a row for each row of ``documents``. A null text counts as empty.
    Special strings inside texts are one token each, as the tokenizers library reads them by default.
    """
    source = documents.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = vocabulary(source.value).count
        for batch in batches:
            n = np.array([count(x.as_py() or "") for x in batch["text"]], np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": np.diff(text_bytes(batch["text"])[1]), "n_tokens": n, "over_limit": n > limit})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
