"""Interpolated modified Kneser-Ney models of the letters in words, for several languages at once.

A model gives every letter of a word its probability after the letters before it. The n-grams of all models share
sorted arrays of keys, with a column of values for each model. Letters are taken as UTF-8 bytes, so an n-gram of up to
seven bytes is its own 64-bit key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from soundgrid.llm.arrays import slices, text_bytes, word_hashes

ORDER = 5
EDGE = 1  # stands for the place before and after a word
ONE_LETTER = np.uint64(8)

_IN_WORD = np.zeros(256, np.uint8)
_IN_WORD[128:] = np.arange(128, 256)
_IN_WORD[ord("a") : ord("z") + 1] = _IN_WORD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SPACED = np.where(_IN_WORD > 0, _IN_WORD, ord(" ")).astype(np.uint8)


def spaced_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column with lower-case letters, and a space for everything that is no letter."""
    data, offsets = text_bytes(column)
    return _SPACED[data], offsets


def different_words(spaced: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all different words, each word between two edges; where each begins; the word at each place of the
    text; and the number of words before each row. ``spaced`` has a space wherever no word is."""
    hashes, before = word_hashes(spaced, offsets)
    if not len(hashes):
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.empty(0, np.int64), before
    inside = spaced != ord(" ")
    edge = np.zeros(len(spaced) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1] | edge[1:-1]))
    ends = np.flatnonzero(inside & np.append(~inside[1:] | edge[1:-1], True)) + 1
    _, first, of = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = (ends - starts)[first]
    begins = np.cumsum(sizes + 2) - sizes - 2
    letters = np.full(int((sizes + 2).sum()), EDGE, np.uint8)
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters[np.repeat(begins + 1, sizes) + place] = spaced[np.repeat(starts[first], sizes) + place]
    return letters, begins, of, before


def grams(letters: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths from 1 to ORDER: the key of the n-gram that ends at each letter, and whether it lies in one word."""
    place = np.arange(len(letters)) - np.repeat(begins, np.diff(begins, append=len(letters)))
    keys = np.zeros(len(letters), np.uint64)
    for n in range(1, ORDER + 1):
        more = np.zeros(len(letters), np.uint64)
        more[n - 1 :] = letters[: len(letters) - n + 1]
        keys = keys | more << np.uint64(8 * (n - 1))
        yield keys, (place >= n - 1) & (place > 0)


def counted_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed for each slice of a batch."""
    for batch in batches:
        for part in slices(batch, "text"):
            languages = part["lang"].to_numpy(zero_copy_only=False)
            for lang in set(languages):
                rows = part.filter(pa.array(languages == lang))
                letters, begins, of, _ = different_words(*spaced_letters(rows["text"]))
                if not len(begins):
                    continue
                times = np.repeat(np.bincount(of), np.diff(begins, append=len(letters)))
                for n, (keys, inside) in enumerate(grams(letters, begins), 1):
                    found, at = np.unique(keys[inside], return_inverse=True)
                    counts = np.bincount(at, times[inside], len(found)).astype(np.int64)
                    yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "n": np.full(len(found), n, np.int32), "gram": found.view(np.int64), "count": counts})


@dataclass
class LetterModels:
    """Values of all languages by n-gram length: sorted keys, log probabilities, and log weights of shorter n-grams."""

    languages: list[str]
    keys: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    letters: int
    bounds: np.ndarray | None = None

    def word_scores(self, letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log probability of each word by each language."""
        total = np.full((len(letters), len(self.languages)), -np.log(self.letters))
        # From short to long: a longer n-gram that is known replaces the value, an unknown one is weighted by its context.
        for n, (keys, inside) in enumerate(grams(letters, begins)):
            at = np.minimum(np.searchsorted(self.keys[n], keys), len(self.keys[n]) - 1)
            known = inside & (self.keys[n][at] == keys)
            other = np.flatnonzero(inside & ~known)
            context = keys[other] >> ONE_LETTER
            seen = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
            hit = self.contexts[n][seen] == context
            total[other[hit]] += self.weights[n][seen[hit]]
            total[known] = self.probabilities[n][at[known]]
        total[begins] = 0
        return np.add.reduceat(total, begins)

    def text_scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: log probability by each language, number of letters and word ends, number of words."""
        letters, begins, of, before = different_words(*spaced_letters(column))
        n, words = len(column), np.diff(before)
        if not len(of):
            return np.zeros((n, len(self.languages))), np.zeros(n), words
        row = np.repeat(np.arange(n), words)
        scores = self.word_scores(letters, begins)
        sizes = np.diff(begins, append=len(letters)) - 1
        return np.stack([np.bincount(row, s[of], n) for s in scores.T], axis=1), np.bincount(row, sizes[of], n), words


def modified_discounts(sizes: Sequence[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more; ``sizes`` has how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, n) for n in sizes)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(float(np.clip(i - (i + 1) * y * more / n, 0.05 * i, 0.95 * i)) for i, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def letter_models(counts: pd.DataFrame) -> LetterModels:
    """Kneser-Ney estimates: counts for the longest n-grams and those that begin a word, else numbers of different
    letters before."""
    languages = sorted(counts["lang"].unique())
    letters = counts.loc[counts["n"] == 1, "gram"].nunique() + 1
    keys, probabilities, contexts, weights = [], [], [], []
    for n in range(1, ORDER + 1):
        known = counts[counts["n"] == n]
        every = np.unique(known["gram"].to_numpy().view(np.uint64))
        if not len(every):  # no word is so long; a key that no n-gram has keeps the arrays from being empty
            every, known = np.array([~np.uint64(0)]), known.iloc[:0]
        around = np.unique(every >> ONE_LETTER)
        lower = np.full((len(every), len(languages)), -np.log(letters))
        if n > 1:
            # The same n-gram without its first letter; it is known, as all shorter n-grams are counted as well.
            lower = probabilities[-1][np.searchsorted(keys[-1][:-1], every & np.uint64((1 << 8 * (n - 1)) - 1))]
        p, w = lower.copy(), np.zeros((len(around), len(languages)))
        for i, lang in enumerate(languages):
            own = known[known["lang"] == lang]
            g, c = own["gram"].to_numpy().view(np.uint64), own["count"].to_numpy(float)
            if n < ORDER:
                longer = counts[(counts["n"] == n + 1) & (counts["lang"] == lang)]["gram"].to_numpy().view(np.uint64)
                tails, before = np.unique(longer & np.uint64((1 << 8 * n) - 1), return_counts=True)
                at = np.minimum(np.searchsorted(tails, g), max(0, len(tails) - 1))
                c = np.where(tails[at] == g, before[at], c) if len(tails) else c
            if not len(g):
                continue
            discounts = modified_discounts([int((c == k).sum()) for k in (1, 2, 3, 4)])
            taken = discounts[np.minimum(c, 3).astype(int)]
            context = np.searchsorted(around, g >> ONE_LETTER)
            sums = np.bincount(context, c, len(around))
            w[:, i] = np.log(np.where(sums > 0, np.bincount(context, taken, len(around)) / np.maximum(sums, 1), 1.0))
            p[:, i] = lower[:, i] + w[np.searchsorted(around, every >> ONE_LETTER), i]
            at = np.searchsorted(every, g)
            p[at, i] = np.log((c - taken) / sums[context] + np.exp(p[at, i]))
        keys.append(every), probabilities.append(p), contexts.append(around), weights.append(w)
    return LetterModels(languages, keys, probabilities, contexts, weights, letters)
