"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from soundgrid.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [x for x in counts if one_edit(word, x)] for word in counts}
    form = {word: min(some, key=lambda x: (-counts[x], x)) if some else None for word, some in near.items()}
    form = {word: x if x and counts[x] >= 2 * counts[word] else None for word, x in form.items()}
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


def test_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(7)
    words = ["".join(pick.choices("abÉé", k=pick.randint(4, 7))) for _ in range(300)] + ["aaaaa", "aaaaaa", "AAAAAAA", "a×bc÷", "caf́ees"]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(12)]
    texts += [None, "", "12 34", "aaaaa aaaaa aaaaa,aaaaaa-aaaaaa aaaaaa" * 3, "x" * 3000 + " " + "x" * 3000 + " " + "x" * 3000]
    frame = spark.createDataFrame([(text, "other", 1) for text in texts], "text string, word string, n int").repartition(3)
    found = spelling_variants(frame).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_variants(texts)
    assert len(found) == len({r["word"] for r in found})


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
