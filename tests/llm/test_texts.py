"""Repeats, similar groups, leaks, notices, languages and scores against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from soundgrid.llm.arrays import text_bytes, word_hashes
from soundgrid.llm.byte_pairs import count_tokens
from soundgrid.llm.decontamination import find_leaks
from soundgrid.llm.language import identify_language, train_language_models
from soundgrid.llm.licenses import TEMPLATES, scan_licenses
from soundgrid.llm.packing import pack_documents
from soundgrid.llm.repeats import _again, cut_repeats, dealt_strings, without_repeats
from soundgrid.llm.scoring import learn_corpus, score_texts
from soundgrid.llm.similar import similar_groups
from tests.llm.rows import PASSAGE, TEXTS, collected, documents, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeats_are_cut_byte_for_byte(spark):
    found, seen = collected(without_repeats(documents(spark))), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(part)
        row = found[i * 3 + 1]
        assert bytes(row["kept"]) == bytes(x for x, g in zip(data, gone, strict=True) if not g)
        assert [tuple(s) for s in row["spans"]] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_strings_around_a_frequent_line_are_spread(spark):
    line = prose(60, 20)[:90]
    texts = [f"{prose(30, 100 + i % 1400)[:150]}{line}{prose(30, 5000 + i % 1400)[:150]}" for i in range(1500)]
    docs = documents(spark, texts).select("doc_id", "text")
    part = pa.record_batch({"doc_id": pa.array(range(1500), pa.int64()), "text": texts})
    dealt = dealt_strings(part, _again(docs.select("text"), 100), 100, 64)
    assert max(Counter(dealt["shard"].to_pylist()).values()) < dealt.num_rows / 16

    seen, found = set(), collected(without_repeats(docs))
    for i, text in enumerate(texts):
        data, gone = text.encode(), set()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone.update(range(start, start + 100))
            seen.add(data[start : start + 100])
        assert bytes(found[i * 3 + 1]["kept"]) == bytes(x for k, x in enumerate(data) if k not in gone)


def test_cut_texts_keep_their_rows_and_characters(spark):
    passage = prose(40, 40)
    texts = [f"oneé{passage}è \ufffd", f"twoî{passage}ê", passage, None, "", "short \ufffd", f"\ufffd{prose(40, 1)}", f"{prose(40, 1)} \ufffd"]
    rows = [(i, text, "rest", i, "kept") for i, text in enumerate(texts)] + [(None, passage, "rest", 9, "kept")]
    cut = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, rest string, start int, spans string"))
    assert cut.columns == ["doc_id", "text", "rest", "start", "spans"]
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: texts[0], 1: "twoî", 3: None, 4: "", 5: texts[5], 6: texts[6], 7: " \ufffd", None: passage}


def test_each_text_is_cut_once(spark, capsys):
    cut_repeats(documents(spark)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_groups_of_copies_around_the_threshold(spark):
    words = prose(200, 30).split()
    texts = []
    for i in range(400):
        text, pick = list(words), random.Random(i)
        for at in pick.sample(range(200), pick.choice([1, 3, 4])):
            text[at] = f"new{i}"
        texts.append(" ".join(text))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if group[a] != group[b] and 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = collected(similar_groups(documents(spark, texts), 3, 90))
    assert [found[i * 3 + 1]["component_id"] for i in range(len(texts))] == [g * 3 + 1 for g in group]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(spark, words, percent):
    near = [prose(120, 7).split() for _ in range(40)]
    for i, text in enumerate(near):  # a chain of copies, each one word further from the first
        text[3 * i : 3 * i + 1] = [f"new{i}"]
    texts = TEXTS + [" ".join(t) for t in near]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if (w := words_of(t)) else set() for t in texts]
    component = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = collected(similar_groups(documents(spark, texts), words, percent))
    assert [(found[i * 3 + 1]["n_shingles"], found[i * 3 + 1]["component_id"]) for i in range(len(texts))] == [(len(s), c * 3 + 1) for s, c in zip(sets, component, strict=True)]


def test_leaks_are_found_with_a_few_errors(spark):
    item = PASSAGE[:240]
    wrong = item[:50] + "#" + item[51:120] + item[123:200] + "zz" + item[200:]
    texts = [f"{prose(30, 8)} {item.upper()} {prose(9, 9)}", f"{prose(300, 10)}\n{wrong}", prose(400, 11), None, "", item[:100], item.replace(" ", "\n ")]
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, prose(40, 12))], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["errors"]) for r in find_leaks(documents(spark, texts), items).collect()}
    assert found == {1: (1, 0), 4: (1, 6), 19: (1, 0)}


def plain_distance(item, text):
    """Fewest errors of ``item`` within ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_equal_a_search_by_the_full_table(spark):
    pick, items = random.Random(13), [(1, prose(7, 20)), (2, prose(14, 21)), (3, prose(30, 22)), (4, "ba do"), (5, "ki"), (6, " \t"), (7, "")]
    texts = ["Ba  do.", "baba do", "ki!", "kiki lu", "x ki", "ki"]
    for n in range(40):
        letters = list(items[n % 3][1])
        for _ in range(pick.randint(0, 1 + len(letters) // 14)):
            letters[pick.randrange(len(letters))] = pick.choice(["", "#", "zz", "a"])
        texts.append(f"{prose(3, n)} {''.join(letters)} {prose(4, n + 50)}")
    found = {(r["doc_id"], r["item_id"]): r["errors"] for r in find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    for i, text in enumerate(texts):
        text = " ".join(text.lower().split())
        for n, item in items[:3]:
            if (errors := plain_distance(item, text)) <= (len(item) // 16 if len(item) >= 40 else 0):
                expected[i * 3 + 1, n] = errors
        expected |= {(i * 3 + 1, n): 0 for n, item in items[3:5] if re.search(rf"(?<!\w){item}(?!\w)", text)}
    assert found == expected and {item for _, item in found} == {1, 2, 3, 4, 5}


def test_license_notices_and_their_changes(spark):
    texts = [
        "Intro. Released under the MIT License. More.", "Licensed under CC BY-NC 4.0.", "the license plate", None, "",
        "Permission is hereby granted, free of charge, to any individual obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, and so on",
    ]
    found = {r["doc_id"]: (r["license"], r["changes"]) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {1: ("MIT", []), 4: ("CC-BY-NC-4.0", []), 16: ("MIT", ["-person", "+individual"])}


def test_languages_of_held_out_texts(spark):
    endings = {"aa": "ski", "bb": "eau", "cc": "ung"}
    rows = [(i, " ".join(w + endings[lang] for w in prose(40, i).split()), lang) for i in range(240) for lang in [list(endings)[i % 3]]]
    known = spark.createDataFrame([r for r in rows if r[0] < 180], "doc_id long, text string, lang string")
    model = train_language_models(known)
    found = collected(identify_language(documents(spark, [r[1] for r in rows if r[0] >= 180] + [None, "", "12 34 !", "日本語 " * 40]), model))
    assert [found[i * 3 + 1]["lang_pred"] for i in range(60)] == [r[2] for r in rows if r[0] >= 180]
    assert all(found[i * 3 + 1]["accepted"] for i in range(60))
    assert [found[i * 3 + 1]["lang_pred"] for i in (60, 61, 62)] == ["und"] * 3 and not any(found[i * 3 + 1]["accepted"] for i in range(60, 64))
    assert train_language_models(known.limit(0)) is None


def test_scores_against_plain_counts(spark):
    docs = documents(spark)
    found = collected(score_texts(docs, learn_corpus(docs.where("doc_id % 2 = 1"))))
    tokens = {i * 3 + 1: [*words_of(t), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, t in tokens.items() if i % 2 for w in t)
    total = sum(counts.values())
    for i, text in tokens.items():
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in counts for w in text), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text), rel_tol=1e-9)
        assert row["score"] < 0
    assert found[4]["score"] > found[4]["base_score"]


def test_probabilities_after_each_word_sum_to_one(spark):
    model = learn_corpus(documents(spark, ["a b a b c", "a b d", "c a b", "a c e"]))
    words = word_hashes(*text_bytes(pa.array(["a b c d e unseen"])))[0]
    events = np.append(words, np.uint64(1 << 32))
    for last in words:
        assert math.isclose(sum(10 ** model.log10(events, np.full(len(events), last))[0]), 1, abs_tol=1e-9)


def test_pairs_seen_once_count(spark):
    texts = ["red car", "blue boat", "red boat now", "blue boat now", "red sky", "old sky"]
    pairs = Counter(p for t in texts for p in zip(["<", *t.split()], [*t.split(), ">"], strict=True))
    sizes = [max(1, list(pairs.values()).count(i)) for i in (1, 2, 3, 4)]
    taken = [i - (i + 1) * sizes[0] / (sizes[0] + 2 * sizes[1]) * sizes[i] / sizes[i - 1] for i in (1, 2, 3)]
    taken = [0, *(min(max(d, 0.05 * i), 0.95 * i) for i, d in enumerate(taken, 1))]
    kinds = Counter(w for _, w in pairs)
    groups = [max(1, list(kinds.values()).count(i)) for i in (1, 2, 3, 4)]
    less = min(max(1 - 2 * groups[0] / (groups[0] + 2 * groups[1]) * groups[1] / groups[0], 0.05), 0.95)
    single = (kinds["car"] - less) / len(pairs)

    def after(last, word):
        own = {w: n for (a, w), n in pairs.items() if a == last}
        left = sum(taken[min(n, 3)] for n in own.values())
        return (own.get(word, 0) - taken[min(own.get(word, 0), 3)] + left * single) / sum(own.values())

    model = learn_corpus(documents(spark, texts))
    for last in ("red", "blue", "old"):
        tokens = word_hashes(*text_bytes(pa.array([f"{last} car"])))[0]
        assert math.isclose(10 ** model.log10(tokens[1:], tokens[:1])[0][0], after(last, "car"), rel_tol=1e-9)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    for result in (without_repeats(none), similar_groups(none), find_leaks(none, spark.createDataFrame([], "item_id long, text string")), scan_licenses(none), score_texts(none, learn_corpus(none))):
        assert result.count() == 0


def test_notices_of_other_templates(spark):
    # Made-up terms of 21 words, of which two may differ.
    terms = "Everyone may sing these songs in any hall at any time provided that the singer names the poet aloud and clearly"
    one, two = terms.replace("songs", "hymns"), terms.replace("songs", "hymns").replace("hall", "barn")
    texts = ["So: " + one, two.replace("poet", "bard"), "Everyone may sing", terms, two, "Now: " + terms.replace("Everyone", "Anyone").replace("aloud ", "")]
    found = scan_licenses(documents(spark, texts), [("Song-1.0", terms)]).collect()
    assert sorted((r["doc_id"], r["position"], r["changes"]) for r in found) == [
        (1, 4, ["-songs", "+hymns"]), (10, 0, []), (13, 0, ["-songs", "+hymns", "-hall", "+barn"]), (16, 5, ["-everyone", "+anyone", "-aloud"]),
    ]


def test_notices_of_common_licenses(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or any later version."
    texts = [
        gnu.format("program", "General Public License", "2"), gnu.format("library", "Lesser General Public License", "2.1"), gnu.format("program", "Lesser General Public License", "3"),
        gnu.format("program", "Affero General Public License", "3"), gnu.format("program", "General Public License", "3"), "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "All rights reserved.",
    ]
    found = sorted((r["doc_id"], r["license"]) for r in scan_licenses(documents(spark, texts)).collect())
    assert found == [(1, "GPL-2.0"), (4, "LGPL-2.1"), (7, "LGPL-3.0"), (10, "AGPL-3.0"), (13, "GPL-3.0"), (16, "CC-BY-SA-4.0")]


def test_notices_of_other_versions_and_names(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
    )
    short = "This program is licensed under the GNU General Public License, version 3."
    texts = [header, header.replace("3", "2"), header.replace("GNU", "GNU Lesser"), header.replace("General", "Affero General"), short, short.replace("3", "4"), short.replace("program", "work").replace("GNU", "GNU Affero")]
    found = scan_licenses(documents(spark, texts), [t for t in TEMPLATES if t[0] == "GPL-3.0"]).collect()
    assert sorted((r["doc_id"], r["license"], r["changes"]) for r in found) == [(1, "GPL-3.0", []), (13, "GPL-3.0", ["-work", "+program"])]


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, prose(200, 2), "aa"), (None, None, None), (1, prose(200, 2), "aa"), (1, prose(200, 2), "aa"), (2, prose(200, 2), None), (3, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    items = spark.createDataFrame([(None, prose(40, 12)), (1, prose(200, 2)[:200])], "item_id long, text string")
    results = {
        "repeats": without_repeats(docs), "languages": identify_language(docs, train_language_models(docs)), "scores": score_texts(docs, learn_corpus(docs)),
        "groups": similar_groups(docs), "tokens": count_tokens(docs, VOCABULARY), "packed": pack_documents(docs, VOCABULARY),
    }
    assert {name: len(r.collect()) for name, r in results.items()} == dict.fromkeys(results, len(rows))
    assert sorted(r["doc_id"] or 0 for r in find_leaks(docs, items).collect()) == [0, 1, 1, 2]
    assert scan_licenses(docs).count() == 0
    kept = sorted(((r["doc_id"] or 0, len(r["kept"])) for r in results["repeats"].collect()))
    size = len(prose(200, 2))
    assert kept == [(0, 0), (0, size), (1, size), (1, size), (2, 0), (3, 0)]
