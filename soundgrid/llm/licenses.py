"""License notices in texts, told apart by how much a template helps to compress them."""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Public license notices, by SPDX identifier. "All rights reserved" is none: it grants nothing.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

SIGN_WORDS = 3
NOTICES = "doc_id long, position long, license string, notice string, saved double, changes array<string>"

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_NAME = re.compile(r"((?:\b[A-Z0-9][\w.-]*\s+)+)Licen[cs]e\b")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def changes_allowed(words: int) -> int:
    """One word in ten may be replaced, dropped or added."""
    return words // 10


def _telling(word: str) -> bool:
    return word[0].isupper() or any(c.isdigit() for c in word)


def deciding_words(name: str, text: str) -> set[str]:
    """Words of a template that tell its license from others: numbers, and what it is called."""
    called = {w for run in _NAME.findall(text) for w in words_of(run)} - {"a", "an", "the", "this"}
    parts = set(name.lower().split("-"))
    return called | {w.lower() for w in _WORD.findall(text) if any(c.isdigit() for c in w) or (_telling(w) and parts.issuperset(w.lower().split("-")))}


def fewest_changes(template: list[str], text: list[str], deciding: set[str], most: int) -> tuple[int, list[tuple[str, ...]]] | None:
    """How many words from the start of ``text`` on are the whole template, with the fewest changes, and these in order.

    None if that takes more than ``most``. Both start with the same word. Deciding words stay as they are, and no number or
    capitalised word may join them, as in "GNU Lesser General Public License".
    """
    a, b = [w.lower() for w in template], [w.lower() for w in text]
    decides = [w in deciding for w in a] + [False]

    def same(i: int, j: int) -> int:
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        return i

    # For each shift between template and text: how far the template is matched after so many changes.
    reached = {0: (same(0, 0), [])}
    for n in range(most + 1):
        if ends := [shift for shift, (i, _) in reached.items() if i == len(a)]:
            shift = min(ends, key=abs)
            return len(a) + shift, reached[shift][1]
        if n == most:
            return None
        further: dict[int, tuple[int, list[tuple[str, ...]]]] = {}
        for shift, (i, changes) in sorted(reached.items(), key=lambda x: abs(x[0])):
            j, steps = i + shift, []
            if j < len(b):
                beside = decides[i - 1] or decides[i + 1] if i < len(a) else False
                if i < len(a) and not decides[i] and not (beside and _telling(text[j]) and not _telling(template[i])):
                    steps.append((shift, i + 1, ("-" + a[i], "+" + b[j])))
                if not (decides[i - 1] and decides[i]) and not ((decides[i - 1] or decides[i]) and _telling(text[j])):
                    steps.append((shift + 1, i, ("+" + b[j],)))
            if i < len(a) and not decides[i]:
                steps.append((shift - 1, i + 1, ("-" + a[i],)))
            for to, at, change in steps:
                at = same(at, at + to)
                if to not in further or at > further[to][0]:
                    further[to] = at, [*changes, change]
        reached = further
    return None


def pieces(words: list[str]) -> list[tuple[int, list[str]]]:
    """The first words of each piece of a template, and where they stand in it.

    There is one piece more than words may differ, so one piece stands unchanged in every notice.
    """
    n = changes_allowed(len(words)) + 1
    edges = [i * len(words) // n for i in range(n + 1)]
    return [(a, words[a:b][:SIGN_WORDS]) for a, b in zip(edges, edges[1:], strict=False)]


def signs(templates: list[tuple[str, str]]) -> str:
    """A pattern that every text with a notice matches: the first words of any piece of a template."""
    found = {r"[\W_]+".join(map(re.escape, piece)) for _, text in templates for _, piece in pieces(words_of(text))}
    return r"(?iu)(?:" + "|".join(sorted(found)) + ")"


class _Templates:
    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = [(name, _WORD.findall(text), deciding_words(name, text)) for name, text in templates]
        self.signs: dict[str, list[tuple[int, int, list[str]]]] = {}
        for k, (_, words, _) in enumerate(self.templates):
            for at, piece in pieces([w.lower() for w in words]):
                if piece:
                    self.signs.setdefault(piece[0], []).append((k, at, piece))
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        raw = zstandard.DICT_TYPE_RAWCONTENT
        self.given = [zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict((text + " ").encode() * 2, dict_type=raw)) for _, text in templates]

    def notices(self, text: str) -> list[tuple[int, str, str, float, list[str]]]:
        """Position, license, notice, saved and changes. Of notices that overlap, the one whose template saves most."""
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b] for a, b in places]
        small = [w.lower() for w in words]
        found, after = [], [0] * len(self.templates)
        for i, word in enumerate(small):
            for k, at, piece in self.signs.get(word, ()):
                if i < after[k] or small[i : i + len(piece)] != piece:
                    continue
                name, template, deciding = self.templates[k]
                most = changes_allowed(len(template))
                right = fewest_changes(template[at:], words[i : i + len(template) - at + most], deciding, most)
                if not right:
                    continue
                left = fewest_changes(template[at::-1], words[max(0, i - at - most) : i + 1][::-1], deciding, most - len(right[1]))
                if not left:
                    continue
                after[k] = i + right[0]
                start, end = places[i + 1 - left[0]][0], places[after[k] - 1][1]
                block = text[start:end].encode()
                alone = len(self.plain.compress(block))
                saved = alone - len(self.given[k].compress(block))
                found.append((saved, len(template), name, start, end, saved / alone, [w for change in left[1][::-1] + right[1] for w in change]))
        kept: list[tuple[int, int, str, float, list[str]]] = []
        for _, _, name, start, end, share, changes in sorted(found, reverse=True):
            at = bisect.bisect(kept, start, key=lambda x: x[0])
            if (not at or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, name, share, changes))
        return [(start, name, text[start:end], share, changes) for start, end, name, share, changes in kept]


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License notices of documents (doc_id, text): doc_id, position, license, notice, saved, changes.

    A notice has the words of a template, of which one in ten may differ, but never a number or the name of the license.
    ``changes`` has these words as ``-dropped`` and ``+added``, a replaced word as both. Each template serves as a
    dictionary for compressing its notices; ``saved`` is the share of the size that this saves. Where notices of several
    templates overlap, the one that saves most is reported. Texts without a notice, null or empty give no row.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Templates(templates)
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True) for found in known.notices(text)]
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(pa.string()))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [x.split()[0] for x in NOTICES.split(", ")])

    return documents.where(F.col("text").rlike(signs(templates))).select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, NOTICES)
