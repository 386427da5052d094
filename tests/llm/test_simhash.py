"""Fingerprints and their groups against plain versions."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from soundgrid.llm.groups import connected
from soundgrid.llm.simhash import fingerprints, grid_cells, linked_in_cells, near_duplicates


def plain_fingerprint(text: str | None, words: int = 4) -> int:
    found = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    grams = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(links, ids) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


ODD_TEXTS = [None, "", "  ", "one", "ONE ", "one two", "\ta b\x0b c\r\nd  e", "É x Y z É x Y z", "  a b c d", "a b c d a b c d a b c d", "z" * 5000 + " y" * 300, " a b c d"]


def test_fingerprints_equal_plain_ones():
    texts = [*ODD_TEXTS, *(" ".join(map(str, np.random.default_rng(i).integers(0, 50, i))) for i in range(1, 40))]
    assert fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(x) for x in texts]
    assert fingerprints(pa.array([], pa.string())).tolist() == []
    assert fingerprints(pa.array([None, ""], pa.string())).tolist() == [0, 0]


@pytest.mark.parametrize("spread", [3, 9])
def test_cells_join_all_near_fingerprints(spread):
    rng = np.random.default_rng(spread)
    bases = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    prints = rng.choice(bases, 1500)
    for _ in range(spread):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    prints = np.unique(np.concatenate([prints, np.array([0, 2**64 - 1, 15], np.uint64)]))
    cells, of = grid_cells(prints)
    found = linked_in_cells(cells, prints[of])
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 4, 1))
    ids = prints.tolist()
    assert plain_groups(list(zip(*(x.tolist() for x in found))), ids) == plain_groups([(ids[i], ids[j]) for i, j in zip(a, b)], ids)


def test_groups_of_links(spark):
    rng = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(-300, -100)]
    links = [*chain, *((5000, int(i)) for i in range(4000, 4100)), *map(tuple, rng.integers(0, 900, (500, 2)).tolist()), (7000, 7000)]
    found = {r["id"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    plain = plain_groups(links, {x for link in links for x in link})
    alone = {x for x in plain if not any(x in link and link[0] != link[1] for link in links)}
    assert found == {x: group for x, group in plain.items() if x not in alone}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    rng = np.random.default_rng(4)
    base = [str(x) for x in rng.integers(0, 10_000, 400)]
    texts = [*ODD_TEXTS, " ".join(base)]
    for i in range(60):
        copy = list(base)
        copy[int(rng.integers(400))] = f"changed{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(map(str, rng.integers(0, 10_000, 100))) for _ in range(100)]
    rows = [(i - 5, text, i) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()}
    prints = {i: plain_fingerprint(text) for i, text, _ in rows}
    groups = plain_groups([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4], prints)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, "e f g h"), (3, "a b c d"), (3, "a b c d")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
