"""Token counts, packing, conversations and vector search against plain versions."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundgrid.llm import byte_pairs
from soundgrid.llm.byte_pairs import count_tokens
from soundgrid.llm.chat import format_conversations, formatting_digests, parse_conversation
from soundgrid.llm.packing import pack_documents, packing_plan
from soundgrid.llm.vector_search import nearest_by_inner_product
from tests.llm.rows import TEXTS, collected, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return {i * 3 + 1: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_counts_equal_the_library(spark, ids):
    found = collected(count_tokens(documents(spark), VOCABULARY))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(x) for i, x in ids.items()}
    assert {i: r["n_bytes"] for i, r in found.items()} == {i * 3 + 1: len((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_frequent_words_are_kept_and_rare_ones_forgotten(monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_WORDS", 10)
    worked = []
    kept = byte_pairs._Kept(lambda word: worked.append(word) or len(word))
    for i in range(100):
        assert kept["often"] == 5 and kept[f"rare{i}"] == len(f"rare{i}")
        assert len(kept) <= 10 and len(kept.older) <= 10
    assert worked.count("often") == 1 and len(worked) == 101


def test_packed_pieces_hold_all_tokens(spark, ids):
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in pack_documents(documents(spark), VOCABULARY, 128).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["piece"]] = r
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 128
    for doc_id, x in ids.items():
        whole, at = np.array([*x, 2], "<u4"), 0
        for _, r in sorted(pieces[doc_id].items()):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(whole[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(whole) and all(r["length"] == 128 for i, r in pieces[doc_id].items() if i)
    assert pack_documents(documents(spark).limit(0), VOCABULARY).count() == 0


def fewest_sequences(counts: dict[int, int], size: int) -> int:
    """No packing takes fewer (Martello and Toth): for each limit, pieces from it on must fit beside those over half a sequence."""
    bounds = []
    for limit in range(1, size // 2 + 1):
        alone = sum(n for x, n in counts.items() if x > size - limit)
        large = {x: n for x, n in counts.items() if size // 2 < x <= size - limit}
        rest = sum(x * n for x, n in counts.items() if limit <= x <= size // 2) - sum((size - x) * n for x, n in large.items())
        bounds.append(alone + sum(large.values()) + max(0, -(-rest // size)))
    return max(bounds)


def test_plans_fill_gaps_exactly():
    assert packing_plan({60: 4, 40: 1, 20: 4, 10: 2, 30: 1}, 100)[1] == 5
    counts = dict(enumerate(np.random.default_rng(1).integers(0, 50, 100).tolist(), 1))
    blocks, sequences = packing_plan(counts, 100)
    assert {n: int(blocks[blocks[:, 0] == n, 2].sum()) for n in counts} == counts
    assert sequences == fewest_sequences(counts, 100) == 1330


def test_conversations_come_back(spark):
    # Made-up turns full of the control strings of the format.
    turns = [
        (1, 0, "user", "\\</turn>\n<turn:x>"), (1, 1, "assistant", "é\\\\ </turn"), (1, 2, "assistant", ">"), (2, 5, "a>\n", None), (2, 5, None, ""),
        (3, None, "assistant", "日本"), (None, 1, "user", "lost"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(9))
    found = {r["conv_id"]: r for r in format_conversations(frame).collect()}
    assert parse_conversation(found[1]["formatted"]) == [(role, text) for _, _, role, text in turns[:3]]
    assert parse_conversation(found[2]["formatted"]) == [("", ""), ("a>\n", "")] and set(found) == {1, 2, 3, None}
    row = found[3]
    assert row["formatted"][row["loss_starts"][0] : row["loss_ends"][0]] == "日本"
    assert {r["conv_id"]: r["loss_chars"] for r in formatting_digests(frame).collect()} == {1: 11, 2: 0, 3: 2, None: 0}
    assert formatting_digests(frame.limit(0)).count() == 0


def test_nearest_vectors_equal_all_products(spark):
    random = np.random.default_rng(2)
    vectors = [(i, [round(float(x), 1) for x in random.normal(size=7)]) for i in range(300)] + [(300, [0.5] * 7), (301, [0.5] * 7)]
    odd = [(302, None), (303, [1.0, None]), (304, [float("nan")] * 7), (305, []), (320, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = defaultdict(list)
    for r in nearest_by_inner_product(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors}
    plain = {i: sorted(((j, int(whole[i] @ whole[j])) for j in whole if j != i), key=lambda x: (-x[1], x[0]))[:5] for i in whole if i % 20 == 0}
    assert found == plain
    assert nearest_by_inner_product(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
