"""Small made-up documents with odd rows: null, empty, blank, long, repeated, control characters."""

import random

SYLLABLES = ["ba", "do", "ki", "lu", "mer", "non", "pra", "sti", "tu", "vel"]


def prose(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


PASSAGE = prose(60, 1)
TEXTS = [
    prose(200, 2), prose(200, 2), prose(200, 2).replace("ba", "BA", 3), prose(200, 2) + " end", f"{prose(50, 3)} {PASSAGE} {prose(50, 4)}",
    f"{prose(80, 5)} {PASSAGE}", None, "", " \t\n", "one", "ONE", "é" * 90, "a" * 700, "x\x00y \x1c ² <|endoftext|> don't  stop\n\n", prose(6000, 6), "日本語 テキスト " * 30, f"{PASSAGE} {PASSAGE}", "12 34",
]


def documents(spark, texts=None):
    """doc_id and text, and more columns whose names the operators use themselves."""
    rows = [(i * 3 + 1, text, "extra", i, 0) for i, text in enumerate(TEXTS if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int, size int").repartition(3)


def collected(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}
