"""Formatting of conversations as one training text each, assembled as columns of bytes.

A turn reads ``<turn:ROLE>``, newline, its text, ``</turn>``, newline. Inside roles and texts a backslash stands before
every backslash and before every ``<turn:`` and ``</turn>``, inside roles also before ``>``; dropping these restores
the original.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.llm.arrays import text_bytes

OPENING, NAMED, CLOSING = b"<turn:", b">\n", b"</turn>\n"
PART_BYTES = 16 << 20

FORMATTED = "conv_id long, part int, formatted string, n_turns long, loss_starts array<long>, loss_ends array<long>"
READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_TURN = re.compile(r"<turn:((?:[^\\>]++|\\.)*+)>\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _escaped(data: np.ndarray, offsets: np.ndarray, more: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    mark = np.isin(data, np.frombuffer(b"\\" + more, np.uint8))
    opened = np.flatnonzero(data == ord("<"))
    for control in (OPENING, CLOSING[:-1]):
        at = opened[opened + len(control) <= offsets[np.searchsorted(offsets, opened, "right")]]
        same = np.ones(len(at), bool)
        for i, byte in enumerate(control):
            same &= data[at + i] == byte
        mark[at[same]] = True
    added = np.concatenate([[0], np.cumsum(mark)])
    out = np.full(len(data) + added[-1], ord("\\"), np.uint8)
    out[np.arange(len(data)) + added[1:]] = data
    return out, offsets + added[offsets]


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy every row of ``data`` to its own place in ``out``."""
    out[np.repeat(to - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data


def _assembled(turns: pa.Table, first: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """One text for each conversation; ``first`` has the row where each begins."""
    turns = turns.combine_chunks()
    columns = [turns[c].chunk(0) for c in ("role", "text")]
    (roles, role_at), (texts, text_at) = _escaped(*text_bytes(columns[0]), b">"), _escaped(*text_bytes(columns[1]))
    n = turns.num_rows
    sizes = np.stack([np.full(n, len(OPENING)), np.diff(role_at), np.full(n, len(NAMED)), np.diff(text_at), np.full(n, len(CLOSING))], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    starts = ends - sizes
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for column, constant in ((0, OPENING), (2, NAMED), (4, CLOSING)):
        out[starts[:, column, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    _copy(out, starts[:, 1], roles, role_at)
    _copy(out, starts[:, 3], texts, text_at)

    begins = starts[first, 0]
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learnt = np.flatnonzero(pc.equal(columns[0].fill_null(""), "assistant").to_numpy(zero_copy_only=False))
    of = np.searchsorted(first, learnt, "right") - 1
    loss_at = pa.array(np.searchsorted(of, np.arange(len(first) + 1)), pa.int32())
    loss = [pa.ListArray.from_arrays(loss_at, pa.array(chars[x[learnt, 3]] - chars[begins[of]])) for x in (starts, ends)]
    texts_at = pa.array(np.append(begins, len(out)), pa.int32()).buffers()[1]
    return pa.record_batch({
        "conv_id": turns["conv_id"].chunk(0).take(pa.array(first)), "part": pa.array(parts, pa.int32()), "formatted": pa.StringArray.from_buffers(len(first), texts_at, buffer),
        "n_turns": np.diff(first, append=n), "loss_starts": loss[0], "loss_ends": loss[1],
    })


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; the last conversation of a batch waits for the next one, unless it is longer than a part."""
    held, part, last = None, 0, ()
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        keys = held["conv_id"].combine_chunks()
        ids, null = keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (null[1:] != null[:-1])))
        ready = held.num_rows if held.slice(int(first[-1])).nbytes > PART_BYTES else int(first[-1])
        if ready:
            begun = first[first < ready]
            parts = np.zeros(len(begun), int)
            parts[0] = part if (ids[0], null[0]) == last else 0
            yield _assembled(held.slice(0, ready), begun, parts)
            last, part = (ids[begun[-1]], null[begun[-1]]), int(parts[-1]) + 1
        held = held.slice(ready) if ready < held.num_rows else None
    if held is not None:
        keys = held["conv_id"].combine_chunks()
        begun = (keys.fill_null(0)[0].as_py(), keys[0].as_py() is None)
        yield _assembled(held, np.zeros(1, int), np.array([part if begun == last else 0]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn (conv_id, turn, role, text; other columns are ignored).

    Returns one row for each conversation: the text, its number of turns, and where the texts of the role
    ``assistant`` start and end in it (in characters), which are the parts to learn. A conversation of more than about
    16 MB comes as several rows with rising ``part``, cut between turns. Turns are ordered by turn, role and text,
    nulls first; a null role or text is empty; rows without conv_id form one conversation.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_conversations, FORMATTED)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescaped(found[1]), unescaped(found[2])))
        at = found.end()
    return turns


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row, turns, loss = None, None, None

    def done() -> dict:
        return row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    names = [x.split()[0] for x in READ_BACK.split(", ")]
    types = [pa.string() if x.endswith("string") else pa.int64() for x in READ_BACK.split(", ")]
    schema = pa.schema(list(zip(names, types, strict=True)))
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if r["part"] == 0:
                if row:
                    out.append(done())
                row, turns, loss = {"conv_id": r["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, hashlib.sha256(), hashlib.sha256()
            for role, text in parse_conversation(r["formatted"]):
                turns.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            for start, end in zip(r["loss_starts"], r["loss_ends"], strict=True):
                learnt = unescaped(r["formatted"][start:end])
                loss.update(learnt.encode())
                row["loss_chars"] += len(learnt)
            row["formatted_chars"] += len(r["formatted"])
        yield pa.RecordBatch.from_pylist(out, schema)
    if row:
        yield pa.RecordBatch.from_pylist([done()], schema)


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read every one back: counts and digests of its turns and of the text to learn.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256 and loss_chars cover the unescaped texts
    under the loss mask, one after the other. Parts of a long conversation follow each other in their task.
    """
    return format_conversations(turns).mapInArrow(_digests, READ_BACK)
