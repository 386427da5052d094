"""Large sorted tables of 64-bit numbers, kept as files in the shared folder and mapped into memory by workers."""

from __future__ import annotations

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundgrid.session import job_dir


def shard_starts(spark: SparkSession) -> np.ndarray:
    """First keys of equal ranges of 64-bit hashes, a power of two of them and at least four for each shuffle partition."""
    bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    return np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)


def by_shard(keys: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """The shards that sorted keys fall in, each with the places where its keys begin and end."""
    edges = [*np.searchsorted(keys, starts), len(keys)]
    return [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own below the shared one, as a URI."""
    folder = job_dir(spark, name, uuid.uuid4().hex)
    return folder if ":" in folder else f"file://{folder}"


def store(folder: str, *columns: np.ndarray) -> str:
    """Write columns of 64-bit numbers to a file of its own and return where it is."""
    path = posixpath.join(folder, uuid.uuid4().hex)
    system, at = fs.FileSystem.from_uri(path)
    system.create_dir(posixpath.dirname(at))
    with system.open_output_stream(at) as out:
        for column in columns:
            out.write(np.ascontiguousarray(column).tobytes())
    return path


@functools.lru_cache(maxsize=4096)
def mapped(path: str, columns: int) -> np.ndarray:
    """The columns of a stored file; one on remote storage is first copied, once for each worker."""
    system, at = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(at, np.uint64, "r").reshape(columns, -1)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(at) as data:
        while block := data.read(1 << 20):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, np.uint64, "r").reshape(columns, -1)


@dataclass
class SortedFiles:
    """Files that together hold sorted keys with their values; ``firsts`` has the first key of each."""

    firsts: np.ndarray
    paths: list[str]
    columns: int

    @classmethod
    def of(cls, rows: list, columns: int) -> SortedFiles:
        rows = sorted((np.uint64(first % (1 << 64)), path) for first, path in rows)
        return cls(np.array([first for first, _ in rows], np.uint64), [path for _, path in rows], columns)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of sorted keys, a row for each column; 0 for keys that are not there."""
        found = np.zeros((self.columns - 1, len(keys)), np.int64)
        edges = [*np.searchsorted(keys, self.firsts), len(keys)]
        for path, a, b in zip(self.paths, edges, edges[1:], strict=False):
            if a < b:
                known, *values = mapped(path, self.columns)
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                hit = known[at] == keys[a:b]
                for row, value in zip(found, values, strict=True):
                    row[a:b][hit] = value[at[hit]]
        return found


def sorted_files(table: DataFrame, folder: str) -> SortedFiles:
    """Store a table of whole numbers, sorted by its first column as unsigned numbers."""
    key, n = table.columns[0], len(table.columns)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if full := [batch for batch in batches if batch.num_rows]:
            columns = [np.asarray(c).astype(np.int64) for c in pa.Table.from_batches(full).drop_columns("order").columns]
            yield pa.record_batch({"first": columns[0][:1], "path": pa.array([store(folder, *columns)])})

    order = table.withColumn("order", F.col(key).bitwiseXOR(F.lit(-(1 << 63))))
    files = order.repartitionByRange("order").sortWithinPartitions("order").mapInArrow(stored, "first long, path string").collect()
    return SortedFiles.of(files, n)
