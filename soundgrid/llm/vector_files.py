"""Vectors in a table of small files, which every task can read one after the other."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from soundgrid.session import job_dir

FILE_ROWS = 2048
SLAB_VALUES = 1 << 20


def stored_rows(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Write a table to the shared folder: the stored table and its files, of about ``FILE_ROWS`` rows or fewer each."""
    spark = rows.sparkSession
    path = job_dir(spark, "vectors", uuid.uuid4().hex)
    rows.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored, sorted(stored.inputFiles())


def same_size(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a batch whose lists ``v`` have the same size, some at a time, and these lists as a matrix."""
    sizes = np.asarray(batch["v"].value_lengths())
    for size in np.unique(sizes).tolist():
        rows, step = np.flatnonzero(sizes == size), max(64, SLAB_VALUES // size)
        for i in range(0, len(rows), step):
            some = batch.take(pa.array(rows[i : i + step]))
            yield some, np.asarray(some["v"].flatten(), float).reshape(-1, size)


def read_rows(path: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a stored file with ``size`` components."""
    system, at = fs.FileSystem.from_uri(path)
    with system.open_input_file(at) as file:
        batches = pq.read_table(file).combine_chunks().to_batches()
    for batch in batches:
        yield from (x for x in same_size(batch) if x[1].shape[1] == size)
