"""Exploding integer ranges in bounded pieces, so a long range never sits in one array or one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_CHUNK = 4096


def explode_range(df: DataFrame, count_col: str, out_col: str, chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per ``k`` in ``0 .. count - 1`` for every input row, keeping the input's other columns.

    Pieces of ``chunk`` values are listed first and spread over ``spark.sql.shuffle.partitions``
    tasks by a repartition with a fixed count (adaptive execution does not fold it back into one
    task); only then is each piece exploded.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keep = [c for c in df.columns]
    pieces = df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / chunk).cast("long")))
    ).repartition(parts, *keep[:1], "_piece")
    lo = F.col("_piece") * chunk
    hi = F.least(lo + chunk, F.col(count_col)) - 1
    return pieces.select(*keep, F.explode(F.sequence(lo, hi)).alias(out_col))
