"""Stored tables: Parquet folders, replaced whole on every write.

Spark's commit protocol publishes a folder only when the write job succeeds, and an overwrite
replaces earlier output, so a rerun after a stop leaves neither partial nor duplicate rows.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing earlier output; returns ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table."""
    return spark.read.parquet(path)


def report_events(stored: DataFrame) -> DataFrame:
    """Log how many events a stored table holds, and return it."""
    LOG.info("%d events detected", stored.count())
    return stored


def _manifest(root: str) -> str:
    return posixpath.join(root, "_versions")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None before the first commit."""
    try:
        listing = spark.read.parquet(_manifest(root))
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    rows = listing.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0]["path"] if rows else None


def commit_version(df: DataFrame, root: str, number: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and record it; returns its folder.

    A table that is read while its next state is computed cannot be overwritten in place, so each
    state goes to its own folder. The version list is appended only after the data is written, so a
    stopped job leaves the previous version current.

    ``number`` names the version explicitly (a stream uses its batch id, so a replayed batch rewrites
    its own version instead of adding one).
    """
    spark = df.sparkSession
    if number is None:
        previous = latest_version(spark, root)
        number = 0 if previous is None else int(previous.rsplit("-", 1)[1]) + 1
    path = posixpath.join(root, f"version-{number}")
    write_table(df, path)
    spark.createDataFrame([(number, path)], "version long, path string").write.mode("append").parquet(_manifest(root))
    return path


def latest_version_before(spark: SparkSession, root: str, number: int) -> str | None:
    """Folder of the newest committed version numbered below ``number``."""
    try:
        listing = spark.read.parquet(_manifest(root))
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    rows = listing.where(F.col("version") < number).orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0]["path"] if rows else None
