"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every entry point of this library runs under. Wall-clock times are TIMESTAMP_NTZ, so the
# session zone only matters for conversions this library avoids; UTC keeps any that slip in harmless.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "soundgrid", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session without it gets a fresh
    scratch folder, which is then registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = posixpath.dirname(sc.getCheckpointDir())  # Spark makes a folder of its own for each application
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running soundgrid jobs")
        root = tempfile.mkdtemp(prefix="soundgrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def table_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for tables stored from the data in ``data_dir``: the same in every session, another for other data."""
    return job_dir(spark, hashlib.sha256(posixpath.normpath(data_dir).encode()).hexdigest()[:16], *parts)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's stored tables, below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "soundgrid-tables", *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used where one table feeds several branches of a job, so it is computed once, and its lineage is
    cut: a lost executor re-reads the copy instead of recomputing from the raw deliveries.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_small(df: DataFrame) -> DataFrame:
    """Write a table of few rows below the shared checkpoint folder as Parquet and continue from it.

    Spark knows the size of files, but not of what ``materialize`` keeps. So it can broadcast the table to a large one that it
    is joined with, which then needs no shuffle; a table too large for that is joined as usual.
    """
    path = job_dir(df.sparkSession, "small", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
