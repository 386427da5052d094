"""The input tables of a monitoring network, read from Parquet with only the columns the jobs use."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

READING_COLUMNS = ["timestamp", "site", "LAeq_dB", "LAmax_dB", "quality_flag", "received_at"]


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings: ``timestamp, site, LAeq_dB, LAmax_dB, quality_flag, received_at``."""
    return spark.read.parquet(table_path(data_dir, "noise_readings")).select(*READING_COLUMNS)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry of measuring points."""
    return spark.read.parquet(table_path(data_dir, "monitoring_sites"))


def read_site_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered site's logging interval: ``site, step_seconds``."""
    return read_sites(spark, data_dir).selectExpr("site", "sample_interval_s AS step_seconds")


def read_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV uploads: ``file_id, site, file_name, uploaded_at, content``."""
    return spark.read.parquet(table_path(data_dir, "logger_files"))
