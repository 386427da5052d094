"""File-to-file cleaning: a raw readings CSV in, the clean table as CSV out, quality counts back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundgrid.config import CleanConfig
from soundgrid.operators.quality import quality_summary
from soundgrid.plans.cleaning import clean_deliveries
from soundgrid.plans.pipeline import CLEAN_SCHEMA
from soundgrid.sources.csv_io import read_csv, read_raw_readings_csv, write_csv


def preprocess_file(spark: SparkSession, input_csv: str, output_csv: str, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Clean the readings in ``input_csv``, write the clean table to ``output_csv`` (replacing earlier
    output) and return its total, OK and missing-or-outlier row counts."""
    write_csv(clean_deliveries(read_raw_readings_csv(spark, input_csv), cfg), output_csv)
    return quality_summary(read_csv(spark, output_csv, CLEAN_SCHEMA))
