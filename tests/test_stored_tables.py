"""Stored tables belong to the data they were made from, and outlast the session."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from soundgrid.operators.current import current_readings
from soundgrid.plans.cleaning import clean_with_rolling_stats
from tests.readings import RECEIVED, SCHEMA


def rows(df):
    return sorted(map(str, df.collect()))


def test_sparse_grids_are_spread_over_tasks(spark):
    far = [(datetime(2026, month, 1), f"S{i}", 50.0, 55.0, "OK", RECEIVED) for i in range(10) for month in (1, 4)]
    made = clean_with_rolling_stats(current_readings(spark.createDataFrame(far, SCHEMA)))
    assert made.select(F.spark_partition_id().alias("task")).distinct().count() > 4
