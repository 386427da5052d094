"""Level counts that add up: how often each level occurs in a bin, from which all wider bins follow exactly.

Levels have one decimal, so a day of any number of sites takes at most some hundred rows. Means, exact percentiles and maxima
of months, years and whole networks come from sums of these rows, without another pass over the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns

DEFAULT_COLUMNS = ReadingColumns()


def count_levels(readings: DataFrame, keys: Sequence[str], cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """``keys, LAeq_dB, n, LAmax_max``: rows of each level, those without a level included."""
    return readings.groupBy(*keys, cols.laeq).agg(F.count(F.lit(1)).alias("n"), F.max(cols.lamax).alias("LAmax_max"))


def merge_counts(counts: DataFrame, keys: Sequence[str], cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The counts of coarser ``keys``."""
    return counts.groupBy(*keys, cols.laeq).agg(F.sum("n").alias("n"), F.max("LAmax_max").alias("LAmax_max"))


def metrics_of_counts(counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (95,), cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """``keys, LAeq_mean, LAeq_p.., LAmax_max, n_samples`` of all readings counted under each key.

    Percentiles are exact and interpolated like those of the window metrics.
    """
    level = F.col(cols.laeq)
    valid = F.sum(F.when(level.isNotNull(), F.col("n")))
    return counts.groupBy(*keys).agg(
        (F.sum(level * F.col("n")) / valid).alias("LAeq_mean"),
        *(F.percentile(level, p / 100, F.col("n")).alias(f"LAeq_p{p}") for p in percentiles),
        F.max("LAmax_max").alias("LAmax_max"),
        F.coalesce(valid, F.lit(0)).alias("n_samples"),
    )
