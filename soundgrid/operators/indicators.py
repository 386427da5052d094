"""Noise indicators by time of day, and a site's usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns
from soundgrid.operators.windows import Bins, assign_bins, empty_bins

DEFAULT_COLUMNS = ReadingColumns()


def _level(energy: Column) -> Column:
    return 10 * F.log10(energy)


def noise_indicators(clean: DataFrame, bins: Bins = Bins("month_end"), cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Energy means of LAeq per site and bin: timestamp, site, Lday, Levening, Lnight, Lden, n_samples.

    Day is 07:00-19:00, evening 19:00-23:00, night the rest; Lden weighs them by their hours, with 5 dB added to the
    evening and 10 dB to the night. An indicator without values is NULL, and so is Lden if one of the three is.
    """
    rows = assign_bins(clean.select(cols.site, cols.time, cols.laeq), bins, cols)
    hour = F.hour(cols.time)
    energies = rows.select(cols.site, "_bin", hour.alias("_hour"), F.pow(F.lit(10.0), F.col(cols.laeq) / 10).alias("_energy"))
    both = energies.unionByName(empty_bins(rows, bins, cols), allowMissingColumns=True)
    day, evening = F.col("_hour").between(7, 18), F.col("_hour").between(19, 22)
    means = both.groupBy(cols.site, "_bin").agg(
        F.avg(F.when(day, F.col("_energy"))).alias("_day"),
        F.avg(F.when(evening, F.col("_energy"))).alias("_evening"),
        F.avg(F.when(~day & ~evening, F.col("_energy"))).alias("_night"),
        F.count("_energy").alias("n_samples"),
    )
    whole = (12 * F.col("_day") + 4 * F.col("_evening") * 10**0.5 + 8 * F.col("_night") * 10) / 24
    return means.select(
        F.col("_bin").alias("timestamp"), F.col(cols.site).alias("site"), _level(F.col("_day")).alias("Lday"),
        _level(F.col("_evening")).alias("Levening"), _level(F.col("_night")).alias("Lnight"), _level(whole).alias("Lden"), "n_samples",
    )


def with_usual_level(clean: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Add ``usual_mean`` and ``usual_std``: LAeq of the site in the same hour of day, over all dates."""
    hourly = clean.withColumn("_hour", F.hour(cols.time))
    usual = hourly.groupBy(cols.site, "_hour").agg(F.avg(cols.laeq).alias("usual_mean"), F.stddev_samp(cols.laeq).alias("usual_std"))
    return hourly.join(usual, [cols.site, "_hour"]).drop("_hour")
