"""Sensor faults: outages and stretches in which a sensor repeats one value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns
from soundgrid.operators.rolling import CHUNK, INDEX, ROLLING_CHUNK_ROWS, floor_div

DEFAULT_COLUMNS = ReadingColumns()


def equal_runs(rows: DataFrame, value: Column, cols: ReadingColumns = DEFAULT_COLUMNS, chunk_rows: int = ROLLING_CHUNK_ROWS) -> DataFrame:
    """Maximal runs of adjacent rows of a site with one ``value`` (never NULL): site, value, start_time, end_time, n_rows.

    Rows need their position ``_idx``, which may skip numbers. Runs are found within chunks of positions; only the first
    and the last run of each chunk are ordered per site, to join those that go on in the next chunk with rows.
    """
    spread = rows.select(cols.site, cols.time, value.alias("value"), floor_div(F.col(INDEX), chunk_rows).alias(CHUNK))
    in_chunk = Window.partitionBy(cols.site, CHUNK).orderBy(cols.time)
    changed = F.coalesce(F.col("value") != F.lag("value").over(in_chunk), F.lit(True))
    part = F.sum(F.col("_changed").cast("long")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    parts = spread.withColumn("_changed", changed).withColumn("_part", part).groupBy(cols.site, CHUNK, "_part").agg(
        F.min("value").alias("value"), F.min(cols.time).alias("start_time"), F.max(cols.time).alias("end_time"), F.count(F.lit(1)).alias("n_rows")
    )
    last = F.max("_part").over(Window.partitionBy(cols.site, CHUNK))
    # Inner runs stay with their chunk, so that no partition grows with a site's history.
    placed = parts.withColumn("_last", last).withColumn("_among", F.when((F.col("_part") == 1) | (F.col("_part") == F.col("_last")), F.lit(None)).otherwise(F.col(CHUNK)))
    order = Window.partitionBy(cols.site, "_among").orderBy(CHUNK, "_part")
    goes_on = F.coalesce((F.col("_part") == 1) & (F.col("value") == F.lag("value").over(order)), F.lit(False))
    run = F.sum((~F.col("_goes_on")).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = placed.withColumn("_goes_on", goes_on).withColumn("_run", run).groupBy(cols.site, "_among", "_run")
    return runs.agg(
        F.min("value").alias("value"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n_rows").alias("n_rows")
    ).drop("_among", "_run")


def sensor_faults(clean: DataFrame, min_rows: int = 15, cols: ReadingColumns = DEFAULT_COLUMNS, chunk_rows: int = ROLLING_CHUNK_ROWS) -> DataFrame:
    """Faults of at least ``min_rows`` rows in a clean table with ``_idx``: site, fault, start_time, end_time, n_rows.

    ``missing`` is a run of rows without LAeq, ``stuck`` a run of rows with exactly one LAeq, across rows without any.
    """
    level = F.col(cols.laeq)
    missing = equal_runs(clean, level.isNull(), cols, chunk_rows).where("value").withColumn("fault", F.lit("missing"))
    stuck = equal_runs(clean.where(level.isNotNull()), level, cols, chunk_rows).withColumn("fault", F.lit("stuck"))
    columns = [F.col(cols.site).alias("site"), "fault", "start_time", "end_time", "n_rows"]
    return missing.select(*columns).unionByName(stuck.select(*columns)).where(F.col("n_rows") >= min_rows)
