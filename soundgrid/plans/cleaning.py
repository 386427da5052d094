"""The cleaning job: current readings to a clean table on each site's regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.config import CleanConfig, ReadingColumns, rolling_column_names, rolling_min_periods
from soundgrid.functions.timebins import MICROS_PER_SECOND, epoch_micros, floor_div
from soundgrid.operators.clean import clean_levels, label_quality
from soundgrid.operators.current import current_readings
from soundgrid.operators.grid import align_to_grid, site_time_bounds
from soundgrid.operators.rolling import CHUNK, INDEX, ROLLING_CHUNK_ROWS

DEFAULT_COLUMNS = ReadingColumns()
CLEAN_COLUMNS = ["timestamp", "site", "LAeq_dB", "LAmax_dB", "quality_flag", "received_at", "data_quality"]


def clean_current(
    current: DataFrame,
    cfg: CleanConfig = CleanConfig(),
    site_steps: DataFrame | None = None,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Clean current readings (one per site and time).

    In order: the MISSING mask, the outlier strategy, alignment to each site's grid (first to last
    reading in ``cfg.step_seconds`` steps, or the per-site steps of ``site_steps``), and the quality
    label. The row-wise steps come first; they commute with alignment, which only selects rows and
    inserts empty ones. Further columns of ``current`` follow the quality label; they are NULL on inserted rows.
    """
    leveled = clean_levels(current, cfg, cols)
    aligned = align_to_grid(leveled, cfg.step_seconds, site_steps, cols)
    known = [cols.time, cols.site, cols.laeq, cols.lamax, cols.flag, cols.received]
    return label_quality(aligned, cols).select(*known, "data_quality", *(c for c in current.columns if c not in known))


def clean_deliveries(
    raw: DataFrame,
    cfg: CleanConfig = CleanConfig(),
    site_steps: DataFrame | None = None,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Merge raw deliveries into current readings, then clean them."""
    return clean_current(current_readings(raw, cols), cfg, site_steps, cols)


def clean_with_rolling_stats(
    current: DataFrame,
    window: int = 15,
    cfg: CleanConfig = CleanConfig(),
    cols: ReadingColumns = DEFAULT_COLUMNS,
    chunk_rows: int = ROLLING_CHUNK_ROWS,
) -> DataFrame:
    """The clean table with rolling statistics, built with a single shuffle of the readings.

    Equal to ``add_rolling_stats(clean_current(current, cfg), window, keep_position=True)``. Each
    reading's grid position ``_idx`` and chunk follow from its time alone, so readings (with halo
    copies for the next chunk) and the grid slots of every chunk, generated where that chunk lands,
    meet in one partitioning by (site, chunk). There, one sorted pass picks the reading of each grid
    time, drops off-grid readings, inserts empty slots and computes the trailing statistics; episode
    detection continues in the same partitions.
    """
    if window < 3:
        raise ValueError("the rolling window must hold at least 3 rows")
    size = max(int(chunk_rows), window)
    # A fixed count: adaptive execution would merge partitions by their few readings, before the slots exist.
    parts = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step_us = cfg.step_seconds * MICROS_PER_SECOND
    halo = window - 1
    mean_col, std_col = rolling_column_names(window)
    leveled = clean_levels(current, cfg, cols)

    bounds = site_time_bounds(current, cfg.step_seconds, None, cols).withColumn(
        "_first_idx", floor_div(epoch_micros("first_time"), step_us)
    )
    # the last slot is the last whole step after the first time, not the slot holding the last time
    bounds = bounds.withColumn("_last_idx", F.col("_first_idx") + F.col("grid_rows") - 1)
    chunks = bounds.select(
        cols.site,
        "first_time",
        "_first_idx",
        "_last_idx",
        F.explode(F.sequence(floor_div(F.col("_first_idx"), size), floor_div(F.col("_last_idx"), size))).alias(CHUNK),
    ).repartition(parts, cols.site, CHUNK)
    lo = F.greatest(F.col(CHUNK) * size - halo, F.col("_first_idx"))
    hi = F.least(F.col(CHUNK) * size + size - 1, F.col("_last_idx"))
    slots = chunks.select(cols.site, CHUNK, "first_time", "_first_idx", F.explode(F.sequence(lo, hi)).alias(INDEX))
    grid = slots.select(
        cols.site,
        CHUNK,
        F.timestamp_add("MICROSECOND", (F.col(INDEX) - F.col("_first_idx")) * step_us, F.col("first_time")).alias(cols.time),
        INDEX,
        F.lit(True).alias("_slot"),
        F.lit(None).cast(_reading_struct(leveled, cols)).alias("_reading"),
    )

    idx = floor_div(epoch_micros(cols.time), step_us)
    own = floor_div(idx, size)
    targets = F.when(idx - own * size >= size - halo, F.array(own, own + 1)).otherwise(F.array(own))
    readings = leveled.select(
        cols.site,
        F.explode(targets).alias(CHUNK),
        cols.time,
        idx.alias(INDEX),
        F.lit(False).alias("_slot"),
        F.struct(cols.laeq, cols.lamax, cols.flag, cols.received).alias("_reading"),
    ).repartition(parts, cols.site, CHUNK)

    merged = (
        grid.unionByName(readings)
        .groupBy(cols.site, CHUNK, cols.time)
        .agg(F.max("_slot").alias("_on_grid"), F.max(INDEX).alias(INDEX), F.max("_reading").alias("_reading"))
        .where(F.col("_on_grid"))
    )
    frame = Window.partitionBy(cols.site, CHUNK).orderBy(cols.time).rowsBetween(-halo, 0)
    level = F.col(f"_reading.{cols.laeq}")
    enough = F.count(level).over(frame) >= rolling_min_periods(window)
    rolled = merged.select(
        cols.site,
        CHUNK,
        cols.time,
        INDEX,
        "_reading",
        F.when(enough, F.avg(level).over(frame)).alias(mean_col),
        F.when(enough, F.stddev_samp(level).over(frame)).alias(std_col),
    ).where(floor_div(F.col(INDEX), size) == F.col(CHUNK))
    clean = rolled.select(
        cols.time,
        cols.site,
        F.col(f"_reading.{cols.laeq}").alias(cols.laeq),
        F.col(f"_reading.{cols.lamax}").alias(cols.lamax),
        F.col(f"_reading.{cols.flag}").alias(cols.flag),
        F.col(f"_reading.{cols.received}").alias(cols.received),
        mean_col,
        std_col,
        INDEX,
        CHUNK,
    )
    labelled = label_quality(clean, cols)
    return labelled.select(
        cols.time, cols.site, cols.laeq, cols.lamax, cols.flag, cols.received, "data_quality", mean_col, std_col, INDEX, CHUNK
    )


def _reading_struct(df: DataFrame, cols: ReadingColumns) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"{c}:{fields[c]}" for c in (cols.laeq, cols.lamax, cols.flag, cols.received)) + ">"
