"""Trailing rolling statistics per site, computed in parallel chunks of each site's series.

A window partitioned by site alone runs a whole site in one task; one busy site can hold a third of
all rows. Instead every row gets a dense position ``_idx`` within its site (0, 1, 2, ... in time order)
and the series is cut into chunks of ``chunk_rows`` positions. The last ``window - 1`` rows of each
chunk are also copied into the next chunk as a halo, so every row's trailing frame lies inside its own
chunk partition. Frames are exact, the halo costs ``(window - 1) / chunk_rows`` extra rows, and the
window partitions are bounded by ``chunk_rows + window`` rows whatever the skew between sites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns, rolling_column_names, rolling_min_periods
from soundgrid.functions.timebins import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros, floor_div

DEFAULT_COLUMNS = ReadingColumns()
ROLLING_CHUNK_ROWS = 4096
INDEX = "_idx"
CHUNK = "_chunk"


def grid_position(time_col: str, step_seconds: int):
    """Dense position on a regular grid of ``step_seconds``: consecutive grid times differ by one.

    Exact for any grid origin, since grid times are the origin plus whole steps.
    """
    return floor_div(epoch_micros(time_col), int(step_seconds) * MICROS_PER_SECOND)


def dense_row_index(
    df: DataFrame, keys: Sequence[str], time_col: str, chunk_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Add ``_idx``, the 0-based row number within ``keys`` in ``time_col`` order, without a per-key sort.

    Rows are counted per key and day; a running sum over that small table gives each day's offset,
    and a row number within the day completes the position. Times must be unique within a key.
    """
    day = floor_div(epoch_micros(time_col), chunk_micros)
    tagged = df.withColumn("_day", day)
    counts = tagged.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, "_day").orderBy(time_col)
    joined = tagged.join(offsets, on=[*keys, "_day"], how="inner")
    return joined.withColumn(INDEX, F.col("_offset") + F.row_number().over(local) - 1).drop("_day", "_offset")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_seconds: int | None,
) -> DataFrame:
    """Add ``_idx``: from the grid step when the input is a complete regular grid, else by counting rows."""
    if INDEX in df.columns:
        return df
    if step_seconds:
        return df.withColumn(INDEX, grid_position(time_col, step_seconds))
    return dense_row_index(df, keys, time_col)


def add_rolling_stats(
    df: DataFrame,
    window: int = 15,
    *,
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    by: Sequence[str] = (),
    chunk_rows: int = ROLLING_CHUNK_ROWS,
    keep_position: bool = False,
) -> DataFrame:
    """Append the trailing ``window``-row mean and sample standard deviation of LAeq per site.

    A frame is the row and the ``window - 1`` rows before it (rows, not minutes). Statistics need
    ``max(3, window // 3)`` non-NULL values, else both are NULL; a row with a NULL level still gets them.

    ``step_seconds`` declares that each site's rows form a complete regular grid with that step (the
    clean table does); pass ``None`` for any other series, whose positions are then counted.
    ``keep_position`` keeps ``_idx`` and ``_chunk`` for the episode detector, which partitions the
    same way and so needs no further shuffle.
    """
    if window < 3:
        raise ValueError("the rolling window must hold at least 3 rows")
    keys = [*by, cols.site]
    size = max(int(chunk_rows), window)
    mean_col, std_col = rolling_column_names(window)
    base = with_position(df, keys, cols.time, step_seconds)
    chunk = floor_div(F.col(INDEX), size)
    in_tail = (F.col(INDEX) - chunk * size) >= size - (window - 1)
    targets = F.when(in_tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    spread = base.withColumn(CHUNK, F.explode(targets)).withColumn("_halo", F.col(CHUNK) != chunk)
    # positions grow with time within a site, so time order is position order; ordering by time
    # lets the window share the sort of an upstream grouping by (site, chunk, time)
    frame = Window.partitionBy(*keys, CHUNK).orderBy(cols.time).rowsBetween(-(window - 1), 0)
    level = F.col(cols.laeq)
    enough = F.count(level).over(frame) >= rolling_min_periods(window)
    rolled = spread.withColumns(
        {
            mean_col: F.when(enough, F.avg(level).over(frame)),
            std_col: F.when(enough, F.stddev_samp(level).over(frame)),
        }
    ).where(~F.col("_halo"))
    out_cols = [c for c in df.columns if c not in (INDEX, CHUNK)] + [mean_col, std_col]
    if keep_position:
        out_cols += [INDEX, CHUNK]
    return rolled.select(*out_cols)
