"""Regular time grid: each site's readings aligned to ``first + k * step``.

The grid of a site runs from its first to its last current reading. Readings match grid times
exactly; readings between grid times are dropped and absent grid times are inserted as empty rows.

Scale: a site's grid is generated in chunks of ``GRID_CHUNK_ROWS`` slots. The chunk list is tiny and is
spread over the cluster before slots are exploded, so no single task or array ever holds a whole
site's grid, however long its history or fine its step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns
from soundgrid.functions.timebins import MICROS_PER_SECOND, micros_between
from soundgrid.operators.ranges import explode_range

DEFAULT_COLUMNS = ReadingColumns()
GRID_CHUNK_ROWS = 4096


def _step_micros(step_seconds: int | None, site_steps: DataFrame | None, bounds: DataFrame, cols: ReadingColumns) -> DataFrame:
    if site_steps is None:
        return bounds.withColumn("_step_us", F.lit(int(step_seconds or 60) * MICROS_PER_SECOND).cast("long"))
    steps = site_steps.select(F.col(cols.site), (F.col("step_seconds").cast("long") * MICROS_PER_SECOND).alias("_step_us"))
    default = int(step_seconds or 60) * MICROS_PER_SECOND
    joined = bounds.join(steps, on=cols.site, how="left")
    return joined.withColumn("_step_us", F.coalesce(F.col("_step_us"), F.lit(default).cast("long")))


def site_time_bounds(
    current: DataFrame,
    step_seconds: int | None = 60,
    site_steps: DataFrame | None = None,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """First and last time per site and the size of its grid.

    ``site_steps`` (columns ``site``, ``step_seconds``) sets a step per site; sites it lacks use
    ``step_seconds``. Returns ``site, first_time, last_time, grid_rows, _step_us``.
    """
    bounds = current.where(F.col(cols.time).isNotNull()).groupBy(cols.site).agg(
        F.min(cols.time).alias("first_time"), F.max(cols.time).alias("last_time")
    )
    bounds = _step_micros(step_seconds, site_steps, bounds, cols)
    span = micros_between(F.col("first_time"), F.col("last_time"))
    return bounds.withColumn("grid_rows", (F.floor(span / F.col("_step_us")) + 1).cast("long"))


def grid_times(bounds: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS, chunk_rows: int = GRID_CHUNK_ROWS) -> DataFrame:
    """Every grid time of every site: ``site, timestamp``, generated in spread-out chunks of slots."""
    slots = explode_range(bounds.select(cols.site, "first_time", "_step_us", "grid_rows"), "grid_rows", "_slot", chunk_rows)
    return slots.select(
        F.col(cols.site),
        F.timestamp_add("MICROSECOND", F.col("_slot") * F.col("_step_us"), F.col("first_time")).alias(cols.time),
    )


def align_to_grid(
    current: DataFrame,
    step_seconds: int | None = 60,
    site_steps: DataFrame | None = None,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    chunk_rows: int = GRID_CHUNK_ROWS,
) -> DataFrame:
    """Align readings (one per site and time) to each site's grid.

    Output: the input's columns in their order plus ``filled`` (true for an inserted grid time, whose
    other columns are NULL). One shuffle: grid times left-joined to readings on (site, timestamp). The
    join is a merge join, as readings compress so well that Spark would else broadcast millions of them.
    """
    bounds = site_time_bounds(current, step_seconds, site_steps, cols)
    grid = grid_times(bounds, cols, chunk_rows)
    readings = current.withColumn("_hit", F.lit(True)).hint("merge")
    joined = grid.join(readings, on=[cols.site, cols.time], how="left")
    return joined.select(*current.columns, F.col("_hit").isNull().alias("filled"))
