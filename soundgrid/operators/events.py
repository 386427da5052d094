"""Episode detection: points above an adaptive threshold, runs of adjacent points, run summaries.

Runs are found without ordering a whole site in one task. Rows carry their dense position ``_idx``
and chunk ``_chunk`` (see ``rolling``). Inside each chunk, a running maximum of unflagged positions
splits the flagged rows into fragments, which are summarised in the same pass. Fragments that meet at
a chunk edge belong to one run; only those edge fragments (at most two per chunk) are ordered per site
to merge them, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.config import EventConfig, ReadingColumns, rolling_column_names, rolling_min_periods
from soundgrid.functions.timebins import minutes_between
from soundgrid.operators.rolling import CHUNK, INDEX, ROLLING_CHUNK_ROWS, add_rolling_stats, floor_div, with_position

DEFAULT_COLUMNS = ReadingColumns()
DEFAULT_EVENTS = EventConfig()
POINT = "is_event_point"

EVENT_COLUMNS = ["site", "start_time", "end_time", "duration_min", "LAeq_peak", "LAeq_mean"]


def threshold_expr(mean_col: str, std_col: str, k: float | str):
    """``mean + k * std``; ``k`` is a number or the name of a column holding it."""
    k_col = F.col(k) if isinstance(k, str) else F.lit(float(k))
    return F.col(mean_col) + k_col * F.col(std_col)


def event_point_expr(level_col: str, mean_col: str, std_col: str, k: float | str):
    """True when the level is strictly above the threshold and the deviation is positive; never NULL.

    The ``std > 0`` guard keeps constant stretches quiet: there the mean of equal doubles can round a
    hair below the value itself while the deviation is exactly zero.
    """
    fires = (F.col(std_col) > 0) & (F.col(level_col) > threshold_expr(mean_col, std_col, k))
    return F.coalesce(fires, F.lit(False))


def event_points(
    rolled: DataFrame,
    k: float = 2.0,
    window: int = 15,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Add ``threshold`` and ``is_event_point`` to a table with rolling statistics."""
    mean_col, std_col = rolling_column_names(window)
    return rolled.withColumns(
        {"threshold": threshold_expr(mean_col, std_col, k), POINT: event_point_expr(cols.laeq, mean_col, std_col, k)}
    )


def _fragments(
    points: DataFrame,
    keys: Sequence[str],
    step_seconds: int | None,
    cols: ReadingColumns,
    chunk_rows: int,
) -> DataFrame:
    """Flagged rows with ``_frag``: the position where their stretch of flagged rows begins within
    their chunk (the chunk's first position when the stretch is already open at the chunk start)."""
    base = with_position(points, keys, cols.time, step_seconds)
    if CHUNK not in base.columns:
        base = base.withColumn(CHUNK, floor_div(F.col(INDEX), max(int(chunk_rows), 1)))
    in_chunk = Window.partitionBy(*keys, CHUNK)
    so_far = in_chunk.orderBy(cols.time).rowsBetween(Window.unboundedPreceding, 0)
    last_break = F.max(F.when(~F.col(POINT), F.col(INDEX))).over(so_far)
    marked = base.withColumns(
        {"_chunk_first": F.min(INDEX).over(in_chunk), "_chunk_last": F.max(INDEX).over(in_chunk)}
    )
    return marked.withColumn("_frag", F.coalesce(last_break + 1, F.col("_chunk_first"))).where(F.col(POINT))


def _stitch(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give every fragment ``_run``, the position of the first row of the whole run it belongs to.

    A fragment inside its chunk is a whole run. Only fragments touching an edge of their chunk (at
    most two per chunk) can continue across it; they share one window partition per site, where one
    continues the previous exactly when it starts right after it ends. Inner fragments stay in their
    chunk's partition, so no partition grows with a site's history and the table is read once.
    """
    at_edge = (F.col("_first_idx") == F.col("_chunk_first")) | (F.col("_last_idx") == F.col("_chunk_last"))
    bucketed = fragments.withColumn("_edge", at_edge).withColumn("_bucket", F.when(F.col("_edge"), F.lit(-1)).otherwise(F.col(CHUNK)))
    order = Window.partitionBy(*keys, "_bucket").orderBy("_first_idx")
    continues = F.coalesce(F.col("_first_idx") == F.lag("_last_idx").over(order) + 1, F.lit(False))
    numbered = bucketed.withColumn(
        "_run_no", F.sum(F.when(continues, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    run_first = F.min("_first_idx").over(Window.partitionBy(*keys, "_bucket", "_run_no"))
    return numbered.withColumn("_run", F.when(F.col("_edge"), run_first).otherwise(F.col("_first_idx"))).drop(
        "_edge", "_bucket", "_run_no"
    )


def number_runs(
    points: DataFrame,
    *,
    by: Sequence[str] = (),
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    chunk_rows: int = ROLLING_CHUNK_ROWS,
) -> DataFrame:
    """Flagged rows only, each with ``_run``: the position of the first row of its run.

    Runs are maximal stretches of adjacent rows (by position, not by time) that are all event points.
    """
    keys = [*by, cols.site]
    rows = _fragments(points, keys, step_seconds, cols, chunk_rows)
    frags = rows.groupBy(*keys, CHUNK, "_frag", "_chunk_first", "_chunk_last").agg(
        F.min(INDEX).alias("_first_idx"), F.max(INDEX).alias("_last_idx")
    )
    runs = _stitch(frags, keys).select(*keys, CHUNK, "_frag", "_run")
    return rows.join(runs, on=[*keys, CHUNK, "_frag"], how="inner").drop("_chunk_first", "_chunk_last")


def run_fragments(
    points: DataFrame,
    *,
    by: Sequence[str] = (),
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    chunk_rows: int = ROLLING_CHUNK_ROWS,
) -> DataFrame:
    """One row for the part of each run in each chunk: positions, times, peak, level sum and count, row count.

    Parts are summarised in the pass that finds them, as the grouping reuses that pass's partitioning.
    """
    keys = [*by, cols.site]
    rows = _fragments(points, keys, step_seconds, cols, chunk_rows)
    return rows.groupBy(*keys, CHUNK, "_frag", "_chunk_first", "_chunk_last").agg(
        F.min(INDEX).alias("_first_idx"),
        F.max(INDEX).alias("_last_idx"),
        F.min(cols.time).alias("_start"),
        F.max(cols.time).alias("_end"),
        F.max(cols.laeq).alias("_peak"),
        F.sum(cols.laeq).alias("_sum"),
        F.count(cols.laeq).alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )


def join_fragments(fragments: DataFrame, *, by: Sequence[str] = (), cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per run from the parts that ``run_fragments`` found: ``_run``, first and last time, peak, mean, row count."""
    keys = [*by, cols.site]
    return _stitch(fragments, keys).groupBy(*keys, "_run").agg(
        F.min("_start").alias("start_time"),
        F.max("_end").alias("end_time"),
        F.max("_peak").alias("LAeq_peak"),
        (F.sum("_sum") / F.sum("_n")).alias("LAeq_mean"),
        F.sum("_rows").alias("run_rows"),
    )


def run_summaries(
    points: DataFrame,
    *,
    by: Sequence[str] = (),
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    chunk_rows: int = ROLLING_CHUNK_ROWS,
) -> DataFrame:
    """One row per run; the readings are read and shuffled once, as only the small parts of runs meet across chunks."""
    return join_fragments(run_fragments(points, by=by, step_seconds=step_seconds, cols=cols, chunk_rows=chunk_rows), by=by, cols=cols)


def event_runs(runs: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Per flagged row: its run's first time (``run_start``) and row count (``run_rows``)."""
    run = Window.partitionBy(*by, cols.site, "_run")
    return runs.select(
        *by,
        cols.site,
        cols.time,
        cols.laeq,
        F.min(cols.time).over(run).alias("run_start"),
        F.count(F.lit(1)).over(run).alias("run_rows"),
    )


def keep_events(
    summaries: DataFrame,
    min_duration_min: float = 3.0,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Runs lasting at least ``min_duration_min`` minutes, in the events layout.

    Duration is ``(end - start)`` in fractional minutes plus one, whatever the grid step; the output
    truncates it to whole minutes. The peak and mean are of LAeq.
    """
    duration = minutes_between(F.col("start_time"), F.col("end_time")) + 1
    return summaries.where(duration >= F.lit(float(min_duration_min))).select(
        *by,
        F.col(cols.site).alias("site"),
        "start_time",
        "end_time",
        F.floor(duration).cast("long").alias("duration_min"),
        "LAeq_peak",
        "LAeq_mean",
    )


def detect_events(
    rolled: DataFrame,
    cfg: EventConfig = DEFAULT_EVENTS,
    *,
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Events from a table with a mean and a deviation in each row, such as those of ``cfg.window`` rows.

    ``cfg`` names the two columns. ``step_seconds`` declares a complete regular
    grid per site (as the clean table is); ``None`` counts row positions instead.
    """
    points = rolled.withColumn(POINT, event_point_expr(cols.laeq, *cfg.statistics, cfg.k_sigma))
    return keep_events(run_summaries(points, step_seconds=step_seconds, cols=cols), cfg.min_duration_min, cols)


def detect_events_from_clean(
    clean: DataFrame,
    cfg: EventConfig = DEFAULT_EVENTS,
    *,
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Rolling statistics and detection in one plan sharing one shuffle by (site, chunk)."""
    rolled = add_rolling_stats(clean, cfg.window, step_seconds=step_seconds, cols=cols, keep_position=True)
    return detect_events(rolled, cfg, step_seconds=step_seconds, cols=cols)


def detect_events_for_ks(
    rolled: DataFrame,
    ks: Sequence[float],
    cfg: EventConfig = DEFAULT_EVENTS,
    *,
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Events for several threshold multipliers at once, with a leading ``k`` column.

    Rows are repeated once per ``k`` and ``k`` joins the partition keys, so all thresholds are
    calibrated in one pass over the rolling table.
    """
    mean_col, std_col = cfg.statistics
    per_k = rolled.withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in ks])))
    points = per_k.withColumn(POINT, event_point_expr(cols.laeq, mean_col, std_col, "k"))
    summaries = run_summaries(points, by=["k"], step_seconds=step_seconds, cols=cols)
    return keep_events(summaries, cfg.min_duration_min, cols, by=["k"])


def detect_events_on_levels(
    clean: DataFrame,
    cfg: EventConfig = DEFAULT_EVENTS,
    *,
    step_seconds: int | None = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
    chunk_rows: int = ROLLING_CHUNK_ROWS,
) -> DataFrame:
    """Events of a clean table, reading only the rows that carry a level.

    Equal to ``detect_events(add_rolling_stats(clean, cfg.window))``: a row without a level adds
    nothing to a frame's mean, deviation or count and never fires, so frames are taken by grid
    position (a RANGE of ``window - 1`` positions back) over the rows with a level, and two flagged
    rows belong to one run exactly when their positions are adjacent. Long empty stretches, such as
    the gaps between a logger's uploads, then cost nothing.
    """
    keys = [cols.site]
    size = max(int(chunk_rows), cfg.window)
    halo = cfg.window - 1
    mean_col, std_col = rolling_column_names(cfg.window)
    base = with_position(clean, keys, cols.time, step_seconds).where(F.col(cols.laeq).isNotNull())
    own = floor_div(F.col(INDEX), size)
    targets = F.when(F.col(INDEX) - own * size >= size - halo, F.array(own, own + 1)).otherwise(F.array(own))
    spread = base.select(cols.site, cols.time, cols.laeq, INDEX, F.explode(targets).alias(CHUNK), own.alias("_own"))
    frame = Window.partitionBy(*keys, CHUNK).orderBy(INDEX).rangeBetween(-halo, 0)
    level = F.col(cols.laeq)
    enough = F.count(level).over(frame) >= rolling_min_periods(cfg.window)
    stats = spread.withColumns(
        {mean_col: F.when(enough, F.avg(level).over(frame)), std_col: F.when(enough, F.stddev_samp(level).over(frame))}
    ).where(F.col(CHUNK) == F.col("_own"))
    flagged = stats.where(event_point_expr(cols.laeq, mean_col, std_col, cfg.k_sigma))
    island = Window.partitionBy(*keys, CHUNK).orderBy(INDEX)
    frags = (
        flagged.withColumn("_frag", F.col(INDEX) - F.row_number().over(island))
        .groupBy(*keys, CHUNK, "_frag")
        .agg(
            F.min(INDEX).alias("_first_idx"),
            F.max(INDEX).alias("_last_idx"),
            F.min(cols.time).alias("_start"),
            F.max(cols.time).alias("_end"),
            F.max(cols.laeq).alias("_peak"),
            F.sum(cols.laeq).alias("_sum"),
            F.count(cols.laeq).alias("_n"),
        )
        .withColumns({"_chunk_first": F.col(CHUNK) * size, "_chunk_last": F.col(CHUNK) * size + size - 1})
    )
    summaries = _stitch(frags, keys).groupBy(*keys, "_run").agg(
        F.min("_start").alias("start_time"),
        F.max("_end").alias("end_time"),
        F.max("_peak").alias("LAeq_peak"),
        (F.sum("_sum") / F.sum("_n")).alias("LAeq_mean"),
    )
    return keep_events(summaries, cfg.min_duration_min, cols)
