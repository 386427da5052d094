"""Report tables: the data behind the event-marked series, the date-by-hour heatmap and the
duration-against-peak scatter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns, rolling_column_names
from soundgrid.functions.timebins import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, fixed_bin_start, floor_div

DEFAULT_COLUMNS = ReadingColumns()
HOURS = list(range(24))


def day_of(c):
    """Whole days since 1970-01-01 of a wall-clock time."""
    return floor_div(epoch_micros(c), MICROS_PER_DAY)


def _hour_of(name: str):
    return fixed_bin_start(F.col(name), MICROS_PER_HOUR)


def mark_events(rolled: DataFrame, events: DataFrame, window: int = 15, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Each series row with ``in_event`` and the bounds of the event of its site that covers it.

    An interval join made an equi-join: every event is listed under each day it touches, and rows
    meet only the events of their own site and day before the inclusive time test. A site's events
    are disjoint, so rows never multiply.
    """
    mean_col, _ = rolling_column_names(window)
    ev = events.select(
        F.col("site").alias("_ev_site"),
        "start_time",
        "end_time",
        F.explode(F.sequence(day_of(F.col("start_time")), day_of(F.col("end_time")))).alias("_ev_day"),
    )
    rows = rolled.select(cols.site, cols.time, cols.laeq, mean_col).withColumn("_day", day_of(F.col(cols.time)))
    cond = (
        (F.col(cols.site) == F.col("_ev_site"))
        & (F.col("_day") == F.col("_ev_day"))
        & F.col(cols.time).between(F.col("start_time"), F.col("end_time"))
    )
    joined = rows.join(ev, cond, "left")
    return joined.select(
        cols.site,
        cols.time,
        cols.laeq,
        mean_col,
        F.col("_ev_site").isNotNull().alias("in_event"),
        "start_time",
        "end_time",
    )


def heatmap_long(clean: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Mean LAeq per site, calendar date and hour of day; cells without a value are absent."""
    return (
        clean.where(F.col(cols.laeq).isNotNull())
        .groupBy(F.col(cols.site), F.to_date(cols.time).alias("date"), F.hour(cols.time).alias("hour"))
        .agg(F.avg(cols.laeq).alias("LAeq_mean"), F.count(F.lit(1)).alias("n_samples"))
    )


def heatmap_wide(long: DataFrame) -> DataFrame:
    """Date-by-hour matrix: ``date`` then columns ``"0"`` to ``"23"``, NULL where a cell is absent."""
    wide = long.groupBy("date").pivot("hour", HOURS).agg(F.first("LAeq_mean"))
    return wide.select("date", *[F.col(str(h)).cast("double").alias(str(h)) for h in HOURS])


def event_profile(events: DataFrame) -> DataFrame:
    """Duration against peak level, one row per event."""
    return events.select("site", "duration_min", "LAeq_peak")


def events_per_site_day(events: DataFrame) -> DataFrame:
    """Per site and date of ``start_time``: event count, total minutes and the largest peak."""
    return events.groupBy("site", F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("duration_min").cast("long").alias("event_minutes"),
        F.max("LAeq_peak").alias("max_peak"),
    )


def metrics_with_events(metrics: DataFrame, marked: DataFrame, events: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Hourly metrics with ``event_rows`` (rows inside events) and ``events_started`` in each hour."""
    in_rows = marked.where("in_event").groupBy(F.col(cols.site).alias("site"), _hour_of(cols.time).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("event_rows")
    )
    started = events.groupBy("site", _hour_of("start_time").alias("timestamp")).agg(F.count(F.lit(1)).alias("events_started"))
    out = metrics.join(in_rows, on=["site", "timestamp"], how="left").join(started, on=["site", "timestamp"], how="left")
    return out.select(
        *metrics.columns,
        F.coalesce("event_rows", F.lit(0)).cast("long").alias("event_rows"),
        F.coalesce("events_started", F.lit(0)).cast("long").alias("events_started"),
    )


def events_by_zone_hour(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Events and event minutes per registry zone and hour of day of ``start_time``.

    Sites the registry lacks fall under zone NULL. The registry is joined on exact site text without a
    hint; adaptive execution broadcasts it while it is small.
    """
    zoned = events.join(sites.select("site", "zone"), on="site", how="left")
    return zoned.groupBy("zone", F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("duration_min").cast("long").alias("event_minutes"),
        F.max("LAeq_peak").alias("max_peak"),
    )
