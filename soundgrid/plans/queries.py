"""Ready-made jobs over a data folder holding the monitoring tables as Parquet.

Each function takes a session and the folder with ``noise_readings``, ``monitoring_sites`` and
``logger_files`` and returns the job's result as a DataFrame. Jobs that store tables write them
below the session's shared checkpoint folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundgrid.config import CleanConfig, EventConfig, ReadingColumns
from soundgrid.operators import clean as cleaning
from soundgrid.operators import current as cur
from soundgrid.operators.events import (
    detect_events,
    detect_events_for_ks,
    detect_events_on_levels,
    event_points,
    event_runs,
    number_runs,
)
from soundgrid.operators.grid import align_to_grid, site_time_bounds
from soundgrid.operators.reports import (
    event_profile,
    events_per_site_day,
    heatmap_long,
    heatmap_wide,
    mark_events,
    metrics_with_events,
)
from soundgrid.operators.rolling import add_rolling_stats
from soundgrid.operators.windows import Bins, multi_width_metrics, window_metrics
from soundgrid.plans.cleaning import clean_current, clean_with_rolling_stats
from soundgrid.plans.storage import read_table, report_events, write_table
from soundgrid.session import materialize, table_dir
from soundgrid.sources.tables import READING_COLUMNS, read_readings, read_site_steps

COLS = ReadingColumns()
REPORT_SITE = "NM00000"
REFERENCE_STATION = "RS00001"


# ---------------------------------------------------------------- building blocks


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings: one row per (site, timestamp), the latest delivery winning."""
    return cur.current_readings(read_readings(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """The clean table of all sites on the one-minute grid."""
    return clean_current(current(spark, data_dir), cfg)


def rolled(spark: SparkSession, data_dir: str, window: int = 15, keep_position: bool = False) -> DataFrame:
    """The clean table with trailing rolling statistics, built with one shuffle of the readings."""
    out = clean_with_rolling_stats(current(spark, data_dir), window)
    return out if keep_position else out.drop("_idx", "_chunk")


def events(spark: SparkSession, data_dir: str, cfg: EventConfig = EventConfig()) -> DataFrame:
    """Detected events of all sites."""
    return detect_events(rolled(spark, data_dir, cfg.window, keep_position=True), cfg, step_seconds=60)


def _store(spark: SparkSession, data_dir: str, df: DataFrame, *parts: str) -> DataFrame:
    return read_table(spark, write_table(df, table_dir(spark, data_dir, *parts)))


# ---------------------------------------------------------------- ingest and validation


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (site, timestamp) delivered more than once and whether its copies disagree."""
    return cur.duplicate_keys(read_readings(spark, data_dir))


def dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: delivered rows that do not reach the clean table, with the reason; stored next to it."""
    dropped = cur.dropped_readings(read_readings(spark, data_dir), 60)
    return _store(spark, data_dir, dropped, "cleaning", "dropped_readings")


# ---------------------------------------------------------------- cleaning


def mask_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings with both levels blanked where the flag says MISSING."""
    return cleaning.mask_missing(current(spark, data_dir))


def outlier_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked current readings with ``is_outlier``."""
    return cleaning.outlier_mask(cleaning.mask_missing(current(spark, data_dir)))


def outliers_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked current readings with both levels of outlier rows blanked."""
    return cleaning.blank_outliers(cleaning.mask_missing(current(spark, data_dir)))


def outliers_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked current readings with each level clamped into its range."""
    return cleaning.clip_outliers(cleaning.mask_missing(current(spark, data_dir)))


def site_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last current time of each site and the size of its one-minute grid."""
    return site_time_bounds(current(spark, data_dir), 60).select("site", "first_time", "last_time", "grid_rows")


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings aligned to each site's one-minute grid, with ``filled`` for inserted rows."""
    aligned = align_to_grid(current(spark, data_dir), 60)
    return aligned.select("site", "timestamp", "LAeq_dB", "LAmax_dB", "quality_flag", "received_at", "filled")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: writes the clean table and returns it."""
    return _store(spark, data_dir, clean(spark, data_dir), "cleaning", "clean")


def clean_readings_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with outliers clamped instead of blanked."""
    return clean(spark, data_dir, CleanConfig(outlier_strategy="clip"))


def clean_readings_site_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with each site's registered logging interval as its grid step (60 s when unregistered)."""
    return clean_current(current(spark, data_dir), CleanConfig(), site_steps=read_site_steps(spark, data_dir))


def reference_station_clean_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-second reference station cleaned on its own one-second grid."""
    station = current(spark, data_dir).where(F.col("site") == REFERENCE_STATION)
    return clean_current(station, CleanConfig(step_seconds=1))


# ---------------------------------------------------------------- rolling statistics and events


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 15-row mean and standard deviation per site; writes the rolling table."""
    return _store(spark, data_dir, rolled(spark, data_dir, 15), "metrics", "rolling")


def rolling_stats_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 60-row statistics, the window size naming the columns."""
    return rolled(spark, data_dir, 60)


def event_points_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rolling row's threshold and whether it is an event point."""
    return event_points(rolled(spark, data_dir), 2.0, 15).select("site", "timestamp", "LAeq_dB", "threshold", "is_event_point")


def event_runs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event points with the first time and length of their run."""
    points = materialize(event_points(rolled(spark, data_dir, keep_position=True), 2.0, 15))
    return event_runs(number_runs(points, step_seconds=60))


def detect_events_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event detection with k = 2 and at least three minutes; writes the events table and logs their number."""
    return report_events(_store(spark, data_dir, events(spark, data_dir), "events", "detected"))


def detect_events_k3_min5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event detection with k = 3 and at least five minutes."""
    return events(spark, data_dir, EventConfig(k_sigma=3.0, min_duration_min=5))


def detect_events_window_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event detection against 60-row rolling statistics."""
    return events(spark, data_dir, EventConfig(window=60))


def detect_events_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events for k = 1.5, 2, 2.5 and 3 in one pass."""
    return detect_events_for_ks(rolled(spark, data_dir, keep_position=True), [1.5, 2.0, 2.5, 3.0], step_seconds=60)


def detect_events_unaligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event detection on cleaned current readings without the grid: runs may span absent times."""
    leveled = cleaning.clean_levels(current(spark, data_dir))
    stats = add_rolling_stats(leveled, 15, step_seconds=None, keep_position=True)
    return detect_events(stats, EventConfig(), step_seconds=None)


def reference_station_events_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes on the reference station's one-second series; durations still in minutes."""
    station = reference_station_clean_1s(spark, data_dir)
    stats = add_rolling_stats(station, 15, step_seconds=1, keep_position=True)
    return detect_events(stats, EventConfig(), step_seconds=1)


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of detected events."""
    return events(spark, data_dir).agg(F.count(F.lit(1)).alias("n_events"))


def events_per_site_day_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event count, event minutes and largest peak per site."""
    return events_per_site_day(events(spark, data_dir))


# ---------------------------------------------------------------- window metrics


def window_metrics_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics per site; writes the hourly metrics table."""
    return _store(spark, data_dir, window_metrics(clean(spark, data_dir), "1h"), "metrics", "hourly")


def window_metrics_7min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-minute metrics anchored at each site's first midnight."""
    return window_metrics(materialize(clean(spark, data_dir)), "7min")


def window_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per calendar day."""
    return window_metrics(clean(spark, data_dir), "1d")


def window_metrics_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per week ending on Sunday, labelled by that Sunday."""
    return window_metrics(clean(spark, data_dir), Bins("week"))


def window_metrics_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per calendar month, labelled by its first day."""
    return window_metrics(clean(spark, data_dir), Bins("month"))


def multi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at 15-minute, hourly and daily widths in one table."""
    return multi_width_metrics(materialize(clean(spark, data_dir)))


def window_metrics_approx_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics with an approximate 95th percentile."""
    return window_metrics(clean(spark, data_dir), "1h", approx_accuracy=10_000)


def window_metrics_unaligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics from cleaned current readings without the grid."""
    return window_metrics(cleaning.clean_levels(current(spark, data_dir)), "1h")


# ---------------------------------------------------------------- reports


def series_with_events(spark: SparkSession, data_dir: str, site: str = REPORT_SITE) -> DataFrame:
    """One site's level and rolling mean, each row marked with the event covering it."""
    one = materialize(rolled(spark, data_dir, keep_position=True).where(F.col("site") == site))
    return mark_events(one, detect_events(one, EventConfig(), step_seconds=60))


def series_with_events_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-marked series of every site; the rolling table feeds both sides, so it is stored once."""
    stats = materialize(rolled(spark, data_dir, keep_position=True))
    return mark_events(stats, detect_events(stats, EventConfig(), step_seconds=60))


def hour_day_heatmap(spark: SparkSession, data_dir: str, site: str = REPORT_SITE) -> DataFrame:
    """One site's mean level by date and hour, long form."""
    one = clean(spark, data_dir).where(F.col("site") == site)
    return heatmap_long(one).select("date", "hour", "LAeq_mean")


def hour_day_heatmap_wide(spark: SparkSession, data_dir: str, site: str = REPORT_SITE) -> DataFrame:
    """One site's heatmap as a date-by-hour matrix."""
    return heatmap_wide(hour_day_heatmap(spark, data_dir, site))


def hour_day_heatmap_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level and sample count by site, date and hour."""
    return heatmap_long(clean(spark, data_dir))


def event_profile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration against peak, one row per event."""
    return event_profile(events(spark, data_dir))


def hourly_metrics_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics with the event rows and events started in each hour.

    The rolling table carries every clean column, so it is built once (one shuffle of the readings),
    stored once, and feeds the metrics, the detection and the marking.
    """
    stats = materialize(rolled(spark, data_dir, keep_position=True))
    ev = detect_events(stats, EventConfig(), step_seconds=60)
    return metrics_with_events(window_metrics(stats, "1h"), mark_events(stats, ev), ev)


# ---------------------------------------------------------------- uploads, exports and staged jobs


def _uploads(spark: SparkSession, data_dir: str):
    from soundgrid.sources.tables import read_logger_files

    return read_logger_files(spark, data_dir)


def events_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected events and event minutes by registry zone and hour of day."""
    from soundgrid.operators.reports import events_by_zone_hour as by_zone
    from soundgrid.sources.tables import read_sites

    return by_zone(events(spark, data_dir), read_sites(spark, data_dir))
