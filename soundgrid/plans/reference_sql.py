"""Reference SQL (DuckDB dialect) stating what the jobs in ``queries`` return.

Each constant is a plain single-machine formulation over views named after the Parquet tables
(``noise_readings``, ``monitoring_sites``): per-site windows, a generated grid and a left join. The
tests run it next to the Spark jobs and compare results. Building blocks are common table expressions
chained in the order the jobs apply them.
"""

from __future__ import annotations

# Current readings, then the MISSING mask, the two outlier rules, each site's one-minute grid and the
# clean table; ``clean_clip`` is the same table with clamped levels.
_CURRENT = """
keyed AS (
  SELECT timestamp, site,
         CASE WHEN isnan(LAeq_dB) THEN NULL ELSE LAeq_dB END AS LAeq_dB,
         CASE WHEN isnan(LAmax_dB) THEN NULL ELSE LAmax_dB END AS LAmax_dB,
         quality_flag, received_at
  FROM noise_readings WHERE timestamp IS NOT NULL AND site IS NOT NULL
),
current_readings AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY site, timestamp ORDER BY received_at DESC,
          LAeq_dB DESC NULLS LAST, LAmax_dB DESC NULLS LAST, quality_flag DESC NULLS LAST) = 1
),
masked AS (
  SELECT timestamp, site,
         CASE WHEN upper(quality_flag) = 'MISSING' THEN NULL ELSE LAeq_dB END AS LAeq_dB,
         CASE WHEN upper(quality_flag) = 'MISSING' THEN NULL ELSE LAmax_dB END AS LAmax_dB,
         quality_flag, received_at
  FROM current_readings
),
marked AS (
  SELECT *, coalesce(LAeq_dB < 20 OR LAeq_dB > 110, false)
            OR coalesce(LAmax_dB < 20 OR LAmax_dB > 120, false) AS is_outlier
  FROM masked
),
nan_rule AS (
  SELECT timestamp, site,
         CASE WHEN is_outlier THEN NULL ELSE LAeq_dB END AS LAeq_dB,
         CASE WHEN is_outlier THEN NULL ELSE LAmax_dB END AS LAmax_dB,
         quality_flag, received_at
  FROM marked
),
clip_rule AS (
  SELECT timestamp, site,
         CASE WHEN LAeq_dB < 20 THEN 20.0 WHEN LAeq_dB > 110 THEN 110.0 ELSE LAeq_dB END AS LAeq_dB,
         CASE WHEN LAmax_dB < 20 THEN 20.0 WHEN LAmax_dB > 120 THEN 120.0 ELSE LAmax_dB END AS LAmax_dB,
         quality_flag, received_at
  FROM masked
),
bounds AS (
  SELECT site, min(timestamp) AS first_time, max(timestamp) AS last_time FROM current_readings GROUP BY site
),
grid AS (
  SELECT site, unnest(generate_series(first_time, last_time, INTERVAL 1 MINUTE)) AS timestamp FROM bounds
),
clean AS (
  SELECT g.timestamp, g.site, n.LAeq_dB, n.LAmax_dB, n.quality_flag, n.received_at,
         CASE WHEN n.LAeq_dB IS NULL THEN 'MISSING_OR_OUTLIER' ELSE 'OK' END AS data_quality
  FROM grid g LEFT JOIN nan_rule n ON g.site = n.site AND g.timestamp = n.timestamp
),
clean_clip AS (
  SELECT g.timestamp, g.site, n.LAeq_dB, n.LAmax_dB, n.quality_flag, n.received_at,
         CASE WHEN n.LAeq_dB IS NULL THEN 'MISSING_OR_OUTLIER' ELSE 'OK' END AS data_quality
  FROM grid g LEFT JOIN clip_rule n ON g.site = n.site AND g.timestamp = n.timestamp
)"""

def _events(source: str = "clean", window: int = 15, k: float = 2.0, min_minutes: float = 3.0) -> str:
    """Rolling statistics over ``window`` rows of ``source``, event points, runs (gaps and islands), events."""
    minp = max(3, window // 3)
    mean, std = f"LAeq_roll_mean_{window}min", f"LAeq_roll_std_{window}min"
    return f""",
rolling AS (
  SELECT *,
         CASE WHEN count(LAeq_dB) OVER w >= {minp} THEN avg(LAeq_dB) OVER w END AS {mean},
         CASE WHEN count(LAeq_dB) OVER w >= {minp} THEN stddev_samp(LAeq_dB) OVER w END AS {std}
  FROM {source}
  WINDOW w AS (PARTITION BY site ORDER BY timestamp ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
),
points AS (
  SELECT site, timestamp, LAeq_dB, {mean} + {k} * {std} AS threshold,
         coalesce({std} > 0 AND LAeq_dB > {mean} + {k} * {std}, false) AS is_event_point
  FROM rolling
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY timestamp)
            - row_number() OVER (PARTITION BY site, is_event_point ORDER BY timestamp) AS island
  FROM points
),
runs AS (
  SELECT site, island, min(timestamp) AS start_time, max(timestamp) AS end_time,
         max(LAeq_dB) AS LAeq_peak, avg(LAeq_dB) AS LAeq_mean, count(*) AS run_rows
  FROM islands WHERE is_event_point GROUP BY site, island
),
events AS (
  SELECT site, start_time, end_time,
         CAST(floor(date_diff('microsecond', start_time, end_time) / 60000000.0 + 1) AS BIGINT) AS duration_min,
         LAeq_peak, LAeq_mean
  FROM runs WHERE date_diff('microsecond', start_time, end_time) / 60000000.0 + 1 >= {min_minutes}
)"""


_EVENTS = _events()


def _metric_ctes(source: str, bin_expr: str, step: str) -> str:
    """Bins of ``source`` by ``bin_expr`` (in terms of ``timestamp``), every bin of each site, and the statistics."""
    return f""",
binned AS (SELECT site, {bin_expr} AS bin, LAeq_dB, LAmax_dB FROM {source}),
span AS (SELECT site, min(bin) AS lo, max(bin) AS hi FROM binned GROUP BY site),
all_bins AS (SELECT site, unnest(generate_series(lo, hi, {step})) AS bin FROM span),
agg AS (
  SELECT site, bin, avg(LAeq_dB) AS LAeq_mean, quantile_cont(LAeq_dB, 0.95) AS LAeq_p95,
         max(LAmax_dB) AS LAmax_max, count(LAeq_dB) AS n_samples
  FROM binned GROUP BY site, bin
)"""


_METRICS_SELECT = """
SELECT a.bin AS timestamp, g.LAeq_mean, g.LAeq_p95, g.LAmax_max, coalesce(g.n_samples, 0) AS n_samples, a.site
FROM all_bins a LEFT JOIN agg g ON a.site = g.site AND a.bin = g.bin"""


def _metrics(source: str, bin_expr: str, step: str) -> str:
    return _metric_ctes(source, bin_expr, step) + _METRICS_SELECT


_HOUR = "time_bucket(INTERVAL 1 HOUR, timestamp)"

CURRENT_READINGS_SQL = "WITH" + _CURRENT + "\nSELECT * FROM current_readings"
MISSING_MASK_SQL = "WITH" + _CURRENT + "\nSELECT * FROM masked"
OUTLIER_MASK_SQL = "WITH" + _CURRENT + "\nSELECT site, timestamp, LAeq_dB, LAmax_dB, is_outlier FROM marked"
OUTLIERS_BLANKED_SQL = "WITH" + _CURRENT + "\nSELECT * FROM nan_rule"
OUTLIERS_CLAMPED_SQL = "WITH" + _CURRENT + "\nSELECT * FROM clip_rule"
SITE_TIME_BOUNDS_SQL = "WITH" + _CURRENT + """
SELECT site, first_time, last_time,
       CAST(floor(date_diff('microsecond', first_time, last_time) / 60000000.0) AS BIGINT) + 1 AS grid_rows
FROM bounds"""
REGULAR_GRID_SQL = "WITH" + _CURRENT + """
SELECT g.site, g.timestamp, c.LAeq_dB, c.LAmax_dB, c.quality_flag, c.received_at, c.site IS NULL AS filled
FROM grid g LEFT JOIN current_readings c ON g.site = c.site AND g.timestamp = c.timestamp"""
CLEAN_READINGS_SQL = "WITH" + _CURRENT + "\nSELECT * FROM clean"
CLEAN_READINGS_CLIPPED_SQL = "WITH" + _CURRENT + "\nSELECT * FROM clean_clip"


def _quality(source: str) -> str:
    return "WITH" + _CURRENT + f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE data_quality = 'OK') AS ok_rows,
       count(*) FILTER (WHERE data_quality <> 'OK') AS missing_or_outlier_rows
FROM {source}"""


QUALITY_SUMMARY_SQL = _quality("clean")
QUALITY_SUMMARY_CLIPPED_SQL = _quality("clean_clip")
QUALITY_BY_SITE_DAY_SQL = "WITH" + _CURRENT + """
SELECT site, CAST(timestamp AS DATE) AS date, count(*) AS total_rows,
       count(*) FILTER (WHERE data_quality = 'OK') AS ok_rows,
       count(*) FILTER (WHERE data_quality <> 'OK') AS missing_or_outlier_rows,
       count(*) FILTER (WHERE received_at IS NULL) AS filled_rows
FROM clean GROUP BY 1, 2"""
DUPLICATE_KEYS_SQL = "WITH" + _CURRENT + """
SELECT site, timestamp, count(*) AS n_rows,
       count(DISTINCT (coalesce(CAST(LAeq_dB AS VARCHAR), '<null>'), coalesce(CAST(LAmax_dB AS VARCHAR), '<null>'),
                       coalesce(quality_flag, '<null>'))) AS n_versions,
       count(DISTINCT (coalesce(CAST(LAeq_dB AS VARCHAR), '<null>'), coalesce(CAST(LAmax_dB AS VARCHAR), '<null>'),
                       coalesce(quality_flag, '<null>'))) > 1 AS conflicting
FROM keyed GROUP BY site, timestamp HAVING count(*) >= 2"""
ROLLING_STATS_SQL = "WITH" + _CURRENT + _EVENTS + "\nSELECT * FROM rolling"
EVENT_POINTS_SQL = "WITH" + _CURRENT + _EVENTS + "\nSELECT * FROM points"
EVENT_RUNS_SQL = "WITH" + _CURRENT + _EVENTS + """
SELECT i.site, i.timestamp, i.LAeq_dB, r.start_time AS run_start, r.run_rows
FROM islands i JOIN runs r ON i.site = r.site AND i.island = r.island WHERE i.is_event_point"""
DETECTED_EVENTS_SQL = "WITH" + _CURRENT + _EVENTS + "\nSELECT * FROM events"
EVENT_COUNT_SQL = "WITH" + _CURRENT + _EVENTS + "\nSELECT count(*) AS n_events FROM events"
EVENTS_PER_SITE_DAY_SQL = "WITH" + _CURRENT + _EVENTS + """
SELECT site, CAST(start_time AS DATE) AS date, count(*) AS n_events, sum(duration_min) AS event_minutes,
       max(LAeq_peak) AS max_peak
FROM events GROUP BY 1, 2"""
EVENT_PROFILE_SQL = "WITH" + _CURRENT + _EVENTS + "\nSELECT site, duration_min, LAeq_peak FROM events"
SERIES_WITH_EVENTS_ALL_SITES_SQL = "WITH" + _CURRENT + _EVENTS + """
SELECT r.site, r.timestamp, r.LAeq_dB, r.LAeq_roll_mean_15min, e.site IS NOT NULL AS in_event, e.start_time, e.end_time
FROM rolling r LEFT JOIN events e ON r.site = e.site AND r.timestamp BETWEEN e.start_time AND e.end_time"""
SERIES_WITH_EVENTS_SQL = SERIES_WITH_EVENTS_ALL_SITES_SQL + "\nWHERE r.site = 'NM00000'"
HEATMAP_ALL_SITES_SQL = "WITH" + _CURRENT + """
SELECT site, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour,
       avg(LAeq_dB) AS LAeq_mean, count(LAeq_dB) AS n_samples
FROM clean WHERE LAeq_dB IS NOT NULL GROUP BY 1, 2, 3"""
HEATMAP_SQL = "WITH" + _CURRENT + """
SELECT CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour, avg(LAeq_dB) AS LAeq_mean
FROM clean WHERE LAeq_dB IS NOT NULL AND site = 'NM00000' GROUP BY 1, 2"""
HOURLY_METRICS_SQL = "WITH" + _CURRENT + _metrics("clean", _HOUR, "INTERVAL 1 HOUR")
DAILY_METRICS_SQL = "WITH" + _CURRENT + _metrics("clean", "date_trunc('day', timestamp)", "INTERVAL 1 DAY")
MONTHLY_METRICS_SQL = "WITH" + _CURRENT + _metrics("clean", "date_trunc('month', timestamp)", "INTERVAL 1 MONTH")
WEEKLY_METRICS_SQL = "WITH" + _CURRENT + _metrics(
    "clean", "date_trunc('week', timestamp) + INTERVAL 6 DAY", "INTERVAL 7 DAY"
)
SEVEN_MINUTE_METRICS_SQL = "WITH" + _CURRENT + """,
origins AS (SELECT site, date_trunc('day', min(timestamp)) AS origin FROM clean GROUP BY site),
clean7 AS (
  SELECT c.*, o.origin + to_microseconds(CAST(floor(date_diff('microsecond', o.origin, c.timestamp) / 420000000.0) AS BIGINT)
                                        * 420000000) AS bin7
  FROM clean c JOIN origins o USING (site)
)""" + _metrics("clean7", "bin7", "INTERVAL 7 MINUTE")
UNALIGNED_HOURLY_METRICS_SQL = "WITH" + _CURRENT + _metrics("nan_rule", _HOUR, "INTERVAL 1 HOUR")
MULTI_WIDTH_METRICS_SQL = "WITH" + _CURRENT + """,
widths AS (SELECT * FROM (VALUES (15), (60), (1440)) t(width_min)),
binned AS (
  SELECT w.width_min, c.site, time_bucket(to_minutes(w.width_min), c.timestamp, TIMESTAMP '2000-01-01') AS bin,
         c.LAeq_dB, c.LAmax_dB
  FROM clean c CROSS JOIN widths w
),
span AS (SELECT width_min, site, min(bin) AS lo, max(bin) AS hi FROM binned GROUP BY 1, 2),
all_bins AS (SELECT width_min, site, unnest(generate_series(lo, hi, to_minutes(width_min))) AS bin FROM span),
agg AS (
  SELECT width_min, site, bin, avg(LAeq_dB) AS LAeq_mean, quantile_cont(LAeq_dB, 0.95) AS LAeq_p95,
         max(LAmax_dB) AS LAmax_max, count(LAeq_dB) AS n_samples
  FROM binned GROUP BY 1, 2, 3
)
SELECT a.site, CAST(a.width_min AS INTEGER) AS width_min, a.bin AS timestamp, g.LAeq_mean, g.LAeq_p95, g.LAmax_max,
       coalesce(g.n_samples, 0) AS n_samples
FROM all_bins a LEFT JOIN agg g ON a.width_min = g.width_min AND a.site = g.site AND a.bin = g.bin"""
STRICT_EVENTS_SQL = "WITH" + _CURRENT + _events(k=3.0, min_minutes=5) + "\nSELECT * FROM events"
EVENTS_WINDOW_60_SQL = "WITH" + _CURRENT + _events(window=60) + "\nSELECT * FROM events"
ROLLING_STATS_60_SQL = "WITH" + _CURRENT + _events(window=60) + "\nSELECT * FROM rolling"
UNALIGNED_EVENTS_SQL = "WITH" + _CURRENT + _events(source="nan_rule") + "\nSELECT * FROM events"
EVENTS_K_SWEEP_SQL = "\nUNION ALL\n".join(
    f"(WITH{_CURRENT}{_events(k=k)}\nSELECT CAST({k} AS DOUBLE) AS k, * FROM events)" for k in (1.5, 2.0, 2.5, 3.0)
)
HOURLY_METRICS_WITH_EVENTS_SQL = "WITH" + _CURRENT + _EVENTS + _metric_ctes("clean", _HOUR, "INTERVAL 1 HOUR") + """,
hourly AS (""" + _METRICS_SELECT + """
),
event_marks AS (
  SELECT r.site, r.timestamp, e.site IS NOT NULL AS in_event
  FROM rolling r LEFT JOIN events e ON r.site = e.site AND r.timestamp BETWEEN e.start_time AND e.end_time
),
event_rows AS (
  SELECT site, time_bucket(INTERVAL 1 HOUR, timestamp) AS bin, count(*) AS n FROM event_marks WHERE in_event GROUP BY 1, 2
),
started AS (SELECT site, time_bucket(INTERVAL 1 HOUR, start_time) AS bin, count(*) AS n FROM events GROUP BY 1, 2)
SELECT h.*, coalesce(r.n, 0) AS event_rows, coalesce(s.n, 0) AS events_started
FROM hourly h LEFT JOIN event_rows r ON h.site = r.site AND h.timestamp = r.bin
LEFT JOIN started s ON h.site = s.site AND h.timestamp = s.bin"""
DROPPED_READINGS_SQL = """
WITH ranked AS (
  SELECT *, CASE WHEN timestamp IS NOT NULL AND site IS NOT NULL THEN row_number() OVER (
           PARTITION BY site, timestamp ORDER BY received_at DESC,
           CASE WHEN isnan(LAeq_dB) THEN NULL ELSE LAeq_dB END DESC NULLS LAST,
           CASE WHEN isnan(LAmax_dB) THEN NULL ELSE LAmax_dB END DESC NULLS LAST, quality_flag DESC NULLS LAST) END AS rnk
  FROM noise_readings
),
firsts AS (SELECT site, min(timestamp) AS first_time FROM noise_readings WHERE timestamp IS NOT NULL AND site IS NOT NULL
           GROUP BY site),
tagged AS (
  SELECT r.timestamp, r.site, r.LAeq_dB, r.LAmax_dB, r.quality_flag, r.received_at,
         CASE WHEN r.timestamp IS NULL THEN 'no_time'
              WHEN r.site IS NULL THEN 'no_site'
              WHEN r.rnk > 1 THEN 'superseded'
              WHEN date_diff('microsecond', f.first_time, r.timestamp) % 60000000 <> 0 THEN 'off_grid' END AS reason
  FROM ranked r LEFT JOIN firsts f ON r.site = f.site
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

_MINUTE_GRID = "grid AS (\n  SELECT site, unnest(generate_series(first_time, last_time, INTERVAL 1 MINUTE)) AS timestamp FROM bounds\n)"
assert _MINUTE_GRID in _CURRENT
# The clean table with each site's registered logging interval as its step (60 s when unregistered).
_CURRENT_SITE_STEPS = _CURRENT.replace(
    _MINUTE_GRID,
    """grid AS (
  SELECT b.site, unnest(generate_series(b.first_time, b.last_time, to_seconds(coalesce(m.sample_interval_s, 60)))) AS timestamp
  FROM bounds b LEFT JOIN monitoring_sites m ON b.site = m.site
)""",
)
# The clean table of the reference station alone on a one-second grid.
_CURRENT_STATION_1S = _CURRENT.replace(
    _MINUTE_GRID,
    """grid AS (
  SELECT site, unnest(generate_series(first_time, last_time, INTERVAL 1 SECOND)) AS timestamp
  FROM bounds WHERE site = 'RS00001'
)""",
)
CLEAN_SITE_INTERVAL_SQL = "WITH" + _CURRENT_SITE_STEPS + "\nSELECT * FROM clean"
REFERENCE_STATION_CLEAN_1S_SQL = "WITH" + _CURRENT_STATION_1S + "\nSELECT * FROM clean"
REFERENCE_STATION_EVENTS_1S_SQL = "WITH" + _CURRENT_STATION_1S + _EVENTS + "\nSELECT * FROM events"
STATION_METRICS_10S_SQL = "WITH" + _CURRENT_STATION_1S + _metrics("clean", "time_bucket(INTERVAL 10 SECOND, timestamp)", "INTERVAL 10 SECOND")
NOISE_INDICATORS_SQL = "WITH" + _CURRENT_SITE_STEPS + """,
months AS (
  SELECT site, unnest(generate_series(date_trunc('month', min(timestamp))::TIMESTAMP, date_trunc('month', max(timestamp))::TIMESTAMP, INTERVAL 1 MONTH)) AS month
  FROM clean GROUP BY site
),
energies AS (
  SELECT site, date_trunc('month', timestamp)::TIMESTAMP AS month, hour(timestamp) AS h, pow(10, LAeq_dB / 10) AS e FROM clean WHERE LAeq_dB IS NOT NULL
),
levels AS (
  SELECT m.site, m.month, 10 * log10(avg(e) FILTER (h >= 7 AND h < 19)) AS Lday, 10 * log10(avg(e) FILTER (h >= 19 AND h < 23)) AS Levening,
         10 * log10(avg(e) FILTER (h >= 23 OR h < 7)) AS Lnight, count(e) AS n_samples
  FROM months m LEFT JOIN energies x ON m.site = x.site AND m.month = x.month GROUP BY m.site, m.month
)
SELECT CAST(last_day(month) AS TIMESTAMP) AS timestamp, site, Lday, Levening, Lnight, n_samples,
       10 * log10((12 * pow(10, Lday / 10) + 4 * pow(10, (Levening + 5) / 10) + 8 * pow(10, (Lnight + 10) / 10)) / 24) AS Lden
FROM levels"""
SENSOR_FAULTS_SQL = "WITH" + _CURRENT_SITE_STEPS + """,
outages AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY timestamp)
            - row_number() OVER (PARTITION BY site, LAeq_dB IS NULL ORDER BY timestamp) AS run FROM clean
),
changes AS (
  SELECT *, coalesce(LAeq_dB <> lag(LAeq_dB) OVER (PARTITION BY site ORDER BY timestamp), true) AS changed FROM clean WHERE LAeq_dB IS NOT NULL
),
stretches AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY site ORDER BY timestamp) AS run FROM changes)
SELECT site, 'missing' AS fault, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_rows
FROM outages WHERE LAeq_dB IS NULL GROUP BY site, run HAVING count(*) >= 15
UNION ALL
SELECT site, 'stuck', min(timestamp), max(timestamp), count(*) FROM stretches GROUP BY site, run HAVING count(*) >= 15"""
EVENTS_AGAINST_USUAL_SQL = "WITH" + _CURRENT_SITE_STEPS + """,
usual AS (SELECT site, hour(timestamp) AS h, avg(LAeq_dB) AS mean, stddev_samp(LAeq_dB) AS std FROM clean GROUP BY ALL),
points AS (
  SELECT c.site, timestamp, LAeq_dB, coalesce(std > 0 AND LAeq_dB > mean + 2 * std, false) AS above
  FROM clean c JOIN usual u ON c.site = u.site AND hour(c.timestamp) = u.h
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY timestamp) - row_number() OVER (PARTITION BY site, above ORDER BY timestamp) AS run FROM points
),
runs AS (
  SELECT site, min(timestamp) AS start_time, max(timestamp) AS end_time, max(LAeq_dB) AS LAeq_peak, avg(LAeq_dB) AS LAeq_mean,
         date_diff('microsecond', min(timestamp), max(timestamp)) / 60000000.0 + 1 AS minutes
  FROM islands WHERE above GROUP BY site, run
)
SELECT site, start_time, end_time, CAST(floor(minutes) AS BIGINT) AS duration_min, LAeq_peak, LAeq_mean FROM runs WHERE minutes >= 3"""
SITE_MONTH_FILES_SQL = "WITH" + _CURRENT + """
SELECT row_number() OVER (ORDER BY site, date_trunc('month', timestamp)) AS file_no, site, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       count(*) AS n_rows, count(*) FILTER (data_quality = 'OK') AS ok_rows, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM clean GROUP BY site, date_trunc('month', timestamp)"""
SORTED_EXPORT_SQL = "WITH" + _CURRENT + "\nSELECT row_number() OVER (ORDER BY site, timestamp) AS row_no, * FROM clean"
STAGE_COUNTS_SQL = "WITH" + _CURRENT + _EVENTS + """
SELECT (SELECT count(*) FROM clean) AS total_rows,
       (SELECT count(*) FROM clean WHERE data_quality = 'OK') AS ok_rows,
       (SELECT count(*) FROM clean WHERE data_quality <> 'OK') AS missing_or_outlier_rows,
       (SELECT count(*) FROM events) AS n_events"""
QUALITY_BY_SITE_SQL = "WITH" + _CURRENT + """
SELECT site, count(*) AS total_rows, count(*) FILTER (WHERE data_quality = 'OK') AS ok_rows,
       count(*) FILTER (WHERE data_quality <> 'OK') AS missing_or_outlier_rows
FROM clean GROUP BY site"""
# The wide heatmap: one column per hour of day, named "0" to "23".
HEATMAP_WIDE_SQL = (
    "WITH cells AS (" + HEATMAP_SQL + ")\nSELECT date, "
    + ", ".join(f'max(LAeq_mean) FILTER (WHERE hour = {h}) AS "{h}"' for h in range(24))
    + "\nFROM cells GROUP BY date"
)

# Upload lines bound by header name: tokens that mean "no value", time and level layouts.
_PARSED_UPLOADS = r"""
split_files AS (
  SELECT file_id, uploaded_at, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
  FROM logger_files
),
numbered AS (
  SELECT file_id, uploaded_at, string_split(lines[1], ',') AS header, lines[i] AS line, i
  FROM split_files, LATERAL (SELECT unnest(generate_series(2, len(lines))) AS i)
),
data_lines AS (
  SELECT file_id, uploaded_at, header, string_split(line, ',') AS fields,
         CAST(row_number() OVER (PARTITION BY file_id ORDER BY i) AS INTEGER) AS line_no
  FROM numbered WHERE line <> ''
),
fields AS (
  SELECT file_id, uploaded_at, line_no,
         CASE WHEN list_position(header, 'timestamp') > 0 THEN fields[list_position(header, 'timestamp')] END AS t,
         CASE WHEN list_position(header, 'site') > 0 THEN fields[list_position(header, 'site')] END AS s,
         CASE WHEN list_position(header, 'LAeq_dB') > 0 THEN fields[list_position(header, 'LAeq_dB')] END AS a,
         CASE WHEN list_position(header, 'LAmax_dB') > 0 THEN fields[list_position(header, 'LAmax_dB')] END AS b,
         CASE WHEN list_position(header, 'quality_flag') > 0 THEN fields[list_position(header, 'quality_flag')] END AS q,
         CASE WHEN list_position(header, 'battery_V') > 0 THEN fields[list_position(header, 'battery_V')] END AS v,
         CASE WHEN list_position(header, 'temp_C') > 0 THEN fields[list_position(header, 'temp_C')] END AS c
  FROM data_lines
),
tokens AS (
  SELECT file_id, uploaded_at, line_no,
         CASE WHEN t IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '') THEN NULL ELSE t END AS t,
         CASE WHEN s IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '') THEN NULL ELSE s END AS s,
         CASE WHEN a IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '') THEN NULL ELSE a END AS a,
         CASE WHEN b IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '') THEN NULL ELSE b END AS b,
         CASE WHEN q IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '') THEN NULL ELSE q END AS q, v, c
  FROM fields
),
parsed_uploads AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS timestamp,
         s AS site,
         CASE WHEN regexp_full_match(a, '\s*-?\d+(\.\d+)?\s*') THEN CAST(trim(a) AS DOUBLE) END AS LAeq_dB,
         CASE WHEN regexp_full_match(b, '\s*-?\d+(\.\d+)?\s*') THEN CAST(trim(b) AS DOUBLE) END AS LAmax_dB,
         q AS quality_flag, uploaded_at,
         CASE WHEN regexp_full_match(v, '\s*-?\d+(\.\d+)?\s*') THEN CAST(trim(v) AS DOUBLE) END AS battery_V,
         CASE WHEN regexp_full_match(c, '\s*-?\d+(\.\d+)?\s*') THEN CAST(trim(c) AS DOUBLE) END AS temp_C
  FROM tokens
)"""
PARSED_UPLOADS_SQL = "WITH" + _PARSED_UPLOADS + (
    "\nSELECT file_id, line_no, timestamp, site, LAeq_dB, LAmax_dB, quality_flag FROM parsed_uploads"
)
# The cleaning chain over upload lines: the latest upload wins a key, its upload time as delivery time.
_UPLOAD_CURRENT = _CURRENT.replace(
    _CURRENT[_CURRENT.index("keyed AS ("):_CURRENT.index("masked AS (")],
    """current_readings AS (
  SELECT timestamp, site, LAeq_dB, LAmax_dB, quality_flag, uploaded_at AS received_at
  FROM parsed_uploads WHERE timestamp IS NOT NULL AND site IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, timestamp ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
),
""",
)
UPLOADS_QUALITY_SUMMARY_SQL = "WITH" + _PARSED_UPLOADS + "," + _UPLOAD_CURRENT + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE data_quality = 'OK') AS ok_rows,
       count(*) FILTER (WHERE data_quality <> 'OK') AS missing_or_outlier_rows
FROM clean"""
UPLOADS_EVENTS_SQL = "WITH" + _PARSED_UPLOADS + "," + _UPLOAD_CURRENT + _EVENTS + "\nSELECT * FROM events"
SITE_COVERAGE_SQL = "WITH" + _CURRENT_SITE_STEPS + _EVENTS + """,
stats AS (
  SELECT site, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS total_rows,
         count(*) FILTER (WHERE data_quality = 'OK') AS ok_rows
  FROM clean GROUP BY site
),
found AS (SELECT site, count(*) AS n_events, sum(duration_min) AS event_minutes FROM events GROUP BY site)
SELECT coalesce(m.site, s.site) AS site, m.zone, m.sample_interval_s, s.first_time, s.last_time,
       coalesce(s.total_rows, 0) AS total_rows, coalesce(s.ok_rows, 0) AS ok_rows,
       CASE WHEN coalesce(s.total_rows, 0) > 0 THEN s.ok_rows / s.total_rows END AS ok_share,
       coalesce(f.n_events, 0) AS n_events, coalesce(f.event_minutes, 0) AS event_minutes
FROM monitoring_sites m FULL OUTER JOIN stats s ON m.site = s.site
LEFT JOIN found f ON coalesce(m.site, s.site) = f.site"""
EVENTS_BY_ZONE_HOUR_SQL = "WITH" + _CURRENT + _EVENTS + """
SELECT m.zone, CAST(hour(e.start_time) AS INTEGER) AS hour, count(*) AS n_events, sum(e.duration_min) AS event_minutes,
       max(e.LAeq_peak) AS max_peak
FROM events e LEFT JOIN monitoring_sites m ON e.site = m.site
GROUP BY 1, 2"""

# Delivered and uploaded readings together, on each site's grid from campaign to campaign.
_ALL_SOURCES = _PARSED_UPLOADS + "," + _CURRENT + """,
uploads AS (
  SELECT *, coalesce(upper(quality_flag) = 'MISSING', false) OR coalesce(LAeq_dB < 20 OR LAeq_dB > 110, false)
            OR coalesce(LAmax_dB < 20 OR LAmax_dB > 120, false) AS bad
  FROM parsed_uploads WHERE timestamp IS NOT NULL AND site IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, timestamp ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
),
both_sources AS (
  SELECT *, NULL::DOUBLE AS battery_V, NULL::DOUBLE AS temp_C, 'delivered' AS source FROM nan_rule
  UNION ALL
  SELECT timestamp, site, CASE WHEN NOT bad THEN LAeq_dB END, CASE WHEN NOT bad THEN LAmax_dB END, quality_flag, uploaded_at,
         battery_V, temp_C, 'uploaded'
  FROM uploads
),
counted AS (
  SELECT * FROM both_sources
  QUALIFY row_number() OVER (PARTITION BY site, timestamp ORDER BY LAeq_dB IS NULL, source) = 1
),
gaps AS (
  SELECT site, timestamp, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 24 HOUR, true) AS begins FROM counted
  WINDOW w AS (PARTITION BY site ORDER BY timestamp)
),
numbered_campaigns AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY site ORDER BY timestamp) AS campaign FROM gaps),
campaigns AS (SELECT site, min(timestamp) AS campaign_start, max(timestamp) AS campaign_end FROM numbered_campaigns GROUP BY site, campaign),
site_grid AS (
  SELECT b.site, unnest(generate_series(b.lo, b.hi, to_seconds(coalesce(m.sample_interval_s, 60)))) AS timestamp
  FROM (SELECT site, min(timestamp) AS lo, max(timestamp) AS hi FROM counted GROUP BY site) b LEFT JOIN monitoring_sites m ON b.site = m.site
),
all_clean AS (
  SELECT g.timestamp, g.site, c.LAeq_dB, c.LAmax_dB, c.quality_flag, c.received_at,
         CASE WHEN c.LAeq_dB IS NULL THEN 'MISSING_OR_OUTLIER' ELSE 'OK' END AS data_quality, c.battery_V, c.temp_C, c.source, p.campaign_start
  FROM site_grid g ASOF JOIN campaigns p ON g.site = p.site AND g.timestamp >= p.campaign_start
  LEFT JOIN counted c ON g.site = c.site AND g.timestamp = c.timestamp
  WHERE g.timestamp <= p.campaign_end
)"""
CLEAN_ALL_SOURCES_SQL = "WITH" + _ALL_SOURCES + "\nSELECT * FROM all_clean"
CAMPAIGN_REPORT_SQL = "WITH" + _ALL_SOURCES + """,
series AS (SELECT * REPLACE (site || '|' || strftime(campaign_start, '%x %X') AS site), site AS code FROM all_clean)""" + _events("series") + """,
event_totals AS (SELECT site, count(*) AS n_events, sum(duration_min) AS event_minutes FROM events GROUP BY site)
SELECT code AS site, campaign_start, max(timestamp) AS campaign_end, count(*) AS total_rows, count(*) FILTER (data_quality = 'OK') AS ok_rows,
       avg(LAeq_dB) AS LAeq_mean, quantile_cont(LAeq_dB, 0.95) AS LAeq_p95, max(LAmax_dB) AS LAmax_max,
       coalesce(any_value(n_events), 0) AS n_events, CAST(coalesce(any_value(event_minutes), 0) AS BIGINT) AS event_minutes
FROM series s LEFT JOIN event_totals e ON s.site = e.site GROUP BY code, campaign_start"""
ZONE_LEVELS_SQL = "WITH" + _CURRENT + """,
areas AS (
  SELECT 'zone' AS scope, m.zone, c.* FROM clean c JOIN monitoring_sites m ON c.site = m.site
  UNION ALL SELECT 'network', 'all', * FROM clean
),
periods AS (
  SELECT unnest(['day', 'month', 'year']) AS period, * FROM areas
)
SELECT scope, zone, period, CAST(date_trunc(period, timestamp) AS DATE) AS period_start, avg(LAeq_dB) AS LAeq_mean,
       quantile_cont(LAeq_dB, 0.1) AS LAeq_p10, quantile_cont(LAeq_dB, 0.5) AS LAeq_p50, quantile_cont(LAeq_dB, 0.95) AS LAeq_p95,
       max(LAmax_dB) AS LAmax_max, count(LAeq_dB) AS n_samples, count(DISTINCT site) FILTER (LAeq_dB IS NOT NULL) AS n_sites
FROM periods GROUP BY ALL"""
RECURRING_EVENTS_SQL = "WITH" + _CURRENT + _EVENTS + """,
hours AS (
  SELECT c.site, date_trunc('hour', c.timestamp) AS hour_start, bool_or(e.site IS NOT NULL) AS noisy
  FROM clean c LEFT JOIN events e ON c.site = e.site AND c.timestamp BETWEEN e.start_time AND e.end_time
  GROUP BY c.site, date_trunc('hour', c.timestamp) HAVING count(c.LAeq_dB) > 0
),
found AS (
  SELECT site, CAST(isodow(hour_start) AS INTEGER) AS weekday, CAST(hour(hour_start) AS INTEGER) AS hour, count(*) AS n_dates, count(*) FILTER (noisy) AS event_dates
  FROM hours GROUP BY ALL
)
SELECT *, event_dates / n_dates AS event_share, sum(event_dates) OVER (PARTITION BY site) / sum(n_dates) OVER (PARTITION BY site) AS site_share FROM found"""
SHARED_EVENTS_SQL = "WITH RECURSIVE" + _CURRENT + _EVENTS + """,
near AS (
  SELECT DISTINCT a.site, b.site AS other FROM monitoring_sites a JOIN monitoring_sites b ON a.site <> b.site AND abs(a.latitude - b.latitude) < 0.05
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 5
),
links AS (
  SELECT a.site, a.start_time, b.site AS other, b.start_time AS other_start
  FROM events a JOIN near USING (site) JOIN events b ON b.site = near.other AND a.start_time <= b.end_time AND b.start_time <= a.end_time
),
reached AS (
  SELECT site, start_time, site AS other, start_time AS other_start FROM events
  UNION
  SELECT r.site, r.start_time, l.other, l.other_start FROM reached r JOIN links l ON l.site = r.other AND l.start_time = r.other_start
)
SELECT r.site, r.start_time, min(e.start_time) AS episode_start, max(e.end_time) AS episode_end, count(DISTINCT e.site) AS n_sites,
  first(e.site ORDER BY e.LAeq_peak DESC, e.site) AS loudest_site, max(e.LAeq_peak) AS LAeq_peak
FROM reached r JOIN events e ON e.site = r.other AND e.start_time = r.other_start GROUP BY r.site, r.start_time"""
MONTHLY_REVISIONS_SQL = "WITH" + _CURRENT + """,
months AS (SELECT DISTINCT date_trunc('month', timestamp)::TIMESTAMP AS month FROM clean),
known AS (SELECT m.month, k.* FROM months m JOIN keyed k ON k.received_at < m.month + INTERVAL 1 MONTH + INTERVAL 2 DAY),
known_bounds AS (SELECT month, site, min(timestamp) AS lo, max(timestamp) AS hi FROM known GROUP BY ALL),
known_current AS (
  SELECT * FROM known WHERE date_trunc('month', timestamp) = month
  QUALIFY row_number() OVER (PARTITION BY month, site, timestamp ORDER BY received_at DESC,
          LAeq_dB DESC NULLS LAST, LAmax_dB DESC NULLS LAST, quality_flag DESC NULLS LAST) = 1
),
known_grid AS (
  SELECT month, site, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS timestamp FROM known_bounds
),
published AS (
  SELECT g.month, g.site, g.timestamp, coalesce(upper(quality_flag) = 'MISSING', false) OR coalesce(LAeq_dB < 20 OR LAeq_dB > 110, false)
         OR coalesce(LAmax_dB < 20 OR LAmax_dB > 120, false) AS bad, CASE WHEN NOT bad THEN c.LAeq_dB END AS a, CASE WHEN NOT bad THEN c.LAmax_dB END AS b
  FROM known_grid g LEFT JOIN known_current c ON g.month = c.month AND g.site = c.site AND g.timestamp = c.timestamp
  WHERE date_trunc('month', g.timestamp) = g.month
)
SELECT coalesce(p.site, f.site) AS site, CAST(coalesce(p.month, date_trunc('month', f.timestamp)) AS DATE) AS month,
       avg(p.a) AS published_LAeq_mean, avg(f.LAeq_dB) AS final_LAeq_mean, quantile_cont(p.a, 0.95) AS published_LAeq_p95, quantile_cont(f.LAeq_dB, 0.95) AS final_LAeq_p95,
       max(p.b) AS published_LAmax_max, max(f.LAmax_dB) AS final_LAmax_max, count(p.a) AS published_n_samples, count(f.LAeq_dB) AS final_n_samples,
       count(*) FILTER (p.a IS DISTINCT FROM f.LAeq_dB OR p.b IS DISTINCT FROM f.LAmax_dB) AS changed_rows
FROM published p FULL JOIN clean f ON p.site = f.site AND p.timestamp = f.timestamp
GROUP BY ALL"""
_BEFORE_CUTOFF = _CURRENT.replace("FROM noise_readings WHERE", "FROM noise_readings WHERE received_at < TIMESTAMP '2025-07-01 00:00:00' AND")
ARCHIVE_CHANGES_SQL = f"""
WITH old AS (WITH{_BEFORE_CUTOFF} SELECT * FROM clean), new AS (WITH{_CURRENT} SELECT * FROM clean),
lines AS (
  SELECT coalesce(n.site, o.site) AS site, CAST(date_trunc('month', coalesce(n.timestamp, o.timestamp)) AS DATE) AS month,
         n.site IS NOT NULL AS after, o.site IS NOT NULL AS before,
         (n.LAeq_dB, n.LAmax_dB, n.quality_flag, n.received_at, n.data_quality) IS DISTINCT FROM (o.LAeq_dB, o.LAmax_dB, o.quality_flag, o.received_at, o.data_quality)
         OR n.site IS NULL OR o.site IS NULL AS changed
  FROM new n FULL JOIN old o ON n.site = o.site AND n.timestamp = o.timestamp
)
SELECT site, month, CASE WHEN NOT bool_or(before) THEN 'new' WHEN NOT bool_or(after) THEN 'removed' WHEN bool_or(changed) THEN 'changed' ELSE 'unchanged' END AS status,
       count(*) FILTER (after) AS n_rows, count(*) FILTER (changed) AS changed_rows
FROM lines GROUP BY site, month"""
# Readings later than 30 minutes before the latest one received strictly earlier, and their events up to the last watermark.
_IN_TIME = """
met AS (
  SELECT *, max(timestamp) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
  FROM noise_readings WHERE timestamp IS NOT NULL AND site IS NOT NULL
),
in_time AS (SELECT * FROM met WHERE latest IS NULL OR timestamp > latest - INTERVAL 30 MINUTE),"""
FINAL_EVENTS_SQL = "WITH" + _IN_TIME + _CURRENT.replace("FROM noise_readings WHERE", "FROM in_time WHERE") + _EVENTS + """
SELECT * FROM events WHERE end_time + INTERVAL 1 MINUTE <= (SELECT max(timestamp) FROM met) - INTERVAL 30 MINUTE"""
