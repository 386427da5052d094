"""Window metrics: empty bins, exact interpolated percentile, anchors that do not divide a day, calendar bins."""

from datetime import datetime

import pytest

from soundgrid.operators.reports import heatmap_long, heatmap_wide
from soundgrid.operators.windows import Bins, window_metrics
from tests.readings import RECEIVED, SCHEMA


@pytest.fixture(scope="module")
def day(spark):
    pts = [("00:10", 50.0, 55.0), ("00:20", 52.0, 57.0), ("00:30", 54.0, 59.0), ("00:40", None, 70.0), ("00:59", 60.0, 65.0), ("02:00", 40.0, 45.0)]
    rows = [(datetime(2026, 1, 2, int(h[:2]), int(h[3:])), "A", a, b, "OK", RECEIVED) for h, a, b in pts]
    return spark.createDataFrame(rows, SCHEMA)


def test_hourly_bins_with_an_empty_hour(day):
    got = [(r.timestamp.hour, r.LAeq_mean, r.LAeq_p95, r.LAmax_max, r.n_samples) for r in window_metrics(day, "1h").orderBy("timestamp").collect()]
    assert got[0][:2] == (0, 54.0) and got[0][2] == pytest.approx(59.1) and got[0][3:] == (70.0, 4)
    assert got[1] == (1, None, None, None, 0)
    assert got[2] == (2, 40.0, 40.0, 45.0, 1)


def test_seven_minute_bins_start_at_the_first_midnight(day):
    rows = window_metrics(day, "7min").orderBy("timestamp").collect()
    assert [r.timestamp.strftime("%H:%M") for r in rows[:3]] == ["00:07", "00:14", "00:21"]
    assert [r.n_samples for r in rows[:3]] == [1, 1, 0]


def test_calendar_bins(spark):
    rows = [(datetime(2026, m, d, 12), "A", 50.0 + d, 60.0, "OK", RECEIVED) for m, d in ((1, 31), (3, 1), (3, 2))]
    df = spark.createDataFrame(rows, SCHEMA)
    months = [(r.timestamp.strftime("%Y-%m-%d"), r.n_samples) for r in window_metrics(df, Bins("month")).orderBy("timestamp").collect()]
    assert months == [("2026-01-01", 1), ("2026-02-01", 0), ("2026-03-01", 2)]
    weeks = [(r.timestamp.strftime("%Y-%m-%d"), r.n_samples) for r in window_metrics(df, Bins("week")).orderBy("timestamp").collect()]
    # 2026-03-01 is a Sunday and closes its own week; Monday 2026-03-02 opens the next one
    assert weeks[0] == ("2026-02-01", 1) and weeks[-2:] == [("2026-03-01", 1), ("2026-03-08", 1)] and len(weeks) == 6


def test_heatmap_long_and_wide(day):
    long = heatmap_long(day)
    assert sorted((r.hour, r.LAeq_mean) for r in long.collect()) == [(0, 54.0), (2, 40.0)]
    wide = heatmap_wide(long.select("date", "hour", "LAeq_mean"))
    assert wide.columns == ["date"] + [str(h) for h in range(24)]
    row = wide.collect()[0]
    assert row["0"] == 54.0 and row["1"] is None and row["2"] == 40.0


def test_approximate_percentile_stays_within_rank_tolerance(spark):
    rows = [(datetime(2026, 1, 2, 0, m), "A", 30.0 + (m * 7919 % 61), 70.0, "OK", RECEIVED) for m in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    p95 = window_metrics(df, "1h", approx_accuracy=10_000).collect()[0].LAeq_p95
    values = sorted(r[2] for r in rows)
    n = len(values)
    assert any(v == p95 and abs(i - 0.95 * (n - 1)) <= 0.01 * n + 1 for i, v in enumerate(values))


def test_results_do_not_depend_on_the_session_time_zone(spark, day):
    """Wall-clock times: a session zone with daylight saving changes nothing."""
    before = spark.conf.get("spark.sql.session.timeZone")
    expected = sorted(tuple(r) for r in window_metrics(day, "7min").collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        again = sorted(tuple(r) for r in window_metrics(day, "7min").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert again == expected
