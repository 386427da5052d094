"""Wall-clock times mean the same in every session zone, also where the clock changes."""

from datetime import datetime, timedelta

import pytest

from soundgrid.operators.current import current_readings
from soundgrid.operators.events import detect_events
from soundgrid.operators.windows import window_metrics
from soundgrid.plans.cleaning import clean_with_rolling_stats
from tests.readings import series


@pytest.mark.parametrize("job", [lambda r: window_metrics(r, "1h"), lambda r: detect_events(r, step_seconds=60), lambda r: r])
def test_results_do_not_depend_on_the_zone(spark, job):
    # Clocks in New York go from 02:00 to 03:00 on this day; a rising noise lies across that hour.
    levels = [50.0 + i % 3 for i in range(112)] + [56.0, 66.0, 84.0, 109.0] + [50.0 + i % 3 for i in range(120)]
    raw = series(spark, "A", levels, start=datetime(2026, 3, 8) + timedelta(minutes=5))
    found, zone = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(str, job(clean_with_rolling_stats(current_readings(raw))).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0]
