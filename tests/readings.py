"""Small reading tables built inside the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

SCHEMA = "timestamp timestamp_ntz, site string, LAeq_dB double, LAmax_dB double, quality_flag string, received_at timestamp_ntz"
T0 = datetime(2026, 1, 1, 0, 0, 0)
RECEIVED = datetime(2026, 1, 2, 0, 0, 0)


def minute(m: float, day: datetime = T0) -> datetime:
    return day + timedelta(seconds=int(round(m * 60)))


def series(spark, site: str, levels, step_min: float = 1.0, start: datetime = T0):
    """One site's consecutive readings; ``None`` levels stay NULL. LAmax is LAeq + 5 where present."""
    rows = [
        (start + timedelta(seconds=int(round(i * step_min * 60))), site, lv, None if lv is None else lv + 5, "OK", RECEIVED)
        for i, lv in enumerate(levels)
    ]
    return spark.createDataFrame(rows, SCHEMA)
