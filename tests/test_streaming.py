"""Streaming jobs resume from their checkpoint and end equal to the batch result."""

from datetime import datetime, timedelta

from soundgrid.operators.current import current_readings
from soundgrid.operators.events import detect_events
from soundgrid.plans.cleaning import clean_with_rolling_stats
from soundgrid.streaming.alerts import run_event_alerts
from tests.readings import SCHEMA

T0 = datetime(2026, 1, 1, 0, 0)


def at(m):
    return T0 + timedelta(minutes=m)


FIRST = [(at(m), "A", 50.0 + (m % 5), 55.0 + (m % 5), "OK", at(m + 1)) for m in range(30) if m not in (10, 11, 12)]
FIRST += [(at(m), "B", 60.0, 65.0, "OK", at(m + 1)) for m in range(5, 25)]
LATER = [
    (at(11), "A", 90.0, 95.0, "OK", at(200)),  # late row fills an inserted slot
    (at(3), "A", 70.0, 75.0, "OK", at(201)),  # correction replaces levels
    (at(-2), "A", 52.0, 57.0, "OK", at(202)),  # new first reading extends the grid
    (at(40), "C", 45.0, 50.0, "missing", at(203)),
]


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def as_set(df):
    def key(row):
        return tuple((True, 0) if v is None else (False, v) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def test_alarms_do_not_depend_on_batches_or_stops(spark, tmp_path):
    # made-up levels for the test: a rising noise every 40 minutes at one site, ended by a site that goes on
    levels = [50.0 + m % 3 + {20: 8, 21: 16, 22: 32}.get(m % 40, 0) for m in range(200)]
    rows = [(at(m), "A", level, level + 5, "OK", at(m + 1)) for m, level in enumerate(levels)]
    rows += [(at(m), "B", 60.0, 65.0, "OK", at(m + 1)) for m in range(0, 260, 5)]
    rows += [(at(21), "A", 20.0, 25.0, "OK", at(100)), (at(95), "A", 51.0, 56.0, "OK", at(101))]  # too late; in time
    rows.sort(key=lambda r: r[5])
    expected = {(r.start_time, r.end_time) for r in detect_events(clean_with_rolling_stats(current_readings(spark.createDataFrame([r for r in rows if r[2] != 20.0], SCHEMA)))).collect()}
    assert len(expected) >= 4
    landing, root = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, rows[:75], landing)  # parts rows that arrive together
    early = run_event_alerts(spark, landing, root).collect()
    land(spark, rows[75:], landing)
    found = run_event_alerts(spark, landing, root, closing=True).collect()
    assert len(early) == 1 and set(early) < set(found) and len(found) == len(set(found))
    last = max(r[0] for r in rows) - timedelta(minutes=31)
    assert {(r.start_time, r.end_time) for r in found} == {x for x in expected if x[1] <= last}
